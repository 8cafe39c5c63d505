import pytest

#: Made up for the tests: null, blank, equal, odd and very long texts.
TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "One TWO",
    "one two three four five six seven eight nine ten",
    "ONE two three four five six seven eight nine ten",
    "one two three four five six seven eight nine eleven",
    "é́ \xa0 漢字 👍🏽 İstanbul ΣΑΣ\x00\x1c x",
    " ".join(f"w{i % 997}" for i in range(60_000)),
    "a" * 50_000,
    "All rights reserved. CC BY 4.0; cc-by cc by. General Public License",
]


@pytest.fixture(scope="session")
def documents(spark):
    """The odd texts, with extra columns whose names the operators use themselves."""
    rows = [(i, t, None if i % 3 else "en", f"s{i % 2}", None if t is None else len(t), "x", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score string, task long")
