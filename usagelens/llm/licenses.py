"""License notices in texts by diagonal voting, in DataFrame functions only.

All pairs of neighbouring words of a text are joined, by hash, to the places where license
templates hold them. A copied template puts its votes on one diagonal: text position minus
template position. Words added or left out move votes to a neighbouring diagonal, so those
are merged. A merged span is then verified: it counts when enough different places of its
template voted within a stretch of about the template's length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.tables import read_table

#: Short phrases that name a license wherever their words stand in a row.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Names, notices and characteristic sentences of licenses, in lower case without punctuation.
NOTICES = [
    ("agpl", "gnu affero general public license"),
    ("apache", "apache license 2 0"),
    ("apache", "apache license version 2 0"),
    ("apache", "licensed under the apache license version 2 0"),
    ("apache", "you may not use this file except in compliance with the license"),
    ("apache", "software distributed under the license is distributed on an as is basis without warranties or conditions of any kind"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd", "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"),
    ("bsd", "nor the names of its contributors may be used to endorse or promote products derived from this software"),
    ("bsd", "this software is provided by the copyright holders and contributors as is and any express or implied warranties"),
    ("cc-by", "creative commons attribution license"),
    ("cc-by", "creative commons attribution 3 0 unported license"),
    ("cc-by", "creative commons attribution 4 0 international license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-nc", "creative commons attribution noncommercial 4 0 international license"),
    ("cc-by-nd", "creative commons attribution noderivatives 4 0 international license"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("cc-by-sa", "creative commons attribution sharealike license"),
    ("cc-by-sa", "creative commons attribution sharealike 3 0 unported license"),
    ("cc-by-sa", "creative commons attribution sharealike 4 0 international license"),
    ("cc0", "cc0 1 0 universal"),
    ("cc0", "dedicated to the public domain under cc0 1 0"),
    ("epl", "eclipse public license"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("isc", "the software is provided as is and the author disclaims all warranties with regard to this software"),
    ("lgpl", "gnu lesser general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit", "this permission notice shall be included in all copies or substantial portions of the software"),
    ("mit", "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability"),
    ("mpl", "mozilla public license"),
    ("mpl", "subject to the terms of the mozilla public license v 2 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("zlib", "permission is granted to anyone to use this software for any purpose including commercial applications"),
]

#: Licenses with names so short that a notice also says what is done under them.
GRANTS = "available distributed licensed provided published released".split()
NOTICES += [(name, f"{grant} under the {name} license") for name in ("bsd", "isc", "mit") for grant in GRANTS]

#: Pairs of two such words are too common to vote.
COMMON_WORDS = "a and any are by for in is of or the this to under use with without".split()
MATCHED = 0.75  # share of a notice's votes that a span needs
WHOLE = 4  # notices of up to so many votes must be there whole, as many licenses share the rest
SHIFT = 3  # words added or left out between neighbouring diagonals
STRETCH = 2  # a notice with added words is at most so many times as long as its template

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _templates(spark: SparkSession) -> DataFrame:
    """A row for each voting word pair: pair, place, template, label, votes (of all), phrase and length in words."""
    texts = [(label, text, True) for text, label in PHRASES.items()] + [(label, text, False) for label, text in NOTICES]
    rows = []
    for number, (label, text, phrase) in enumerate(texts, 1):
        words = text.split()
        pairs = [(i, *p) for i, p in enumerate(zip(words, words[1:])) if not set(p) <= set(COMMON_WORDS)]
        rows += [(left, right, place, number, label, len(pairs), phrase, len(words)) for place, left, right in pairs]
    named = spark.createDataFrame(rows, "left string, right string, place int, template int, label string, votes int, phrase boolean, length int")
    end = "select 0L as pair, 0 as place, 0 as template, '' as label, 0 as votes, false as phrase, 1 as length"
    return named.select(F.xxhash64("left", "right").alias("pair"), "place", "template", "label", "votes", "phrase", "length").union(spark.sql(end))


def license_scan(documents: DataFrame) -> DataFrame:
    """License phrases and notices of every document, over its whole text.

    Words are runs of ASCII letters, digits and characters beyond ASCII, in lower case. Returns
    doc_id, n_words, n_base (places of phrases), first_word and last_word (their smallest and
    largest start; null without one), base_labels, labels (with those of notices; both sorted
    and joined by commas) and score (the best share of a template found, 0 without any). A null
    text has no words.
    """
    # lower() also changes letters beyond ASCII, which no template has.
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), _SEPARATORS), "")
    pairs = F.transform("words", lambda word, i: F.xxhash64(word, F.get("words", i + 1)))
    # The last entry, after all pairs, reports the number of words of every document.
    places = (
        documents.select(F.col("doc_id").cast("long"), words.alias("words"))
        .select("doc_id", F.posexplode(F.concat(pairs, F.array(F.lit(0).cast("long")))).alias("at", "pair"))
    )
    votes = places.join(F.broadcast(_templates(documents.sparkSession)), "pair").withColumn("start", F.expr("at - place"))
    by_template = "partition by doc_id, template order by start"
    # Half a word more keeps rounding away from the border of the stretch.
    stretch = f"partition by doc_id, template, span order by at / ({STRETCH} * length - 0.5D) range between current row and 1D following"
    merged = (
        votes.withColumn("apart", F.expr(f"start - lag(start) over ({by_template}) > if(phrase, 0, {SHIFT})"))
        .withColumn("span", F.expr(f"sum(cast(coalesce(apart, true) as int)) over ({by_template})"))
        .withColumn("found", F.expr(f"bit_count(bit_or(shiftleft(1L, place)) over ({stretch}))"))
        .groupBy("doc_id", "template", "label", "votes", "phrase", "span")
        .agg(F.max("found").alias("found"), F.min("start").cast("long").alias("start"))
        .withColumn("share", F.expr("if(votes = 0, 0D, found / votes)"))
    )
    base, match = F.expr("phrase and found = votes"), F.expr(f"template > 0 and share >= if(phrase or votes <= {WHOLE}, 1, {MATCHED})")
    joined = lambda found: F.array_join(F.array_sort(F.collect_set(F.when(found, F.col("label")))), ",")
    return merged.groupBy("doc_id").agg(
        F.max(F.expr("if(template = 0, start, null)")).alias("n_words"),
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).alias("first_word"),
        F.max(F.when(base, F.col("start"))).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(match).alias("labels"),
        F.coalesce(F.max(F.when(match, F.col("share"))), F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in the documents table."""
    return license_scan(read_table(spark, data_dir, "documents"))
