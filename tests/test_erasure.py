"""Erasure of deleted persons, and rows that arrive afterwards."""

from usagelens.plans.erasure import accept_rows, erase_into


def test_all_tables_lose_the_erased_and_stay_without_them(spark, data_root, tmp_path):
    d, out = f"{data_root}/sf0.001", str(tmp_path / "out")
    kept = erase_into(spark, d, out)
    read = lambda name: spark.read.parquet(f"{d}/{name}.parquet")
    versions = read("person_distinct_ids").collect()
    last = {}
    for r in versions:
        if r["distinct_id"] not in last or r["version"] > last[r["distinct_id"]]["version"]:
            last[r["distinct_id"]] = r
    persons = {r["person_id"] for r in last.values() if r["is_deleted"]}
    ids = {r["distinct_id"] for r in versions if r["person_id"] in persons}
    assert persons
    expected = {
        "telemetry": sum(r["person_id"] in persons or r["distinct_id"] in ids for r in read("telemetry").select("person_id", "distinct_id").collect()),
        "persons": sum(r["person_id"] in persons for r in read("persons").collect()),
        "person_distinct_ids": sum(r["person_id"] in persons or r["distinct_id"] in ids for r in versions),
    }
    assert {r["table"]: r["removed_rows"] for r in spark.read.parquet(f"{out}/report").collect()} == expected
    assert kept.columns == read("telemetry").columns
    assert accept_rows(spark, read("telemetry"), out).count() == kept.count()  # the whole export arrives again
