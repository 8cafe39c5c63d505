"""Stages of the corpus pipeline on odd rows."""

import corpus_pipeline


def test_near_duplicates_stage_counts_rows_by_themselves(spark):
    other = " ".join(f"w{i}" for i in range(40))
    text = " ".join(f"v{i}" for i in range(40))
    rows = [(None, text, "a"), (None, other, "a"), (5, text + " more", "b"), (6, "a text of its own", None), (6, "a text of its own", None), (7, None, "x"), (8, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    found = [tuple(r) for r in kept.collect()]
    assert sorted(str(r[1])[:3] for r in found) == ["", "Non", "a t", "v0 ", "w0 "]
    assert set(found) <= set(rows)


def test_whole_pipeline(spark, data_root, tmp_path):
    found = corpus_pipeline.run(spark, f"{data_root}/sf0.001").collect()
    documents = {r["doc_id"] for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()}
    ids = [r["doc_id"] for r in found]
    assert len(set(ids)) == len(ids) and set(ids) < documents and len(ids) > len(documents) / 2
    for name in ("documents", "benchmark", "labels"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
