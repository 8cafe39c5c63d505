"""Plan properties: no Python evaluation, filters and projections reach the scan, and
results that do not depend on the number of shuffle partitions."""

import pytest

from tests.compare import rows_of, spark_frame
from usagelens.plans import behaviour, retention, users


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job", [users.user_metrics_table, retention.cohort_retention, behaviour.session_gaps, behaviour.first_events_after_window]
)
def test_no_python_in_plans(spark, data_root, job):
    text = _plan(job(spark, f"{data_root}/sf0.001"))
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_scan_reads_only_needed_columns(spark, data_root):
    df = users.prefix_depth_score(spark, f"{data_root}/sf0.001")
    df.explain("formatted")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "prop_error_message" not in text and "prop_current_url" not in text


def test_top_k_per_user_limits_before_shuffle(spark, data_root):
    text = _plan(behaviour.first_events_after_window(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in text


@pytest.mark.parametrize("job", [users.user_metrics_table, behaviour.session_gaps, retention.month_over_month_retention])
def test_partition_count_does_not_change_results(spark, data_root, job):
    d = f"{data_root}/sf0.01"
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = spark_frame(job(spark, d))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = spark_frame(job(spark, d))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert rows_of(a, a.columns) == rows_of(b, a.columns)
