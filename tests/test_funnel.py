"""The activation funnel agrees with the activation rate it breaks down."""

from pyspark.sql import functions as F

from usagelens.plans import segments


def test_funnel_bounds_activation(spark, data_root):
    d = f"{data_root}/odd"
    funnel = segments.activation_funnel_by_cohort(spark, d)
    per_cohort = funnel.groupBy("signup_cohort").agg(
        F.min("users").alias("fu_min"),
        F.max("users").alias("fu_max"),
        F.count(F.lit(1)).alias("events"),
        F.max("reached").alias("best"),
        F.sum("reached").alias("total"),
    )
    rates = segments.activation_by_cohort(spark, d)
    rows = per_cohort.join(rates, "signup_cohort", "full_outer").collect()
    assert rows
    for r in rows:
        assert r["fu_min"] == r["fu_max"] == r["users"], r
        assert r["events"] == 6, r
        assert r["best"] <= r["activated"] <= r["total"], r
