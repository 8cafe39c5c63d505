"""The regular report: all published tables and a scorecard from one pass over the export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.operators import behaviour as B
from usagelens.operators import retention as R
from usagelens.operators import segments as S
from usagelens.operators import users as U
from usagelens.plans.common import canonical_events
from usagelens.plans.retention import ACTIVITY_CTE, MONTH_OVER_MONTH_BODY
from usagelens.plans.users import with_users
from usagelens.session import run_dir


def scorecard(users: DataFrame, month_over_month: DataFrame) -> DataFrame:
    """Activation, stickiness and depth over all users and per sign-up month; retention per month.

    ``users`` has signup_dt, activated, sticky and depth_score, one row per person.
    """
    month = F.date_format("signup_dt", "yyyy-MM")
    periods = users.select("*", F.explode(F.array_compact(F.array(F.lit("all"), month))).alias("period"))
    rates = periods.groupBy("period").agg(
        (100.0 * F.avg("activated")).alias("activation_rate"),
        (100.0 * F.avg("sticky")).alias("stickiness_rate"),
        F.median("depth_score").alias("median_depth"),
    )
    long = rates.unpivot("period", ["activation_rate", "stickiness_rate", "median_depth"], "metric", "value")
    kept = month_over_month.select(F.lit("retention_rate").alias("metric"), F.date_format("month", "yyyy-MM").alias("period"), F.col("retention_rate").alias("value"))
    return long.select("metric", "period", "value").unionByName(kept)


def retention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the user, retention, segment and behaviour tables and return the scorecard.

    The canonical events are written once; every table is a subfolder of the run's folder
    named after the job that gives the same rows.
    """
    out = run_dir(spark, "retention_report")

    def publish(name: str, table: DataFrame) -> DataFrame:
        table.write.mode("errorifexists").parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    ev = publish("events", canonical_events(spark, data_dir))
    users = publish("user_metrics", U.user_metrics(ev))
    activity = publish("user_month_activity", R.user_month_activity(ev))
    publish("cohort_retention", R.cohort_retention(activity))
    months = publish("month_over_month_retention", R.mom_retention(activity))
    publish("activation_by_platform", S.activation_by_platform(users))
    publish("activation_by_os", S.activation_by_os(users))
    publish("activation_by_country", S.activation_by_country(users))
    publish("zone_adoption", B.zone_adoption(ev))
    publish("post_window_top_events", B.post_window_top_events(ev))
    return publish("scorecard", scorecard(users.join(U.stickiness_flags(ev), "person_id"), months))


# Reference SQL (DuckDB over the view ``telemetry``).
RETENTION_REPORT_SQL = with_users(ACTIVITY_CTE + f"""
, mom AS ({MONTH_OVER_MONTH_BODY})
, u AS (SELECT um.*, coalesce(epoch_us(last_seen) - epoch_us(signup_dt) > 604800000000, false) AS sticky FROM um)
, p AS (SELECT 'all' AS period, * FROM u UNION ALL SELECT strftime(signup_dt, '%Y-%m'), * FROM u WHERE signup_dt IS NOT NULL)
SELECT 'activation_rate' AS metric, period, 100.0 * avg(activated) AS value FROM p GROUP BY period
UNION ALL SELECT 'stickiness_rate', period, 100.0 * avg(CAST(sticky AS INTEGER)) FROM p GROUP BY period
UNION ALL SELECT 'median_depth', period, median(depth_score) FROM p GROUP BY period
UNION ALL SELECT 'retention_rate', strftime(month, '%Y-%m'), retention_rate FROM mom""")
