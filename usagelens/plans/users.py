"""Per-user jobs: the user table and the flags, scores and summaries derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from usagelens.operators import events as E
from usagelens.operators import users as U
from usagelens.plans.common import canonical_events, with_events
from usagelens.plans.events import EVENT_ZONE_SQL
from usagelens.session import run_dir


def user_metrics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user table as a lazy plan (not written), for jobs that aggregate it further."""
    return U.user_metrics(canonical_events(spark, data_dir))


def user_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole per-user job: build the user table and write it keyed by person_id.

    The table is written bucketed-by-hash as Parquet (``repartition`` on the key) and
    read back, so later reads that group or join by ``person_id`` start from a
    materialised table instead of recomputing the event aggregation.
    """
    out = run_dir(spark, "user_metrics")
    table = user_metrics_table(spark, data_dir)
    table.repartition("person_id").write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def activation_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.activation_flags(canonical_events(spark, data_dir))


def stickiness_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.stickiness_flags(canonical_events(spark, data_dir))


def depth_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.depth_scores(canonical_events(spark, data_dir))


def modal_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.modal_attributes(canonical_events(spark, data_dir))


def user_activity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.user_activity_stats(canonical_events(spark, data_dir))


def signup_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.signup_cohorts(E.signup_anchor(canonical_events(spark, data_dir)))


def lifecycle_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.lifecycle_stages(canonical_events(spark, data_dir))


def user_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.user_kpis(user_metrics_table(spark, data_dir))


def user_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.user_distribution(user_metrics_table(spark, data_dir))


def lifecycle_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.lifecycle_by_tenure(user_metrics_table(spark, data_dir))


def prefix_depth_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.prefix_depth_score(canonical_events(spark, data_dir))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB over the view ``telemetry``).

SIGNAL_EVENTS_SQL = (
    "('block_create', 'canvas_create', 'run_block', 'agent_message', 'agent_block_run', "
    "'agent_block_created')"
)


def _modal_sql(col: str, source: str = "ev") -> str:
    return f"""m_{col} AS (
  SELECT person_id, {col} FROM (
    SELECT person_id, {col},
           row_number() OVER (PARTITION BY person_id ORDER BY count(*) DESC, {col} ASC) AS rn
    FROM {source} WHERE {col} IS NOT NULL GROUP BY person_id, {col}) t
  WHERE rn = 1)"""


def _floor_days_sql(later: str, earlier: str) -> str:
    return f"CAST(floor((epoch_us({later}) - epoch_us({earlier})) / 86400000000.0) AS BIGINT)"


LIFECYCLE_SQL = """CASE WHEN d BETWEEN 0 AND 7 THEN 'New' WHEN d BETWEEN 8 AND 30 THEN 'Active'
  WHEN d BETWEEN 31 AND 60 THEN 'At-Risk' WHEN d BETWEEN 61 AND 9999 THEN 'Churned' END"""

DEPTH_SEGMENT_SQL = """CASE WHEN depth_score = 1 THEN 'Explorer (1 zone)'
  WHEN depth_score BETWEEN 2 AND 3 THEN 'Builder (2–3 zones)'
  WHEN depth_score >= 4 THEN 'Power User (4+ zones)' END"""

USER_METRICS_CTE = f"""
, z AS (SELECT *, {EVENT_ZONE_SQL} AS zone FROM ev)
, agg AS (
  SELECT person_id, count(*) AS total_events, count(DISTINCT event) AS distinct_events,
         min(ts) AS first_seen, max(ts) AS last_seen,
         coalesce(sum(credits), 0.0) AS total_credits,
         count(DISTINCT date_trunc('month', ts)) AS active_months,
         min(created_at) AS signup_dt, count(DISTINCT zone) AS depth_score,
         min(CASE WHEN event IN {SIGNAL_EVENTS_SQL} THEN ts END) AS first_signal
  FROM z GROUP BY person_id)
, {_modal_sql('lib')}
, {_modal_sql('os')}
, {_modal_sql('country')}
, {_modal_sql('device')}
, asof_t AS (SELECT max(ts) AS as_of FROM ev)
, um0 AS (
  SELECT a.person_id, a.total_events, a.distinct_events, a.first_seen, a.last_seen,
         a.total_credits, a.active_months, a.signup_dt, a.first_seen AS first_event_ts,
         a.depth_score, m_lib.lib, m_os.os, m_country.country, m_device.device,
         CASE WHEN epoch_us(a.first_signal) - epoch_us(a.signup_dt) <= 604800000000 THEN 1 ELSE 0 END
           AS activated,
         {DEPTH_SEGMENT_SQL} AS depth_segment,
         {_floor_days_sql('a.last_seen', 'a.first_seen')} AS days_active_span,
         {_floor_days_sql('asof_t.as_of', 'a.last_seen')} AS d,
         strftime(a.signup_dt, '%Y-%m') AS signup_cohort
  FROM agg a CROSS JOIN asof_t
  LEFT JOIN m_lib USING (person_id) LEFT JOIN m_os USING (person_id)
  LEFT JOIN m_country USING (person_id) LEFT JOIN m_device USING (person_id))
, um AS (
  SELECT person_id, total_events, distinct_events, first_seen, last_seen, total_credits,
         active_months, signup_dt, first_event_ts, depth_score, lib, os, country, device,
         activated, depth_segment, days_active_span, d AS days_since_last,
         {LIFECYCLE_SQL} AS lifecycle_stage, signup_cohort
  FROM um0)
"""


def with_users(body: str) -> str:
    """Prefix a reference query with canonical events ``ev`` and the user table ``um``."""
    return with_events(USER_METRICS_CTE + body)


USER_METRICS_SQL = with_users("SELECT * FROM um")

ACTIVATION_FLAGS_SQL = with_users("SELECT person_id, activated FROM um")

STICKINESS_FLAGS_SQL = with_users("""
SELECT person_id,
       CASE WHEN epoch_us(last_seen) - epoch_us(signup_dt) > 604800000000 THEN 1 ELSE 0 END AS sticky
FROM um""")

DEPTH_SCORES_SQL = with_users("""
, nz AS (SELECT person_id, count(DISTINCT CASE WHEN zone <> 'other' THEN zone END) AS depth_no_other
         FROM z GROUP BY person_id)
SELECT um.person_id, um.depth_score, nz.depth_no_other, um.depth_segment
FROM um JOIN nz USING (person_id)""")

MODAL_ATTRIBUTES_SQL = with_users("SELECT person_id, lib, os, country, device FROM um")

USER_ACTIVITY_STATS_SQL = with_users("""
SELECT person_id, total_events, distinct_events, first_seen, last_seen, total_credits,
       active_months, days_active_span FROM um""")

SIGNUP_COHORTS_SQL = with_users("SELECT person_id, signup_cohort FROM um")

LIFECYCLE_STAGES_SQL = with_users(
    "SELECT person_id, last_seen, days_since_last, lifecycle_stage FROM um"
)

USER_KPIS_SQL = with_users("""
SELECT count(*) AS users, CAST(sum(activated) AS BIGINT) AS activated_users,
       100.0 * sum(activated) / count(*) AS activation_rate,
       CAST(median(depth_score) AS DOUBLE) AS median_depth
FROM um""")

USER_DISTRIBUTION_SQL = with_users("""
SELECT 'depth_segment' AS dimension, depth_segment AS value, count(*) AS users FROM um
WHERE depth_segment IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'lifecycle_stage', lifecycle_stage, count(*) FROM um WHERE lifecycle_stage IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'signup_cohort', signup_cohort, count(*) FROM um WHERE signup_cohort IS NOT NULL GROUP BY 2""")

LIFECYCLE_BY_TENURE_SQL = with_users("""
, t AS (
  SELECT person_id, signup_dt, last_seen, days_since_last,
         CAST(floor((epoch_us(asof_t.as_of) - epoch_us(signup_dt)) / 86400000000.0) AS BIGINT) AS tenure
  FROM um CROSS JOIN asof_t)
SELECT person_id,
       CASE WHEN signup_dt IS NOT NULL AND last_seen IS NOT NULL THEN tenure END AS tenure_days,
       days_since_last,
       CASE WHEN signup_dt IS NULL OR last_seen IS NULL THEN NULL
            WHEN tenure <= 7 THEN 'New'
            WHEN days_since_last BETWEEN 0 AND 30 THEN 'Active'
            WHEN days_since_last BETWEEN 31 AND 60 THEN 'At-Risk'
            WHEN days_since_last >= 61 THEN 'Churned' END AS stage
FROM t""")

PREFIX_DEPTH_SCORE_SQL = with_events("""
SELECT person_id, count(DISTINCT split_part(event, '_', 1)) AS prefix_depth
FROM ev GROUP BY person_id""")
