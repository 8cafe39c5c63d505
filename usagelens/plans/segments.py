"""Segment comparison jobs over the user table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from usagelens.operators import segments as S
from usagelens.plans.common import canonical_events, with_events
from usagelens.plans.users import SIGNAL_EVENTS_SQL, user_metrics_table, with_users


def activation_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.activation_by_platform(user_metrics_table(spark, data_dir))


def activation_by_os(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.activation_by_os(user_metrics_table(spark, data_dir))


def activation_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.activation_by_country(user_metrics_table(spark, data_dir))


def activation_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.activation_by_cohort(user_metrics_table(spark, data_dir))


def activation_by_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.activation_by_depth(user_metrics_table(spark, data_dir))


def activation_by_cohort_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.activation_by_cohort_segment(user_metrics_table(spark, data_dir))


def depth_mix_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.depth_mix_by_platform(user_metrics_table(spark, data_dir))


def depth_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.depth_distribution(user_metrics_table(spark, data_dir))


def depth_mix_by_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.depth_mix_by_activation(user_metrics_table(spark, data_dir))


def median_credits_by_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.median_credits_by_depth(user_metrics_table(spark, data_dir))


def segment_lifecycle_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.segment_lifecycle_metrics(user_metrics_table(spark, data_dir))


def depth_by_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.depth_by_lifecycle(user_metrics_table(spark, data_dir))


# ---------------------------------------------------------------------------------------
def activation_funnel_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.activation_funnel_by_cohort(canonical_events(spark, data_dir))


# Reference SQL (DuckDB over the view ``telemetry``).


def _rate_sql(dims: str, where: str, having: str = "") -> str:
    return with_users(f"""
SELECT {dims}, count(*) AS users, CAST(sum(activated) AS BIGINT) AS activated,
       100.0 * sum(activated) / count(*) AS activation_rate
FROM um WHERE {where} GROUP BY {dims} {having}""")


ACTIVATION_BY_PLATFORM_SQL = _rate_sql("lib", "lib IS NOT NULL")
ACTIVATION_BY_OS_SQL = _rate_sql("os", "os IS NOT NULL", "HAVING count(*) >= 10")
ACTIVATION_BY_COHORT_SQL = _rate_sql("signup_cohort", "signup_cohort IS NOT NULL")
ACTIVATION_BY_COHORT_SEGMENT_SQL = _rate_sql(
    "signup_cohort, lib, os", "signup_cohort IS NOT NULL AND lib IS NOT NULL AND os IS NOT NULL"
)
ACTIVATION_BY_COUNTRY_SQL = with_users("""
SELECT country, count(*) AS users, CAST(sum(activated) AS BIGINT) AS activated,
       100.0 * sum(activated) / count(*) AS activation_rate
FROM um WHERE country IS NOT NULL GROUP BY country HAVING count(*) >= 5
ORDER BY users DESC, country ASC LIMIT 10""")

ACTIVATION_BY_DEPTH_SQL = with_users("""
SELECT depth_segment,
       CASE depth_segment WHEN 'Explorer (1 zone)' THEN 1 WHEN 'Builder (2–3 zones)' THEN 2
            WHEN 'Power User (4+ zones)' THEN 3 END AS segment_order,
       count(*) AS users, CAST(sum(activated) AS BIGINT) AS activated,
       100.0 * sum(activated) / count(*) AS activation_rate
FROM um GROUP BY depth_segment""")

DEPTH_MIX_BY_PLATFORM_SQL = with_users("""
, libs AS (SELECT lib, count(*) AS n FROM um WHERE lib IS NOT NULL GROUP BY lib)
, segs AS (SELECT * FROM (VALUES ('Explorer (1 zone)'), ('Builder (2–3 zones)'),
                                 ('Power User (4+ zones)')) s(depth_segment))
, c AS (SELECT lib, depth_segment, count(*) AS k FROM um WHERE lib IS NOT NULL GROUP BY 1, 2)
SELECT libs.lib, segs.depth_segment, coalesce(c.k, 0) AS users, 100.0 * coalesce(c.k, 0) / libs.n AS pct
FROM libs CROSS JOIN segs LEFT JOIN c ON c.lib = libs.lib AND c.depth_segment = segs.depth_segment""")

DEPTH_DISTRIBUTION_SQL = with_users("""
SELECT depth_score, count(*) AS users, 100.0 * count(*) / (SELECT count(*) FROM um) AS pct
FROM um GROUP BY depth_score""")

DEPTH_MIX_BY_ACTIVATION_SQL = with_users("""
, f AS (SELECT activated, count(*) AS n FROM um GROUP BY activated)
, d AS (SELECT DISTINCT depth_score FROM um)
, c AS (SELECT activated, depth_score, count(*) AS k FROM um GROUP BY 1, 2)
SELECT f.activated, d.depth_score, coalesce(c.k, 0) AS users, 100.0 * coalesce(c.k, 0) / f.n AS pct
FROM f CROSS JOIN d LEFT JOIN c ON c.activated = f.activated AND c.depth_score = d.depth_score""")

MEDIAN_CREDITS_BY_DEPTH_SQL = with_users("""
SELECT depth_segment, count(*) AS users, quantile_cont(total_credits, 0.5) AS median_credits
FROM um WHERE total_credits > 0 GROUP BY depth_segment""")

SEGMENT_LIFECYCLE_METRICS_SQL = with_users("""
, long AS (
  SELECT 'lib' AS dimension, lib AS value, lifecycle_stage, activated, depth_score FROM um
  UNION ALL SELECT 'os', os, lifecycle_stage, activated, depth_score FROM um
  UNION ALL SELECT 'device', device, lifecycle_stage, activated, depth_score FROM um)
SELECT dimension, value, lifecycle_stage, count(*) AS users,
       100.0 * sum(activated) / count(*) AS activation_rate,
       quantile_cont(depth_score, 0.5) AS median_depth,
       quantile_cont(depth_score, 0.75) AS p75_depth
FROM long WHERE value IS NOT NULL AND lifecycle_stage IS NOT NULL
GROUP BY 1, 2, 3""")

DEPTH_BY_LIFECYCLE_SQL = with_users("""
SELECT lifecycle_stage, count(*) AS users, CAST(min(depth_score) AS DOUBLE) AS min,
       quantile_cont(depth_score, 0.25) AS q1, quantile_cont(depth_score, 0.5) AS median,
       quantile_cont(depth_score, 0.75) AS q3, CAST(max(depth_score) AS DOUBLE) AS max
FROM um WHERE lifecycle_stage IS NOT NULL GROUP BY lifecycle_stage""")

ACTIVATION_FUNNEL_BY_COHORT_SQL = with_events(f"""
, pf AS (SELECT person_id, min(created_at) AS signup_dt FROM ev GROUP BY person_id)
, fe AS (SELECT person_id, event, min(ts) AS t FROM ev WHERE event IN {SIGNAL_EVENTS_SQL} GROUP BY 1, 2)
, ps AS (SELECT person_id, signup_dt, unnest(list_value{SIGNAL_EVENTS_SQL}) AS event
         FROM pf WHERE signup_dt IS NOT NULL)
SELECT strftime(ps.signup_dt, '%Y-%m') AS signup_cohort, ps.event, count(*) AS users,
       count(CASE WHEN epoch_us(fe.t) - epoch_us(ps.signup_dt) <= 604800000000 THEN 1 END) AS reached,
       100.0 * count(CASE WHEN epoch_us(fe.t) - epoch_us(ps.signup_dt) <= 604800000000 THEN 1 END) / count(*)
         AS reach_rate
FROM ps LEFT JOIN fe ON fe.person_id = ps.person_id AND fe.event = ps.event
GROUP BY 1, 2""")
