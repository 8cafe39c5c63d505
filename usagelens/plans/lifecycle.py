"""Jobs about staying and leaving: survival, weekly stage transitions, changes between cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from usagelens.operators import lifecycle as L
from usagelens.operators.users import user_metrics
from usagelens.plans.common import canonical_events, with_events
from usagelens.plans.users import LIFECYCLE_SQL, with_users
from usagelens.sources import read_persons


def user_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.user_survival(canonical_events(spark, data_dir))


def lifecycle_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.lifecycle_transitions(canonical_events(spark, data_dir))


def activation_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.activation_change_breakdown(user_metrics(canonical_events(spark, data_dir)), read_persons(spark, data_dir))


# Reference SQL (DuckDB over the views ``telemetry`` and ``persons``).

USER_SURVIVAL_SQL = with_users("""
, h AS (SELECT max(last_seen) - INTERVAL 60 DAY AS horizon FROM um)
, u AS (SELECT lib, last_seen < horizon AS gone,
               greatest(0, floor((epoch_us(least(last_seen, horizon)) - epoch_us(signup_dt)) / 86400000000.0)) AS day
        FROM um, h WHERE last_seen IS NOT NULL AND signup_dt <= horizon AND lib IS NOT NULL)
, d AS (SELECT lib, day, count(*) FILTER (gone) AS left_users FROM u GROUP BY lib, day)
, r AS (SELECT d.*, (SELECT count(*) FROM u WHERE u.lib = d.lib AND u.day >= d.day) AS at_risk FROM d)
SELECT lib, CAST(day AS INTEGER) AS day, at_risk, left_users,
       100 * product(1 - left_users / at_risk) OVER (PARTITION BY lib ORDER BY day) AS staying_pct
FROM r QUALIFY left_users > 0""")

LIFECYCLE_TRANSITIONS_SQL = with_events(f"""
, t AS (SELECT person_id, ts FROM ev WHERE ts IS NOT NULL)
, s AS (SELECT unnest(generate_series((SELECT max(ts) FROM t), (SELECT min(ts) FROM t), -INTERVAL 7 DAY)) AS as_of)
, l AS (SELECT as_of, person_id, CAST(floor((epoch_us(as_of) - epoch_us(max(ts))) / 86400000000.0) AS BIGINT) AS d
        FROM s JOIN t ON ts <= as_of GROUP BY as_of, person_id)
, g AS (SELECT as_of, person_id, {LIFECYCLE_SQL} AS stage FROM l)
SELECT a.as_of, CASE WHEN b.person_id IS NULL THEN 'Unseen' ELSE b.stage END AS from_stage, a.stage AS to_stage, count(*) AS users
FROM g a LEFT JOIN g b ON b.person_id = a.person_id AND b.as_of = a.as_of - INTERVAL 7 DAY
GROUP BY 1, 2, 3""")

ACTIVATION_CHANGE_BREAKDOWN_SQL = with_users("""
, u AS (SELECT signup_cohort, coalesce(initial_referring_domain, 'none') AS channel, activated
        FROM um LEFT JOIN persons p ON p.person_id = um.person_id
        WHERE signup_dt <= (SELECT max(last_seen) FROM um) - INTERVAL 7 DAY)
, c AS (SELECT signup_cohort AS cohort, count(*) AS n, 100.0 * avg(activated) AS rate,
               lag(signup_cohort) OVER (ORDER BY signup_cohort) AS prev FROM u GROUP BY 1)
, k AS (SELECT signup_cohort AS cohort, channel, count(*) AS n, 100.0 * avg(activated) AS rate FROM u GROUP BY 1, 2)
, x AS (SELECT c.cohort, ch.channel, coalesce(a.n, 0) AS users, coalesce(b.n, 0) AS prev_users,
               coalesce(a.n, 0) / c.n AS s1, coalesce(b.n, 0) / o.n AS s0,
               coalesce(a.rate, b.rate) AS r1, coalesce(b.rate, a.rate) AS r0, c.rate AS o1, o.rate AS o0
        FROM c JOIN c o ON o.cohort = c.prev CROSS JOIN (SELECT DISTINCT channel FROM k) ch
        LEFT JOIN k a ON a.cohort = c.cohort AND a.channel = ch.channel
        LEFT JOIN k b ON b.cohort = c.prev AND b.channel = ch.channel
        WHERE a.n IS NOT NULL OR b.n IS NOT NULL)
SELECT cohort AS signup_cohort, channel, users, prev_users,
       round((s1 - s0) * ((r1 + r0) / 2 - (o1 + o0) / 2), 9) AS mix_effect, round((r1 - r0) * (s1 + s0) / 2, 9) AS rate_effect
FROM x""")
