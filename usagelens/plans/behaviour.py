"""Returning-user behaviour jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from usagelens.operators import behaviour as B
from usagelens.plans.common import canonical_events, with_events
from usagelens.plans.events import EVENT_ZONE_SQL
from usagelens.plans.users import SIGNAL_EVENTS_SQL


def sticky_cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.sticky_cohort_summary(canonical_events(spark, data_dir))


def sticky_user_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.sticky_user_metrics(canonical_events(spark, data_dir))


def stickiness_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.stickiness_by_country(canonical_events(spark, data_dir))


def post_window_top_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.post_window_top_events(canonical_events(spark, data_dir))


def session_length_by_stickiness(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.session_length_by_stickiness(canonical_events(spark, data_dir))


def time_to_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.time_to_activation(canonical_events(spark, data_dir))


def activation_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.activation_speed(time_to_activation(spark, data_dir))


def time_to_activation_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.time_to_activation_histogram(time_to_activation(spark, data_dir))


def depth_by_stickiness(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.depth_by_stickiness(sticky_user_metrics(spark, data_dir))


def zone_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.zone_adoption(canonical_events(spark, data_dir))


def session_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.session_starts(canonical_events(spark, data_dir))


def session_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.session_gaps(session_starts(spark, data_dir))


def inferred_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.inferred_sessions(canonical_events(spark, data_dir))


def session_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.session_cadence(session_gaps(spark, data_dir))


def cadence_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.cadence_histogram(session_gaps(spark, data_dir))


def top_decile_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.top_decile_users(sticky_user_metrics(spark, data_dir))


def top_decile_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    metrics = sticky_user_metrics(spark, data_dir)
    return B.top_decile_comparison(B.top_decile_users(metrics), metrics)


def first_events_after_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.first_events_after_window(canonical_events(spark, data_dir))


def top_events_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.top_events_by_step(first_events_after_window(spark, data_dir))


def top_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.top_paths(first_events_after_window(spark, data_dir))


def step_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.step_comparison(top_events_by_step(spark, data_dir))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB over the view ``telemetry``).

OFFSETS_CTE = f"""
, s AS (SELECT person_id, min(created_at) AS signup_dt FROM ev GROUP BY person_id)
, eo AS (SELECT ev.*, s.signup_dt, epoch_us(ev.ts) - epoch_us(s.signup_dt) AS off,
                {EVENT_ZONE_SQL} AS zone
         FROM ev JOIN s USING (person_id))
, sm AS (
  SELECT person_id, count(*) AS total_events, min(ts) AS first_seen, max(ts) AS last_seen,
         count(DISTINCT date_trunc('month', ts)) AS active_months,
         count(DISTINCT CASE WHEN zone <> 'other' THEN zone END) AS depth,
         CASE WHEN max(off) > 604800000000 THEN 1 ELSE 0 END AS sticky,
         (epoch_us(max(ts)) - epoch_us(min(ts))) / 86400000000.0 AS span_days,
         min(CASE WHEN event IN {SIGNAL_EVENTS_SQL} THEN off END) AS first_signal_off
  FROM eo GROUP BY person_id)
"""


def _b(body: str) -> str:
    return with_events(OFFSETS_CTE + body)


STICKY_USER_METRICS_SQL = _b(
    "SELECT person_id, total_events, first_seen, last_seen, active_months, depth, sticky, span_days FROM sm"
)

STICKY_COHORT_SUMMARY_SQL = _b("""
SELECT count(*) AS users, CAST(sum(sticky) AS BIGINT) AS sticky_users,
       100.0 * sum(sticky) / count(*) AS sticky_pct,
       (SELECT count(*) FROM eo WHERE off > 604800000000) AS post_window_events
FROM sm""")

POST_WINDOW_TOP_EVENTS_SQL = _b("""
SELECT event, count(*) AS n,
       100.0 * count(*) / (SELECT count(*) FROM eo WHERE off > 604800000000) AS pct
FROM eo WHERE off > 604800000000 GROUP BY event ORDER BY n DESC, event ASC LIMIT 25""")

STICKINESS_BY_COUNTRY_SQL = _b("""
, fr AS (SELECT person_id, country FROM (
    SELECT person_id, country, row_number() OVER (PARTITION BY person_id ORDER BY ts NULLS LAST, uuid) rn
    FROM ev) t WHERE rn = 1)
, per AS (SELECT fr.country, count(*) AS total_users, CAST(sum(sm.sticky) AS BIGINT) AS sticky_users
          FROM fr JOIN sm USING (person_id) WHERE fr.country IS NOT NULL GROUP BY fr.country
          ORDER BY total_users DESC, country ASC LIMIT 20)
, r AS (SELECT *, 100.0 * sticky_users / total_users AS rate FROM per)
SELECT *, rate >= (SELECT median(rate) FROM r) AS at_or_above_median FROM r""")

TTA_CTE = """
, tta AS (
  SELECT person_id, least(greatest(first_signal_off / 86400000000.0, 0.0), 7.0) AS days_to_act
  FROM sm WHERE sticky = 1 AND first_signal_off IS NOT NULL)
"""

TIME_TO_ACTIVATION_SQL = _b(TTA_CTE + """
SELECT person_id, days_to_act,
       CASE WHEN days_to_act <= 1 THEN 'Fast' WHEN days_to_act <= 4 THEN 'Mid' ELSE 'Slow' END AS speed
FROM tta""")

ACTIVATION_SPEED_SQL = _b(TTA_CTE + """
, sp AS (SELECT CASE WHEN days_to_act <= 1 THEN 'Fast' WHEN days_to_act <= 4 THEN 'Mid' ELSE 'Slow' END AS speed FROM tta)
SELECT speed, count(*) AS users, 100.0 * count(*) / (SELECT count(*) FROM sp) AS pct FROM sp GROUP BY speed""")

TIME_TO_ACTIVATION_HISTOGRAM_SQL = _b(TTA_CTE + """
, b AS (SELECT CAST(range AS INTEGER) AS bin FROM range(16))
, c AS (SELECT least(CAST(floor(days_to_act / 0.5) AS INTEGER), 15) AS bin, count(*) AS n FROM tta GROUP BY 1)
SELECT b.bin * 0.5 AS bin_lo, (b.bin + 1) * 0.5 AS bin_hi, coalesce(c.n, 0) AS users
FROM b LEFT JOIN c USING (bin)""")

DEPTH_BY_STICKINESS_SQL = _b("""
SELECT sticky, count(*) AS users, CAST(median(depth) AS DOUBLE) AS median_depth, avg(depth) AS mean_depth
FROM sm GROUP BY sticky""")

ZONE_ADOPTION_SQL = _b("""
, uz AS (SELECT DISTINCT eo.person_id, eo.zone, sm.sticky FROM eo JOIN sm USING (person_id) WHERE eo.zone <> 'other')
, n AS (SELECT count(*) FILTER (WHERE sticky = 1) AS ns, count(*) FILTER (WHERE sticky = 0) AS nr FROM sm)
SELECT zone,
       coalesce(100.0 * count(*) FILTER (WHERE sticky = 1) / nullif(max(n.ns), 0), 0.0) AS sticky_pct,
       coalesce(100.0 * count(*) FILTER (WHERE sticky = 0) / nullif(max(n.nr), 0), 0.0) AS non_sticky_pct
FROM uz CROSS JOIN n GROUP BY zone""")

SESSIONS_CTE = """
, st AS (
  SELECT ev.person_id, ev.session_id, min(ev.ts) AS start_ts
  FROM ev JOIN sm USING (person_id)
  WHERE sm.sticky = 1 AND ev.session_id IS NOT NULL AND ev.ts IS NOT NULL
  GROUP BY ev.person_id, ev.session_id)
, gp AS (
  SELECT person_id, session_id, start_ts,
         (epoch_us(start_ts) - epoch_us(lag(start_ts) OVER (PARTITION BY person_id ORDER BY start_ts, session_id)))
           / 86400000000.0 AS gap_days
  FROM st)
, gaps AS (SELECT * FROM gp WHERE gap_days > 0)
, pu AS (SELECT person_id, avg(gap_days) AS mean_gap FROM gaps GROUP BY person_id)
"""

SESSION_STARTS_SQL = _b(SESSIONS_CTE + "SELECT person_id, session_id, start_ts FROM st")

SESSION_GAPS_SQL = _b(SESSIONS_CTE + "SELECT person_id, session_id, start_ts, gap_days FROM gaps")

SESSION_CADENCE_SQL = _b(SESSIONS_CTE + """
SELECT count(*) AS users, median(mean_gap) AS median_gap, avg(mean_gap) AS mean_gap FROM pu""")

CADENCE_HISTOGRAM_SQL = _b(SESSIONS_CTE + """
, cv AS (SELECT least(mean_gap, 30.0) AS v FROM pu)
, bd AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
                CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM cv)
, w AS (SELECT lo, hi, (hi - lo) / 30.0 AS width FROM bd WHERE lo IS NOT NULL)
, c AS (SELECT least(greatest(CAST(ceil((v - lo) / width) AS INTEGER) - 1, 0), 29) AS bin, count(*) AS n
        FROM cv CROSS JOIN w GROUP BY 1)
, b AS (SELECT CAST(range AS INTEGER) AS bin FROM range(30))
SELECT w.lo + b.bin * w.width AS bin_lo, w.lo + (b.bin + 1) * w.width AS bin_hi, coalesce(c.n, 0) AS users
FROM b CROSS JOIN w LEFT JOIN c USING (bin)""")

TOP_DECILE_CTE = """
, thr AS (SELECT quantile_cont(total_events, 0.9) AS t FROM sm WHERE sticky = 1)
, td AS (SELECT person_id, total_events, thr.t AS threshold, total_events >= thr.t AS is_top
         FROM sm CROSS JOIN thr WHERE sticky = 1)
"""

TOP_DECILE_USERS_SQL = _b(TOP_DECILE_CTE + "SELECT * FROM td")

TOP_DECILE_COMPARISON_SQL = _b(TOP_DECILE_CTE + """
SELECT CASE WHEN td.is_top THEN 'top' ELSE 'rest' END AS tier, count(*) AS users,
       avg(sm.total_events) AS mean_events, avg(sm.depth) AS mean_depth,
       avg(sm.active_months) AS mean_active_months, avg(sm.span_days) AS mean_span_days
FROM td JOIN sm USING (person_id) GROUP BY 1""")

FIRST_EVENTS_CTE = """
, fe0 AS (SELECT person_id, event, row_number() OVER (PARTITION BY person_id ORDER BY ts, uuid) AS rn
          FROM eo WHERE off > 604800000000)
, fe AS (SELECT person_id, max(CASE WHEN rn = 1 THEN event END) AS e1,
                max(CASE WHEN rn = 2 THEN event END) AS e2, max(CASE WHEN rn = 3 THEN event END) AS e3
         FROM fe0 WHERE rn <= 3 GROUP BY person_id)
, steps AS (
  SELECT step, event, users FROM (
    SELECT step, event, users, row_number() OVER (PARTITION BY step ORDER BY users DESC, event ASC) AS r
    FROM (SELECT step, event, count(*) AS users FROM (
            SELECT 1 AS step, e1 AS event FROM fe UNION ALL SELECT 2, e2 FROM fe UNION ALL SELECT 3, e3 FROM fe) x
          WHERE event IS NOT NULL GROUP BY 1, 2) y) z
  WHERE r <= 10)
"""

FIRST_EVENTS_AFTER_WINDOW_SQL = _b(FIRST_EVENTS_CTE + "SELECT * FROM fe")

TOP_EVENTS_BY_STEP_SQL = _b(FIRST_EVENTS_CTE + "SELECT CAST(step AS INTEGER) AS step, event, users FROM steps")

TOP_PATHS_SQL = _b(FIRST_EVENTS_CTE + """
SELECT replace(e1, '_', ' ') || ' → ' || replace(e2, '_', ' ') || ' → ' || replace(e3, '_', ' ') AS sequence,
       count(*) AS users
FROM fe WHERE e1 IS NOT NULL AND e2 IS NOT NULL AND e3 IS NOT NULL
GROUP BY 1 ORDER BY users DESC, sequence ASC LIMIT 10""")

STEP_COMPARISON_SQL = _b(FIRST_EVENTS_CTE + """
SELECT s1.event, s1.users AS p1, coalesce(s2.users, 0) AS p2, coalesce(s3.users, 0) AS p3
FROM (SELECT * FROM steps WHERE step = 1) s1
LEFT JOIN (SELECT * FROM steps WHERE step = 2) s2 USING (event)
LEFT JOIN (SELECT * FROM steps WHERE step = 3) s3 USING (event)""")

SESSION_LENGTH_BY_STICKINESS_SQL = _b("""
, sl AS (SELECT person_id, session_id, (epoch_us(max(ts)) - epoch_us(min(ts))) / 60000000.0 AS minutes
         FROM ev WHERE session_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2)
SELECT CASE WHEN sm.sticky = 1 THEN 'returning' ELSE 'one_week' END AS tier,
       count(DISTINCT sl.person_id) AS users, count(*) AS sessions,
       avg(sl.minutes) AS mean_minutes, quantile_cont(sl.minutes, 0.5) AS median_minutes
FROM sl JOIN sm USING (person_id)
GROUP BY 1""")

INFERRED_SESSIONS_SQL = with_events("""
, g AS (SELECT *, coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY person_id ORDER BY ts, uuid)) > 1800000000, true) AS fresh
        FROM ev WHERE ts IS NOT NULL)
, n AS (SELECT *, sum(CAST(fresh AS INTEGER)) OVER (PARTITION BY person_id ORDER BY ts, uuid) AS visit FROM g)
SELECT person_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS events, count(DISTINCT event) AS event_types,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 60000000.0 AS duration_minutes, coalesce(sum(credits), 0) AS credits
FROM n GROUP BY person_id, visit""")
