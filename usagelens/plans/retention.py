"""Retention jobs: cohort grids, the wide matrix, month-over-month and variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from usagelens.config import SYSTEM_EVENTS
from usagelens.operators import retention as R
from usagelens.operators import users as U
from usagelens.plans.common import canonical_events, with_events
from usagelens.plans.users import with_users


def user_month_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.user_month_activity(canonical_events(spark, data_dir))


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.cohort_sizes(user_month_activity(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.cohort_retention(user_month_activity(spark, data_dir))


def retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.retention_matrix(cohort_retention(spark, data_dir))


def month_over_month_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.mom_retention(user_month_activity(spark, data_dir))


def retention_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = canonical_events(spark, data_dir)
    return R.retention_by_segment(R.user_month_activity(ev), U.modal_attributes(ev))


def month_over_month_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = canonical_events(spark, data_dir)
    return R.month_over_month_by_segment(R.user_month_activity(ev), U.modal_attributes(ev))


def first_event_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.first_event_retention(canonical_events(spark, data_dir), SYSTEM_EVENTS)


def retention_by_segment_first_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort retention per (lib, os) segment, cohorts set by the first real product event."""
    ev = canonical_events(spark, data_dir)
    return R.retention_by_segment(R.first_event_cohorts(ev, SYSTEM_EVENTS), U.modal_attributes(ev))


def monthly_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.monthly_user_activity(canonical_events(spark, data_dir))


def credits_by_cohort_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.credits_by_cohort_month(canonical_events(spark, data_dir))


def hourly_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.hourly_activity_profile(canonical_events(spark, data_dir))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB over the view ``telemetry``).

ACTIVITY_CTE = """
, s AS (SELECT person_id, min(created_at) AS signup_dt FROM ev GROUP BY person_id)
, act AS (
  SELECT DISTINCT ev.person_id, CAST(date_trunc('month', ev.ts) AS DATE) AS month,
         CAST(date_trunc('month', s.signup_dt) AS DATE) AS cohort
  FROM ev JOIN s USING (person_id)
  WHERE ev.ts IS NOT NULL AND s.signup_dt IS NOT NULL)
, ua AS (
  SELECT person_id, month, cohort,
         CAST(12 * (year(month) - year(cohort)) + month(month) - month(cohort) AS INTEGER)
           AS months_since_signup
  FROM act)
"""

USER_MONTH_ACTIVITY_SQL = with_events(ACTIVITY_CTE + "SELECT * FROM ua")

COHORT_SIZES_SQL = with_events(
    ACTIVITY_CTE + "SELECT cohort, count(*) AS cohort_size FROM ua WHERE months_since_signup = 0 GROUP BY cohort"
)


def _retention_body(source: str, with_observable: bool = True) -> str:
    obs = (
        ", (g.cohort + to_months(g.\"offset\")) <= (SELECT max(month) FROM {src}) AS observable".format(src=source)
        if with_observable
        else ""
    )
    return f"""
, offs AS (SELECT DISTINCT months_since_signup AS "offset" FROM {source} WHERE months_since_signup <= 4)
, cohorts AS (SELECT DISTINCT cohort FROM {source})
, g AS (SELECT cohort, "offset" FROM cohorts CROSS JOIN offs)
, cells AS (SELECT cohort, months_since_signup AS "offset", count(*) AS n FROM {source} GROUP BY 1, 2)
, sizes AS (SELECT cohort, n AS size FROM cells WHERE "offset" = 0)
SELECT g.cohort, CAST(g."offset" AS INTEGER) AS "offset", coalesce(sizes.size, 0) AS cohort_size,
       coalesce(cells.n, 0) AS active_users,
       CASE WHEN coalesce(sizes.size, 0) > 0 THEN 100.0 * coalesce(cells.n, 0) / sizes.size END
         AS retention_pct{obs}
FROM g LEFT JOIN cells ON cells.cohort = g.cohort AND cells."offset" = g."offset"
LEFT JOIN sizes ON sizes.cohort = g.cohort"""


COHORT_RETENTION_SQL = with_events(ACTIVITY_CTE + _retention_body("ua"))


def _matrix_sql() -> str:
    body = _retention_body("ua")
    ctes, select = body.split("\nSELECT g.cohort", 1)
    # Offsets of -1 are the only negative ones the data can hold (events at most a few
    # days before sign-up), so this SQL names mneg1 explicitly.
    cols = ",\n".join(
        f"  CASE WHEN max(cohort_size) > 0 THEN coalesce(max(CASE WHEN \"offset\" = {k} "
        f"THEN retention_pct END), 0) END AS {'mneg1' if k < 0 else f'm{k}'}"
        for k in [0, 1, 2, 3, 4, -1]
    )
    return with_events(
        ACTIVITY_CTE + ctes + "\n, r AS (SELECT g.cohort" + select + ")\n"
        + f"SELECT cohort,\n{cols}\nFROM r GROUP BY cohort"
    )


RETENTION_MATRIX_SQL = _matrix_sql()

MONTH_OVER_MONTH_BODY = """
SELECT m.month, m.next_month, count(*) AS active_users,
       count(n.person_id) AS retained_next,
       100.0 * count(n.person_id) / count(*) AS retention_rate
FROM ua a JOIN (SELECT month, lead(month) OVER (ORDER BY month) AS next_month FROM (SELECT DISTINCT month FROM ua) d) m
  ON a.month = m.month
LEFT JOIN ua n ON n.person_id = a.person_id AND n.month = m.next_month
WHERE m.next_month IS NOT NULL
GROUP BY m.month, m.next_month"""

MONTH_OVER_MONTH_RETENTION_SQL = with_events(ACTIVITY_CTE + MONTH_OVER_MONTH_BODY)

# (person, month) activity as ``ua``, the cohort being the month of the first real event.
FIRST_EVENT_ACTIVITY_CTE = """
, real AS (SELECT person_id, CAST(date_trunc('month', ts) AS DATE) AS month FROM ev
           WHERE ts IS NOT NULL AND event NOT IN ('$pageview', '$pageleave', '$autocapture',
                                                  '$identify', 'sign_in', 'sign_up'))
, pm AS (SELECT DISTINCT person_id, month FROM real)
, fe AS (SELECT person_id, month, min(month) OVER (PARTITION BY person_id) AS cohort FROM pm)
, ua AS (SELECT person_id, month, cohort,
                CAST(12 * (year(month) - year(cohort)) + month(month) - month(cohort) AS INTEGER)
                  AS months_since_signup FROM fe)
"""

FIRST_EVENT_RETENTION_SQL = with_events(FIRST_EVENT_ACTIVITY_CTE + _retention_body("ua", with_observable=False))

MONTHLY_USER_ACTIVITY_SQL = with_events("""
, d AS (SELECT *, CAST(date_trunc('month', ts) AS DATE) AS month FROM ev WHERE ts IS NOT NULL)
, fl AS (SELECT person_id, month, lib AS first_lib FROM (
    SELECT person_id, month, lib, row_number() OVER (PARTITION BY person_id, month ORDER BY ts, uuid) rn
    FROM d WHERE lib IS NOT NULL) t WHERE rn = 1)
, fo AS (SELECT person_id, month, os AS first_os FROM (
    SELECT person_id, month, os, row_number() OVER (PARTITION BY person_id, month ORDER BY ts, uuid) rn
    FROM d WHERE os IS NOT NULL) t WHERE rn = 1)
, a AS (SELECT person_id, month, count(*) AS events, count(DISTINCT event) AS event_types,
               count(DISTINCT session_id) AS sessions, coalesce(sum(credits), 0.0) AS credits
        FROM d GROUP BY 1, 2)
SELECT a.*, fl.first_lib, fo.first_os FROM a
LEFT JOIN fl USING (person_id, month) LEFT JOIN fo USING (person_id, month)""")

MONTH_OVER_MONTH_BY_SEGMENT_SQL = with_users(ACTIVITY_CTE + """
, seg AS (SELECT person_id, lib, os FROM um WHERE lib IS NOT NULL AND os IS NOT NULL)
, t AS (SELECT seg.lib, seg.os, ua.person_id, ua.month FROM ua JOIN seg USING (person_id))
, months AS (SELECT month, lead(month) OVER (ORDER BY month) AS next_month FROM (SELECT DISTINCT month FROM ua) m)
SELECT a.lib, a.os, m.month, m.next_month, count(*) AS active_users, count(n.person_id) AS retained_next,
       100.0 * count(n.person_id) / count(*) AS retention_rate
FROM t a JOIN months m ON a.month = m.month
LEFT JOIN t n ON n.lib = a.lib AND n.os = a.os AND n.person_id = a.person_id AND n.month = m.next_month
WHERE m.next_month IS NOT NULL
GROUP BY a.lib, a.os, m.month, m.next_month""")

# Cohort grid per (lib, os) segment over the activity ``ua`` and the user table ``um``.
SEGMENT_RETENTION_BODY = """
, seg AS (SELECT person_id, lib, os FROM um WHERE lib IS NOT NULL AND os IS NOT NULL)
, t AS (SELECT seg.lib, seg.os, ua.* FROM ua JOIN seg USING (person_id))
, offs AS (SELECT DISTINCT months_since_signup AS "offset" FROM ua WHERE months_since_signup <= 4)
, cohorts AS (SELECT DISTINCT lib, os, cohort FROM t)
, g AS (SELECT lib, os, cohort, "offset" FROM cohorts CROSS JOIN offs)
, cells AS (SELECT lib, os, cohort, months_since_signup AS "offset", count(*) AS n FROM t GROUP BY 1, 2, 3, 4)
, later AS (SELECT cohort, "offset", (SELECT min(month) FROM ua WHERE month > p.cohort + to_months(p."offset")) AS next_month
            FROM (SELECT DISTINCT cohort, CAST("offset" AS INTEGER) AS "offset" FROM g) p)
, stays AS (SELECT t.lib, t.os, t.cohort, t.months_since_signup AS "offset", count(*) AS n
            FROM t JOIN later ON later.cohort = t.cohort AND later."offset" = t.months_since_signup
            JOIN t n ON n.person_id = t.person_id AND n.month = later.next_month GROUP BY 1, 2, 3, 4)
, sizes AS (SELECT lib, os, cohort, n AS size FROM cells WHERE "offset" = 0)
SELECT g.lib, g.os, g.cohort, CAST(g."offset" AS INTEGER) AS "offset",
       coalesce(sizes.size, 0) AS cohort_size, coalesce(cells.n, 0) AS active_users,
       CASE WHEN coalesce(sizes.size, 0) > 0 THEN 100.0 * coalesce(cells.n, 0) / sizes.size END AS retention_pct,
       CASE WHEN later.next_month IS NOT NULL THEN coalesce(stays.n, 0) END AS retained_next,
       CASE WHEN later.next_month IS NOT NULL AND cells.n > 0 THEN 100.0 * coalesce(stays.n, 0) / cells.n END AS next_month_pct
FROM g LEFT JOIN cells USING (lib, os, cohort, "offset") LEFT JOIN sizes USING (lib, os, cohort)
LEFT JOIN later USING (cohort, "offset") LEFT JOIN stays USING (lib, os, cohort, "offset")"""

RETENTION_BY_SEGMENT_SQL = with_users(ACTIVITY_CTE + SEGMENT_RETENTION_BODY)

RETENTION_BY_SEGMENT_FIRST_EVENT_SQL = with_users(FIRST_EVENT_ACTIVITY_CTE + SEGMENT_RETENTION_BODY)

CREDITS_BY_COHORT_MONTH_SQL = with_events("""
, s AS (SELECT person_id, CAST(date_trunc('month', min(created_at)) AS DATE) AS cohort FROM ev GROUP BY person_id)
, m AS (SELECT cohort, CAST(date_diff('month', cohort, CAST(ts AS DATE)) AS INTEGER) AS "offset", person_id, coalesce(sum(credits), 0) AS credits
        FROM ev JOIN s USING (person_id) WHERE ts IS NOT NULL AND cohort IS NOT NULL GROUP BY 1, 2, 3)
SELECT cohort, "offset", count(*) AS active_users, count(*) FILTER (WHERE credits > 0) AS spenders, sum(credits) AS total_credits,
       sum(credits) / count(*) AS credits_per_active_user, 100.0 * count(*) FILTER (WHERE credits > 0) / count(*) AS spender_pct
FROM m GROUP BY ALL""")

HOURLY_ACTIVITY_PROFILE_SQL = with_events("""
, h AS (SELECT person_id, date_trunc('hour', ts) AS start, isodow(ts) AS weekday, hour(ts) AS hour FROM ev WHERE ts IS NOT NULL)
, peaks AS (SELECT weekday, hour, max(n) AS peak FROM (SELECT weekday, hour, start, count(*) AS n FROM h GROUP BY ALL) x GROUP BY ALL)
, slots AS (SELECT weekday, hour, count(*) AS events, count(DISTINCT person_id) AS users FROM h GROUP BY ALL)
SELECT CAST(w.d AS INTEGER) AS weekday, CAST(x.h AS INTEGER) AS hour, coalesce(events, 0) AS events,
       coalesce(users, 0) AS active_users, coalesce(peak, 0) AS peak_events
FROM range(1, 8) w(d) CROSS JOIN range(0, 24) x(h)
LEFT JOIN slots ON slots.weekday = w.d AND slots.hour = x.h
LEFT JOIN peaks ON peaks.weekday = w.d AND peaks.hour = x.h""")
