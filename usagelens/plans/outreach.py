"""Jobs about messages to new users and users who hit their credit limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from usagelens.operators import outreach as O
from usagelens.plans.common import canonical_events, with_events
from usagelens.plans.users import SIGNAL_EVENTS_SQL
from usagelens.sources import read_persons


def reengagement_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.reengagement_steps(canonical_events(spark, data_dir), read_persons(spark, data_dir))


def credit_limit_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.credit_limit_outcomes(canonical_events(spark, data_dir), read_persons(spark, data_dir))


# Reference SQL (DuckDB over the views ``telemetry`` and ``persons``).
REENGAGEMENT_STEPS_SQL = with_events(f"""
, a AS (SELECT person_id, min(created_at) AS signup_dt FROM ev GROUP BY person_id)
, s AS (SELECT person_id, coalesce(a.signup_dt, p.created_at AT TIME ZONE 'UTC') AS signup
        FROM a FULL JOIN persons p USING (person_id))
, steps AS (SELECT person_id, signup, step, days, signup + to_days(days) AS due_at
            FROM s, (VALUES ('nudge', 1), ('guided_demo', 3), ('use_case', 7)) t(step, days) WHERE signup IS NOT NULL)
SELECT person_id, step, due_at, count(ev.ts) FILTER (WHERE ev.ts > due_at) > 0 AS came_back
FROM steps LEFT JOIN ev USING (person_id)
WHERE due_at <= (SELECT max(ts) FROM ev)
GROUP BY person_id, step, due_at, signup
HAVING count(*) FILTER (WHERE ev.ts <= due_at AND (step = 'nudge' OR (step = 'guided_demo' AND event IN {SIGNAL_EVENTS_SQL})
                        OR (step = 'use_case' AND ev.ts > signup + to_days(1)))) = 0""")

CREDIT_LIMIT_OUTCOMES_SQL = with_events("""
, h AS (SELECT person_id, min(ts) AS hit FROM ev WHERE event = 'credits_exceeded' GROUP BY person_id)
, j AS (SELECT person_id, hit,
               count(*) FILTER (WHERE event = 'addon_credits_used' AND ts > hit AND ts <= hit + to_days(7)) > 0 AS topped_up,
               count(*) FILTER (WHERE ts > hit + to_days(7)) = 0 AS gone
        FROM ev JOIN h USING (person_id) WHERE hit + to_days(7) < (SELECT max(ts) FROM ev) GROUP BY ALL)
SELECT coalesce(plan, 'unknown') AS plan, topped_up, count(*) AS users, count(*) FILTER (WHERE gone) AS left_users,
       100.0 * count(*) FILTER (WHERE gone) / count(*) AS left_pct
FROM j LEFT JOIN persons USING (person_id) GROUP BY 1, 2""")
