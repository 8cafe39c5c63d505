"""First-week journeys: how users visit, when they first act, and where they stop."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.config import DEFAULT, AnalysisConfig
from usagelens.functions import fractional_days
from usagelens.operators.behaviour import visits
from usagelens.operators.features import windowed_events


def first_week_journeys(ev: DataFrame, cfg: AnalysisConfig = DEFAULT, gap_minutes: float = 30) -> DataFrame:
    """One row per person, from the events of their first week; the label alone looks later.

    ``stage`` is the furthest point reached: 0 no event, 1 some event, 2 a core action, 3 core
    actions in two visits or more. Without events, counts are 0 and measures null.
    """
    events = windowed_events(ev, cfg)
    first = F.col("window") == "predictor"
    action = first & F.col("event").isin(*cfg.signal_events)
    persons = events.groupBy("person_id").agg(
        F.max(F.when(F.col("window") == "outcome", 1).otherwise(0)).cast("int").alias("activated_post7d"),
        F.size(F.collect_set(F.when(first, F.to_date("ts")))).cast("long").alias("active_days"),
        fractional_days(F.min(F.when(action, F.col("offset_us")))).alias("days_to_action"),
        F.max_by("event", F.when(first, F.struct("ts", "uuid"))).alias("last_event"),
    )
    acted = F.arrays_overlap("types", F.array(*[F.lit(e) for e in cfg.signal_events]))
    by_visit = visits(events.where(first), gap_minutes).groupBy("person_id").agg(
        F.count("*").alias("sessions"), F.avg("duration_minutes").alias("mean_session_minutes"), F.count_if(acted).alias("_acted")
    )
    stage = F.when(F.col("sessions").isNull(), 0).otherwise(1 + F.least("_acted", F.lit(2))).cast("int")
    return persons.join(by_visit, "person_id", "left").select(
        "person_id", "activated_post7d", F.coalesce("sessions", F.lit(0).cast("long")).alias("sessions"), "active_days",
        "mean_session_minutes", "days_to_action", stage.alias("stage"), "last_event",
    )


def encode_journeys(journeys: DataFrame, vocabulary: Sequence[str], cfg: AnalysisConfig = DEFAULT) -> DataFrame:
    """Rows (person_id, journey): the measures and an indicator for each vocabulary event as the last one.

    Who took no core action counts as taking the whole window for it.
    """
    measures = ["sessions", "active_days", F.coalesce("mean_session_minutes", F.lit(0.0)), F.coalesce("days_to_action", F.lit(float(cfg.window_days)))]
    stages = [F.col("stage") >= n for n in (1, 2, 3)]
    last = [F.col("last_event").eqNullSafe(e) for e in vocabulary]
    columns = [F.col(m) if isinstance(m, str) else m for m in measures] + stages + last
    return journeys.select("person_id", F.array(*[c.cast("double") for c in columns]).alias("journey"))
