"""First-week model features and the return label.

The predictor window is offset 0 to 7 days inclusive (exact microseconds); the outcome
window is after day 7. Events before sign-up or without a time are in neither. Every
feature comes from ONE aggregation per person over the events joined to their sign-up
anchor; vocabulary events become one conditional count each, so adding outcome-window
events never changes a feature once the vocabulary is fixed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.config import DEFAULT, OS_LEVELS, PLATFORM_LEVELS, AnalysisConfig
from usagelens.functions.columns import event_zone
from usagelens.operators.events import window_label, with_signup
from usagelens.operators.users import user_aggregates

BASE_FEATURES: tuple[str, ...] = ("depth_score_7d", "total_events_7d")
INDICATORS: tuple[str, ...] = tuple(n for n, _ in PLATFORM_LEVELS) + tuple(n for n, _ in OS_LEVELS)


def feature_name(event: str) -> str:
    """Column name of a vocabulary event: ``evt_`` plus the name, spaces and hyphens as ``_``."""
    return "evt_" + event.replace(" ", "_").replace("-", "_")


def event_vocabulary(ev: DataFrame, n: int = 15) -> DataFrame:
    """The n most frequent event texts over all events, ties by name; rank 1 first."""
    counts = ev.groupBy("event").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col("event").asc()).limit(n)
    feature = F.concat(F.lit("evt_"), F.regexp_replace(F.col("event"), "[ -]", "_"))
    ranked = top.select(
        F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("event").asc())).alias("rank"),
        "event",
        "n",
        feature.alias("feature"),
    )
    return ranked


def first_week_vocabulary(ev: DataFrame, n: int = 15, cfg: AnalysisConfig = DEFAULT) -> DataFrame:
    """As :func:`event_vocabulary`, over first-week events only: later behaviour can't shape it."""
    return event_vocabulary(windowed_events(ev, cfg).where("window = 'predictor'"), n)


def event_return_lift(ev: DataFrame, cfg: AnalysisConfig = DEFAULT) -> DataFrame:
    """For every first-week event type, how often its users return against all other users."""
    users = user_aggregates(ev, cfg).select("person_id", "sticky")
    total = users.select(F.struct(F.count("*").alias("users"), F.sum("sticky").alias("returned"))).scalar()
    did = windowed_events(ev, cfg).where("window = 'predictor' and event is not null").select("person_id", "event").distinct()
    per = did.join(users, "person_id").groupBy("event").agg(F.count("*").alias("users_with"), F.sum("sticky").alias("returned_with"))
    top = event_vocabulary(ev, cfg.vocabulary_size).select("event", F.lit(True).alias("_top"))
    per = per.join(top, "event", "left").withColumn("_all", total)
    rate = 100.0 * F.col("returned_with") / F.col("users_with")
    rest = F.try_divide(100.0 * (F.col("_all.returned") - F.col("returned_with")), F.col("_all.users") - F.col("users_with"))
    lift = F.try_divide(rate, 100.0 * F.col("_all.returned") / F.col("_all.users"))
    return per.select("event", "users_with", "returned_with", rate.alias("rate_with"), rest.alias("rate_without"), lift.alias("lift"),
                      F.coalesce("_top", F.lit(False)).alias("in_vocabulary"))


def vocabulary_list(vocab: DataFrame) -> list[str]:
    """The vocabulary as a Python list in rank order (at most n rows reach the driver).

    Raises ``ValueError`` when two events map to the same feature column, whose names ignore case.
    """
    rows = vocab.orderBy("rank").select("event").collect()
    events = [r["event"] for r in rows]
    names = [feature_name(e).lower() for e in events]
    clashes = sorted({x for x in names if names.count(x) > 1} | set(names) & set(BASE_FEATURES))
    if clashes:
        raise ValueError(f"vocabulary events collide as feature columns: {clashes}")
    return events


def windowed_events(ev: DataFrame, cfg: AnalysisConfig = DEFAULT) -> DataFrame:
    joined = with_signup(ev)
    return joined.withColumn("window", window_label(F.col("offset_us"), cfg))


def model_dataset(ev: DataFrame, vocabulary: Sequence[str], cfg: AnalysisConfig = DEFAULT) -> DataFrame:
    """One row per person: label, first-week depth, volume, vocabulary counts, platform, os."""
    w = windowed_events(ev, cfg)
    pred = F.col("window") == "predictor"
    zone = event_zone("event", cfg.zones)
    counts = [F.count_if(pred & (F.col("event") == e)).alias(feature_name(e)) for e in vocabulary]
    out = w.groupBy("person_id").agg(
        F.max(F.when(F.col("window") == "outcome", 1).otherwise(0)).cast("int").alias("activated_post7d"),
        F.size(F.collect_set(F.when(pred, zone))).cast("long").alias("depth_score_7d"),
        F.count_if(pred).alias("total_events_7d"),
        *counts,
        F.mode(F.when(pred, F.col("lib")), True).alias("platform"),
        F.mode(F.when(pred, F.col("os")), True).alias("os"),
    )
    return out


def event_count_features(ev: DataFrame, vocabulary: Sequence[str], cfg: AnalysisConfig = DEFAULT) -> DataFrame:
    ds = model_dataset(ev, vocabulary, cfg)
    return ds.select("person_id", *[feature_name(e) for e in vocabulary])


def window_event_counts(ev: DataFrame, cfg: AnalysisConfig = DEFAULT) -> DataFrame:
    """Events per window label (predictor, outcome) over all canonical events."""
    w = windowed_events(ev, cfg)
    return w.agg(
        F.count_if(F.col("window") == "predictor").alias("predictor_events"),
        F.count_if(F.col("window") == "outcome").alias("outcome_events"),
    )


def dataset_audit(ds: DataFrame, windows: DataFrame, n_features: int) -> DataFrame:
    """Users, class balance, feature count, missing platform / os and events per window."""
    s = ds.agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("activated_post7d") == 1).alias("positives"),
        F.count_if(F.col("activated_post7d") == 0).alias("negatives"),
        F.count_if(F.col("platform").isNull()).alias("nulls_platform"),
        F.count_if(F.col("os").isNull()).alias("nulls_os"),
    )
    s = s.select(
        "*",
        F.try_divide(F.col("positives").cast("double"), F.col("users")).alias("base_rate"),
        F.lit(n_features).alias("features"),
        windows.select("predictor_events").scalar().alias("predictor_events"),
        windows.select("outcome_events").scalar().alias("outcome_events"),
    )
    names = ["users", "positives", "negatives", "base_rate", "features", "nulls_platform", "nulls_os", "predictor_events", "outcome_events"]
    return s.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names])).alias("m")
    ).select("m.metric", "m.value")


def feature_distribution(ds: DataFrame, k: int = 5) -> DataFrame:
    """Top k platforms and OS values (null counts as a value) and every first-week depth."""
    total = ds.select(F.count(F.lit(1))).scalar()
    long = ds.select(
        F.explode(
            F.array(
                F.struct(F.lit("platform").alias("feature"), F.col("platform").alias("value")),
                F.struct(F.lit("os").alias("feature"), F.col("os").alias("value")),
                F.struct(F.lit("depth_score_7d").alias("feature"), F.col("depth_score_7d").cast("string").alias("value")),
            )
        ).alias("f")
    ).select("f.feature", "f.value")
    counts = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("users"))
    w = Window.partitionBy("feature").orderBy(F.col("users").desc(), F.col("value").asc_nulls_first())
    ranked = counts.withColumn("_r", F.row_number().over(w))
    kept = ranked.where((F.col("feature") == "depth_score_7d") | (F.col("_r") <= k))
    return kept.select("feature", "value", "users", F.try_divide(100.0 * F.col("users"), total).alias("pct"))


def feature_columns(vocabulary: Sequence[str]) -> list[str]:
    """The model feature order: base features, vocabulary counts, then the indicators."""
    return list(BASE_FEATURES) + [feature_name(e) for e in vocabulary] + list(INDICATORS)


def encode_features(ds: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Fixed indicator columns for platform and OS, and the ordered feature array."""
    plat = F.lower(F.trim(F.col("platform")))
    os_ = F.trim(F.col("os"))
    indicators = [F.coalesce((plat == lit).cast("int"), F.lit(0)).alias(name) for name, lit in PLATFORM_LEVELS]
    indicators += [F.coalesce((os_ == lit).cast("int"), F.lit(0)).alias(name) for name, lit in OS_LEVELS]
    with_ind = ds.select("*", *indicators)
    cols = feature_columns(vocabulary)
    return with_ind.select(
        "person_id",
        F.col("activated_post7d").cast("int").alias("label"),
        *INDICATORS,
        F.array(*[F.col(c).cast("double") for c in cols]).alias("features"),
    )
