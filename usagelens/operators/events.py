"""Raw export to canonical events: parsing, cleaning, de-duplication, zones and windows.

The canonical event table has one row per ``uuid`` and the columns

    uuid, person_id, distinct_id, created_at, ts, event, lib, os, country, device,
    session_id, credits, inserted_at

and is what every user-level analysis reads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelens.config import DEFAULT, AnalysisConfig
from usagelens.functions.columns import (
    clean_text,
    event_zone,
    fractional_days,
    micros_between,
    parse_utc,
)

CANONICAL_COLUMNS: tuple[str, ...] = (
    "uuid",
    "person_id",
    "distinct_id",
    "created_at",
    "ts",
    "event",
    "lib",
    "os",
    "country",
    "device",
    "session_id",
    "credits",
    "inserted_at",
)

# Canonical column <- raw telemetry column, for the cleaned text dimensions.
TEXT_DIMENSIONS: tuple[tuple[str, str], ...] = (
    ("person_id", "person_id"),
    ("distinct_id", "distinct_id"),
    ("lib", "prop_lib"),
    ("os", "prop_os"),
    ("country", "prop_geoip_country_code"),
    ("device", "prop_device_type"),
    ("session_id", "prop_session_id"),
)


# What canonical events are made of, in the raw export.
RAW_COLUMNS: tuple[str, ...] = (
    "uuid",
    "event",
    "timestamp",
    "created_at",
    "inserted_at",
    "prop_credits_used",
    *(raw for _, raw in TEXT_DIMENSIONS),
)


def _as_timestamp(raw: DataFrame, name: str):
    """Parse a text time column; a column that is already a timestamp passes through."""
    if isinstance(raw.schema[name].dataType, (T.TimestampType, T.TimestampNTZType)):
        return F.col(name).cast("timestamp")
    return parse_utc(name)


def parse_event_times(raw: DataFrame) -> DataFrame:
    """Every raw row (repeats included) with its text times parsed as UTC timestamps."""
    return raw.select(
        "uuid",
        "inserted_at",
        _as_timestamp(raw, "timestamp").alias("ts"),
        _as_timestamp(raw, "created_at").alias("created_at"),
        _as_timestamp(raw, "prop_sent_at").alias("sent_at"),
    )


def clean_events(raw: DataFrame) -> DataFrame:
    """Row-wise cleaning of the raw export into canonical columns (no de-duplication).

    Text dimensions lose missing tokens, times are parsed, ``credits`` is
    ``prop_credits_used``. Rows keep their ``inserted_at``; rows without a usable person
    are still present (``person_id`` null) so callers can count or quarantine them.
    """
    cols = {canon: clean_text(src).alias(canon) for canon, src in TEXT_DIMENSIONS}
    return raw.select(
        F.col("uuid"),
        cols["person_id"],
        cols["distinct_id"],
        _as_timestamp(raw, "created_at").alias("created_at"),
        _as_timestamp(raw, "timestamp").alias("ts"),
        F.col("event"),
        cols["lib"],
        cols["os"],
        cols["country"],
        cols["device"],
        cols["session_id"],
        F.col("prop_credits_used").cast("double").alias("credits"),
        F.col("inserted_at"),
    )


def copy_order(columns: Sequence[str]) -> Column:
    """Sort key among the copies of a uuid: the earliest ``inserted_at``, then the other columns.

    Nulls come last. The key holds every value, so its minimum is one whole copy.
    """
    ordered = ["inserted_at", *[c for c in columns if c not in ("uuid", "inserted_at")]]
    return F.struct(*[part for c in ordered for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])


def dedupe_by_uuid(rows: DataFrame) -> DataFrame:
    """One row per uuid: the whole copy that comes first by :func:`copy_order`.

    Rows are shuffled by uuid before grouping; combining earlier would sort every map output
    to merge the rare copies. uuids are near-unique, so no key is hot. All columns take part
    in the choice, so every branch of a plan needs the same shuffle and Spark runs it once.
    """
    first = rows.repartition("uuid").groupBy("uuid").agg(F.min(copy_order(rows.columns)).alias("_copy"))
    return first.select(*["uuid" if c == "uuid" else F.col(f"_copy.{c}") for c in rows.columns])


def normalize_events(raw: DataFrame) -> DataFrame:
    """The canonical event table: cleaned rows with a usable person, one per uuid."""
    cleaned = clean_events(raw).where(F.col("person_id").isNotNull())
    return dedupe_by_uuid(cleaned).select(*CANONICAL_COLUMNS)


def ingest_counts(cleaned: DataFrame, events: DataFrame) -> DataFrame:
    """Read, quarantined, duplicate and written row counts of one ingest.

    ``cleaned`` holds every row that was read and ``events`` one row for each uuid that is
    written. ``read = quarantined + duplicates + written``: quarantined rows have no usable
    person, duplicates are extra copies of a uuid that is written.
    """
    rows = cleaned.agg(F.count(F.lit(1)).alias("read"), F.count_if(F.col("person_id").isNull()).alias("quarantined"))
    both = rows.crossJoin(events.agg(F.count(F.lit(1)).alias("written")))
    return both.select("read", "quarantined", (F.col("read") - F.col("quarantined") - F.col("written")).alias("duplicates"), "written")


def event_zones(ev: DataFrame, cfg: AnalysisConfig = DEFAULT) -> DataFrame:
    return ev.select("uuid", "event", event_zone("event", cfg.zones).alias("zone"))


def signup_anchor(ev: DataFrame) -> DataFrame:
    """Each person's sign-up time: the earliest non-null ``created_at`` on their events."""
    return ev.groupBy("person_id").agg(F.min("created_at").alias("signup_dt"))


def with_signup(ev: DataFrame) -> DataFrame:
    """Events with their person's ``signup_dt`` and exact offset in microseconds.

    The anchor has one row per person, so every event meets one at most. A person with a
    large share of all events makes one partition of the join large; adaptive execution
    splits it, also where a per-person step follows (see ``session.ensure_utc``). It can do
    so only if both sides are shuffled for the join itself, hence the second join key.
    """
    code = F.crc32("person_id").alias("_code")
    joined = ev.select("*", code).join(signup_anchor(ev).select("*", code), ["person_id", "_code"], "left").drop("_code")
    return joined.withColumn("offset_us", micros_between("ts", "signup_dt"))


def days_from_signup(ev: DataFrame) -> DataFrame:
    joined = with_signup(ev)
    return joined.select(
        "uuid",
        "person_id",
        "ts",
        "signup_dt",
        fractional_days(F.col("offset_us")).alias("days_from_signup"),
    )


def window_label(offset_us, cfg: AnalysisConfig = DEFAULT):
    """predictor for offsets in [0, window], outcome above it, null otherwise."""
    w = F.lit(cfg.window_micros)
    return F.when((offset_us >= 0) & (offset_us <= w), F.lit("predictor")).when(
        offset_us > w, F.lit("outcome")
    )


def split_windows(ev: DataFrame, cfg: AnalysisConfig = DEFAULT) -> DataFrame:
    joined = with_signup(ev)
    return joined.select("uuid", "person_id", window_label(F.col("offset_us"), cfg).alias("window"))
