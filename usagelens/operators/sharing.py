"""Events for outside analysts: keyed pseudonyms instead of ids, and no rare attributes."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ATTRIBUTES = ("os", "country", "device")
_BLOCK = 64  # bytes that SHA-256 takes at once


def with_keys(rows: DataFrame, secret: bytes, ids: dict[str, str]) -> DataFrame:
    """Add a key column for each id column (``ids``: key name to id name): its HMAC-SHA-256 in hex.

    The secret enters as data, not as a literal, so plans and event logs don't show it.
    """
    key = (hashlib.sha256(secret).digest() if len(secret) > _BLOCK else secret).ljust(_BLOCK, b"\0")
    pads = [bytearray(b ^ mask for b in key) for mask in (0x36, 0x5C)]
    secrets = rows.sparkSession.createDataFrame([tuple(pads)], "inner binary, outer binary")
    inner, outer = (secrets.select(name).scalar() for name in secrets.columns)

    def keyed(name: str) -> Column:
        return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.col(name).cast("binary")), 256))), 256)

    return rows.withColumns({key: keyed(name) for key, name in ids.items()})


def attribute_groups(ev: DataFrame, min_persons: int) -> DataFrame:
    """Every combination of the attributes with its number of events and whether it is rare."""
    groups = ev.groupBy(*ATTRIBUTES).agg(F.count("*").alias("events"), F.countDistinct("person_id").alias("persons"))
    return groups.select(*ATTRIBUTES, "events", (F.col("persons") < min_persons).alias("rare"))


def shareable_events(ev: DataFrame, secret: bytes, min_persons: int = 5) -> DataFrame:
    """Every event with ids replaced by keys, and without attributes that few persons share.

    Operating system, country and device become null together where fewer than ``min_persons``
    persons have events with exactly that combination, null being a value like others.
    Combinations are joined back by size: Spark sends them to all tasks only while they are small.
    """
    groups = attribute_groups(ev, min_persons).where("not rare").select(*[F.col(c).alias(f"_{c}") for c in ATTRIBUTES])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ATTRIBUTES]
    # A combination that is not found leaves null in all three columns.
    kept = ev.drop("distinct_id", "inserted_at").join(groups, same, "left")
    return with_keys(kept, secret, {"person_key": "person_id", "session_key": "session_id"}).select(
        "uuid", "person_key", "session_key", "created_at", "ts", "event", "lib", *[F.col(f"_{c}").alias(c) for c in ATTRIBUTES], "credits"
    )


def attribute_loss(ev: DataFrame, min_persons: int = 5) -> DataFrame:
    """One row: events, and those that lose an attribute in :func:`shareable_events`."""
    lost = F.col("rare") & F.coalesce(*ATTRIBUTES).isNotNull()
    return attribute_groups(ev, min_persons).agg(
        F.coalesce(F.sum("events"), F.lit(0)).alias("events"),
        F.coalesce(F.sum(F.when(lost, F.col("events"))), F.lit(0)).alias("events_without_attributes"),
    )
