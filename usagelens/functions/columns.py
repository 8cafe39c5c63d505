"""Reusable column expressions.

Everything here is a composition of built-in Spark SQL functions, so it stays inside
whole-stage code generation and needs no Python at execution time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from usagelens.config import (
    BUILDER,
    DAY_MICROS,
    DEPTH_SEGMENTS,
    EXPLORER,
    LIFECYCLE_EDGES,
    MISSING_TOKENS,
    OTHER_ZONE,
    POWER_USER,
    ZONES,
)

# Accepted text forms of an event time, all UTC:
#   YYYY-MM-DD HH:MM:SS[.f{1,6}][+00:00]   and   YYYY-MM-DDTHH:MM:SS[.f{1,6}]Z
TIMESTAMP_TEXT_FORM = (
    r"^\d{4}-\d{2}-\d{2}(?: \d{2}:\d{2}:\d{2}(?:\.\d{1,6})?(?:\+00:00)?"
    r"|T\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?Z)$"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc(c: str | Column) -> Column:
    """Parse event-time text as UTC; anything outside the accepted forms becomes null.

    The text is first checked against the accepted forms; a time without a zone gets
    ``Z`` appended, so the result never depends on the session time zone. The cast
    reads both separators and both zone spellings itself, and impossible dates (month
    13, February 30) give null through ``try_cast``.
    """
    text = _col(c)
    zoned = F.when(text.endswith("Z") | text.endswith("+00:00"), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(TIMESTAMP_TEXT_FORM), zoned.try_cast("timestamp"))


def clean_text(c: str | Column) -> Column:
    """Null for SQL null, empty-after-trim text and the missing tokens (any case); else unchanged."""
    text = _col(c)
    trimmed = F.lower(F.trim(text))
    return F.when(
        text.isNull() | (trimmed == "") | trimmed.isin(*MISSING_TOKENS), F.lit(None)
    ).otherwise(text)


def micros_between(later: str | Column, earlier: str | Column) -> Column:
    """Exact elapsed microseconds between two timestamps (null if either is null)."""
    return F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))


def fractional_days(micros: Column) -> Column:
    """Elapsed microseconds as fractional days of 86,400 s."""
    return micros / F.lit(float(DAY_MICROS))


def floor_days(micros: Column) -> Column:
    """Whole elapsed days, floored (also for negative spans), as a long."""
    day = F.lit(DAY_MICROS)
    return ((micros - F.pmod(micros, day)) / day).cast("long")


def month_start(ts: str | Column) -> Column:
    """First day of the UTC month of a timestamp, as a date (session zone must be UTC)."""
    return F.trunc(_col(ts), "MM")


def event_zone(event: str | Column, zones: Sequence[str] = ZONES) -> Column:
    """The first zone the event name starts with (case-sensitive), else ``other``."""
    name = _col(event)
    expr = None
    for zone in zones:
        cond = name.startswith(zone)
        expr = F.when(cond, F.lit(zone)) if expr is None else expr.when(cond, F.lit(zone))
    return expr.otherwise(F.lit(OTHER_ZONE)) if expr is not None else F.lit(OTHER_ZONE)


def depth_segment(score: str | Column) -> Column:
    """Explorer for 1 zone, Builder for 2-3, Power User for 4 or more; null otherwise."""
    s = _col(score)
    return (
        F.when(s == 1, F.lit(EXPLORER))
        .when(s.between(2, 3), F.lit(BUILDER))
        .when(s >= 4, F.lit(POWER_USER))
    )


def segment_order(segment: str | Column) -> Column:
    """1, 2, 3 for the depth segments in display order."""
    s = _col(segment)
    expr = None
    for i, label in enumerate(DEPTH_SEGMENTS, start=1):
        expr = F.when(s == label, F.lit(i)) if expr is None else expr.when(s == label, F.lit(i))
    return expr


def lifecycle_stage(days: str | Column, edges=LIFECYCLE_EDGES) -> Column:
    """Stage for whole days since last activity; null when negative, above 9999 or null."""
    d = _col(days)
    expr = None
    low = 0
    for upper, label in edges:
        cond = d.between(low, upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
        low = upper + 1
    return expr
