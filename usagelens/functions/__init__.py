"""Column expressions shared by the operators. All are built-in Spark SQL functions."""

from usagelens.functions.columns import (
    clean_text,
    depth_segment,
    event_zone,
    floor_days,
    fractional_days,
    lifecycle_stage,
    micros_between,
    month_start,
    parse_utc,
    segment_order,
)
