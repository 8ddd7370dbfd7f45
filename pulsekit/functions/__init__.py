"""Column expressions built only from Spark's built-in functions."""

from pulsekit.functions.columns import (
    floor_seconds_between,
    hms_seconds,
    share_percent,
    strip_ws,
    workout_id,
)
from pulsekit.functions.csvtext import (
    csv_fields,
    csv_fields_tile,
    normalise_text,
    split_records,
    unquote,
)

__all__ = [
    "csv_fields",
    "csv_fields_tile",
    "floor_seconds_between",
    "hms_seconds",
    "normalise_text",
    "share_percent",
    "split_records",
    "strip_ws",
    "unquote",
    "workout_id",
]
