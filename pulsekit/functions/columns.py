"""Scalar column helpers: clocks, keys, rounding and time differences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space, Unicode-aware (as Python's str.strip).
_EDGE_WS = r"(?U)^\s+|\s+$"


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space; ``trim`` alone would leave tabs."""
    return F.regexp_replace(c, _EDGE_WS, "")


def hms_seconds(c: Column) -> Column:
    """Seconds in an already validated ``HH:mm:ss`` text (hours may pass 23)."""
    return (
        F.substring(c, 1, 2).cast("int") * 3600
        + F.substring(c, 4, 2).cast("int") * 60
        + F.substring(c, 7, 2).cast("int")
    ).cast("int")


def workout_id(date_text: Column, start_text: Column) -> Column:
    """Day-first date, ``_``, then the start time without colons: ``31-01-2024_070000``.

    ``concat`` (not ``concat_ws``) keeps a missing part visible as a null key.
    """
    return F.concat(strip_ws(date_text), F.lit("_"), strip_ws(F.replace(start_text, F.lit(":"), F.lit(""))))


def share_percent(part: Column, whole: Column) -> Column:
    """``part`` of ``whole`` in percent, both counts, rounded to two decimals with ties to even.

    The hundredths are one division of whole numbers, so an exact tie is still
    one when it is rounded.
    """
    return F.rint((part.cast("long") * 10_000).cast("double") / whole.cast("double")) / 100.0


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end``, exact to the microsecond.

    The difference of two wall-clock times is taken as it is; functions that
    count units between them would go through the session's time zone.
    """
    gap = end - start
    days, hours, minutes, seconds = (F.extract(F.lit(part), gap) for part in ("DAY", "HOUR", "MINUTE", "SECOND"))
    return days.cast("long") * 86_400 + hours.cast("long") * 3600 + minutes.cast("long") * 60 + seconds


def floor_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down (negative if ``end`` is earlier)."""
    return F.floor(seconds_between(start, end)).cast("long")
