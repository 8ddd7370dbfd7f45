"""Zone thresholds and heart-rate levels that follow an athlete over time.

Samples are read once and reduced to the seconds at each heart rate of each
workout, one row with a few hundred numbers however long it is. Thresholds, zones and levels
all follow from these counts. What is put in order of time is one row for each
day of an athlete's calendar, never workouts or samples.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsekit.operators.series import (
    HIGHEST_HR_BPM, SLICE_SECONDS, SLICES_AT_ONCE, arrays_of, gathered, lowest_of, readings_by_slice, slices_of, unbroken)
from pulsekit.sources.tables import WORKOUT_KEY
from pulsekit.sources.zones import ZoneScheme

# Seconds for which a heart rate must last to count as a peak.
HELD_SECONDS = 60

# Days that a level looks back over, today included, and the percentages of readings it covers.
LEVEL_DAYS = 28
LEVEL_PERCENTS = (50, 95)


def heart_rate_seconds(samples: DataFrame, held_s: int = HELD_SECONDS, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """One row for each workout with its ``day``, its peak and its measured ``seconds`` at each ``hr_bpm``.

    A second's reading is its smallest plausible one, and a workout's day its
    smallest date. ``held_bpm`` is the highest rate that ``held_s`` successive
    seconds all reach, null if there are none. ``counts`` holds pairs of
    ``hr_bpm`` and ``seconds``; a rate may have several, which add up.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICES_AT_ONCE):
                part = batch.slice(start, SLICES_AT_ONCE)
                peaks, rates, seconds = [], [], []
                for number, second, hr in slices_of(part):
                    starts = unbroken(second, held_s)
                    peaks.append(int(lowest_of(hr, held_s)[starts].max()) if len(starts) else None)
                    counted = np.bincount(hr[second // slice_seconds == number])
                    rates.append(np.flatnonzero(counted))
                    seconds.append(counted[rates[-1]])
                bounds = np.cumsum([0, *map(len, rates)]).astype(np.int32)
                counts = pa.StructArray.from_arrays(
                    [pa.array(np.concatenate(c).astype(np.int32)) for c in (rates, seconds)], ["hr_bpm", "seconds"])
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(c) for c in (*WORKOUT_KEY, "day")], pa.array(peaks, pa.int32()),
                     pa.ListArray.from_arrays(bounds, counts)], [*WORKOUT_KEY, "day", "held_bpm", "counts"])

    slices = readings_by_slice(samples, slice_seconds, reach=held_s - 1, dated=True)
    workouts = slices.mapInArrow(count, "athlete string, workout_id string, day int, held_bpm int, "
                                 "counts array<struct<hr_bpm: int, seconds: int>>").groupBy(*WORKOUT_KEY).agg(
        F.date_from_unix_date(F.min("day")).alias("day"), F.max("held_bpm").alias("held_bpm"),
        F.flatten(F.collect_list("counts")).alias("counts"))
    return workouts.where(F.size("counts") > 0)


def _uppers(scheme: ZoneScheme, peak: Column) -> list[Column]:
    """Each zone's threshold in proportion to ``peak``, or as it is if that is null."""
    highest = F.lit(scheme.zones[-1][1])
    return [F.lit(upper) * F.coalesce(peak, highest) / highest for _, upper in scheme.zones]


def personal_thresholds(seconds: DataFrame, scheme: ZoneScheme) -> DataFrame:
    """Each athlete's zone thresholds (``zone``, ``upper_bpm``) with the first day on which they hold.

    They are those of ``scheme`` in proportion to ``peak_bpm``, the highest heart
    rate the athlete held on any earlier day. Until there is one, those of
    ``scheme`` hold, from the athlete's first day on. ``seconds`` comes from
    ``heart_rate_seconds``.
    """
    days = seconds.groupBy("athlete", "day").agg(F.max("held_bpm").alias("_held"))
    in_time = Window.partitionBy("athlete").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = days.select("athlete", "day", "_held", F.max("_held").over(in_time).alias("_peak"),
                        F.lag("day").over(Window.partitionBy("athlete").orderBy("day")).isNull().alias("_first"))
    start = F.when(F.col("_first"), F.struct(F.col("day").alias("valid_from"), F.lit(None).cast("int").alias("peak_bpm")))
    rise = F.when(F.col("_held") > F.coalesce("_peak", F.lit(0)), F.struct(
        F.date_add("day", 1).alias("valid_from"), F.col("_held").alias("peak_bpm")))
    changes = known.select("athlete", F.inline(F.filter(F.array(start, rise), lambda c: c.isNotNull())))
    zones = F.array(*[F.struct(F.lit(zone).alias("zone"), upper.alias("upper_bpm"))
                      for zone, upper in zip(scheme.labels, _uppers(scheme, F.col("peak_bpm")))])
    return changes.select("athlete", "valid_from", "peak_bpm", F.inline(zones))


def _in_force(days: DataFrame, changes: DataFrame) -> DataFrame:
    """Each athlete's ``day`` with the ``peak_bpm`` of the latest change that is valid by then."""
    events = changes.select("athlete", F.col("valid_from").alias("day"), F.lit(False).alias("_asked"),
                            F.struct("peak_bpm").alias("_change")).unionByName(
        days.select("athlete", "day", F.lit(True).alias("_asked")), allowMissingColumns=True)
    latest = F.last("_change", ignorenulls=True).over(Window.partitionBy("athlete").orderBy("day", "_asked"))
    return events.select("athlete", "day", "_asked", latest.alias("_change")).where("_asked").select(
        "athlete", "day", "_change.peak_bpm")


def personal_zone_seconds(seconds: DataFrame, thresholds: DataFrame, scheme: ZoneScheme) -> DataFrame:
    """Seconds of each workout in each zone, by the thresholds in force on its day."""
    changes = thresholds.where(F.col("zone") == scheme.top).select("athlete", "valid_from", "peak_bpm")
    dated = seconds.join(_in_force(seconds.select("athlete", "day").distinct(), changes), ["athlete", "day"])
    zone = F.lit(scheme.top)
    for label, upper in reversed(list(zip(scheme.labels[:-1], _uppers(scheme, F.col("peak_bpm"))))):
        zone = F.when(F.col("hr_bpm") < upper, label).otherwise(zone)
    counts = dated.select(*WORKOUT_KEY, "peak_bpm", F.inline("counts"))
    return counts.groupBy(*WORKOUT_KEY, zone.alias("zone")).agg(
        F.sum("seconds").alias("seconds"), F.first("peak_bpm").alias("peak_bpm"))


def daily_heart_rates(seconds: DataFrame) -> DataFrame:
    """How many ``readings`` each athlete has at each heart rate on each day; any period's levels follow from these."""
    # Workouts are sent to their day as single rows, not as one for each heart rate.
    counts = seconds.select("athlete", "day", "counts").repartition("athlete", "day").select("athlete", "day", F.inline("counts"))
    return counts.groupBy("athlete", "day", "hr_bpm").agg(F.sum("seconds").alias("readings"))


def hr_quantile_trend(daily: DataFrame, window_days: int = LEVEL_DAYS, percents: Sequence[int] = LEVEL_PERCENTS) -> DataFrame:
    """On each of an athlete's days with readings, the heart rate that ``percent`` of the latest readings don't exceed.

    The readings are those of that day and the ``window_days - 1`` days before
    it. ``hr_bpm`` is the smallest of them that covers the percentage. One task
    works on an athlete, with one row of counts for each day of their calendar.
    """
    def trend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for day, hr, readings in zip(*(arrays_of(batch, c) for c in ("_day", "hr_bpm", "readings"))):
                days, row = np.unique(day, return_inverse=True)
                table = np.zeros((len(days) + 1, HIGHEST_HR_BPM + 1), np.int64)
                table[row + 1, hr] = readings
                until = table.cumsum(axis=0)
                window = until[1:] - until[np.searchsorted(days, days - window_days + 1)]
                covered = window.cumsum(axis=1)
                total = covered[:, -1]
                found += [(days, np.full(len(days), percent, np.int32), total, (
                    (covered > 0) & (covered * 100 >= percent * total[:, None])).argmax(axis=1).astype(np.int32))
                    for percent in percents]
            row = np.repeat(np.arange(len(found)) // len(percents), [len(f[0]) for f in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column("athlete").take(pa.array(row)), *[pa.array(np.concatenate(c)) for c in zip(*found)]],
                ["athlete", "_day", "percent", "readings", "hr_bpm"])

    counts = daily.select("athlete", F.unix_date("day").alias("_day"), "hr_bpm", "readings")
    found = gathered(counts, ["athlete"], ["_day", "hr_bpm", "readings"]).mapInArrow(
        trend, "athlete string, _day int, percent int, readings long, hr_bpm int")
    return found.select("athlete", F.date_from_unix_date("_day").alias("day"), "percent", "hr_bpm", "readings")
