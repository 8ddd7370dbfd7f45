"""Workouts that are stored twice under another start time or athlete name.

Two copies share a stretch of readings at some shift in time. Each curve leaves
marks: digests of stretches half as long as the shortest copy, chosen by their
content alone, so that curves with a common stretch have a mark in common
there. Joining the marks gives pairs and shifts, which are then compared second
by second. Equal curves are compared once, however many workouts have them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.functions.columns import floor_seconds_between
from pulsekit.operators.series import gathered
from pulsekit.session import stage
from pulsekit.sources.tables import WORKOUT_KEY

# Shortest stretch that makes two workouts copies, and how many different readings it must hold.
MIN_COMMON_S = 300
MIN_READINGS = 5

_NO_READING = -(1 << 31)
_MISSING = 1 << 32
_BASE = 0x9E3779B97F4A7C15

_CURVE = "athlete string, workout_id string, curve string, seconds array<int>, readings array<int>, marks array<struct<mark: long, at: int>>"


def _scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def curve_marks(seconds: np.ndarray, readings: np.ndarray, min_common_s: int) -> list[tuple[int, int]]:
    """Digest and first second of the stretches that stand for a curve.

    In each ``min_common_s`` successive seconds one stretch of half that length
    is marked: the one with the smallest digest, where lively stretches come
    before dull ones. Stretches with fewer than two changes are left out; of
    five readings in ``min_common_s`` seconds, some half has three at least.
    """
    length = (min_common_s + 1) // 2
    choices = min_common_s - length + 1
    found = []
    cuts = np.flatnonzero(np.diff(seconds) != 1) + 1
    for second, reading in zip(np.split(seconds, cuts), np.split(readings, cuts)):
        n = len(reading)
        if n < min_common_s:
            continue
        powers = np.cumprod(np.full(n, _BASE, np.uint64))
        inverse = np.cumprod(np.full(n, pow(_BASE, -1, 1 << 64), np.uint64))
        total = np.append(np.uint64(0), np.cumsum(_scrambled(reading.astype(np.int64).view(np.uint64)) * powers))
        digest = _scrambled((total[length:] - total[:-length]) * inverse[:n - length + 1])
        changed = np.append(0, np.cumsum(np.diff(reading) != 0))
        changes = changed[length - 1:] - changed[:n - length + 1]
        dullness = np.where(changes >= 8, 0, np.where(changes >= 2, 1, 2)).astype(np.uint64)
        rank = (digest >> np.uint64(2)) | (dullness << np.uint64(62))
        at = np.unique(np.lib.stride_tricks.sliding_window_view(rank, choices).argmin(axis=1) + np.arange(n - min_common_s + 1))
        found += [(int(digest[i].view(np.int64)), int(second[i])) for i in at if dullness[i] < 2]
    return found


def common_seconds(first: tuple, other: tuple, shift: int, min_common_s: int) -> int:
    """How many seconds agree at ``shift``; 0 unless the curves are copies there."""
    seconds, at, at_other = np.intersect1d(first[0] + shift, other[0], assume_unique=True, return_indices=True)
    reading = first[1][at]
    agree = reading == other[1][at_other]
    seconds, reading = seconds[agree], reading[agree]
    for part in np.split(reading, np.flatnonzero(np.diff(seconds) != 1) + 1):
        if len(part) >= min_common_s:
            different = np.zeros(len(part) - min_common_s + 1, np.int64)
            for value in np.unique(part[part != _NO_READING]):
                held = np.append(0, np.cumsum(part == value))
                different += held[min_common_s:] > held[:-min_common_s]
            if different.max() >= MIN_READINGS:
                return len(seconds)
    return 0


def _curves(samples: DataFrame, min_common_s: int) -> DataFrame:
    """Each workout's smallest reading by the second, a digest of that curve, and its marks."""
    def curves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from hashlib import sha256

        for batch in batches:
            rows = []
            for athlete, workout, numbers in zip(*(batch[c] for c in ("athlete", "workout_id", "_readings"))):
                numbers = np.sort(numbers, kind="stable")
                seconds = numbers >> 33
                first = np.append(True, seconds[1:] != seconds[:-1])
                seconds, readings = seconds[first].astype(np.int32), numbers[first] & ((1 << 33) - 1)
                readings = np.where(readings == _MISSING, _NO_READING, readings - (1 << 31)).astype(np.int32)
                digest = sha256(seconds.tobytes() + readings.tobytes()).hexdigest()
                rows.append((athlete, workout, digest, seconds, readings, curve_marks(seconds, readings, min_common_s)))
            yield pd.DataFrame(rows, columns=["athlete", "workout_id", "curve", "seconds", "readings", "marks"])

    # A second in the upper bits, then its reading, and a missing one after all others.
    reading = F.coalesce(F.col("hr_bpm").cast("long") + F.lit(1 << 31), F.lit(_MISSING))
    numbers = samples.where("elapsed_s is not null").select(
        *WORKOUT_KEY, (F.col("elapsed_s").cast("long") * F.lit(1 << 33) + reading).alias("_readings"))
    return gathered(numbers, WORKOUT_KEY, ["_readings"], distinct=True).mapInPandas(curves, _CURVE)


def _compared(pairs: DataFrame, curves: DataFrame, min_common_s: int) -> DataFrame:
    """Pairs of curves that are copies, with the lowest and highest shift at which most seconds agree."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for r in batch.itertuples():
                first, other = (r.seconds, r.readings), (r.other_seconds, r.other_readings)
                common = {int(s): common_seconds(first, other, int(s), min_common_s) for s in r.shifts}
                most = max(common.values())
                if most:
                    best = [s for s, n in common.items() if n == most]
                    rows.append((r.curve, r.other_curve, min(best), max(best), most))
            yield pd.DataFrame(rows, columns=["curve", "other_curve", "lowest", "highest", "common_s"])

    other = curves.toDF(*[f"other_{c}" for c in curves.columns])
    return pairs.join(curves, "curve").join(other, "other_curve").mapInPandas(
        compare, "curve string, other_curve string, lowest int, highest int, common_s long")


def copied_recordings(samples: DataFrame, workouts: DataFrame, min_common_s: int = MIN_COMMON_S) -> DataFrame:
    """Pairs of workouts that share ``min_common_s`` successive seconds of the same, not too dull, readings.

    Second ``t`` of the first workout, the smaller by athlete and id, is second
    ``t + shift_s`` of the other, and ``common_s`` seconds agree there.
    ``clock_shift_s`` is how much later the other one's clock puts the same
    moment, null if a summary is missing. A curve is one row, as long as its workout.
    """
    found = stage(_curves(samples, min_common_s), "curves")
    curves = found.select("curve", "seconds", "readings").dropDuplicates(["curve"])
    marks = found.select("curve", F.inline("marks")).distinct()
    other = marks.toDF("other_curve", "mark", "_at")
    shifted = marks.join(other, "mark").where("curve < other_curve").groupBy("curve", "other_curve").agg(
        F.collect_set(F.col("_at") - F.col("at")).alias("shifts"))
    repeated = found.groupBy("curve").count().where("count > 1").select(
        "curve", F.col("curve").alias("other_curve"), F.array(F.lit(0)).alias("shifts"))
    copies = stage(_compared(shifted.unionByName(repeated), curves, min_common_s), "copied-curves")

    starts = workouts.groupBy(*WORKOUT_KEY).agg(F.min("start_ts").alias("start"))
    members = found.select("curve", *WORKOUT_KEY).join(starts, list(WORKOUT_KEY), "left").select(
        "curve", F.struct(*WORKOUT_KEY, "start").alias("a"))
    pairs = copies.join(members, "curve").join(members.toDF("other_curve", "b"), "other_curve")
    a, b = (F.struct(*[F.col(f"{side}.{c}") for c in WORKOUT_KEY]) for side in "ab")
    pairs = pairs.where((F.col("curve") != F.col("other_curve")) | (a < b)).select(
        F.when(a < b, F.col("a")).otherwise(F.col("b")).alias("first"), F.when(a < b, F.col("b")).otherwise(F.col("a")).alias("other"),
        F.when(a < b, F.col("lowest")).otherwise(-F.col("highest")).alias("shift_s"), "common_s")
    return pairs.select(
        "first.athlete", "first.workout_id", F.col("other.athlete").alias("other_athlete"),
        F.col("other.workout_id").alias("other_workout_id"), "shift_s", "common_s",
        (floor_seconds_between(F.col("first.start"), F.col("other.start")) + F.col("shift_s")).alias("clock_shift_s"))
