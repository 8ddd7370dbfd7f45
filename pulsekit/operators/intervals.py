"""Steady stretches of effort and rest in a workout's heart-rate curve."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pulsekit.operators.series import arrays_of, gathered
from pulsekit.sources.tables import WORKOUT_KEY

# What another stretch must save in squared beats per minute, summed over its seconds.
PENALTY = 3000.0
MIN_LENGTH_S = 30

_INTERVAL = "athlete string, workout_id string, start_s int, end_s int, mean_hr_bpm double, effort boolean"


def cheapest_division(curve: np.ndarray, penalty: float, min_length: int) -> list[int]:
    """Where each segment of ``curve`` starts, so that squared distances to segment means plus penalties are least.

    For each second the cheapest division up to it is found from the cheapest
    ones up to earlier seconds. A segment has ``min_length`` seconds or more, so
    the starts for that many successive ends are all known before the first of
    them, and these ends are worked out together. A start that even without its
    penalty is no better than a division that ends at some second can't win once a
    segment from that second on is long enough, and is then left out.
    """
    n = len(curve)
    centred = curve - curve.mean()
    total, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred * centred))
    cost, start = np.zeros(n + 1), np.zeros(n + 1, np.int64)
    compared, beaten = np.zeros(0, np.int64), np.zeros(0, bool)
    for first in range(min_length, n + 1, min_length):
        ends = np.arange(first, min(first + min_length, n + 1))
        new = ends - min_length
        new = new[(new == 0) | (new >= min_length)]
        compared = np.concatenate([compared, new])
        length = ends[:, None] - compared
        costs = total[ends][:, None] - total[compared]
        costs *= costs
        costs /= np.maximum(length, 1)
        np.subtract(cost[compared] - squares[compared], costs, out=costs)
        costs[length < min_length] = np.inf
        best = costs.argmin(axis=1)
        least = costs[np.arange(len(ends)), best]
        cost[ends], start[ends] = least + squares[ends] + penalty, compared[best]
        # A start beaten at one of these ends may still win at the next ones, but at none after them.
        lost = (costs >= (least + penalty)[:, None]).any(axis=0)
        lost[len(compared) - len(new):] = False
        kept = np.append(~beaten, np.ones(len(new), bool))
        compared, beaten = compared[kept], lost[kept]
    found, end = [], n
    while end > 0:
        end = int(start[end])
        found.append(end)
    return found[::-1] or [0]


def workout_intervals(series: DataFrame, penalty: float = PENALTY, min_length_s: int = MIN_LENGTH_S) -> DataFrame:
    """Each workout's cleaned curve divided into segments of about the same heart rate.

    A segment has ``min_length_s`` successive seconds or more; a stretch of the
    curve shorter than that is one segment. ``effort`` tells whether its mean
    lies above that of the workout. A workout is divided in one task, which
    holds a few numbers for each of its seconds.
    """
    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for second, hr in zip(arrays_of(batch, "elapsed_s"), arrays_of(batch, "hr_bpm")):
                order = np.argsort(second, kind="stable")
                second, hr = second[order], hr[order]
                pieces = np.append(0, np.flatnonzero(np.diff(second) != 1) + 1)
                starts = np.concatenate([piece + np.array(cheapest_division(hr[piece:end], penalty, min_length_s))
                                         for piece, end in zip(pieces, np.append(pieces[1:], len(hr)))])
                ends = np.append(starts[1:], len(hr))
                # Rounded, so that equal means are equal whatever they were summed with.
                means = np.round(np.add.reduceat(hr, starts) / (ends - starts), 9)
                found.append((second[starts], second[ends - 1], means, means > np.round(hr.sum() / len(hr), 9)))
            row = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
            yield pa.RecordBatch.from_arrays([batch.column(c).take(row) for c in WORKOUT_KEY]
                                             + [pa.array(np.concatenate(c)) for c in zip(*found)],
                                             [*WORKOUT_KEY, "start_s", "end_s", "mean_hr_bpm", "effort"])

    return gathered(series, WORKOUT_KEY, ["elapsed_s", "hr_bpm"]).mapInArrow(divide, _INTERVAL)
