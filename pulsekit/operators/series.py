"""Heart-rate curves by the second: repaired series and sustained efforts.

A workout's seconds are needed in order. They are cut into slices of
``SLICE_SECONDS``, so however long a workout is, a task holds one slice of it.
``readings_by_slice`` packs the readings of a slice: copies of a second fold
before the shuffle, which carries one byte for each second and a few numbers
for each stretch without a gap. Every later step works on a slice's arrays.

Steps that look back across the edge of a slice get the readings shortly
before it as well (``reach``), so no second pass has to join the slices again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsekit.sources.tables import WORKOUT_KEY

# About 4.5 hours, so most workouts are one slice.
SLICE_SECONDS = 16384

# Readings outside this range are artefacts of the strap.
LOWEST_HR_BPM, HIGHEST_HR_BPM = 1, 250

# Stands for a missing reading among packed ones; above all others, so that a copy with a reading comes first.
_NO_READING = 255

# Longest dropout, in seconds, that the cleaned series bridges.
MAX_GAP_S = 10

# Durations of the efforts from which zone thresholds are set: 1, 5, 20 and 60 minutes.
EFFORT_SECONDS = (60, 300, 1200, 3600)

# Slices whose rows are made at a time.
SLICES_AT_ONCE = 64

_SLICE = [*WORKOUT_KEY, "_slice"]


def gathered(rows: DataFrame, keys: Sequence[str], values: Sequence[str], distinct: bool = False) -> DataFrame:
    """One row for each key, with its ``values`` as arrays in the same order; the order itself is not fixed.

    Rows of a key that are stored together are gathered before the shuffle.
    ``distinct``, for a single column of values, folds copies there as well.
    """
    names = [*keys, *values]
    types = dict(rows.dtypes)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(list(keys), use_threads=False).aggregate(
                [(c, "distinct" if distinct else "list") for c in values])
            found = groups.select([*keys, *[f"{c}_{'distinct' if distinct else 'list'}" for c in values]])
            yield from found.rename_columns(names).to_batches()

    schema = ", ".join([f"{c} {types[c]}" for c in keys] + [f"{c} array<{types[c]}>" for c in values])
    parts = rows.select(*names).mapInArrow(gather, schema).groupBy(*keys).agg(
        F.collect_list(F.struct(*values)).alias("_parts"))
    return parts.select(*keys, *[F.flatten(f"_parts.{c}").alias(c) for c in values])


def arrays_of(batch: pa.RecordBatch, column: str) -> list[np.ndarray]:
    """The arrays of a column, one for each row."""
    lists = batch.column(column)
    return np.split(lists.flatten().to_numpy(zero_copy_only=False), np.cumsum(lists.value_lengths().to_numpy())[:-1])


def _packed(batch: pa.RecordBatch, slice_seconds: int, reach: int) -> pa.RecordBatch:
    """The rows of a batch with one row for each slice, as ``readings_by_slice`` packs them."""
    number = batch.column("_reading").to_numpy()
    second = number >> 8
    last = (second + reach) // slice_seconds
    copies = last - second // slice_seconds + 1
    row = np.repeat(np.arange(len(number)), copies)
    part = last[row] - (np.cumsum(copies)[row] - 1 - np.arange(len(row)))
    athlete, workout = (batch.column(c).dictionary_encode(null_encoding="encode") for c in WORKOUT_KEY)
    key = athlete.indices.to_numpy().astype(np.int64) * len(workout.dictionary) + workout.indices.to_numpy()
    place = key[row] * (part.max() - part.min() + 1) + part - part.min()

    order = np.lexsort((number[row], place))
    row, part, place = row[order], part[order], place[order]
    number, second = number[row], second[row]
    new = np.append(True, place[1:] != place[:-1])
    columns = {}
    if "day" in batch.schema.names:
        unknown = np.iinfo(np.int32).max
        days = batch.column("day").cast(pa.int32()).fill_null(unknown).to_numpy()
        least = np.minimum.reduceat(days[row], np.flatnonzero(new))
        columns["day"] = pa.array(least, mask=least == unknown)
    first = new | np.append(True, second[1:] != second[:-1])
    row, part, number, second, new = row[first], part[first], number[first], second[first], new[first]
    starts = np.flatnonzero(new)
    stretches = np.flatnonzero(new | np.append(True, second[1:] != second[:-1] + 1))
    lists = np.append(np.searchsorted(stretches, starts), len(stretches)).astype(np.int32)
    bounds = np.append(starts, len(number)).astype(np.int32)
    lengths = np.diff(np.append(stretches, len(number)))
    return pa.RecordBatch.from_pydict({
        **{c: batch.column(c).take(pa.array(row[starts])) for c in WORKOUT_KEY}, "_slice": part[starts], **columns,
        "_starts": pa.ListArray.from_arrays(lists, second[stretches].astype(np.int32)),
        "_lengths": pa.ListArray.from_arrays(lists, lengths.astype(np.int32)),
        "_rates": pa.Array.from_buffers(pa.binary(), len(starts), [
            None, pa.py_buffer(bounds), pa.py_buffer((number & 255).astype(np.uint8))])})


def readings_by_slice(samples: DataFrame, slice_seconds: int = SLICE_SECONDS, reach: int = 0, dated: bool = False) -> DataFrame:
    """The smallest plausible reading of each second, packed for each ``_slice`` of a workout; ``slices_of`` unpacks them.

    A reading also goes to each later slice that starts within ``reach``
    seconds after it. With ``dated``, ``day`` is the smallest ``workout_date``
    of a slice's rows, and rows without a reading count for it too; those
    without a second belong to the first slice.
    """
    plausible = F.col("hr_bpm").between(LOWEST_HR_BPM, HIGHEST_HR_BPM) & F.col("elapsed_s").isNotNull()
    second = F.coalesce(F.col("elapsed_s"), F.lit(0)).cast("long") * F.lit(256)
    reading = second + F.when(plausible, F.col("hr_bpm")).otherwise(F.lit(_NO_READING))
    days = [F.col("workout_date").alias("day")] if dated else []
    rows = (samples if dated else samples.where(plausible)).select(*WORKOUT_KEY, reading.alias("_reading"), *days)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield _packed(batch, slice_seconds, reach)

    packed = rows.mapInArrow(pack, "athlete string, workout_id string, _slice long, " + "day int, " * dated
                             + "_starts array<int>, _lengths array<int>, _rates binary")
    return packed.groupBy(*_SLICE).agg(F.collect_list(F.struct("_starts", "_lengths", "_rates")).alias("_parts"),
                                       *[F.min("day").alias("day") for _ in days])


def slices_of(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The number of each slice, its seconds in order and the smallest reading of each; for ``SLICES_AT_ONCE`` rows."""
    lists = batch.column("_parts")
    starts, lengths, rates = lists.flatten().flatten()
    lengths = lengths.flatten().to_numpy()
    row = np.repeat(np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()), pc.binary_length(rates).to_numpy())
    second = np.repeat(starts.flatten().to_numpy() - np.cumsum(lengths) + lengths, lengths) + np.arange(len(row))
    # A slice, a second and its reading as one number, so that one sort puts all of them in order.
    number = (row << 40) + ((second + (1 << 31)) << 8) + np.frombuffer(b"".join(rates.to_pylist()), np.uint8)
    number.sort(kind="stable")
    number = number[np.append(True, number[1:] >> 8 != number[:-1] >> 8)]
    number = number[number & 255 != _NO_READING]
    second, hr = (number >> 8 & (1 << 32) - 1) - (1 << 31), number & 255
    bounds = np.searchsorted(number, np.arange(len(lists) + 1) << 40)
    for slice_number, start, end in zip(batch.column("_slice").to_pylist(), bounds, bounds[1:]):
        yield slice_number, second[start:end], hr[start:end]


def from_slices(slices: DataFrame, work: Callable[[int, np.ndarray, np.ndarray], Sequence[np.ndarray]],
                columns: str) -> DataFrame:
    """Rows made from each slice, with the key of its workout.

    ``work`` takes the slice's number, its seconds in order and the smallest
    reading of each, and returns arrays of equal length for ``columns``.
    """
    names = [*WORKOUT_KEY, *[c.split()[0] for c in columns.split(",")]]

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICES_AT_ONCE):
                part = batch.slice(start, SLICES_AT_ONCE)
                made = [work(*found) for found in slices_of(part)]
                row = pa.array(np.repeat(np.arange(len(made)), [len(m[0]) for m in made]))
                yield pa.RecordBatch.from_arrays(
                    [part.column(c).take(row) for c in WORKOUT_KEY] + [pa.array(np.concatenate(c)) for c in zip(*made)], names)

    return slices.mapInArrow(make, f"athlete string, workout_id string, {columns}")


def bridged(second: np.ndarray, hr: np.ndarray, max_gap_s: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Seconds and heart rates with short dropouts filled, and the position of the reading that each leads up to."""
    step = np.diff(second, prepend=second[0] - 1)
    rows = np.where(step <= max_gap_s + 1, step, 1)
    reading = np.repeat(np.arange(len(second)), rows)
    left = np.cumsum(rows)[reading] - 1 - np.arange(len(reading))
    rise = np.diff(hr, prepend=hr[0])
    between = (hr - rise)[reading] + rise[reading] * (step[reading] - left) / step[reading]
    return second[reading] - left, np.where(left == 0, hr[reading], between), reading


def unbroken(second: np.ndarray, length: int) -> np.ndarray:
    """Positions at which ``length`` successive seconds start."""
    return np.flatnonzero(second[length - 1:] - second[:max(len(second) - length + 1, 0)] == length - 1)


def lowest_of(values: np.ndarray, length: int) -> np.ndarray:
    """The smallest of each ``length`` successive values."""
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        values, covered = np.minimum(values[:-step], values[step:]), covered + step
    return values


def clean_hr_series(samples: DataFrame, max_gap_s: int = MAX_GAP_S, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Each workout's heart-rate curve, one row a second, without repeats and artefacts.

    A second's reading is its smallest plausible one. Dropouts of up to
    ``max_gap_s`` seconds between two readings are bridged by a straight line
    (``measured`` is false there); longer ones stay open.
    """
    def clean(number: int, second: np.ndarray, hr: np.ndarray) -> tuple[np.ndarray, ...]:
        elapsed, curve, reading = bridged(second, hr, max_gap_s)
        own = second[reading] // slice_seconds == number
        return elapsed[own].astype(np.int32), curve[own], (elapsed == second[reading])[own]

    return from_slices(readings_by_slice(samples, slice_seconds, reach=max_gap_s + 1), clean,
                       "elapsed_s int, hr_bpm double, measured boolean")


def best_hr_efforts(samples: DataFrame, durations: Sequence[int] = EFFORT_SECONDS, max_gap_s: int = MAX_GAP_S,
                    slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Each athlete's highest mean heart rate over every duration, and an effort that reached it.

    An effort is a stretch of successive seconds of the cleaned series. Its sum
    is the difference of two running sums, so a long effort costs no more than
    a short one. Means are rounded to a billionth, which makes equal means
    equal whatever they were summed with.
    """
    def efforts(number: int, second: np.ndarray, hr: np.ndarray) -> tuple[np.ndarray, ...]:
        elapsed, curve, _ = bridged(second, hr, max_gap_s)
        total = np.append(0.0, np.cumsum(curve))
        best = []
        for duration in durations:
            starts = unbroken(elapsed, duration)
            if len(starts):
                means = np.round((total[starts + duration] - total[starts]) / duration, 9)
                last = len(means) - 1 - means[::-1].argmax()
                best.append((duration, means[last], elapsed[starts[last]]))
        found = np.array(best, np.float64).reshape(-1, 3)
        return found[:, 0].astype(np.int32), found[:, 1], found[:, 2].astype(np.int32)

    # Reaches past the start of any effort that ends in the slice or in a dropout bridged at its edge.
    slices = readings_by_slice(samples, slice_seconds, reach=max(durations) + 2 * (max_gap_s + 1))
    best = from_slices(slices, efforts, "duration_s int, mean_hr_bpm double, start_s int").groupBy("athlete", "duration_s").agg(
        F.max(F.struct("mean_hr_bpm", "workout_id", "start_s")).alias("_best"))
    return best.select("athlete", "duration_s", "_best.mean_hr_bpm", "_best.workout_id", "_best.start_s")
