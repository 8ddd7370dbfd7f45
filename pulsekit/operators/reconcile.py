"""Landed export files against the stored tables, value by value.

Every comparison is of sets, never of pairs of rows: a summary's fields become
(field, value) rows that are looked up among the stored ones, and samples
become one number each, gathered by slices of a workout on both sides and
intersected. Copies of stored rows fold before the shuffle, and files that
share a workout are compared with it one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsekit.operators.series import SLICE_SECONDS
from pulsekit.sources.exports import WORKOUT_COLUMNS, explode_samples, read_workouts
from pulsekit.sources.tables import WORKOUT_KEY

_COMPARED = [c for c in WORKOUT_COLUMNS if c not in (*WORKOUT_KEY, "source_file")]


def _fields(summaries: DataFrame, *names: str) -> DataFrame:
    """One row for each compared field of each summary, with its value as text."""
    def text(column: str) -> Column:
        value = F.col(column)
        return (value + F.lit(0.0) if dict(summaries.dtypes)[column] == "double" else value).cast("string")

    fields = F.array(*[F.struct(F.lit(i).alias("_field"), text(c).alias("_value")) for i, c in enumerate(_COMPARED)])
    return summaries.select(*names, F.inline(fields))


def _differing_fields(files: DataFrame, workouts: DataFrame) -> DataFrame:
    """Each file with a stored summary and the fields whose value no stored row has."""
    stored = _fields(workouts, *WORKOUT_KEY).distinct()
    own = _fields(files.join(workouts.select(*WORKOUT_KEY).distinct(), list(WORKOUT_KEY)), "source_file", *WORKOUT_KEY)
    same = [own[c].eqNullSafe(stored[c]) for c in (*WORKOUT_KEY, "_field", "_value")]
    found = own.join(stored.withColumn("_found", F.lit(True)), same, "left").select(
        own["source_file"], own["_field"], "_found")
    differing = F.array_sort(F.collect_list(F.when(F.col("_found").isNull(), F.col("_field"))))
    names = F.array(*[F.lit(c) for c in _COMPARED])
    return found.groupBy("source_file").agg(differing.alias("_differing")).select(
        "source_file", F.transform("_differing", lambda i: F.get(names, i)).alias("differing_fields"))


def _sliced(samples: DataFrame, *names: str) -> DataFrame:
    """The samples of each slice as a set of numbers: the second times 2^33, plus the reading or 2^32 for none."""
    second = F.pmod(F.col("elapsed_s"), F.lit(SLICE_SECONDS)).cast("long")
    reading = F.coalesce(F.col("hr_bpm").cast("long") + F.lit(1 << 31), F.lit(1 << 32))
    return samples.select(
        *names, F.floor(F.col("elapsed_s") / F.lit(SLICE_SECONDS)).alias("_slice"),
        (second * F.lit(1 << 33) + reading).alias("_sample"),
    ).groupBy(*names, "_slice").agg(F.collect_set("_sample").alias("_samples"))


def _seconds(numbers: str) -> Column:
    return F.transform(numbers, lambda n: F.shiftright(n, 33))


def reconcile_exports(parsed: DataFrame, workouts: DataFrame, samples: DataFrame) -> DataFrame:
    """One row per valid parsed file: what the stored tables hold of its workout.

    ``differing_fields`` names the summary fields whose value no stored
    summary of the workout has. Each sample is ``matching`` (stored with the
    same reading), ``changed`` (the second is stored, but only with others) or
    ``missing``.
    """
    files = read_workouts(parsed)
    keys = files.select(*WORKOUT_KEY).distinct()
    stored = _sliced(samples.join(keys, list(WORKOUT_KEY), "left_semi"), *WORKOUT_KEY)
    own = _sliced(explode_samples(parsed), "source_file", *WORKOUT_KEY).withColumnRenamed("_samples", "_own")
    compared = own.join(stored, [*WORKOUT_KEY, "_slice"], "left").select(
        "source_file", F.array_size("_own").alias("_n"),
        F.coalesce(F.array_size(F.array_intersect("_own", "_samples")), F.lit(0)).alias("_equal"),
        F.coalesce(F.array_size(F.array_intersect(_seconds("_own"), _seconds("_samples"))), F.lit(0)).alias("_stored"))
    counts = compared.groupBy("source_file").agg(
        F.sum("_n").alias("samples"), F.sum("_equal").alias("matching"),
        F.sum(F.col("_stored") - F.col("_equal")).alias("changed"),
        F.sum(F.col("_n") - F.col("_stored")).alias("missing"))
    return (
        files.select("source_file", *WORKOUT_KEY)
        .join(_differing_fields(files, workouts), "source_file", "left").join(counts, "source_file")
        .select("source_file", *WORKOUT_KEY, F.col("differing_fields").isNotNull().alias("summary_stored"),
                F.coalesce("differing_fields", F.array().cast("array<string>")).alias("differing_fields"),
                "samples", "matching", "changed", "missing"))
