"""Lookups and summaries over the stored tables.

Deduplication of repeated workout rows is an aggregation on the workout key,
and per-athlete picks use ``min`` over a struct ordering instead of a window,
so a hot athlete is reduced map-side like any other and never lands whole in
one task. Only the top-n lookups rank rows, after the limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsekit.functions.columns import seconds_between
from pulsekit.sources.tables import WORKOUT_KEY


def _since_epoch(ts: Column) -> Column:
    """Seconds since 1970-01-01 00:00 of a wall-clock timestamp (no time zone)."""
    return seconds_between(F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0)), ts)


def resolve_workout(samples: DataFrame, athlete: str, workout_id: str | None = None) -> str | None:
    """``workout_id`` itself, or the athlete's smallest stored workout id (byte order)."""
    if workout_id is not None:
        return workout_id
    return samples.where(F.col("athlete") == F.lit(athlete)).agg(F.min("workout_id")).first()[0]


def samples_for_workout(samples: DataFrame, athlete: str, workout_id: str | None) -> DataFrame:
    """Every stored sample row of one workout, repeated rows included.

    The key values are bound as literals, so the equality filters reach the
    Parquet scan, where the statistics of files clustered by key skip the rest.
    """
    key = (F.col("athlete") == F.lit(athlete)) & (F.col("workout_id") == F.lit(workout_id))
    return samples.where(key).select("athlete", "workout_id", "elapsed_s", "hr_bpm", "sample_rate")


def preview_samples(samples: DataFrame, athlete: str, workout_id: str | None, n: int = 5) -> DataFrame:
    """The first ``n`` seconds of one workout, in time order, with a 1-based ``rank``."""
    top = (
        samples_for_workout(samples, athlete, workout_id)
        .orderBy("elapsed_s", F.col("hr_bpm").asc_nulls_first())
        .limit(n)
    )
    w = Window.orderBy("elapsed_s", F.col("hr_bpm").asc_nulls_first())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "elapsed_s", "hr_bpm")


def distinct_workouts(workouts: DataFrame) -> DataFrame:
    """One row per stored workout key; repeated rows collapse (partial aggregation)."""
    return workouts.groupBy(*WORKOUT_KEY).agg(
        F.max("start_ts").alias("start_ts"),
        F.min("sport").alias("sport"),
        F.max("duration_s").alias("duration_s"),
        F.max("calories").alias("calories"),
        F.max("distance_km").alias("distance_km"),
        F.min("workout_date").alias("workout_date"),
        F.min("source_file").alias("source_file"),
    )


def latest_workouts(workouts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most recently started workouts by timestamp, with a 1-based ``rank``.

    Ties go to the smaller athlete, then workout id. Ordering uses the
    timestamp, never the day-first id text.
    """
    order = [F.col("start_ts").desc(), F.col("athlete").asc(), F.col("workout_id").asc()]
    top = distinct_workouts(workouts).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "athlete", "workout_id", "start_ts", "sport",
    )


def latest_workout_per_athlete(workouts: DataFrame) -> DataFrame:
    """Each athlete's latest workout (ties: smaller id) and their count of workouts."""
    per_key = distinct_workouts(workouts)
    best = F.min(
        F.struct(
            (-_since_epoch(F.col("start_ts"))).alias("k"),
            F.col("workout_id"), F.col("start_ts"), F.col("sport"),
        )
    )
    agg = per_key.groupBy("athlete").agg(best.alias("_b"), F.count(F.lit(1)).alias("workouts"))
    return agg.select(
        "athlete",
        F.col("_b.workout_id").alias("workout_id"),
        F.col("_b.start_ts").alias("start_ts"),
        F.col("_b.sport").alias("sport"),
        "workouts",
    )


def workout_hr_summary(samples: DataFrame) -> DataFrame:
    """Per stored workout: rows, missing readings, min, max and mean heart rate."""
    return samples.groupBy(*WORKOUT_KEY).agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if(F.col("hr_bpm").isNull()).alias("missing"),
        F.min("hr_bpm").alias("min_hr_bpm"),
        F.max("hr_bpm").alias("max_hr_bpm"),
        F.avg("hr_bpm").alias("mean_hr_bpm"),
    )


def athlete_workout_totals(workouts: DataFrame) -> DataFrame:
    """Per athlete: distinct workouts, total duration and calories, first and last start."""
    per_key = distinct_workouts(workouts)
    return per_key.groupBy("athlete").agg(
        F.count(F.lit(1)).alias("workouts"),
        F.coalesce(F.sum("duration_s"), F.lit(0)).cast("long").alias("duration_s"),
        F.coalesce(F.sum("calories"), F.lit(0)).cast("long").alias("calories"),
        F.min("start_ts").alias("first_ts"),
        F.max("start_ts").alias("last_ts"),
    )


def athlete_weekly_volume(workouts: DataFrame) -> DataFrame:
    """Per athlete and week (the Monday of the workout date's ISO week): workouts and their totals.

    Each stored key counts once, with the same per-key values as
    ``athlete_workout_totals``, so the weeks of an athlete add up to that
    athlete's totals. Missing values count as zero.
    """
    per_key = distinct_workouts(workouts).withColumn(
        "week", F.date_trunc("week", F.col("workout_date")).cast("date")
    )
    return per_key.groupBy("athlete", "week").agg(
        F.count(F.lit(1)).alias("workouts"),
        F.coalesce(F.sum("duration_s"), F.lit(0)).cast("long").alias("duration_s"),
        F.coalesce(F.sum("distance_km"), F.lit(0.0)).alias("distance_km"),
        F.coalesce(F.sum("calories"), F.lit(0)).cast("long").alias("calories"),
    )


def shared_workout_ids(workouts: DataFrame) -> DataFrame:
    """Workout ids held by two or more distinct athletes."""
    pairs = workouts.select("workout_id", "athlete").distinct()
    return pairs.groupBy("workout_id").agg(F.count(F.lit(1)).alias("athletes")).where(F.col("athletes") >= 2)
