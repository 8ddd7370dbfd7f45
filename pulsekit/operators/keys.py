"""Workout keys of landed exports: which file wins a key, which files lose.

A key is ``(athlete, workout_id)``. Among the valid files of one load that
share a key, one wins: by default the smallest path (byte order), or for a
stream the earliest arrival, ties by path. The pick is a ``min`` over a
struct in one hash aggregation on the key, so a key with many copies is
reduced map-side. Keys already in the stored table are found with an
anti-join against the stored keys, which are deduplicated first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.functions.columns import floor_seconds_between
from pulsekit.operators.quality import seconds_by_stretch
from pulsekit.sources.tables import WORKOUT_KEY

BY_PATH = "path"
BY_ARRIVAL = "arrival"


def _order_struct(order: str):
    if order == BY_PATH:
        return F.struct(F.col("source_file"))
    if order == BY_ARRIVAL:
        return F.struct(F.col("arrived_ts"), F.col("source_file"))
    raise ValueError(f"order must be {BY_PATH!r} or {BY_ARRIVAL!r}")


def key_winners(files: DataFrame, keys: Sequence[str] = WORKOUT_KEY, order: str = BY_PATH) -> DataFrame:
    """One row per key: ``keys..., source_file`` of the winning file."""
    keys = list(keys)
    best = F.min(_order_struct(order)).alias("_w")
    return files.groupBy(*keys).agg(best).select(*keys, F.col("_w.source_file").alias("source_file"))


def stored_keys(workouts: DataFrame, keys: Sequence[str] = WORKOUT_KEY) -> DataFrame:
    return workouts.select(*keys).distinct()


def new_workouts(read_workouts: DataFrame, stored: DataFrame, keys: Sequence[str] = WORKOUT_KEY,
                 order: str = BY_PATH) -> DataFrame:
    """For each key among the valid files and not yet stored, the file to load."""
    keys = list(keys)
    return key_winners(read_workouts, keys, order).join(stored_keys(stored, keys), keys, "left_anti")


def file_outcomes(read_workouts: DataFrame, stored: DataFrame, keys: Sequence[str] = WORKOUT_KEY,
                  order: str = BY_PATH) -> DataFrame:
    """Every valid file with ``is_winner`` and ``is_stored`` flags for its key."""
    keys = list(keys)
    winners = key_winners(read_workouts, keys, order).withColumnRenamed("source_file", "_winner")
    flagged = stored_keys(stored, keys).withColumn("is_stored", F.lit(True))
    return (
        read_workouts.join(winners, keys, "inner")
        .join(flagged, keys, "left")
        .withColumn("is_winner", F.col("source_file") == F.col("_winner"))
        .withColumn("is_stored", F.coalesce(F.col("is_stored"), F.lit(False)))
        .drop("_winner")
    )


def conflicting_exports(read_workouts: DataFrame, read_samples: DataFrame, workouts: DataFrame,
                        samples: DataFrame) -> DataFrame:
    """Valid files from which an import loads nothing: ``cause`` is ``stored`` or ``batch``.

    These are the files that lose their key to another one, and the winners
    whose summary and seconds the store holds already. A winner that still
    brings a single second has no row.
    """
    outcomes = file_outcomes(read_workouts, workouts)
    complete = outcomes.where("is_winner and is_stored").select("source_file")
    # Both sides as bits for each stretch of seconds, so that no join meets single samples.
    stretch = [*WORKOUT_KEY, "_part"]
    stored = seconds_by_stretch(samples).select(*stretch, F.col("_bits").alias("_stored"))
    own = seconds_by_stretch(read_samples, ["source_file", *WORKOUT_KEY]).join(complete, "source_file")
    lacking = F.col("_bits").bitwiseAND(F.bitwise_not(F.coalesce("_stored", F.lit(0)))) != 0
    bringing = own.join(stored, stretch, "left").where(lacking).select("source_file").distinct()
    losing = outcomes.where("is_stored or not is_winner").join(bringing, "source_file", "left_anti")
    return losing.select("source_file", *WORKOUT_KEY,
                         F.when(F.col("is_stored"), "stored").otherwise("batch").alias("cause"))


def export_arrival_lag(workouts_with_arrival: DataFrame) -> DataFrame:
    """Whole seconds from a workout's recorded end to its file's arrival (floor)."""
    end_ts = F.timestamp_add("SECOND", F.col("duration_s"), F.col("start_ts"))
    return workouts_with_arrival.select(
        "source_file", "athlete", "workout_id", end_ts.alias("end_ts"),
        floor_seconds_between(end_ts, F.col("arrived_ts")).alias("lag_s"),
    )
