"""The stored tables and where they live.

A table folder holds ``hr_exports.parquet`` (landed files), ``hr_workouts.parquet``
(one summary row per imported workout), ``hr_samples.parquet`` (one row per
second, partitioned by ``workout_date`` when written by this library) and
``hr_zones.parquet`` (zone thresholds). Each name may be a single Parquet file
or a folder of them. Reads always pass an explicit schema, so no inference job
runs over the files and columns are matched by name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

EXPORTS = "hr_exports"
WORKOUTS = "hr_workouts"
SAMPLES = "hr_samples"
ZONES = "hr_zones"

EXPORTS_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("arrived_ts", T.TimestampNTZType()),
        T.StructField("content", T.StringType()),
    ]
)

WORKOUTS_SCHEMA = T.StructType(
    [
        T.StructField("athlete", T.StringType()),
        T.StructField("sport", T.StringType()),
        T.StructField("workout_date", T.DateType()),
        T.StructField("start_ts", T.TimestampNTZType()),
        T.StructField("duration_s", T.IntegerType()),
        T.StructField("distance_km", T.DoubleType()),
        T.StructField("avg_hr_bpm", T.IntegerType()),
        T.StructField("avg_speed_kmh", T.DoubleType()),
        T.StructField("max_speed_kmh", T.DoubleType()),
        T.StructField("avg_pace", T.StringType()),
        T.StructField("max_pace", T.StringType()),
        T.StructField("calories", T.IntegerType()),
        T.StructField("fat_calories_pct", T.DoubleType()),
        T.StructField("avg_cadence_rpm", T.DoubleType()),
        T.StructField("avg_stride_cm", T.DoubleType()),
        T.StructField("running_index", T.DoubleType()),
        T.StructField("training_load", T.DoubleType()),
        T.StructField("ascent_m", T.DoubleType()),
        T.StructField("descent_m", T.DoubleType()),
        T.StructField("avg_power_w", T.DoubleType()),
        T.StructField("max_power_w", T.DoubleType()),
        T.StructField("notes", T.StringType()),
        T.StructField("height_cm", T.DoubleType()),
        T.StructField("weight_kg", T.DoubleType()),
        T.StructField("hr_max", T.IntegerType()),
        T.StructField("hr_sit", T.IntegerType()),
        T.StructField("vo2max", T.IntegerType()),
        T.StructField("workout_id", T.StringType()),
        T.StructField("source_file", T.StringType()),
    ]
)

SAMPLES_SCHEMA = T.StructType(
    [
        T.StructField("athlete", T.StringType()),
        T.StructField("workout_id", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("workout_date", T.DateType()),
        T.StructField("elapsed_s", T.IntegerType()),
        T.StructField("hr_bpm", T.IntegerType()),
        T.StructField("sample_rate", T.IntegerType()),
        T.StructField("speed_kmh", T.DoubleType()),
        T.StructField("pace", T.StringType()),
        T.StructField("cadence", T.DoubleType()),
        T.StructField("altitude_m", T.DoubleType()),
        T.StructField("stride_m", T.DoubleType()),
        T.StructField("distance_m", T.DoubleType()),
        T.StructField("temperature_c", T.DoubleType()),
        T.StructField("power_w", T.DoubleType()),
    ]
)

ZONES_SCHEMA = T.StructType(
    [T.StructField("zone", T.IntegerType()), T.StructField("upper_bpm", T.IntegerType())]
)

SCHEMAS = {EXPORTS: EXPORTS_SCHEMA, WORKOUTS: WORKOUTS_SCHEMA, SAMPLES: SAMPLES_SCHEMA, ZONES: ZONES_SCHEMA}

WORKOUT_KEY = ("athlete", "workout_id")
SAMPLE_KEY = ("athlete", "workout_id", "elapsed_s")


@dataclass(frozen=True)
class Tables:
    """A folder of the four tables, read with fixed schemas."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        schema = SCHEMAS[name]
        return self.spark.read.schema(schema).parquet(self.path(name)).select(*schema.fieldNames())

    def exports(self) -> DataFrame:
        return self.read(EXPORTS)

    def workouts(self) -> DataFrame:
        return self.read(WORKOUTS)

    def samples(self) -> DataFrame:
        return self.read(SAMPLES)

    def zones(self) -> DataFrame:
        return self.read(ZONES)


def register_views(spark: SparkSession, tables_dir: str, prefix: str = "") -> list[str]:
    """Register the four tables of a folder as temporary views for ``spark.sql``.

    Views are named after the tables (``hr_samples``...), optionally with a
    prefix; returns the view names.
    """
    tables = Tables(spark, tables_dir)
    names = []
    for name in SCHEMAS:
        view = f"{prefix}{name}"
        tables.read(name).createOrReplaceTempView(view)
        names.append(view)
    return names
