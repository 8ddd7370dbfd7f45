"""Results that are written for others to read: athletes' reports, thresholds, daily counts and cleaned curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsekit.operators import personal
from pulsekit.operators.series import MAX_GAP_S, clean_hr_series
from pulsekit.operators.zones import dated_zone_percentages
from pulsekit.session import stage
from pulsekit.sources.zones import ZoneScheme

_REPORT_LINE = "athlete string, line bigint, workout_date date, workout_id string, zone int, percentage double"


def report_lines(samples: DataFrame, scheme: ZoneScheme) -> DataFrame:
    """Zone shares of all workouts as numbered lines of their athlete's report.

    Lines run from the oldest workout to the newest, then by workout id and
    zone. They are numbered within a day, after the lines of all earlier days,
    so an account that many people share is never sorted in one task.
    """
    lines = dated_zone_percentages(samples, scheme)
    day = ["athlete", "workout_date"]
    earlier = Window.partitionBy("athlete").orderBy("workout_date").rowsBetween(Window.unboundedPreceding, -1)
    days = lines.groupBy(*day).agg(F.count(F.lit(1)).alias("_lines")).select(
        *day, F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_earlier"))
    in_day = F.row_number().over(Window.partitionBy(*day).orderBy("workout_id", "zone"))
    return lines.withColumn("_in_day", in_day).join(days, day).select(
        "athlete", (F.col("_earlier") + F.col("_in_day")).alias("line"), "workout_date", "workout_id", "zone",
        "percentage")


def write_athlete_reports(samples: DataFrame, scheme: ZoneScheme, target: str) -> DataFrame:
    """Write one report for each athlete to the new folder ``target`` and return all lines.

    A report is a subfolder of JSON lines, in order within and across its
    files as sorted by name. It is named ``report=`` and the MD5 sum of the
    athlete's name, since names may hold any character and may differ only in
    case, which some file systems ignore.
    """
    spark = samples.sparkSession
    lines = report_lines(samples, scheme).withColumn("report", F.md5(F.col("athlete").cast("binary")))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (lines.repartitionByRange(parts, "report", "line").sortWithinPartitions("report", "line")
     .write.mode("errorifexists").partitionBy("report").json(target))
    return read_athlete_reports(spark, target)


def read_athlete_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all reports that ``write_athlete_reports`` wrote to ``folder``."""
    return spark.read.schema(_REPORT_LINE).json(folder).drop("report")


def write_clean_hr_series(samples: DataFrame, target: str, max_gap_s: int = MAX_GAP_S) -> DataFrame:
    """Write the cleaned heart-rate curves as a new Parquet table at ``target`` and return it."""
    series = clean_hr_series(samples, max_gap_s)
    series.write.mode("errorifexists").parquet(target)
    return samples.sparkSession.read.schema(series.schema).parquet(target)


def write_personal_thresholds(samples: DataFrame, scheme: ZoneScheme, target: str) -> DataFrame:
    """Write each athlete's zone thresholds with their first valid day to the new table ``target``.

    Returns the seconds of each stored workout in each zone, by the thresholds
    in force on its day.
    """
    seconds = stage(personal.heart_rate_seconds(samples), "heart-rate-seconds")
    thresholds = personal.personal_thresholds(seconds, scheme)
    thresholds.write.mode("errorifexists").parquet(target)
    written = samples.sparkSession.read.schema(thresholds.schema).parquet(target)
    return personal.personal_zone_seconds(seconds, written, scheme)


def write_daily_heart_rates(samples: DataFrame, target: str) -> DataFrame:
    """Write how often each athlete had each heart rate on each day to the new table ``target`` and return it."""
    daily = personal.daily_heart_rates(personal.heart_rate_seconds(samples))
    daily.write.mode("errorifexists").parquet(target)
    return samples.sparkSession.read.schema(daily.schema).parquet(target)
