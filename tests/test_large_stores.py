"""What a store of any size needs: few numbers in each shuffle and no step for each second."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from pulsekit.operators.copies import _curves
from pulsekit.operators.intervals import workout_intervals
from pulsekit.operators.keys import conflicting_exports
from pulsekit.operators.personal import daily_heart_rates, heart_rate_seconds, hr_quantile_trend
from pulsekit.operators.series import best_hr_efforts, clean_hr_series, readings_by_slice
from pulsekit.plans.ingest import Store
from pulsekit.sources.folder import _FILE, _empty_files
from pulsekit.streaming.daily_zones import DailyZoneImport

DDL = "athlete string, workout_id string, elapsed_s int, hr_bpm int, workout_date date"


def samples(spark, seconds=200):
    return spark.createDataFrame([("Ann", "A", s, 100 + s % 7, dt.date(2024, 1, 31)) for s in range(seconds)], DDL)


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_cleaning_sorts_no_single_readings(spark):
    assert "Window" not in plan(clean_hr_series(samples(spark)))


def test_efforts_sort_no_single_readings(spark):
    assert "Window" not in plan(best_hr_efforts(samples(spark)))


def test_a_second_is_shuffled_as_one_byte(spark):
    twice = samples(spark).unionAll(samples(spark)).coalesce(1)
    parts = [p for r in readings_by_slice(twice).collect() for p in r["_parts"]]
    assert [(p["_starts"], p["_lengths"], len(p["_rates"])) for p in parts] == [([0], [200], 200)]


def test_peaks_sort_no_single_readings(spark):
    assert "Window" not in plan(heart_rate_seconds(samples(spark)))


def test_daily_counts_gather_readings_as_numbers(spark):
    assert "collect_set" not in plan(daily_heart_rates(heart_rate_seconds(samples(spark))))


def test_levels_gather_counts_before_the_shuffle(spark):
    daily = daily_heart_rates(heart_rate_seconds(samples(spark)))
    assert "FlatMapGroupsInPandas" not in plan(hr_quantile_trend(daily))


def test_intervals_gather_curves_before_the_shuffle(spark):
    series = samples(spark).withColumn("hr_bpm", F.col("hr_bpm").cast("double"))
    assert "FlatMapGroupsInPandas" not in plan(workout_intervals(series))


def test_copies_gather_readings_as_numbers(spark):
    assert "collect_set" not in plan(_curves(samples(spark), 300))


def test_only_files_without_content_are_looked_up_one_by_one(spark, scratch_dir):
    for name, content in {"a b+ö.CSV": "", "full.CSV": "x", "other.CSV": "y"}.items():
        with open(os.path.join(scratch_dir, name), "w") as out:
            out.write(content)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(scratch_dir)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    class Counted:
        asked = 0

        def getFileStatus(self, file):
            self.asked += 1
            return files.getFileStatus(file)

    counted = Counted()
    found = _empty_files(spark.read.format("binaryFile").schema(_FILE).load(scratch_dir), counted)
    assert [f[0].rpartition("/")[2] for f in found] == ["a b+ö.CSV"] and counted.asked == 1
