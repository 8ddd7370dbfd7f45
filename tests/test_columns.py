"""Rounding of shares and time differences, against exact arithmetic."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from pulsekit.functions.columns import floor_seconds_between, share_percent
from pulsekit.operators.lookups import latest_workout_per_athlete


def test_shares_round_exact_ties_to_even(spark):
    counts = [(69, 480), (23, 4000), (1, 32), (3, 32), (0, 7), (7, 7)]
    counts += [(part, whole) for whole in (480, 800, 4000, 999_983) for part in range(1, whole, max(1, whole // 97))]
    got = spark.createDataFrame(counts, "part long, whole long").select(share_percent(F.col("part"), F.col("whole")))
    assert [r[0] for r in got.collect()] == [round(Fraction(10_000 * part, whole)) / 100 for part, whole in counts]


@pytest.fixture()
def berlin(spark):
    """A session zone in which 02:00 to 03:00 on 31 March 2024 does not exist."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", zone)


def test_times_have_no_zone(berlin):
    start, end = dt.datetime(2024, 3, 31, 2, 30), dt.datetime(2024, 3, 31, 4, 0)
    rows = [(start, end), (end, start), (start, start + dt.timedelta(microseconds=-1)), (None, end)]
    df = berlin.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(floor_seconds_between(F.col("a"), F.col("b"))).collect()]
    assert got == [5400, -5400, -1, None]


def test_latest_workout_in_a_skipped_hour(berlin):
    day, times = dt.date(2024, 3, 31), (dt.datetime(2024, 3, 31, 2, 30), dt.datetime(2024, 3, 31, 3, 10))
    rows = [("Sam Doe", f"31-03-2024_0{t:%H%M}"[:17], t, "RUNNING", 60, 1, 1.0, day, "f") for t in times]
    workouts = berlin.createDataFrame(
        rows, "athlete string, workout_id string, start_ts timestamp_ntz, sport string, duration_s int, calories int,"
              " distance_km double, workout_date date, source_file string")
    assert latest_workout_per_athlete(workouts).first()["start_ts"] == times[1]
