"""Samples are grouped by the second only where a workout holds a second twice."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pulsekit.operators import quality as Q
from pulsekit.sources.tables import SAMPLES_SCHEMA, WORKOUTS_SCHEMA

DAY = dt.date(2024, 3, 1)


def samples(spark, rows):
    """Rows of ``athlete``, ``elapsed_s`` and ``hr_bpm`` as stored samples."""
    names = SAMPLES_SCHEMA.fieldNames()
    known = [dict(athlete=a, workout_id="w", source_file="/f", workout_date=DAY, elapsed_s=s, hr_bpm=h) for a, s, h in rows]
    return spark.createDataFrame([tuple(row.get(c) for c in names) for row in known], SAMPLES_SCHEMA)


ROWS = [("once", s, 100 + s % 3) for s in range(130)] + [("twice", s, 90 + n) for s in range(70) for n in range(1 + (s == 65))] + [
    (None, 5, 80), (None, 5, None), ("null", None, 70), ("negative", -1, 60), ("negative", 63, 61)]


def test_a_stretch_of_seconds_is_one_row(spark):
    assert Q.seconds_by_stretch(samples(spark, ROWS)).where("athlete = 'once'").count() == 3


def test_only_workouts_with_repeats_are_grouped_by_the_second(spark):
    once, repeated = Q.split_by_repeats(samples(spark, ROWS))
    assert {r["athlete"] for r in once.collect()} == {"once", "negative"}
    assert {r["athlete"] for r in repeated.collect()} == {"twice", None, "null"}


def test_each_second_is_kept_once_with_its_smallest_reading(spark):
    stored = samples(spark, ROWS)
    expected = {}
    for athlete, second, hr in ROWS:
        if hr is not None:
            expected[athlete, second] = min(hr, expected.get((athlete, second), hr))
    for found in (Q.one_reading_per_second(stored), Q.dedupe_samples(stored)):
        rows = found.select("athlete", "elapsed_s", "hr_bpm").collect()
        assert len(rows) == len(expected) and {(r[0], r[1]): r[2] for r in rows} == expected
    copies = Q.duplicate_samples(stored).select("athlete", "elapsed_s", "copies", "distinct_values").collect()
    assert {tuple(r) for r in copies} == {("twice", 65, 2, 2), (None, 5, 2, 2)}
    assert Q.store_integrity_report(spark.createDataFrame([], WORKOUTS_SCHEMA), stored).first()["repeated_sample_rows"] == 2


def test_orphans_are_counted_before_summaries_are_joined(spark):
    found = Q.orphan_samples(samples(spark, ROWS), spark.createDataFrame([], WORKOUTS_SCHEMA))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" not in plan
    assert found.agg(F.sum("samples")).first()[0] == len(ROWS)
