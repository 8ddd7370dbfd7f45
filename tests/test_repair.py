"""Repair of the stored tables: against the reference statement, when stopped at any write, and when repeated."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrameWriter

from pulsekit.operators.quality import dedupe_samples, dedupe_workouts
from pulsekit.plans import repair
from pulsekit.plans.ingest import Store
from pulsekit.plans.reference import reference_sql
from pulsekit.sources.tables import SAMPLES_SCHEMA, WORKOUTS_SCHEMA, Tables

from .compare import assert_same, normalised
from .conftest import table_dir

DAY = dt.date(2024, 1, 31)


def rows_of(df):
    return normalised(tuple(r) for r in df.collect())


def repeated_store(spark, folder):
    """A store of made-up rows: repeated seconds under one date and under two, repeated summaries, clean workouts."""
    def second(athlete, elapsed, hr, day=DAY, file="a.CSV"):
        return {"athlete": athlete, "workout_id": "A", "source_file": file, "workout_date": day, "elapsed_s": elapsed,
                "hr_bpm": hr}

    later = DAY + dt.timedelta(1)
    samples = [second("Ann", 0, 90), second("Ann", 0, 90), second("Ann", 1, None), second("Ann", 1, 91, later),
               second("Bob", 0, 80), second("Bob", 1, 81), second("Cyd", 0, 70, later), second("Cyd", 1, 70, later, "b"),
               second("Cyd", 1, 70, later, "a")]
    workouts = [{"athlete": a, "workout_id": "A", "workout_date": d, "source_file": f, "notes": n} for a, d, f, n in (
        ("Ann", DAY, "b", "x"), ("Ann", DAY, "a", "y"), ("Bob", DAY, "a", None), ("Dan", later, "a", None))]

    def table(rows, schema):
        return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)

    return Store(spark, folder).create(table(workouts, WORKOUTS_SCHEMA), table(samples, SAMPLES_SCHEMA))


def tables_of(store):
    return rows_of(store.samples()), rows_of(store.workouts())


def test_repair_of_given_tables(spark, scratch_dir):
    given = Tables(spark, table_dir("odd"))
    store = Store(spark, scratch_dir, base=given.root)
    assert assert_same(repair.repair_store(store), given.root, reference_sql("repair_store")) > 0
    assert rows_of(store.samples()) == rows_of(dedupe_samples(given.samples()))
    assert rows_of(store.workouts()) == rows_of(dedupe_workouts(given.workouts()))
    assert repair.repair_store(store).count() == 0


def test_a_repair_stopped_at_any_write_changes_nothing(spark, scratch_dir, monkeypatch):
    store = repeated_store(spark, scratch_dir)
    before = tables_of(store)
    clean = rows_of(dedupe_samples(store.samples())), rows_of(dedupe_workouts(store.workouts()))
    write, log = DataFrameWriter.parquet, repair.commit
    stopped_at = 0
    while True:
        writes = iter(range(stopped_at))

        def counted(call):
            def run(*args, **kwargs):
                if next(writes, None) is None:
                    raise InterruptedError("stopped")
                return call(*args, **kwargs)
            return run

        monkeypatch.setattr(DataFrameWriter, "parquet", counted(write))
        monkeypatch.setattr(repair, "commit", counted(log))
        try:
            report = repair.repair_store(store)
            break
        except InterruptedError:
            assert tables_of(store) == before
            stopped_at += 1
    assert stopped_at == 8
    monkeypatch.undo()
    assert tables_of(store) == clean
    later = DAY + dt.timedelta(1)
    assert {tuple(r) for r in report.collect()} == {
        ("hr_samples", DAY, 5, 3), ("hr_samples", later, 4, 3), ("hr_workouts", DAY, 3, 2)}


def test_rows_appended_after_a_repair_are_read_and_repaired(spark, scratch_dir):
    store = repeated_store(spark, scratch_dir)
    repair.repair_store(store)
    clean = tables_of(store)
    again = store.samples().where("athlete = 'Bob'").collect()
    store.append_samples(spark.createDataFrame(again, SAMPLES_SCHEMA))
    assert len(tables_of(store)[0]) == len(clean[0]) + 2
    assert [tuple(r) for r in repair.repair_store(store).collect()] == [("hr_samples", DAY, 5, 3)]
    assert tables_of(store) == clean
