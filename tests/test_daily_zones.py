"""Daily zone totals kept by additions equal a full count of the store, however the files arrive."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from pulsekit.operators.zones import zone_counts
from pulsekit.plans.ingest import Store
from pulsekit.sources.tables import SAMPLE_KEY, Tables
from pulsekit.sources.zones import zone_scheme
from pulsekit.streaming.daily_zones import DailyZoneImport

from .conftest import table_dir

GIVEN = "sf0.001"


def full_count(store, scheme):
    seconds = store.samples().groupBy(*SAMPLE_KEY).agg(F.min("hr_bpm").alias("hr_bpm"), F.min("workout_date").alias("day"))
    return {tuple(r) for r in zone_counts(seconds, scheme, by=("athlete", "day"), count_col="seconds").collect()}


def test_totals_equal_a_full_count_after_each_batch_a_retry_and_a_stop(spark, scratch_dir, monkeypatch):
    given = Tables(spark, table_dir(GIVEN))
    scheme, exports = zone_scheme(given.zones()), given.exports()
    store = Store(spark, os.path.join(scratch_dir, "split"), base=given.root)
    step = DailyZoneImport(store, scheme)
    before = full_count(store, scheme)
    assert {tuple(r) for r in step.totals().collect()} == before
    arrived = sorted(r[0] for r in exports.select("arrived_ts").collect())
    middle = arrived[len(arrived) // 2]
    first, second = exports.where(F.col("arrived_ts") <= middle), exports.where(F.col("arrived_ts") > middle)

    step(first, 0)
    step(first, 0)
    after_first = full_count(store, scheme)
    assert {tuple(r) for r in step.totals().collect()} == after_first != before

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        def stop(*_):
            raise InterruptedError
        patched.setattr(Store, "append_samples", stop)
        step(second, 1)
    restarted = DailyZoneImport(store, scheme)
    restarted(second, 1)
    totals = {tuple(r) for r in restarted.totals().collect()}
    assert totals == full_count(store, scheme) != after_first

    whole = Store(spark, os.path.join(scratch_dir, "whole"), base=given.root)
    at_once = DailyZoneImport(whole, scheme)
    at_once(exports, 0)
    assert {tuple(r) for r in at_once.totals().collect()} == totals
