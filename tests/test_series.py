"""Cleaned heart-rate curves and best efforts against plain-Python versions."""

from __future__ import annotations

import random

import pytest

from pulsekit.operators.series import best_hr_efforts, clean_hr_series

DDL = "athlete string, workout_id string, elapsed_s int, hr_bpm int"


def made_up_rows(seed: int) -> list[tuple]:
    """Invented seconds with repeats, dropouts, missing readings and strap artefacts."""
    rng = random.Random(seed)
    rows = []
    for athlete, workout in (("Ann", "A"), ("Ann", "B"), ("Bob", "A"), ("bob", "A")):
        for second in range(rng.randint(20, 90)):
            if rng.random() < 0.8:
                value = rng.choice([None, 0, 251, -4]) if rng.random() < 0.1 else rng.randint(90, 180)
                rows += [(athlete, workout, second, value)] * rng.randint(1, 2)
                if rng.random() < 0.1:
                    rows.append((athlete, workout, second, rng.randint(90, 180)))
    return rows


def plain_series(rows, max_gap_s):
    readings = {}
    for athlete, workout, second, hr in rows:
        if hr is not None and 1 <= hr <= 250:
            curve = readings.setdefault((athlete, workout), {})
            curve[second] = min(hr, curve.get(second, hr))
    out = {}
    for key, curve in readings.items():
        seconds = sorted(curve)
        for second in seconds:
            out[*key, second] = (float(curve[second]), True)
        for a, b in zip(seconds, seconds[1:]):
            if b - a - 1 <= max_gap_s:
                for s in range(a + 1, b):
                    out[*key, s] = (curve[a] + (curve[b] - curve[a]) * (s - a) / (b - a), False)
    return out


def plain_efforts(series, durations):
    best = {}
    for athlete, workout, start in series:
        for d in durations:
            values = [series.get((athlete, workout, s)) for s in range(start, start + d)]
            if None not in values:
                mean = sum(v for v, _ in values) / d
                best[athlete, d] = max(mean, best.get((athlete, d), 0))
    return best


@pytest.mark.parametrize("slice_seconds", [4, 16, 16384])
@pytest.mark.parametrize("seed", [1, 2])
def test_series_and_efforts_match_the_plain_version(spark, seed, slice_seconds):
    rows = made_up_rows(seed)
    samples = spark.createDataFrame(rows, DDL)
    for max_gap_s in (0, 2):
        expected = plain_series(rows, max_gap_s)
        got = clean_hr_series(samples, max_gap_s, slice_seconds).collect()
        assert len(got) == len(expected)
        for r in got:
            hr, measured = expected[r.athlete, r.workout_id, r.elapsed_s]
            assert (r.hr_bpm, r.measured) == (pytest.approx(hr), measured)
        durations = (1, 3, 7, 15)
        best = plain_efforts(expected, durations)
        efforts = best_hr_efforts(samples, durations, max_gap_s, slice_seconds).collect()
        assert {(r.athlete, r.duration_s): r.mean_hr_bpm for r in efforts} == pytest.approx(best)
        for r in efforts:
            values = [expected[r.athlete, r.workout_id, s][0] for s in range(r.start_s, r.start_s + r.duration_s)]
            assert sum(values) / r.duration_s == pytest.approx(r.mean_hr_bpm)


def test_short_dropouts_are_bridged_on_a_straight_line(spark):
    samples = spark.createDataFrame([("Ann", "A", 4, 100), ("Ann", "A", 7, 106), ("Ann", "A", 18, 90), ("Ann", "A", 30, 90)], DDL)
    got = [tuple(r)[2:] for r in clean_hr_series(samples).orderBy("elapsed_s").collect()]
    assert got[:4] == [(4, 100.0, True), (5, 102.0, False), (6, 104.0, False), (7, 106.0, True)]
    assert [s for s, _, _ in got] == [*range(4, 19), 30]


def test_no_readings_give_no_rows(spark):
    samples = spark.createDataFrame([("Ann", "A", 0, None), ("Ann", "A", 1, 0)], DDL)
    assert clean_hr_series(samples).count() == best_hr_efforts(samples).count() == 0
