"""Personal thresholds and heart-rate levels against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from pulsekit.operators import personal as P
from pulsekit.sources.zones import validate_zone_rows

DDL = "athlete string, workout_id string, workout_date date, elapsed_s int, hr_bpm int"
ZONES = validate_zone_rows([(1, 148), (2, 163), (3, 176), (4, 180), (5, 200)])
DAY = dt.date(2024, 1, 31)


def made_up_rows(seed):
    """Invented workouts on some days, with repeats, dropouts, artefacts and a second stored under a later date."""
    rng = random.Random(seed)
    rows = []
    for athlete in ("Ann", "Bob"):
        for workout in range(12):
            day, hr = DAY + dt.timedelta(rng.randrange(60)), rng.randint(80, 180)
            for second in range(rng.randint(5, 40)):
                hr = max(60, min(250, hr + rng.randint(-4, 4)))
                value = rng.choice([None, 0, 251]) if rng.random() < 0.05 else hr
                rows += [(athlete, f"{workout}", day, second, value)] * rng.randint(1, 2)
            rows.append((athlete, f"{workout}", day + dt.timedelta(3), 0, 240))
    return rows


def plain_readings(rows):
    days, readings = {}, {}
    for athlete, workout, day, second, hr in rows:
        key = athlete, workout
        days[key] = min(day, days.get(key, day))
        if hr is not None and 1 <= hr <= 250:
            curve = readings.setdefault(key, {})
            curve[second] = min(hr, curve.get(second, hr))
    return days, readings


@pytest.mark.parametrize("slice_seconds", [7, 16384])
@pytest.mark.parametrize("seed", [1, 2])
def test_personal_zones_match_the_plain_version(spark, seed, slice_seconds):
    rows, held_s = made_up_rows(seed), 5
    days, readings = plain_readings(rows)
    held = {k: max((min(c[s + i] for i in range(held_s)) for s in c if all(s + i in c for i in range(held_s))), default=None)
            for k, c in readings.items()}
    expected = Counter()
    for key, curve in readings.items():
        peak = max((h for k, h in held.items() if h and k[0] == key[0] and days[k] < days[key]), default=None)
        for hr in curve.values():
            zone = next((z for z, upper in ZONES.zones if hr * 200 < upper * (peak or 200)), ZONES.top)
            expected[*key, zone, peak] += 1
    seconds = P.heart_rate_seconds(spark.createDataFrame(rows, DDL), held_s, slice_seconds)
    found = P.personal_zone_seconds(seconds, P.personal_thresholds(seconds, ZONES), ZONES).collect()
    assert {(r.athlete, r.workout_id, r.zone, r.peak_bpm): r.seconds for r in found} == expected


def test_a_workout_is_one_row_dated_by_all_its_samples(spark):
    rows = [("Ann", "a", DAY, s, 100 + s % 2) for s in range(10)] + [("Ann", "a", DAY - dt.timedelta(1), 900, None)]
    found = P.heart_rate_seconds(spark.createDataFrame(rows, DDL), 5, 50).collect()
    assert [(r.day, r.held_bpm, sorted(map(tuple, r.counts))) for r in found] == [
        (DAY - dt.timedelta(1), 100, [(100, 5), (101, 5)])]


def test_thresholds_change_the_day_after_a_higher_peak(spark):
    rows = [("Ann", str(d), DAY + dt.timedelta(d), s, hr) for d, hr in ((0, 150), (1, 140), (5, 160)) for s in range(60)]
    thresholds = P.personal_thresholds(P.heart_rate_seconds(spark.createDataFrame(rows, DDL)), ZONES)
    found = {(r.valid_from - DAY).days: (r.peak_bpm, r.upper_bpm) for r in thresholds.where("zone = 1").collect()}
    assert found == {0: (None, 148.0), 1: (150, 111.0), 6: (160, 118.4)}
    assert thresholds.count() == 15


@pytest.mark.parametrize("seed", [1, 2])
def test_levels_match_the_plain_version(spark, seed):
    rows = made_up_rows(seed)
    days, readings = plain_readings(rows)
    daily = P.daily_heart_rates(P.heart_rate_seconds(spark.createDataFrame(rows, DDL)))
    expected = set()
    for athlete, day in {(k[0], days[k]) for k in readings}:
        window = sorted(hr for k, c in readings.items() for hr in c.values()
                        if k[0] == athlete and 0 <= (day - days[k]).days < 10)
        for percent in (0, 50, 95, 100):
            rank = max(1, -(-percent * len(window) // 100))
            expected.add((athlete, day, percent, window[rank - 1], len(window)))
    assert {tuple(r) for r in P.hr_quantile_trend(daily, 10, (0, 50, 95, 100)).collect()} == expected


def test_a_level_is_a_measured_rate(spark):
    rows = [("Ann", "a", DAY, s, hr) for s, hr in enumerate((130, 100, 120, 110))]
    daily = P.daily_heart_rates(P.heart_rate_seconds(spark.createDataFrame(rows, DDL)))
    assert {(r.percent, r.hr_bpm) for r in P.hr_quantile_trend(daily).collect()} == {(50, 110), (95, 130)}
