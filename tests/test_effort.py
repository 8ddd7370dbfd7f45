"""Percent-of-max zones, training impulse and weekly volume against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsekit.operators import effort as E
from pulsekit.operators import lookups as L

SAMPLE_DDL = "athlete string, workout_id string, elapsed_s int, hr_bpm int"
WORKOUT_DDL = (
    "athlete string, workout_id string, source_file string, sport string, workout_date date, "
    "start_ts timestamp_ntz, duration_s int, distance_km double, calories int, hr_max int, hr_sit int"
)

# Made-up athletes and workouts. "B" has two summary rows with different
# maxima (the smaller file name wins), "C" has samples but no summary, "D" has
# no maximum, "E" a maximum below its resting rate.
WORKOUTS = [
    ("Ann", "A", "a.CSV", 200, 60),
    ("Ann", "B", "b2.CSV", 150, 50),
    ("Ann", "B", "b1.CSV", 190, 50),
    ("Bob", "D", "d.CSV", None, 55),
    ("Bob", "E", "e.CSV", 60, 70),
]
SAMPLES = (
    [("Ann", "A", i, hr) for i, hr in enumerate(
        [99, 100, 119, 120, 139, 140, 159, 160, 179, 180, 200, 250, None, 30])]
    + [("Ann", "B", 0, 150), ("Ann", "B", 0, 150), ("Ann", "B", 0, 171), ("Ann", "B", 1, 95), ("Ann", "B", 2, None)]
    + [("Ann", "C", 0, 120), ("Bob", "D", 0, 120), ("Bob", "E", 0, 65), ("Bob", "E", 1, None)]
)


def _workout_rows():
    out = []
    for athlete, wid, src, hr_max, hr_sit in WORKOUTS:
        day = dt.date(2024, 1, 7)
        out.append((athlete, wid, src, "RUNNING", day, dt.datetime(2024, 1, 7, 7, 0), 600, 5.0, 300, hr_max, hr_sit))
    return out


@pytest.fixture()
def tables(spark):
    samples = spark.createDataFrame(SAMPLES, SAMPLE_DDL)
    workouts = spark.createDataFrame(_workout_rows(), WORKOUT_DDL)
    return samples, workouts


def _profiles():
    best = {}
    for athlete, wid, src, hr_max, hr_sit in WORKOUTS:
        key = (athlete, wid)
        if key not in best or src < best[key][0]:
            best[key] = (src, hr_max, hr_sit)
    return {k: (v[1], v[2]) for k, v in best.items()}


def _round_even(x: float) -> float:
    return float(np.rint(x * 100) / 100)


def brute_hr_max_zones():
    profiles = _profiles()
    counts: dict[tuple, dict[int, int]] = {}
    for athlete, wid, _, hr in SAMPLES:
        hr_max = profiles.get((athlete, wid), (None, None))[0]
        if hr is None or hr_max is None or hr_max <= 0:
            continue
        pct = 100 * hr / hr_max
        zone = sum(1 for edge in E.HR_MAX_ZONE_EDGES_PCT if pct >= edge)
        counts.setdefault((athlete, wid), {}).setdefault(zone, 0)
        counts[(athlete, wid)][zone] += 1
    out = set()
    for key, per_zone in counts.items():
        total = sum(per_zone.values())
        for zone, n in per_zone.items():
            out.add((*key, zone, _round_even(n / total * 100)))
    return out


def brute_trimp():
    profiles = _profiles()
    seconds: dict[tuple, int] = {}
    for athlete, wid, sec, hr in SAMPLES:
        if hr is None:
            continue
        k = (athlete, wid, sec)
        seconds[k] = min(hr, seconds.get(k, hr))
    out = {}
    for (athlete, wid, _), hr in seconds.items():
        n, total = out.get((athlete, wid), (0, 0.0))
        hr_max, hr_sit = profiles.get((athlete, wid), (None, None))
        usable = hr_max is not None and hr_sit is not None and hr_max > hr_sit
        if usable:
            r = min(max((hr - hr_sit) / (hr_max - hr_sit), 0.0), 1.0)
            total = (total or 0.0) + r * 0.64 * math.exp(1.92 * r) / 60
        out[(athlete, wid)] = (n + 1, total if usable else None)
    return out


def test_hr_max_zones_match_plain_python(tables):
    samples, workouts = tables
    got = {tuple(r) for r in E.zone_percentages_by_hr_max(samples, workouts).collect()}
    assert got == brute_hr_max_zones()
    # Workouts without a summary or a usable maximum give no rows.
    assert {(r[0], r[1]) for r in got} == {("Ann", "A"), ("Ann", "B"), ("Bob", "E")}


def test_hr_max_zone_edges_are_closed_below(spark):
    df = spark.createDataFrame([(99,), (100,), (119,), (120,), (179,), (180,), (250,), (0,)], "hr int")
    zones = [r[0] for r in df.select(E.hr_max_zone(F.col("hr"), F.lit(200))).collect()]
    assert zones == [0, 1, 1, 2, 4, 5, 5, 0]


def test_weekly_volume_splits_weeks_on_monday(spark):
    rows = [
        # (athlete, workout_id, source_file, day, duration_s, distance_km, calories); made up for the test.
        ("Ann", "w1", "1.CSV", dt.date(2024, 1, 7), 600, 5.0, 300),   # a Sunday
        ("Ann", "w1", "1b.CSV", dt.date(2024, 1, 7), 600, 5.0, 300),  # repeated summary row
        ("Ann", "w2", "2.CSV", dt.date(2024, 1, 8), 1200, None, None),  # the next Monday
        ("Ann", "w3", "3.CSV", dt.date(2024, 1, 14), 60, 1.5, 20),  # the Sunday after
        ("Bob", "w1", "4.CSV", dt.date(2024, 1, 1), 30, 0.5, 10),
    ]
    workouts = spark.createDataFrame(
        [(a, w, s, "RUNNING", d, dt.datetime.combine(d, dt.time(7)), dur, km, cal, 190, 60)
         for a, w, s, d, dur, km, cal in rows],
        WORKOUT_DDL,
    )
    got = {(r.athlete, r.week): (r.workouts, r.duration_s, r.distance_km, r.calories)
           for r in L.athlete_weekly_volume(workouts).collect()}
    assert got == {
        ("Ann", dt.date(2024, 1, 1)): (1, 600, 5.0, 300),
        ("Ann", dt.date(2024, 1, 8)): (2, 1260, 1.5, 20),
        ("Bob", dt.date(2024, 1, 1)): (1, 30, 0.5, 10),
    }
    totals = {r.athlete: (r.workouts, r.duration_s, r.calories) for r in L.athlete_workout_totals(workouts).collect()}
    weekly = {}
    for (athlete, _), (n, dur, _, cal) in got.items():
        a = weekly.get(athlete, (0, 0, 0))
        weekly[athlete] = (a[0] + n, a[1] + dur, a[2] + cal)
    assert weekly == totals


def test_workouts_above_hr_max_match_plain_python(tables):
    samples, workouts = tables
    profiles = _profiles()
    expected = {}
    for athlete, wid, _, hr in SAMPLES:
        hr_max = profiles.get((athlete, wid), (None, None))[0]
        if hr is None or hr_max is None or hr_max <= 0:
            continue
        top, above = expected.get((athlete, wid), (hr, 0))
        expected[(athlete, wid)] = (max(top, hr), above + (hr > hr_max))
    expected = {k: (profiles[k][0], *v) for k, v in expected.items() if v[1] > 0}
    got = {(r.athlete, r.workout_id): (r.hr_max, r.max_hr_bpm, r.readings_above)
           for r in E.workouts_above_hr_max(samples, workouts).collect()}
    assert got == expected
    # "A" passes 200 once (250); "E" declares 60 and reads 65; "B" uses 190 from the first file.
    assert got == {("Ann", "A"): (200, 250, 1), ("Bob", "E"): (60, 65, 1)}
