"""Intervals against an exact search, and copied recordings against a comparison of all pairs at all shifts."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from pulsekit.operators.copies import copied_recordings
from pulsekit.operators.intervals import cheapest_division, workout_intervals

SERIES = "athlete string, workout_id string, elapsed_s int, hr_bpm double"
START = dt.datetime(2024, 1, 31, 7)


def division_cost(curve, starts, penalty):
    return sum(((s - s.mean()) ** 2).sum() + penalty for s in np.split(curve, starts[1:]))


def least_cost(curve, penalty, min_length):
    best = [0.0] + [np.inf] * len(curve)
    for end in range(min_length, len(curve) + 1):
        best[end] = min(best[s] + division_cost(curve[s:end], [0], penalty) for s in range(end - min_length + 1))
    return best[-1]


@pytest.mark.parametrize("seed", range(8))
def test_no_division_is_cheaper(seed):
    # Made-up curves of levels, slopes and noise.
    rng = np.random.default_rng(seed)
    curve = np.concatenate([np.linspace(rng.integers(90, 180), rng.integers(90, 180), rng.integers(1, 40))
                            for _ in range(5)]) + rng.integers(-3, 4) * rng.standard_normal()
    curve = np.round(curve + rng.normal(0, seed, len(curve)))
    for penalty, min_length in ((50.0, 1), (300.0, 7), (3000.0, 20)):
        starts = cheapest_division(curve, penalty, min_length)
        assert starts[0] == 0 and (len(starts) == 1 or min(np.diff([*starts, len(curve)])) >= min_length)
        assert division_cost(curve, starts, penalty) == pytest.approx(
            least_cost(curve, penalty, min_length) if len(curve) >= min_length else division_cost(curve, [0], penalty))


def test_intervals(spark):
    rows = [("Ann", w, s, 120.0 + apart * (s >= 60)) for w, apart in (("far", 12), ("near", 8)) for s in range(120)]
    rows += [("Bob", "gaps", s, 100.0) for s in (0, 1, 5, 6, 7)]
    found = workout_intervals(spark.createDataFrame(random.Random(1).sample(rows, len(rows)), SERIES))
    assert {tuple(r) for r in found.collect()} == {
        ("Ann", "far", 0, 59, 120.0, False), ("Ann", "far", 60, 119, 132.0, True), ("Ann", "near", 0, 119, 124.0, False),
        ("Bob", "gaps", 0, 1, 100.0, False), ("Bob", "gaps", 5, 7, 100.0, False)}


def made_up_curves(seed):
    """Invented curves, and copies of them that are shifted, cut, merged or altered in places; some hardly change."""
    rng = random.Random(seed)
    curves = {}
    for i in range(8):
        hr, curve = rng.randint(90, 160), {}
        for s in range(rng.randint(30, 120)):
            hr += rng.choice([-1, 0, 1]) if i % 4 else (rng.random() < 0.05)
            if rng.random() > 0.01:
                curve[s] = None if rng.random() < 0.05 else hr
        curves[f"w{i}"] = curve
    for i in range(10):
        source = curves[f"w{rng.randrange(8)}"]
        shift, cut = rng.randint(-5, 60), rng.randint(0, 60)
        copy = {s + shift: hr for s, hr in source.items() if s >= cut and s + shift >= 0}
        for s in rng.sample(sorted(copy), min(len(copy), rng.randrange(3))):
            copy[s] = 99
        curves[f"c{i}"] = copy or {0: 1}
    curves["twin"] = dict(curves["w1"])
    return curves


def plain_copies(curves, min_common_s):
    found = {}
    for a in curves:
        for b in (b for b in curves if b > a):
            best = []
            for shift in range(-200, 201):
                agree = [s for s in curves[a] if s + shift in curves[b] and curves[a][s] == curves[b][s + shift]]
                held = set(agree)
                if any(all(s + i in held for i in range(min_common_s))
                       and len({curves[a][s + i] for i in range(min_common_s)} - {None}) >= 5 for s in agree):
                    best.append((-len(agree), shift))
            if best:
                common, shift = min(best)
                found[a, b] = shift, -common
    return found


@pytest.mark.parametrize("seed", range(3))
def test_copies_match_the_plain_version(spark, seed):
    curves = made_up_curves(seed)
    rows = [("Ann", w, s, hr) for w, curve in curves.items() for s, hr in curve.items()]
    rows += [(a, w, s, v) for a, w, s, hr in rows[::7] for v in ((hr, None) if hr is None else (hr, hr + 9))]
    samples = spark.createDataFrame(rows, "athlete string, workout_id string, elapsed_s int, hr_bpm int")
    starts = {w: START + dt.timedelta(seconds=i * 100) for i, w in enumerate(curves) if w != "w2"}
    workouts = spark.createDataFrame([("Ann", w, t) for w, t in starts.items()],
                                     "athlete string, workout_id string, start_ts timestamp_ntz")
    found = {(r.workout_id, r.other_workout_id): r for r in copied_recordings(samples, workouts, 20).collect()}
    expected = plain_copies(curves, 20)
    assert {k: (r.shift_s, r.common_s) for k, r in found.items()} == expected
    assert ("twin", "w1") in expected
    for (a, b), r in found.items():
        clock = (starts[b] - starts[a]).total_seconds() + r.shift_s if "w2" not in (a, b) else None
        assert r.clock_shift_s == clock
