"""Training sessions against a plain version that compares all pairs and marks every second."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from pulsekit.operators.sessions import training_sessions

DDL = "athlete string, workout_id string, start_ts timestamp_ntz, duration_s int"
START = dt.datetime(2024, 1, 31, 22)


def seconds(n):
    return dt.timedelta(seconds=n)


def plain_sessions(rows, max_pause_s):
    found = []
    for athlete in {r[0] for r in rows}:
        left = {(w, s, s + seconds(max(d, 0))) for a, w, s, d in rows if a == athlete}
        while left:
            session, grown = set(), {min(left, key=lambda r: r[1])}
            while grown != session:
                session = grown
                grown = session | {r for r in left for x in session
                                   if r[1] <= x[2] + seconds(max_pause_s) and x[1] <= r[2] + seconds(max_pause_s)}
            left -= session
            first = {}
            for w, s, _ in session:
                first[w] = min(s, first.get(w, s))
            ids = sorted(first, key=lambda w: (first[w], w))
            both = {w for w, s, e in session for v, t, f in session if v != w and max(s, t) < min(e, f)}
            recorded = {s + seconds(i) for _, s, e in session for i in range(int((e - s).total_seconds()))}
            start = min(s for _, s, _ in session)
            found.append((athlete, start, max(e for *_, e in session), ids, [w for w in ids if w in both], len(recorded)))
    return sorted(found)


@pytest.mark.parametrize("seed", range(4))
def test_sessions_match_the_plain_version(spark, seed):
    # Made-up recordings around midnight, some repeated, some of no or negative length, some longer than a day.
    rng = random.Random(seed)
    rows = [(rng.choice(["Ann", "ann", "Bob"]), f"w{rng.randrange(25)}", START + seconds(rng.randrange(0, 200_000, 50)),
             rng.choice([-5, 0, 50, 100, 900, 3600, rng.randrange(2000)])) for _ in range(70)]
    rows += [("Ann", "long", START, 90_000)] * (seed % 2) + rng.sample(rows, 10)
    for pause in (0, 600):
        found = training_sessions(spark.createDataFrame(rows, DDL), pause).collect()
        assert sorted(tuple(r) for r in found) == plain_sessions(rows, pause)


def test_pause_and_touching_ends(spark):
    rows = [("Ann", "a", START, 900), ("Ann", "b", START + seconds(1200), 600), ("Ann", "c", START + seconds(1800), 60),
            ("Ann", "d", START + seconds(1860 + 601), 60)]
    found = training_sessions(spark.createDataFrame(rows, DDL)).orderBy("start_ts").collect()
    assert [(r.workout_ids, r.overlapping, r.recorded_s) for r in found] == [(["a", "b", "c"], [], 1560), (["d"], [], 60)]
