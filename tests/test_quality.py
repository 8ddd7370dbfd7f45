"""Gap and missing-reading runs against plain-Python versions, with buckets small
enough that gaps and runs cross one or several bucket edges."""

from __future__ import annotations

import random

import pytest

from pulsekit.operators import quality as Q

SAMPLE_DDL = "athlete string, workout_id string, elapsed_s int, hr_bpm int"

# Made-up series. "A" repeats rows and mixes a reading with a null in one
# second; "B" does not start at 0 and has a long gap; "C" has a run of nulls
# over many seconds; "D" has negative seconds; "E" is a single second.
HAND_ROWS = (
    [("Ann", "A", s, 120) for s in (0, 1, 2, 3, 3, 3, 9, 10)]
    + [("Ann", "A", 4, None), ("Ann", "A", 4, 130), ("Ann", "A", 5, None), ("Ann", "A", 5, None)]
    + [("Ann", "B", s, 100) for s in (7, 8, 31, 32, 33)]
    + [("Bob", "C", s, None) for s in range(2, 21)]
    + [("Bob", "C", 21, 90), ("Bob", "C", 22, None), ("Bob", "C", 24, None)]
    + [("Bob", "D", s, None) for s in (-3, -2, -1, 0, 1)] + [("Bob", "D", 5, 80)]
    + [("Cyd", "E", 0, None)]
)


def _series(rows):
    out = {}
    for athlete, wid, s, hr in rows:
        out.setdefault((athlete, wid), {}).setdefault(s, []).append(hr)
    return out


def brute_gaps(rows):
    out = []
    for key, seconds in _series(rows).items():
        present = sorted(s for s in seconds if s >= 0)
        prev = -1
        for s in present:
            if s - prev > 1:
                out.append((*key, prev + 1, s - 1, s - prev - 1))
            prev = s
    return sorted(out)


def brute_runs(rows):
    out = []
    for key, seconds in _series(rows).items():
        missing = sorted(s for s, hrs in seconds.items() if all(h is None for h in hrs))
        start = None
        for i, s in enumerate(missing):
            if start is None:
                start = s
            if i + 1 == len(missing) or missing[i + 1] != s + 1:
                out.append((*key, start, s, s - start + 1))
                start = None
    return sorted(out)


def _random_rows(seed: int, n: int = 600):
    rng = random.Random(seed)
    rows = []
    for w in range(5):
        length = rng.randint(1, 120)
        for _ in range(n // 5):
            s = rng.randint(-2, length)
            hr = None if rng.random() < 0.5 else rng.randint(40, 200)
            rows.append(("Ann", f"W{w}", s, hr))
    return rows


@pytest.mark.parametrize("bucket", [1, 2, 4, 7, 16384])
def test_gaps_and_runs_on_hand_rows(spark, bucket):
    df = spark.createDataFrame(HAND_ROWS, SAMPLE_DDL)
    gaps = sorted(tuple(r) for r in Q.sample_gaps(df, bucket).collect())
    runs = sorted(tuple(r) for r in Q.missing_hr_runs(df, bucket).collect())
    assert gaps == brute_gaps(HAND_ROWS)
    assert runs == brute_runs(HAND_ROWS)


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("bucket", [3, 8])
def test_gaps_and_runs_on_random_rows(spark, seed, bucket):
    rows = _random_rows(seed)
    df = spark.createDataFrame(rows, SAMPLE_DDL)
    assert sorted(tuple(r) for r in Q.sample_gaps(df, bucket).collect()) == brute_gaps(rows)
    assert sorted(tuple(r) for r in Q.missing_hr_runs(df, bucket).collect()) == brute_runs(rows)


DEDUPE_DDL = "athlete string, workout_id string, source_file string, elapsed_s int, hr_bpm int, sample_rate int"

# Made-up repeated seconds: second 0 has a reading and a null, second 1 ties on
# heart rate and differs by file, second 2 has a null file name, second 3 ties
# on heart rate and file and differs only by sample rate, second 4 is all null.
DEDUPE_ROWS = [
    ("Ann", "A", "b.CSV", 0, None, 1), ("Ann", "A", "c.CSV", 0, 150, 1), ("Ann", "A", "a.CSV", 0, 151, 1),
    ("Ann", "A", "b.CSV", 1, 120, 1), ("Ann", "A", "a.CSV", 1, 120, 1), ("Ann", "A", "a.CSV", 1, 120, 1),
    ("Ann", "A", None, 2, 90, 1), ("Ann", "A", "z.CSV", 2, 90, 1),
    ("Ann", "A", "a.CSV", 3, 100, None), ("Ann", "A", "a.CSV", 3, 100, 2), ("Ann", "A", "a.CSV", 3, 100, 5),
    ("Ann", "A", None, 4, None, None), ("Ann", "A", "a.CSV", 4, None, None),
    ("Bob", None, "x.CSV", 0, 80, 1), ("Bob", None, "x.CSV", 0, 70, 1),
]


def _row_key(row):
    return tuple((v is None, v if v is not None else "") if isinstance(v, str) or v is None
                 else (False, v) for v in row)


def brute_dedupe(rows):
    def order(r):
        _, _, sf, _, hr, rate = r
        return (hr is None, hr or 0, sf is None, sf or "", rate is None, rate or 0)

    best = {}
    for r in rows:
        key = (r[0], r[1], r[3])
        if key not in best or order(r) < order(best[key]):
            best[key] = r
    return sorted(best.values(), key=_row_key)


def test_dedupe_keeps_the_ranked_row(spark):
    df = spark.createDataFrame(DEDUPE_ROWS, DEDUPE_DDL)
    out = Q.dedupe_samples(df)
    assert out.columns == df.columns
    got = [tuple(r) for r in out.collect()]
    assert sorted(got, key=_row_key) == brute_dedupe(DEDUPE_ROWS)
    again = [tuple(r) for r in Q.dedupe_samples(out).collect()]
    assert sorted(again, key=_row_key) == sorted(got, key=_row_key)
