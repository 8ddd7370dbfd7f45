"""Export parsing and key picking, checked against the plain-Python model."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pulsekit.operators.keys import conflicting_exports
from pulsekit.plans import queries as Q
from pulsekit.sources import exports as X
from pulsekit.sources.tables import Tables

from . import brute
from .conftest import table_dir

FOLDERS = ["sf0.01", "odd"]


def _model(spark, folder):
    rows = Tables(spark, table_dir(folder)).exports().collect()
    return brute.load_files([r.asDict() for r in rows])


@pytest.mark.parametrize("folder", FOLDERS)
def test_discover_lists_by_name_rule(spark, folder):
    files = _model(spark, folder)
    got = {r.source_file for r in Q.discover_exports(spark, table_dir(folder)).collect()}
    assert got == {f[0] for f in files}
    assert all(p.endswith(".CSV") and "/Imported_" not in p for p in got)


@pytest.mark.parametrize("folder", FOLDERS)
def test_rejected_and_read_workouts_match_model(spark, folder):
    files = _model(spark, folder)
    rejected = {r.source_file for r in Q.rejected_exports(spark, table_dir(folder)).collect()}
    assert rejected == {p for p, _, ok, _, _ in files if not ok}
    assert rejected, "the test tables hold malformed files"
    got = {r.source_file: r.asDict() for r in Q.read_workouts(spark, table_dir(folder)).collect()}
    expected = {p: w for p, _, ok, w, _ in files if ok}
    assert set(got) == set(expected)
    for path, w in expected.items():
        for k, v in w.items():
            assert got[path][k] == v, (path, k, got[path][k], v)


@pytest.mark.parametrize("folder", FOLDERS)
def test_read_samples_match_model(spark, folder):
    files = _model(spark, folder)
    got = sorted(
        (r.source_file, r.elapsed_s, r.hr_bpm, r.sample_rate, r.athlete, r.workout_id)
        for r in Q.read_samples(spark, table_dir(folder)).collect()
    )
    expected = sorted(
        (p, e, hr, rate, w["athlete"], w["workout_id"])
        for p, _, ok, w, s in files if ok for e, hr, rate in s
    )
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_new_and_conflicting_exports_match_model(spark, folder):
    tables = Tables(spark, table_dir(folder))
    files = _model(spark, folder)
    stored = {(r.athlete, r.workout_id) for r in tables.workouts().select("athlete", "workout_id").collect()}
    _, _, _, best = brute.import_model(files, stored, set())
    new = {(r.athlete, r.workout_id, r.source_file) for r in Q.new_workouts(spark, table_dir(folder)).collect()}
    assert new == {(k[0], k[1], v[1]) for k, v in best.items() if k not in stored}
    seconds = {tuple(r) for r in tables.samples().select("athlete", "workout_id", "elapsed_s").collect()}
    conflicts = {r.source_file: r.cause for r in Q.conflicting_exports(spark, table_dir(folder)).collect()}
    winners = {v[1] for v in best.values()}
    expected = {}
    for p, _, ok, w, s in files:
        if not ok:
            continue
        key = (w["athlete"], w["workout_id"])
        if key not in stored:
            if p not in winners:
                expected[p] = "batch"
        elif p not in winners or all((*key, e) in seconds for e, _, _ in s):
            expected[p] = "stored"
    assert conflicts == expected
    assert "batch" in conflicts.values()


def test_arrival_lag_is_floor_seconds(spark):
    folder = table_dir("sf0.01")
    files = {p: (a, w) for p, a, ok, w, _ in _model(spark, "sf0.01") if ok}
    for r in Q.export_arrival_lag(spark, folder).collect():
        arrived, w = files[r.source_file]
        import datetime as dt

        end = w["start_ts"] + dt.timedelta(seconds=w["duration_s"])
        assert r.end_ts == end
        assert r.lag_s == (arrived - end) // dt.timedelta(seconds=1)


def test_export_zone_percentages_match_model(spark):
    folder = table_dir("sf0.01")
    zones = [(r.zone, r.upper_bpm) for r in Tables(spark, folder).zones().collect()]
    expected = {}
    for p, _, ok, w, s in _model(spark, "sf0.01"):
        if not ok:
            continue
        hrs = [hr for _, hr, _ in s if hr is not None]
        for z in {brute.zone_of(h, zones) for h in hrs}:
            n = sum(1 for h in hrs if brute.zone_of(h, zones) == z)
            expected[(p, z)] = brute.pct(n, len(hrs))
    got = {(r.source_file, r.zone): r.percentage for r in Q.export_zone_percentages(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, abs=1e-9), k


def test_parse_plan_has_no_shuffle_and_no_python(spark):
    df = Q.read_samples(spark, table_dir("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert df.count() > df.where(F.col("hr_bpm").isNull()).count() > 0


def test_values_that_end_in_a_line_break_are_rejected(spark):
    from .test_ingest import exports_frame

    plain = _export_with_lines(["1,00:00:00,150,,,,,,,,,\n"])
    # Made up for the test: a start time and a maximum heart rate, quoted with a line break at their end.
    texts = [plain, plain.replace("07:00:00", '"07:00:00\n"'), plain.replace(",205,", ',"205\n",')]
    files = exports_frame(spark, [(f"/in/{i}.CSV", text, i) for i, text in enumerate(texts)])
    parsed = X.parse_exports(X.listed_exports(files)).collect()
    assert {r["source_file"] for r in parsed if r["reason"] is None} == {"/in/0.CSV"}


def _export_with_lines(sample_lines: list[str]) -> str:
    """A made-up export whose sample section is ``sample_lines`` verbatim."""
    from .test_ingest import BASE_HEADER, SAMPLE_HEADER

    summary = "Sam Doe,ROWING,31-01-2024,07:00:00,00:00:08,,174,,,,,3,,,,,,,,,,,170.0,70.0,205,60,45,\n"
    return BASE_HEADER + summary + SAMPLE_HEADER + "".join(sample_lines)


@pytest.mark.parametrize(
    "lines, reason, samples",
    [
        # Quoted clock, a quoted field holding a comma and a line break that
        # looks like a sample line; clocks are still read per record.
        (['1,"00:00:00",150,"a,b\n,00:00:01,99,x",,,,,,,,\n', ',00:00:01,151,,,,,,,,,\n'], None, [(0, 150), (1, 151)]),
        # The same clock twice in a quoted section.
        (['1,"00:00:00",150,,,,,,,,,\n', ',00:00:00,151,"q",,,,,,,,\n'], "repeated sample Time", []),
        # The same clock twice without quotes.
        (["1,00:00:05,150,,,,,,,,,\n", ",00:00:05,151,,,,,,,,,\n"], "repeated sample Time", []),
        # Ten-digit heart rates: the largest int fits, one more does not.
        (["1,00:00:00,2147483647,,,,,,,,,\n"], None, [(0, 2147483647)]),
        (["1,00:00:00,2147483648,,,,,,,,,\n"], "HR does not fit an integer", []),
        # An oversized rate on a line whose first field is quoted.
        (['"1",00:00:00,"9999999999",,,,,,,,,\n'], "HR does not fit an integer", []),
    ],
    ids=["quoted-ok", "quoted-repeat", "plain-repeat", "int-max", "int-overflow", "quoted-overflow"],
)
def test_sample_clocks_in_quoted_and_plain_sections(spark, lines, reason, samples):
    from .test_ingest import exports_frame

    text = _export_with_lines(lines)
    parsed = X.parse_exports(X.listed_exports(exports_frame(spark, [("/in/a.CSV", text, 0)])))
    assert parsed.first().reason == reason
    got = sorted((r.elapsed_s, r.hr_bpm) for r in X.read_samples(parsed).collect())
    assert got == samples
    ok, _, model_samples = brute.parse(text)
    assert ok == (reason is None)
    assert sorted((e, hr) for e, hr, _ in model_samples) == samples


@pytest.mark.parametrize(
    "record",
    ["", ",", ",,", "a", "a,", ",x", ',"00:00:00",151', '"a,b",,"c""d"', ',"x\ny",', '1,"",3', '"",""'],
)
def test_csv_fields_match_python_csv(spark, record):
    import csv

    from pulsekit.functions.csvtext import csv_fields, csv_fields_tile

    row = spark.createDataFrame([(record,)], "r string").select(
        csv_fields(F.col("r")).alias("f"), csv_fields_tile(F.col("r")).alias("ok")
    ).first()
    expected = next(csv.reader([record])) if record else [""]
    assert row.f == expected
    assert row.ok
