"""Batch import: reports, idempotence, recovery after a crash, the plain append."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pulsekit.operators import keys as K
from pulsekit.plans import ingest
from pulsekit.session import stage
from pulsekit.sources import exports as X
from pulsekit.sources.tables import EXPORTS_SCHEMA, Tables

from . import brute
from .conftest import table_dir

BASE_HEADER = (
    "Name,Sport,Date,Start time,Duration,Total distance (km),Average heart rate (bpm),"
    "Average speed (km/h),Max speed (km/h),Average pace (min/km),Max pace (min/km),Calories,"
    "Fat percentage of calories(%),Average cadence (rpm),Average stride length (cm),"
    "Running index,Training load,Ascent (m),Descent (m),Average power (W),Max power (W),"
    "Notes,Height (cm),Weight (kg),HR max,HR sit,VO2max,\n"
)
SAMPLE_HEADER = (
    "Sample rate,Time,HR (bpm),Speed (km/h),Pace (min/km),Cadence,Altitude (m),"
    "Stride length (m),Distances (m),Temperatures (C),Power (W),\n"
)


def export_text(name="Sam Doe ", date="31-01-2024", start="07:00:00", note='"4 × 250m, ""hard""\n,00:00:09,99,\nend"',
                hrs=(None, 147, 148, 163, 176, 179, 180, 200, 201), newline="\n"):
    """A made-up two-section export; the default note holds a line that looks like a sample."""
    summary = f"{name},ROWING,{date},{start},00:00:08,,174,,,,,3,,,,,,,,,,{note},170.0,70.0,205,60,45,\n"
    lines = []
    for i, hr in enumerate(hrs):
        rate = "1" if i == 0 else ""
        lines.append(f"{rate},00:00:{i:02d},{'' if hr is None else hr},,,,,,,,,\n")
    return (BASE_HEADER + summary + SAMPLE_HEADER + "".join(lines)).replace("\n", newline)


def test_import_from_a_folder(spark, scratch_dir):
    from .test_exports import _export_with_lines

    # Made-up exports: names with spaces, "+" and non-ASCII letters, CRLF text, an empty file, an unlisted name.
    text = _export_with_lines(["1,00:00:00,150,,,,,,,,,\n", ",00:00:01,151,,,,,,,,,\n"])
    files = {"/a b/Zoë_Öz+_1.CSV": text, "/a b/crlf.CSV": text.replace("07:00:00", "08:00:00").replace("\n", "\r\n"),
             "/empty.CSV": "", "/a b/lower.csv": text}
    folder = os.path.join(scratch_dir, "devices")
    os.makedirs(folder + "/a b")

    def put(name, content):
        with open(folder + name, "w", encoding="utf-8", newline="") as out:
            out.write(content)

    for name, content in files.items():
        put(name, content)
    store = ingest.Store(spark, os.path.join(scratch_dir, "store"))
    run = lambda: {r[0]: tuple(r)[1:] for r in ingest.import_export_folder(folder, store).collect()}
    size = {name: len(content.encode()) for name, content in files.items()}
    names = list(files)
    assert run() == {names[0]: (size[names[0]], True, 1, 2), names[1]: (size[names[1]], True, 1, 2), names[2]: (0, False, 0, 0)}
    put("/late.CSV", text.replace("07:00:00", "09:00:00"))
    assert {name: r[2:] for name, r in run().items()} == {n: (0, 0) for n in names[:3]} | {"/late.CSV": (1, 2)}


def exports_frame(spark, files):
    """``files``: list of (path, text, arrival minute)."""
    base = dt.datetime(2024, 2, 1, 8, 0, 0)
    rows = [(i + 1, p, base + dt.timedelta(minutes=m), t) for i, (p, t, m) in enumerate(files)]
    return spark.createDataFrame(rows, EXPORTS_SCHEMA)


def empty_store(spark, root):
    t = Tables(spark, table_dir("sf0.001"))
    return ingest.Store(spark, root).create(t.workouts().limit(0), t.samples().limit(0))


def seeded_store(spark, folder, root):
    t = Tables(spark, table_dir(folder))
    return ingest.Store(spark, root).create(t.workouts(), t.samples())


def report_dict(df):
    return {r.source_file: (r.workouts_inserted, r.samples_inserted) for r in df.collect()}


def table_rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_base_export_parses_note_and_samples(spark, scratch_dir):
    exports = exports_frame(spark, [("/in/Sam_Doe+_2024-01-31_07-00-00.CSV", export_text(), 0)])
    parsed = X.parse_exports(X.listed_exports(exports))
    w = X.read_workouts(parsed).collect()
    assert len(w) == 1 and w[0].workout_id == "31-01-2024_070000" and w[0].athlete == "Sam Doe"
    assert w[0].notes == '4 × 250m, "hard"\n,00:00:09,99,\nend'
    s = X.read_samples(parsed).orderBy("elapsed_s").collect()
    assert [r.elapsed_s for r in s] == list(range(9))
    assert s[0].hr_bpm is None and s[0].sample_rate == 1 and s[1].sample_rate is None


def test_crlf_export_reads_like_lf(spark):
    exports = exports_frame(spark, [("/in/a.CSV", export_text(newline="\r\n"), 0)])
    parsed = X.parse_exports(X.listed_exports(exports))
    assert X.read_workouts(parsed).first().notes == '4 × 250m, "hard"\n,00:00:09,99,\nend'
    assert X.read_samples(parsed).count() == 9


@pytest.mark.parametrize(
    "text",
    [
        export_text(date="31-02-2024"),
        export_text(date="2024-01-31"),
        export_text(start=""),
        export_text(note='"unclosed'),
        export_text(hrs=(100, "1 45")),
        export_text(hrs=(100, 2147483648)),
        export_text().replace(",00:00:03,", ",00:00:02,"),
        export_text().replace(SAMPLE_HEADER, ""),
        export_text()[:-5],
        export_text(name="   "),
        "",
    ],
    ids=["impossible-date", "year-first", "no-start", "unclosed-quote", "text-hr", "huge-hr",
         "repeated-second", "no-sample-header", "cut-off", "blank-name", "zero-bytes"],
)
def test_malformed_file_is_rejected_whole_and_others_load(spark, scratch_dir, text):
    exports = exports_frame(spark, [("/in/bad.CSV", text, 0), ("/in/good.CSV", export_text(name="Kim Roe"), 1)])
    store = empty_store(spark, scratch_dir)
    report = report_dict(ingest.import_exports(exports, store))
    assert report == {"/in/bad.CSV": (0, 0), "/in/good.CSV": (1, 9)}
    rejected = X.rejected_exports(X.parse_exports(X.listed_exports(exports))).collect()
    assert [r.source_file for r in rejected] == ["/in/bad.CSV"]
    assert brute.parse(text)[0] is False


def test_listing_is_case_sensitive_and_skips_imported(spark):
    exports = exports_frame(spark, [
        ("/in/Sam+_1.CSV", export_text(), 0),
        ("/in/Sam+_1.csv", export_text(), 0),
        ("/in/Imported_Sam+_1.CSV", export_text(), 0),
        ("/in/sub dir/Sam Doe+ä_2.CSV", export_text(), 0),
        ("/in/Kim+_1.CSV", export_text(), 0),
    ])
    listed = {r.source_file for r in X.discover_exports(exports, "Sam").collect()}
    assert listed == {"/in/Sam+_1.CSV", "/in/sub dir/Sam Doe+ä_2.CSV"}
    assert {r.source_file for r in X.discover_exports(exports, "Imported_").collect()} == {"/in/Imported_Sam+_1.CSV"}


def test_same_file_twice_and_two_files_one_key(spark, scratch_dir):
    exports = exports_frame(spark, [("/in/b.CSV", export_text(hrs=(90, 91)), 0), ("/in/a.CSV", export_text(), 1)])
    store = empty_store(spark, scratch_dir)
    first = report_dict(ingest.import_exports(exports, store))
    assert first == {"/in/a.CSV": (1, 9), "/in/b.CSV": (0, 0)}
    second = report_dict(ingest.import_exports(exports, store))
    assert second == {"/in/a.CSV": (0, 0), "/in/b.CSV": (0, 0)}
    assert store.workouts().count() == 1 and store.samples().count() == 9
    assert store.workouts().first().source_file == "/in/a.CSV"


def test_two_athletes_in_one_second_and_legacy_key(spark, scratch_dir):
    exports = exports_frame(spark, [("/in/a.CSV", export_text(name="Ann Lee"), 0),
                                    ("/in/b.CSV", export_text(name="Bo Kim"), 1)])
    store = empty_store(spark, os.path.join(scratch_dir, "two-key"))
    assert report_dict(ingest.import_exports(exports, store)) == {"/in/a.CSV": (1, 9), "/in/b.CSV": (1, 9)}
    legacy = empty_store(spark, os.path.join(scratch_dir, "legacy"))
    assert report_dict(ingest.import_exports(exports, legacy, keys=("workout_id",))) == {
        "/in/a.CSV": (1, 9), "/in/b.CSV": (0, 0)}


def test_empty_note_then_text_note_both_load(spark, scratch_dir):
    exports = exports_frame(spark, [("/in/a.CSV", export_text(note=""), 0),
                                    ("/in/b.CSV", export_text(start="08:00:00", note="legs ok"), 1)])
    store = empty_store(spark, scratch_dir)
    ingest.import_exports(exports, store)
    notes = {r.workout_id: r.notes for r in store.workouts().collect()}
    assert notes == {"31-01-2024_070000": None, "31-01-2024_080000": "legs ok"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_import_matches_model_and_rerun_adds_nothing(spark, scratch_dir, folder):
    src = Tables(spark, table_dir(folder))
    files = brute.load_files([r.asDict() for r in src.exports().collect()])
    stored = {(r.athlete, r.workout_id) for r in src.workouts().collect()}
    seconds = {(r.athlete, r.workout_id, r.elapsed_s) for r in src.samples().select("athlete", "workout_id", "elapsed_s").collect()}
    expected, new_w, new_s, _ = brute.import_model(files, stored, seconds)

    store = seeded_store(spark, folder, scratch_dir)
    report = report_dict(ingest.import_exports(src.exports(), store))
    assert report == expected
    assert store.workouts().count() == src.workouts().count() + len(new_w)
    assert store.samples().count() == src.samples().count() + len(new_s)

    again = report_dict(ingest.import_exports(src.exports(), store))
    assert set(again.values()) == {(0, 0)}
    assert store.samples().count() == src.samples().count() + len(new_s)


def test_crash_between_writes_then_rerun_equals_clean_run(spark, scratch_dir):
    src = Tables(spark, table_dir("sf0.01"))
    clean = seeded_store(spark, "sf0.01", os.path.join(scratch_dir, "clean"))
    ingest.import_exports(src.exports(), clean)

    crashed = seeded_store(spark, "sf0.01", os.path.join(scratch_dir, "crashed"))
    parsed = stage(X.parse_exports(X.listed_exports(src.exports())), "parsed")
    plan = ingest.plan_import(parsed, crashed, order=K.BY_PATH)
    crashed.append_samples(plan.new_samples)  # the run stops before the summaries are written
    ingest.import_exports(src.exports(), crashed)

    assert table_rows(crashed.workouts()) == table_rows(clean.workouts())
    assert table_rows(crashed.samples()) == table_rows(clean.samples())


def test_plain_append_twice_appends_twice(spark, scratch_dir):
    exports = exports_frame(spark, [("/in/a.CSV", export_text(), 0), ("/in/bad.CSV", "", 1)])
    store = empty_store(spark, scratch_dir)
    first = {r.source_file: r.samples_appended for r in ingest.append_samples_plain(exports, store).collect()}
    assert first == {"/in/a.CSV": 9, "/in/bad.CSV": 0}
    ingest.append_samples_plain(exports, store).collect()
    assert store.samples().count() == 18


def test_deduplicated_table_keeps_partitioning_and_is_stable(spark, scratch_dir):
    samples = Tables(spark, table_dir("odd")).samples()
    once = ingest.write_deduplicated_samples(samples, os.path.join(scratch_dir, "d1"))
    twice = ingest.write_deduplicated_samples(once, os.path.join(scratch_dir, "d2"))
    assert once.select("athlete", "workout_id", "elapsed_s").distinct().count() == once.count()
    assert table_rows(once) == table_rows(twice)
    assert any(n.startswith("workout_date=") for n in os.listdir(os.path.join(scratch_dir, "d1")))
    assert once.where(F.col("hr_bpm").isNull()).count() <= samples.where(F.col("hr_bpm").isNull()).count()


def test_import_leaves_only_its_report_staged(spark, scratch_dir):
    from pulsekit.session import checkpoint_dir

    root = os.path.join(checkpoint_dir(spark), "pulsekit-stage")
    before = set(os.listdir(root)) if os.path.isdir(root) else set()
    exports = exports_frame(spark, [("/in/a.CSV", export_text(), 0)])
    report = ingest.import_exports(exports, empty_store(spark, scratch_dir))
    added = set(os.listdir(root)) - before
    assert len(added) == 1 and next(iter(added)).startswith("report-")
    assert report.count() == 1


def test_ensure_creates_empty_tables_once(spark, scratch_dir):
    store = ingest.Store(spark, scratch_dir).ensure()
    assert store.workouts().count() == 0 and store.samples().count() == 0
    ingest.import_exports(exports_frame(spark, [("/in/a.CSV", export_text(), 0)]), store)
    store.ensure()
    assert store.samples().count() == 9
