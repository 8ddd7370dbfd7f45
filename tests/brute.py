"""Plain-Python restatement of the export rules, used as an oracle in tests.

It runs on the driver over small test inputs only and shares no code with the
Spark implementation: records come from Python's ``csv`` module.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
from fractions import Fraction

SUMMARY_HEADER = (
    "Name,Sport,Date,Start time,Duration,Total distance (km),Average heart rate (bpm),"
    "Average speed (km/h),Max speed (km/h),Average pace (min/km),Max pace (min/km),Calories,"
    "Fat percentage of calories(%),Average cadence (rpm),Average stride length (cm),"
    "Running index,Training load,Ascent (m),Descent (m),Average power (W),Max power (W),"
    "Notes,Height (cm),Weight (kg),HR max,HR sit,VO2max,"
).split(",")
SAMPLE_HEADER = (
    "Sample rate,Time,HR (bpm),Speed (km/h),Pace (min/km),Cadence,Altitude (m),"
    "Stride length (m),Distances (m),Temperatures (C),Power (W),"
).split(",")


def _is_int(s: str) -> bool:
    return s == "" or (re.fullmatch(r"[+-]?[0-9]+", s) is not None and -(2**31) <= int(s) < 2**31)


def _is_dec(s: str) -> bool:
    return s == "" or re.fullmatch(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)", s) is not None


def _hms(s: str) -> int:
    h, m, x = s.split(":")
    return int(h) * 3600 + int(m) * 60 + int(x)


def listed(name: str, prefix: str = "") -> bool:
    ok = name.startswith(prefix) and name.endswith(".CSV")
    if not prefix.startswith("Imported_"):
        ok = ok and not name.startswith("Imported_")
    return ok


def parse(content: str):
    """Return ``(valid, workout_dict_or_None, samples_list)``."""
    if content == "":
        return False, None, []
    try:
        recs = list(csv.reader(io.StringIO(content, newline=""), strict=True))
    except csv.Error:
        return False, None, []
    if len(recs) < 4 or recs[0] != SUMMARY_HEADER or recs[2] != SAMPLE_HEADER:
        return False, None, []
    s = recs[1]
    if len(s) != 28 or s[0].strip() == "":
        return False, None, []
    if not re.fullmatch(r"[0-9]{2}-[0-9]{2}-[0-9]{4}", s[2]):
        return False, None, []
    try:
        day = dt.datetime.strptime(s[2], "%d-%m-%Y").date()
    except ValueError:
        return False, None, []
    if not re.fullmatch(r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]", s[3]):
        return False, None, []
    if not re.fullmatch(r"[0-9]{2}:[0-5][0-9]:[0-5][0-9]", s[4]):
        return False, None, []
    if not all(_is_int(s[i]) for i in (6, 11, 24, 25, 26)) or not all(_is_dec(s[i]) for i in (22, 23)):
        return False, None, []
    samples = []
    seen = set()
    for r in recs[3:]:
        if len(r) != 12 or not re.fullmatch(r"[0-9]{2}:[0-5][0-9]:[0-5][0-9]", r[1]) or not _is_int(r[2]):
            return False, None, []
        e = _hms(r[1])
        if e in seen:
            return False, None, []
        seen.add(e)
        rate = int(r[0]) if re.fullmatch(r"[+-]?[0-9]+", r[0] or "x") else None
        samples.append((e, int(r[2]) if r[2] else None, rate))
    h, m, x = (int(v) for v in s[3].split(":"))
    notes = s[21].replace("\r\n", "\n")
    w = dict(
        athlete=s[0].strip(), sport=s[1], workout_date=day,
        start_ts=dt.datetime(day.year, day.month, day.day, h, m, x),
        duration_s=_hms(s[4]),
        avg_hr_bpm=int(s[6]) if s[6] else None, calories=int(s[11]) if s[11] else None,
        notes=notes if notes else None,
        height_cm=float(s[22]) if s[22] else None, weight_kg=float(s[23]) if s[23] else None,
        hr_max=int(s[24]) if s[24] else None, hr_sit=int(s[25]) if s[25] else None,
        vo2max=int(s[26]) if s[26] else None,
        workout_id=s[2].strip() + "_" + s[3].replace(":", "").strip(),
    )
    return True, w, samples


def zone_of(hr: int, zones: list[tuple[int, int]]) -> int:
    for z, upper in sorted(zones):
        if hr < upper:
            return z
    return sorted(zones)[-1][0]


def pct(count: int, total: int) -> float:
    return round(Fraction(10_000 * count, total)) / 100


def load_files(exports_rows, prefix: str = ""):
    """``[(path, arrived_ts, valid, workout, samples)]`` for the listed files."""
    out = []
    for r in exports_rows:
        name = r["file_path"].rsplit("/", 1)[-1]
        if listed(name, prefix):
            ok, w, s = parse(r["content"])
            out.append((r["file_path"], r["arrived_ts"], ok, w, s))
    return out


def import_model(files, stored_keys: set, stored_seconds: set, by_arrival: bool = False,
                 claimed: set | None = None):
    """Report ``{path: (workouts_inserted, samples_inserted)}`` and the rows it appends.

    Applies the batch rules: per key the valid file with the smallest path
    (or earliest arrival, then path) wins; a winner appends its summary when
    the key is not stored and those samples whose second is not stored.
    """
    claimed = claimed or set()
    best = {}
    for path, arrived, ok, w, s in files:
        if not ok:
            continue
        key = (w["athlete"], w["workout_id"])
        if key in claimed:
            continue
        rank = (arrived, path) if by_arrival else (path,)
        if key not in best or rank < best[key][0]:
            best[key] = (rank, path)
    winners = {v[1] for v in best.values()}
    report, new_workouts, new_samples = {}, [], []
    for path, arrived, ok, w, s in files:
        if path not in winners:
            report[path] = (0, 0)
            continue
        key = (w["athlete"], w["workout_id"])
        wi = 0 if key in stored_keys else 1
        if wi:
            new_workouts.append(dict(w, source_file=path))
        added = [(key[0], key[1], e, hr) for e, hr, _ in s if (key[0], key[1], e) not in stored_seconds]
        new_samples.extend((path,) + a for a in added)
        report[path] = (wi, len(added))
    return report, new_workouts, new_samples, best
