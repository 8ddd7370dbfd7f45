"""Landed device exports: listing, parsing, validation and typed rows.

An export is one CSV text with two sections: a summary header and one summary
record, then a sample header and one record per second. Each landed file is a
row of ``hr_exports`` (``file_path``, ``arrived_ts``, ``content``).

Parsing is row-local: every file is tokenised, validated and typed inside its
own row with built-in string and array functions, and its samples are kept as
an array of structs in that row. No step needs rows of two files at once, so
the whole parse is one narrow stage that scales with the number of input
partitions and never shuffles the raw text. ``read_samples`` then explodes the
array; every sample carries its file's workout key without a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsekit.functions.columns import hms_seconds, strip_ws, workout_id
from pulsekit.functions.csvtext import (
    csv_fields,
    csv_fields_tile,
    normalise_text,
    split_records,
)

# Exact first record of every export: the 27 summary column titles and a trailing comma.
SUMMARY_HEADER = (
    "Name,Sport,Date,Start time,Duration,Total distance (km),Average heart rate (bpm),"
    "Average speed (km/h),Max speed (km/h),Average pace (min/km),Max pace (min/km),Calories,"
    "Fat percentage of calories(%),Average cadence (rpm),Average stride length (cm),"
    "Running index,Training load,Ascent (m),Descent (m),Average power (W),Max power (W),"
    "Notes,Height (cm),Weight (kg),HR max,HR sit,VO2max,"
)

# Exact third record: the 11 sample column titles and a trailing comma.
SAMPLE_HEADER = (
    "Sample rate,Time,HR (bpm),Speed (km/h),Pace (min/km),Cadence,Altitude (m),"
    "Stride length (m),Distances (m),Temperatures (C),Power (W),"
)

SUMMARY_FIELD_COUNT = 28
SAMPLE_FIELD_COUNT = 12

# Export files carry this extension, in upper case.
EXPORT_SUFFIX = ".CSV"
# Name prefix the original importer gave to files it had already loaded.
IMPORTED_PREFIX = "Imported_"

# ``\z`` is the very end; ``$`` would let a last line break pass.
_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"
_DATE = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"
_CLOCK = r"^[0-9]{2}:[0-5][0-9]:[0-5][0-9]\z"
_TIME_OF_DAY = r"^(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

# Summary positions (0-based) and the column each one becomes.
SUMMARY_INTS = {6: "avg_hr_bpm", 11: "calories", 24: "hr_max", 25: "hr_sit", 26: "vo2max"}
SUMMARY_DECIMALS = {22: "height_cm", 23: "weight_kg"}
SUMMARY_DOUBLES = {
    5: "distance_km", 7: "avg_speed_kmh", 8: "max_speed_kmh", 12: "fat_calories_pct",
    13: "avg_cadence_rpm", 14: "avg_stride_cm", 15: "running_index", 16: "training_load",
    17: "ascent_m", 18: "descent_m", 19: "avg_power_w", 20: "max_power_w",
}
SUMMARY_TEXTS = {9: "avg_pace", 10: "max_pace", 21: "notes"}

# Sample positions (0-based) of the measures that are parsed as doubles.
SAMPLE_DOUBLES = {3: "speed_kmh", 5: "cadence", 6: "altitude_m", 7: "stride_m",
                   8: "distance_m", 9: "temperature_c", 10: "power_w"}

WORKOUT_COLUMNS = (
    "source_file", "athlete", "sport", "workout_date", "start_ts", "duration_s",
    "avg_hr_bpm", "calories", "notes", "height_cm", "weight_kg", "hr_max", "hr_sit",
    "vo2max", "workout_id",
)

SAMPLE_COLUMNS = (
    "source_file", "athlete", "workout_id", "workout_date", "elapsed_s", "hr_bpm", "sample_rate",
)


def _blank_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def _int_ok(c: Column) -> Column:
    """Empty, or an integer that fits an int."""
    return (c == "") | (c.rlike(_INTEGER) & c.try_cast("int").isNotNull())


def _decimal_ok(c: Column) -> Column:
    return (c == "") | (c.rlike(_DECIMAL) & c.try_cast("double").isNotNull())


def file_name(path: Column) -> Column:
    """The part of a path after its last ``/``."""
    return F.substring_index(path, "/", -1)


def is_listed(path: Column, prefix: str = "") -> Column:
    """Whether an import with name prefix ``prefix`` takes the file at ``path``.

    Names compare byte for byte: the extension must be upper-case ``.CSV``,
    and names the original importer marked as loaded are skipped unless the
    prefix itself asks for them.
    """
    name = file_name(path)
    cond = name.startswith(prefix) & name.endswith(EXPORT_SUFFIX)
    if not prefix.startswith(IMPORTED_PREFIX):
        cond = cond & ~name.startswith(IMPORTED_PREFIX)
    return cond


def listed_exports(exports: DataFrame, prefix: str = "") -> DataFrame:
    """Landed files an import takes, with ``source_file`` naming each one."""
    return exports.where(is_listed(F.col("file_path"), prefix)).withColumnRenamed(
        "file_path", "source_file"
    )


def discover_exports(exports: DataFrame, prefix: str = "") -> DataFrame:
    """One row per listed file: ``source_file``, ``arrived_ts``."""
    return listed_exports(exports, prefix).select("source_file", "arrived_ts")


# Pieces of one sample line: any field (quoted or plain), the clock, the heart rate.
_ANY_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"\n]*+)'
_CLOCK_TEXT = r"[0-9]{2}:[0-5][0-9]:[0-5][0-9]"
_HR_FIELD = r'(?:[+-]?[0-9]++|"[+-]?[0-9]++"|"")?'
_SAMPLE_LINE = rf'{_ANY_FIELD},(?:{_CLOCK_TEXT}|"{_CLOCK_TEXT}"),{_HR_FIELD}(?:,{_ANY_FIELD}){{9}}\n'
# A whole sample section: one or more well-formed 12-field sample lines.
_SAMPLE_SECTION = rf"^(?:{_SAMPLE_LINE})++\z"
# The first three records of a normalised text, with their line feeds.
_HEAD = r'^((?:(?:"(?:[^"]++|"")*+"|[^"\n]++)*+\n){3})'


def parse_exports(listed: DataFrame) -> DataFrame:
    """Tokenise, validate and type every listed file, one row per file.

    Output: ``source_file``, ``arrived_ts``, ``reason`` (null for a valid
    file, else why it is rejected), the typed summary columns of the stored
    workout table, ``workout_id``, ``sample_lines`` (the raw sample records of
    a valid file, in file order) and ``sample_count``.

    Only the first three records are tokenised one by one. The sample section
    is checked as a whole by one regular expression, then split into lines
    once; the clocks and heart rates taken from those lines are checked for
    repeats and for integer range, all in generated code. The sample lines are typed after they are exploded into
    rows (``read_samples``).
    """
    # Each step is its own projection so that every costly expression is
    # evaluated once per file.
    step0 = listed.select(
        "source_file",
        "arrived_ts",
        (F.length("content") == 0).alias("_empty"),
        normalise_text(F.col("content")).alias("_text"),
    )
    step1 = step0.select(
        "source_file", "arrived_ts", "_empty", "_text",
        F.regexp_extract("_text", _HEAD, 1).alias("_head"),
    )
    head = F.col("_head")
    step2 = step1.select(
        "source_file", "arrived_ts", "_empty",
        (head != "").alias("_has_head"),
        split_records(head).alias("_head_records"),
        F.substring(F.col("_text"), F.length(head) + 1, F.length("_text")).alias("_section"),
    )
    hrec = F.col("_head_records")
    summary_rec = F.coalesce(F.get(hrec, 1), F.lit(""))
    section = F.col("_section")
    step3 = step2.select(
        "source_file", "arrived_ts", "_empty", "_has_head", "_section",
        (F.get(hrec, 0) == SUMMARY_HEADER).alias("_summary_header"),
        (F.get(hrec, 2) == SAMPLE_HEADER).alias("_sample_header"),
        csv_fields(summary_rec).alias("_s"),
        csv_fields_tile(summary_rec).alias("_s_tile"),
        section.rlike(_SAMPLE_SECTION).alias("_section_ok"),
    )
    section_ok = F.col("_section_ok")
    # A well-formed section is split into its lines once. Without quotes
    # (nearly every export) a line ends at each line feed and its n-th field
    # is the text after its (n-1)-th comma; with quotes the record and field
    # tokenisers step over quoted commas and line breaks.
    plain = F.instr(section, '"') == 0
    lines = F.when(plain, F.array_remove(F.split(section, "\n", -1), "")).otherwise(split_records(section))
    step4a = step3.select("*", F.when(section_ok, lines).alias("_lines"))
    line_arr = F.col("_lines")

    def nth_field(pos: int) -> Column:
        """Field ``pos`` (0-based) of every line, unquoted."""
        return F.when(
            plain,
            F.transform(line_arr, lambda ln: F.substring_index(F.substring_index(ln, ",", pos + 1), ",", -1)),
        ).otherwise(F.transform(line_arr, lambda ln: F.get(csv_fields(ln), pos)))

    step4 = step4a.select("*", nth_field(1).alias("_clocks"), nth_field(2).alias("_hr_texts"))

    s = F.col("_s")

    def field(pos: int) -> Column:
        return F.coalesce(F.get(s, pos), F.lit(""))

    name, date_txt, start_txt, dur_txt = field(0), field(2), field(3), field(4)
    workout_date = F.when(date_txt.rlike(_DATE), F.try_to_date(date_txt, "dd-MM-yyyy"))
    ints_ok = F.lit(True)
    for pos in SUMMARY_INTS:
        ints_ok = ints_ok & _int_ok(field(pos))
    decimals_ok = F.lit(True)
    for pos in SUMMARY_DECIMALS:
        decimals_ok = decimals_ok & _decimal_ok(field(pos))
    clocks = F.col("_clocks")

    # Checks in order; the first failing one names the reason.
    checks = [
        (F.col("_empty"), F.lit("zero-byte file")),
        (~F.col("_has_head"), F.lit("unclosed quote or fewer than three records")),
        (~F.coalesce(F.col("_summary_header"), F.lit(False)), F.lit("first record is not the summary header")),
        (~F.coalesce(F.col("_sample_header"), F.lit(False)), F.lit("third record is not the sample header")),
        (~F.col("_s_tile") | (F.size(s) != SUMMARY_FIELD_COUNT),
         F.concat(F.lit("summary record has "), F.size(s).cast("string"), F.lit(" fields"))),
        (strip_ws(name) == "", F.lit("blank Name")),
        (workout_date.isNull(), F.concat(F.lit("Date is not a dd-MM-yyyy day: "), date_txt)),
        (~start_txt.rlike(_TIME_OF_DAY), F.concat(F.lit("Start time is not HH:mm:ss: "), start_txt)),
        (~dur_txt.rlike(_CLOCK), F.concat(F.lit("Duration is not HH:mm:ss: "), dur_txt)),
        (~ints_ok, F.lit("integer summary field is not an integer")),
        (~decimals_ok, F.lit("Height or Weight is not a decimal")),
        (section == "", F.lit("no sample records")),
        (~section_ok, F.lit("malformed sample record or unclosed quote in the sample section")),
        (F.size(F.array_distinct(clocks)) != F.size(clocks), F.lit("repeated sample Time")),
        (F.exists(F.col("_hr_texts"), lambda h: (h != "") & h.try_cast("int").isNull()),
         F.lit("HR does not fit an integer")),
    ]
    reason = F.coalesce(*[F.when(cond, text) for cond, text in checks])
    step5 = step4.select(
        "source_file", "arrived_ts", "_s", "_lines", reason.alias("reason"), workout_date.alias("_date"),
    )

    workout_date = F.col("_date")
    valid = F.col("reason").isNull()
    lines = F.col("_lines")
    typed = [
        F.col("source_file"),
        F.col("arrived_ts"),
        F.col("reason"),
        F.when(valid, strip_ws(name)).alias("athlete"),
        F.when(valid, field(1)).alias("sport"),
        F.when(valid, workout_date).alias("workout_date"),
        F.when(
            valid,
            F.try_make_timestamp_ntz(
                F.year(workout_date), F.month(workout_date), F.dayofmonth(workout_date),
                F.substring(start_txt, 1, 2).cast("int"), F.substring(start_txt, 4, 2).cast("int"),
                F.substring(start_txt, 7, 2).cast("int"),
            ),
        ).alias("start_ts"),
        F.when(valid, hms_seconds(dur_txt)).alias("duration_s"),
    ]
    for pos, col_name in SUMMARY_INTS.items():
        typed.append(F.when(valid, _blank_to_null(field(pos)).try_cast("int")).alias(col_name))
    for pos, col_name in {**SUMMARY_DECIMALS, **SUMMARY_DOUBLES}.items():
        typed.append(F.when(valid, _blank_to_null(field(pos)).try_cast("double")).alias(col_name))
    for pos, col_name in SUMMARY_TEXTS.items():
        typed.append(F.when(valid, _blank_to_null(field(pos))).alias(col_name))
    typed.append(F.when(valid, workout_id(date_txt, start_txt)).alias("workout_id"))
    typed.append(F.when(valid, lines).alias("sample_lines"))
    step6 = step5.select(*typed)
    # The one-element ``inline`` is an optimizer barrier: a later filter on
    # ``reason`` (or any parsed column) is evaluated on the parsed row instead
    # of being pushed down and re-deriving the regular expressions per check.
    out = [c for c in step6.columns]
    return step6.select(
        F.inline(F.array(F.struct(*out, F.coalesce(F.size("sample_lines"), F.lit(0)).alias("sample_count"))))
    )


def type_sample_lines(lines: DataFrame, line_col: str = "_line") -> DataFrame:
    """Type exploded sample lines; every other column of ``lines`` is kept."""
    keep = [c for c in lines.columns if c != line_col]
    split = lines.select(*keep, csv_fields(F.col(line_col)).alias("_f"))
    f = F.col("_f")

    def field(pos: int) -> Column:
        return _blank_to_null(F.get(f, pos))

    cols = [
        hms_seconds(F.get(f, 1)).alias("elapsed_s"),
        field(2).try_cast("int").alias("hr_bpm"),
        field(0).try_cast("int").alias("sample_rate"),
    ]
    for pos, name in SAMPLE_DOUBLES.items():
        cols.append(field(pos).try_cast("double").alias(name))
    cols.append(field(4).alias("pace"))
    return split.select(*keep, *cols)


def valid_exports(parsed: DataFrame) -> DataFrame:
    """Parsed files that passed every check."""
    return parsed.where(F.col("reason").isNull())


def rejected_exports(parsed: DataFrame) -> DataFrame:
    """One row per invalid listed file: ``source_file``, ``reason``."""
    return parsed.where(F.col("reason").isNotNull()).select("source_file", "reason")


def read_workouts(parsed: DataFrame) -> DataFrame:
    """One typed workout row per valid file, with its derived key."""
    return valid_exports(parsed).select(*WORKOUT_COLUMNS)


def explode_samples(parsed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per sample of every valid file, stamped with the file's key.

    ``explode`` of a null array yields no rows, so invalid files drop out
    without a filter.
    """
    lines = parsed.select(
        "source_file", "athlete", "workout_id", "workout_date", *extra,
        F.explode("sample_lines").alias("_line"),
    )
    return type_sample_lines(lines)


def read_samples(parsed: DataFrame) -> DataFrame:
    """Typed per-second rows of every valid file: the columns of ``SAMPLE_COLUMNS``."""
    return explode_samples(parsed).select(*SAMPLE_COLUMNS)
