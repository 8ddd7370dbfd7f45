"""CSV tokenising of a whole file held in one string column.

A device export is one text value. Records are found with one regular
expression that steps over quoted sections, so a line break inside a quoted
note never ends a record. All quantifiers are possessive: the JVM matcher
never backtracks and runs in time linear in the text.

The tokenisers do not raise on malformed text. Instead each has a *tiling*
check: the pieces found, plus their separators, must add up to the whole
input. Any stray or unclosed quote breaks the tiling and marks the text bad.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One record: quoted sections (which may hold commas, doubled quotes and line
# breaks) or any other character except a quote or a line feed; then a line feed.
RECORD_PATTERN = r'((?:"(?:[^"]++|"")*+"|[^"\n]++)*+)\n'

# One field: a whole quoted value or a run without commas and quotes, that
# starts the record or follows a comma, and ends at a comma (consumed) or at
# the end of the record. Consuming the comma keeps an empty first field from
# being an empty match, after which the matcher would step over that comma.
FIELD_PATTERN = r'(?:^|(?<=,))("(?:[^"]++|"")*+"|[^,"]*+)(?:,|$)'


def normalise_text(text: Column) -> Column:
    """CRLF becomes LF everywhere, and the text ends with one LF."""
    lf = F.replace(text, F.lit("\r\n"), F.lit("\n"))
    return F.when(lf.endswith("\n") | (lf == ""), lf).otherwise(F.concat(lf, F.lit("\n")))


def split_records(norm: Column) -> Column:
    """Record strings (without their line ends) of a normalised CSV text."""
    return F.regexp_extract_all(norm, F.lit(RECORD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Value of a raw CSV field: a quoted field loses its quotes and ``""`` becomes ``"``."""
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def _raw_fields(record: Column) -> Column:
    return F.regexp_extract_all(record, F.lit(FIELD_PATTERN), 1)


def csv_fields(record: Column) -> Column:
    """Field values of one record.

    A record without quotes (nearly every sample line) is split directly; a
    quoted record goes through the field tokeniser and is unquoted.
    """
    return F.when(F.instr(record, '"') == 0, F.split(record, ",", -1)).otherwise(
        F.transform(_raw_fields(record), unquote)
    )


def csv_fields_tile(record: Column) -> Column:
    """Whether the fields of ``record`` are well formed (quotes only around whole fields)."""
    raw = _raw_fields(record)
    covered = F.aggregate(raw, F.lit(0), lambda acc, f: acc + F.length(f)) + F.size(raw) - 1
    return (F.instr(record, '"') == 0) | (covered == F.length(record))
