"""Removal of passages that earlier documents already hold.

Three consecutive lines form a window; windows overlap, one starting at each
line. A window that occurs more than once marks a repeated passage, and every
occurrence but the first gives up its lines. Single lines repeat by chance
(headings, greetings); three in a row do so because they were copied. So does
a long passage on fewer lines, and therefore one or two lines that are long
enough form a window too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsekit.session import stage

_WINDOW = 3
# As many characters make one or two lines a passage: some 35 words, or fewer than 50 short ones.
LONG_PASSAGE = 200
_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())


def line_windows(text: Column, long_passage: int = LONG_PASSAGE) -> Column:
    """A struct for each window of ``text``: first and last line number, and a 128-bit hash of its lines.

    Windows are any three consecutive lines, any line of ``long_passage`` characters,
    and any two shorter lines that have as many together. White space around a
    line doesn't count, and blank lines are passed over.
    """
    def windows(lines: Column) -> Column:
        def hashed(i: Column, n: int) -> Column:
            a, b, c = (F.get(lines, i + k)["line"] if k < n else F.lit(None).cast("string") for k in range(_WINDOW))
            return F.struct(F.get(lines, i)["number"].alias("start"), F.get(lines, i + n - 1)["number"].alias("end"),
                            F.xxhash64(F.lit(n), a, b, c).alias("hash"), F.xxhash64(c, a, b, F.lit(n)).alias("hash2"))

        def long(line: Column, i: Column) -> Column:
            own, following = F.length(line["line"]), F.length(F.get(lines, i + 1)["line"])
            two = (following < long_passage) & (own + following >= long_passage)
            return F.when(own >= long_passage, hashed(i, 1)).when(two, hashed(i, 2))

        three = F.transform(lines, lambda _, i: F.when(i <= F.size(lines) - _WINDOW, hashed(i, _WINDOW)))
        return F.filter(F.concat(three, F.transform(lines, long)), lambda w: w.isNotNull())

    numbered = F.transform(F.split(text, "\n"), lambda line, i: F.struct(i.alias("number"), F.btrim(line, F.lit(_SPACE)).alias("line")))
    # A lambda over a one-element array, so that the lines are split once and not for each window.
    return F.get(F.transform(F.array(F.filter(numbered, lambda x: x["line"] != "")), windows), F.lit(0))


def _covered(windows: Column) -> Column:
    """The numbers of all lines from the start to the end of any of ``windows``."""
    return F.array_distinct(F.flatten(F.transform(windows, lambda w: F.sequence(w["start"], w["end"]))))


def _without(text: Column, covered: Column) -> Column:
    """``text`` without the lines of these numbers."""
    def rest(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), covered)
        return F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")

    # A lambda over a one-element array, so that the lines are split once and not for each of them.
    return F.get(F.transform(F.array(F.split(text, "\n")), rest), F.lit(0))


def remove_repeated_passages(docs: DataFrame, removed: str = "removed_lines", long_passage: int = LONG_PASSAGE) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and their number of lines in column ``removed``.

    A passage is three lines in a row, or one or two with ``long_passage``
    characters together.
    The occurrence that stays is the one in the document with the smallest id
    and there the topmost; one that overlaps it in the same document is not a
    repeat. As a line goes only if an earlier one equals it, no text is lost
    altogether. Documents without repeats keep their text unchanged; a document
    that repeats others from end to end is left with an empty text. Null text stays null. Rows equal in id
    and text count as one document and fare alike. Other columns pass through.
    """
    copy = F.xxhash64("text").alias("_copy")
    windows = stage(
        docs.select("doc_id", copy, F.explode(line_windows(F.col("text"), long_passage)).alias("w"))
        .select("doc_id", "_copy", "w.*"), "line-windows")
    place = F.struct("doc_id", "_copy", "start", "end")
    repeated = windows.groupBy("hash", "hash2").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    repeated = repeated.where("first <> last or first.doc_id is null").select("hash", "hash2", "first")
    other = ~(F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("_copy") == F.col("first._copy")))
    cuts = (
        windows.join(repeated, ["hash", "hash2"]).where(other | (F.col("start") > F.col("first.end")))
        .groupBy(F.col("doc_id").alias("_id"), F.col("_copy").alias("_id_copy"))
        .agg(_covered(F.collect_set(F.struct("start", "end"))).alias("_cuts"))
    )
    columns = [F.when(F.col("_cuts").isNull(), F.col("text")).otherwise(_without(F.col("text"), F.col("_cuts"))).alias("text")
               if c == "text" else docs[c] for c in docs.columns if c != removed]
    return docs.join(cuts, docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_id_copy")), "left"
                     ).select(*columns, F.coalesce(F.array_size("_cuts"), F.lit(0)).alias(removed))
