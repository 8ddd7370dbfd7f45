"""Heart-rate zones: floors, intervals, classification, counts and shares.

Every share is computed by one hash aggregation per group that counts the
readings of each zone side by side (one ``count_if`` per zone). The group's
total is the sum of those counts, so no second aggregation, join or window is
needed, and partial aggregation before the shuffle makes a hot group (a
shared device account with a third of all rows) cost no more than any other.
The per-zone counts are then unpivoted into one row per zone that has
readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsekit.functions.columns import share_percent
from pulsekit.functions.csvtext import csv_fields
from pulsekit.sources import exports as X
from pulsekit.sources.tables import WORKOUT_KEY
from pulsekit.sources.zones import ZoneScheme

# Distance below the lowest reading at which the first zone interval starts.
FLOOR_MARGIN_BPM = 5

NULL_POLICIES = ("drop", "last_zone")


def _check_policy(null_policy: str) -> bool:
    if null_policy not in NULL_POLICIES:
        raise ValueError(f"null_policy must be one of {NULL_POLICIES}")
    return null_policy == "last_zone"


def classify_samples(
    samples: DataFrame, scheme: ZoneScheme, null_policy: str = "drop", hr_col: str = "hr_bpm"
) -> DataFrame:
    """Add ``zone`` to each reading.

    ``null_policy="drop"`` leaves out readings without a heart rate;
    ``"last_zone"`` puts them in the top zone, as the original tool did.
    """
    nulls_to_top = _check_policy(null_policy)
    hr = F.col(hr_col)
    out = samples if nulls_to_top else samples.where(hr.isNotNull())
    return out.withColumn("zone", scheme.classify(hr, nulls_to_top=nulls_to_top))


def _zone_count_columns(samples: DataFrame, scheme: ZoneScheme, by: Sequence[str],
                        null_policy: str, hr_col: str) -> tuple[DataFrame, list[str]]:
    """One row per group with a count column per zone (``_n0``, ``_n1``, ...)."""
    nulls_to_top = _check_policy(null_policy)
    hr = F.col(hr_col)
    rows = samples if nulls_to_top else samples.where(hr.isNotNull())
    zoned = rows.select(*by, scheme.classify(hr, nulls_to_top=nulls_to_top).alias("_zone"))
    names = [f"_n{i}" for i in range(len(scheme.labels))]
    aggs = [F.count_if(F.col("_zone") == F.lit(z)).alias(n) for z, n in zip(scheme.labels, names)]
    grouped = zoned.groupBy(*by).agg(*aggs) if by else zoned.agg(*aggs)
    return grouped, names


def _unpivot(grouped: DataFrame, scheme: ZoneScheme, names: list[str], by: Sequence[str],
             value_col: str) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(z).alias("zone"), F.col(n).alias(value_col))
                      for z, n in zip(scheme.labels, names)])
    return grouped.select(*by, F.inline(pairs)).where(F.col(value_col) > 0)


def zone_counts(samples: DataFrame, scheme: ZoneScheme, by: Sequence[str] = ("athlete", "workout_id"),
                null_policy: str = "drop", hr_col: str = "hr_bpm", count_col: str = "samples") -> DataFrame:
    """Readings per group and zone; zones without readings have no row."""
    by = list(by)
    grouped, names = _zone_count_columns(samples, scheme, by, null_policy, hr_col)
    return _unpivot(grouped, scheme, names, by, count_col)


def zone_percentages(samples: DataFrame, scheme: ZoneScheme, by: Sequence[str] = ("athlete", "workout_id"),
                     null_policy: str = "drop", hr_col: str = "hr_bpm") -> DataFrame:
    """Each zone's share of a group's readings, in percent to two decimals (ties to even).

    ``by=()`` gives one distribution over all rows. Groups without counted
    readings give no rows and no division.
    """
    by = list(by)
    grouped, names = _zone_count_columns(samples, scheme, by, null_policy, hr_col)
    return _shares_from_columns(grouped, scheme, names, by)


def file_zone_counts(parsed: DataFrame, scheme: ZoneScheme) -> DataFrame:
    """Valid parsed files with one count column per zone (``_n0``...) over their non-null readings.

    Each file is one row holding its sample lines, so the counts are taken in
    that row with array functions: no sample row is materialised and nothing
    is shuffled.
    """
    valid = X.valid_exports(parsed)
    hr_texts = F.transform("sample_lines", lambda line: F.get(csv_fields(line), 2))
    hrs = F.transform(hr_texts, lambda t: F.when(t != "", t).try_cast("int"))
    # Each reading is classified once; a missing reading gets no zone.
    zones = F.transform(hrs, lambda h: F.when(h.isNotNull(), scheme.classify(h)))
    with_zone = valid.select("athlete", "workout_id", "source_file", "arrived_ts", zones.alias("_z"))

    def is_label(label: int):
        return lambda z: z == F.lit(label)

    counts = [
        F.size(F.filter("_z", is_label(z))).cast("long").alias(f"_n{i}") for i, z in enumerate(scheme.labels)
    ]
    return with_zone.select("athlete", "workout_id", "source_file", "arrived_ts", *counts)


def file_zone_percentages(parsed: DataFrame, scheme: ZoneScheme) -> DataFrame:
    """Zone shares of each valid parsed file (``source_file``, ``zone``, ``percentage``), computed in its row."""
    counts = file_zone_counts(parsed, scheme)
    names = [f"_n{i}" for i in range(len(scheme.labels))]
    return _shares_from_columns(counts, scheme, names, ["source_file"])


def _shares_from_columns(grouped: DataFrame, scheme: ZoneScheme, names: list[str], by: list[str]) -> DataFrame:
    """One row per group and zone with readings, from per-zone count columns."""
    total = None
    for n in names:
        total = F.col(n) if total is None else total + F.col(n)
    with_total = grouped.withColumn("_total", total)
    pairs = F.array(*[F.struct(F.lit(z).alias("zone"), F.col(n).alias("_count"))
                      for z, n in zip(scheme.labels, names)])
    long = with_total.select(*by, "_total", F.inline(pairs)).where(F.col("_count") > 0)
    return long.select(*by, "zone", share_percent(F.col("_count"), F.col("_total")).alias("percentage"))


def dated_zone_percentages(samples: DataFrame, scheme: ZoneScheme) -> DataFrame:
    """Zone shares of each workout with its date, the smallest one if its rows differ."""
    zoned = samples.select(*WORKOUT_KEY, "workout_date", scheme.classify(F.col("hr_bpm")).alias("_zone"))
    names = [f"_n{i}" for i in range(len(scheme.labels))]
    counts = zoned.groupBy(*WORKOUT_KEY).agg(
        F.min("workout_date").alias("workout_date"),
        *[F.count_if(F.col("_zone") == F.lit(z)).alias(n) for z, n in zip(scheme.labels, names)])
    return _shares_from_columns(counts, scheme, names, [*WORKOUT_KEY, "workout_date"])


def shares_from_counts(counts: DataFrame, by: Sequence[str], count_col: str) -> DataFrame:
    """Percentages from already aggregated ``(by..., zone, count)`` rows.

    The window spans one group's zone rows only (at most one per zone).
    """
    by = list(by)
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    return counts.select(
        *by, "zone", share_percent(F.col(count_col), F.sum(count_col).over(w)).alias("percentage")
    )


def hr_floor(samples: DataFrame, by: Sequence[str] = ("athlete", "workout_id"),
             margin: int = FLOOR_MARGIN_BPM) -> DataFrame:
    """Lowest non-null heart rate per group and the zone floor ``margin`` below it."""
    agg = samples.groupBy(*by).agg(F.min("hr_bpm").alias("min_hr_bpm"))
    return agg.withColumn("floor_bpm", (F.col("min_hr_bpm") - F.lit(margin)).cast("int"))


def zone_bounds(zones: DataFrame, samples: DataFrame | None = None,
                margin: int = FLOOR_MARGIN_BPM) -> DataFrame:
    """Closed-open intervals ``[lower_bpm, upper_bpm)`` per zone, in label order.

    Each lower bound is the previous zone's upper bound. The first is the
    lowest reading of ``samples`` less ``margin`` (null without readings or
    without ``samples``). The window runs over the validated zone table only.
    """
    floor = F.lit(None).cast("int")
    if samples is not None:
        floor = samples.select((F.min("hr_bpm") - F.lit(margin)).cast("int")).scalar()
    w = Window.orderBy("zone")
    return zones.select(
        F.col("zone").cast("int").alias("zone"),
        F.coalesce(F.lag("upper_bpm").over(w).cast("int"), floor).alias("lower_bpm"),
        F.col("upper_bpm").cast("int").alias("upper_bpm"),
    )
