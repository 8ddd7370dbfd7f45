"""Zone thresholds: validation and the per-reading zone lookup.

A zone table lists a label and an exclusive upper heart rate per zone. A
reading belongs to the lowest-labelled zone whose upper bound is above it; a
reading at or above the last bound stays in the last zone. The thresholds must
rise strictly with the label, otherwise two zones could claim one reading.

The table is configuration (five rows as shipped). It is read once, checked,
and compiled into a ``CASE`` expression, so classifying a reading is a few
integer comparisons inside generated code, with no join and no Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class ZoneTableError(ValueError):
    """The zone table is empty, repeats a label, holds a null or does not rise."""


@dataclass(frozen=True)
class ZoneScheme:
    """Validated thresholds, ordered by zone label."""

    zones: tuple[tuple[int, int], ...]

    @property
    def labels(self) -> list[int]:
        return [z for z, _ in self.zones]

    @property
    def top(self) -> int:
        return self.zones[-1][0]

    def classify(self, hr: Column, nulls_to_top: bool = False) -> Column:
        """Zone label of a heart-rate column; null stays null unless ``nulls_to_top``."""
        expr = None
        for zone, upper in self.zones[:-1]:
            expr = (F.when(hr < F.lit(upper), F.lit(zone)) if expr is None
                    else expr.when(hr < F.lit(upper), F.lit(zone)))
        top = F.lit(self.top)
        expr = top if expr is None else expr.otherwise(top)
        if nulls_to_top:
            return expr
        return F.when(hr.isNotNull(), expr)


def validate_zone_rows(rows: list[tuple]) -> ZoneScheme:
    """Check ``(zone, upper_bpm)`` rows and return them as a scheme."""
    if not rows:
        raise ZoneTableError("zone table is empty")
    if any(z is None or u is None for z, u in rows):
        raise ZoneTableError("zone table holds a null label or threshold")
    ordered = sorted((int(z), int(u)) for z, u in rows)
    labels = [z for z, _ in ordered]
    if len(set(labels)) != len(labels):
        raise ZoneTableError("zone label occurs twice")
    uppers = [u for _, u in ordered]
    if any(b <= a for a, b in zip(uppers, uppers[1:])):
        raise ZoneTableError("upper_bpm does not rise strictly with zone")
    return ZoneScheme(tuple(ordered))


def read_zones_csv(spark: SparkSession, path: str) -> DataFrame:
    """Zone thresholds from a CSV file with a ``Zone,HR`` header, as ``zone``, ``upper_bpm``."""
    raw = spark.read.csv(path, header=True, schema="Zone int, HR int", enforceSchema=False)
    return raw.select(F.col("Zone").alias("zone"), F.col("HR").alias("upper_bpm"))


def zone_scheme(zones: DataFrame) -> ZoneScheme:
    """Read and validate a zone table (configuration, which does not grow with the data)."""
    rows = zones.select("zone", "upper_bpm").collect()
    return validate_zone_rows([(r["zone"], r["upper_bpm"]) for r in rows])


def load_zones(zones: DataFrame) -> DataFrame:
    """The validated zone table, ordered by label; raises ``ZoneTableError`` if invalid."""
    zone_scheme(zones)
    return zones.select(F.col("zone").cast("int"), F.col("upper_bpm").cast("int")).orderBy("zone")
