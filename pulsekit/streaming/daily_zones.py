"""Seconds per athlete, day and zone, kept up to date as export files stream in.

The totals are a table of additions. The first counts what the store holds
before the stream begins; after that each micro-batch of the import adds the
seconds it is about to append, under its own number. Appended seconds are new
to the store, so additions never overlap, and a batch that runs again replaces
its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.operators.quality import split_by_repeats
from pulsekit.operators.zones import zone_counts
from pulsekit.plans.ingest import ImportPlan, Store, path_exists
from pulsekit.sources.tables import SAMPLE_KEY, WORKOUT_KEY
from pulsekit.sources.zones import ZoneScheme
from pulsekit.streaming.incremental import IncrementalImport

TOTALS_DIR = "_daily_zone_totals"
_DAY = ("athlete", "day")
_FIRST = -1


class DailyZoneImport(IncrementalImport):
    """An import into ``store`` that also keeps its daily zone totals.

    All later imports into the store must use it, or their seconds are missing
    from the totals.
    """

    def __init__(self, store: Store, scheme: ZoneScheme, keys: Sequence[str] = WORKOUT_KEY, prefix: str = ""):
        super().__init__(store, keys, prefix)
        self.scheme = scheme
        if not path_exists(store.spark, self._batch_path(self.totals_path, _FIRST) + "/_SUCCESS"):
            once, repeated = split_by_repeats(store.samples())
            day = F.col("workout_date").alias("day")
            self._add(once.select(*SAMPLE_KEY, "hr_bpm", day).unionByName(repeated.groupBy(*SAMPLE_KEY).agg(
                F.min("hr_bpm").alias("hr_bpm"), F.min("workout_date").alias("day"))), _FIRST)

    @property
    def totals_path(self) -> str:
        return f"{self.store.root.rstrip('/')}/{TOTALS_DIR}"

    def _add(self, seconds: DataFrame, batch_id: int) -> None:
        counts = zone_counts(seconds, self.scheme, by=_DAY, count_col="seconds")
        counts.write.mode("overwrite").parquet(self._batch_path(self.totals_path, batch_id))

    def record(self, plan: ImportPlan, batch_id: int) -> None:
        self._add(plan.new_samples.withColumnRenamed("workout_date", "day"), batch_id)

    def totals(self) -> DataFrame:
        """Seconds with a reading of each ``athlete``, ``day`` and ``zone`` in the store."""
        added = self.store.spark.read.schema("athlete string, day date, zone int, seconds long").parquet(self.totals_path)
        return added.groupBy(*_DAY, "zone").agg(F.sum("seconds").alias("seconds"))
