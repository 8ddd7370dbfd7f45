"""Live zone shares: per-workout zone percentages kept current as exports land.

Each landed file is parsed in its own row, and its zone counts are computed
in that row too (one count per zone over the file's heart rates). The first
valid file to arrive (ties by path) claims its workout; later copies or
re-exports of that workout never change its figures.

A copy may arrive months later, so no span of time is long enough to forget a
claim. The stream therefore keeps no state of its own. Its output table, one
row for each claimed workout, is what it remembers: it is divided by the day
on which workouts started, which all copies share, and a micro-batch reads only
the days it brings. Each micro-batch writes a folder named by its number, so
one that runs again replaces its own rows.

Percentages are computed from the stored counts with the same expression as
the batch reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsekit.functions.columns import share_percent
from pulsekit.operators.zones import file_zone_counts
from pulsekit.plans.ingest import path_exists
from pulsekit.session import StageArea
from pulsekit.sources import exports as X
from pulsekit.sources.tables import WORKOUT_KEY
from pulsekit.sources.zones import ZoneScheme
from pulsekit.streaming.incremental import start_import

_CLAIMED = ("athlete string, workout_id string, source_file string, "
            "counts array<struct<zone: int, n: bigint>>, batch_id bigint, started string")


class LiveZoneReport:
    """The per-micro-batch step of the live report: adds workouts not yet claimed to the table at ``sink``."""

    def __init__(self, scheme: ZoneScheme, sink: str, prefix: str = ""):
        self.scheme = scheme
        self.sink = sink.rstrip("/")
        self.prefix = prefix

    def _first_files(self, batch: DataFrame) -> DataFrame:
        """One row for each workout in ``batch``: the zone counts of its earliest file."""
        files = file_zone_counts(X.parse_exports(X.listed_exports(batch, self.prefix)), self.scheme)
        counts = F.array(*[F.struct(F.lit(zone).cast("int").alias("zone"), F.col(f"_n{i}").alias("n"))
                           for i, zone in enumerate(self.scheme.labels)])
        # The key starts with the workout's date.
        return files.groupBy(*WORKOUT_KEY).agg(
            F.min_by(F.struct("source_file", counts.alias("counts")), F.struct("arrived_ts", "source_file")).alias("first")
        ).select(*WORKOUT_KEY, "first.*", F.substring("workout_id", 1, 10).alias("started"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        area = StageArea(spark)
        found = area.stage(self._first_files(batch), "live-zones")
        new = found
        if path_exists(spark, self.sink):
            # Bounded by the calendar.
            days = [r["started"] for r in found.select("started").distinct().collect()]
            claimed = spark.read.schema(_CLAIMED).parquet(self.sink).where(
                (F.col("batch_id") < batch_id) & F.col("started").isin(days))
            new = found.join(claimed.select(*WORKOUT_KEY), list(WORKOUT_KEY), "left_anti")
        (new.repartition("started").write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("started").parquet(f"{self.sink}/batch_id={batch_id}"))
        area.release()


def start_live_zone_percentages(exports_stream: DataFrame, scheme: ZoneScheme, sink: str, checkpoint: str,
                                prefix: str = "", available_now: bool = True) -> StreamingQuery:
    """Start the live report, adding claimed workouts' zone counts to the ``sink`` table."""
    return start_import(exports_stream, LiveZoneReport(scheme, sink, prefix), checkpoint, available_now)


def read_live_zone_percentages(spark: SparkSession, sink: str) -> DataFrame:
    """Current per-workout zone shares from the live report's sink table."""
    claimed = spark.read.schema(_CLAIMED).parquet(sink)
    total = F.aggregate("counts", F.lit(0).cast("bigint"), lambda sum_, c: sum_ + c["n"])
    counts = claimed.select(*WORKOUT_KEY, total.alias("total"), F.inline("counts")).where("n > 0")
    return counts.select(*WORKOUT_KEY, "zone", share_percent(F.col("n"), F.col("total")).alias("percentage"))
