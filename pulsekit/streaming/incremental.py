"""Incremental import: landed export files read as a stream.

The stream's own checkpoint records which landed files were read, so a
restart resumes after the last committed micro-batch and no file is read
twice. Inside each micro-batch (``foreachBatch``) the batch import of
``pulsekit.plans.ingest`` runs with two differences:

* a key's winner is its earliest-arriving valid file (ties by path), and
* a key that an earlier micro-batch already gave to a file loses outright.

Both come from a *claims* table next to the store: one row per key with the
micro-batch that claimed it. Together they make the result independent of
how the stream is cut into micro-batches, as long as files arrive in order.

``foreachBatch`` may run a micro-batch again after a failure. Each batch
therefore first writes its report and claims into partitions named by its
batch id (replacing any earlier attempt), and reuses them if they already
exist; the appends that follow skip rows the store already holds. A retried
batch thus reports what the first attempt planned and writes only what is
missing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsekit.operators import keys as K
from pulsekit.operators.quality import without_seconds
from pulsekit.plans.ingest import ImportPlan, Store, path_exists, plan_import
from pulsekit.session import StageArea
from pulsekit.sources import exports as X
from pulsekit.sources.tables import EXPORTS_SCHEMA, WORKOUT_KEY

REPORT_DIR = "_ingest_report"
CLAIMS_DIR = "_ingest_claims"


def read_exports_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the rows of export tables (Parquet, ``hr_exports`` schema) landing in a folder."""
    reader = spark.readStream.schema(EXPORTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


class IncrementalImport:
    """The per-micro-batch step of the streaming import into ``store``."""

    def __init__(self, store: Store, keys: Sequence[str] = WORKOUT_KEY, prefix: str = ""):
        self.store = store
        self.keys = list(keys)
        self.prefix = prefix

    @property
    def report_path(self) -> str:
        return f"{self.store.root.rstrip('/')}/{REPORT_DIR}"

    @property
    def claims_path(self) -> str:
        return f"{self.store.root.rstrip('/')}/{CLAIMS_DIR}"

    def _batch_path(self, base: str, batch_id: int) -> str:
        return f"{base}/batch_id={batch_id}"

    def _earlier_claims(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        if not path_exists(spark, self.claims_path):
            return None
        # With a schema the folder can be read even if a first write to it was cut off.
        schema = ", ".join(f"{c} string" for c in (*self.keys, "source_file")) + ", batch_id long"
        return spark.read.schema(schema).parquet(self.claims_path).where(F.col("batch_id") < batch_id)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        area = StageArea(spark)
        parsed = area.stage(X.parse_exports(X.listed_exports(batch, self.prefix)), "stream-parsed")
        report_dir = self._batch_path(self.report_path, batch_id)
        if path_exists(spark, report_dir + "/_SUCCESS"):
            # A retry: the plan of the first attempt stands; fill in what is missing.
            claims = spark.read.parquet(self._batch_path(self.claims_path, batch_id))
            self._append(parsed, claims, area)
        else:
            plan = plan_import(parsed, self.store, self.keys, K.BY_ARRIVAL,
                               claimed=self._earlier_claims(spark, batch_id), area=area)
            plan.winners.write.mode("overwrite").parquet(self._batch_path(self.claims_path, batch_id))
            self.record(plan, batch_id)
            plan.report.write.mode("overwrite").parquet(report_dir)
            self.store.append_samples(plan.new_samples)
            self.store.append_workouts(plan.new_workouts)
        area.release()

    def record(self, plan: ImportPlan, batch_id: int) -> None:
        """Keep what else follows from a micro-batch's plan; called again if the batch is planned again."""

    def _append(self, parsed: DataFrame, claims: DataFrame, area: StageArea) -> None:
        """Append the winners' rows that the store lacks: samples first, then summaries."""
        mine = parsed.join(claims.select("source_file"), "source_file", "left_semi")
        samples = X.explode_samples(mine)
        stored = self.store.seconds_of(X.valid_exports(mine), self.keys)
        self.store.append_samples(area.stage(without_seconds(samples, stored), "stream-samples"))
        summaries = X.valid_exports(mine).select(*self.store.workouts().columns)
        stored_keys = self.store.workouts().select(*self.keys).distinct()
        self.store.append_workouts(area.stage(summaries.join(stored_keys, self.keys, "left_anti"),
                                              "stream-workouts"))

    def report(self, spark: SparkSession) -> DataFrame:
        """Every report row written so far: one per listed file read by the stream."""
        return spark.read.parquet(self.report_path).select("source_file", "workouts_inserted", "samples_inserted")


def import_incremental(exports_stream: DataFrame, store: Store, checkpoint: str,
                       keys: Sequence[str] = WORKOUT_KEY, prefix: str = "",
                       available_now: bool = True) -> tuple[StreamingQuery, IncrementalImport]:
    """Start the streaming import of ``exports_stream`` into ``store``.

    With ``available_now`` the query processes what has landed and stops;
    otherwise it keeps running and picks up new files as they land.
    """
    step = IncrementalImport(store, keys, prefix)
    return start_import(exports_stream, step, checkpoint, available_now), step


def start_import(exports_stream: DataFrame, step: Callable[[DataFrame, int], None], checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Run ``step`` on each micro-batch of ``exports_stream``."""
    writer = exports_stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
