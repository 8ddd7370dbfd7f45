"""Loading landed exports into the stored tables, and rewriting them.

``import_exports`` is idempotent without transactions:

1. the listed exports are parsed once and staged, so every later step reads
   the same frozen rows;
2. per workout key one valid file wins; winners append the samples whose
   ``(athlete, workout_id, elapsed_s)`` the store lacks, and the summary row
   when the store lacks the key;
3. the per-file report and the rows to append are staged *before* the first
   write, because an anti-join evaluated after the append would find nothing;
4. samples are written first and summaries last, so a run that stops between
   the two leaves orphan samples that the next run completes, never a
   summary without its samples.

A rerun therefore reports zeros and changes nothing, and an interrupted run
followed by a rerun leaves the tables of one clean run. One writer at a time
is assumed.

Joins against the store read the key columns alone, and cut them down to the
batch's keys before seconds are compared.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.operators import keys as K
from pulsekit.operators.quality import dedupe_samples, seconds_by_stretch, without_seconds
from pulsekit.session import StageArea, stage
from pulsekit.sources import exports as X
from pulsekit.sources.folder import read_export_folder
from pulsekit.sources.repairs import repairs
from pulsekit.sources.tables import (
    SAMPLE_KEY,
    SAMPLES,
    SAMPLES_SCHEMA,
    WORKOUT_KEY,
    WORKOUTS,
    WORKOUTS_SCHEMA,
    Tables,
)

REPORT_COLUMNS = ("source_file", "workouts_inserted", "samples_inserted")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


@dataclass(frozen=True)
class Store:
    """Stored summaries and samples: an optional read-only base plus appended rows.

    Appends go to ``root`` (samples partitioned by ``workout_date``). Reads
    return the base folder's tables, if one is named, together with
    everything appended under ``root``; the base is never written, so a large
    snapshot can take new days without being rewritten. Dates that a repair
    wrote anew are read from its folder, which takes later appends as well.
    """

    spark: SparkSession
    root: str
    base: str | None = None

    def at(self, root: str) -> Store:
        """An empty store in another folder."""
        return Store(self.spark, root)

    @property
    def tables(self) -> Tables:
        """The folder that takes appends: that of the latest repair, or ``root``."""
        mended = repairs(self.spark, self.root)
        return Tables(self.spark, mended[-1].root if mended else self.root)

    def _read(self, name: str, schema) -> DataFrame:
        out = None if self.base is None else Tables(self.spark, self.base).read(name)
        for mended in (None, *repairs(self.spark, self.root)):
            if mended and out is not None and mended.dates.get(name):
                out = out.where(~mended.replaces(name))
            tables = Tables(self.spark, mended.root if mended else self.root)
            if path_exists(self.spark, tables.path(name)):
                rows = tables.read(name)
                out = rows if out is None else out.unionByName(rows)
        return self.spark.createDataFrame([], schema) if out is None else out

    def workouts(self) -> DataFrame:
        return self._read(WORKOUTS, WORKOUTS_SCHEMA)

    def samples(self) -> DataFrame:
        return self._read(SAMPLES, SAMPLES_SCHEMA)

    def samples_of(self, workouts: DataFrame, keys: Sequence[str] = WORKOUT_KEY) -> DataFrame:
        """The stored samples of ``workouts``, as the columns of their key, whatever date they are stored under."""
        return self.samples().select(*SAMPLE_KEY).join(workouts.select(*keys).distinct(), list(keys), "left_semi")

    def seconds_of(self, workouts: DataFrame, keys: Sequence[str] = WORKOUT_KEY) -> DataFrame:
        """The stored seconds of ``workouts`` as bits for each stretch: what a join shuffles of a large store."""
        return seconds_by_stretch(self.samples()).join(workouts.select(*keys).distinct(), list(keys), "left_semi")

    def _clustered(self, rows: DataFrame) -> DataFrame:
        """Samples range-partitioned by date and key before a write.

        Each write task then holds a contiguous slice of dates and keys: a
        date folder gets few files instead of one per task, tasks stay even
        (range bounds come from a sample of the rows), and each file's
        min/max statistics on the key let lookups skip it.
        """
        n = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return rows.select(*SAMPLES_SCHEMA.fieldNames()).repartitionByRange(
            n, "workout_date", "athlete", "workout_id", "elapsed_s"
        )

    def append_samples(self, rows: DataFrame) -> None:
        (self._clustered(rows).write.mode("append")
         .partitionBy("workout_date").parquet(self.tables.path(SAMPLES)))

    def append_workouts(self, rows: DataFrame) -> None:
        rows.select(*WORKOUTS_SCHEMA.fieldNames()).write.mode("append").parquet(self.tables.path(WORKOUTS))

    def ensure(self) -> Store:
        """Create empty summary and sample tables under ``root`` unless they exist."""
        if not path_exists(self.spark, self.tables.path(WORKOUTS)):
            self.spark.createDataFrame([], WORKOUTS_SCHEMA).write.mode("ignore").parquet(self.tables.path(WORKOUTS))
        if not path_exists(self.spark, self.tables.path(SAMPLES)):
            (self.spark.createDataFrame([], SAMPLES_SCHEMA).write.mode("ignore")
             .partitionBy("workout_date").parquet(self.tables.path(SAMPLES)))
        return self

    def create(self, workouts: DataFrame, samples: DataFrame) -> Store:
        """Write initial tables into an empty store folder."""
        (workouts.select(*WORKOUTS_SCHEMA.fieldNames()).write.mode("errorifexists")
         .parquet(self.tables.path(WORKOUTS)))
        (self._clustered(samples).write.mode("errorifexists")
         .partitionBy("workout_date").parquet(self.tables.path(SAMPLES)))
        return self


def _summary_rows(valid: DataFrame) -> DataFrame:
    """Valid parsed files as rows of the stored summary table."""
    return valid.select(*WORKOUTS_SCHEMA.fieldNames())


@dataclass(frozen=True)
class ImportPlan:
    """Staged frames of one import: nothing here changes when the store does."""

    report: DataFrame
    new_samples: DataFrame
    new_workouts: DataFrame
    winners: DataFrame


def plan_import(parsed: DataFrame, store: Store, keys: Sequence[str] = WORKOUT_KEY, order: str = K.BY_PATH,
                claimed: DataFrame | None = None, area: StageArea | None = None) -> ImportPlan:
    """Stage what an import of ``parsed`` files would append, and its report.

    ``claimed`` optionally lists keys that earlier loads already assigned to a
    file; files of those keys lose. Nothing is written to the store. Staged
    folders are recorded in ``area`` when one is given.
    """
    keys = list(keys)
    valid = X.valid_exports(parsed)
    files = valid.select(*keys, "source_file", "arrived_ts")
    if claimed is not None:
        files = files.join(claimed.select(*keys).distinct(), keys, "left_anti")
    outcomes = stage(K.file_outcomes(files, store.workouts(), keys, order), "outcomes", area)
    winners = outcomes.where(F.col("is_winner"))

    winner_files = winners.select("source_file")
    winner_samples = X.explode_samples(parsed.join(winner_files, "source_file", "left_semi"))
    new_samples = stage(without_seconds(winner_samples, store.seconds_of(winners, keys)), "new-samples", area)

    new_keys = winners.where(~F.col("is_stored")).select("source_file")
    new_workouts = stage(
        _summary_rows(valid.join(new_keys, "source_file", "left_semi")),
        "new-workouts",
        area,
    )

    sample_counts = new_samples.groupBy("source_file").agg(F.count(F.lit(1)).alias("samples_inserted"))
    workout_flags = new_workouts.select("source_file", F.lit(1).cast("long").alias("workouts_inserted"))
    report = stage(
        parsed.select("source_file")
        .join(workout_flags, "source_file", "left")
        .join(sample_counts, "source_file", "left")
        .select(
            "source_file",
            F.coalesce("workouts_inserted", F.lit(0)).cast("long").alias("workouts_inserted"),
            F.coalesce("samples_inserted", F.lit(0)).cast("long").alias("samples_inserted"),
        ),
        "report",
        area,
    )
    return ImportPlan(report, new_samples, new_workouts, winners.select(*keys, "source_file"))


def import_exports(exports: DataFrame, store: Store, keys: Sequence[str] = WORKOUT_KEY, prefix: str = "") -> DataFrame:
    """Load every listed export into ``store`` and report per file what was inserted.

    ``keys=("workout_id",)`` reproduces the legacy single-column key.
    """
    area = StageArea(exports.sparkSession)
    parsed = area.stage(X.parse_exports(X.listed_exports(exports, prefix)), "parsed")
    plan = plan_import(parsed, store, keys, K.BY_PATH, area=area)
    store.append_samples(plan.new_samples)
    store.append_workouts(plan.new_workouts)
    area.release(keep=(plan.report,))
    return plan.report


def import_export_folder(folder: str, store: Store, prefix: str = "") -> DataFrame:
    """Load the export files below ``folder`` into ``store`` and report on each listed one.

    The report has the file's path below the folder, its size, whether it is
    valid, and what was inserted. Another run loads only what is new.
    """
    area = StageArea(store.spark)
    files = read_export_folder(store.spark, folder)
    parsed = area.stage(X.parse_exports(X.listed_exports(files.drop("size_bytes"), prefix)), "parsed")
    plan = plan_import(parsed, store, area=area)
    valid = X.valid_exports(parsed).select("source_file", F.lit(True).alias("valid"))
    report = area.stage(
        plan.report.join(files.select(F.col("file_path").alias("source_file"), "size_bytes"), "source_file")
        .join(valid, "source_file", "left")
        .select("source_file", "size_bytes", F.coalesce("valid", F.lit(False)).alias("valid"),
                "workouts_inserted", "samples_inserted"), "folder-report")
    store.append_samples(plan.new_samples)
    store.append_workouts(plan.new_workouts)
    area.release(keep=(report,))
    return report


def append_samples_plain(exports: DataFrame, store: Store, prefix: str = "") -> DataFrame:
    """Append every sample of every valid listed file, as the original importer did.

    No key or second is checked against the store, so running it twice
    appends everything twice. Returns one row per listed file with
    ``samples_appended`` (0 for an invalid file).
    """
    area = StageArea(exports.sparkSession)
    parsed = area.stage(X.parse_exports(X.listed_exports(exports, prefix)), "parsed")
    report = area.stage(
        parsed.select("source_file", F.col("sample_count").cast("long").alias("samples_appended")), "report"
    )
    store.append_samples(X.explode_samples(parsed))
    area.release(keep=(report,))
    return report


def write_deduplicated_samples(samples: DataFrame, target: str) -> DataFrame:
    """Write ``samples`` with each stored second held once to a new table at ``target``.

    The table keeps the sample schema and its ``workout_date`` partitioning.
    The source table is left as it is; switching readers to ``target`` is the
    caller's step.
    """
    deduped = dedupe_samples(samples).select(*SAMPLES_SCHEMA.fieldNames())
    n = int(samples.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    clustered = deduped.repartitionByRange(n, "workout_date", "athlete", "workout_id", "elapsed_s")
    clustered.write.mode("errorifexists").partitionBy("workout_date").parquet(target)
    return samples.sparkSession.read.schema(SAMPLES_SCHEMA).parquet(target).select(*SAMPLES_SCHEMA.fieldNames())
