"""Session settings and staging of intermediate results.

Jobs that write tables must freeze what they are about to write before the
first write lands: an anti-join evaluated lazily after the append would find
nothing new. Freezing means writing the frame as Parquet under the cluster's
shared checkpoint folder (``spark.checkpoint.dir``) and reading it back, which
also cuts the lineage so that a lost executor does not force a re-parse of the
raw input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings this library is tuned for. They are applied by ``configure`` only
# when the caller asks; a shared session keeps whatever its owner set.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession, overrides: dict[str, str] | None = None) -> SparkSession:
    """Apply the recommended SQL settings (and any overrides) to a session."""
    for key, value in {**RECOMMENDED_CONF, **(overrides or {})}.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for staged results, as named by the session.

    ``spark.checkpoint.dir`` is read first, then the SparkContext's checkpoint
    directory, then ``spark.sql.warehouse.dir``, which is always defined and
    shared by all executors of a cluster. There is no fallback to a
    machine-local temporary folder.
    """
    value = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not value:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            value = jdir.get()
    return (value or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def stage(df: DataFrame, label: str, area: StageArea | None = None) -> DataFrame:
    """Write ``df`` once under the checkpoint folder and return a frame reading it.

    The result no longer depends on the inputs of ``df``: later appends to the
    tables it was computed from do not change it. With ``area`` the folder is
    recorded so that the job can remove it when it no longer needs it.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/pulsekit-stage/{label}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    if area is not None:
        area.paths.append(path)
    return spark.read.schema(df.schema).parquet(path)


class StageArea:
    """The staged folders one job run created, removed by ``release``.

    Only folders written through this object in this run are ever deleted;
    a job releases them once its writes are done, keeping the ones whose
    frames it hands back to the caller.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: list[str] = []

    def stage(self, df: DataFrame, label: str) -> DataFrame:
        return stage(df, label, self)

    def release(self, keep: tuple[DataFrame, ...] = ()) -> None:
        kept = {f for k in keep for f in k.inputFiles()}
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for path in self.paths:
            if any(path in f for f in kept):
                continue
            jpath = jvm.org.apache.hadoop.fs.Path(path)
            jpath.getFileSystem(conf).delete(jpath, True)
        self.paths = [p for p in self.paths if any(p in f for f in kept)]
