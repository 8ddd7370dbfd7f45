"""The log of repairs of a stored table folder.

A repair writes the dates it mended to a new folder and then adds one entry to
the log, a small file that appears whole or not at all. From then on readers
take those dates from the new folder and all others from where they were. No
file is ever overwritten or deleted, so a repair that stops before its entry
leaves the tables as they were, and readers that started earlier are not
disturbed.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

LOG_DIR = "_repairs"


@dataclass(frozen=True)
class Repair:
    """A folder that replaces ``dates`` of each table in every older folder, and takes later appends."""

    root: str
    dates: dict[str, list[dt.date | None]]

    def replaces(self, table: str) -> Column:
        """Whether a row's ``workout_date`` is one that this repair wrote anew."""
        dates = self.dates.get(table, [])
        date = F.col("workout_date")
        known = date.isNotNull() & F.coalesce(date.isin([d for d in dates if d]), F.lit(False))
        return known | date.isNull() if None in dates else known


def _file_system(spark: SparkSession, path: str):
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def repairs(spark: SparkSession, root: str) -> list[Repair]:
    """The repairs of the tables under ``root``, oldest first."""
    log = f"{root.rstrip('/')}/{LOG_DIR}"
    fs, path = _file_system(spark, log)
    if not fs.exists(path):
        return []
    names = sorted(s.getPath().getName() for s in fs.listStatus(path) if s.getPath().getName().endswith(".json"))
    found = []
    for name in names:
        stream = fs.open(_file_system(spark, f"{log}/{name}")[1])
        try:
            entry = json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
        dates = {t: [d and dt.date.fromisoformat(d) for d in days] for t, days in entry["dates"].items()}
        found.append(Repair(f"{log}/{entry['folder']}", dates))
    return found


def new_repair(root: str, dates: dict[str, list[dt.date | None]]) -> Repair:
    """A repair with a folder of its own, which counts once ``commit`` has logged it."""
    return Repair(f"{root.rstrip('/')}/{LOG_DIR}/tables-{uuid.uuid4().hex}", dates)


def commit(spark: SparkSession, root: str, repair: Repair) -> None:
    """Log ``repair``; fails if another one was logged under the same number meanwhile."""
    number = len(repairs(spark, root)) + 1
    log, folder = repair.root.rsplit("/", 1)
    dates = {t: [d and d.isoformat() for d in days] for t, days in repair.dates.items()}
    fs, written = _file_system(spark, f"{log}/.{folder}")
    fs.mkdirs(written.getParent())
    out = fs.create(written, False)
    out.write(json.dumps({"folder": folder, "dates": dates}).encode())
    out.close()
    entry = _file_system(spark, f"{log}/{number:08d}.json")[1]
    if fs.exists(entry) or not fs.rename(written, entry):
        raise RuntimeError(f"another repair of {root} was logged at the same time")
