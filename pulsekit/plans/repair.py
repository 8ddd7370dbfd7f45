"""Repair of the stored tables after repeated imports: every summary and every second held once.

Workouts that hold a second twice are found from the bits of one number for
each stretch of a workout, so the large table is not shuffled by the second.
Only those workouts are deduplicated, and only the dates that lost rows are written again,
to a new folder that one log entry brings into force (see ``pulsekit.sources.repairs``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.operators.quality import (
    dedupe_workouts, first_of_each_second, of_workouts, workouts_with_repeated_seconds,
)
from pulsekit.plans.ingest import Store
from pulsekit.session import StageArea
from pulsekit.sources.repairs import commit, new_repair
from pulsekit.sources.tables import SAMPLES, WORKOUT_KEY, WORKOUTS

REPORT = "table_name string, workout_date date, rows_before long, rows_after long"


def workouts_with_repeated_summaries(workouts: DataFrame) -> DataFrame:
    """Keys of the workouts that have more than one summary row."""
    return workouts.groupBy(*WORKOUT_KEY).count().where("count > 1").select(*WORKOUT_KEY)


def _lost_rows(name: str, rows: DataFrame, damaged: DataFrame, kept: DataFrame) -> DataFrame:
    """Each date on which ``kept`` has fewer rows than the ``damaged`` workouts, with the table's row counts."""
    changes = of_workouts(rows, damaged, "left_semi").select("workout_date", F.lit(1).alias("_lost")).unionAll(
        kept.select("workout_date", F.lit(-1))).groupBy("workout_date").agg(F.sum("_lost").alias("_lost"))
    counts = rows.groupBy("workout_date").agg(F.count("*").alias("rows_before"))
    lost = changes.where("_lost > 0").withColumnRenamed("workout_date", "_date")
    return counts.join(lost, F.col("workout_date").eqNullSafe(F.col("_date"))).select(
        F.lit(name).alias("table_name"), "workout_date", "rows_before",
        (F.col("rows_before") - F.col("_lost")).alias("rows_after"))


def repair_store(store: Store) -> DataFrame:
    """Hold every workout summary and every second of ``store`` once; report the dates that lost rows.

    Of a second's rows the one that ``dedupe_samples`` picks stays, of a
    workout's summaries the one with the smallest source file. A run that stops
    anywhere changes nothing, and a run on repaired tables writes nothing. The
    list of mended dates passes through the driver; it has one entry for each
    day of the calendar at most.
    """
    area = StageArea(store.spark)
    tables = {SAMPLES: (store.samples(), workouts_with_repeated_seconds, first_of_each_second),
              WORKOUTS: (store.workouts(), workouts_with_repeated_summaries, dedupe_workouts)}
    report = store.spark.createDataFrame([], REPORT)
    mended = {}
    for name, (rows, find_damaged, dedupe) in tables.items():
        damaged = area.stage(find_damaged(rows), f"damaged-{name}")
        kept = area.stage(dedupe(of_workouts(rows, damaged, "left_semi")), f"kept-{name}")
        mended[name] = rows, damaged, kept
        report = report.unionAll(_lost_rows(name, rows, damaged, kept))
    report = area.stage(report, "repair-report")
    dates = {name: [] for name in tables}
    for row in report.collect():
        dates[row["table_name"]].append(row["workout_date"])

    if any(dates.values()):
        repair = new_repair(store.root, dates)
        repaired = store.at(repair.root)
        for name, append in ((SAMPLES, repaired.append_samples), (WORKOUTS, repaired.append_workouts)):
            rows, damaged, kept = mended[name]
            if dates[name]:
                on_date = repair.replaces(name)
                append(of_workouts(rows.where(on_date), damaged, "left_anti").unionByName(kept.where(on_date)))
        commit(store.spark, store.root, repair)
    area.release(keep=(report,))
    return report
