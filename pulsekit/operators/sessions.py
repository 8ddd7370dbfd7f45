"""Recordings of an athlete joined into training sessions.

A sweep over an athlete's recordings in order of their start needs, at each of
them, the latest end so far. It runs within each day, and one row per day
carries the result on to the next. So the recordings of an account that many
people share are spread by day instead of meeting in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsekit.functions.columns import seconds_between
from pulsekit.sources.tables import WORKOUT_KEY

# Longest pause within a session.
MAX_PAUSE_S = 600

_DAY = ["athlete", "_day"]


def _recordings(workouts: DataFrame) -> DataFrame:
    """When each workout records (``_from``, ``_to``): one row for each unbroken stretch, whatever rows hold it."""
    end = F.timestamp_add("SECOND", F.greatest("duration_s", F.lit(0)), F.col("start_ts"))
    rows = workouts.where("start_ts is not null").groupBy(*WORKOUT_KEY, F.col("start_ts").alias("_from")).agg(
        F.max(end).alias("_to"))
    in_time = Window.partitionBy(*WORKOUT_KEY).orderBy("_from")
    latest = F.max("_to").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    new = F.when(latest.isNull() | (F.col("_from") > latest), F.col("_from"))
    pieces = rows.select("*", new.alias("_new")).select("*", F.last("_new", ignorenulls=True).over(in_time).alias("_piece"))
    return pieces.groupBy(*WORKOUT_KEY, F.col("_piece").alias("_from")).agg(F.max("_to").alias("_to"))


def _carried(days: DataFrame, value: Column, name: str, later: bool = False) -> DataFrame:
    """For each day of an athlete, ``value`` aggregated over all earlier (or later) days."""
    order = F.col("_day").desc() if later else F.col("_day")
    others = Window.partitionBy("athlete").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return days.select("*", value.over(others).alias(name))


def training_sessions(workouts: DataFrame, max_pause_s: int = MAX_PAUSE_S) -> DataFrame:
    """Each athlete's sessions: recordings that overlap or follow one another within ``max_pause_s`` seconds.

    ``workout_ids`` lists a session's workouts by their start, and
    ``overlapping`` those of them that record at the same time as another one.
    ``recorded_s`` counts time that is recorded twice once. A recording of no
    length belongs to a session but overlaps nothing.
    """
    pieces = _recordings(workouts).withColumn("_day", F.to_date("_from"))
    lasting = F.when(F.col("_to") > F.col("_from"), F.col("_from"))
    days = pieces.groupBy(*_DAY).agg(F.max("_to").alias("_day_end"), F.min(lasting).alias("_day_start"))
    days = _carried(_carried(days, F.max("_day_end"), "_earlier_end"), F.min("_day_start"), "_later_start", later=True)

    order = ["_from", "_to", "workout_id"]
    before = Window.partitionBy(*_DAY).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*_DAY).orderBy(*[F.desc(c) for c in order]).rowsBetween(Window.unboundedPreceding, -1)
    swept = pieces.select("*", F.max("_to").over(before).alias("_end"), F.min(lasting).over(after).alias("_start")).join(
        days.select(*_DAY, "_earlier_end", "_later_start"), _DAY)
    last_end, next_start = F.greatest("_end", "_earlier_end"), F.least("_start", "_later_start")
    opens = last_end.isNull() | (F.col("_from") > F.timestamp_add("SECOND", F.lit(max_pause_s), last_end))
    unrecorded = F.greatest("_from", last_end)
    swept = swept.select(
        *WORKOUT_KEY, "_day", *order[:2], F.when(opens, F.col("_from")).alias("_opened"),
        F.when(F.col("_to") > unrecorded, seconds_between(unrecorded, F.col("_to"))).otherwise(0).alias("_recorded"),
        (lasting.isNotNull() & F.coalesce((last_end > F.col("_from")) | (next_start < F.col("_to")), F.lit(False))).alias("_shared"))

    opened = _carried(swept.groupBy(*_DAY).agg(F.max("_opened").alias("_day_opened")), F.max("_day_opened"), "_earlier_opened")
    so_far = Window.partitionBy(*_DAY).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    session = F.coalesce("_own_opened", "_earlier_opened").alias("start_ts")
    members = swept.select("*", F.max("_opened").over(so_far).alias("_own_opened")).join(
        opened.select(*_DAY, "_earlier_opened"), _DAY).groupBy("athlete", session, "workout_id").agg(
        F.min("_from").alias("_from"), F.max("_to").alias("_to"), F.sum("_recorded").alias("_recorded"),
        F.max("_shared").alias("_shared"))
    found = members.groupBy("athlete", "start_ts").agg(
        F.max("_to").alias("end_ts"), F.sum("_recorded").alias("_recorded"),
        F.sort_array(F.collect_list(F.struct("_from", "workout_id", "_shared"))).alias("_ids"))
    return found.select(
        "athlete", "start_ts", "end_ts", F.col("_ids.workout_id").alias("workout_ids"),
        F.filter("_ids", lambda i: i["_shared"])["workout_id"].alias("overlapping"),
        F.floor("_recorded").cast("long").alias("recorded_s"))
