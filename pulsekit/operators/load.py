"""Training load by day, and the fitness and fatigue that build up from it."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.operators.series import SLICE_SECONDS
from pulsekit.sources.tables import WORKOUT_KEY
from pulsekit.sources.zones import ZoneScheme

# Days over which fitness and fatigue follow the load.
FITNESS_DAYS = 42
FATIGUE_DAYS = 7

_TREND = "athlete string, day date, load double, fitness double, fatigue double, form double"


def daily_load(samples: DataFrame, scheme: ZoneScheme) -> DataFrame:
    """Each athlete's days with stored workouts and their load: minutes weighted by zone label.

    A second counts once, with its smallest reading, on the workout's smallest
    date. Distinct readings are gathered by slices of a workout, so copies fold
    before the one shuffle of samples.
    """
    reading = F.when(F.col("hr_bpm").isNotNull(), F.struct("elapsed_s", "hr_bpm"))
    part = [*WORKOUT_KEY, "_slice"]
    sets = samples.withColumn("_slice", F.floor(F.col("elapsed_s") / F.lit(SLICE_SECONDS))).groupBy(*part).agg(
        F.min("workout_date").alias("day"), F.collect_set(reading).alias("_readings"))
    seconds = sets.select(*part, "day", F.inline_outer("_readings")).groupBy(*part, "day", "elapsed_s").agg(
        F.min("hr_bpm").alias("hr_bpm"))
    slices = seconds.groupBy(*part, "day").agg(F.sum(scheme.classify(F.col("hr_bpm"))).alias("_zones"))
    workouts = slices.groupBy(*WORKOUT_KEY).agg(F.min("day").alias("day"), F.sum("_zones").alias("_zones"))
    return workouts.groupBy("athlete", "day").agg((F.coalesce(F.sum("_zones"), F.lit(0)) / 60.0).alias("load"))


def training_load_trend(samples: DataFrame, scheme: ZoneScheme, fitness_days: int = FITNESS_DAYS,
                        fatigue_days: int = FATIGUE_DAYS) -> DataFrame:
    """Load, fitness, fatigue and form of each athlete on every day from their first workout.

    The last day is that of the newest stored workout. Fitness and fatigue
    start at zero and move each day by ``1 / days`` of their distance to the
    load; form is their difference. An athlete's days are smoothed in one
    task, which holds one row for each day of the calendar at most.
    """
    last_day = samples.select(F.max("workout_date")).scalar()

    def smooth(days: pd.DataFrame) -> pd.DataFrame:
        calendar = pd.date_range(days["day"].min(), days["last_day"].iloc[0], unit="s")
        load = pd.Series(days["load"].to_numpy(), pd.DatetimeIndex(days["day"], dtype="datetime64[s]"))
        load = load.reindex(calendar, fill_value=0.0)
        from_zero = pd.concat([pd.Series([0.0]), load])
        fitness, fatigue = (from_zero.ewm(alpha=1 / n, adjust=False).mean().to_numpy()[1:]
                            for n in (fitness_days, fatigue_days))
        return pd.DataFrame({"athlete": days["athlete"].iloc[0], "day": calendar.date, "load": load.to_numpy(),
                             "fitness": fitness, "fatigue": fatigue, "form": fitness - fatigue})

    return daily_load(samples, scheme).withColumn("last_day", last_day).groupBy("athlete").applyInPandas(smooth, _TREND)
