"""Effort measures that use each athlete's own heart-rate profile.

A fixed zone table treats every athlete alike; these measures instead scale
each reading by the maximum (``hr_max``) and resting (``hr_sit``) heart rate
stored on the workout's summary.

Samples are first reduced to a heart-rate histogram per workout: one row per
workout and heart-rate value, holding how many readings (or distinct seconds)
had that value. The partial aggregation before the shuffle folds a hot
workout or a pile of re-imported copies map-side, and the histogram has at
most a few hundred rows per workout however long the workout or however many
copies it holds. Only the histogram is joined with the per-workout profiles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsekit.functions.columns import share_percent
from pulsekit.operators.quality import one_reading_per_second
from pulsekit.sources.tables import WORKOUT_KEY

# Lower edges, in percent of the maximum heart rate, of zones 1 to 5 of the
# common five-zone model (50-60, 60-70, 70-80, 80-90, 90-100 %). Readings
# below the first edge fall in zone 0; readings above the maximum stay in 5.
HR_MAX_ZONE_EDGES_PCT = (50, 60, 70, 80, 90)

# Banister's training-impulse constants (the commonly used male values):
# each minute counts HRR * 0.64 * exp(1.92 * HRR), HRR being the heart-rate reserve fraction.
TRIMP_FACTOR = 0.64
TRIMP_EXPONENT = 1.92


def workout_profiles(workouts: DataFrame) -> DataFrame:
    """One row per stored workout key: ``hr_max`` and ``hr_sit`` of its first-loaded row.

    Repeated summary rows of a key are resolved to the row with the smallest
    ``source_file`` (the file an import would keep), by a ``min`` over a
    struct in one aggregation with a partial step before its shuffle, so
    the choice is the same whatever the row order.
    """
    first = F.min(F.struct("source_file", "hr_max", "hr_sit")).alias("_p")
    return workouts.groupBy(*WORKOUT_KEY).agg(first).select(
        *WORKOUT_KEY, F.col("_p.hr_max").alias("hr_max"), F.col("_p.hr_sit").alias("hr_sit")
    )


def hr_histogram(samples: DataFrame, distinct_seconds: bool = False) -> DataFrame:
    """Per workout and heart rate: ``n`` readings with that rate (nulls left out).

    With ``distinct_seconds`` each stored second counts once, taking its
    smallest reading, so re-imported copies of a second do not count twice.
    """
    readings = samples.where(F.col("hr_bpm").isNotNull())
    if distinct_seconds:
        readings = one_reading_per_second(readings)
    return readings.groupBy(*WORKOUT_KEY, "hr_bpm").agg(F.count(F.lit(1)).alias("n"))


def hr_max_zone(hr: Column, hr_max: Column, edges_pct: Sequence[int] = HR_MAX_ZONE_EDGES_PCT) -> Column:
    """Zone of a reading from its share of ``hr_max``, compared in exact integer arithmetic.

    Zone ``i`` (1-based) holds readings with ``edges[i-1] <= 100 * hr / hr_max``
    below the next edge; below the first edge is zone 0.
    """
    scaled = hr.cast("long") * F.lit(100)
    zone = F.lit(0)
    for i, edge in enumerate(edges_pct, start=1):
        zone = F.when(scaled >= hr_max.cast("long") * F.lit(edge), F.lit(i)).otherwise(zone)
    return zone


def _usable_max(profiles: DataFrame) -> DataFrame:
    return profiles.where(F.col("hr_max") > 0).select(*WORKOUT_KEY, "hr_max")


def zone_percentages_by_hr_max(samples: DataFrame, workouts: DataFrame,
                               edges_pct: Sequence[int] = HR_MAX_ZONE_EDGES_PCT) -> DataFrame:
    """Share of each workout's readings per percent-of-max zone, to two decimals.

    Each workout uses the ``hr_max`` of its own summary. Workouts without a
    summary or without a positive ``hr_max`` have no rows, and neither do
    zones without readings. One aggregation per workout counts every zone side
    by side; the total is their sum.
    """
    hist = hr_histogram(samples)
    joined = hist.join(_usable_max(workout_profiles(workouts)), list(WORKOUT_KEY))
    zoned = joined.select(*WORKOUT_KEY, "n", hr_max_zone(F.col("hr_bpm"), F.col("hr_max"), edges_pct).alias("_z"))
    labels = list(range(len(edges_pct) + 1))
    names = [f"_n{z}" for z in labels]
    counts = zoned.groupBy(*WORKOUT_KEY).agg(
        *[F.sum(F.when(F.col("_z") == z, F.col("n")).otherwise(F.lit(0))).alias(c) for z, c in zip(labels, names)]
    )
    total = sum((F.col(c) for c in names[1:]), F.col(names[0]))
    pairs = F.array(*[F.struct(F.lit(z).alias("zone"), F.col(c).alias("_count")) for z, c in zip(labels, names)])
    long = counts.select(*WORKOUT_KEY, total.alias("_total"), F.inline(pairs)).where(F.col("_count") > 0)
    return long.select(*WORKOUT_KEY, "zone", share_percent(F.col("_count"), F.col("_total")).alias("percentage"))


def workout_trimp(samples: DataFrame, workouts: DataFrame, factor: float = TRIMP_FACTOR,
                  exponent: float = TRIMP_EXPONENT) -> DataFrame:
    """Banister training impulse of every stored workout with readings.

    Each distinct second with a reading adds ``1/60 * r * factor * exp(exponent * r)``,
    where ``r = (hr - hr_sit) / (hr_max - hr_sit)`` clamped to [0, 1]. The
    result keeps one row per workout with readings: ``seconds`` counted, and
    ``trimp``, which is null when the workout has no summary or its
    ``hr_max`` is not above ``hr_sit``.
    """
    hist = hr_histogram(samples, distinct_seconds=True)
    profiles = workout_profiles(workouts).where(F.col("hr_max") > F.col("hr_sit"))
    joined = hist.join(profiles, list(WORKOUT_KEY), "left")
    reserve = (F.col("hr_bpm") - F.col("hr_sit")).cast("double") / (F.col("hr_max") - F.col("hr_sit")).cast("double")
    r = F.least(F.greatest(reserve, F.lit(0.0)), F.lit(1.0))
    minutes = F.col("n").cast("double") / F.lit(60.0)
    impulse = minutes * r * F.lit(factor) * F.exp(F.lit(exponent) * r)
    return joined.groupBy(*WORKOUT_KEY).agg(
        F.sum("n").cast("long").alias("seconds"),
        F.when(F.count("hr_max") > 0, F.sum(impulse)).alias("trimp"),
    )


def workouts_above_hr_max(samples: DataFrame, workouts: DataFrame) -> DataFrame:
    """Workouts with readings above the ``hr_max`` declared on their own summary.

    Such readings mean an outdated profile (which skews the percent-of-max
    zones and the training impulse) or strap glitches. One row per such
    workout: the declared maximum, the highest reading and how many readings
    exceed the maximum. Workouts without a summary or a positive ``hr_max``
    are not judged.
    """
    hist = hr_histogram(samples)
    joined = hist.join(_usable_max(workout_profiles(workouts)), list(WORKOUT_KEY))
    above = F.col("hr_bpm") > F.col("hr_max")
    per_workout = joined.groupBy(*WORKOUT_KEY).agg(
        F.max("hr_max").alias("hr_max"),
        F.max("hr_bpm").alias("max_hr_bpm"),
        F.sum(F.when(above, F.col("n")).otherwise(F.lit(0))).cast("long").alias("readings_above"),
    )
    return per_workout.where(F.col("readings_above") > 0)
