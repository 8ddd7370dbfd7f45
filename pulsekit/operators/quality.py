"""Data-quality checks on the stored tables: repeats, orphans, gaps and runs.

Counting and deduplication go through hash aggregations, whose partial phase
folds repeated rows together before the shuffle, so even a group of copies
holding a large share of the table ships one row per map task.

Most workouts hold each second once. Which ones don't is found from the seconds
of a stretch as the bits of one number, so a row for each ``STRETCH_SECONDS``
is shuffled instead of one a second, and only the workouts with repeats are
then grouped by the second.

Gaps and runs need each workout's seconds in order. A window over a whole
workout would put that workout in one task however long it is, so the series
is cut into buckets of ``SERIES_BUCKET_SECONDS``, each ordered by itself, and
only what touches a bucket edge is stitched together per workout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsekit.session import stage
from pulsekit.sources.tables import SAMPLE_KEY, WORKOUT_KEY

# Length in seconds of the slices a workout's series is cut into for the gap
# and run windows (about 4.5 hours, so most workouts are one slice).
SERIES_BUCKET_SECONDS = 16384

# Seconds whose presence one long holds, a bit each.
STRETCH_SECONDS = 64


def _stretch() -> Column:
    return F.floor(F.col("elapsed_s") / F.lit(STRETCH_SECONDS))


def _bit() -> Column:
    """The bit of ``elapsed_s`` in its stretch."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("elapsed_s", F.lit(STRETCH_SECONDS)))


def seconds_by_stretch(samples: DataFrame, keys: Sequence[str] = WORKOUT_KEY) -> DataFrame:
    """Per workout and stretch ``_part``: rows, missing readings and, as bits, the seconds present."""
    return samples.groupBy(*keys, _stretch().alias("_part")).agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(F.col("hr_bpm").isNull()).alias("_null"),
        F.bit_or(_bit()).alias("_bits"))


def without_seconds(samples: DataFrame, stored: DataFrame) -> DataFrame:
    """The rows of ``samples`` whose second is not among ``stored``, which comes from ``seconds_by_stretch``."""
    held = stored.select(*WORKOUT_KEY, "_part", "_bits")
    return samples.withColumn("_part", _stretch()).join(held, [*WORKOUT_KEY, "_part"], "left").where(
        F.coalesce(F.col("_bits"), F.lit(0)).bitwiseAND(_bit()) == 0).select(*samples.columns)


def workouts_with_repeated_seconds(samples: DataFrame) -> DataFrame:
    """Keys of the workouts that hold a second in more than one row, or rows without a second."""
    repeated = F.col("_rows") > F.coalesce(F.bit_count("_bits"), F.lit(0))
    return seconds_by_stretch(samples).where(repeated).select(*WORKOUT_KEY).distinct()


def of_workouts(rows: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """``rows`` whose workout is in ``keys`` (``left_semi``) or not (``left_anti``); nulls are equal."""
    other = keys.toDF(*[f"_{c}" for c in WORKOUT_KEY])
    return rows.join(other, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in WORKOUT_KEY], how)


def split_by_repeats(samples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The samples of workouts that hold each second once, and those of all others.

    The keys of the others are staged: their size is then known, so that few of
    them are sent to the samples and not the samples to them.
    """
    repeated = stage(workouts_with_repeated_seconds(samples), "repeated-seconds")
    return of_workouts(samples, repeated, "left_anti"), of_workouts(samples, repeated)


def one_reading_per_second(samples: DataFrame) -> DataFrame:
    """Each second with a reading once: its key, smallest ``hr_bpm`` and smallest ``workout_date``."""
    once, repeated = split_by_repeats(samples.where(F.col("hr_bpm").isNotNull()))
    values = ("hr_bpm", "workout_date")
    return once.select(*SAMPLE_KEY, *values).unionByName(
        repeated.groupBy(*SAMPLE_KEY).agg(*[F.min(c).alias(c) for c in values]))


def duplicate_samples(samples: DataFrame) -> DataFrame:
    """Stored seconds held by two or more rows, with copies and distinct heart rates.

    A null heart rate counts as one value: the first aggregation groups on
    the value itself, where nulls form one group.
    """
    _, repeated = split_by_repeats(samples)
    per_value = repeated.groupBy(*SAMPLE_KEY, "hr_bpm").agg(F.count(F.lit(1)).alias("_n"))
    per_second = per_value.groupBy(*SAMPLE_KEY).agg(
        F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("distinct_values")
    )
    return per_second.where(F.col("copies") >= 2)


def dedupe_samples(samples: DataFrame) -> DataFrame:
    """One row per stored second, all columns kept.

    The kept row has a heart rate before none, then the smallest heart rate,
    then the smallest source file; remaining columns break any further tie so
    that the result is deterministic and a second run changes nothing. The
    pick is a ``min`` over one ordering struct per second, an aggregate that
    combines map-side, so even a second repeated across many files reaches
    the shuffle as one row per map task. Each value is preceded by its null
    flag, which sorts nulls last. Workouts without repeats pass as they are.
    """
    once, repeated = split_by_repeats(samples)
    return once.unionByName(first_of_each_second(repeated))


def first_of_each_second(samples: DataFrame) -> DataFrame:
    """The row that ``dedupe_samples`` keeps of each second, all seconds being grouped."""
    return _one_per_key(samples, SAMPLE_KEY, ("hr_bpm", "source_file"))


def dedupe_workouts(workouts: DataFrame) -> DataFrame:
    """One summary row per workout, all columns kept: the smallest source file, then the smallest date."""
    return _one_per_key(workouts, WORKOUT_KEY, ("source_file", "workout_date"))


def _one_per_key(rows: DataFrame, key: Sequence[str], first: Sequence[str]) -> DataFrame:
    """Each key's smallest row by the columns ``first`` and then all others, nulls last."""
    ranked = [*first, *[c for c in rows.columns if c not in (*key, *first)]]
    fields = []
    for i, c in enumerate(ranked):
        fields += [F.col(c).isNull().alias(f"_n{i}"), F.col(c).alias(f"_v{i}")]
    best = rows.groupBy(*key).agg(F.min(F.struct(*fields)).alias("_best"))
    picked = {c: F.col(f"_best._v{i}").alias(c) for i, c in enumerate(ranked)}
    return best.select(*[F.col(c) if c in key else picked[c] for c in rows.columns])


def _sample_keys(samples: DataFrame) -> DataFrame:
    return samples.groupBy(*WORKOUT_KEY).agg(F.count(F.lit(1)).alias("samples"))


def orphan_samples(samples: DataFrame, workouts: DataFrame) -> DataFrame:
    """Workouts with stored samples but no summary row, with their sample row count.

    An outer join, since an anti-join may be moved before the count and then
    meet every sample instead of one row a workout.
    """
    stored = workouts.select(*WORKOUT_KEY).distinct().withColumn("_stored", F.lit(True))
    return _sample_keys(samples).join(stored, list(WORKOUT_KEY), "left").where("_stored is null").drop("_stored")


def workouts_without_samples(workouts: DataFrame, samples: DataFrame) -> DataFrame:
    """Workout keys with no stored sample, with the row's source file and start."""
    per_key = workouts.groupBy(*WORKOUT_KEY).agg(
        F.min(F.struct("source_file", "start_ts")).alias("_w")
    )
    keys = samples.select(*WORKOUT_KEY).distinct()
    return per_key.join(keys, list(WORKOUT_KEY), "left_anti").select(
        *WORKOUT_KEY, F.col("_w.source_file").alias("source_file"), F.col("_w.start_ts").alias("start_ts")
    )


def duplicate_workout_rows(workouts: DataFrame) -> DataFrame:
    """Workout keys stored more than once, and whether all their rows are equal."""
    per_row = workouts.groupBy(*workouts.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(*WORKOUT_KEY).agg(
        F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("_variants")
    )
    return per_key.where(F.col("copies") >= 2).select(
        *WORKOUT_KEY, "copies", (F.col("_variants") == 1).alias("identical")
    )


def _bucket(seconds: int) -> Column:
    return F.floor(F.col("elapsed_s") / F.lit(seconds))


def sample_gaps(samples: DataFrame, bucket_seconds: int = SERIES_BUCKET_SECONDS) -> DataFrame:
    """Maximal runs of missing seconds between 0 and each workout's last second.

    A bucket's seconds are gathered in one set, so copies fold before the one
    shuffle of samples. Two successive seconds more than one apart bound a gap.
    Only these pairs and the bucket's first and last second go on to be ordered
    per workout, where a bucket's first second is paired with the last one of
    the bucket before it (or with -1 before the first).
    """
    buckets = (
        samples.where(F.col("elapsed_s") >= 0).groupBy(*WORKOUT_KEY, _bucket(bucket_seconds).alias("_b"))
        .agg(F.sort_array(F.collect_set("elapsed_s")).alias("_s"))
    )
    pairs = F.zip_with(
        "_s", F.slice("_s", 2, bucket_seconds), lambda a, b: F.struct(a.alias("_prev"), b.alias("_next")))
    edges = buckets.select(
        *WORKOUT_KEY, "_b", F.filter(pairs, lambda p: p["_next"] - p["_prev"] > 1).alias("_inside"),
        F.get("_s", F.lit(0)).alias("_first"), F.element_at("_s", -1).alias("_last"))
    before = F.coalesce(F.lag("_last").over(Window.partitionBy(*WORKOUT_KEY).orderBy("_b")), F.lit(-1))
    across = F.array(F.struct(before.alias("_prev"), F.col("_first").alias("_next")))
    gaps = edges.select(*WORKOUT_KEY, "_inside", across.alias("_across")).select(
        *WORKOUT_KEY, F.inline(F.concat("_across", "_inside"))).where(F.col("_next") - F.col("_prev") > 1)
    return gaps.select(
        *WORKOUT_KEY,
        (F.col("_prev") + 1).cast("int").alias("gap_start_s"),
        (F.col("_next") - 1).cast("int").alias("gap_end_s"),
        (F.col("_next") - F.col("_prev") - 1).cast("int").alias("seconds"),
    )


def missing_hr_runs(samples: DataFrame, bucket_seconds: int = SERIES_BUCKET_SECONDS) -> DataFrame:
    """Maximal runs of consecutive seconds whose every row lacks a heart rate.

    A run continues only into the next second if that second is present and
    also missing, so runs are the islands of consecutive integers among the
    missing seconds alone. Islands are found per (workout, bucket); a piece
    that starts on its bucket's first second or ends on its last may continue
    across the edge, and those pieces are chained per workout.
    """
    per_second = samples.groupBy(*SAMPLE_KEY).agg(F.max(F.col("hr_bpm").isNotNull()).alias("_has_hr"))
    missing = per_second.where(~F.col("_has_hr")).select(*SAMPLE_KEY).withColumn("_b", _bucket(bucket_seconds))
    w = Window.partitionBy(*WORKOUT_KEY, "_b").orderBy("elapsed_s")
    islands = missing.withColumn("_island", F.col("elapsed_s") - F.row_number().over(w))
    pieces = islands.groupBy(*WORKOUT_KEY, "_b", "_island").agg(
        F.min("elapsed_s").alias("run_start_s"), F.max("elapsed_s").alias("run_end_s")
    )
    first = F.col("_b") * F.lit(bucket_seconds)
    # coalesce keeps the optimizer from inferring a different not-null filter
    # for each branch, so both branches read one shared shuffle of the pieces.
    at_edge = F.coalesce(
        (F.col("run_start_s") == first) | (F.col("run_end_s") == first + F.lit(bucket_seconds - 1)), F.lit(False)
    )
    inner = pieces.where(~at_edge).select(*WORKOUT_KEY, "run_start_s", "run_end_s")
    wk = Window.partitionBy(*WORKOUT_KEY).orderBy("run_start_s")
    opens = F.coalesce(F.lag("run_end_s").over(wk) + 1 != F.col("run_start_s"), F.lit(True))
    chained = pieces.where(at_edge).withColumn("_opens", opens.cast("int")).withColumn(
        "_chain", F.sum("_opens").over(wk.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    stitched = chained.groupBy(*WORKOUT_KEY, "_chain").agg(
        F.min("run_start_s").alias("run_start_s"), F.max("run_end_s").alias("run_end_s")
    ).drop("_chain")
    runs = inner.unionByName(stitched)
    return runs.select(
        *WORKOUT_KEY, "run_start_s", "run_end_s",
        (F.col("run_end_s") - F.col("run_start_s") + 1).cast("int").alias("seconds"),
    )


def store_integrity_report(workouts: DataFrame, samples: DataFrame) -> DataFrame:
    """One row of table-health figures from one scan of each table.

    Samples are aggregated per stretch of seconds, then per workout; summaries
    per workout. The two per-workout frames are both hash-partitioned on the
    key, so their full outer join needs no further shuffle, and one global
    aggregate over the join yields every figure. Rows without a second count as one.
    """
    per_workout = seconds_by_stretch(samples).groupBy(*WORKOUT_KEY).agg(
        F.sum("_rows").alias("_s_rows"), F.sum("_null").alias("_s_null"),
        F.sum(F.coalesce(F.bit_count("_bits"), F.lit(1))).alias("_s_seconds")
    )
    summaries = workouts.groupBy(*WORKOUT_KEY).agg(F.count(F.lit(1)).alias("_w_rows"))
    both = per_workout.join(summaries, list(WORKOUT_KEY), "full_outer")
    has_s, has_w = F.col("_s_rows").isNotNull(), F.col("_w_rows").isNotNull()
    return both.agg(
        F.coalesce(F.sum("_w_rows"), F.lit(0)).cast("long").alias("workout_rows"),
        F.coalesce(F.sum("_s_rows"), F.lit(0)).cast("long").alias("sample_rows"),
        F.count_if(has_w).cast("long").alias("workouts"),
        (F.coalesce(F.sum("_s_rows"), F.lit(0)) - F.coalesce(F.sum("_s_seconds"), F.lit(0)))
        .cast("long").alias("repeated_sample_rows"),
        F.count_if(has_s & ~has_w).cast("long").alias("orphan_workouts"),
        F.count_if(has_w & ~has_s).cast("long").alias("empty_workouts"),
        F.coalesce(F.sum("_s_null"), F.lit(0)).cast("long").alias("null_hr"),
    )
