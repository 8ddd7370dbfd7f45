"""Named queries over a folder of tables.

Each function takes a ``SparkSession`` and the folder holding
``hr_exports``, ``hr_workouts``, ``hr_samples`` and ``hr_zones`` (see
``pulsekit.sources.tables``), reads whole tables and returns a lazy
DataFrame. Jobs that write to the stored tables live in
``pulsekit.plans.ingest`` and ``pulsekit.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.operators import copies, intervals, sessions
from pulsekit.operators import effort as E
from pulsekit.operators import keys as K
from pulsekit.operators import load as T
from pulsekit.operators import lookups as L
from pulsekit.operators import quality as Q
from pulsekit.operators import reconcile as R
from pulsekit.operators import series as S
from pulsekit.operators import zones as Z
from pulsekit.plans.reports import report_lines
from pulsekit.sources import exports as X
from pulsekit.sources.tables import Tables
from pulsekit.sources.zones import load_zones as _load_zones
from pulsekit.sources.zones import zone_scheme

# Account whose first workout the sample lookups show when no key is given:
# the shared studio device, the busiest account in the store.
DEFAULT_ATHLETE = "Studio Bike 07"


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def parsed_exports(spark: SparkSession, tables_dir: str, prefix: str = "") -> DataFrame:
    """Listed exports, parsed and validated (one row per file)."""
    return X.parse_exports(X.listed_exports(_tables(spark, tables_dir).exports(), prefix))


# Exports -------------------------------------------------------------------


def discover_exports(spark: SparkSession, tables_dir: str, prefix: str = "") -> DataFrame:
    """Landed files an import would take, by the case-sensitive name rule."""
    return X.discover_exports(_tables(spark, tables_dir).exports(), prefix)


def rejected_exports(spark: SparkSession, tables_dir: str, prefix: str = "") -> DataFrame:
    """Listed files that are malformed, with the first reason found."""
    return X.rejected_exports(parsed_exports(spark, tables_dir, prefix))


def read_workouts(spark: SparkSession, tables_dir: str, prefix: str = "") -> DataFrame:
    """Typed summary row of every valid listed file."""
    return X.read_workouts(parsed_exports(spark, tables_dir, prefix))


def read_samples(spark: SparkSession, tables_dir: str, prefix: str = "") -> DataFrame:
    """Typed per-second rows of every valid listed file."""
    return X.read_samples(parsed_exports(spark, tables_dir, prefix))


def new_workouts(spark: SparkSession, tables_dir: str, prefix: str = "") -> DataFrame:
    """Per new key, the listed file (smallest path) whose data an import loads."""
    t = _tables(spark, tables_dir)
    return K.new_workouts(X.read_workouts(parsed_exports(spark, tables_dir, prefix)), t.workouts())


def conflicting_exports(spark: SparkSession, tables_dir: str, prefix: str = "") -> DataFrame:
    """Valid listed files from which an import loads nothing, as another file or the store has their workout."""
    t = _tables(spark, tables_dir)
    parsed = parsed_exports(spark, tables_dir, prefix)
    return K.conflicting_exports(X.read_workouts(parsed), X.read_samples(parsed), t.workouts(), t.samples())


def export_arrival_lag(spark: SparkSession, tables_dir: str, prefix: str = "") -> DataFrame:
    """Seconds between each valid export's workout end and its arrival."""
    return K.export_arrival_lag(X.valid_exports(parsed_exports(spark, tables_dir, prefix)))


def export_zone_percentages(spark: SparkSession, tables_dir: str, prefix: str = "") -> DataFrame:
    """Zone shares of each valid listed file, straight from its text."""
    t = _tables(spark, tables_dir)
    return Z.file_zone_percentages(parsed_exports(spark, tables_dir, prefix), zone_scheme(t.zones()))


def reconcile_exports(spark: SparkSession, tables_dir: str, prefix: str = "") -> DataFrame:
    """What the stored tables hold of each valid listed file, compared value by value."""
    t = _tables(spark, tables_dir)
    return R.reconcile_exports(parsed_exports(spark, tables_dir, prefix), t.workouts(), t.samples())


# Zones ---------------------------------------------------------------------


def load_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The validated zone thresholds; fails on an invalid table."""
    return _load_zones(_tables(spark, tables_dir).zones())


def zone_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed-open zone intervals, the first starting five below the lowest reading."""
    t = _tables(spark, tables_dir)
    zones = _load_zones(t.zones())
    return Z.zone_bounds(zones, t.samples())


def hr_floor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest heart rate of each stored workout and the floor five below it."""
    return Z.hr_floor(_tables(spark, tables_dir).samples())


def classify_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored reading with its zone."""
    t = _tables(spark, tables_dir)
    scheme = zone_scheme(t.zones())
    return Z.classify_samples(t.samples(), scheme).select(
        "athlete", "workout_id", "elapsed_s", "hr_bpm", "zone"
    )


def zone_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of each stored workout per zone."""
    t = _tables(spark, tables_dir)
    return Z.zone_counts(t.samples(), zone_scheme(t.zones()))


def _shares(spark: SparkSession, tables_dir: str, by: tuple[str, ...], null_policy: str = "drop") -> DataFrame:
    t = _tables(spark, tables_dir)
    return Z.zone_percentages(t.samples(), zone_scheme(t.zones()), by=by, null_policy=null_policy)


def zone_percentages_by_workout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each stored workout's readings per zone: the main result."""
    return _shares(spark, tables_dir, ("athlete", "workout_id"))


def zone_percentages_by_athlete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each athlete's readings per zone, over all stored workouts."""
    return _shares(spark, tables_dir, ("athlete",))


def zone_percentages_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of all stored readings per zone."""
    return _shares(spark, tables_dir, ())


def zone_percentages_keep_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-workout shares with missing readings counted in the top zone."""
    return _shares(spark, tables_dir, ("athlete", "workout_id"), null_policy="last_zone")


def zone_percentages_legacy_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-workout shares keyed by workout id alone, merging athletes that share it."""
    return _shares(spark, tables_dir, ("workout_id",))


def zone_percentages_by_athlete_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly shares per athlete; month is the first day of the workout's month."""
    t = _tables(spark, tables_dir)
    samples = t.samples().withColumn("month", F.trunc("workout_date", "month"))
    return Z.zone_percentages(samples, zone_scheme(t.zones()), by=("athlete", "month"))


def _workout_sports(workouts: DataFrame) -> DataFrame:
    """One sport per stored workout key (repeated rows collapse)."""
    return workouts.groupBy("athlete", "workout_id").agg(F.min("sport").alias("sport"))


def zone_percentages_by_sport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of readings per sport and zone.

    Readings are first counted per workout and zone, so the join with the
    summaries carries at most one row per workout and zone, not one per
    second; repeated summary rows are collapsed before the join and cannot
    multiply counts.
    """
    t = _tables(spark, tables_dir)
    counts = Z.zone_counts(t.samples(), zone_scheme(t.zones()), count_col="_n")
    by_sport = (
        counts.join(_workout_sports(t.workouts()), ["athlete", "workout_id"], "inner")
        .groupBy("sport", "zone")
        .agg(F.sum("_n").alias("_n"))
    )
    return Z.shares_from_counts(by_sport, ("sport",), "_n")


def zone_seconds_by_athlete_sport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds per athlete, sport and zone; each stored second counts once.

    A second repeated in several rows takes its smallest heart rate.
    """
    t = _tables(spark, tables_dir)
    scheme = zone_scheme(t.zones())
    counts = Z.zone_counts(Q.one_reading_per_second(t.samples()), scheme, count_col="_n")
    return (
        counts.join(_workout_sports(t.workouts()), ["athlete", "workout_id"], "inner")
        .groupBy("athlete", "sport", "zone")
        .agg(F.sum("_n").cast("long").alias("seconds"))
    )


def zone_minutes_by_athlete_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes per athlete, week (Monday of the workout date's ISO week) and zone.

    Each stored second with a reading counts once (the smallest repeated
    reading decides its zone), so re-imported samples do not inflate the
    weekly load; minutes are seconds / 60.
    """
    t = _tables(spark, tables_dir)
    scheme = zone_scheme(t.zones())
    per_second = Q.one_reading_per_second(t.samples()).withColumn(
        "week", F.date_trunc("week", F.col("workout_date")).cast("date"))
    counts = Z.zone_counts(per_second, scheme, by=("athlete", "week"), count_col="_n")
    return counts.select("athlete", "week", "zone", (F.col("_n") / F.lit(60.0)).alias("minutes"))


def zone_percentages_by_hr_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each stored workout's readings per zone of the athlete's own maximum.

    Zones are bands of percent of the ``hr_max`` on the workout's summary
    (below 50, 50-60, 60-70, 70-80, 80-90, 90 and above), so athletes with
    different maxima are compared by effort rather than by one fixed table.
    """
    t = _tables(spark, tables_dir)
    return E.zone_percentages_by_hr_max(t.samples(), t.workouts())


def workout_trimp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Banister training impulse of each stored workout, from its distinct seconds."""
    t = _tables(spark, tables_dir)
    return E.workout_trimp(t.samples(), t.workouts())


def workouts_above_hr_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored workouts with readings above the maximum declared on their summary."""
    t = _tables(spark, tables_dir)
    return E.workouts_above_hr_max(t.samples(), t.workouts())


def clean_hr_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored workout's heart-rate curve without repeats, artefacts and short dropouts."""
    return S.clean_hr_series(_tables(spark, tables_dir).samples())


def athlete_zone_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone shares of all stored workouts as numbered lines of each athlete's report."""
    t = _tables(spark, tables_dir)
    return report_lines(t.samples(), zone_scheme(t.zones()))


def best_hr_efforts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each athlete's highest heart rate sustained for 1, 5, 20 and 60 minutes."""
    return S.best_hr_efforts(_tables(spark, tables_dir).samples())


def training_load_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily training load, fitness, fatigue and form of each athlete, rest days included."""
    t = _tables(spark, tables_dir)
    return T.training_load_trend(t.samples(), zone_scheme(t.zones()))


def training_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each athlete's overlapping or back-to-back recordings as training sessions."""
    return sessions.training_sessions(_tables(spark, tables_dir).workouts())


def workout_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored workout's curve divided into steady stretches of effort and rest."""
    return intervals.workout_intervals(S.clean_hr_series(_tables(spark, tables_dir).samples()))


def copied_recordings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workouts stored twice under another start time or athlete name."""
    t = _tables(spark, tables_dir)
    return copies.copied_recordings(t.samples(), t.workouts())


# Lookups -------------------------------------------------------------------


def samples_for_workout(spark: SparkSession, tables_dir: str, athlete: str = DEFAULT_ATHLETE,
                        workout_id: str | None = None) -> DataFrame:
    """All stored samples of one workout (default: the athlete's smallest workout id)."""
    samples = _tables(spark, tables_dir).samples()
    return L.samples_for_workout(samples, athlete, L.resolve_workout(samples, athlete, workout_id))


def preview_samples(spark: SparkSession, tables_dir: str, athlete: str = DEFAULT_ATHLETE,
                    workout_id: str | None = None, n: int = 5) -> DataFrame:
    """The first ``n`` seconds of one stored workout, in time order."""
    samples = _tables(spark, tables_dir).samples()
    return L.preview_samples(samples, athlete, L.resolve_workout(samples, athlete, workout_id), n)


def latest_workouts(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most recently started stored workouts."""
    return L.latest_workouts(_tables(spark, tables_dir).workouts(), n)


def latest_workout_per_athlete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each athlete's most recent stored workout and their number of workouts."""
    return L.latest_workout_per_athlete(_tables(spark, tables_dir).workouts())


def workout_hr_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored workout: readings, missing readings, min, max and mean heart rate."""
    return L.workout_hr_summary(_tables(spark, tables_dir).samples())


def athlete_workout_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per athlete: workouts, total duration, total calories, first and last start."""
    return L.athlete_workout_totals(_tables(spark, tables_dir).workouts())


def athlete_weekly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per athlete and week: workouts, total duration, distance and calories."""
    return L.athlete_weekly_volume(_tables(spark, tables_dir).workouts())


def shared_workout_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workout ids that two or more athletes share."""
    return L.shared_workout_ids(_tables(spark, tables_dir).workouts())


# Data quality --------------------------------------------------------------


def duplicate_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored seconds held more than once."""
    return Q.duplicate_samples(_tables(spark, tables_dir).samples())


def dedupe_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sample table with each second of each workout held once."""
    return Q.dedupe_samples(_tables(spark, tables_dir).samples())


def orphan_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workouts with stored samples but no stored summary."""
    t = _tables(spark, tables_dir)
    return Q.orphan_samples(t.samples(), t.workouts())


def workouts_without_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored summaries that have no stored sample."""
    t = _tables(spark, tables_dir)
    return Q.workouts_without_samples(t.workouts(), t.samples())


def duplicate_workout_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workout keys stored more than once in the summary table."""
    return Q.duplicate_workout_rows(_tables(spark, tables_dir).workouts())


def sample_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing seconds inside each stored workout."""
    return Q.sample_gaps(_tables(spark, tables_dir).samples())


def missing_hr_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of seconds without any heart-rate reading, per stored workout."""
    return Q.missing_hr_runs(_tables(spark, tables_dir).samples())


def store_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row health check of the stored tables."""
    t = _tables(spark, tables_dir)
    return Q.store_integrity_report(t.workouts(), t.samples())
