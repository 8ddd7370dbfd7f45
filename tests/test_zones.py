"""Zone classification and shares on small hand-made readings."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pulsekit.operators import zones as Z
from pulsekit.sources.zones import ZoneTableError, load_zones, read_zones_csv, zone_scheme
from pulsekit.sources.tables import Tables

from .conftest import table_dir

ZONES = [(1, 148), (2, 163), (3, 176), (4, 180), (5, 200)]
BASE_HRS = [None, 147, 148, 163, 176, 179, 180, 200, 201]


def zones_df(spark, rows=ZONES):
    return spark.createDataFrame(rows, "zone int, upper_bpm int")


def readings(spark, hrs, athlete="Sam Doe", workout="31-01-2024_070000"):
    return spark.createDataFrame(
        [(athlete, workout, i, hr) for i, hr in enumerate(hrs)],
        "athlete string, workout_id string, elapsed_s int, hr_bpm int",
    )


def shares(df):
    return [r.percentage for r in df.orderBy("zone").collect()]


def test_default_policy_drops_nulls(spark):
    scheme = zone_scheme(zones_df(spark))
    assert shares(Z.zone_percentages(readings(spark, BASE_HRS), scheme)) == [12.5, 12.5, 12.5, 25.0, 37.5]


def test_last_zone_policy_counts_nulls_on_top(spark):
    scheme = zone_scheme(zones_df(spark))
    got = shares(Z.zone_percentages(readings(spark, BASE_HRS), scheme, null_policy="last_zone"))
    assert got == [11.11, 11.11, 11.11, 22.22, 44.44]


def test_ties_round_to_even(spark):
    scheme = zone_scheme(zones_df(spark))
    got = Z.zone_percentages(readings(spark, [150] + [100] * 31), scheme).orderBy("zone").collect()
    assert [(r.zone, r.percentage) for r in got] == [(1, 96.88), (2, 3.12)]


def test_thresholds_and_extremes(spark):
    scheme = zone_scheme(zones_df(spark))
    df = Z.classify_samples(readings(spark, [0, 147, 148, 162, 163, 175, 176, 179, 180, 199, 200, 255]), scheme)
    assert [r.zone for r in df.orderBy("elapsed_s").collect()] == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5, 5, 5]


def test_floor_and_bounds(spark):
    samples = readings(spark, BASE_HRS)
    assert Z.hr_floor(samples).first().floor_bpm == 142
    bounds = Z.zone_bounds(load_zones(zones_df(spark)), samples).orderBy("zone").collect()
    assert [(r.lower_bpm, r.upper_bpm) for r in bounds] == [(142, 148), (148, 163), (163, 176), (176, 180), (180, 200)]
    no_readings = Z.zone_bounds(load_zones(zones_df(spark)), readings(spark, [None]))
    assert no_readings.orderBy("zone").first().lower_bpm is None


def test_no_readings_give_no_rows(spark):
    scheme = zone_scheme(zones_df(spark))
    assert Z.zone_percentages(readings(spark, [None, None]), scheme).count() == 0
    assert Z.zone_percentages(readings(spark, [None]).limit(0), scheme, by=()).count() == 0


@pytest.mark.parametrize(
    "rows",
    [[], [(1, 148), (1, 163)], [(1, 163), (2, 148)], [(1, 148), (2, None)], [(1, 148), (2, 148)]],
    ids=["empty", "repeated-label", "falling", "null", "flat"],
)
def test_invalid_zone_tables_fail(spark, rows):
    with pytest.raises(ZoneTableError):
        load_zones(zones_df(spark, rows))


def test_zone_tables_have_no_size_limit(spark):
    rows = [(i, 2 * i) for i in range(1, 1002)]
    scheme = zone_scheme(zones_df(spark, rows))
    got = readings(spark, [1, 1001, 2001, 5000]).select(scheme.classify(F.col("hr_bpm"))).collect()
    assert [r[0] for r in got] == [1, 501, 1001, 1001]


def test_row_order_of_zone_table_does_not_matter(spark):
    shuffled = zones_df(spark, list(reversed(ZONES)))
    assert zone_scheme(shuffled).zones == tuple(ZONES)


def test_shares_sum_to_100_and_ignore_partitioning(spark):
    t = Tables(spark, table_dir("odd"))
    scheme = zone_scheme(t.zones())
    base = Z.zone_percentages(t.samples(), scheme)
    sums = base.groupBy("athlete", "workout_id").agg(F.sum("percentage").alias("s"), F.count(F.lit(1)).alias("n"))
    assert sums.where(F.abs(F.col("s") - 100) > F.col("n") * 0.005).count() == 0
    shuffled = Z.zone_percentages(t.samples().repartition(13, "elapsed_s"), scheme)
    assert sorted(map(tuple, base.collect())) == sorted(map(tuple, shuffled.collect()))


def test_each_reading_gets_one_zone(spark):
    t = Tables(spark, table_dir("odd"))
    scheme = zone_scheme(t.zones())
    classified = Z.classify_samples(t.samples(), scheme)
    assert classified.count() == t.samples().where(F.col("hr_bpm").isNotNull()).count()
    assert classified.where(F.col("zone").isNull()).count() == 0


def test_zone_csv_reads_like_the_table(spark, scratch_dir):
    import os

    path = os.path.join(scratch_dir, "zones.csv")
    with open(path, "w") as f:
        f.write("Zone,HR\n1,148\n2,163\n3,176\n4,180\n5,200")  # no final newline
    assert zone_scheme(read_zones_csv(spark, path)).zones == tuple(ZONES)


def test_views_answer_sql(spark):
    from pulsekit.sources.tables import register_views

    register_views(spark, table_dir("sf0.001"), prefix="t_")
    n = spark.sql("SELECT count(*) AS n FROM t_hr_zones").first().n
    assert n == 5
