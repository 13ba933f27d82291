from pyspark.sql import functions as F

from emberline.functions.grid import cell_index
from emberline.operators import gridding, gridding_sql
from emberline.plans import tables
from tests.oracle import assert_matches


def test_cell_index_rounds_half_to_even(spark):
    df = spark.createDataFrame([(49.15,), (49.25,), (49.35,), (-121.55,), (-121.65,)], "x double")
    got = [r[0] for r in df.select((cell_index("x") / 10).alias("v")).collect()]
    assert got == [49.2, 49.2, 49.4, -121.6, -121.6]


def test_all_null_group_mean_null_sum_zero(spark):
    rows = [(1, "2020-06-01", 50.0, -120.0, None, "Out", None, "F1")]
    df = spark.createDataFrame(rows, "fire_id long, ignition_date string, latitude double, "
                               "longitude double, fire_size_ha double, fire_status string, "
                               "remarks string, fire_number string")
    df = df.withColumns({"reported_at": F.lit("2020-06-02 00:00:00").cast("timestamp_ntz"),
                         "fire_cause": F.lit("Lightning"), "fire_centre": F.lit("K")})
    out = gridding.grid_fires_cell_day(df).collect()
    assert len(out) == 1 and out[0]["fire_size_ha"] == 0.0 and out[0]["n_fires"] == 1


def test_weather_grid_matches_sql(spark, sf001):
    assert_matches(tables.weather_cell_days(spark, sf001), sf001, gridding_sql.CELL_DAY_WEATHER_SQL)


def test_fire_grid_matches_sql(spark, sf001):
    assert_matches(tables.fire_cell_days(spark, sf001), sf001, gridding_sql.CELL_DAY_FIRES_SQL)


def test_join_and_summary_match_sql(spark, sf001):
    assert_matches(tables.joined_weather_fires(spark, sf001), sf001, gridding_sql.JOINED_SQL)
    assert_matches(tables.season_cell_fire_summary(spark, sf001), sf001,
                   gridding_sql.SEASON_CELL_SUMMARY_SQL)


def test_current_fire_reports_match_sql(spark, sf001):
    from emberline.sources.tables import fire_reports
    assert_matches(gridding.current_fire_reports(fire_reports(spark, sf001)), sf001,
                   gridding_sql.CURRENT_FIRES_SQL)


def test_join_audit_matches_sql(spark, sf001):
    assert_matches(tables.join_audit(spark, sf001), sf001, gridding_sql.JOIN_AUDIT_SQL, rel=0)


def test_join_audit_counts_repeated_and_null_keys(spark):
    from emberline.operators.audit import join_audit
    left = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "k int, v string")
    right = spark.createDataFrame([(1, "x"), (1, "y"), (1, "z"), (3, "w"), (None, "n")], "k int, v string")
    r = join_audit(left, right, ["k"]).first().asDict()
    assert r == {"left_rows": 4, "right_rows": 5, "left_keys": 3, "right_keys": 3, "matched_keys": 1,
                 "result_rows": left.join(right, "k").count()}


def test_readings_far_from_fires_are_left_out_before_averaging(spark):
    readings = spark.range(0, 4000, 1, 4).selectExpr(
        "id", "timestamp_ntz '2020-01-01 13:00:00' + make_interval(0, 0, 0, int(id div 2)) as obs_time",
        "-120.04 as longitude", "if(id = 7, null, 50.01) as latitude")
    reports = spark.createDataFrame([("2020-01-03", -120.0, 50.0), ("2020/02/01 ", -120.0, 50.04), ("2020-01-09", -121.0, 50.0),
                                     ("unknown", -120.0, 50.0), (None, None, None)],
                                    "ignition_date string, longitude double, latitude double")
    near = gridding.readings_near_fires(readings, reports)
    assert near.columns == readings.columns
    kept = {r["id"] for r in near.collect()}
    assert {4, 5, 62, 63} <= kept and len(kept) < 20
