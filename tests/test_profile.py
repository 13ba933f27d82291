import pytest

from emberline.operators import columns_sql, profile, profile_sql
from emberline.plans import profiling, tables
from tests.oracle import assert_matches


def test_summary_small_case(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 0, 0.009, 0.018, 0.3, 1, 35, 900]], "x double")
    r = profile.numeric_summary(df, ["x"]).first()
    assert r["p50"] == pytest.approx(0.159)
    assert r["p95"] == pytest.approx(597.25)
    assert r["skew"] == pytest.approx(2.820220, abs=1e-6)
    assert r["kurtosis"] == pytest.approx(7.964168, abs=1e-6)
    assert r["zeros_percent"] == 25.0


def test_spearman_pairwise_complete(spark):
    from emberline.operators.correlation import spearman
    df = spark.createDataFrame([(1.0, 3.0), (2.0, 1.0), (2.0, None), (4.0, 2.0), (5.0, 9.0), (6.0, None)],
                               "x double, y double")
    r = spearman(df, [("x", "y")]).first()
    assert r["n"] == 4 and r["rho"] == pytest.approx(0.4)


def test_constant_column_has_no_rho(spark):
    from emberline.operators.correlation import spearman
    df = spark.createDataFrame([(1.0, 3.0), (1.0, 1.0), (1.0, 2.0)], "x double, y double")
    assert spearman(df, [("x", "y")]).first()["rho"] is None


@pytest.mark.parametrize("query,sql", [
    (profiling.schema_profile, columns_sql.SCHEMA_PROFILE_SQL),
    (profiling.missing_profile, columns_sql.MISSING_PROFILE_SQL),
    (profiling.key_columns, columns_sql.KEY_COLUMNS_SQL),
    (profiling.select_existing_columns, columns_sql.SELECT_EXISTING_COLUMNS_SQL),
    (profiling.numeric_summary, profile_sql.NUMERIC_SUMMARY_SQL),
    (profiling.spearman_matrix, profile_sql.SPEARMAN_MATRIX_SQL),
    (profiling.target_correlations, profile_sql.TARGET_CORRELATIONS_SQL),
    (profiling.fire_size_histogram, profile_sql.FIRE_SIZE_HISTOGRAM_SQL),
    (profiling.fire_size_density, profile_sql.FIRE_SIZE_DENSITY_SQL),
    (profiling.box_stats_by_season, profile_sql.BOX_STATS_BY_SEASON_SQL),
    (profiling.yearly_fire_stats, profile_sql.YEARLY_FIRE_STATS_SQL),
    (profiling.location_frequency, profile_sql.LOCATION_FREQUENCY_SQL),
    (profiling.monthly_fire_counts, profile_sql.MONTHLY_FIRE_COUNTS_SQL),
    (profiling.seasonal_fire_counts, profile_sql.SEASONAL_FIRE_COUNTS_SQL),
])
def test_reports_match_sql(spark, sf01, query, sql):
    assert_matches(query(spark, sf01), sf01, sql, rel=1e-7)


def test_weather_column_reports_match_sql(spark, sf01):
    from emberline.operators import columns
    w = tables.weather_cell_days(spark, sf01)
    assert_matches(columns.non_empty_columns(w), sf01, columns_sql.DROP_EMPTY_COLUMNS_SQL)
    from emberline.schema import MEASURES
    assert_matches(columns.near_constant_columns(w, MEASURES), sf01, columns_sql.DROP_NEAR_CONSTANT_SQL)


def test_near_constant_threshold(spark):
    from emberline.operators import columns
    rows = [(0.0, 0.0)] * 99 + [(1.0, 0.0)] + [(None, 0.0)] * 99 + [(None, 1.0)]
    df = spark.createDataFrame(rows, "a double, b double")
    got = {r["column_name"]: r["dropped"] for r in columns.near_constant_columns(df, ["a", "b"]).collect()}
    assert got == {"a": False, "b": True}


def test_approx_summary_within_bounds(spark, sf01):
    exact = {r["column_name"]: r for r in profiling.numeric_summary(spark, sf01).collect()}
    approx = {r["column_name"]: r for r in profiling.numeric_summary_approx(spark, sf01).collect()}
    for c, e in exact.items():
        a = approx[c]
        assert a["count"] == e["count"]
        if e["unique_values"]:
            assert abs(a["unique_values"] - e["unique_values"]) <= 0.05 * e["unique_values"] + 1e-9


def test_spearman_with_a_hot_value_matches_pandas(spark):
    import random

    import pandas as pd

    from emberline.operators.correlation import spearman
    rnd = random.Random(9)
    rows = []
    for i in range(600):
        x = 0.0 if i % 3 == 0 else round(rnd.gauss(0, 3), 1)  # a third of x is exactly zero
        y = None if i % 11 == 0 else round(x + rnd.gauss(0, 2), 0)
        z = -float(i % 5)
        rows.append((x, y, z))
    df = spark.createDataFrame(rows, "x double, y double, z double")
    pdf = pd.DataFrame(rows, columns=["x", "y", "z"])
    got = {(r["column_a"], r["column_b"]): (r["n"], r["rho"])
           for r in spearman(df, [("x", "y"), ("x", "z"), ("y", "z")]).collect()}
    assert len(got) == 3
    for (a, b), (n, rho) in got.items():
        both = pdf[[a, b]].dropna()
        assert n == len(both)
        assert rho == pytest.approx(both[a].rank().corr(both[b].rank()), abs=1e-12)
