import datetime

import pytest

from emberline.operators import impute, impute_sql
from emberline.plans import gaps, written
from tests.oracle import assert_matches

D = datetime.date


@pytest.fixture(scope="module")
def small(spark):
    rows = [(D(2020, 1, 1), 1, 1, None, 10.0), (D(2020, 1, 1), 1, 2, 10.0, 30.0),
            (D(2020, 1, 2), 1, 1, None, None), (D(2020, 1, 3), 1, 1, None, None),
            (D(2020, 1, 3), 2, 1, 40.0, None), (D(2020, 1, 4), 1, 1, None, 3.0)]
    return spark.createDataFrame(rows, "date date, cell_x long, cell_y long, a double, b double")


def _col(df, c):
    return [r[c] for r in df.orderBy("date", "cell_x", "cell_y").collect()]


def test_interpolate_by_row(small):
    out = impute.interpolate_linear(small, ["a", "b"])
    assert _col(out, "a") == [10, 10, 20, 30, 40, 40]
    assert _col(out, "b") == [10, 30, 23.25, 16.5, 9.75, 3]


def test_forward_then_backward(spark):
    df = spark.createDataFrame([(D(2020, 1, i + 1), 0, 0, v) for i, v in enumerate([None, 1.0, None, 3.0])],
                               "date date, cell_x long, cell_y long, a double")
    out = impute.backward_fill(impute.forward_fill(df, ["a"]), ["a"])
    assert _col(out, "a") == [1, 1, 1, 3]


def test_same_date_and_related_and_median(spark):
    df = spark.createDataFrame([(D(2020, 1, 1), 0, 0, 10.0), (D(2020, 1, 1), 0, 1, 20.0),
                                (D(2020, 1, 1), 0, 2, None), (D(2020, 1, 2), 0, 0, 10.0),
                                (D(2020, 1, 2), 0, 1, None), (D(2020, 1, 2), 0, 2, None)],
                               "date date, cell_x long, cell_y long, a double")
    assert _col(impute.fill_same_date(df, ["a"]), "a") == [10, 20, 15, 10, None, None]
    rel = spark.createDataFrame([(D(2020, 1, i + 1), 0, 0, a, b) for i, (a, b) in
                                 enumerate([(10.0, 1.0), (30.0, 2.0), (None, 3.0)])],
                                "date date, cell_x long, cell_y long, air_temp double, max_temp double")
    assert _col(impute.fill_from_related(rel, ["air_temp", "max_temp"]), "air_temp") == [10, 30, 30]
    med = spark.createDataFrame([(D(2020, 1, i + 1), 0, 0, v) for i, v in enumerate([1.0, 2.0, 3.0, 10.0, None])],
                                "date date, cell_x long, cell_y long, a double")
    assert _col(impute.fill_median(med, ["a"]), "a")[-1] == 2.5


def test_global_order_is_independent_of_partitioning(spark, small):
    a = impute.interpolate_linear(small.repartition(5), ["a", "b"])
    b = impute.interpolate_linear(small.coalesce(1), ["a", "b"])
    assert sorted(a.collect()) == sorted(b.collect())


@pytest.mark.parametrize("query,sql", [
    (gaps.interpolate_linear, impute_sql.INTERPOLATE_LINEAR_SQL),
    (gaps.interpolate_linear_per_cell, impute_sql.INTERPOLATE_PER_CELL_SQL),
    (gaps.forward_fill, impute_sql.FORWARD_FILL_SQL),
    (gaps.backward_fill, impute_sql.BACKWARD_FILL_SQL),
    (gaps.fill_same_date, impute_sql.FILL_SAME_DATE_SQL),
    (gaps.fill_median, impute_sql.FILL_MEDIAN_SQL),
    (gaps.fill_from_related, impute_sql.FILL_FROM_RELATED_SQL),
])
def test_fill_steps_match_sql(spark, sf001, query, sql):
    assert_matches(query(spark, sf001), sf001, sql, rel=1e-7)


def test_audit_accounts_for_every_gap(spark, sf001):
    rows = written.imputation_audit(spark, sf001).orderBy("step").collect()
    assert [r["step"] for r in rows] == list(range(7))
    assert rows[0]["filled"] == 0
    assert sum(r["filled"] for r in rows) == rows[0]["remaining"] - rows[-1]["remaining"]
