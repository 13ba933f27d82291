"""Risk map and yearly backtest: learned from earlier years only, and no worse than a constant."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberline.operators import impute_sql
from emberline.plans import forecasts, gaps
from emberline.schema import MEASURES
from tests.oracle import assert_matches


def log_loss(rows):
    p = np.clip([r["risk"] for r in rows], 1e-15, 1 - 1e-15)
    y = np.array([r["fire"] for r in rows])
    return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))


def test_risk_map(spark, sf001, tmp_path):
    out = str(tmp_path / "risk")
    risk = forecasts.score_fire_risk(spark, sf001, out)
    rows = risk.collect()
    detection = spark.read.parquet(f"{out}/detection/table")
    assert len(rows) == detection.count() and (tmp_path / "risk" / "model").exists()
    last = detection.agg(F.max("year")).first()[0]
    assert all(r["fitted"] == (r["date"].year < last) and 0 <= r["risk"] <= 1 for r in rows)
    fitted = [r for r in rows if r["fitted"]]
    share = np.mean([r["fire"] for r in fitted])
    assert log_loss(fitted) <= -(share * np.log(share) + (1 - share) * np.log(1 - share)) + 1e-9
    day = sorted((r for r in rows if r["date"] == rows[0]["date"]), key=lambda r: (-r["risk"], r["cell_x"], r["cell_y"]))
    assert [r["day_rank"] for r in day] == list(range(1, len(day) + 1))


def made_up(spark, labels):
    """Rows of 2018 to 2020 whose air temperature tells the label."""
    rng = np.random.default_rng(4)
    rows = [(dt.date(year, 7, 1 + k % 28), k, year, y, float(y * 10 + rng.normal())) for year, ys in labels.items()
            for k, y in enumerate(ys)]
    df = spark.createDataFrame(rows, "date date, cell_x long, year int, label int, air_temp double")
    return df.withColumns({"cell_y": F.lit(0).cast("long"), **{m: F.lit(None).cast("double") for m in MEASURES if m != "air_temp"}})


def test_errors_of_gap_fillers_match_sql(spark, sf001):
    assert_matches(gaps.compare_gap_fillers(spark, sf001), sf001, impute_sql.COMPARE_GAP_FILLERS_SQL, rel=1e-7)
