"""Matching of fires and weather, gap filling by nearest days and the feed audit on small made-up tables."""

import datetime as dt
import os

import numpy as np
from pyspark.sql import functions as F

from emberline.functions.grid import great_circle_km
from emberline.operators import contrast, impute_sql, matching, matching_sql, stations_sql
from emberline.operators.nearest_days import nearest_mean
from emberline.plans import gaps, ingest, written
from emberline.schema import MEASURES
from tests.oracle import assert_matches

DAY = dt.date(2020, 7, 1)


def weather(spark, cells):
    df = spark.createDataFrame([(DAY, x, y, float(k)) for k, (x, y) in enumerate(cells)],
                               "date date, cell_x long, cell_y long, air_temp double")
    return df.withColumns({"longitude": F.col("cell_x") / 10, "latitude": F.col("cell_y") / 10, "n_readings": F.lit(1),
                           **{m: F.lit(None).cast("double") for m in MEASURES if m != "air_temp"}})


def test_nearest_cell_is_found_at_every_latitude_and_across_the_date_line(spark):
    rng = np.random.default_rng(1)
    cells = sorted({(int(x), int(y)) for x, y in zip(rng.integers(-1800, 1801, 3000), rng.integers(820, 900, 3000), strict=True)}
                   | {(int(x), int(y)) for x, y in zip(rng.integers(-30, 31, 500), rng.integers(-30, 31, 500), strict=True)}
                   | {(1795, 500), (-1799, 500)})
    places = [(float(a), float(b)) for a, b in zip(rng.uniform(-180, 180, 100), rng.uniform(82, 90, 100), strict=True)]
    places += [(float(a), float(b)) for a, b in zip(*rng.uniform(-3, 3, (2, 100)), strict=True)] + [(179.98, 50.0), (10.0, 40.0)]
    fires = spark.createDataFrame([(k, DAY, a, b, None) for k, (a, b) in enumerate(places)],
                                  "fire_id long, date date, longitude double, latitude double, fire_size_ha double")
    got = {r["fire_id"]: (r["distance_km"], r["weather_cell_x"], r["weather_cell_y"])
           for r in matching.match_fires_to_weather(fires, weather(spark, cells)).collect()}
    x, y = np.array(cells).T / 10
    assert len(got) == len(places)
    for k, (a, b) in enumerate(places):
        chord = np.sin(np.radians(y - b) / 2) ** 2 + np.cos(np.radians(y)) * np.cos(np.radians(b)) * np.sin(np.radians(x - a) / 2) ** 2
        km = 2 * 6371 * np.arcsin(np.sqrt(chord))
        if km.min() > 50:
            assert got[k] == (None, None, None)
        else:
            assert abs(got[k][0] - km.min()) < 0.001, (a, b, got[k], km.min())


def test_distance_between_two_cities(spark):
    points = [F.lit(v) for v in (-123.1207, 49.2827, -114.0719, 51.0447)]
    assert abs(spark.range(1).select(great_circle_km(*points)).first()[0] - 674) < 2


def test_gap_takes_the_mean_of_the_five_nearest_days():
    days, values = np.arange(6, 15), np.array([1, np.nan, 2, 3, np.nan, 4, 5, np.nan, 60])
    assert nearest_mean(days, values, 5)[4] == 3
    assert nearest_mean(days, values, 1).tolist() == [1, 1, 2, 3, 3, 4, 5, 5, 60]
    assert np.isnan(nearest_mean(days, np.full(9, np.nan), 5)).all()


def test_nearest_days_match_sql(spark, sf001):
    assert_matches(gaps.impute_nearest_days(spark, sf001), sf001, impute_sql.IMPUTE_NEAREST_DAYS_SQL)


def test_feed_audit_matches_sql(spark, data_root, sf001):
    for folder in (sf001, os.path.join(data_root, "sf0.01")):
        assert_matches(ingest.audit_station_feed(spark, folder), folder, stations_sql.AUDIT_STATION_FEED_SQL)


def test_contrast_of_fire_days_matches_sql(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    assert_matches(written.contrast_fire_days(spark, folder), folder, matching_sql.CONTRAST_FIRE_DAYS_SQL, rel=2e-6)


def test_fire_days_are_compared_with_their_own_cell_and_month(spark):
    rows = [(1, 7, 1, 30.0), (1, 7, 0, 20.0), (1, 7, 0, 22.0), (1, 8, 0, 99.0), (2, 7, 1, 25.0), (2, 7, 0, 24.0),
            (3, 7, 1, 50.0), (1, 7, 1, None)]
    days = spark.createDataFrame(rows, "cell_x long, month int, fire int, air_temp double").withColumn("cell_y", F.lit(0))
    r = contrast.contrast_fire_days(days, ["air_temp"]).first()
    assert (r.fire_days, r.mean_fire, r.mean_control, r.mean_difference, r.share_higher) == (2, 27.5, 22.5, 5.0, 1.0)
    assert abs(r.effect - 5 / 32 ** 0.5) < 1e-12
    none = contrast.contrast_fire_days(days.where("fire = 0"), ["air_temp"]).first()
    assert none.fire_days == 0 and none[2:] == (None,) * 5
