import os

from pyspark.sql import functions as F

from emberline.operators import features, history
from emberline.operators.history_sql import WEATHER_HISTORY_SQL
from emberline.plans import jobs, tables
from emberline.schema import MEASURES
from tests.oracle import assert_matches


def test_history_features_match_sql(spark, data_root, sf001):
    for folder in (sf001, os.path.join(data_root, "sf0.01")):
        assert_matches(tables.weather_history_features(spark, folder), folder, WEATHER_HISTORY_SQL, rel=2e-6)


def test_rain_and_wind_of_one_cell(spark):
    rows = [("2020-05-01", 3.0, 2.0, 270.0), ("2020-05-30", None, None, 10.0), ("2020-05-31", 0.0, 1.0, float("nan"))]
    df = spark.createDataFrame(rows, "day string, precipitation double, wind_speed double, wind_direction double") \
        .withColumns({"obs_time": F.col("day").cast("timestamp_ntz"), "longitude": F.lit(-120.0),
                      "latitude": F.lit(50.0), "max_temp": F.lit(20.0), "min_temp": F.lit(5.0)})
    got = [tuple(r)[3:] for r in history.weather_history_features(df).orderBy("date").collect()]
    assert got == [(15.0, 2.0, 0.0, 3.0, 0), (15.0, None, None, 3.0, 29), (15.0, None, None, 0.0, 30)]


def test_labels_and_counts_per_threshold(spark):
    df = spark.createDataFrame([(0.0,), (0.1,), (5.0,)], "fire_size_ha double")
    rows = features.label_thresholds(df, {"0_1": 0.1, "1": 1.0}).orderBy("fire_size_ha").collect()
    assert [(r.label_0_1, r.label_1) for r in rows] == [(0, 0), (1, 0), (1, 1)]
    assert {(r.negatives_0_1, r.positives_0_1, r.negatives_1, r.positives_1) for r in rows} == {(1, 2, 2, 1)}


def test_written_threshold_table_leaves_out_empty_columns(spark, sf001, tmp_path):
    table = jobs.model_table_by_threshold(spark, sf001, str(tmp_path / "table"))
    written = spark.read.parquet(str(tmp_path / "table"))
    assert set(MEASURES) <= set(table.columns) and "standard_snow" not in written.columns
    assert written.count() == table.count() == tables.joined_weather_fires(spark, sf001).count()
