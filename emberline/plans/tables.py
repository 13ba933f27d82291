"""The gridded tables every report starts from, built from a folder of raw tables.

``folder`` holds ``station_readings.parquet`` and ``fire_reports.parquet``.
Each function returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberline.operators import gridding, history
from emberline.sources import tables


def weather_cell_days(spark: SparkSession, folder: str) -> DataFrame:
    """Cell-day weather: mean of every measure per date and 0.1 degree cell."""
    return gridding.grid_weather_cell_day(tables.station_readings(spark, folder))


def weather_history_features(spark: SparkSession, folder: str) -> DataFrame:
    """Temperature range, wind vector, recent precipitation and days since rain per cell-day."""
    return history.weather_history_features(tables.station_readings(spark, folder))


def fire_cell_days(spark: SparkSession, folder: str) -> DataFrame:
    """Cell-day fires: burned area and fire count of usable current records."""
    return gridding.grid_fires_cell_day(tables.fire_reports(spark, folder))


def joined_weather_fires(spark: SparkSession, folder: str) -> DataFrame:
    """Cell-days with both weather and a fire: fire size given a fire."""
    reports = tables.fire_reports(spark, folder)
    readings = gridding.readings_near_fires(tables.station_readings(spark, folder), reports)
    return gridding.join_weather_fires(gridding.grid_weather_cell_day(readings), gridding.grid_fires_cell_day(reports))


def season_cell_fire_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per season and cell: fire days, burned area, fires, mean air temperature."""
    return gridding.season_cell_fire_summary(joined_weather_fires(spark, folder))


def near_constant_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Measures whose commonest value covers over 99% of their values."""
    from emberline.operators.columns import near_constant_columns
    from emberline.schema import MEASURES
    return near_constant_columns(weather_cell_days(spark, folder), MEASURES)


def join_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and keys of cell-day weather and fires, and how many the join keeps."""
    from emberline.operators.audit import join_audit as audit
    from emberline.schema import CELL_DAY_KEY
    return audit(weather_cell_days(spark, folder), fire_cell_days(spark, folder), CELL_DAY_KEY)
