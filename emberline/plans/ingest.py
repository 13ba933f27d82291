"""Jobs over the raw CSV export lines and raw readings text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberline.operators import exports, stations
from emberline.sources import tables


def source_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Data rows per export file and in total."""
    return exports.source_row_counts(tables.weather_csv_lines(spark, folder))


def column_families(spark: SparkSession, folder: str) -> DataFrame:
    """Measure header names grouped into sensor families."""
    return exports.column_families(exports.measure_headers(tables.weather_csv_lines(spark, folder)))


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw humidity text, its parsed number and its frequency."""
    return exports.rel_hum_parsing(tables.station_readings(spark, folder))


def audit_station_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Unknown and silent stations, gaps, late arrivals, moved positions and readings outside service, per station."""
    return stations.audit_station_feed(tables.stations(spark, folder), tables.station_readings(spark, folder))
