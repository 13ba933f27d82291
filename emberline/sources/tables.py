"""Readers for the raw input tables stored as Parquet.

Each reader takes the folder holding the tables; Parquet gives column pruning
and predicate pushdown into the scan, so later projections and filters only
read what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("station_readings", "fire_reports", "weather_csv_lines", "stations")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def station_readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "station_readings")


def fire_reports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fire_reports")


def weather_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weather_csv_lines")


def stations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stations")
