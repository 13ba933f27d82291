"""Keyed-merge jobs over the raw tables: current fires and latest readings.

Each run merges the whole input table as one batch into a fresh keyed table
below the shared folder and returns the merged view; incremental arrivals use
``streaming.keyed_tables`` with the same reduction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberline.session import scratch_path
from emberline.sources import tables
from emberline.streaming import keyed_tables


def upsert_current_fires(spark: SparkSession, folder: str) -> DataFrame:
    """Each fire's newest report, merged from every report, with its report count."""
    table = scratch_path(spark, "current-fires")
    keyed_tables.merge_fire_reports(spark, table, tables.fire_reports(spark, folder), 0)
    return keyed_tables.current_fires(spark, table)


def upsert_readings_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's newest arrival per observation time, with its version count."""
    table = scratch_path(spark, "latest-readings")
    keyed_tables.merge_readings(spark, table, tables.station_readings(spark, folder), 0)
    return keyed_tables.latest_readings(spark, table)
