"""Keyed tables maintained by merging batches: current fires, latest readings.

``merge_*`` writes one reduced batch; rerunning a batch id replaces it, so
the table never double counts. ``current_*`` reads the merged view. The
``stream_*`` functions drive the same merge from a folder of arriving files
with Structured Streaming, whose checkpoint lets a stopped query resume: the
unfinished micro-batch is replayed under the same id and overwrites itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from emberline.operators import merge
from emberline.sources import batches
from emberline.streaming.arriving import merge_arriving


def merge_fire_reports(spark: SparkSession, table: str, reports: DataFrame, batch_id: int,
                       writer: str = "direct") -> None:
    batches.write_batch(merge.reduce_fire_reports(reports), table, batch_id, writer)


def current_fires(spark: SparkSession, table: str) -> DataFrame:
    """One row per fire: its newest report and how many reports were merged."""
    return merge.combine_fire_reports(batches.read_batches(spark, table, merge.CURRENT_FIRES_SCHEMA))


def merge_readings(spark: SparkSession, table: str, readings: DataFrame, batch_id: int,
                   writer: str = "direct") -> None:
    batches.write_batch(merge.reduce_readings(readings), table, batch_id, writer)


def latest_readings(spark: SparkSession, table: str) -> DataFrame:
    """One row per (station, obs_time): its newest arrival and version count."""
    return merge.combine_readings(batches.read_batches(spark, table, merge.LATEST_READINGS_SCHEMA))


def compact_fires(spark: SparkSession, table: str, new_table: str) -> None:
    """Write ``new_table`` with all batches merged into one; the merged view is the same."""
    batches.compact(spark, table, merge.CURRENT_FIRES_SCHEMA, merge.combine_fire_reports, new_table)


def compact_readings(spark: SparkSession, table: str, new_table: str) -> None:
    """Write ``new_table`` with all batches merged into one; the merged view is the same."""
    batches.compact(spark, table, merge.LATEST_READINGS_SCHEMA, merge.combine_readings, new_table)


def stream_fire_reports(spark: SparkSession, source: str, schema, table: str, checkpoint: str,
                        max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Merge fire-report files arriving in ``source`` into ``table``."""
    return merge_arriving(spark, source, schema, table, checkpoint, merge_fire_reports, max_files, available_now)


def stream_readings(spark: SparkSession, source: str, schema, table: str, checkpoint: str,
                    max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Merge reading files arriving in ``source`` into ``table``."""
    return merge_arriving(spark, source, schema, table, checkpoint, merge_readings, max_files, available_now)
