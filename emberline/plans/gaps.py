"""Gap-filling jobs over the cell-day weather table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberline.operators import compare_fillers, impute, nearest_days
from emberline.plans.tables import weather_cell_days
from emberline.schema import CELL_DAY_KEY, MEASURES
from emberline.session import cut_lineage


def interpolate_linear(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolate every measure over row position in date order across all cells."""
    return impute.interpolate_linear(weather_cell_days(spark, folder), MEASURES)


def interpolate_linear_per_cell(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolate each cell's series in time (days)."""
    return impute.interpolate_linear(weather_cell_days(spark, folder), MEASURES,
                                     order_by=["date"], partition_by=["cell_x", "cell_y"],
                                     axis="time")


def fill_same_date(spark: SparkSession, folder: str) -> DataFrame:
    """Fill with the same-date mean over all cells, where the date has enough data."""
    return impute.fill_same_date(weather_cell_days(spark, folder), MEASURES)


def fill_from_related(spark: SparkSession, folder: str) -> DataFrame:
    """Fill from related sensors of the same row, scaled by column means."""
    return impute.fill_from_related(weather_cell_days(spark, folder), MEASURES)


def forward_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Fill with the last earlier known value in date order over the whole table."""
    return impute.forward_fill(weather_cell_days(spark, folder), MEASURES, CELL_DAY_KEY)


def backward_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Fill with the next later known value in date order over the whole table."""
    return impute.backward_fill(weather_cell_days(spark, folder), MEASURES, CELL_DAY_KEY)


def fill_median(spark: SparkSession, folder: str) -> DataFrame:
    """Fill remaining gaps with each column's median."""
    return impute.fill_median(weather_cell_days(spark, folder), MEASURES)


def _checkpointed(df: DataFrame, step: int, name: str) -> DataFrame:
    return cut_lineage(df)


def fill_weather_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """The six-step cascade: interpolation, same-date mean, related sensors,
    forward, backward and median fill. Each stage is checkpointed so later
    steps start from stored data, not from the raw readings."""
    final, _ = impute.impute_cascade(weather_cell_days(spark, folder), MEASURES,
                                     materialize=_checkpointed)
    return final


def impute_nearest_days(spark: SparkSession, folder: str) -> DataFrame:
    """Fill each gap with the mean of the same cell's five nearest days that have the value."""
    return nearest_days.impute_nearest_days(weather_cell_days(spark, folder))


def compare_gap_fillers(spark: SparkSession, folder: str) -> DataFrame:
    """Error of every gap-filling method per measure, over known values hidden from it."""
    return compare_fillers.compare_gap_fillers(cut_lineage(compare_fillers.hide_values(weather_cell_days(spark, folder))))
