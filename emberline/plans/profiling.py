"""Profiling reports over the joined weather-and-fire table.

Each function takes the folder of raw tables, builds the joined table and
returns one report as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators import columns, correlation, profile
from emberline.operators.gridding import join_weather_fires
from emberline.plans.tables import joined_weather_fires
from emberline.schema import JOINED_COLUMNS, MEASURES, TARGET

SUMMARY_COLUMNS = ["longitude", "latitude", "n_readings"] + MEASURES + [TARGET, "n_fires"]
TARGET_FEATURES = [c for c in JOINED_COLUMNS if c not in ("date", "cell_x", "cell_y", TARGET)]
WANTED_FEATURES = ["air_temp", "rel_hum", "wind_speed", "precipitation", "relative_humidity", "dew_point"]


def schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Position, name, type and non-null count of every joined-table column."""
    return columns.schema_profile(joined_weather_fires(spark, folder))


def missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null count and percent of joined-table columns with gaps."""
    return columns.missing_profile(joined_weather_fires(spark, folder))


def key_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric columns strictly under 30% missing."""
    return columns.key_columns(joined_weather_fires(spark, folder))


def select_existing_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The joined table narrowed to the listed features that exist."""
    df, _ = columns.select_existing(joined_weather_fires(spark, folder), WANTED_FEATURES,
                                    keep_first=["date", "cell_x", "cell_y"], keep_last=[TARGET])
    return df


def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Exact moments, percentiles, missing, distinct and zero shares per column."""
    return profile.numeric_summary(joined_weather_fires(spark, folder), SUMMARY_COLUMNS)


def numeric_summary_approx(spark: SparkSession, folder: str) -> DataFrame:
    """The numeric summary with sketch-based percentiles and distinct counts."""
    return profile.numeric_summary(joined_weather_fires(spark, folder), SUMMARY_COLUMNS, exact=False)


def spearman_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Rank correlation of every pair among the measures and fire size."""
    # Cached: the ranking first measures the largest pair, then ranks.
    return correlation.spearman(joined_weather_fires(spark, folder).cache(),
                                correlation.all_pairs(MEASURES + [TARGET]))


def target_rho(j: DataFrame) -> DataFrame:
    """(column_name, position, rho) of every feature against fire size."""
    s = correlation.spearman(j, correlation.target_pairs(TARGET_FEATURES, TARGET))
    pos = F.create_map(*[x for i, c in enumerate(TARGET_FEATURES) for x in (F.lit(c), F.lit(i))])
    return s.select(F.col("column_a").alias("column_name"), pos[F.col("column_a")].alias("position"), "rho")


def target_correlations(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k most positive and k most negative rank correlates of fire size."""
    rho = target_rho(joined_weather_fires(spark, folder).cache()).where(F.col("rho").isNotNull()).cache()
    top = profile.ranked(rho, "rho", k, ascending=False, tie=["position"])
    bottom = profile.ranked(rho, "rho", k, ascending=True, tie=["position"])
    return (top.select(F.lit("top").alias("side"), "rank", "column_name", "rho")
            .unionByName(bottom.select(F.lit("bottom").alias("side"), "rank", "column_name", "rho")))


def fire_size_histogram(spark: SparkSession, folder: str, bins: int = 50) -> DataFrame:
    """Equal-width histograms of raw and log1p fire size."""
    j = joined_weather_fires(spark, folder).select(TARGET, F.log1p(TARGET).alias("log1p")).cache()
    return (profile.histogram(j, TARGET, bins, series="raw")
            .unionByName(profile.histogram(j, "log1p", bins, series="log1p")))


def fire_size_density(spark: SparkSession, folder: str, points: int = 200) -> DataFrame:
    """Kernel density of log1p fire size over evenly spaced points."""
    j = joined_weather_fires(spark, folder).select(F.log1p(TARGET).alias("x"))
    return profile.density_curve(j, "x", points)


def box_stats_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles, whiskers and outliers of fire size per season."""
    from emberline.functions.calendar import season_of_date
    j = joined_weather_fires(spark, folder).withColumn("season", season_of_date("date"))
    return profile.box_stats(j, TARGET, "season")


def yearly_fire_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, median, total and count of fire size per year."""
    return profile.yearly_stats(joined_weather_fires(spark, folder), TARGET)


def location_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Cells ranked by fire days with weather."""
    return profile.location_frequency(joined_weather_fires(spark, folder))


def monthly_fire_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Fire days per calendar month, years pooled."""
    return profile.monthly_counts(joined_weather_fires(spark, folder))


def seasonal_fire_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Fire days per season, years pooled."""
    return profile.seasonal_counts(joined_weather_fires(spark, folder))


def dataset_overview(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Size, coverage, emptiest columns and strongest correlates of fire size."""
    j = joined_weather_fires(spark, folder).cache()
    cov = columns.coverage(j).cache()
    n_rows = cov.select(F.first("rows").cast("double").alias("value"))
    facts = (
        n_rows.select(F.lit("rows").alias("item"), F.lit(0).alias("rank"),
                      F.lit(None).cast("string").alias("name"), "value")
        .unionByName(spark.createDataFrame([("columns", 0, None, float(len(j.columns)))],
                                           "item string, rank int, name string, value double"))
        .unionByName(columns.key_columns(j).agg(F.count(F.lit(1)).cast("double").alias("value"))
                     .select(F.lit("key_columns").alias("item"), F.lit(0).alias("rank"),
                             F.lit(None).cast("string").alias("name"), "value"))
        .unionByName(cov.agg(F.count_if(F.col("nulls") > 0).cast("double").alias("value"))
                     .select(F.lit("gap_columns").alias("item"), F.lit(0).alias("rank"),
                             F.lit(None).cast("string").alias("name"), "value")))
    pct = cov.where(F.col("nulls") > 0).select(
        "column_name", "position", (F.lit(100.0) * F.col("nulls") / F.col("rows")).alias("pct"))
    emptiest = profile.ranked(pct, "pct", k, tie=["position"]).select(
        F.lit("emptiest").alias("item"), "rank", F.col("column_name").alias("name"),
        F.col("pct").alias("value"))
    rho = target_rho(j).where(F.col("rho").isNotNull()).withColumn("abs_rho", F.abs("rho"))
    strongest = profile.ranked(rho, "abs_rho", k, tie=["position"]).select(
        F.lit("most_correlated").alias("item"), "rank", F.col("column_name").alias("name"),
        F.col("rho").alias("value"))
    return facts.unionByName(emptiest).unionByName(strongest)
