"""Whole jobs: raw tables to the modelling table, and the profiling job.

Both write their results below an output folder (by default a fresh folder
below the shared ``spark.checkpoint.dir``) and return what they wrote, so a
scheduler can run them unattended and later jobs read the stored tables
instead of recomputing them from the raw readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.calendar import calendar_features, season_of_date
from emberline.operators import columns, correlation, features, gridding, impute, profile
from emberline.operators.iterative import impute_iterative as iterative_fill
from emberline.plans.profiling import SUMMARY_COLUMNS, TARGET_FEATURES
from emberline.plans.tables import fire_cell_days, joined_weather_fires, weather_cell_days
from emberline.schema import MEASURES, TARGET
from emberline.session import cut_lineage, scratch_path


#: Fire sizes in hectares from which a fire counts as large, by column suffix.
SIZE_THRESHOLDS = {"0_01": 0.01, "0_1": 0.1, "0_5": 0.5, "1": 1.0}


def _checkpointed(df: DataFrame, step: int = 0, name: str = "") -> DataFrame:
    return cut_lineage(df)


def model_table(spark: SparkSession, folder: str) -> DataFrame:
    """The modelling table, lazily: gridded weather filled by the six-step
    cascade (before the join, so days without fires lend their values),
    joined to gridded fires, all-null columns dropped, calendar fields added."""
    filled, _ = impute.impute_cascade(weather_cell_days(spark, folder), MEASURES, materialize=_checkpointed)
    joined = gridding.join_weather_fires(filled, fire_cell_days(spark, folder))
    return calendar_features(columns.drop_empty_columns(joined)).withColumn("season", season_of_date("date"))


def build_model_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Build the modelling table, write it as Parquet partitioned by year, and
    return the stored table."""
    path = out or scratch_path(spark, "model-table")
    model_table(spark, folder).write.mode("errorifexists").partitionBy("year").parquet(path)
    return spark.read.parquet(path)


def model_table_by_threshold(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The filled and joined table with a label and class counts per fire-size
    threshold, for comparing experiments. It is written without its all-null
    columns; the table returned has them."""
    filled, _ = impute.impute_cascade(weather_cell_days(spark, folder), MEASURES, materialize=_checkpointed)
    joined = cut_lineage(calendar_features(gridding.join_weather_fires(filled, fire_cell_days(spark, folder))))
    table = features.label_thresholds(joined, SIZE_THRESHOLDS)
    columns.drop_empty_columns(table).write.mode("errorifexists").parquet(
        out or scratch_path(spark, "model-table-by-threshold"))
    return table


def impute_iterative(spark: SparkSession, folder: str) -> DataFrame:
    """The joined table with gaps in its measures filled by rounds of
    random-forest predictions from the other measures."""
    j = cut_lineage(joined_weather_fires(spark, folder))
    return iterative_fill(j, MEASURES, materialize=_checkpointed)


def profile_reports(j: DataFrame) -> dict[str, DataFrame]:
    """Every profiling report over a joined table, by name (lazy)."""
    with_season = j.withColumn("season", season_of_date("date"))
    logged = j.select(TARGET, F.log1p(TARGET).alias("log1p"))
    key = columns.key_columns(j)
    key_names = [r["column_name"] for r in key.collect()]
    return {
        "missing_profile": columns.missing_profile(j),
        "key_columns": key,
        "numeric_summary": profile.numeric_summary(j, SUMMARY_COLUMNS, exact=False),
        "fire_size_histogram": profile.histogram(logged, TARGET, 50, series="raw")
        .unionByName(profile.histogram(logged, "log1p", 50, series="log1p")),
        "box_stats_by_season": profile.box_stats(with_season, TARGET, "season"),
        "yearly_fire_stats": profile.yearly_stats(j, TARGET),
        "target_correlations": correlation.spearman(j, correlation.target_pairs(TARGET_FEATURES, TARGET)),
        "key_column_table": j.select(*[c for c in j.columns if c in key_names or c in ("date", "cell_x", "cell_y")]),
        "median_imputed": impute.fill_median(j, MEASURES),
        "location_frequency": profile.location_frequency(j),
        "monthly_fire_counts": profile.monthly_counts(j),
        "seasonal_fire_counts": profile.seasonal_counts(j),
    }


def profile_weather_fire(spark: SparkSession, folder: str, out: str | None = None,
                         iterative: bool = True) -> DataFrame:
    """Run the whole profiling job over the joined table and write each report
    below ``out``; returns (report, rows, path) per written report.

    The joined table is materialised once in the shared folder and every
    report reads that copy. The iteratively imputed copy, the most costly
    report, can be left out with ``iterative=False``.
    """
    root = out or scratch_path(spark, "profile")
    j = cut_lineage(joined_weather_fires(spark, folder))
    reports = profile_reports(j)
    if iterative:
        reports["iterative_imputed"] = iterative_fill(j, MEASURES, materialize=_checkpointed)
    written = []
    for name, df in reports.items():
        path = f"{root}/{name}"
        df.write.mode("errorifexists").parquet(path)
        written.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(written, "report string, rows long, path string")
