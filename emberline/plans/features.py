"""Feature-preparation reports over the joined table, labelled by fire size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators import features, impute
from emberline.operators.columns import numeric_columns
from emberline.plans.profiling import TARGET_FEATURES, target_rho
from emberline.plans.tables import joined_weather_fires
from emberline.schema import CELL_DAY_KEY, JOINED_COLUMNS, MEASURES, TARGET

LABEL_THRESHOLD = 0.01
ANOVA_FEATURES = ["longitude", "latitude", "n_readings"] + MEASURES + ["n_fires"]


def labelled(spark: SparkSession, folder: str, threshold: float = LABEL_THRESHOLD) -> DataFrame:
    """The joined table with ``label`` = 1 when fire size reaches ``threshold``."""
    j = joined_weather_fires(spark, folder)
    return j.withColumn("label", features.binary_label(TARGET, threshold))


def skewed_target_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Fire size, log1p-transformed when it is skewed."""
    return features.skewed_target_transform(joined_weather_fires(spark, folder), TARGET)


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of each fire-size class."""
    return features.class_distribution(labelled(spark, folder))


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Class weights balancing a rare minority class."""
    return features.class_weights(labelled(spark, folder))


def split_dataset(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Stratified, reproducible 60/20/20 split of the joined table."""
    df = labelled(spark, folder).select(*CELL_DAY_KEY, "label")
    return features.split_dataset(df, CELL_DAY_KEY, "label", seed).select(*CELL_DAY_KEY, "label", "split")


def assign_folds(spark: SparkSession, folder: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Five stratified cross-validation folds over the joined table."""
    df = labelled(spark, folder).select(*CELL_DAY_KEY, "label")
    return features.assign_folds(df, CELL_DAY_KEY, k, "label", seed).select(*CELL_DAY_KEY, "label", "fold")


def anova_scores(spark: SparkSession, folder: str) -> DataFrame:
    """ANOVA F and p-value of each feature against the fire-size class."""
    return features.anova_scores(labelled(spark, folder), ANOVA_FEATURES)


def select_k_best(spark: SparkSession, folder: str) -> DataFrame:
    """The (at most) 40 features with the highest F score, in column order."""
    return features.select_k_best(anova_scores(spark, folder))


def rank_importances(spark: SparkSession, folder: str) -> DataFrame:
    """|Spearman rho| with fire size as a model-free importance (null counts 0)."""
    rho = target_rho(joined_weather_fires(spark, folder))
    return rho.select(F.col("column_name").alias("feature"),
                      F.coalesce(F.abs("rho"), F.lit(0.0)).alias("importance"), "position")


def cumulative_importance_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Most important features until they hold over 80% of importance, at least five."""
    return features.cumulative_importance(rank_importances(spark, folder))


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Measures standardised to zero mean and unit population spread."""
    j = joined_weather_fires(spark, folder).select(*CELL_DAY_KEY, *MEASURES)
    return features.standardize(j, MEASURES)


def pca_project(spark: SparkSession, folder: str) -> DataFrame:
    """Two principal-component scores of the median-filled, standardised measures."""
    j = joined_weather_fires(spark, folder).select(*CELL_DAY_KEY, *MEASURES)
    filled = impute.fill_median(j, MEASURES)
    counts = filled.agg(*[F.count(c).alias(c) for c in MEASURES]).first()
    cols = [c for c in MEASURES if counts[c] > 0]
    z = features.standardize(filled, cols).select(*CELL_DAY_KEY, *cols).cache()
    comps, vals = features.principal_components(z, cols, 2)
    total = float(sum(vals)) or 1.0
    out = features.project(z, cols, comps, ["pc1", "pc2"])
    return out.select(*CELL_DAY_KEY, "pc1", "pc2", F.lit(float(vals[0]) / total).alias("ratio1"),
                      F.lit(float(vals[1]) / total).alias("ratio2"))
