"""Training, scoring and model inspection on Spark ML.

Every fit runs distributed over the whole training DataFrame. Preprocessing
(median fill, population scaling) is part of the fitted ``PipelineModel``,
learned from training rows only, so scoring new rows reuses it unchanged.
"""

from __future__ import annotations

import datetime
import json
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (GBTClassifier, LinearSVC, LogisticRegression,
                                       MultilayerPerceptronClassifier)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.ml.stages import MedianImputer, PopulationScaler

FEATURES_COL = "features"


def preprocessing(features: list[str], impute: bool = True, scale: bool = True) -> list:
    stages = []
    if impute:
        stages.append(MedianImputer(inputCols=features))
    if scale:
        stages.append(PopulationScaler(inputCols=features))
    stages.append(VectorAssembler(inputCols=features, outputCol=FEATURES_COL, handleInvalid="keep"))
    return stages


def usable_features(df: DataFrame, features: list[str]) -> list[str]:
    """Features with at least one known value (all-null columns cannot be filled)."""
    r = df.agg(*[F.count(c).alias(c) for c in features]).first()
    return [c for c in features if r[c] > 0]


def logistic_estimator(n_weight: float, C: float = 1.0, penalty: str = "l2", weight_col: str | None = None,
                       label: str = "label", max_iter: int = 1000) -> LogisticRegression:
    """Logistic regression whose objective matches C * sum(loss) + penalty.

    Spark minimises mean(loss) + regParam * penalty, so regParam = 1 / (C * sum of weights).
    """
    if penalty not in ("l1", "l2"):
        raise ValueError("penalty must be 'l1' or 'l2'")
    kw = dict(featuresCol=FEATURES_COL, labelCol=label, maxIter=max_iter, standardization=False,
              regParam=1.0 / (C * n_weight), elasticNetParam=1.0 if penalty == "l1" else 0.0, tol=1e-8)
    if weight_col:
        kw["weightCol"] = weight_col
    return LogisticRegression(**kw)


def total_weight(df: DataFrame, weight_col: str | None) -> float:
    if weight_col:
        return float(df.agg(F.sum(weight_col)).first()[0])
    return float(df.count())


def train_logistic(train: DataFrame, features: list[str], label: str = "label", C: float = 1.0,
                   penalty: str = "l2", weight_col: str | None = None, max_iter: int = 1000,
                   impute: bool = True, scale: bool = True) -> PipelineModel:
    est = logistic_estimator(total_weight(train, weight_col), C, penalty, weight_col, label, max_iter)
    return Pipeline(stages=preprocessing(features, impute, scale) + [est]).fit(train)


def train_boosted_classifier(train: DataFrame, features: list[str], label: str = "label",
                             max_iter: int = 100, step_size: float = 0.1, max_depth: int = 3,
                             subsampling_rate: float = 1.0, weight_col: str | None = None,
                             seed: int = 42, min_instances: int = 1) -> PipelineModel:
    """Log-loss boosted trees; ``weight_col`` carries a positive-class weight."""
    kw = dict(featuresCol=FEATURES_COL, labelCol=label, maxIter=max_iter, stepSize=step_size,
              maxDepth=max_depth, subsamplingRate=subsampling_rate, seed=seed,
              minInstancesPerNode=min_instances, lossType="logistic")
    if weight_col:
        kw["weightCol"] = weight_col
    return Pipeline(stages=preprocessing(features, True, False) + [GBTClassifier(**kw)]).fit(train)


def train_boosted_regressor(train: DataFrame, features: list[str], target: str = "target",
                            max_iter: int = 100, step_size: float = 0.1, max_depth: int = 5,
                            subsampling_rate: float = 1.0, seed: int = 42,
                            min_instances: int = 1) -> PipelineModel:
    """Squared-error boosted trees."""
    est = GBTRegressor(featuresCol=FEATURES_COL, labelCol=target, maxIter=max_iter, stepSize=step_size,
                       maxDepth=max_depth, subsamplingRate=subsampling_rate, seed=seed,
                       minInstancesPerNode=min_instances, lossType="squared")
    return Pipeline(stages=preprocessing(features, True, False) + [est]).fit(train)


def train_neural_classifier(train: DataFrame, features: list[str], label: str = "label",
                            hidden: tuple[int, ...] = (16, 8), max_iter: int = 200, seed: int = 42,
                            block_size: int = 128) -> PipelineModel:
    """Feed-forward network on standardised features (softmax output, two classes)."""
    est = MultilayerPerceptronClassifier(featuresCol=FEATURES_COL, labelCol=label,
                                         layers=[len(features), *hidden, 2], maxIter=max_iter,
                                         seed=seed, blockSize=block_size)
    return Pipeline(stages=preprocessing(features) + [est]).fit(train)


def train_linear_svm(train: DataFrame, features: list[str], label: str = "label", C: float = 1.0,
                     max_iter: int = 200) -> PipelineModel:
    n = float(train.count())
    est = LinearSVC(featuresCol=FEATURES_COL, labelCol=label, regParam=1.0 / (C * n), maxIter=max_iter,
                    standardization=False)
    return Pipeline(stages=preprocessing(features) + [est]).fit(train)


def score(model: PipelineModel, df: DataFrame, keys: list[str], threshold: float = 0.5) -> DataFrame:
    """Positive-class probability and the class it implies, per row."""
    out = model.transform(df)
    p = vector_to_array("probability")[1]
    return out.select(*keys, p.alias("probability"), (p >= threshold).cast("int").alias("prediction"))


def margin(model: PipelineModel, df: DataFrame, keys: list[str]) -> DataFrame:
    """Raw margin of the positive class (log-odds scale for logistic models)."""
    out = model.transform(df)
    return out.select(*keys, vector_to_array("rawPrediction")[1].alias("margin"))


def final_stage(model: PipelineModel):
    return model.stages[-1]


def coefficients(model: PipelineModel, features: list[str]) -> DataFrame:
    """(feature, coefficient, abs_coefficient) plus an ``(intercept)`` row."""
    lr = final_stage(model)
    coef = lr.coefficients.toArray().tolist()
    rows = [(f, float(c), abs(float(c))) for f, c in zip(features, coef)]
    rows.append(("(intercept)", float(lr.intercept), abs(float(lr.intercept))))
    from pyspark.sql import SparkSession
    return SparkSession.getActiveSession().createDataFrame(
        rows, "feature string, coefficient double, abs_coefficient double")


def coefficient_ranking(coefs: DataFrame, k: int = 10) -> DataFrame:
    """Coefficients ranked by magnitude, with the k most positive and most negative."""
    from pyspark.sql import Window
    c = coefs.where(F.col("feature") != "(intercept)")
    by_abs = Window.orderBy(F.desc("abs_coefficient"), "feature")
    pos = Window.orderBy(F.desc("coefficient"), "feature")
    neg = Window.orderBy(F.asc("coefficient"), "feature")
    ranked = c.select("feature", "coefficient", "abs_coefficient",
                      F.row_number().over(by_abs).cast("int").alias("abs_rank"),
                      F.row_number().over(pos).cast("int").alias("positive_rank"),
                      F.row_number().over(neg).cast("int").alias("negative_rank"))
    side = (F.when((F.col("coefficient") > 0) & (F.col("positive_rank") <= k), F.lit("most_positive"))
            .when((F.col("coefficient") < 0) & (F.col("negative_rank") <= k), F.lit("most_negative")))
    return ranked.withColumn("side", side).orderBy("abs_rank")


def mean_log_loss(scored: DataFrame, label: str = "label", prob: str = "probability") -> float:
    eps = 1e-15
    p = F.least(F.greatest(F.col(prob), F.lit(eps)), F.lit(1 - eps))
    ll = -(F.col(label) * F.log(p) + (1 - F.col(label)) * F.log(1 - p))
    return float(scored.agg(F.avg(ll)).first()[0])


RUN_SCHEMA = ("run_id string, family string, trained_at timestamp, threshold double, "
              "class_counts map<int,bigint>, features array<string>, params map<string,string>, "
              "class_weights map<int,double>, target_transform string, metrics map<string,double>, "
              "top_features array<string>")


def run_record(family: str, threshold: float | None, class_counts: dict, features: list[str],
               params: dict, class_weights: dict, target_transform: str | None, metrics: dict,
               top_features: list[str]) -> tuple:
    return (uuid.uuid4().hex, family, datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None),
            None if threshold is None else float(threshold),
            {int(k): int(v) for k, v in class_counts.items()}, list(features),
            {str(k): json.dumps(v) if not isinstance(v, str) else v for k, v in params.items()},
            {int(k): float(v) for k, v in class_weights.items()}, target_transform,
            {str(k): float(v) for k, v in metrics.items() if v is not None}, list(top_features))


def append_run(spark, runs_table: str, record: tuple) -> DataFrame:
    """Append one run record to the runs table (Parquet, append-only)."""
    df = spark.createDataFrame([record], RUN_SCHEMA)
    df.write.mode("append").parquet(runs_table)
    return df
