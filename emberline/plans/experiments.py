"""Whole training experiments over the joined table.

Classification: label fire days by size, screen features, split 60/20/20
(stratified), select the best ANOVA features on training rows, fit a
baseline, tune by five-fold cross-validation on positive-class F1, refit the
best candidate on train plus validation, test, save the model and the metric
table, and append a run record.

Regression: log-transform the skewed fire size, split 60/20/20, select
features by cumulative importance of a baseline boosted model, tune by
cross-validated RMSE, refit on train plus validation, test on the log scale
and in hectares, save.

Preprocessing (median fill, scaling) always sits inside the fitted pipeline
and is learned only from the rows the model is fitted on.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.regression import GBTRegressor
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.ml import train, tune
from emberline.operators import columns
from emberline.operators import features as feat
from emberline.plans.features import LABEL_THRESHOLD
from emberline.plans.models import classification_summary, model_frame, regression_frame
from emberline.plans.training import runs_table
from emberline.schema import CELL_DAY_KEY
from emberline.session import scratch_path


def screen_features(train_rows: DataFrame, candidates: list[str]) -> list[str]:
    """Candidates that are neither empty nor near constant on the training rows."""
    flagged = columns.near_constant_columns(train_rows, candidates)
    constant = {r["column_name"] for r in flagged.where(F.col("dropped")).collect()}
    return [c for c in candidates if c not in constant]


def _stage(summary: DataFrame, stage: str) -> DataFrame:
    return summary.select(F.lit(stage).alias("stage"), "split", "metric", "value")


def run_classification_experiment(spark: SparkSession, folder: str, out: str | None = None,
                                  threshold: float = LABEL_THRESHOLD, k_best: int = 40,
                                  Cs: tuple[float, ...] = (0.1, 1.0), penalties: tuple[str, ...] = ("l1", "l2"),
                                  ) -> DataFrame:
    """Logistic classification experiment; returns (stage, split, metric, value)."""
    root = out or scratch_path(spark, "classification-experiment")
    df, cols = model_frame(spark, folder, threshold=threshold)
    tr = df.where(F.col("split") == "train")
    cols = screen_features(tr, cols)
    scores = feat.anova_scores(tr, cols)
    chosen = [r["feature"] for r in feat.select_k_best(scores, k=k_best).orderBy("position").collect()]
    weighted = feat.with_weight(df, feat.class_weights(tr))
    tr = weighted.where(F.col("split") == "train")
    baseline = train.train_logistic(tr, chosen, weight_col="weight")
    rows = [_stage(classification_summary(train.score(baseline, weighted, CELL_DAY_KEY + ["split", "label"])),
                   "baseline")]
    n_fit = train.total_weight(tr, "weight") * 4 / 5
    lr = train.logistic_estimator(n_fit, weight_col="weight")
    grid = tune.logistic_grid(lr, n_fit, Cs=Cs, penalties=penalties)
    _, table = tune.grid_search(tr, Pipeline(stages=train.preprocessing(chosen) + [lr]), grid,
                                tune.f1_positive(), parallelism=4)
    best = table.orderBy("rank").first()["params"]
    C = 1.0 / (float(best["regParam"]) * n_fit)
    penalty = "l1" if float(best["elasticNetParam"]) == 1.0 else "l2"
    refit_rows = weighted.where(F.col("split") != "test")
    final = train.train_logistic(refit_rows, chosen, C=C, penalty=penalty, weight_col="weight")
    final.write().overwrite().save(f"{root}/model")
    scored = train.score(final, weighted, CELL_DAY_KEY + ["split", "label"])
    rows.append(_stage(classification_summary(scored), "final"))
    metrics = rows[0].unionByName(rows[1])
    metrics.write.mode("errorifexists").parquet(f"{root}/metrics")
    table.write.mode("errorifexists").parquet(f"{root}/search")
    test_metrics = {f"test_{r['metric']}": r["value"] for r in
                    metrics.where((F.col("stage") == "final") & (F.col("split") == "test")).collect()}
    coefs = train.coefficients(final, chosen).where(F.col("feature") != "(intercept)")
    top = [r["feature"] for r in coefs.orderBy(F.desc("abs_coefficient"), "feature").limit(10).collect()]
    weights = {r["label"]: r["weight"] for r in feat.class_weights(tr).collect()}
    train.append_run(spark, runs_table(spark), train.run_record(
        "logistic_experiment", threshold, feat.class_counts(df), chosen,
        {"C": C, "penalty": penalty, "model_path": f"{root}/model"}, weights, None, test_metrics, top))
    return spark.read.parquet(f"{root}/metrics")


def run_regression_experiment(spark: SparkSession, folder: str, out: str | None = None,
                              depths: tuple[int, ...] = (3, 5), rounds: int = 50) -> DataFrame:
    """Boosted-tree regression experiment on fire size; returns
    (stage, split, scale, mae, rmse, r2, explained_variance)."""
    from emberline.plans.models import regression_summary
    root = out or scratch_path(spark, "regression-experiment")
    df, cols, transformed = regression_frame(spark, folder)
    tr = df.where(F.col("split") == "train")
    cols = screen_features(tr, cols)
    base = train.train_boosted_regressor(tr, cols, max_iter=rounds, step_size=0.1, max_depth=3)
    imp = base.stages[-1].featureImportances.toArray().tolist()
    importances = spark.createDataFrame([(c, float(v), i) for i, (c, v) in enumerate(zip(cols, imp))],
                                        "feature string, importance double, position int")
    chosen_rows = feat.cumulative_importance(importances).collect()
    chosen = [c for c in cols if c in {r["feature"] for r in chosen_rows}]
    est = GBTRegressor(featuresCol=train.FEATURES_COL, labelCol="target", maxIter=rounds, stepSize=0.1,
                       lossType="squared", seed=42)
    grid = ParamGridBuilder().addGrid(est.maxDepth, list(depths)).build()
    _, table = tune.grid_search(tr, Pipeline(stages=train.preprocessing(chosen, True, False) + [est]), grid,
                                tune.rmse("target"), parallelism=4)
    best_depth = int(table.orderBy("rank").first()["params"]["maxDepth"])
    final = train.train_boosted_regressor(df.where(F.col("split") != "test"), chosen, max_iter=rounds,
                                          step_size=0.1, max_depth=best_depth)
    final.write().overwrite().save(f"{root}/model")
    summary = (regression_summary(base, df, transformed).withColumn("stage", F.lit("baseline"))
               .unionByName(regression_summary(final, df, transformed).withColumn("stage", F.lit("final"))))
    summary.select("stage", "split", "scale", "mae", "rmse", "r2", "explained_variance") \
        .write.mode("errorifexists").parquet(f"{root}/metrics")
    table.write.mode("errorifexists").parquet(f"{root}/search")
    test = {f"test_{r['scale']}_{m}": r[m] for r in summary.where(
        (F.col("stage") == "final") & (F.col("split") == "test")).collect() for m in ("mae", "rmse", "r2")}
    train.append_run(spark, runs_table(spark), train.run_record(
        "boosted_regression", None, {}, chosen, {"maxDepth": best_depth, "maxIter": rounds,
                                                 "model_path": f"{root}/model"},
        {}, "log1p" if transformed else None, test, [r["feature"] for r in chosen_rows]))
    return spark.read.parquet(f"{root}/metrics")
