"""Model training, tuning and explanation jobs over the joined table.

Rows are split 60/20/20 (stratified for classifiers) with a seeded hash
order; training rows get five cross-validation folds. Features are the
numeric weather and position columns plus calendar fields; fire-derived
columns (size, fire count) never enter a model.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.calendar import calendar_features
from emberline.ml import evaluate, train, trees, tune
from emberline.ml.kernel import Nystroem
from emberline.operators import features as feat
from emberline.plans.features import LABEL_THRESHOLD, labelled
from emberline.plans.training import runs_table
from emberline.schema import CELL_DAY_KEY, MEASURES, TARGET
from emberline.session import scratch_path, store_right_sized

MODEL_FEATURES = ["longitude", "latitude", "n_readings"] + MEASURES + ["year", "month", "day_of_year"]


def model_frame(spark: SparkSession, folder: str, stratify: bool = True, seed: int = 42,
                threshold: float = LABEL_THRESHOLD) -> tuple[DataFrame, list[str]]:
    """Labelled joined table with calendar fields, ``split`` and training ``fold``."""
    # Class counts, ranks, splits and folds each pass over the joined table, so it is stored first.
    j = store_right_sized(calendar_features(labelled(spark, folder, threshold)).where(F.col("label").isNotNull()))
    split = feat.split_dataset(j, CELL_DAY_KEY, "label" if stratify else None, seed)
    folds = feat.assign_folds(split.where(F.col("split") == "train").select(*CELL_DAY_KEY, "label"),
                              CELL_DAY_KEY, 5, "label" if stratify else None, seed)
    # Stored once in the shared folder: every optimiser iteration then plans
    # and reads a one-step scan instead of the whole split-and-fold lineage.
    df = store_right_sized(split.join(folds.select(*CELL_DAY_KEY, "fold"), CELL_DAY_KEY, "left"))
    return df, train.usable_features(df.where(F.col("split") == "train"), MODEL_FEATURES)


def classification_summary(scored: DataFrame, by: str = "split") -> DataFrame:
    """(split, metric, value) for AUC, accuracy, precision, recall, F1, specificity."""
    scored = scored.cache()
    out = None
    for s in [r[0] for r in scored.select(by).distinct().collect()]:
        part = scored.where(F.col(by) == s)
        m = evaluate.classification_metrics(part, "label", "prediction").first().asDict()
        auc = evaluate.roc_auc(part, "label", "probability").first()["auc"]
        rows = [(s, k, float(m[k])) for k in ("accuracy", "precision", "recall", "f1", "specificity")]
        rows.append((s, "auc", None if auc is None else float(auc)))
        df = scored.sparkSession.createDataFrame(rows, "split string, metric string, value double")
        out = df if out is None else out.unionByName(df)
    return out.orderBy("split", "metric")


def _scored(model: PipelineModel, df: DataFrame) -> DataFrame:
    return train.score(model, df, CELL_DAY_KEY + ["split", "label"])


def _boost_weights(df: DataFrame) -> DataFrame:
    return feat.with_weight(df, feat.class_weights(df), col="boost_weight")


def train_boosted_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Log-loss boosted trees with a positive-class weight; metrics per split."""
    df, cols = model_frame(spark, folder)
    df = _boost_weights(df)
    model = train.train_boosted_classifier(df.where(F.col("split") == "train"), cols, max_iter=100,
                                           step_size=0.1, max_depth=3, weight_col="weight")
    model.write().overwrite().save(scratch_path(spark, "models/boosted-classifier"))
    return classification_summary(_scored(model, df))


def regression_frame(spark: SparkSession, folder: str) -> tuple[DataFrame, list[str], bool]:
    df, cols = model_frame(spark, folder, stratify=False)
    t = feat.skewed_target_transform(df, TARGET)
    transformed = bool(t.select("transformed").first()[0]) if df.take(1) else False
    target = F.log1p(TARGET) if transformed else F.col(TARGET)
    return df.withColumn("target", target), cols, transformed


def regression_summary(model: PipelineModel, df: DataFrame, transformed: bool) -> DataFrame:
    pred = model.transform(df).select("split", "target", F.col("prediction"))
    pred = pred.withColumns({"actual_ha": train_invert("target", transformed),
                             "predicted_ha": train_invert("prediction", transformed)})
    out = None
    for s in ("train", "validation", "test"):
        part = pred.where(F.col("split") == s)
        a = evaluate.regression_metrics(part, "target", "prediction", "log" if transformed else "raw")
        b = evaluate.regression_metrics(part, "actual_ha", "predicted_ha", "hectares")
        both = a.unionByName(b).withColumn("split", F.lit(s))
        out = both if out is None else out.unionByName(both)
    return out.select("split", "scale", "mae", "rmse", "r2", "explained_variance")


def train_invert(col: str, transformed: bool):
    return feat.invert_target(col, transformed)


def train_boosted_regressor(spark: SparkSession, folder: str) -> DataFrame:
    """Squared-error boosted trees on log fire size; metrics per split and scale."""
    df, cols, transformed = regression_frame(spark, folder)
    model = train.train_boosted_regressor(df.where(F.col("split") == "train"), cols, max_iter=100,
                                          step_size=0.01, max_depth=5)
    model.write().overwrite().save(scratch_path(spark, "models/boosted-regressor"))
    return regression_summary(model, df, transformed)


def train_neural_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Feed-forward network (16 and 8 hidden units) on standardised features."""
    df, cols = model_frame(spark, folder)
    model = train.train_neural_classifier(df.where(F.col("split") == "train"), cols, hidden=(16, 8))
    model.write().overwrite().save(scratch_path(spark, "models/neural"))
    return classification_summary(_scored(model, df))


def kernel_svm_pipeline(cols: list[str], kernel: str = "rbf", C: float = 1.0, gamma: str = "scale",
                        n_train: int = 1, landmarks: int = 200) -> Pipeline:
    from pyspark.ml.classification import LinearSVC
    return Pipeline(stages=train.preprocessing(cols) + [
        Nystroem(inputCol="features", outputCol="kernel_features", kernel=kernel, gamma=gamma,
                 landmarks=landmarks, coef0=1.0 if kernel == "poly" else 0.0),
        LinearSVC(featuresCol="kernel_features", labelCol="label", regParam=1.0 / (C * max(n_train, 1)),
                  maxIter=200)])


def _margins(model: PipelineModel, df: DataFrame) -> DataFrame:
    from pyspark.ml.functions import vector_to_array
    return model.transform(df).select(*CELL_DAY_KEY, "split", "label",
                                      vector_to_array("rawPrediction")[1].alias("margin"))


def train_kernel_svm(spark: SparkSession, folder: str, kernel: str = "rbf") -> DataFrame:
    """Kernel classifier (Nystroem map and linear SVM); metrics per split.

    Margins become probabilities by a one-feature logistic fit on the
    validation rows: on training rows the model is too sure of itself.
    """
    df, cols = model_frame(spark, folder)
    tr = df.where(F.col("split") == "train")
    model = kernel_svm_pipeline(cols, kernel, 1.0, "scale", tr.count()).fit(tr)
    model.write().overwrite().save(scratch_path(spark, f"models/svm-{kernel}"))
    m = _margins(model, df).cache()
    a, b = tune.platt_fit(m.where(F.col("split") == "validation"))
    scored = tune.calibrated(m, a, b).withColumn("prediction", (F.col("margin") > 0).cast("int"))
    return classification_summary(scored)


def calibrate_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Out-of-fold SVM margins on training rows, turned into probabilities by a
    one-feature logistic fit; applied to every row."""
    df, cols = model_frame(spark, folder)
    tr = df.where(F.col("split") == "train")
    parts = []
    for k in range(5):
        model = train.train_linear_svm(tr.where(F.col("fold") != k), cols, C=1.0)
        parts.append(_margins(model, tr.where(F.col("fold") == k)))
    oof = parts[0]
    for p in parts[1:]:
        oof = oof.unionByName(p)
    a, b = tune.platt_fit(oof)
    final = train.train_linear_svm(tr, cols, C=1.0)
    all_m = _margins(final, df)
    oof_keys = oof.select(*CELL_DAY_KEY, F.col("margin").alias("oof_margin"))
    out = all_m.join(oof_keys, CELL_DAY_KEY, "left").withColumn(
        "margin", F.coalesce("oof_margin", "margin")).drop("oof_margin")
    return tune.calibrated(out, a, b).select(*CELL_DAY_KEY, "split", "label", "margin", "probability",
                                             F.lit(a).alias("slope"), F.lit(b).alias("intercept"))


def early_stopping_rounds(spark: SparkSession, folder: str, max_rounds: int = 200,
                          patience: int = 20) -> DataFrame:
    """Validation log-loss per boosting round, the best round and where training stops."""
    df, cols = model_frame(spark, folder)
    model = train.train_boosted_classifier(df.where(F.col("split") == "train"), cols, max_iter=max_rounds,
                                           step_size=0.1, max_depth=3)
    prep = PipelineModel(stages=model.stages[:-1])
    val = prep.transform(df.where(F.col("split") == "validation"))
    losses = model.stages[-1].evaluateEachIteration(val)
    best, stop = tune.early_stopping(losses, patience)
    rows = [(i, float(l), i == best, i == stop) for i, l in enumerate(losses[:stop], start=1)]
    return spark.createDataFrame(rows, "round int, validation_loss double, is_best boolean, is_stop boolean")


def grid_search_cv(spark: SparkSession, folder: str) -> DataFrame:
    """Five-fold cross-validation of a logistic grid (C by penalty), ranked by positive-class F1."""
    df, cols = model_frame(spark, folder)
    tr = df.where(F.col("split") == "train")
    n_fit = tr.count() * 4 / 5
    lr = train.logistic_estimator(n_fit)
    grid = tune.logistic_grid(lr, n_fit)
    _, table = tune.grid_search(tr, Pipeline(stages=train.preprocessing(cols) + [lr]), grid,
                                tune.f1_positive(), parallelism=4)
    return table


def tree_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Gain, mean gain and split counts per feature of a boosted classifier."""
    df, cols = model_frame(spark, folder)
    model = train.train_boosted_classifier(df.where(F.col("split") == "train"), cols, max_iter=100,
                                           step_size=0.1, max_depth=3)
    return trees.tree_importance(spark, model, cols)


def permutation_importance(spark: SparkSession, folder: str, repeats: int = 10) -> DataFrame:
    """Fall in test accuracy of a logistic model when each feature is shuffled."""
    df, cols = model_frame(spark, folder)
    model = train.train_logistic(df.where(F.col("split") == "train"), cols)
    return tune.permutation_importance(model, df.where(F.col("split") == "test"), cols, CELL_DAY_KEY,
                                       repeats=repeats)


def _shap(spark: SparkSession, folder: str):
    df, cols = model_frame(spark, folder)
    model = train.train_boosted_classifier(df.where(F.col("split") == "train"), cols, max_iter=100,
                                           step_size=0.1, max_depth=3)
    contrib, base = trees.tree_shap(spark, model, df, cols, CELL_DAY_KEY)
    return contrib, base, cols


def tree_shap(spark: SparkSession, folder: str) -> DataFrame:
    """Per fire day and feature: value and its contribution to the boosted margin."""
    contrib, base, _ = _shap(spark, folder)
    return contrib.withColumn("base_value", F.lit(base))


def shap_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Features ranked by mean absolute contribution."""
    contrib, _, _ = _shap(spark, folder)
    return trees.shap_summary(contrib)


def shap_dependence(spark: SparkSession, folder: str) -> DataFrame:
    """Value against contribution for the first five model features."""
    contrib, _, cols = _shap(spark, folder)
    return trees.shap_dependence(contrib, cols, 5)


def decision_surface(spark: SparkSession, folder: str, step: float = 0.02) -> DataFrame:
    """Classes of a logistic model on two principal components, over a mesh
    spanning the test rows' range plus and minus one."""
    df, cols = model_frame(spark, folder)
    tr = df.where(F.col("split") == "train")
    pre = Pipeline(stages=train.preprocessing(cols)[:-1]).fit(tr)
    z = pre.transform(df).cache()
    comps, _ = feat.principal_components(z.where(F.col("split") == "train"), cols, 2)
    pcs = feat.project(z, cols, comps, ["pc1", "pc2"]).select(*CELL_DAY_KEY, "split", "label", "pc1", "pc2")
    from pyspark.ml.feature import VectorAssembler
    va = VectorAssembler(inputCols=["pc1", "pc2"], outputCol="pcs")
    lr = LogisticRegression(featuresCol="pcs", labelCol="label", maxIter=1000,
                            regParam=1.0 / max(pcs.where(F.col("split") == "train").count(), 1))
    m = lr.fit(va.transform(pcs.where(F.col("split") == "train")))
    rng = pcs.where(F.col("split") == "test").agg(F.min("pc1"), F.max("pc1"), F.min("pc2"), F.max("pc2")).first()
    x0, x1, y0, y1 = rng[0] - 1, rng[1] + 1, rng[2] - 1, rng[3] + 1
    nx, ny = int(math.floor((x1 - x0) / step)) + 1, int(math.floor((y1 - y0) / step)) + 1
    w0, w1 = (float(v) for v in m.coefficients)
    mesh = spark.range(nx * ny).select(
        (F.lit(x0) + (F.col("id") % nx) * step).alias("pc1"),
        (F.lit(y0) + F.floor(F.col("id") / nx) * step).alias("pc2"))
    margin = F.lit(float(m.intercept)) + F.lit(w0) * F.col("pc1") + F.lit(w1) * F.col("pc2")
    return mesh.select("pc1", "pc2", (1 / (1 + F.exp(-margin))).alias("probability"),
                       (margin >= 0).cast("int").alias("prediction"))
