"""Models tested and used as time passes: they learn from earlier years only and score the later ones."""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.ml import evaluate, train
from emberline.operators.history import HISTORY
from emberline.plans.features import labelled
from emberline.plans.written import build_detection_table
from emberline.schema import CELL_DAY_KEY, MEASURES
from emberline.session import cut_lineage, scratch_path, store_right_sized

RISK_FEATURES = ["longitude", "latitude", "day_of_year", *MEASURES, *HISTORY]
BACKTEST = ("test_year int, train_rows long, train_positives long, test_rows long, test_positives long, "
            "train_log_loss double, baseline_accuracy double, tn long, fp long, fn long, tp long, accuracy double, "
            "precision double, recall double, f1 double, specificity double, roc_auc double")


def _fit(rows: DataFrame, features: list[str], label: str) -> tuple[PipelineModel | None, float | None]:
    """A logistic model of ``rows`` and their share of class 1; no model if they hold one class only, or none."""
    n, ones = rows.agg(F.count(label), F.sum(label)).first()
    if not n or ones in (0, n):
        return None, ones / n if n else None
    return train.train_logistic(rows, train.usable_features(rows, features), label=label), ones / n


def fire_risk(detection: DataFrame, model_path: str) -> DataFrame:
    """Probability of a fire per cell-day, learned from all years before the last one in ``detection``.

    Returns the key, ``fire``, ``fitted`` (the row was learned from), ``risk``
    and ``day_rank``, the cell's place on its date, the highest risk first. The
    fitted preprocessing and model are saved to ``model_path``. With one class
    among the earlier rows every risk is their share of fires; without earlier
    rows it is null. No weights are used, as the fires' true share is what
    makes the scores probabilities.
    """
    around = 2 * math.pi * F.col("day_of_year") / 365.25  # so that December is near January
    rows = detection.withColumns({"season_sin": F.sin(around), "season_cos": F.cos(around)})
    last = rows.agg(F.max("year")).first()[0]
    rows = rows.withColumn("fitted", F.col("year") < F.lit(last))
    model, share = _fit(rows.where("fitted"), [*RISK_FEATURES, "season_sin", "season_cos"], "fire")
    if model is None:
        scored = rows.withColumn("probability", F.lit(share).cast("double"))
    else:
        model.write().save(model_path)
        scored = train.score(model, rows, [*CELL_DAY_KEY, "fire", "fitted"])
    by_risk = Window.partitionBy("date").orderBy(F.desc("probability"), "cell_x", "cell_y")
    return scored.select(*CELL_DAY_KEY, "fire", "fitted", F.col("probability").alias("risk"),
                         F.row_number().over(by_risk).cast("int").alias("day_rank"))


def score_fire_risk(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write a daily fire-risk map, and beside it the detection table and the model it comes from."""
    out = out or scratch_path(spark, "fire-risk")
    risk = fire_risk(build_detection_table(spark, folder, f"{out}/detection"), f"{out}/model")
    risk.write.mode("errorifexists").parquet(f"{out}/table")
    return spark.read.schema(risk.schema).parquet(f"{out}/table")


def backtest(rows: DataFrame, features: list[str], keys: list[str]) -> DataFrame:
    """Per ``year`` with earlier rows: how a model of all earlier rows does on it.

    ``rows`` hold a ``label`` of 0 or 1. Each year's model, medians and scaling
    included, sees earlier years only. The baseline always predicts the class
    that was commoner before, class 1 if both were as common. If earlier rows
    hold one class, that class is predicted throughout.
    """
    out = []
    for year in sorted(r[0] for r in rows.select("year").distinct().collect())[1:]:
        before, now = rows.where(F.col("year") < year), rows.where(F.col("year") == year)
        model, share = _fit(before, features, "label")
        n, ones = before.agg(F.count("label"), F.sum("label")).first()
        if model is None:
            scored, loss = now.withColumns({"probability": F.lit(share), "prediction": F.lit(int(share))}), 0.0
        else:
            scored = train.score(model, now, [*keys, "label"])
            loss = train.mean_log_loss(train.score(model, before, [*keys, "label"]))
        scored = cut_lineage(scored.select("label", "probability", "prediction"))
        m = evaluate.classification_metrics(scored).first()
        tests, positives = m["tn"] + m["fp"] + m["fn"] + m["tp"], m["fn"] + m["tp"]
        common = positives if 2 * ones >= n else tests - positives
        out.append((year, n, ones, tests, positives, loss, common / tests,
                    *[m[c] for c in ("tn", "fp", "fn", "tp", "accuracy", "precision", "recall", "f1", "specificity")],
                    evaluate.roc_auc(scored, score="probability").first()["auc"]))
    return rows.sparkSession.createDataFrame(out, BACKTEST)


def backtest_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """The fire-size classifier fitted on all earlier years and tested on the next, for every year."""
    rows = labelled(spark, folder).where(F.col("label").isNotNull()).withColumn("year", F.year("date"))
    return backtest(store_right_sized(rows), MEASURES, CELL_DAY_KEY)
