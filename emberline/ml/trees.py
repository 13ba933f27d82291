"""Tree-ensemble inspection: per-feature gain and split counts, and exact
Shapley contributions over a whole table.

Trees are read from the saved model's node table with Spark. Importance is a
grouped aggregate over that table. For contributions, every leaf is listed once
with the value ranges that lead to it, and whole Arrow batches are compared
with those ranges. The list is broadcast: its size is the model's, independent
of the data. Features left out follow the training rows' shares at each split.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.session import scratch_path


def node_table(spark: SparkSession, model: PipelineModel) -> tuple[DataFrame, list[float]]:
    """(tree, node, left, right, feature, threshold, gain, cover, value) rows and tree weights."""
    path = scratch_path(spark, "models/trees")
    ens = model.stages[-1]
    ens.write().overwrite().save(path)
    nodes = spark.read.parquet(f"{path}/data").select(
        F.col("treeID").alias("tree"), F.col("nodeData.id").alias("node"),
        F.col("nodeData.leftChild").alias("left"), F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.get(F.col("nodeData.split.leftCategoriesOrThreshold"), 0).alias("threshold"),
        F.col("nodeData.gain").alias("gain"), F.col("nodeData.impurityStats")[0].alias("cover"),
        F.col("nodeData.prediction").alias("value"))
    return nodes, [float(w) for w in ens.treeWeights]


def tree_importance(spark: SparkSession, model: PipelineModel, features: list[str]) -> DataFrame:
    """Per feature: total gain (gain times node cover), mean gain per split,
    split count, and the ensemble's normalised importance."""
    nodes, _ = node_table(spark, model)
    splits = nodes.where(F.col("left") >= 0)
    agg = splits.groupBy("feature").agg(F.sum(F.col("gain") * F.col("cover")).alias("total_gain"),
                                        F.avg("gain").alias("mean_gain"),
                                        F.count(F.lit(1)).alias("splits"))
    imp = model.stages[-1].featureImportances.toArray().tolist()
    names = spark.createDataFrame([(i, f, float(imp[i])) for i, f in enumerate(features)],
                                  "feature_index int, feature string, importance double")
    return (names.join(agg, names["feature_index"] == agg["feature"], "left")
            .select(names["feature"], "importance", F.coalesce("total_gain", F.lit(0.0)).alias("total_gain"),
                    "mean_gain", F.coalesce("splits", F.lit(0)).cast("long").alias("splits"))
            .orderBy(F.desc("importance"), "feature"))


def collect_trees(nodes: DataFrame) -> list[dict]:
    """Trees as arrays indexed by node id (model-sized, safe to hold on the driver)."""
    trees = []
    for number, rows in nodes.toPandas().groupby("tree"):
        rows = rows.set_index("node").reindex(range(int(rows["node"].max()) + 1))
        tree = {k: rows[k].fillna(-1).to_numpy(dtype=int) for k in ("left", "right", "feature")}
        tree |= {k: rows[k].fillna(0.0).to_numpy(dtype=float) for k in ("threshold", "cover", "value")}
        trees.append(tree | {"tree": int(number)})
    return trees


@dataclass(frozen=True)
class LeafPath:
    """What leads to one leaf, one entry per feature tested on the way.

    A row meets a feature's tests when its value lies in (``above``, ``upto``].
    ``share`` is the part of the training rows that took the same turns at the
    nodes testing that feature.
    """

    features: np.ndarray
    above: np.ndarray
    upto: np.ndarray
    share: np.ndarray
    value: float


def leaf_paths(tree: dict, weight: float = 1.0) -> list[LeafPath]:
    """Every leaf of a tree with its path; leaf values are scaled by ``weight``."""
    found, open_nodes = [], [(0, {})]
    while open_nodes:
        node, tests = open_nodes.pop()
        if tree["left"][node] < 0:
            above, upto, share = np.array(list(tests.values()), dtype=float).reshape(-1, 3).T
            found.append(LeafPath(np.array(list(tests), dtype=int), above, upto, share,
                                  weight * float(tree["value"][node])))
            continue
        feature, cut = int(tree["feature"][node]), float(tree["threshold"][node])
        above, upto, share = tests.get(feature, (-np.inf, np.inf, 1.0))
        for child, bounds in ((tree["left"][node], (above, min(upto, cut))),
                              (tree["right"][node], (max(above, cut), upto))):
            part = tree["cover"][child] / tree["cover"][node]
            if part > 0:
                open_nodes.append((int(child), tests | {feature: (*bounds, share * part)}))
    return found


def shapley_values(paths: list[LeafPath], x: np.ndarray) -> np.ndarray:
    """Contributions (rows x features) of the summed leaves for a block of rows.

    With each feature known with probability t, a leaf is reached with the
    product of (1 - t) * share + t * met over its features. A feature's Shapley
    value is the integral over t from 0 to 1 of that product's slope in the
    feature. The integrand is a polynomial in t, so a Gauss-Legendre rule with
    half as many points as the path has features gives it exactly.
    """
    phi = np.zeros(x.shape)
    for path in paths:
        if not len(path.features):
            continue
        points, weights = np.polynomial.legendre.leggauss(len(path.features) // 2 + 1)
        t, weights = (points + 1) / 2, weights / 2
        seen = x[:, path.features]
        met = (~(seen <= path.above) & ((seen <= path.upto) | np.isposinf(path.upto))).astype(float)
        slope = met - path.share
        reached = path.share[:, None] + slope[:, :, None] * t
        others = reached.prod(axis=1, keepdims=True) / reached
        phi[:, path.features] += path.value * slope * (others @ weights)
    return phi


def expected_value(paths: list[LeafPath]) -> float:
    """Mean of the summed leaves over the training rows."""
    return float(sum(p.value * p.share.prod() for p in paths))


def tree_shap(spark: SparkSession, model: PipelineModel, df: DataFrame, features: list[str],
              keys: list[str]) -> tuple[DataFrame, float]:
    """Per row and feature: the value the model saw and its margin contribution.

    Returns the long table and the base value; contributions of a row plus
    the base value add up to the model's margin for that row.
    """
    nodes, weights = node_table(spark, model)
    paths = [p for tree, w in zip(collect_trees(nodes), weights, strict=True) for p in leaf_paths(tree, w)]
    shared = spark.sparkContext.broadcast(paths)

    @F.pandas_udf("array<double>")
    def contributions(x: pd.Series) -> pd.Series:
        return pd.Series([*shapley_values(shared.value, np.stack(x.to_numpy()).astype(float))]) if len(x) else x

    rows = PipelineModel(stages=model.stages[:-1]).transform(df).select(*keys, vector_to_array("features").alias("x"))
    names = F.array(*[F.lit(f) for f in features])
    return (rows.withColumn("phi", contributions("x"))
            .select(*keys, F.inline(F.arrays_zip(names.alias("feature"), F.col("x").alias("value"), F.col("phi")))),
            expected_value(paths))


def shap_summary(contrib: DataFrame) -> DataFrame:
    """Features ranked by mean absolute contribution."""
    from pyspark.sql import Window
    agg = contrib.groupBy("feature").agg(F.avg(F.abs("phi")).alias("mean_abs_phi"),
                                         F.avg("phi").alias("mean_phi"), F.count(F.lit(1)).alias("rows"))
    return agg.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("mean_abs_phi"), "feature"))
                          .cast("int")).orderBy("rank")


def shap_dependence(contrib: DataFrame, features: list[str], first: int = 5) -> DataFrame:
    """Feature value against contribution for the first ``first`` features."""
    chosen = features[:first]
    return contrib.where(F.col("feature").isin(chosen)).select("feature", "value", "phi", *[
        c for c in contrib.columns if c not in ("feature", "value", "phi")])
