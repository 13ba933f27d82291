import itertools
import math
import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from emberline.ml import train, trees
from emberline.operators.iterative import impute_iterative


def _tree(left, right, feature, threshold, cover, value):
    return {"tree": 0, "left": np.array(left), "right": np.array(right), "feature": np.array(feature),
            "threshold": np.array(threshold, dtype=float), "cover": np.array(cover, dtype=float),
            "value": np.array(value, dtype=float)}


def _conditional(tree, x, known, node=0):
    """E[f(x) | features in ``known`` fixed], following cover weights elsewhere."""
    if tree["left"][node] < 0:
        return tree["value"][node]
    f, left, right = tree["feature"][node], tree["left"][node], tree["right"][node]
    if f in known:
        return _conditional(tree, x, known, left if x[f] <= tree["threshold"][node] else right)
    c = tree["cover"]
    return (c[left] * _conditional(tree, x, known, left) + c[right] * _conditional(tree, x, known, right)) / c[node]


def _brute_shapley(tree, x, p):
    phi = np.zeros(p)
    for i in range(p):
        rest = [j for j in range(p) if j != i]
        for size in range(p):
            for s in itertools.combinations(rest, size):
                w = math.factorial(size) * math.factorial(p - size - 1) / math.factorial(p)
                phi[i] += w * (_conditional(tree, x, set(s) | {i}) - _conditional(tree, x, set(s)))
    return phi


def test_tree_shap_matches_brute_force_shapley():
    # Depth-3 tree that splits on feature 0 twice along one path, and leaves feature 2 unused.
    tree = _tree(left=[1, 3, 5, -1, -1, 7, -1, -1, -1], right=[2, 4, 6, -1, -1, 8, -1, -1, -1],
                 feature=[0, 1, 0, -1, -1, 1, -1, -1, -1], threshold=[0.5, 0.2, 0.8, 0, 0, 0.6, 0, 0, 0],
                 cover=[100, 40, 60, 10, 30, 35, 25, 20, 15], value=[0, 0, 0, 1.0, -2.0, 0, 3.0, 0.5, -1.5])
    rnd = random.Random(7)
    paths = trees.leaf_paths(tree)
    rows = np.array([[rnd.random(), rnd.random(), rnd.random()] for _ in range(20)])
    for x, got in zip(rows, trees.shapley_values(paths, rows), strict=True):
        assert got == pytest.approx(_brute_shapley(tree, x, 3), abs=1e-12)
        assert got.sum() + trees.expected_value(paths) == pytest.approx(_conditional(tree, x, {0, 1, 2}))
        assert got[2] == 0.0


def test_tree_shap_adds_up_to_the_boosted_margin(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(120):
        a, b = rnd.gauss(0, 1), rnd.gauss(0, 1)
        c = None if i % 7 == 0 else rnd.gauss(0, 1)  # some gaps, filled by the fitted median
        rows.append((i, a, b, c, int(a + 0.5 * b + rnd.gauss(0, 0.5) > 0)))
    df = spark.createDataFrame(rows, "id long, a double, b double, c double, label int")
    model = train.train_boosted_classifier(df, ["a", "b", "c"], max_iter=8, max_depth=3)
    contrib, base = trees.tree_shap(spark, model, df, ["a", "b", "c"], ["id"])
    sums = contrib.groupBy("id").agg(F.sum("phi").alias("phi"))
    margin = model.transform(df).select("id", vector_to_array("rawPrediction")[1].alias("m"))
    got = {r["id"]: (r["phi"], r["m"]) for r in sums.join(margin, "id").collect()}
    assert len(got) == 120
    for phi, m in got.values():
        assert phi + base == pytest.approx(m, abs=1e-9)


def test_iterative_imputation_rewrites_only_what_it_fills(spark):
    stored = []

    def keep(table):
        stored.append(table.columns)
        return table.cache()
    rows = [(i, f"t{i}", None if i % 3 == 0 else float(i), None if i % 4 == 0 else 2.0 * i) for i in range(24)]
    df = spark.createDataFrame(rows, "id long, name string, a double, b double")
    out = impute_iterative(df, ["a", "b"], rounds=2, trees=2, max_depth=2, materialize=keep)
    assert {(r["id"], r["name"]) for r in out.collect()} == {r[:2] for r in rows}
    assert all(set(columns) == {"a", "b", "__x", "__gaps", "__rest"} for columns in stored)


def test_iterative_imputation_fills_only_gaps(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(80):
        a = rnd.gauss(10, 2)
        b = 2 * a + rnd.gauss(0, 0.1)
        c = -a + rnd.gauss(0, 0.1)
        rows.append((i, None if i % 5 == 0 else a, None if i % 7 == 1 else b, c, None))
    rows.append((80, None, None, None, None))  # a row with nothing known
    df = spark.createDataFrame(rows, "id long, a double, b double, c double, empty double")
    out = impute_iterative(df, ["a", "b", "c", "empty"], rounds=3, trees=5, max_depth=4)
    assert out.columns == df.columns
    got = {r["id"]: r for r in out.collect()}
    assert len(got) == 81
    for r in rows:
        filled = got[r[0]]
        assert filled["empty"] is None
        for k, name in enumerate(["a", "b", "c"], start=1):
            assert filled[name] is not None
            if r[k] is not None:
                assert filled[name] == pytest.approx(r[k])
    # A gap in b is predicted from a and c, so it lands near twice a.
    for r in rows[:80]:
        if r[2] is None and r[1] is not None:
            assert abs(got[r[0]]["b"] - 2 * r[1]) < 3.0


def test_logistic_beats_constant_and_scores_reproducibly(spark, tmp_path):
    rnd = random.Random(1)
    rows = [(i, x, rnd.gauss(0, 1), int(x + rnd.gauss(0, 0.7) > 0.3)) for i in range(300)
            for x in [rnd.gauss(0, 1)]]
    rows.append((300, None, None, 1))  # no features known: scored from the fitted medians
    df = spark.createDataFrame(rows, "id long, x double, z double, label int")
    model = train.train_logistic(df, ["x", "z"])
    scored = train.score(model, df, ["id", "label"])
    share = df.agg(F.avg("label")).first()[0]
    constant = -(share * math.log(share) + (1 - share) * math.log(1 - share))
    assert train.mean_log_loss(scored) < constant
    path = str(tmp_path / "logistic")
    model.write().save(path)
    again = train.score(PipelineModel.load(path), df.repartition(7), ["id", "label"])
    a = {r["id"]: (r["probability"], r["prediction"]) for r in scored.collect()}
    b = {r["id"]: (r["probability"], r["prediction"]) for r in again.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k][0] == pytest.approx(b[k][0], abs=1e-12) and a[k][1] == b[k][1]
        assert (a[k][0] >= 0.5) == (a[k][1] == 1)
