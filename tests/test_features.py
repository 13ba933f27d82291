import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberline.operators import features as ops
from emberline.operators import features_sql
from emberline.plans import features
from tests.oracle import assert_matches


def test_class_distribution_matches_sql(spark, sf01):
    assert_matches(features.class_distribution(spark, sf01), sf01, features_sql.CLASS_DISTRIBUTION_SQL)


def test_class_distribution_on_odd_tables(spark, data_root):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    assert_matches(features.class_distribution(spark, odd), odd, features_sql.CLASS_DISTRIBUTION_SQL)


def test_class_weights_match_sql(spark, sf01):
    assert_matches(features.class_weights(spark, sf01), sf01, features_sql.CLASS_WEIGHTS_SQL)


def test_class_weights_balance_a_rare_class(spark):
    from emberline.operators.features import class_weights
    # Made-up labels: 3 positives in 20 rows, a rare class.
    df = spark.createDataFrame([(1,)] * 3 + [(0,)] * 17, "label int")
    got = {r["label"]: (r["weight"], r["boost_weight"]) for r in class_weights(df).collect()}
    assert got[0] == (pytest.approx(20 / 34), 1.0)
    assert got[1] == (pytest.approx(20 / 6), pytest.approx(17 / 3))


def test_skewed_target_transform_matches_sql(spark, sf01):
    assert_matches(features.skewed_target_transform(spark, sf01), sf01, features_sql.SKEWED_TARGET_TRANSFORM_SQL)


def test_standardize_matches_sql(spark, sf01):
    assert_matches(features.standardize(spark, sf01), sf01, features_sql.STANDARDIZE_SQL)


@pytest.fixture(scope="module")
def two_classes(spark):
    """599 rows of class 0 and 846 of class 1."""
    return spark.range(1445).select("id", (F.col("id") >= 599).cast("int").alias("label"))


def test_split_sizes_are_stratified_and_repeatable(two_classes):
    split = ops.split_dataset(two_classes, ["id"])
    sizes = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert sizes == {"train": 867, "validation": 289, "test": 289}
    for r in split.groupBy("split").agg(F.avg("label").alias("share")).collect():
        assert r["share"] == pytest.approx(846 / 1445, abs=0.003)
    again = ops.split_dataset(two_classes.repartition(5), ["id"])
    assert sorted(split.select("id", "split").collect()) == sorted(again.select("id", "split").collect())


def test_fold_sizes_differ_by_one_at_most(two_classes):
    folds = ops.assign_folds(two_classes, ["id"])
    assert [r["count"] for r in folds.groupBy("fold").count().collect()] == [289] * 5
    per_class = [r["count"] for r in folds.where("label = 0").groupBy("fold").count().collect()]
    assert len(per_class) == 5 and max(per_class) - min(per_class) <= 1


def test_anova_and_the_best_features(spark):
    rows = [(0, 1.0, 5.0, None), (0, 2.0, 5.0, 1.0), (0, 3.0, 5.0, 3.0),
            (1, 4.0, 5.0, 2.0), (1, 5.0, 5.0, 4.0), (1, 6.0, 5.0, None)]
    df = spark.createDataFrame(rows, "label int, apart double, constant double, mixed double")
    scores = ops.anova_scores(df, ["mixed", "constant", "apart"])
    got = {r["feature"]: r for r in scores.collect()}
    assert got["apart"]["f_score"] == pytest.approx(13.5)
    assert got["apart"]["p_value"] == pytest.approx(0.0213, abs=1e-4)
    assert got["constant"]["f_score"] is None and got["constant"]["p_value"] is None
    assert got["mixed"]["f_score"] == pytest.approx(0.5) and got["mixed"]["n"] == 4
    best = ops.select_k_best(scores, 2).collect()
    assert [(r["feature"], r["rank"], r["position"]) for r in best] == [("mixed", 2, 1), ("apart", 1, 3)]


def test_features_kept_until_their_share_is_passed(spark):
    rows = [("a", 0.4, 1), ("b", 0.05, 2), ("c", 0.3, 3), ("d", 0.15, 4), ("e", 0.05, 5), ("f", 0.05, 6)]
    df = spark.createDataFrame(rows, "feature string, importance double, position int")
    assert [r["feature"] for r in ops.cumulative_importance(df, minimum=1).collect()] == ["a", "c", "d"]
    assert [r["feature"] for r in ops.cumulative_importance(df).collect()] == ["a", "c", "d", "b", "e"]


def test_principal_components_match_numpy(spark):
    x = np.random.default_rng(4).normal(size=(200, 3)) @ np.array([[2.0, 0.3, 0.0], [0.0, 1.0, 0.5], [0.0, 0.0, 0.2]])
    df = spark.createDataFrame(x.tolist(), "a double, b double, c double")
    vectors, values = ops.principal_components(df, ["a", "b", "c"], 2)[:2]
    want, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert np.sort(np.asarray(values)) == pytest.approx(want)
    got = np.asarray(vectors)
    got = got if got.shape[0] == 2 else got.T
    assert np.abs(got @ axes[:, ::-1][:, :2]) == pytest.approx(np.eye(2), abs=1e-9)
