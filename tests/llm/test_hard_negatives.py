"""Hard negatives against a plain search over a small made-up table."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberline.llm import hard_negatives
from emberline.llm.cover_tree import CoverTree


def plain(ids, labels, x, asks, n=5):
    out = set()
    for a in np.flatnonzero(asks):
        scores = x @ x[a]

        def best(fits, scores=scores):
            found = np.flatnonzero(fits)
            return found[np.lexsort((ids[found], -scores[found]))][:n]

        for p in best((labels == labels[a]) & (np.arange(len(ids)) != a)):
            fits = (labels != labels[a]) & (80 * scores[p] <= 100 * scores) & (scores <= scores[p])
            out |= {(int(ids[a]), int(ids[p]), k + 1, int(ids[j]), int(scores[p]), int(scores[j])) for k, j in enumerate(best(fits))}
    return out


@pytest.mark.parametrize("shard", [64, 8192])
def test_negatives_match_a_plain_search(spark, monkeypatch, shard):
    monkeypatch.setattr(hard_negatives, "SHARD", shard)
    rng = np.random.default_rng(2)
    x = rng.normal(size=(500, 6)) * rng.choice([0.1, 1, 3], size=(500, 1))
    x[100:180] = x[7]  # ties between equal vectors
    x[200:260] = x[8] + 0.01 * rng.normal(size=(60, 6))
    x[300] = 0
    labels = rng.integers(0, 3, 500)
    rows = [(k, v.tolist(), int(label), "x") for k, (v, label) in enumerate(zip(x, labels, strict=True))]
    nan = float("nan")
    odd = [(500, None, 1, "x"), (510, [1.0] * 6, None, "x"), (520, [nan] * 6, 1, "x"), (530, [None] * 6, 1, "x"),
           (540, [], 1, "x"), (550, [9.0] * 3, 1, "x"), (None, [9.0] * 6, 1, "x"), (10, x[10].tolist(), int(labels[10]), "copy"),
           (20, [9.0] * 6, int(labels[20]) + 1, "later label")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, rank string")
    got = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    want = plain(np.arange(500), labels, np.floor(256 * x).astype(np.int64), np.arange(500) % 10 == 0)
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.mine_hard_negatives(none, F.lit(True)).count() == 0


def test_tree_covers_every_vector_and_leaves_out_far_nodes():
    rng = np.random.default_rng(6)
    groups = rng.normal(size=(20, 8))
    x = np.concatenate([g + 0.02 * rng.normal(size=(200, 8)) for g in groups])
    tree = CoverTree.build(x)
    assert sorted(tree.order) == list(range(len(x)))
    looked = []

    class Counted(np.ndarray):
        def __matmul__(self, other):
            looked.append(len(self))
            return np.asarray(self) @ other

    tree.vectors = tree.vectors.view(Counted)
    found = tree.search(groups[3], np.ones(len(x), dtype=bool), tree.order, [(-np.inf, np.inf)], 5)[0]
    assert [round(s, 9) for s, _ in found] == [round(s, 9) for s in sorted(x @ groups[3], reverse=True)[:5]]
    assert sum(looked) < len(x) / 4
