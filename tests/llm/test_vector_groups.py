"""Groups of near-duplicate vectors, against all cosines of a small made-up table."""

import numpy as np
import pytest

from emberline.llm import vector_groups
from emberline.llm.vector_graph import VectorGraph
from emberline.llm.vector_groups import WIDEST, audited_beam, group_vectors, links_found


@pytest.mark.parametrize("part", [2_048, 20])  # the largest group has 61 members
def test_links_and_components_match_exact_cosines(spark, monkeypatch, part):
    monkeypatch.setattr(vector_groups, "PART", part)
    rng = np.random.default_rng(8)
    x = rng.normal(size=(600, 16))
    x[100:160] = x[5] + 0.1 * rng.normal(size=(60, 16))
    x[300:310] = x[299]
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    links = unit @ unit.T >= 0.95
    np.fill_diagonal(links, False)
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [None] * 16), (905, [1.0, 2.0])]
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + odd
    got = {r.vec_id: r for r in group_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert len(got) == len(rows)
    assert [got[k].n_links for k in range(600)] == links.sum(1).tolist()
    assert all(got[k].component == 299 and got[k].n_links >= 10 for k in range(299, 310))
    assert {(got[k].n_links, got[k].component == k, got[k].kept) for k, _ in odd} == {(0, True, True)}


class HalfBlind:
    """A graph that reaches only every other vector unless the beam is wide."""

    def __init__(self, x):
        self.x = x

    def search(self, queries, beam):
        near = queries @ self.x.T
        if beam < 128:
            near[:, 1::2] = -1
        ids = np.argsort(-near, axis=1)[:, :beam]
        return ids, np.take_along_axis(near, ids, 1)


def test_search_widens_though_no_audited_vector_has_a_link():
    rng = np.random.default_rng(3)
    x, queries = (v / np.linalg.norm(v, axis=1)[:, None] for v in rng.normal(size=(2, 1000, 32)))
    queries[1] = x[501]  # the only link, of a vector that is not audited
    query, node = links_found(HalfBlind(x), x, queries, 0.95)
    assert (query.tolist(), node.tolist()) == ([1], [501])


def test_unlike_vectors_are_searched_through_the_graph():
    x = np.random.default_rng(4).normal(size=(5000, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    assert audited_beam(VectorGraph.build(x), x, 0.95) <= WIDEST


def test_no_vectors(spark):
    assert group_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
