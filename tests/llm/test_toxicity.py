"""Toxicity models on made-up texts: held-out accuracy, probabilities that add up, and long and odd texts."""

import numpy as np
import pytest

from emberline.llm import toxicity

PLAIN = "the river runs past old mills and green fields where people walk on quiet days".split()
RUDE = ["idiot", "moron", "scum"]  # stand-ins for insults


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(3)
    rows = []
    for k in range(600):
        words = rng.choice(PLAIN, rng.integers(20, 200)).tolist()
        if k % 4 == 0:
            words[rng.integers(len(words))] = str(rng.choice(RUDE))
        rows.append((k, " ".join(words), int(k % 4 == 0)))
    return rows


def test_held_out_texts_are_told_apart(spark, texts):
    docs = spark.createDataFrame([r[:2] for r in texts], "doc_id long, text string")
    labels = spark.createDataFrame([(k, y, "x") for k, _, y in texts if k < 400] + [(401, None, "x"), (9999, 1, "x")],
                                   "doc_id long, toxic int, text string")
    model = toxicity.fit_toxicity(docs, labels)
    odd = [(-1, None), (-2, ""), (-3, "é中" * 10), (-4, " ".join(PLAIN * 20_000)), (5, "a repeated key")]
    more = docs.where("doc_id >= 400").unionByName(spark.createDataFrame(odd, docs.schema))
    scores = {(r.doc_id, r.text): r.toxicity for r in toxicity.score_toxicity(more, model).collect()}
    assert len(scores) == 205 and all(0 <= s <= 1 for s in scores.values())
    held_out = [(scores[k, t] >= 0.3) == y for k, t, y in texts[400:]]
    assert np.mean(held_out) > 0.97
    assert scores[-1, None] == scores[-2, ""] < 0.5 and scores[odd[3]] < 0.3


def test_without_labels_every_text_gets_the_same_score(spark, texts):
    docs = spark.createDataFrame([r[:2] for r in texts[:20]], "doc_id long, text string")
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r.toxicity for r in toxicity.score_toxicity(docs, model).collect()} == {0.5}
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0


def test_pieces_of_a_long_text_give_the_runs_of_the_whole(monkeypatch):
    text = "One  two, three\n\nFOUR 5 é中文 six " * 30
    whole = np.concatenate(list(toxicity.text_grams(text)))
    monkeypatch.setattr(toxicity, "PIECE", 7)
    assert (np.concatenate(list(toxicity.text_grams(text))) == whole).all()


def test_backoff_probabilities_add_up_to_one():
    seen = np.zeros(toxicity.GRAMS, dtype=bool)
    for runs in toxicity.text_grams("the cat sat on the mat with that hat"):
        seen[runs] = True
    likely = toxicity._backoff(seen, toxicity.ORDER - 1).reshape(-1, toxicity.SYMBOLS)
    assert np.allclose(likely.sum(1), 1) and (likely > 0).all()
