"""Text quality classifier: n-gram indicators weighted by class ratios, and a linear support vector model.

Naive Bayes gives every n-gram the logarithm of how much more often it occurs
in good than in poor texts, relative to each class's size; these ratios scale
the indicators of a linear hinge-loss model, which dual coordinate descent
fits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.shared import annotate, lowest_rows, stored

#: Buckets that n-grams are hashed into.
BUCKETS = 1 << 16
_TWICE, _KNOWN = np.arange(22).reshape(2, 11) * 2957 % BUCKETS


def text_features(text: str) -> np.ndarray:
    """The n-grams of a whole text, as distinct bucket numbers.

    These are all runs of 3 bytes, and word pairs and words seen only by
    whether they repeat: each tenth of pairs that hold the same word twice, and
    each tenth of words that are not new, counts as one more n-gram.
    """
    data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    seen = np.zeros(BUCKETS, dtype=bool)
    if len(data) > 2:
        code = data.astype(np.uint32)
        code = (code[:-2] << 16) | (code[1:-1] << 8) | code[2:]
        seen[(code * np.uint32(2654435761)) >> np.uint32(16)] = True
    words = text.split()
    if len(words) > 2:
        twice = sum(map(eq, words, islice(words, 1, None)))
        seen[_TWICE[:1 + 10 * twice // (len(words) - 1)]] = True
        seen[_KNOWN[:1 + 10 * (len(words) - len(set(words))) // len(words)]] = True
    return np.flatnonzero(seen).astype(np.uint16)


@dataclass
class QualityModel:
    weights: np.ndarray  # per bucket, class ratios included
    bias: float
    slope: float         # of the score as a function of the margin
    shift: float

    def score(self, features: np.ndarray) -> float:
        """Likelihood (0 to 1) that a text with these n-grams is good."""
        margin = self.weights[features].sum() / np.sqrt(max(1, len(features))) + self.bias
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30))))


def descend(rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, cost: np.ndarray, passes: int = 12,
            seed: int = 5) -> tuple[np.ndarray, float]:
    """Fit a linear hinge-loss model by dual coordinate descent; ``labels`` are -1 or 1, ``cost`` is per row.

    Row i has the value ratios[j] / sqrt(number of its n-grams) for each of
    its n-grams j, and 1 for the bias.
    """
    weights, bias = np.zeros(len(ratios)), 0.0
    values = [ratios[r] / np.sqrt(max(1, len(r))) for r in rows]
    norms = np.array([v @ v + 1 for v in values])
    dual = np.zeros(len(rows))
    rng = np.random.default_rng(seed)
    for _ in range(passes):
        for i in rng.permutation(len(rows)):
            slope = labels[i] * (weights[rows[i]] @ values[i] + bias) - 1
            new = min(max(dual[i] - slope / norms[i], 0.0), cost[i])
            if new != dual[i]:
                change = (new - dual[i]) * labels[i]
                weights[rows[i]] += change * values[i]
                bias += change
                dual[i] = new
    return weights, bias


def _calibrate(margins: np.ndarray, good: np.ndarray, cost: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve through the margins, by Newton steps; the slope stays positive."""
    x, p = np.stack([margins, np.ones_like(margins)]), np.array([1.0, 0.0])
    for _ in range(30):
        guess = 1 / (1 + np.exp(-np.clip(p @ x, -30, 30)))
        gradient = x @ (cost * (guess - good)) + 1e-3 * p
        p = p - np.linalg.solve((x * (cost * guess * (1 - guess))) @ x.T + 1e-3 * np.eye(2), gradient)
    return (float(p[0]), float(p[1])) if p[0] > 0 and np.isfinite(p).all() else (1.0, 0.0)


def draw_labelled(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", label: str = "quality",
                  most: int = 40_000) -> DataFrame:
    """The rows of ``docs`` that have a label 0 or 1, with it; ``most`` labels at most, drawn by a hash of the key.

    The drawn keys are few enough to be sent to every task, so no text is
    shuffled to its label. A key with several labels takes the commoner one,
    good if even.
    """
    known = (labels.where(F.col(label).isin(0, 1)).groupBy(key).agg((F.avg(label) >= 0.5).cast("int").alias(label))
             .withColumn("draw", F.xxhash64(key)))
    drawn = docs.sparkSession.createDataFrame([(r[key], r[label]) for r in lowest_rows(known, most, "draw", key)],
                                              known.drop("draw").schema)
    return docs.join(F.broadcast(drawn), key)


def fit_quality(labelled: DataFrame, *, text: str = "text", label: str = "quality", sample: int = 6000,
                smoothing: float = 1.0) -> QualityModel:
    """Learn from rows with a text and a label 0 or 1.

    N-gram counts per class cover every labelled row. The linear model is
    fitted on ``sample`` rows at most, drawn by a hash of their n-grams. Rows
    with a null label are left out; a null text counts as empty. With one class
    only, or no rows, every text gets the smoothed share of good rows.
    """
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_features(t or "").tobytes() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, type=pa.binary())],
                                             names=["good", "features"])

    rows = stored(labelled.where(F.col(label).isin(0, 1))
                  .select(F.col(label).cast("int").alias("good"), F.col(text).cast("string").alias("text"))
                  .mapInArrow(features, "good int, features binary"), "quality-features")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), dtype=np.int64)
        for batch in batches:
            for good, found in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                totals[good][np.frombuffer(found, dtype=np.uint16)] += 1
        kept = np.flatnonzero(totals.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(totals[0][kept]), pa.array(totals[1][kept])],
                                         names=["bucket", "poor", "good"])

    counts = np.full((2, BUCKETS), smoothing)
    for bucket, poor, good in (rows.mapInArrow(count, "bucket long, poor long, good long").groupBy("bucket")
                               .agg(F.sum("poor"), F.sum("good")).collect()):
        counts[:, bucket] += poor, good
    sizes = dict(rows.groupBy("good").count().collect())
    if len(sizes) < 2:
        share = (sizes.get(1, 0) + 1) / (sum(sizes.values()) + 2)
        return QualityModel(np.zeros(BUCKETS), 0.0, 1.0, float(np.log(share / (1 - share))))
    ratios = np.log(counts[1] / (sizes[1] + 2 * smoothing)) - np.log(counts[0] / (sizes[0] + 2 * smoothing))
    drawn = lowest_rows(rows.withColumn("draw", F.xxhash64("features")), sample, "draw", "good")
    found = [np.frombuffer(r.features, dtype=np.uint16) for r in drawn]
    good = np.array([r.good for r in drawn])
    share = np.clip([1 - good.mean(), good.mean()], 1e-6, 1)
    cost = (0.5 / share)[good]  # both classes weigh the same
    weights, bias = descend(found, 2.0 * good - 1, ratios, cost)
    weights = weights * ratios
    margins = np.array([weights[r].sum() / np.sqrt(max(1, len(r))) for r in found]) + bias
    return QualityModel(weights, bias, *_calibrate(margins, good, np.ones(len(good))))


def score_quality(docs: DataFrame, model: QualityModel, *, text: str = "text", result: str = "quality_score",
                  keep: list[str] | None = None) -> DataFrame:
    """Add ``result``, the likelihood (0 to 1) that the whole text is good; null texts score like empty ones."""
    def make():
        return lambda texts: pa.array([model.score(text_features(t or "")) for t in texts.to_pylist()])

    return annotate(docs, result, "double", make, text, keep)
