"""Toxicity by two Kneser-Ney language models, one of toxic and one of ordinary texts.

Both models predict each character from the four before it. They differ in
their own counts only: what a model has not seen often is filled in from one
backoff model, whose continuation counts come from all labelled texts, so a
rare expression tells the two apart only as far as their own counts do. Every
passage of a text is scored by the difference of its two log-likelihoods per
character. A text's score follows from its most toxic passage, its most toxic
twentieth and its average.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.shared import annotate, lowest_rows
from emberline.session import scratch_path

#: Characters are one of 32 symbols: a to z (and A to Z), digits, four for the rest of Unicode, and the gap between words.
SYMBOLS, ORDER = 32, 5
#: Number of runs of ORDER symbols there can be: the models' size is bounded by it however many texts there are.
GRAMS = SYMBOLS**ORDER
PASSAGE = 12
#: Long texts are read in pieces of this many bytes.
PIECE = 1 << 20
_LEADS = bytes(range(192, 256))  # first bytes of characters outside ASCII; the bytes after them tell these apart
_SYMBOL = bytes(c | 32 if 65 <= c <= 90 else c if 97 <= c <= 122 else 123 if 48 <= c <= 57 else 124 + c % 4 if c >= 128 else 32
                for c in range(256))
#: Passage scores are counted in steps of 1/32 between -8 and 8.
_STEPS, _SPAN = 32, 8


def text_grams(text: str) -> Iterator[np.ndarray]:
    """Numbers of all runs of ORDER symbols in a text, in order; gaps between words count as one symbol."""
    data = text.encode("utf-8", "replace") + b" "
    before = np.zeros(ORDER - 1, dtype=np.uint32)
    for at in range(0, len(data), PIECE):
        found = np.frombuffer(data[at:at + PIECE].translate(_SYMBOL, _LEADS), dtype=np.uint8) & (SYMBOLS - 1)
        found = np.concatenate([before, found])
        keep = (found[ORDER - 1:] != 0) | (found[ORDER - 2:-1] != 0)
        found = np.concatenate([before, found[ORDER - 1:][keep]]).astype(np.uint32)
        grams = np.zeros(len(found) - ORDER + 1, dtype=np.uint32)
        for k in range(ORDER):
            grams = grams * SYMBOLS + found[k:len(found) - ORDER + 1 + k]
        before = found[1 - ORDER:]
        yield grams


def _discount(counts: np.ndarray) -> float:
    once, twice = np.count_nonzero(counts == 1), np.count_nonzero(counts == 2)
    return once / (once + 2 * twice) if once else 0.5


def _backoff(seen: np.ndarray, order: int) -> np.ndarray:
    """Probability of every run's last symbol after the ones before it, from the number of symbols seen before the run."""
    before = seen.reshape(SYMBOLS, -1).sum(0, dtype=np.float64)
    if order == 1:
        return (before + 0.5) / (before + 0.5).sum()
    shorter = np.tile(_backoff(before > 0, order - 1).reshape(-1, SYMBOLS), (SYMBOLS, 1))
    rows = before.reshape(-1, SYMBOLS)
    total, discount = rows.sum(1, keepdims=True), _discount(before)
    spared = discount * np.count_nonzero(rows, axis=1)[:, None]
    return np.where(total > 0, (np.maximum(rows - discount, 0) + spared * shorter) / np.maximum(total, 1), shorter).ravel()


def compare_models(counts: np.ndarray) -> np.ndarray:
    """Per run: how much likelier (log) its last symbol is in toxic than in ordinary texts.

    ``counts`` holds the runs' counts in ordinary and in toxic texts.
    """
    shared = _backoff(counts.any(0), ORDER - 1).reshape(-1, SYMBOLS)
    counts = counts.reshape(2, -1, SYMBOLS)
    ratio = np.zeros((GRAMS // SYMBOLS, SYMBOLS), dtype=np.float16)
    known = np.flatnonzero(counts.any((0, 2)))  # after any other symbols both models are the backoff model
    discounts = [_discount(c) for c in counts]
    for at in np.array_split(known, 1 + len(known) // (1 << 16)):
        backoff, logs = shared[at % len(shared)], []
        for own, discount in zip(counts[:, at], discounts, strict=True):
            total = own.sum(1, keepdims=True, dtype=np.float64)
            spared = discount * np.count_nonzero(own, axis=1)[:, None]
            likely = (np.maximum(own - discount, 0) + spared * backoff) / np.maximum(total, 1)
            logs.append(np.log(np.where(total > 0, likely, backoff)))
        ratio[at] = logs[1] - logs[0]
    return ratio.ravel()


def text_scores(ratio: np.ndarray, text: str) -> list[float]:
    """Score per character of a text's most toxic passage, of its most toxic twentieth, and of all of it."""
    tally = np.zeros(2 * _SPAN * _STEPS, dtype=np.int64)
    most, total, size = -np.inf, 0.0, 0
    before = np.zeros(0, dtype=np.float32)
    for grams in text_grams(text):
        scores = np.concatenate([before, ratio[grams]])
        total += float(scores[len(before):].sum(dtype=np.float64))
        size += len(grams)
        sums = np.concatenate([[0.0], np.cumsum(scores, dtype=np.float64)])
        passages = (sums[PASSAGE:] - sums[:-PASSAGE]) / PASSAGE
        if len(passages):
            most = max(most, float(passages.max()))
            tally += np.bincount(((np.clip(passages, -_SPAN, _SPAN - 1e-6) + _SPAN) * _STEPS).astype(np.int64),
                                 minlength=len(tally))
        before = scores[1 - PASSAGE:]
    if not tally.any():
        return [total / PASSAGE] * 2 + [total / max(1, size)]
    wanted = -(-int(tally.sum()) // 20)
    from_top = tally[::-1]
    taken = np.diff(np.minimum(np.cumsum(from_top), wanted), prepend=0)
    values = (np.arange(len(tally))[::-1] + 0.5) / _STEPS - _SPAN
    return [most, float(taken @ values) / wanted, total / size]


@dataclass
class ToxicityModel:
    file: str | None     # log-likelihood ratio of every run of symbols; none if no text was counted
    weights: np.ndarray  # of the three text scores, and the constant

    def opened(self) -> np.ndarray:
        if self.file is None:
            return np.zeros(GRAMS, dtype=np.float16)
        store, name = fs.FileSystem.from_uri(self.file)
        with store.open_input_stream(name) as source:
            return np.load(io.BytesIO(source.read()))


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic curve through rows ``x``, whose last column is 1; by Newton steps, slightly damped."""
    spread = np.where(x.std(0) > 0, x.std(0), 1.0)
    x, w = x / spread, np.zeros(x.shape[1])
    damping = np.diag([0.1] * (len(w) - 1) + [1e-3])
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + damping, x.T @ (p - y) + damping @ w)
        w = w - np.clip(step, -5, 5)
    return w / spread


def fit_toxicity(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "toxic",
                 sample: int = 8192) -> ToxicityModel:
    """Learn from ``docs`` whose ``key`` has a label 0 or 1 in ``labels``.

    A fifth of the labelled documents, ``sample`` at most, set the curve from
    text scores to likelihoods; all others are counted by the models. Rows with
    a null label are left out. A key with several labels takes the commoner
    one, toxic if even. A null text counts as empty. Without labels, or with
    one class only, every text gets about the share of toxic documents.
    """
    spark = docs.sparkSession
    known = (labels.where(F.col(label).isin(0, 1)).groupBy(F.col(key).alias("key"))
             .agg((F.avg(label) >= 0.5).cast("int").alias("toxic")).withColumn("draw", F.xxhash64("key")))
    drawn = lowest_rows(known.where(F.pmod("draw", F.lit(5)) == 0), sample, "draw", "key")
    last = drawn[-1]["draw"] if len(drawn) == sample else None
    counted = known.where((F.pmod("draw", F.lit(5)) != 0) | (F.lit(False) if last is None else F.col("draw") > last))
    texts = docs.select(F.col(f"`{key}`").alias("key"), F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = [[], []]

        def flush() -> Iterator[pa.RecordBatch]:
            for toxic, grams in enumerate(held):
                if grams:
                    run, n = np.unique(np.concatenate(grams), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(run.astype(np.int32)), pa.array(np.full(len(run), toxic, np.int32)),
                                                      pa.array(n)], names=["run", "toxic", "n"])
                    grams.clear()

        size = 0
        for batch in batches:
            for toxic, words in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                for grams in text_grams(words.as_py()):
                    held[toxic].append(grams)
                    size += len(grams)
                    if size > 8 * PIECE:
                        yield from flush()
                        size = 0
        yield from flush()

    # Merged by sorting at every size: the labels grow with the documents.
    counts = (texts.join(counted.hint("merge"), "key").select("toxic", "text").mapInArrow(count, "run int, toxic int, n long")
              .groupBy("run", "toxic").agg(F.sum("n").alias("n")))
    folder = scratch_path(spark, "toxicity")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((2, GRAMS), dtype=np.float32)
        for batch in batches:
            run, toxic, n = (c.to_numpy() for c in batch.columns)
            table[toxic, run] = n
        name = f"{uuid.uuid4().hex}.npy"  # a repeated task writes a file of its own
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        with store.open_output_stream(f"{root}/{name}") as out:
            np.save(out, compare_models(table))
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"])], names=["file"])

    written = counts.repartition(1).mapInArrow(write, "file string").collect()
    model = ToxicityModel(written[0]["file"] if written else None, np.zeros(4))
    marked = spark.createDataFrame([(r["key"], r["toxic"]) for r in drawn],
                                   f"key {known.schema['key'].dataType.simpleString()}, toxic int")
    rows = annotate(texts.join(F.broadcast(marked), "key"), "scores", "array<double>", _scorer(model), keep=["toxic"]).collect()
    x = np.array([[*r["scores"], 1.0] for r in rows]).reshape(-1, 4)
    y = np.array([r["toxic"] for r in rows], dtype=float)
    if 0 < y.sum() < len(y):
        model.weights = _logistic(x, y)
    else:
        share = (y.sum() + 1) / (len(y) + 2)
        model.weights = np.array([0.0, 0.0, 0.0, np.log(share / (1 - share))])
    return model


def _scorer(model: ToxicityModel):
    def make():
        ratio = model.opened()
        return lambda texts: pa.array([text_scores(ratio, t or "") for t in texts.to_pylist()], type=pa.list_(pa.float64()))

    return make


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, text: str = "text", result: str = "toxicity",
                   keep: list[str] | None = None) -> DataFrame:
    """Add ``result``, the likelihood (0 to 1) that the whole text is toxic; null texts score like empty ones."""
    def make():
        ratio = model.opened()

        def score(words: str | None) -> float:
            margin = np.array([*text_scores(ratio, words or ""), 1.0]) @ model.weights
            return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))

        return lambda texts: pa.array([score(t) for t in texts.to_pylist()], type=pa.float64())

    return annotate(docs, result, "double", make, text, keep)
