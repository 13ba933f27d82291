"""Language identification with a small byte-level convolutional network.

Texts are read as fixed-length windows of UTF-8 bytes. Byte vectors pass
filters of several widths, each filter keeps its largest response within the
window, and a softmax layer turns these into language probabilities. A text's
probabilities are the mean over all its windows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.shared import annotate, lowest_rows

WINDOW = 256
WIDTHS = (2, 3, 4, 5)
FILTERS = 16
VECTOR = 8
UNKNOWN = "und"


def windows(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts (byte ranges of ``data``) into zero-padded windows; also returns each text's window count."""
    counts = np.maximum(1, -(-(ends - starts) // WINDOW))
    first = np.repeat(starts - WINDOW * (np.cumsum(counts) - counts), counts) + WINDOW * np.arange(counts.sum())
    at = first[:, None] + np.arange(WINDOW)
    inside = at < np.repeat(ends, counts)[:, None]
    padded = data if len(data) else np.zeros(1, dtype=np.uint8)
    return np.where(inside, padded[np.minimum(at, len(padded) - 1)], 0).astype(np.uint8), counts


@dataclass
class ByteNet:
    """The network: byte vectors, one filter bank per width, and the output layer."""

    languages: list[str]
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def new(cls, languages: list[str], seed: int = 7) -> ByteNet:
        rng = np.random.default_rng(seed)
        w = {"bytes": rng.normal(0, 0.5, (256, VECTOR)), "bias": np.zeros(len(languages)),
             "out": rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages)))}
        for k in WIDTHS:
            w[f"filter{k}"] = rng.normal(0, (k * VECTOR) ** -0.5, (k * VECTOR, FILTERS))
            w[f"shift{k}"] = np.zeros(FILTERS)
        return cls(languages, {k: v.astype(np.float32) for k, v in w.items()})

    def _slides(self, x: np.ndarray, k: int) -> np.ndarray:
        """Every run of k byte vectors, as one row each."""
        view = np.lib.stride_tricks.sliding_window_view(x.reshape(len(x), -1), k * VECTOR, axis=1)
        return view[:, ::VECTOR]

    def forward(self, codes: np.ndarray) -> tuple[np.ndarray, list]:
        """Probabilities per window, and what the gradient needs."""
        w, x = self.weights, self.weights["bytes"][codes]
        peaks, places = [], []
        for k in WIDTHS:
            response = self._slides(x, k) @ w[f"filter{k}"]
            place = response.argmax(1)
            places.append(place)
            peaks.append(np.take_along_axis(response, place[:, None], 1)[:, 0] + w[f"shift{k}"])
        pooled = np.maximum(np.concatenate(peaks, 1), 0)
        scores = pooled @ w["out"] + w["bias"]
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True), [x, places, pooled]

    def probabilities(self, codes: np.ndarray, at_once: int = 128) -> np.ndarray:
        parts = [self.forward(codes[a:a + at_once])[0] for a in range(0, len(codes), at_once)]
        return np.concatenate(parts) if parts else np.zeros((0, len(self.languages)))

    def _gradients(self, codes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, n = self.weights, len(codes)
        error, (x, places, pooled) = self.forward(codes)
        error[np.arange(n), labels] -= 1
        error /= n
        grads = {"out": pooled.T @ error, "bias": error.sum(0), "bytes": np.zeros_like(w["bytes"])}
        back = (error @ w["out"].T) * (pooled > 0)
        for i, k in enumerate(WIDTHS):
            own, place = back[:, i * FILTERS:(i + 1) * FILTERS], places[i]
            runs = self._slides(x, k)[np.arange(n)[:, None], place]  # the run that each filter's peak came from
            grads[f"filter{k}"] = np.einsum("nf,nfd->df", own, runs)
            grads[f"shift{k}"] = own.sum(0)
            to_bytes = (own[..., None] * w[f"filter{k}"].T).reshape(n, FILTERS, k, VECTOR)
            np.add.at(grads["bytes"], codes[np.arange(n)[:, None, None], place[..., None] + np.arange(k)], to_bytes)
        return grads

    def train(self, codes: np.ndarray, labels: np.ndarray, passes: int = 6, batch: int = 64, rate: float = 4e-3,
              seed: int = 11) -> None:
        """Fit by Adam on labelled windows."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        spread = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step = 0
        for _ in range(passes):
            order = rng.permutation(len(codes))
            for a in range(0, len(order), batch):
                rows, step = order[a:a + batch], step + 1
                for k, g in self._gradients(codes[rows], labels[rows]).items():
                    mean[k] += 0.1 * (g - mean[k])
                    spread[k] += 0.001 * (g * g - spread[k])
                    self.weights[k] -= rate * (mean[k] / (1 - 0.9**step)) / (
                        np.sqrt(spread[k] / (1 - 0.999**step)) + 1e-8)


def fit_language_net(labelled: DataFrame, *, text: str = "text", lang: str = "lang", sample: int = 8000) -> ByteNet:
    """Train on one window from each of ``sample`` labelled texts at most, drawn by a hash of the text.

    The window starts anywhere in the text. Rows whose text or language is
    null, or whose text has no letter, are left out. Without any labelled text
    the net knows no language.
    """
    draw = F.xxhash64(text, F.lit(3))
    start = F.pmod(draw, F.greatest(F.lit(1), F.length(text) - WINDOW // 2)).cast("int") + 1
    rows = (labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
            .select(F.xxhash64(text).alias("draw"), F.col(lang).cast("string").alias("lang"),
                    F.substring(F.col(text), start, F.lit(WINDOW)).alias("part")))
    drawn = lowest_rows(rows, sample, "draw", "lang")
    languages = sorted({r.lang for r in drawn})
    net = ByteNet.new(languages)
    if len(languages) > 1:
        parts = [r.part.encode()[:WINDOW].ljust(WINDOW, b"\0") for r in drawn]
        codes = np.frombuffer(b"".join(parts), dtype=np.uint8).reshape(-1, WINDOW)
        net.train(codes, np.array([languages.index(r.lang) for r in drawn]))
    return net


def identify_language(docs: DataFrame, net: ByteNet, *, text: str = "text", result: str = "language",
                      keep: list[str] | None = None) -> DataFrame:
    """Add ``result``: a struct of the language of the whole text and its probability.

    Null texts and texts without a letter get ``und`` and 0, as does every text
    if the net knows no language.
    """
    def make():
        def work(texts: pa.Array) -> pa.Array:
            texts = texts.fill_null("").cast(pa.large_string())
            edges = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
            data = texts.buffers()[2]
            data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
            codes, counts = windows(data, edges[:-1], edges[1:])
            lettered = pa.compute.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
            if not net.languages:
                return pa.StructArray.from_arrays([pa.array([UNKNOWN] * len(texts)), pa.array(np.zeros(len(texts)))],
                                                  names=["lang", "score"])
            shares = net.probabilities(codes)
            mean = np.add.reduceat(shares, np.cumsum(counts) - counts, axis=0) / counts[:, None]
            best = mean.argmax(1)
            score = np.clip(mean[np.arange(len(best)), best], 0, 1).astype(np.float64)
            names = np.array([*net.languages], dtype=object)[best]
            names[~lettered], score[~lettered] = UNKNOWN, 0.0
            return pa.StructArray.from_arrays([pa.array(names, type=pa.string()), pa.array(score)],
                                              names=["lang", "score"])
        return work

    return annotate(docs, result, "struct<lang:string,score:double>", make, text, keep)
