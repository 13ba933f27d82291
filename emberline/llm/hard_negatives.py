"""Hard negatives for contrastive training: vectors of another label that score almost like a positive.

Vectors are dealt into shards of bounded size, each with a cover tree of its
own. Every anchor searches every shard twice: first for the best vectors of its
own label, then for those of other labels whose scores lie just below each of
these. Both searches are exact. Trees and anchors are files in the shared
folder, so neither is shuffled and a lost task only reads them again.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import dataset, fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.llm.cover_tree import CoverTree
from emberline.session import scratch_path

#: Vectors per shard.
SHARD = 8192
FOUND = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _build(part: pa.Table, folder: str) -> pa.Table:
    """Write one shard's tree, ids and labels; of rows that share an id, the one with the least label and vector counts."""
    ids, labels, vectors = part["id"].to_numpy(), part["label"].to_numpy(), np.array(part["v"].to_pylist())
    by_vector = [*vectors.T[::-1], labels, ids] if len(np.unique(ids)) < len(ids) else [ids]
    order = np.lexsort(by_vector)
    order = order[np.diff(ids[order], prepend=ids[order[0]] - 1) != 0]
    tree = CoverTree.build(vectors[order])
    data = io.BytesIO()
    np.savez(data, ids=ids[order][tree.order], labels=labels[order][tree.order], **vars(tree))
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    name = f"{uuid.uuid4().hex}.npz"
    with store.open_output_stream(f"{root}/{name}") as out:
        out.write(data.getbuffer())
    return pa.table({"size": part["size"][:1], "file": [f"{folder}/{name}"]})


def _search_all(trees: DataFrame, anchors: str, search: Callable[[CoverTree, np.ndarray, np.ndarray, dict], Iterator[tuple]],
                result: str) -> DataFrame:
    """Run ``search`` for every tree and every stored anchor of the same vector length; it yields rows of ``result``."""
    names = [c.split()[0] for c in result.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, file in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                store, name = fs.FileSystem.from_uri(file)
                with store.open_input_stream(name) as source:
                    held = dict(np.load(io.BytesIO(source.read())))
                ids, labels = held.pop("ids"), held.pop("labels")
                tree = CoverTree(**held)
                store, name = fs.FileSystem.from_uri(anchors)
                stored = dataset.dataset(name, filesystem=store, format="parquet")
                for asked in stored.to_batches(filter=dataset.field("size") == size, batch_size=1024):
                    rows = [row for anchor in asked.to_pylist() for row in search(tree, ids, labels, anchor)]
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names=names)

    return trees.mapInArrow(run, result)


def _first(rows: DataFrame, group: list[str], score: str, key: str, n: int) -> DataFrame:
    """The ``n`` rows of each group with the highest score, ties by the smaller key, with their ``rank``."""
    order = Window.partitionBy(*group).orderBy(F.desc(score), key)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def mine_hard_negatives(vectors: DataFrame, anchors: Column, *, key: str = "vec_id", vector: str = "embedding",
                        label: str = "label", scale: float = 256.0, positives: int = 5, negatives: int = 5,
                        window: tuple[int, int] = (80, 100)) -> DataFrame:
    """For each row that ``anchors`` selects: its best positives, and for each of these the hardest fitting negatives.

    Components become whole numbers, ``floor(scale * x)``, so scores (inner
    products) are exact up to 2^53. An anchor's positives are the other rows of
    its label with the highest scores; the negatives of a positive are the
    highest-scoring rows of other labels whose score lies between the two
    percentages ``window`` of the positive's. Ties go to the smaller key.

    Rows with a null key or label, or a vector that is null, empty or holds a
    null or non-finite component, take no part; only vectors of the same length
    are compared; rows that share a key count once. Anchors without positives,
    and positives without fitting negatives, return no row.
    """
    spark = vectors.sparkSession
    v = F.col(f"`{vector}`").cast("array<double>")
    usable = (F.size(v) > 0) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(f"`{key}`").isNotNull() & F.col(f"`{label}`").isNotNull() & usable).select(
        F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{label}`").cast("long").alias("label"),
        F.transform(v, lambda x: F.floor(x * scale).cast("double")).alias("v"), F.size(v).alias("size"),
        F.coalesce(anchors, F.lit(False)).alias("asks"))
    sizes = {r["size"]: r["count"] for r in rows.groupBy("size").count().collect()}
    if not sizes:
        return spark.createDataFrame([], FOUND)
    parts = F.lit(1)
    for size, n in sizes.items():
        parts = F.when(F.col("size") == size, F.lit(-(-n // SHARD))).otherwise(parts)
    folder, files, asked, scored = (scratch_path(spark, f"negatives-{n}") for n in ("trees", "files", "anchors", "scored"))
    rows.drop("asks").withColumn("part", F.pmod(F.xxhash64("id"), parts)).groupBy("size", "part") \
        .applyInArrow(lambda part: _build(part, folder), "size int, file string").write.parquet(files)
    shards = sum(-(-n // SHARD) for n in sizes.values())
    trees = spark.read.schema("size int, file string").parquet(files).repartition(shards)
    rows.where("asks").groupBy("id").agg(F.min(F.struct("label", "v", "size")).alias("r")).select("id", "r.*") \
        .write.parquet(asked)

    def same_label(tree: CoverTree, ids: np.ndarray, labels: np.ndarray, anchor: dict) -> Iterator[tuple]:
        allowed = (labels == anchor["label"]) & (ids != anchor["id"])
        for score, at in tree.search(np.array(anchor["v"]), allowed, ids, [(-np.inf, np.inf)], positives)[0]:
            yield anchor["id"], int(ids[at]), int(score)

    near = _first(_search_all(trees, asked, same_label, "id long, positive long, score long"),
                  ["id"], "score", "positive", positives)
    near = near.groupBy("id").agg(F.collect_list(F.struct("positive", "score")).alias("positives"))
    spark.read.parquet(asked).join(near, "id").write.parquet(scored)

    def other_label(tree: CoverTree, ids: np.ndarray, labels: np.ndarray, anchor: dict) -> Iterator[tuple]:
        spans = [(-(-window[0] * p["score"] // 100), window[1] * p["score"] // 100) for p in anchor["positives"]]
        found = tree.search(np.array(anchor["v"]), labels != anchor["label"], ids, spans, negatives)
        for p, best in zip(anchor["positives"], found, strict=True):
            for score, at in best:
                yield anchor["id"], p["positive"], int(ids[at]), p["score"], int(score)

    found = _search_all(trees, scored, other_label, "anchor_id long, positive_id long, negative_id long, "
                                                    "positive_score long, negative_score long")
    return _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score")
