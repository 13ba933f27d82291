"""What the corpus operators share: stored tables, text columns run through Python, connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from emberline.session import scratch_path

#: Texts are handed to a text function in blocks of about this many bytes, so memory stays bounded.
BLOCK_BYTES = 8 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back: lost executors cost no recomputation."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def blocks(column: pa.Array) -> Iterator[pa.Array]:
    """Cut a string column into slices of about ``BLOCK_BYTES``, at least one row each."""
    start, size = 0, 0
    for i, n in enumerate(pa.compute.binary_length(column).to_pylist()):
        size += n or 0
        if size >= BLOCK_BYTES:
            yield column.slice(start, i + 1 - start)
            start, size = i + 1, 0
    if start < len(column):
        yield column.slice(start)


def lowest_rows(rows: DataFrame, n: int, draw: str, *ties: str) -> list[Row]:
    """The ``n`` rows with the smallest ``draw`` (a 64-bit hash), ordered by it and ``ties``.

    Counts of the hash's leading 16 bits tell first where the ``n``-th row
    lies, so tasks return about ``n`` rows between them, not ``n`` each.
    """
    lead = F.shiftright(draw, 48)
    cut, total = None, 0
    for cut, count in sorted(rows.groupBy(lead.alias("lead")).count().collect()):
        total += count
        if total >= n:
            break
    return [] if cut is None else rows.where(lead <= cut).orderBy(draw, *ties).limit(n).collect()


def annotate(docs: DataFrame, result: str, result_type: str, make: Callable[[], Callable[[pa.Array], pa.Array]],
             text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add column ``result``, computed from whole texts, to the columns ``keep`` (default: all).

    ``make`` runs once per task and returns a function from a block of texts
    to as many results. An existing column named ``result`` is replaced.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c != result]
    source = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text}`").cast("string").alias("__text"))
    schema = StructType([*source.schema.fields[:-1], StructField(result, _parse_datatype_string(result_type))])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            at = 0
            for part in blocks(batch.column(batch.num_columns - 1)):
                rows = batch.slice(at, len(part))
                at += len(part)
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], work(part)], names=names)

    return source.mapInArrow(run, schema)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the undirected links (a, b): one row (node, component) per linked node.

    ``component`` is the smallest node reachable. Every round takes each
    node's smallest label over its links and then the label of that label, so
    long chains shrink quickly. Both sides of every join are stored tables, so
    adaptive execution can split a node with very many links.
    """
    pairs = edges.where("a <> b")
    both = stored(pairs.select("a", "b").unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
                  .distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node"))
                    .agg(F.min("b").alias("least")).select("node", F.least("node", "least").alias("component")),
                    "labels")
    while True:
        reached = (both.join(labels, F.col("b") == F.col("node")).groupBy(F.col("a").alias("node"))
                   .agg(F.min("component").alias("near")))
        near = stored(labels.join(reached, "node")
                      .select("node", F.col("component").alias("old"), F.least("component", "near").alias("component")),
                      "labels")
        jump = near.select(F.col("node").alias("component"), F.col("component").alias("further"))
        moved = stored(near.join(jump, "component").select("node", "old", F.col("further").alias("component")),
                       "labels")
        labels = moved.select("node", "component")
        if moved.where("old <> component").isEmpty():
            return labels
