"""Prefix tree of conversations: which openings many conversations share, and how much text that saves.

The tree is found from its leaves up. Equal conversations are merged first.
Then, from the deepest level on, the conversations that end there meet the
nodes left over from the level below; equal ones merge, become the nodes of the
level, lose their last turn and move up. Every node's figures are sums and
minima over what merges into it, so one pass finds the nodes and adds up their
subtrees, and an opening that a third of all conversations share is reduced
before it is shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from emberline.llm.shared import stored
from emberline.session import scratch_path

#: Conversation ids that lie in one stretch of this length are joined to one text before they are hashed.
STRETCH = 1 << 14
NODE = ("conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_bytes long, ends_sha256 string")


def gather_turns(rows: DataFrame, *, conv: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """One row per conversation: ``conv_id`` and its ``turns`` in order, each as a digest and its text's bytes.

    Null turns come first; equal turn numbers are ordered by their digest. A
    null role or text counts as empty. Rows without a conversation are left
    out, and a repeated row is a turn of its own. Texts themselves are not
    moved.
    """
    who, what = (F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in (role, text))
    digest = F.unhex(F.md5(F.concat(F.octet_length(who).cast("string"), F.lit(":"), who, what)))
    turns = rows.where(F.col(f"`{conv}`").isNotNull()).select(
        F.col(f"`{conv}`").cast("long").alias("conv_id"),
        F.struct(F.col(f"`{turn}`").alias("turn"), digest.alias("digest"),
                 F.octet_length(what).cast("long").alias("bytes")).alias("t"))
    ordered = F.transform(F.sort_array(F.collect_list("t")),
                          lambda t: F.struct(t["digest"].alias("digest"), t["bytes"].alias("bytes")))
    return turns.groupBy("conv_id").agg(ordered.alias("turns"))


def _name(turns: str) -> Column:
    """A node's name: the digest of all its turns."""
    return F.unhex(F.md5(F.array_join(F.transform(turns, lambda t: F.hex(t["digest"])), "")))


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 per node over its id texts, which come one after the other; no node's ids are held at once."""
    def finished(names: list[bytes], hashes: list[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), pa.array(hashes, pa.string())],
                                          names=["node", "ends_sha256"])

    node, state = None, hashlib.sha256()
    for batch in batches:
        names, hashes = [], []
        for name, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if name == node:
                state.update(b"," + ids.encode())
                continue
            if node is not None:
                names.append(node)
                hashes.append(state.hexdigest())
            node, state = name, hashlib.sha256(ids.encode())
        yield finished(names, hashes)
    if node is not None:
        yield finished([node], [state.hexdigest()])


def hashed_ends(conversations: DataFrame) -> DataFrame:
    """Per ``node`` at which conversations end: the SHA-256 of their ids, ascending and joined by commas."""
    stretches = (conversations.select(_name("turns").alias("node"), "conv_id")
                 .groupBy("node", F.floor(F.col("conv_id") / STRETCH).alias("stretch"))
                 .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    return (stretches.repartition("node").sortWithinPartitions("node", "stretch").select("node", "ids")
            .mapInArrow(_hash_ends, "node binary, ends_sha256 string"))


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """All nodes of the tree over ``conversations`` (``conv_id``, ``turns``), as :func:`gather_turns` returns them.

    A node is a distinct sequence of first turns, the root having none; the
    conversations that begin with it are its members. Returned per node:
    ``conv_id``, its smallest member, whose first ``depth`` turns are the
    node's; the parent's ``conv_id`` (null for the root); numbers of members,
    of children and of childless nodes below it (itself included);
    ``saved_bytes``, the bytes of text that storing each node of the subtree
    once saves; and ``ends_sha256``, a digest of the ids of members that end
    here. Without conversations there are no nodes. There is one round per
    level, so the longest conversation sets the number of rounds.
    """
    spark = conversations.sparkSession
    convs = stored(conversations.select("conv_id", "turns"), "conversations")
    deepest = convs.agg(F.max(F.size("turns"))).first()[0]
    if deepest is None:
        return spark.createDataFrame([], NODE)
    folder = scratch_path(spark, "prefix-tree")
    figures = ["n_convs", "n_children", "n_leaves", "saved_bytes"]
    none = F.lit(0).cast("long")
    convs.groupBy("turns").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")) \
        .select("turns", "conv_id", "n_convs", F.size("turns").alias("depth")) \
        .write.partitionBy("depth").parquet(f"{folder}/ended")
    ended = spark.read.schema("turns array<struct<digest:binary,bytes:bigint>>, conv_id long, n_convs long, depth int") \
        .parquet(f"{folder}/ended")

    below = None
    for depth in range(deepest, -1, -1):
        arriving = ended.where(F.col("depth") == depth).select(
            "turns", "conv_id", "n_convs", none.alias("n_children"), none.alias("n_leaves"), none.alias("saved_bytes"))
        if below is not None:
            arriving = arriving.unionByName(below.select(
                F.slice("turns", 1, depth).alias("turns"), "conv_id", "n_convs", F.lit(1).cast("long").alias("n_children"),
                "n_leaves", "saved_bytes"))
        last = F.coalesce(F.try_element_at("turns", F.lit(-1))["bytes"], none)
        level = (arriving.groupBy("turns").agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in figures])
                 .withColumns({"n_leaves": F.greatest("n_leaves", F.lit(1)),
                               "saved_bytes": F.col("saved_bytes") + (F.col("n_convs") - 1) * last}))
        path = f"{folder}/nodes/depth={depth}"
        level.write.parquet(path)
        below = spark.read.schema(level.schema).parquet(path)

    root = below.first()["conv_id"]
    nodes = spark.read.schema(StructType([*below.schema, StructField("depth", IntegerType())])).parquet(f"{folder}/nodes")
    parents = nodes.where("n_children > 0 and depth > 0").select(_name("turns").alias("above"),
                                                                F.col("conv_id").alias("parent"))
    above = F.when(F.col("depth") > 1, _name(F.slice("turns", 1, F.col("depth") - 1)))
    return (nodes.withColumns({"above": above, "node": _name("turns")})
            .join(parents, "above", "left").join(hashed_ends(convs), "node", "left")
            .select("conv_id", "depth", F.when(F.col("depth") == 1, root).otherwise(F.col("parent")).alias("parent_conv_id"),
                    *figures, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
