"""Groups of near-duplicate embeddings by cosine similarity.

Vectors are dealt into shards, each with a navigable small-world graph of its
own, and every vector is looked up in every shard. Each lookup task first
searches for stored vectors from probes just similar enough to be links, and
widens the search until it finds (almost) all; a vector whose results all are
links is searched for again with a wider beam. Cosines are then verified in
double precision, and every group counts the links between its members.
"""

from __future__ import annotations

import io
import uuid
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.shared import components, stored
from emberline.llm.vector_graph import VectorGraph
from emberline.session import scratch_path

#: Vectors per shard and per lookup task.
SHARD, BLOCK = 65_536, 4_096
BEAM = 32
#: Probes per task that audit the search, and the share of them that must find their vector.
PROBES, RECALL = 256, 0.99
#: Members of a group that are compared at once with as many others.
PART = 2_048
#: Beyond this beam, comparing with the whole shard costs less than searching its graph.
WIDEST = 256


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows of unit length, in double precision."""
    x = np.array(column.to_pylist(), dtype=np.float64)
    x /= np.abs(x).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    return x / np.sqrt(np.einsum("nd,nd->n", x, x))[:, None]


@lru_cache(maxsize=1)
def _opened(path: str) -> tuple[VectorGraph, np.ndarray, np.ndarray]:
    store, name = fs.FileSystem.from_uri(path)
    with store.open_input_stream(name) as source:
        data = np.load(io.BytesIO(source.read()))
    layers = [(data[f"nodes{k}"], data[f"links{k}"]) for k in range(int(data["height"]))]
    return VectorGraph(data["x"].astype(np.float32), layers), data["x"], data["node"]


def audited_beam(graph: VectorGraph, x: np.ndarray, least: float) -> int:
    """The narrowest beam with which probes find the stored vectors that they link to.

    A probe is a stored vector turned until its cosine with it is just above
    ``least``. One whose results all are links counts too, since such searches
    are widened. The beam is above ``WIDEST`` if none up to that suffices.
    """
    rng = np.random.default_rng(5)
    picked = np.unique(np.linspace(0, len(x) - 1, PROBES).astype(int))
    own = x[picked]
    aside = rng.normal(size=own.shape)
    aside -= np.einsum("nd,nd->n", aside, own)[:, None] * own
    aside /= np.maximum(np.linalg.norm(aside, axis=1), 1e-12)[:, None]
    cosine = least + 0.05 * (1 - least)
    probes = cosine * own + np.sqrt(1 - cosine ** 2) * aside
    beam = min(BEAM, len(x))
    while beam < len(x) and beam <= WIDEST:
        ids, near = graph.search(probes, beam)
        if ((ids == picked[:, None]).any(1) | (near >= least).all(1)).mean() >= RECALL:
            break
        beam = min(len(x), 2 * beam)
    return beam


def links_found(graph: VectorGraph, x: np.ndarray, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, node) whose cosine is ``least`` or more.

    Queries that need a beam of more than ``WIDEST`` are compared with every
    vector of the shard: those with more links than that.
    """
    beam = audited_beam(graph, x, least)
    left = np.arange(len(queries))
    found = [(left[:0], left[:0])]
    while len(left):
        if beam > WIDEST:
            for a in range(0, len(left), 128):
                q, v = np.nonzero(queries[left[a:a + 128]] @ x.T >= least)
                found.append((left[a + q], v))
            break
        ids, near = graph.search(queries[left], beam)
        linked = near >= least - 1e-4  # single precision; verified below
        full = linked.all(1) if beam < len(x) else np.zeros(len(left), dtype=bool)
        row, place = np.nonzero(linked & ~full[:, None])
        query, node = left[row], ids[row, place]
        for a in range(0, len(query), 1 << 18):
            q, v = query[a:a + (1 << 18)], node[a:a + (1 << 18)]
            true = np.einsum("nd,nd->n", queries[q], x[v]) >= least
            found.append((q[true], v[true]))
        left = left[full]
        beam = min(len(x), 4 * beam)
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def count_links(members: DataFrame, least: float) -> DataFrame:
    """How many vectors every node links to within its group: rows (node, links).

    ``members`` has node, component, v and copies. Large groups are dealt into
    parts of about ``PART`` nodes, and every part meets every other; small
    groups share tasks. Each comparison counts for both of its ends.
    """
    parts = members.groupBy("component").agg(F.ceil(F.count("*") / PART).alias("parts"))
    dealt = members.join(parts, "component").withColumn("part", F.pmod(F.xxhash64("node"), "parts")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))) \
        .withColumn("i", F.least("part", "other")).withColumn("j", F.greatest("part", "other"))
    dealt = stored(dealt.select("node", "component", "v", "copies", "part", "i", "j"), "dealt-members")
    tasks = max(1, -(-dealt.count() // PART))

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("component", "i", "j")])
        part, j, copies = (table[c].to_numpy() for c in ("part", "j", "copies"))
        keys = np.stack([table[c].to_numpy() for c in ("component", "i", "j")])
        edges = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(0)))
        links = np.zeros(len(part), dtype=np.int64)
        for a, b in zip(edges, np.append(edges[1:], len(part)), strict=True):
            x, rows = _matrix(table["v"].slice(a, b - a)), np.arange(a, b)
            second = part[a:b] == j[a]
            first = second if keys[1, a] == keys[2, a] else ~second
            near = x[first] @ x[second].T >= least
            if first is second:
                np.fill_diagonal(near, False)
            else:
                links[rows[second]] += copies[rows[first]] @ near
            links[rows[first]] += near @ copies[rows[second]]
        return pa.table({"node": table["node"], "links": links})

    return dealt.withColumn("task", F.pmod(F.xxhash64("component", "i", "j"), F.lit(tasks))) \
        .groupBy("task").applyInArrow(run, "node long, links long").groupBy("node").agg(F.sum("links").alias("links"))


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (node, smallest node of its component), as few as the nodes, in place of the links (a, b)."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    at, label = at.reshape(2, -1), np.arange(len(nodes))
    while True:
        least = np.minimum(label[at[0]], label[at[1]])
        new = label.copy()
        np.minimum.at(new, at[0], least)
        np.minimum.at(new, at[1], least)
        new = new[new]
        if (new == label).all():
            return nodes, nodes[label]
        label = new


def group_vectors(vectors: DataFrame, *, key: str = "vec_id", vector: str = "embedding", least: float = 0.95) -> DataFrame:
    """Link all pairs of vectors with a cosine of ``least`` or more, and unite them.

    Returns one row per row: the key, ``n_links`` (other rows linked
    directly), ``component`` (the smallest key reachable) and ``kept`` (it is
    the row's own). Vectors that are null, empty or zero, or hold a null or
    non-finite component, link with nothing, and only vectors of the same
    length link. Equal vectors are looked up once.
    """
    spark = vectors.sparkSession
    v = F.col(f"`{vector}`").cast("array<double>")
    usable = (F.size(v) > 0) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) \
        & F.exists(v, lambda x: x != 0)
    rows = stored(vectors.select(F.col(f"`{key}`").alias("key"), F.when(F.coalesce(usable, F.lit(False)), v).alias("v"),
                                 F.monotonically_increasing_id().alias("row")), "vectors")
    nodes = stored(rows.where("v is not null").groupBy("v").agg(F.min("row").alias("node"), F.count("*").alias("copies"))
                   .withColumn("size", F.size("v")), "distinct-vectors")
    sizes = {r["size"]: r["count"] for r in nodes.groupBy("size").count().collect()}
    shards = [(size, k, -(-n // SHARD)) for size, n in sizes.items() for k in range(-(-n // SHARD))]
    dealt = F.lit(1)
    for size, n in sizes.items():
        dealt = F.when(F.col("size") == size, F.lit(-(-n // SHARD))).otherwise(dealt)
    folder = scratch_path(spark, "vector-graphs")

    def build(part: pa.Table) -> pa.Table:
        x = _matrix(part["v"])
        graph = VectorGraph.build(x)
        data = io.BytesIO()
        layers = {f"{name}{k}": part for k, layer in enumerate(graph.layers)
                  for name, part in zip(("nodes", "links"), layer, strict=True)}
        np.savez(data, x=x, node=part["node"].to_numpy(), height=len(graph.layers), **layers)
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"graph-{uuid.uuid4().hex}.npz"
        with store.open_output_stream(f"{root}/{name}") as out:
            out.write(data.getbuffer())
        return pa.table({"size": part["size"][:1], "shard": part["shard"][:1], "file": [f"{folder}/{name}"]})

    graphs = stored(nodes.withColumn("shard", F.pmod(F.xxhash64("node"), dealt)).groupBy("size", "shard")
                    .applyInArrow(build, "size int, shard long, file string"), "graph-files")
    blocks = max(1, -(-sum(sizes.values()) // BLOCK))

    def look_up(part: pa.Table) -> pa.Table:
        graph, x, node = _opened(part["file"][0].as_py())
        own = part["node"].to_numpy()
        query, hit = links_found(graph, x, _matrix(part["v"]), least)
        other = own[query] != node[hit]
        query, hit = query[other], hit[other]
        linked, near = _forest(own[query], node[hit])
        return pa.table({"a": linked, "b": near})

    found = stored(nodes.withColumn("block", F.pmod(F.xxhash64("node", F.lit(1)), F.lit(blocks)))
                   .join(F.broadcast(graphs) if len(shards) < 10_000 else graphs, "size")
                   .groupBy("file", "block").applyInArrow(look_up, "a long, b long"), "vector-links")
    groups = components(found)
    counts = count_links(nodes.join(groups, "node").select("node", "component", "v", "copies"), least)
    linked = stored(nodes.join(groups, "node", "left").join(counts, "node", "left")
                    .where("copies > 1 or component is not null")
                    .select("v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                            F.coalesce("component", "node").alias("root")), "linked-vectors")
    members = stored(rows.join(linked, "v", "left").select("key", "n_links", "root"), "vector-members")
    least_key = stored(members.where("root is not null").groupBy("root").agg(F.min("key").alias("least")), "least-keys")
    component = F.coalesce("least", "key")
    return members.join(least_key, "root", "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        component.alias("component"), F.col("key").eqNullSafe(component).alias("kept"))
