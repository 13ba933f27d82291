"""Token ids in binary shard files, with keyed access to every document.

A shard holds the ids of consecutive documents, then an index, then a footer:

- ids: unsigned little-endian integers, 2 bytes each if the vocabulary allows it, else 4;
- index: a minimal perfect hash of the shard's document keys. Its levels are
  bit arrays: a key belongs to the first level where it has a bit of its own,
  and the number of set bits before it is its slot. Each slot stores a
  fingerprint, which tells absent keys, and the key's first row and row count;
- offsets: where each row's ids start, and the keys of the rows;
- footer: the sizes of these parts.

A lookup costs the same however many documents a shard holds.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.shared import blocks
from emberline.llm.tokenizing import encoder

MAGIC = 0x31534449  # "IDS1"
MANIFEST = ("shard long, file string, first_key long, last_key long, n_docs long, n_tokens long")
_SLOT = np.dtype([("fingerprint", "<u4"), ("row", "<u4"), ("rows", "<u4")])
_FOOTER = np.dtype([("magic", "<u4"), ("width", "<u4"), ("ids", "<u8"), ("docs", "<u8"), ("keys", "<u8"),
                    ("nulls", "<u8"), ("levels", "<u8")])


def mix(keys: np.ndarray, salt: int) -> np.ndarray:
    """A well mixed 64-bit hash of 64-bit keys; different keys stay different."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.uint64) + np.uint64((salt + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Maps n distinct 64-bit keys to the slots 0 to n-1."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels  # one bool per place
        self.before = np.cumsum([0, *[int(x.sum()) for x in levels]])
        self.ranks = [np.cumsum(x, dtype=np.uint32) for x in levels]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels, left = [], keys
        while len(left):
            size = max(64, 2 * len(left))
            places = (mix(left, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(places, minlength=size) == 1
            levels.append(alone)
            left = left[~alone[places]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of every key, -1 where the key is surely absent."""
        out = np.full(len(keys), -1, dtype=np.int64)
        for k, level in enumerate(self.levels):
            open_ = np.flatnonzero(out < 0)
            places = (mix(keys[open_], k) % np.uint64(len(level))).astype(np.int64)
            hit = level[places]
            out[open_[hit]] = self.before[k] + self.ranks[k][places[hit]] - 1
        return out


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys, 1 << 20) >> np.uint64(32)).astype(np.uint32)


def _index(keys: np.ndarray, lengths: np.ndarray, nulls: int, width: int) -> bytes:
    """Everything that follows the ids of a shard whose rows are sorted by key, rows without key first."""
    known, first, rows = np.unique(keys[nulls:], return_index=True, return_counts=True)
    table = PerfectHash.build(known)
    slots = np.zeros(len(known), dtype=_SLOT)
    at = table.slots(known)
    slots["fingerprint"][at], slots["row"][at], slots["rows"][at] = fingerprints(known), first + nulls, rows
    footer = np.zeros(1, dtype=_FOOTER)
    footer[0] = (MAGIC, width, lengths.sum(), len(keys), len(known), nulls, len(table.levels))
    sizes = np.array([len(x) for x in table.levels], dtype="<u8")
    return b"".join([slots.tobytes(), np.concatenate([[0], np.cumsum(lengths)]).astype("<u8").tobytes(),
                     keys.astype("<i8").tobytes(), *[np.packbits(x).tobytes() for x in table.levels],
                     sizes.tobytes(), footer.tobytes()])


class Shard:
    """One open shard file; only its index is held in memory."""

    def __init__(self, path: str):
        store, name = fs.FileSystem.from_uri(path)
        self.file = store.open_input_file(name)
        end = self.file.size()
        foot = np.frombuffer(self.file.read_at(_FOOTER.itemsize, end - _FOOTER.itemsize), dtype=_FOOTER)[0]
        if foot["magic"] != MAGIC:
            raise ValueError(f"{path} is not a token shard")
        self.type = np.dtype(f"<u{foot['width']}")
        docs, known, levels = int(foot["docs"]), int(foot["keys"]), int(foot["levels"])
        self.nulls, start = int(foot["nulls"]), int(foot["ids"]) * self.type.itemsize
        index = self.file.read_at(end - _FOOTER.itemsize - start, start)
        self.slots = np.frombuffer(index, dtype=_SLOT, count=known)
        at = self.slots.nbytes
        self.offsets = np.frombuffer(index, dtype="<u8", count=docs + 1, offset=at).astype(np.int64)
        at += 8 * (docs + 1)
        self.keys = np.frombuffer(index, dtype="<i8", count=docs, offset=at)
        at += 8 * docs
        bits = []
        for size in np.frombuffer(index, dtype="<u8", count=levels, offset=len(index) - 8 * levels).astype(int):
            packed = np.frombuffer(index, dtype=np.uint8, count=-(-size // 8), offset=at)
            bits.append(np.unpackbits(packed, count=size).astype(bool))
            at += packed.nbytes
        self.table = PerfectHash(bits)

    def ids(self, first: int, last: int) -> np.ndarray:
        """The ids of the rows from ``first`` to before ``last``."""
        a, b = int(self.offsets[first]), int(self.offsets[last])
        width = self.type.itemsize
        return np.frombuffer(self.file.read_at((b - a) * width, a * width), dtype=self.type).astype("<u4")

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First row and number of rows of every key; no rows for an absent key."""
        slots = self.table.slots(keys)
        entry = self.slots[np.maximum(slots, 0)] if len(self.slots) else np.zeros(len(keys), dtype=_SLOT)
        there = (slots >= 0) & (entry["fingerprint"] == fingerprints(keys))
        rows = entry["row"].astype(np.int64)
        there &= self.keys[np.where(there, rows, 0)] == keys if len(self.keys) else False
        return rows, np.where(there, entry["rows"], 0).astype(np.int64)


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, *, key: str = "doc_id", text: str = "text",
                 end_id: int = 2, plain_text: bool = False) -> list[dict]:
    """Encode all texts and write them as shards below ``folder`` in ascending key order.

    Returns the manifest: one entry per shard, with its place in the order,
    file, keys and sizes. A shard written by a task attempt that was lost or
    repeated is not in the manifest. Null keys come first and have no index
    entry; rows with equal keys stand together in any order; a null text is the
    end id alone. ``key`` is an integer. With ``plain_text`` the strings of
    special tokens count as text.
    """
    ties = F.monotonically_increasing_id()
    rows = (docs.select(F.col(f"`{key}`").cast("long").alias("key"), F.col(f"`{text}`").cast("string").alias("text"),
                        ties.alias("tie"))
            .repartitionByRange("key", "tie").sortWithinPartitions("key", "tie").select("key", "text"))
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(tokenizer, plain_text)
        width = np.dtype("<u2" if max(tokens.vocabulary - 1, end_id) < 1 << 16 else "<u4")
        shard = TaskContext.get().partitionId()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"shard-{shard:06d}-{uuid.uuid4().hex[:12]}.ids"
        keys, lengths = [], []
        with store.open_output_stream(f"{root}/{name}") as out:
            for batch in batches:
                keys.append(batch.column(0))
                for part in blocks(batch.column(1)):
                    ids = [tokens.encode(x or "") + end for x in part.to_pylist()]
                    lengths += [len(x) // 4 for x in ids]
                    out.write(np.frombuffer(b"".join(ids), dtype="<u4").astype(width).tobytes())
            every = pa.chunked_array(keys, type=pa.int64())
            known = every.drop_null().to_numpy()
            order = np.concatenate([np.zeros(every.null_count, dtype=np.int64), known])
            out.write(_index(order, np.array(lengths, dtype=np.int64), every.null_count, width.itemsize))
        if lengths:
            yield pa.RecordBatch.from_pylist([{
                "shard": shard, "file": f"{folder}/{name}", "first_key": int(known[0]) if len(known) else None,
                "last_key": int(known[-1]) if len(known) else None, "n_docs": len(lengths),
                "n_tokens": sum(lengths)}], schema=_MANIFEST)

    return sorted((r.asDict() for r in rows.mapInArrow(run, MANIFEST).collect()), key=lambda x: x["shard"])


_MANIFEST = pa.schema([("shard", pa.int64()), ("file", pa.string()), ("first_key", pa.int64()),
                       ("last_key", pa.int64()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())])


def read_tokens(spark: SparkSession, manifest: list[dict], rows_at_once: int = 1024) -> DataFrame:
    """Read all shards back, one task per shard: key, start (ids of all rows before) and ids per row.

    Every key is looked up in the shard's index, so the rows returned are what keyed access gives.
    """
    files, before = [], 0
    for entry in manifest:
        files.append((entry["file"], before))
        before += entry["n_tokens"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number in (n for batch in batches for n in batch.column(0).to_pylist()):
            path, start = files[number]
            shard = Shard(path)
            known = np.unique(shard.keys[shard.nulls:])
            first, count = shard.find(known)
            row = np.repeat(first - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
            row = np.concatenate([np.arange(shard.nulls), row]).astype(np.int64)
            key = np.concatenate([np.zeros(shard.nulls, dtype=np.int64), np.repeat(known, count)])
            for a in range(0, len(row), rows_at_once):
                own = row[a:a + rows_at_once]
                base = shard.offsets[own.min()]
                near = shard.ids(own.min(), own.max() + 1).tobytes()
                ids = [near[4 * (x - base):4 * (y - base)]
                       for x, y in zip(shard.offsets[own], shard.offsets[own + 1], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key[a:a + rows_at_once], mask=own < shard.nulls),
                     pa.array(start + shard.offsets[own]), pa.array(ids, type=pa.binary())],
                    names=["key", "start", "ids"])

    n = max(1, len(files))
    return spark.range(0, len(files), 1, n).mapInArrow(run, "key long, start long, ids binary")


def look_up(spark: SparkSession, manifest: list[dict], keys: list[int]) -> dict[int, list[np.ndarray]]:
    """The ids of every document with one of ``keys``, read from the shards that may hold it."""
    found: dict[int, list[np.ndarray]] = {k: [] for k in keys}
    for entry in manifest:
        near = [k for k in found if entry["first_key"] is not None and entry["first_key"] <= k <= entry["last_key"]]
        if near:
            shard = Shard(entry["file"])
            for k, first, count in zip(near, *shard.find(np.array(near, dtype=np.int64)), strict=True):
                found[k] += [shard.ids(r, r + 1) for r in range(first, first + count)]
    return found
