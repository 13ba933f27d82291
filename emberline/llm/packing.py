"""Pack documents into training sequences of a fixed number of tokens.

Documents are placed one after another by the sum-of-squares rule: of all
fill levels that still have room, take the one whose choice leaves the
smallest sum of squared counts of partly filled windows per level. That keeps
the levels varied, so most later documents find a window they fill exactly.
Every task packs the documents of its own input partition and needs no
shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from emberline.llm.shared import blocks
from emberline.llm.tokenizing import encoder

Piece = tuple[int, int, bytes]  # row in ``_Packer.keys``, first id within the document, ids


class LevelArray:
    """Partly filled windows by fill level, and the level that a piece should go to."""

    def __init__(self, size: int):
        self.size = size
        self.counts = np.zeros(size + 1, dtype=np.int64)
        self.windows: dict[int, list[list[Piece]]] = {}

    def choose(self, length: int) -> int:
        """The level to place ``length`` tokens on (0: a new window); of equal choices the fullest."""
        room = self.size - length
        growth = 2 * self.counts[length:] + 1          # a window arrives on level + length,
        growth[room] = 0                               # unless it is full and leaves the array,
        growth[1:] += 1 - 2 * self.counts[1:room + 1]  # and one leaves its own level
        growth[1:][self.counts[1:room + 1] == 0] = np.iinfo(np.int64).max
        return room - int(np.argmin(growth[::-1]))

    def place(self, piece: Piece) -> list[Piece] | None:
        """Put a piece into a window; returns the window if that fills it."""
        length = len(piece[2]) // 4
        level = self.choose(length)
        window = []
        if level:
            window = self.windows[level].pop()
            self.counts[level] -= 1
        window.append(piece)
        if level + length == self.size:
            return window
        self.windows.setdefault(level + length, []).append(window)
        self.counts[level + length] += 1
        return None

    def rest(self) -> list[list[Piece]]:
        """The windows still open, the fullest first."""
        return [w for level in sorted(self.windows, reverse=True) for w in self.windows[level]]


def _length(window: list[Piece]) -> int:
    return sum(len(ids) for _, _, ids in window) // 4


def _cut(piece: Piece, length: int) -> tuple[Piece, Piece]:
    key, start, ids = piece
    return (key, start, ids[:4 * length]), (key, start + length, ids[4 * length:])


def close(windows: list[list[Piece]], size: int) -> Iterator[list[Piece]]:
    """Fill the open windows from the emptiest ones, cutting pieces where needed.

    What remains at the very end is cut into sequences whose lengths are
    powers of two, which need no padding.
    """
    first, last = 0, len(windows) - 1
    while first < last:
        window = windows[first]
        room = size - _length(window)
        while room and first < last:
            piece = windows[last].pop()
            if len(piece[2]) // 4 > room:
                piece, left = _cut(piece, room)
                windows[last].append(left)
            window.append(piece)
            room -= len(piece[2]) // 4
            if not windows[last]:
                last -= 1
        if room:
            break
        yield window
        first += 1
    rest = windows[first] if first <= last else []
    while rest:
        room = 1 << (_length(rest).bit_length() - 1)
        part = []
        while room:
            piece = rest.pop(0)
            if len(piece[2]) // 4 > room:
                piece, left = _cut(piece, room)
                rest.insert(0, left)
            part.append(piece)
            room -= len(piece[2]) // 4
        yield part


def pack_documents(docs: DataFrame, tokenizer: str, *, key: str = "doc_id", text: str = "text",
                   size: int = 2048, end_id: int = 1, plain_text: bool = False) -> DataFrame:
    """Pack all token ids of ``docs`` into sequences of at most ``size`` tokens.

    Returns one row per piece of a document: the key, ``start`` (ids of the
    document before the piece), ``doc_tokens`` (all its ids), ``sequence_id``,
    ``offset`` within the sequence, and ``ids`` as little-endian unsigned
    32-bit integers. Every document ends with ``end_id``; a null or empty text
    is that id alone. Documents longer than a sequence are cut. Rows with null
    or repeated keys are packed like any other. With ``plain_text`` the strings
    of special tokens count as text.
    """
    source = docs.select(F.col(f"`{key}`").alias("__key"), F.col(f"`{text}`").cast("string").alias("__text"))
    kind = source.schema["__key"].dataType
    rest = _parse_datatype_string("start long, doc_tokens long, sequence_id long, offset long, ids binary")
    schema = StructType().add(key, kind)
    for field in rest:
        schema.add(field)
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, plain_text).encode
        levels = LevelArray(size)
        keys: dict[int, tuple] = {}  # of documents with pieces in open windows
        sequence = TaskContext.get().partitionId() << 36
        rows: list[tuple] = []

        def emit(window: list[Piece]) -> None:
            nonlocal sequence
            offset = 0
            for row, start, ids in window:
                name, total = keys[row]
                rows.append((name, start, total, sequence, offset, ids))
                offset += len(ids) // 4
            sequence += 1

        def taken() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True))
            rows.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], type=key_type), *[pa.array(c, type=pa.int64()) for c in columns[1:5]],
                 pa.array(columns[5], type=pa.binary())], names=schema.names)

        row, key_type = 0, pa.null()
        for batch in batches:
            key_type, at = batch.column(0).type, 0
            for part in blocks(batch.column(1)):
                names = batch.column(0).slice(at, len(part)).to_pylist()
                at += len(part)
                for name, text in zip(names, part.to_pylist(), strict=True):
                    ids = encode(text or "") + end
                    total = len(ids) // 4
                    keys[row] = (name, total)
                    whole = total - total % size
                    for start in range(0, whole, size):
                        emit([(row, start, ids[4 * start:4 * (start + size)])])
                    if total > whole and (full := levels.place((row, whole, ids[4 * whole:]))):
                        emit(full)
                    row += 1
                if rows:
                    yield taken()
            open_rows = {p[0] for w in levels.rest() for p in w}
            keys = {r: keys[r] for r in open_rows}
        for window in close(levels.rest(), size):
            emit(window)
        if rows:
            yield taken()

    return source.mapInArrow(run, schema)
