"""Near-duplicate documents by the overlap of their five-word shingles.

1. Every text is reduced to the distinct hashes of its shingles, and these to
   MinHash samples. Samples are grouped into bands; texts that agree on a band
   are candidates. The samples are also folded into a parity bitmap (odd
   sketch): each sample flips one bit, so the bits in which two bitmaps differ
   tell how many samples differ, most precisely where similarity is high.
2. Texts with the same shingle set are one node from then on. Candidate pairs
   whose bitmaps differ too much are dropped.
3. Full shingle sets confirm the others: first each node with its most similar
   candidate, then all pairs that would still join two groups. Bands that many
   texts share are searched again for links between groups: by longer bitmaps
   and full sets within the band or, in very large bands, among the texts that
   share one of their rarest shingles.
4. Confirmed links are united into components.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.llm.shared import annotate, components, stored

WORDS = 5
BANDS, ROWS = 32, 3
SAMPLES = BANDS * ROWS
BITS = 512
#: A set's long bitmap folds one sample from each of so many ranges of hashes.
RANGES, LONG_BITS = 1024, 2048
#: In a band shared by more texts than this, a text is compared with the first of them and its neighbours only.
NEAR, FAR = 15, 4
#: Nodes of a very large band, or with the same shingle, that are handled together.
PART = 4096
#: Shingles of a band's nodes that one task compares with as many others.
TOGETHER = 4 << 20
#: Counts of shingles are kept for so many values of their lowest bits.
SLOTS = 1 << 18
#: Bitmaps may show a similarity lower by this much than the true one: five standard deviations at 0.75.
MARGIN = 0.22
_RNG = np.random.default_rng(20240229)
_BYTE = _RNG.integers(0, 1 << 64, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE[_SPACE] = 0
_PLACE = _RNG.integers(0, 1 << 64, WORDS, dtype=np.uint64) | np.uint64(1)
_DRAW = _RNG.integers(0, 1 << 64, SAMPLES, dtype=np.uint64) | np.uint64(1)
_STEP = 0x5851F42D4C957F2D
_BACK = pow(_STEP, -1, 1 << 64)
#: Bytes of text hashed at once.
_CHUNK = 2 << 20


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS = {base: _powers(base, 1 << 12) for base in (_STEP, _BACK)}


def _power(base: int, n: int) -> np.ndarray:
    """The first n powers of ``base`` modulo 2**64, remembered up to ``_CHUNK``."""
    if len(_POWERS[base]) < n:
        if n > 2 * _CHUNK:
            return _powers(base, n)
        _POWERS[base] = _powers(base, n)
    return _POWERS[base][:n]


def shingle_hashes(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of several texts, and how many each text has.

    ``data`` holds the texts' UTF-8 bytes one after another, ``edges`` where
    each begins and the last ends. A text of fewer than five words has one
    shingle, a text without words none.
    """
    if not len(data):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(edges) - 1, dtype=np.int64)
    space = _SPACE[data]
    begins = np.empty(len(data), dtype=bool)
    begins[0], begins[1:] = True, space[:-1]
    begins[edges[:-1][edges[:-1] < len(data)]] = True
    starts = np.flatnonzero(begins & ~space)
    per_text = np.diff(np.searchsorted(starts, edges))
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), per_text
    words = _mixed(np.add.reduceat(_BYTE[data] * _power(_STEP, len(data)), starts) * _power(_BACK, len(data))[starts])
    room = np.where(per_text > 0, np.maximum(per_text, WORDS), 0)  # short texts are filled up with a word of their own
    padded = np.full(room.sum() + WORDS - 1, 0x1F123BB5159A55E5, dtype=np.uint64)
    padded[np.arange(len(words)) + np.repeat(np.cumsum(room) - room - np.cumsum(per_text) + per_text, per_text)] = words
    total = room.sum()
    runs = padded[:total] * _PLACE[0]
    for k in range(1, WORDS):
        runs += padded[k:total + k] * _PLACE[k]
    counts = np.where(room > 0, room - WORDS + 1, 0)
    first = np.repeat(np.cumsum(room) - room - np.cumsum(counts) + counts, counts)
    return _mixed(runs[np.arange(counts.sum()) + first]), counts


def _texts(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes and edges of a string column, in parts of about ``_CHUNK`` bytes."""
    column = column.fill_null("").cast(pa.large_string())
    edges = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(edges, edges[at] + _CHUNK, "right")) - 1)
        yield data[edges[at]:edges[to]], edges[at:to + 1] - edges[at]
        at = to


def _sketch(samples: np.ndarray) -> np.ndarray:
    """Parity bitmaps of texts (rows) from their samples (columns), as 64-bit integers."""
    n = len(samples)
    bit = _mixed(samples + np.arange(SAMPLES, dtype=np.uint64)) % np.uint64(BITS)
    flat = bit.astype(np.int64) + BITS * np.arange(n)[:, None]
    odd = (np.bincount(flat.ravel(), minlength=n * BITS) & 1).astype(np.uint8)
    return np.packbits(odd.reshape(n, BITS), axis=1).view(np.int64)


def _long_sketch(hashes: np.ndarray) -> bytes:
    """A longer parity bitmap of one set of sorted hashes, from the smallest hash in each of ``RANGES`` ranges."""
    place = hashes // np.uint64((1 << 64) // RANGES)
    samples = hashes[np.append(True, place[1:] != place[:-1])]
    odd = np.bincount((_mixed(samples) % np.uint64(LONG_BITS)).astype(np.int64), minlength=LONG_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def long_bits_allowed(x: np.ndarray, y: np.ndarray, least: float) -> np.ndarray:
    """In how many bits the long bitmaps of sets of ``x`` and ``y`` shingles may differ at similarity ``least``.

    The mean plus five standard deviations. A range whose smallest hashes
    differ flips two bits, or one if only one of the sets has a hash there.
    """
    union = (x + y) / (1 + least)
    filled = -np.expm1(-union / RANGES)
    differ = RANGES * filled * (1 - least) * (1 - np.expm1(-(x + y) / 2 / RANGES))
    fresh = np.exp(-2 * differ / LONG_BITS)  # the share of flips that meet no other one
    spread = 4 * RANGES * (filled * fresh) ** 2 * least * (1 - least) + differ ** 2 / LONG_BITS
    return LONG_BITS / 2 * (1 - fresh) + 5 * np.sqrt(spread) + 1


_SIGNATURE = pa.struct([("n", pa.int64()), ("id", pa.binary()), ("long_sketch", pa.binary()),
                        ("bands", pa.list_(pa.int64())), ("sketch", pa.list_(pa.int64()))])
_SIGNATURE_TYPE = "struct<n:long,id:binary,long_sketch:binary,bands:array<long>,sketch:array<long>>"


def _signatures(column: pa.Array) -> pa.Array:
    """Per text: number of distinct shingles, an id of the set, band keys and parity bitmaps (null without words)."""
    sizes, ids, long_sketches, bands, sketches = [], [], [], [], []
    for data, edges in _texts(column):
        hashes, counts = shingle_hashes(data, edges)
        ends = np.cumsum(counts)
        for a, b in zip(ends - counts, ends, strict=True):
            own = np.unique(hashes[a:b])
            sizes.append(len(own))
            ids.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None)
            long_sketches.append(_long_sketch(own) if len(own) else None)
        some = np.flatnonzero(counts)
        samples = np.empty((SAMPLES, len(some)), dtype=np.uint64)
        buffer = np.empty_like(hashes)
        for k in range(SAMPLES if len(some) else 0):
            np.bitwise_xor(hashes, _DRAW[k] >> np.uint64(1), out=buffer)
            np.minimum.reduceat(np.multiply(buffer, _DRAW[k], out=buffer), (ends - counts)[some], out=samples[k])
        keys = np.zeros((BANDS, len(some)), dtype=np.uint64)
        for k in range(SAMPLES):
            keys[k // ROWS] = _mixed(keys[k // ROWS] + samples[k] + np.uint64(k + 1))
        band, sketch = np.full(len(counts), None, dtype=object), np.full(len(counts), None, dtype=object)
        if len(some):
            band[some] = [*keys.T.astype(np.int64)]
            sketch[some] = [*_sketch(samples.T)]
        bands += [*band]
        sketches += [*sketch]
    return pa.StructArray.from_arrays(
        [pa.array(sizes, type=pa.int64()), pa.array(ids, type=pa.binary()), pa.array(long_sketches, type=pa.binary()),
         pa.array(bands, type=pa.list_(pa.int64())), pa.array(sketches, type=pa.list_(pa.int64()))],
        fields=list(_SIGNATURE))


def _sets(column: pa.Array) -> pa.Array:
    """Per text: its distinct shingle hashes, sorted, as bytes."""
    out = []
    for data, edges in _texts(column):
        hashes, counts = shingle_hashes(data, edges)
        ends = np.cumsum(counts)
        out += [np.unique(hashes[a:b]).tobytes() for a, b in zip(ends - counts, ends, strict=True)]
    return pa.array(out, type=pa.binary())


def _differing_bits(least: float) -> int:
    """How many bits of two bitmaps differ on average at similarity ``least``."""
    return math.ceil(BITS / 2 * (1 - math.exp(-4 * SAMPLES * (1 - least) / BITS)))


def _turned(column: str) -> Column:
    """Node numbers in an order of their band's own; applied twice it gives the numbers back."""
    return F.col(column).bitwiseXOR(F.shiftrightunsigned("band", 1))


def band_members(nodes: DataFrame) -> DataFrame:
    """The nodes of every band that two or more share, with the band's size ``n`` and one node drawn for it.

    Large bands are dealt into parts of about ``PART`` nodes.
    """
    rows = nodes.select("node", F.posexplode("bands").alias("place", "band"), "bands") \
        .select("node", "band", F.col("bands")[F.pmod(F.col("place") + 1, F.lit(BANDS))].alias("next"))
    shared = stored(rows.groupBy("band").agg(F.count("*").alias("n"), F.min(_turned("node")).alias("first"))
                    .where("n > 1").withColumn("first", _turned("first")), "shared-bands")
    part = F.pmod(F.xxhash64("node", "band"), F.ceil(F.col("n") / PART))
    return stored(rows.join(shared, "band").withColumn("part", part), "band-members")


def candidate_pairs(members: DataFrame, nodes: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b, bits, small), a < b, that share a band and whose bitmaps differ in few bits.

    A band shared by up to ``NEAR`` + 1 nodes gives all pairs, marked as ``small``. In a larger one
    each node meets its ``FAR`` neighbours in an order that puts nodes agreeing
    on the next band side by side, and the node drawn for the band: large
    groups are mostly alike throughout. ``links_apart`` and
    ``pairs_by_shingle`` find what this leaves.
    """
    sketched = members.join(nodes.select("node", "sketch"), "node")
    window = Window.partitionBy("band", "part").orderBy("next", _turned("node")).rowsBetween(-NEAR, -1)
    near = sketched.withColumn("before", F.collect_list(F.struct("node", "sketch")).over(window))
    last = F.slice("before", F.greatest(F.lit(1), F.size("before") - FAR + 1), F.lit(FAR))
    small = F.col("n") <= NEAR + 1
    pairs = near.select("node", "sketch", small.alias("small"), F.explode(F.when(small, F.col("before")).otherwise(last))
                        .alias("other")) \
        .select("node", "sketch", "small", F.col("other.node").alias("other"), F.col("other.sketch").alias("other_sketch"))
    stars = sketched.where((F.col("n") > NEAR + 1) & (F.col("first") != F.col("node"))) \
        .select("node", "sketch", "first").distinct() \
        .join(nodes.select(F.col("node").alias("first"), F.col("sketch").alias("other_sketch")), "first") \
        .select("node", "sketch", F.lit(False).alias("small"), F.col("first").alias("other"), "other_sketch")
    return (pairs.unionByName(stars).withColumn("bits", _bits_between("sketch", "other_sketch"))
            .where(F.col("bits") <= _differing_bits(least))
            .groupBy(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b"))
            .agg(F.min("bits").alias("bits"), F.max("small").alias("small")))


def _bits_between(x: str, y: str) -> Column:
    """In how many bits two bitmaps differ."""
    differ: Column = F.lit(0)
    for k in range(BITS // 64):
        differ = differ + F.bit_count(F.col(x)[k].bitwiseXOR(F.col(y)[k]))
    return differ


def links_between_groups(part: pa.Table, percent: int) -> pa.Table:
    """Links (a, b) that unite the groups of a band's nodes, each confirmed on full sets.

    Every node outside the largest group meets all nodes of other groups whose
    long bitmaps are near, the nearest first. Groups united by a link count as
    one from then on, so there are fewer links than groups.
    """
    node, group, n, dealt = (part[c].to_numpy() for c in ("node", "component", "n", "dealt"))
    sets = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in part["shingles"]]
    sketch = np.frombuffer(b"".join(part["long_sketch"].to_pylist()), dtype=np.uint64).reshape(len(node), -1)
    _, label, sizes = np.unique(group, return_inverse=True, return_counts=True)
    once = part["i"][0] == part["j"][0]
    links = []
    for x in np.flatnonzero(label != sizes.argmax()):
        differ = np.bitwise_count(sketch[x] ^ sketch).sum(1, dtype=np.int64)
        left = np.flatnonzero((label != label[x]) & (differ <= long_bits_allowed(n[x], n, percent / 100))
                              & (once | (dealt != dealt[x])))
        left, step = left[np.argsort(differ[left], kind="stable")], 1
        while len(left):
            some, left = left[:step], left[step:]
            other = np.concatenate([sets[y] for y in some])
            found = sets[x][np.minimum(np.searchsorted(sets[x], other), n[x] - 1)] == other
            common = np.add.reduceat(found.astype(np.int64), np.cumsum(n[some]) - n[some])
            for y in some[100 * common >= percent * (n[x] + n[some] - common)]:
                if label[y] != label[x]:
                    links.append((node[x], node[y]))
                    label[label == label[y]] = label[x]
            left, step = left[label[left] != label[x]], 4 * step
    pairs = np.array(links, dtype=np.int64).reshape(-1, 2)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def links_apart(members: DataFrame, own: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Confirmed links (a, b) that unite different groups in bands of up to ``PART`` nodes.

    ``own`` has every node's set size, long bitmap and group. A band is dealt
    into parts of about ``TOGETHER`` shingles, and every part meets every
    other, so memory stays bounded when the texts are long.
    """
    large = stored(members.where((F.col("n") > NEAR + 1) & (F.col("n") <= PART)).select("band", "node")
                   .join(own.select("node", "component", "n"), "node"), "large-bands")
    mixed = large.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y"),
                                      F.ceil(F.sum("n") / TOGETHER).alias("parts")).where("x <> y")
    rows = stored(large.join(mixed, "band").select("band", "node", "component", "n", "parts"), "mixed-bands")
    sets = sets_of(rows.select("node").distinct()).join(own.select("node", "long_sketch"), "node")
    dealt = rows.withColumn("dealt", F.pmod(F.xxhash64("node", "band"), "parts")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))) \
        .withColumn("i", F.least("dealt", "other")).withColumn("j", F.greatest("dealt", "other"))
    return stored(dealt.join(sets, "node").groupBy("band", "i", "j")
                  .applyInArrow(lambda part: links_between_groups(part, percent), "a long, b long"), "links-apart")


def wide_nodes(members: DataFrame, own: DataFrame) -> DataFrame:
    """The nodes of all bands of more than ``PART`` nodes that hold several groups."""
    wide = members.where(F.col("n") > PART).select("band", "node").join(own.select("node", "component"), "node")
    mixed = wide.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    return stored(wide.join(mixed, "band").select("node").distinct(), "wide-nodes")


def rarest_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of every set, enough that sets overlapping by ``percent`` share one of them.

    Returns rows (node, size, shingle, rest); ``rest`` counts the set's
    shingles from this one on, rarest first. All sets follow one order, by the
    count of a shingle's slot and then the shingle itself: slots that several
    shingles share make the search slower but miss nothing.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, dtype=np.int64)
        for batch in batches:
            for x in batch.column(0):
                np.add.at(total, np.frombuffer(x.as_buffer(), dtype=np.uint64) % np.uint64(SLOTS), 1)
        slot = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(total[slot])], names=["slot", "n"])

    counted = (sets.select("shingles").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
               .toArrow())
    counts = np.zeros(SLOTS, dtype=np.int64)
    counts[counted["slot"].to_numpy()] = counted["n"].to_numpy()

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, shingles in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                x = np.frombuffer(shingles.as_buffer(), dtype=np.uint64)
                n = len(x)
                first = np.lexsort((x, counts[x % np.uint64(SLOTS)]))[:n + 1 + -percent * n // 100]
                k = len(first)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(k, node)), pa.array(np.full(k, n)), pa.array(x[first].view(np.int64)),
                     pa.array(n - np.arange(k))], names=["node", "size", "shingle", "rest"])

    return sets.select("node", "shingles").mapInArrow(rarest, "node long, size long, shingle long, rest long")


def pairs_by_shingle(sets: DataFrame, own: DataFrame, percent: int, least: float) -> DataFrame:
    """Pairs (a, b) of different groups that can overlap by ``percent``, found from a rare shingle they share.

    Nodes outside a shingle's largest group meet all others. Both sides are
    dealt into parts, and every part meets every other, so a shingle that very
    many nodes share takes several tasks. The first shingle that two sets share
    tells how much they can have in common: what follows it in the shorter one.
    """
    rare = stored(rarest_shingles(sets, percent).join(own.select("node", "component", "sketch"), "node"), "rare-shingles")
    groups = rare.groupBy("shingle", "component").agg(F.count("*").alias("n"))
    mixed = stored(groups.groupBy("shingle").agg(F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("most"))
                   .where("n > most.n")
                   .select("shingle", F.col("most.component").alias("main"), F.ceil(F.col("n") / PART).alias("parts"),
                           F.ceil((F.col("n") - F.col("most.n")) / PART).alias("outside_parts")), "mixed-shingles")
    dealt = stored(rare.join(mixed, "shingle").withColumn("hash", F.xxhash64("node", "shingle")), "dealt-shingles")

    def side(name: str, own_part: str, own_parts: str, other_part: str, other_parts: str) -> DataFrame:
        return dealt.select("shingle", F.pmod("hash", own_parts).alias(own_part),
                            F.explode(F.sequence(F.lit(0).cast("long"), F.col(other_parts) - 1)).alias(other_part),
                            *[F.col(c).alias(f"{name}_{c}") for c in ("node", "component", "main", "size", "rest", "sketch")])

    x = side("x", "i", "outside_parts", "j", "parts").where("x_component <> x_main")
    y = side("y", "j", "parts", "i", "outside_parts")
    same = [x[c] == y[c] for c in ("shingle", "i", "j")]
    fits = (F.col("x_component") != F.col("y_component")) \
        & ((F.col("y_component") == F.col("y_main")) | (F.col("x_node") < F.col("y_node"))) \
        & ((100 + percent) * F.least("x_rest", "y_rest") >= percent * (F.col("x_size") + F.col("y_size"))) \
        & (_bits_between("x_sketch", "y_sketch") <= _differing_bits(least))
    return x.join(y, same[0] & same[1] & same[2] & fits) \
        .select(F.least("x_node", "y_node").alias("a"), F.greatest("x_node", "y_node").alias("b")).distinct()


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets overlap by ``percent`` of their union at least."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3), strict=True):
                x, y = (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in (left, right))
                both = np.concatenate([x, y])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    joined = (pairs.select("a", "b").join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
              .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b").select("a", "b", "x", "y"))
    return stored(joined.mapInArrow(run, "a long, b long"), "confirmed-links")


def near_copies(docs: DataFrame, *, key: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` of their union or more.

    Returns one row per row of ``docs``: the key, ``text_hash`` (64 bits of the
    whole text), ``n_shingles``, ``component`` (the smallest key of the group)
    and ``kept``, true for one document of each group (rows that repeat both
    its key and its text are also true). Words are parted by ASCII white space
    and A-Z count as a-z. Texts without words, and null texts, are alone. Null
    keys count as larger than any other.
    """
    source = docs.select(F.col(f"`{key}`").alias("key"), F.xxhash64(F.col(f"`{text}`").cast("string")).alias("text_hash"),
                         F.col(f"`{text}`").cast("string").alias("text"))
    rows = stored(annotate(source, "s", _SIGNATURE_TYPE, lambda: _signatures, "text", ["key", "text_hash"])
                  .select("key", "text_hash", "s.*").withColumn("row", F.monotonically_increasing_id()), "signatures")
    sets = stored(rows.where("id is not null").groupBy("id")
                  .agg(F.min("row").alias("node"), F.count("*").alias("copies")), "shingle-sets")
    nodes = stored(rows.join(sets.select(F.col("node").alias("row")), "row", "left_semi")
                   .select(F.col("row").alias("node"), "key", "text_hash", "n", "bands", "sketch", "long_sketch"), "nodes")
    members = band_members(nodes)
    least = percent / 100 - MARGIN
    pairs = stored(candidate_pairs(members, nodes, least), "candidates")

    def sets_of(some: DataFrame) -> DataFrame:
        """Shingle sets of some nodes, computed from the text: sets of all texts would be as large as these."""
        wanted = some.join(nodes, "node").select("node", F.col("key").alias("k"), F.col("text_hash").alias("h"))
        found = source.join(wanted, F.col("key").eqNullSafe(F.col("k")) & (F.col("text_hash") == F.col("h")))
        return stored(annotate(found, "shingles", "binary", lambda: _sets, "text", ["node"])
                      .groupBy("node").agg(F.first("shingles").alias("shingles")), "shingles")

    def ends(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()

    best = pairs.groupBy("b").agg(F.min_by("a", "bits").alias("a"))
    links = confirmed(best, sets_of(ends(best)), percent)
    groups = components(links)
    own = stored(nodes.join(groups, "node", "left")
                 .select("node", "n", "sketch", "long_sketch", F.coalesce("component", "node").alias("component")),
                 "node-groups")
    links = links.unionByName(links_apart(members, own, sets_of, percent))
    more = pairs.where("small").select("a", "b")  # of larger bands, all links that matter are known now
    wide = wide_nodes(members, own)
    if not wide.isEmpty():
        more = more.unionByName(pairs_by_shingle(sets_of(wide), own, percent, least)).distinct()
    a, b = (groups.select(F.col("node").alias(x), F.col("component").alias(f"c{x}")) for x in "ab")
    apart = stored(more.join(a, "a", "left").join(b, "b", "left")
                   .where(F.coalesce("ca", "a") != F.coalesce("cb", "b")).select("a", "b")
                   .join(best, ["a", "b"], "left_anti"), "pairs-apart")
    groups = components(links.unionByName(confirmed(apart, sets_of(ends(apart)), percent)))

    # Sets with several rows or links get their group's first document; all others are their own.
    several = stored(sets.join(groups, "node", "left").where("copies > 1 or component is not null")
                     .select("id", F.coalesce("component", "node").alias("component")), "groups")
    order = F.struct(F.col("key").isNull(), "key", "text_hash")
    members = rows.select("id", "key", "text_hash").join(several, "id")
    first = stored(members.groupBy("component").agg(F.min(order).alias("first")), "first-documents")
    named = stored(several.join(first, "component").select("id", "first"), "named-groups")
    out = rows.join(named, "id", "left")
    alone = F.col("first").isNull()
    return out.select(F.col("key").alias(key), "text_hash", F.col("n").alias("n_shingles"),
                      F.when(alone, F.col("key")).otherwise(F.col("first.key")).alias("component"),
                      (alone | (F.col("key").eqNullSafe(F.col("first.key"))
                                & (F.col("text_hash") == F.col("first.text_hash")))).alias("kept"))


def drop_near_copies(docs: DataFrame, *, key: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: one document of each group stays, unchanged."""
    kept = stored(near_copies(docs, key=key, text=text, percent=percent).where("kept")
                  .groupBy(F.col(key).alias("__key"), F.col("text_hash").alias("__text"))
                  .agg(F.count("*").alias("copies")), "kept-documents")
    text_hash = F.xxhash64(F.col(f"`{text}`").cast("string"))
    out = docs.join(kept, F.col(f"`{key}`").eqNullSafe(F.col("__key")) & (text_hash == F.col("__text")), "left_semi")
    if not kept.where("copies > 1").isEmpty():  # rows that repeat a kept one
        out = out.withColumn("__text", text_hash).dropDuplicates([key, "__text"]).drop("__text")
    return out
