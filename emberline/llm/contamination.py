"""Benchmark decontamination: find test questions and answers inside documents.

Items and documents are cut into words the same way. One Aho-Corasick automaton
over the items finds, in one pass over a text, every run of ``window``
consecutive item words (an item with fewer is one run). Hits are word positions,
mapped back to character offsets of the original text.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.shared import annotate, stored

#: Bytes of UTF-8 text, where 0-9, A-Z (as a-z) and all non-ASCII bytes stay and the rest parts words.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
               for c in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Memory that the automaton takes for one byte of benchmark text, about.
STATE_BYTES = 64
FOUND = ("struct<n_words:long,n_hit:long,items:array<string>,"
         "hits:array<struct<first:int,last:int,start:int,end:int>>>")
_ARROW = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                    ("hits", pa.list_(pa.struct([(n, pa.int32()) for n in ("first", "last", "start", "end")])))])


def split_words(text: str) -> list[bytes]:
    """Lower-cased (A-Z) words in UTF-8."""
    return text.encode("utf-8", "replace").translate(_PLAIN).split()


def _line(words: list[bytes]) -> str:
    return f" {b' '.join(words).decode('latin-1')} "


class PassageFinder:
    """Finds every place where ``window`` consecutive words of an item stand in a text.

    Any such run of item words holds a whole block of about half its length
    that begins at a multiple of that length. Only these blocks go into the
    automaton, one character of an item each once; where one occurs, the
    words before and after it tell how far the text follows the item.
    """

    def __init__(self, items: list[tuple[str | None, str]], window: int) -> None:
        import ahocorasick

        self.window, self.items = window, []
        block = (window + 1) // 2
        same: dict[bytes, bytes] = {}
        places: dict[str, tuple[int, list[tuple[int, int]]]] = {}
        for name, text in items:
            words = [same.setdefault(w, w) for w in split_words(text)]
            starts, size = (range(0, len(words) - block + 1, block), block) if len(words) >= window else ([0], len(words))
            for at in starts if words else []:
                places.setdefault(_line(words[at:at + size]), (size, []))[1].append((len(self.items), at))
            self.items.append((name, words))
        self.automaton = ahocorasick.Automaton()
        for line, found in places.items():
            self.automaton.add_word(line, found)
        self.any = bool(places)
        if self.any:
            self.automaton.make_automaton()

    def runs(self, words: list[bytes]) -> tuple[set[tuple[int, int]], set[str | None]]:
        """First and last word of each run that follows an item for a whole window, and the names of these items."""
        runs, names, followed = set(), set(), {}
        if not self.any or not words:
            return runs, names
        line = _line(words)
        at = pos = 0
        for end, (size, places) in self.automaton.iter(line):  # ends come in order, so spaces are counted once
            at += line.count(" ", pos, end)
            pos = end
            for item, start in places:
                name, own = self.items[item]
                first, last, shift = at - size, at - 1, at - size - start
                if followed.get((item, shift), -1) >= last:
                    continue
                while first > max(0, shift) and words[first - 1] == own[first - 1 - shift]:
                    first -= 1
                while last + 1 < min(len(words), len(own) + shift) and words[last + 1] == own[last + 1 - shift]:
                    last += 1
                followed[item, shift] = last
                if last - first + 1 >= min(self.window, len(own)):
                    runs.add((first, last))
                    names.add(name)
        return runs, names


def merge_runs(runs: set[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[list[int]] = []
    for first, last in sorted(runs):
        if out and first <= out[-1][1] + 1:
            out[-1][1] = max(out[-1][1], last)
        else:
            out.append([first, last])
    return [(a, b) for a, b in out]


def _search(finder: PassageFinder, text: str | None) -> dict:
    """All hits of one text."""
    words = split_words(text or "")
    runs, names = finder.runs(words)
    hits = []
    if runs:
        places = [m.span() for m in _WORD.finditer(text)]
        hits = [{"first": a, "last": b, "start": places[a][0], "end": places[b][1]} for a, b in merge_runs(runs)]
    return {"n_words": len(words), "n_hit": sum(h["last"] - h["first"] + 1 for h in hits),
            "items": sorted(x for x in names if x is not None), "hits": hits}


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, *, text: str = "text", item: str = "item_id",
                        window: int = 13, result: str = "benchmark", keep: list[str] | None = None,
                        automaton_bytes: int = 512 << 20) -> DataFrame:
    """Add ``result``: a struct of n_words, n_hit (words inside hits), items found, and the hits.

    A hit has its first and last word (from 0) and its character offsets in
    the original text; hits that touch are one. Each Python worker holds the
    automaton, which may take about ``automaton_bytes``; a larger benchmark is
    searched for in several passes, whose hits are united.

    Null texts have no words and no hits. Items without words never match; an
    item with a null id marks words but is not listed; repeated items count once.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c != result]
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col("text").cast("string").alias("text")) \
        .where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, math.ceil(size * STATE_BYTES / automaton_bytes))
    out, before = docs, []
    for k in range(passes):  # every pass but the last also hands on the text
        part = [tuple(r) for r in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k).collect()]

        def make(part=part):
            finder = PassageFinder(part, window)
            return lambda texts: pa.array([_search(finder, t) for t in texts.to_pylist()], type=_ARROW)

        name = result if passes == 1 else f"__found{k}"
        columns = [*keep, *before] if k == passes - 1 else [*dict.fromkeys([*keep, text]), *before]
        out = annotate(out, name, FOUND, make, text, columns)
        if passes > 1:
            before.append(name)
            out = stored(out, "benchmark-hits")
    return out if passes == 1 else _united(out, before, result)


def _united(df: DataFrame, found: list[str], result: str) -> DataFrame:
    """Unite the hits of several passes; hits that overlap or touch are merged."""
    every = F.array_sort(F.flatten(F.array(*[F.col(f"{c}.hits") for c in found])))

    def add(done, hit):
        last = F.try_element_at(done, F.lit(-1))
        longer = F.struct(last["first"].alias("first"), F.greatest(last["last"], hit["last"]).alias("last"),
                          last["start"].alias("start"), F.greatest(last["end"], hit["end"]).alias("end"))
        touches = F.coalesce(hit["first"] <= last["last"] + 1, F.lit(False))
        return F.when(touches, F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(longer))) \
            .otherwise(F.concat(done, F.array(hit)))

    out = df.withColumn("__hits", F.aggregate(every, F.slice(every, 1, 0), add))
    n_hit = F.aggregate("__hits", F.lit(0).cast("long"), lambda n, h: n + h["last"] - h["first"] + 1)
    items = F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(f"{c}.items") for c in found]))))
    return out.withColumn(result, F.struct(F.col(f"{found[0]}.n_words").alias("n_words"), n_hit.alias("n_hit"),
                                           items.alias("items"), F.col("__hits").alias("hits"))).drop("__hits", *found)


def contaminated(found: str = "benchmark", percent: int = 5):
    """True where hits cover at least ``percent`` of a document's words."""
    return (F.col(f"{found}.n_hit") > 0) & (100 * F.col(f"{found}.n_hit") >= percent * F.col(f"{found}.n_words"))
