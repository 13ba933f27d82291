"""Licence notices in texts, found through an index of rare words and their positions.

Each template is a notice with a key phrase that must stand word for word. How
many documents hold a licence word tells how telling it is. The two rarest
words of every key phrase make up the index. A text's places of these words,
moved back by their position in the phrase, are intersected: what remains are
the starts where both fit. There the whole key phrase is verified, and the rest
of the notice around it is compared word by word.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Notice:
    """A licence notice: its label, all its words, and the phrase among them that must be there."""

    label: str
    text: str
    phrase: str


NOTICES = (
    Notice("mit", "released under the mit license", "mit license"),
    Notice("apache", "licensed under the apache license version 2 0", "apache license"),
    Notice("gpl", "this work is licensed under the gnu general public license version 3", "general public license"),
    Notice("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    Notice("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           "redistribution and use in source and binary forms"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Notice("reserved", "all rights reserved", "all rights reserved"),
)
_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _positions(places: str, word: str, offset: int) -> Column:
    """Where a phrase would start for ``word`` to stand at its place in it."""
    return F.transform(F.filter(places, lambda p: p["word"] == word), lambda p: p["at"] - offset)


def document_words(docs: DataFrame, text: str) -> DataFrame:
    """Add ``__words``: the lower-case words of whole texts, parted by ASCII signs and white space."""
    # Lower-casing turns the Kelvin sign, which is no ASCII letter, into a k.
    lower = F.lower(F.replace(F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")), F.lit("K"), F.lit("å")))
    return docs.withColumn("__split", F.split(lower, _GAP)) \
        .withColumn("__words", F.slice("__split", F.when(F.col("__split")[0] == "", 2).otherwise(1), F.size("__split"))) \
        .withColumn("__words", F.when(F.element_at(F.concat(F.array(F.lit("-")), "__words"), -1) == "",
                                      F.slice("__words", F.lit(1), F.size("__words") - 1)).otherwise(F.col("__words"))) \
        .drop("__split")


def word_rarity(docs: DataFrame, text: str, notices: tuple[Notice, ...]) -> dict[str, float]:
    """Inverse document frequency of every key-phrase word, over all documents."""
    words = sorted({w for n in notices for w in n.phrase.split()})
    held = document_words(docs.select(text), text) \
        .select(F.array_distinct(F.filter("__words", lambda w: w.isin(words))).alias("held"))
    counts = held.select(F.explode(F.when(F.size("held") > 0, F.concat("held", F.array(F.lit(""))))
                                   .otherwise(F.array(F.lit(""))))).groupBy("col").count().collect()
    n = {r["col"]: r["count"] for r in counts}
    return {w: math.log((1 + n.get("", 0)) / (1 + n.get(w, 0))) for w in words}


def find_licenses(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES, *, text: str = "text",
                  result: str = "licenses", keep: list[str] | None = None) -> DataFrame:
    """Add ``result``: a struct of n_words and places, an array of (label, start, length, score) by start.

    ``start`` is the word, from 0, where a notice's key phrase begins,
    ``length`` the phrase's words, and ``score`` the share of the notice's words
    that stand around it as in the template. Null and empty texts have no words
    and no places. An existing column named ``result`` is replaced.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c != result]
    rarity = word_rarity(docs, text, notices)
    index = {}
    for notice in notices:
        phrase = notice.phrase.split()
        index[notice] = sorted(range(len(phrase)), key=lambda i, p=phrase: (-rarity[p[i]], i))[:2]
    indexed = sorted({n.phrase.split()[i] for n, places in index.items() for i in places})
    rows = document_words(docs.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text}`").alias("__text")), "__text") \
        .withColumn("__places", F.filter(F.transform("__words", lambda w, i: F.when(
            w.isin(indexed), F.struct(w.alias("word"), i.alias("at")))), lambda p: p.isNotNull()))

    def places(notice: Notice) -> Column:
        phrase, whole = notice.phrase.split(), notice.text.split()
        before = next(i for i in range(len(whole)) if whole[i:i + len(phrase)] == phrase)
        starts = reduce(F.array_intersect, [_positions("__places", phrase[i], i) for i in index[notice]])
        starts = F.filter(starts, lambda s: (s >= 0) & (
            F.slice("__words", F.greatest(s, F.lit(0)) + 1, F.lit(len(phrase))) == F.array(*map(F.lit, phrase))))

        def share(start: Column) -> Column:
            fits = [F.coalesce(F.get("__words", start + i - before) == w, F.lit(False)).cast("int")
                    for i, w in enumerate(whole)]
            return reduce(Column.__add__, fits) / F.lit(float(len(whole)))

        return F.transform(starts, lambda s: F.struct(s.alias("start"), F.lit(notice.label).alias("label"),
                                                      F.lit(len(phrase)).alias("length"), share(s).alias("score")))

    # Most texts hold no indexed word: they skip the search.
    found = F.array_sort(F.concat(*map(places, notices)))
    none = F.slice(found, 1, 0)
    return rows.select(*[F.col(f"`{c}`") for c in keep], F.struct(
        F.size("__words").cast("long").alias("n_words"),
        F.when(F.size("__places") > 0, found).otherwise(none).alias("places")).alias(result))
