"""Personal data in texts: known forms, and identifiers found by the words that lead up to them.

E-mail addresses, IP addresses, payment cards and phone numbers have forms
that patterns state. Other identifiers (passwords, tokens, account numbers)
have none, but they follow typical words. Those are learned from the corpus:
secrets of a recognisable form and the known forms are the seeds, the text
before a seed is a candidate pattern, and pattern and identifier scores are computed from each
other in rounds over the graph of which pattern precedes which identifier.
Patterns that mostly lead to identifiers then mark new ones.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.llm.shared import annotate, stored

KINDS = ("email", "ip", "card", "phone")
LEARNED = "secret"
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
#: What an identifier may look like: 6 or more letters, digits, - or _, with a digit.
_IDENTIFIER = re.compile(r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])[A-Za-z0-9_-]{6,}")
#: Without a digit it looks like any word, and must follow a colon or an equals sign.
_WORD = re.compile(r"[:=][\s\"']{0,3}([A-Za-z_-]{6,})(?![A-Za-z0-9_-])")
_LETTER = re.compile(r"[A-Za-z]")
#: Up to this length, identifiers with digits and letters are told from other text by their form.
_TYPICAL = 200
#: Seeds: cloud access key ids, and runs of 16 or more hexadecimal digits.
_SEED = re.compile(r"AKIA[A-Z0-9]{16}|[0-9a-f]{16,}|[0-9A-F]{16,}")
#: The pattern before an identifier: the last word there, with any signs that join the two.
_LEAD = re.compile(r"[^\W\d_]{2,40}[\s:=\"'#(\[]*$")
_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
_HINT = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("pattern", pa.string()), ("identifier", pa.string()),
                   ("seed", pa.bool_()), ("form", pa.string())])
_FOUND = pa.struct([("spans", pa.list_(_SPAN)), ("hints", pa.list_(_HINT))])
_FOUND_TYPE = ("struct<spans:array<struct<kind:string,start:int,end:int>>,"
               "hints:array<struct<start:int,end:int,pattern:string,identifier:string,seed:boolean,form:string>>>")


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    twice = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in twice)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of addresses, found from their @ signs, so that long texts without one cost nothing."""
    at = 0
    while (sign := text.find("@", at)) >= 0:
        start = sign
        while start > at and text[start - 1] in _LOCAL:
            start -= 1
        found = _EMAIL.match(text, start)
        if found:
            yield found.span()
        at = found.end() if found else sign + 1


def known_forms(text: str) -> list[tuple[str, int, int]]:
    """E-mail and IP addresses, cards and phone numbers: (kind, start, end), by kind and place."""
    spans = [("email", *span) for span in _emails(text)]
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(p) <= 3 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in m[0].split("."))):
                spans.append(("ip", *m.span()))
        for m in _CARD.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append(("card", *m.span()))
        if "+" in text:
            for m in _PHONE.finditer(text):
                if 9 <= sum(map(str.isdigit, m[0])) <= 15:
                    spans.append(("phone", *m.span()))
    return spans


def _hints(text: str, spans: list[tuple[str, int, int]]) -> list[dict]:
    """Places that look like identifiers, with the pattern before each.

    Their form is ``known`` (a known form, here as a seed only), ``mixed``
    (digits and letters) or ``plain`` (digits alone, letters alone, very long).
    """
    def hint(start: int, end: int, form: str, seed: bool) -> dict:
        lead = _LEAD.search(text, max(0, start - 60), start)
        return {"start": start, "end": end, "identifier": text[start:end], "form": form, "seed": seed,
                "pattern": re.sub(r"\s+", " ", lead[0].lower()) if lead else None}

    out = [hint(start, end, "known", True) for _, start, end in spans]
    places = [m.span() for m in _IDENTIFIER.finditer(text)] if _DIGIT.search(text) else []
    places += [m.span(1) for m in _WORD.finditer(text)]
    for start, end in places:
        if not any(a < end and start < b for _, a, b in spans):
            found = text[start:end]
            mixed = end - start <= _TYPICAL and bool(_DIGIT.search(found) and _LETTER.search(found))
            out.append(hint(start, end, "mixed" if mixed else "plain", mixed and bool(_SEED.fullmatch(found))))
    return out


def _find() -> Callable[[pa.Array], pa.Array]:
    def one(text: str | None) -> dict:
        spans = known_forms(text or "")
        return {"spans": [dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans],
                "hints": _hints(text or "", spans)}
    return lambda texts: pa.array([one(t) for t in texts.to_pylist()], type=_FOUND)


def score_patterns(hints: DataFrame, rounds: int = 3, prior: float = 2.0) -> DataFrame:
    """Confidence (0 to 1) of every pattern, from rows (pattern, identifier, seed).

    A seed's score is 1. In every round a pattern scores the sum of its
    identifiers' scores over their number plus ``prior``, and any other
    identifier the score of its best pattern. Each pair counts once, so neither
    a repeated document nor a frequent pattern adds weight.
    """
    links = stored(hints.where("pattern is not null").groupBy("pattern", "identifier")
                   .agg(F.max("seed").alias("seed")), "pattern-links")
    scored = links.withColumn("score", F.col("seed").cast("double"))
    for k in range(rounds):
        patterns = stored(scored.groupBy("pattern").agg((F.sum("score") / (F.count("*") + prior)).alias("confidence"),
                                                        F.count("*").alias("identifiers")), "patterns")
        if k < rounds - 1:
            best = stored(links.join(patterns, "pattern").groupBy("identifier")
                          .agg(F.max("confidence").alias("best")), "identifiers")
            scored = links.join(best, "identifier").withColumn("score", F.when(F.col("seed"), 1.0).otherwise(F.col("best")))
    return patterns


def find_private_data(docs: DataFrame, *, text: str = "text", result: str = "private", keep: list[str] | None = None,
                      confidence: float = 0.5) -> DataFrame:
    """Add ``result``: an array of spans (kind, start, end), in code points of the whole text, end exclusive.

    Known forms come first, by kind and place, then what the learned patterns
    and seeds mark, as kind ``secret``. Spans of kind ``secret`` never overlap
    known forms. Null and empty texts have no spans.

    A pattern is trusted for all identifiers if it mostly leads to seeds and
    identifiers among everything that follows it; for those of mixed digits and
    letters it is enough that it does so among their like.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c != result]
    found = stored(annotate(docs, "__found", _FOUND_TYPE, _find, text, keep)
                   .withColumn("__row", F.monotonically_increasing_id()), "private-data")
    hints = found.where(F.size("__found.hints") > 0).select("__row", F.explode("__found.hints").alias("h")) \
        .select("__row", "h.*")
    mixed = F.col("form") == "mixed"
    trusted = stored(score_patterns(hints).withColumn("all", F.lit(True))
                     .unionByName(score_patterns(hints.where(mixed)).withColumn("all", F.lit(False)))
                     .where(F.col("confidence") >= confidence).groupBy("pattern").agg(F.max("all").alias("all")),
                     "trusted-patterns")
    marked = (hints.where("form <> 'known'").join(trusted, "pattern", "left")
              .where(F.col("seed") | F.col("all") | (mixed & F.col("all").isNotNull())).groupBy("__row")
              .agg(F.array_sort(F.collect_list(F.struct(F.lit(LEARNED).alias("kind"), "start", "end"))).alias("__more")))
    spans = F.col("__found.spans")
    plain = found.where(F.size("__found.hints") == 0).withColumn(result, spans)
    rest = (found.where(F.size("__found.hints") > 0).join(marked, "__row", "left")
            .withColumn(result, F.when(F.col("__more").isNull(), spans).otherwise(F.concat(spans, "__more"))))
    return plain.select(*keep, result).unionByName(rest.select(*keep, result))


def mask(text: str, spans: str) -> Column:
    """The text with every span replaced by its kind in angle brackets; overlapping spans are masked as one."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                                 s["kind"].alias("kind"))))
    source = F.col(text)
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(state: Column, span: Column) -> Column:
        before = F.substring(source, state["at"] + 1, span["start"] - state["at"])
        return F.when(span["start"] >= state["at"],
                      F.struct(F.concat(state["done"], before, F.lit("<"), span["kind"], F.lit(">")).alias("done"),
                               span["end"].alias("at"))) \
            .otherwise(F.struct(state["done"].alias("done"), F.greatest(state["at"], span["end"]).alias("at")))

    masked = F.aggregate(ordered, start, step,
                         lambda s: F.concat(s["done"], F.substring(source, s["at"] + 1, F.length(source))))
    return F.when(F.size(spans) > 0, masked).otherwise(source)
