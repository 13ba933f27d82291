"""The corpus jobs over a small made-up folder of tables with odd rows, against plain versions of their figures."""

import hashlib
import os
import re
import struct
import zlib

import numpy as np
import pytest

import corpus_pipeline
from emberline.llm import queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LETTERS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def prose(n, seed, words="river stone garden winter letter market copper island meadow candle harbor window thunder".split()):
    rng = np.random.default_rng(seed)
    return " ".join(f"{words[i]}{j}" for i, j in zip(rng.integers(0, len(words), n), rng.integers(0, 40, n), strict=True))


QUESTION = prose(30, 500)
# Addresses, card and phone numbers below are made up for this test.
TEXTS = [None, "", " \n ", "été à Ångström", "Привет мир 中文 đàn ông", prose(3000, 1), prose(80, 2), prose(80, 2), prose(80, 2).upper(),
         prose(80, 2).rsplit(" ", 4)[0] + " other words at end", f"{prose(40, 3)} {QUESTION[:150]} tail", QUESTION, "short answer, yes",
         "Under the MIT License. mit license; Apache-License and General Public License", "permit license", "a b <|endoftext|> c", "A\tb",
         "write ann.b@mail.example.com, bob@host or x@a.b.; 10.0.0.7 999.1.1.1 1.2.3.4.5 +1 (555) 010-0199 +12",
         "card 4111 1111 1111 1111 and 4111 1111 1111 1112, 4111-1111-1111-1111x"]
TEXTS += [prose(60, 100 + k, "the of and with from this that".split()) for k in range(20)]
TEXTS += [prose(60, 200 + k, "los una para con por del que".split()) for k in range(20)]
URLS = [None, "", "no url", "http://net", "HTTPS://A.Example.NET/en/x?y#z", "http://example.net/de", "http://x.example.com/de/1",
        "http://notexample.com/de/", "http://b.org/fr/", "http://b.org?/fr/", "http://internet/", "ftp://example.com#/de/"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = [(k, t, None if k == 3 else "es" if k >= len(TEXTS) - 20 else "en", "site", len(t or "")) for k, t in enumerate(TEXTS)]
    tables = {"documents": (docs, "doc_id long, text string, lang string, source string, n_chars long"),
              "labels": ([(k, k % 2, int(k % 5 == 0)) for k in range(0, len(TEXTS), 2)], "doc_id long, quality int, toxic int"),
              "benchmark": ([(1, QUESTION), (2, "short answer"), (3, None), (4, "..."), (5, "Đàn ông".replace("Đ", "đ"))],
                            "item_id long, text string"),
              "pages": (list(enumerate(URLS)), "page_id long, url string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def words(text):
    return WORD.findall((text or "").translate(LETTERS))


def rows(df, key="doc_id"):
    found = {r[key]: r for r in df.collect()}
    assert len(found) == (len(URLS) if key == "page_id" else len(TEXTS))
    return found


def test_license_notices(spark, folder):
    phrases = {"mit": ["mit", "license"], "apache": ["apache", "license"], "gpl": ["general", "public", "license"]}
    for k, r in rows(queries.license_notices(spark, folder)).items():
        own = words(TEXTS[k])
        hits = [(i, label) for label, p in phrases.items() for i in range(len(own)) if own[i:i + len(p)] == p]
        starts = [i for i, _ in hits]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            len(own), len(hits), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in hits})))
        assert set(r.base_labels.split(",")) <= set(r["labels"].split(",")) and 0 <= r.score <= 1


def test_page_verdicts(spark, folder):
    rules = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
    for k, r in rows(queries.page_verdicts(spark, folder), "page_id").items():
        rest = (URLS[k] or "").partition("://")[2]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = host.translate(LETTERS)
        fits = [(v, h + p) for v, h, p in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
        verdict, rule = max(fits, key=lambda f: len(f[1]), default=(r.verdict, None))
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict)


def test_benchmark_overlap(spark, folder):
    items = {"1": QUESTION, "2": "short answer", "5": "đàn ông"}
    for k, r in rows(queries.benchmark_overlap(spark, folder)).items():
        own, hit, names = words(TEXTS[k]), set(), []
        for name, item in items.items():
            item = words(item)
            n = min(13, len(item))
            runs = {tuple(item[i:i + n]) for i in range(len(item) - n + 1)}
            found = [j for j in range(len(own) - n + 1) if tuple(own[j:j + n]) in runs]
            hit.update(i for j in found for i in range(j, j + n))
            names += [name] * bool(found)
        assert (r.n_words, r.n_hit, r.n_items) == (len(own), len(hit), len(names))
        assert r.items_sha256 == hashlib.sha256(",".join(names).encode()).hexdigest()
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(own))


def test_near_copy_groups(spark, folder):
    def shingles(text):
        own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LETTERS))
        return {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set()

    sets = [shingles(t) for t in TEXTS]
    group = list(range(len(TEXTS)))
    for _ in TEXTS:
        for i, x in enumerate(sets):
            for j, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    group[i] = group[j] = min(group[i], group[j])
    for k, r in rows(queries.near_copy_groups(spark, folder)).items():
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[k]), group[k], group[k] == k)


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_personal_data(spark, folder):
    def digits(text):
        return re.sub("[^0-9]", "", text)

    kinds = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)}
    for k, r in rows(queries.personal_data(spark, folder)).items():
        spans = [[f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(p, TEXTS[k] or "") if fits(m[0])]
                 for kind, (p, fits) in kinds.items()]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [len(s) for s in spans]
        assert r.base_sha256 == hashlib.sha256(",".join(sum(spans, [])).encode()).hexdigest()


def encoded(name, end):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, end] for t in TEXTS]


def checksum(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def test_stored_tokens(spark, folder):
    found, at = rows(queries.stored_tokens(spark, folder)), 0
    for k, ids in enumerate(encoded("byte_bpe_50k.json", 2)):
        assert (found[k].start, found[k].n_tokens, found[k].ids_crc32) == (at, len(ids), checksum(ids))
        at += len(ids)


def test_packed_sequences(spark, folder):
    pieces = queries.packed_sequences(spark, folder).orderBy("doc_id", "start").collect()
    for k, ids in enumerate(encoded("word_bpe_49k.json", 1)):
        at = 0
        for p in (p for p in pieces if p.doc_id == k):
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids), checksum(ids[at:at + p.length]))
            at += p.length
        assert at == len(ids)


def test_learned_scores_hold_the_right_rows_out(spark, folder):
    for job, parts, left_out in ((queries.document_quality, 3, 1), (queries.document_toxicity, 4, 2),
                                 (queries.document_language, 4, 2)):
        for k, r in rows(job(spark, folder)).items():
            assert r.held_out == (zlib.crc32(str(k).encode()) % parts == left_out) and 0 <= r.score <= 1
            if "lang_pred" in r:
                assert r.lang_pred in (("und",) if k < 3 else ("en", "es"))
            else:
                assert r.predicted == (r.score >= (0.5 if parts == 3 else 0.3))


def test_pipeline_keeps_one_clean_copy_of_each_text(spark, folder):
    kept = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert not kept & {0, 1, 2, 10, 11}  # without letters, or with benchmark text
    assert len(kept & {6, 7, 8, 9}) == 1 and len(kept & set(range(len(TEXTS) - 40, len(TEXTS)))) >= 36
