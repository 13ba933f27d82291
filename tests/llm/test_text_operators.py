"""Corpus operators on small tables made up here, against plain versions of what they compute."""

import os
import re
import zlib

import numpy as np
import pytest

from emberline.llm import (contamination, language, licenses, near_copies, packing, private_data, quality, shared,
                           token_store, url_rules)
from emberline.llm.tokenizing import TextEncoder

SCHEMA = "doc_id long, text string, result string"
WORDS = "amber basin cedar delta ember fjord grove heath inlet knoll lagoon marsh notch oasis prairie quarry ridge".split()


def prose(n: int, seed: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(f"{WORDS[i]}{j}" for i, j in zip(rng.integers(0, len(WORDS), n), rng.integers(0, 50, n), strict=True))


#: Nulls, empty and blank texts, a repeated row, a repeated key, a very long text, and a clashing column name.
ODD = [(1, None, "x"), (2, "", "x"), (3, " \n\t ", "x"), (4, prose(40, 1), "x"), (4, prose(40, 1), "x"),
       (4, "another text", None), (None, prose(30, 2), "x"), (5, prose(30_000, 3), "x"), (6, "é" * 5, "x")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("plain", [False, True])
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_remembered_words_give_the_ids_of_whole_texts(name, plain):
    encoder = TextEncoder(tokenizer(name), plain)
    mark = len(encoder.encode("a <|endoftext|>")) - len(encoder.encode("a"))
    assert mark > 12 if plain else mark <= 8
    rng = np.random.default_rng(0)
    signs = [" ", "\n", ".", ",", "'s", "a", "Bc", "9", "é", "Σ", "\t", "-", "<|endoftext|>", "́"]
    for _ in range(400):
        text = "".join(rng.choice(signs, rng.integers(0, 20)))
        assert encoder.encode(text) == encoder.whole(text), repr(text)


def test_packing_keeps_every_id_once_and_sequences_gapless(odd):
    size, path = 64, tokenizer("word_bpe_49k.json")
    rows = packing.pack_documents(odd, path, size=size).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append(r)
    for pieces in sequences.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += len(r.ids) // 4
        assert at <= size and at & (at - 1) == 0
    encoder = TextEncoder(path)
    end = np.array([1], dtype="<u4").tobytes()
    assert sum(len(r.ids) for r in rows) == sum(len(encoder.whole(t or "") + end) for _, t, _ in ODD)
    long = sorted((r.start, r.ids) for r in rows if r.doc_id == 5)
    assert b"".join(ids for _, ids in long) == encoder.whole(ODD[7][1]) + end


def test_packing_chooses_the_level_with_the_smallest_sum_of_squares():
    levels = packing.LevelArray(8)
    levels.counts[[2, 3, 5]] = 4, 1, 2
    for length in range(1, 9):
        def after(level, length=length):
            counts = levels.counts.copy()
            counts[level] -= level > 0
            counts[level + length] += level + length < 8
            return int((counts**2).sum())
        options = [h for h in range(9 - length) if h == 0 or levels.counts[h]]
        assert after(levels.choose(length)) == min(map(after, options))


def test_token_shards_return_what_was_written(spark, odd, tmp_path):
    path = tokenizer("byte_bpe_50k.json")
    manifest = token_store.write_tokens(odd, str(tmp_path / "ids"), path)
    rows = token_store.read_tokens(spark, manifest).orderBy("start").collect()
    assert [r.key for r in rows] == [None, 1, 2, 3, 4, 4, 4, 5, 6]
    encoder, at = TextEncoder(path), 0
    texts = sorted(zlib.crc32(encoder.whole(t or "") + b"\2\0\0\0") for _, t, _ in ODD)
    assert sorted(zlib.crc32(r.ids) for r in rows) == texts
    for r in rows:
        assert r.start == at
        at += len(r.ids) // 4
    found = token_store.look_up(spark, manifest, [5, 4, 99])
    assert [len(found[k]) for k in (5, 4, 99)] == [1, 3, 0]


def test_perfect_hash_fills_every_slot():
    keys = np.unique(np.random.default_rng(1).integers(-(1 << 62), 1 << 62, 5000))
    assert sorted(token_store.PerfectHash.build(keys).slots(keys)) == list(range(len(keys)))


def test_benchmark_hits_match_plain_search_in_one_or_several_passes(spark, odd):
    item = ODD[3][1].split()
    tests = spark.createDataFrame([(7, " ".join(item[5:20]).upper()), (7, " ".join(item[5:20]).upper()), (8, "another"),
                                   (9, None), (10, "..."), (None, "text")], "item_id long, text string")
    for limit in (1 << 20, 40 * contamination.STATE_BYTES):
        rows = contamination.find_benchmark_text(odd, tests, result="result", automaton_bytes=limit).collect()
        assert len(rows) == len(ODD)
        for r in rows:
            if r.text == ODD[3][1]:
                assert (r.result.n_words, r.result.n_hit, r.result["items"]) == (40, 15, ["7"])
                hit = r.result.hits[0]
                assert r.text[hit.start:hit.end] == " ".join(item[5:20])
            elif r.text == "another text":
                assert (r.result.n_hit, r.result["items"]) == (2, ["8"])
            else:
                assert r.result.n_hit == 0


def test_benchmark_hits_of_accented_and_foreign_words_match_a_plain_search(spark):
    words, rng = ["đàn", "àb", "ông", "Å", "Привет", "中文", "the", "The", "x"], np.random.default_rng(5)

    def texts(n, most):
        return [(k, " ".join(rng.choice(words[:rng.choice([3, 9])], rng.integers(0, most)))) for k in range(n)]

    items, docs = texts(12, 12), texts(300, 40)

    def parts(text):
        return text.replace("T", "t").split()

    def found(text, window=4):
        own, hit, names = parts(text), set(), set()
        for name, item in items:
            item = parts(item)
            n = min(window, len(item))
            for i in range(len(item) - n + 1 if item else 0):
                for j in range(len(own) - n + 1):
                    if own[j:j + n] == item[i:i + n]:
                        hit.update(range(j, j + n))
                        names.add(str(name))
        return len(own), len(hit), sorted(names)

    tables = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    for limit in (1 << 30, 100 * contamination.STATE_BYTES):
        rows = contamination.find_benchmark_text(*tables, window=4, automaton_bytes=limit).collect()
        assert len(rows) == len(docs)
        for r in rows:
            assert (r.benchmark.n_words, r.benchmark.n_hit, r.benchmark["items"]) == found(r.text), r.text


def test_near_copies_group_by_shingle_overlap(spark, odd):
    base = prose(200, 9).split()
    near, far = base[:-10] + prose(10, 10).split(), base[:100] + prose(100, 11).split()
    more = [(20, " ".join(base), ""), (21, " ".join(near).upper(), ""), (22, " ".join(far), ""), (23, "one two", ""),
            (24, "ONE\ntwo", "")]
    docs = odd.unionByName(spark.createDataFrame(more, SCHEMA))
    rows = near_copies.near_copies(docs).collect()
    assert len(rows) == docs.count()
    group = {r.doc_id: r.component for r in rows}
    assert [group[k] for k in (20, 21, 22, 23, 24, 1, 2, 3)] == [20, 20, 22, 23, 23, 1, 2, 3]
    assert {r.n_shingles for r in rows if r.doc_id in (1, 2, 3)} == {0}
    left = near_copies.drop_near_copies(docs)
    assert left.columns == docs.columns
    assert left.where("doc_id = 4").count() == 2 and left.where("doc_id in (20, 21)").count() == 1


@pytest.mark.parametrize(("name", "value"), [
    ("PART", 2),            # bands of 60 pages are very large ones here
    ("TOGETHER", 2_000)])   # or are compared in several tasks
def test_near_copies_are_found_among_many_pages_with_one_common_text(spark, monkeypatch, name, value):
    monkeypatch.setattr(near_copies, name, value)
    rows = []
    for site in range(8):
        common = prose(104, 100 + site)
        for page in range(60):  # only the first two are short enough to be alike through the common text alone
            rows.append((100 * site + page, f"{common} {prose(10 if page < 2 else 45, 1000 * site + page + 200)}", ""))
    groups = {r.doc_id: r.component for r in near_copies.near_copies(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert groups == {k: k - 1 if k % 100 == 1 else k for k, _, _ in rows}


def test_private_data_finds_known_forms_and_learns_what_leads_to_secrets(spark, odd):
    # Addresses, numbers and credentials below are made up for this test.
    texts = [(k, f"word password={'%032x' % (k * 7919)} end", "") for k in range(30, 50)]
    texts += [(60, "mail ann@mail.example.com or +1 (555) 555-0100, 10.0.0.7 and 999.1.1.1, card 4111 1111 1111 1111", ""),
              (61, "my password=tulip99x here, and model ab12cd34", "")]
    docs = odd.unionByName(spark.createDataFrame(texts, SCHEMA))
    found = private_data.find_private_data(docs, result="result")
    rows = {r.doc_id: r for r in found.withColumn("masked", private_data.mask("text", "result")).collect()}
    assert [s.kind for s in rows[60].result] == ["email", "ip", "card", "phone"]
    assert rows[60].masked == "mail <email> or <phone>, <ip> and 999.1.1.1, card <card>"
    assert rows[61].masked == "my password=<secret> here, and model ab12cd34"
    assert rows[1].result == [] and rows[1].masked is None and rows[2].masked == ""


def test_private_data_of_digits_or_letters_alone_is_found_after_trusted_words(spark):
    # Numbers and credentials below are made up for this test.
    texts = [(k, f"set password={'%032x' % (k * 7919)} or tel: +1555010{k:04d} end", "") for k in range(30)]
    long = "a1" * 150
    texts += [(60, f"password=swordfish password=90210443 password={long} tel: 5550100", ""),
              (61, "note: nothing of 20240131 or 5550100 here, page=welcome", "")]
    found = private_data.find_private_data(spark.createDataFrame(texts, SCHEMA), result="result")
    rows = {r.doc_id: r.masked for r in found.withColumn("masked", private_data.mask("text", "result")).collect()}
    assert rows[60] == "password=<secret> password=<secret> password=<secret> tel: <secret>"
    assert rows[61] == texts[-1][1]


def test_licenses_need_the_whole_phrase(spark, odd):
    texts = [(70, "The MIT License. Released under the MIT\nlicense", ""), (71, "mit public license, general license", "")]
    docs = odd.unionByName(spark.createDataFrame(texts, SCHEMA))
    rows = {r.doc_id: r.result for r in licenses.find_licenses(docs, result="result").collect()}
    assert [(p.label, p.start) for p in rows[70].places] == [("mit", 1), ("mit", 6)]
    assert rows[71].places == [] and rows[1].n_words == 0 and rows[5].n_words == 30_000
    assert re.fullmatch("é+", "é" * 5) and rows[6].n_words == 1


def test_url_rules_take_the_longest_that_fits(spark):
    rules = [url_rules.Rule("block", "net"), url_rules.Rule("allow", "example.net", "/en/"),
             url_rules.Rule("block", "b.example.net")]
    urls = {"http://a.example.net/en/x?q": "example.net/en/", "http://EXAMPLE.net/de": "net/", "http://net": None,
            "http://b.example.net/en/": "example.net/en/", "http://b.example.net/x": "b.example.net/",
            "http://planet/": None, "no url": None, None: None, "": None}
    pages = spark.createDataFrame([(u, "odd") for u in urls] * 2, "url string, rule string")
    rows = url_rules.judge_urls(pages, rules).collect()
    assert len(rows) == 2 * len(urls)
    assert {r.url: r.rule for r in rows} == urls


def test_language_and_quality_models_on_held_out_texts(spark, odd, empty):
    english, spanish = "the of and that with for this from".split(), "que los una para con por del las".split()
    rng = np.random.default_rng(4)
    rows = [(k, " ".join(rng.choice([english, spanish][k % 2], 60)) + (" @@@ ###" * 9 if k % 3 == 0 else ""),
             ["en", "es"][k % 2], int(k % 3 > 0)) for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    train, test = docs.where("doc_id < 200"), docs.where("doc_id >= 200")
    net = language.fit_language_net(train)
    found = language.identify_language(test, net, result="found").collect()
    assert np.mean([r.found.lang == r.lang for r in found]) > 0.95
    none = language.identify_language(odd, net, result="result").collect()
    assert {r.result.lang for r in none if r.doc_id in (1, 2, 3)} == {"und"}
    scored = quality.score_quality(test, quality.fit_quality(train), result="score").collect()
    assert np.mean([(r.score >= 0.5) == r.quality for r in scored]) > 0.95
    nothing = quality.fit_quality(docs.limit(0))
    assert {r.result for r in quality.score_quality(odd, nothing, result="result").collect()} == {0.5}


def test_empty_tables_give_empty_results(spark, empty):
    path = tokenizer("byte_bpe_50k.json")
    tests = spark.createDataFrame([], "item_id long, text string")
    assert packing.pack_documents(empty, path).count() == 0
    assert contamination.find_benchmark_text(empty, tests, result="found").count() == 0
    assert near_copies.near_copies(empty).count() == 0
    assert private_data.find_private_data(empty).count() == 0
    assert licenses.find_licenses(empty).count() == 0


def test_lowest_rows_are_the_first_in_hash_order(spark):
    rows = spark.range(3000).selectExpr("id", "xxhash64(id div 3) as draw").repartition(7)
    every = sorted((r.draw, r.id) for r in rows.collect())
    for n in (1, 100, 2999, 5000):
        assert [(r.draw, r.id) for r in shared.lowest_rows(rows, n, "draw", "id")] == every[:n]
    assert shared.lowest_rows(rows.limit(0), 5, "draw") == []
