"""Corpus jobs over a folder of tables: each runs one operator over a whole table and returns its figures per row."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm import (contamination, language, licenses, near_copies, packing, private_data, quality, token_store,
                           toxicity, url_rules, vector_groups)
from emberline.session import scratch_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    pieces = packing.pack_documents(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents, written as binary shards in key order and read back."""
    manifest = token_store.write_tokens(table(spark, folder, "documents"), scratch_path(spark, "token-shards"),
                                        tokenizer_file("byte_bpe_50k.json"))
    return token_store.read_tokens(spark, manifest).select(
        F.col("key").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark questions and answers, and which."""
    found = contamination.find_benchmark_text(table(spark, folder, "documents"), table(spark, folder, "benchmark"),
                                              keep=["doc_id"])
    return found.select("doc_id", "benchmark.n_words", "benchmark.n_hit",
                        F.size("benchmark.items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "benchmark.items"), 256).alias("items_sha256"),
                        contamination.contaminated().alias("contaminated"))


def _part(key: str, parts: int) -> Column:
    """A row's part (0 to parts - 1) for holding rows out of training, by the checksum of its key as text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % parts


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labelled ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").where(_part("doc_id", 3) != 1)
    model = quality.fit_quality(quality.draw_labelled(docs, labels))
    scored = quality.score_quality(docs, model, result="score", keep=["doc_id"])
    return scored.select("doc_id", (_part("doc_id", 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs.where(_part("doc_id", 4) != 2),
                                  table(spark, folder, "labels").where(_part("doc_id", 4) != 2))
    scored = toxicity.score_toxicity(docs, model, result="score", keep=["doc_id"])
    return scored.select("doc_id", (_part("doc_id", 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of those whose language is given."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    net = language.fit_language_net(docs.where(_part("doc_id", 4) != 2))
    found = language.identify_language(docs, net, keep=["doc_id"])
    return found.select("doc_id", (_part("doc_id", 4) == 2).alias("held_out"), F.col("language.lang").alias("lang_pred"),
                        F.col("language.score").alias("score"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = private_data.find_private_data(table(spark, folder, "documents"), result="spans", keep=["doc_id"])

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in private_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(of(*private_data.KINDS)), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to, and whether it is the group's first."""
    found = near_copies.near_copies(table(spark, folder, "documents"))
    return found.select("doc_id", "n_shingles", F.col("component").alias("component_id"),
                        F.col("doc_id").eqNullSafe(F.col("component")).alias("kept"))


#: Licences whose phrases a document's counts and first label list cover.
BASE_LICENSES = ("mit", "apache", "gpl")
#: What the crawl leaves out: one top-level domain and a German section, but for the English and French ones.
URL_RULES = [url_rules.Rule("block", "net"), url_rules.Rule("allow", "example.net", "/en/"),
             url_rules.Rule("block", "example.com", "/de/"), url_rules.Rule("allow", "org", "/fr/")]


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document: counts and places of the common licences, and all labels found."""
    found = licenses.find_licenses(table(spark, folder, "documents"), result="found", keep=["doc_id"])
    base = found.withColumn("base", F.filter("found.places", lambda p: p["label"].isin(*BASE_LICENSES)))

    def labels(places: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    return base.select("doc_id", "found.n_words", F.size("base").cast("long").alias("n_base"),
                       F.array_min(F.transform("base", lambda p: p["start"])).cast("long").alias("first_word"),
                       F.array_max(F.transform("base", lambda p: p["start"])).cast("long").alias("last_word"),
                       labels("base").alias("base_labels"), labels("found.places").alias("labels"),
                       F.coalesce(F.array_max(F.transform("found.places", lambda p: p["score"])), F.lit(0.0)).alias("score"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the crawl rules allow or block every page, and which rule decides."""
    return url_rules.judge_urls(table(spark, folder, "pages"), URL_RULES, keep=["page_id"])


def near_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that every embedding belongs to, and its number of links."""
    found = vector_groups.group_vectors(table(spark, folder, "embeddings"))
    return found.withColumnRenamed("component", "component_id")
