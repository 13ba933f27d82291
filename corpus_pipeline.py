"""From raw documents to training sequences.

Every stage takes the documents that the one before it kept and returns the
same columns, except for the last, which returns pieces of packed sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm import contamination, language, near_copies, packing, private_data
from emberline.llm.queries import table, tokenizer_file
from emberline.llm.shared import stored


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents without letters, and those whose language stays in doubt."""
    found = language.identify_language(docs, language.fit_language_net(docs), result="__language")
    return found.where((F.col("__language.lang") != language.UNKNOWN) & (F.col("__language.score") >= 0.5)) \
        .select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_copies.drop_near_copies(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents of which benchmark questions and answers make up a twentieth or more."""
    found = contamination.find_benchmark_text(docs, table(spark, folder, "benchmark"), result="__benchmark")
    return found.where(~contamination.contaminated("__benchmark")).select(*docs.columns)


def without_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data and secrets by the name of their kind."""
    found = private_data.find_private_data(docs, result="__private")
    masked = found.withColumn("text", private_data.mask("text", "__private"))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), plain_text=True)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("near-copies", without_near_copies),
    ("benchmarks", without_benchmarks),
    ("private-data", without_private_data),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the documents in ``folder``; each stage's result is stored and read again."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
