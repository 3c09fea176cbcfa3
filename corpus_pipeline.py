"""From raw documents to token shards: five stages, each written before the next one reads it.

Every stage takes (spark, docs, folder) and works on all documents the one
before it kept.  Rows with a null ``doc_id`` pass the filters, which cannot
name them, and are left out of the shards.  Rows that repeat a ``doc_id`` are
one document, so they stay or go together.  Columns of the documents may have
any names, and pass the filters unchanged.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontaminate import find_leaks
from tidemark.llm.jobs import CORPUS_WEIGHTS, with_corpus_tree
from tidemark.llm.mixing import mix_sources
from tidemark.llm.ngram_join import ngram_components
from tidemark.llm.token_shards import token_shard_report, write_token_shards
from tidemark.llm.toxicity import lexicon_from_labels, score_toxicity
from tidemark.workspace import new_run_folder


def _with_own_columns(docs: DataFrame, needed: list[str], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``work`` keeps, with their own columns; it sees those it needs, and the others under names it doesn't use."""
    names = {c: c if c in needed else f"own_column_{i}" for i, c in enumerate(docs.columns)}
    kept = work(docs.select(*[F.col(f"`{c}`").alias(name) for c, name in names.items()]))
    return kept.select(*[F.col(name).alias(c) for c, name in names.items()])


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the learned lexicon finds toxic."""
    lexicon = lexicon_from_labels(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return _with_own_columns(docs, ["doc_id", "text"], lambda rows: score_toxicity(rows, lexicon).where("predicted = 0"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    repeats = ngram_components(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(repeats, "doc_id", "left_anti").select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a benchmark question, as it is or with other values."""
    leaks = find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def mixed_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents until each source has its share of the budget, none twice."""
    return _with_own_columns(docs, ["doc_id", "text", "lang", "source"], lambda rows: mix_sources(with_corpus_tree(rows), CORPUS_WEIGHTS, budget_share=0.9))


def into_token_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the documents' token ids as indexed shards and report each one's place in them."""
    shards = new_run_folder(spark, "token-shards")
    write_token_shards(docs, shards, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return token_shard_report(spark, shards)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmark),
    ("mixing", mixed_to_weights),
    ("token_shards", into_token_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the folder's documents and return the last one's report."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        written = new_run_folder(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
