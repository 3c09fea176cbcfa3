"""Ready-made jobs over the corpus tables: (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontaminate import find_leaks
from tidemark.llm.language import identify_language, train_language_model
from tidemark.llm.language_model import score_documents
from tidemark.llm.mixing import mix_sources
from tidemark.llm.ngram_join import ngram_components
from tidemark.llm.personal_data import find_personal_data
from tidemark.llm.samples import fold
from tidemark.llm.simhash import edit_sensitivity
from tidemark.llm.token_shards import token_shard_report, write_token_shards
from tidemark.llm.toxicity import lexicon_from_labels, score_toxicity
from tidemark.llm.url_filter import judge_urls
from tidemark.workspace import new_run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with its near-duplicate component, from five-word shingles at a similarity of 0.75."""
    return ngram_components(_table(spark, folder, "documents"))


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place, length and checksum in freshly written token shards."""
    shards = new_run_folder(spark, "token-shards")
    write_token_shards(_table(spark, folder, "documents"), shards, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return token_shard_report(spark, shards)


def fingerprint_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint against those of its half-replaced text and of the next document."""
    return edit_sensitivity(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, by a lexicon learned from the labelled documents that aren't held out."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    lexicon = lexicon_from_labels(documents, _table(spark, folder, "labels"))
    return score_toxicity(documents, lexicon).select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, by a model trained on the documents that aren't held out."""
    documents = _table(spark, folder, "documents")
    model = train_language_model(documents.where(fold("doc_id", 4) != 2))
    return identify_language(documents, model).select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability under a language model trained on nine tenths of the documents."""
    scored = score_documents(_table(spark, folder, "documents"), fold("doc_id", 10) != 0)
    return scored.withColumn("held_out", fold("doc_id", 10) == 0)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that documents hold, as they are or with changed numbers and names."""
    return find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


# The general crawl gives half of the corpus and the curated sources the other half; English weighs as much as the other languages together.
CRAWL = ["src0"]
CORPUS_WEIGHTS = {domain: (0.5, {"en": 3.0, "*": 1.0}) for domain in ("crawl", "curated")} | {"unknown": 0.05}


def with_corpus_tree(documents: DataFrame) -> DataFrame:
    """Documents with their domain and their number of words."""
    domain = F.when(F.col("source").isin(CRAWL), "crawl").when(F.col("source").isNotNull(), "curated")
    return documents.withColumns({"domain": domain, "tokens": F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))})


def corpus_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that a mix of the corpus to its target weights takes, scarce sources up to twice."""
    documents = with_corpus_tree(_table(spark, folder, "documents")).select("doc_id", "domain", "lang", "source", "tokens")
    return mix_sources(documents, CORPUS_WEIGHTS, budget_share=0.9, most_epochs=2)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in each document."""
    return find_personal_data(_table(spark, folder, "documents"))


# Hosts and path beginnings with their verdicts; the longest that fits an address decides.
URL_RULES = """
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
           ('net', '/es/', 'block'), ('net', '/fr/', 'block') AS rules(host, path, verdict)
"""


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    return judge_urls(_table(spark, folder, "pages"), spark.sql(URL_RULES))


# What page_verdicts returns, in DuckDB's dialect.
PAGE_VERDICTS_SQL = r"""
WITH split AS (
  SELECT page_id, coalesce(lower(regexp_extract(url, '(?s)^.*?://([^/?#]*)([^?#]*)', 1)), '') AS host,
         coalesce(regexp_extract(url, '(?s)^.*?://([^/?#]*)([^?#]*)', 2), '') AS path FROM pages
), rules(h, p, v) AS (VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'), ('net', '/es/', 'block'), ('net', '/fr/', 'block'))
SELECT page_id, host, path,
       (SELECT max_by(h || p, length(h || p)) FROM rules WHERE ('.' || host) LIKE ('%.' || h) AND starts_with(path, p)) AS rule,
       coalesce((SELECT max_by(v, length(h || p)) FROM rules WHERE ('.' || host) LIKE ('%.' || h) AND starts_with(path, p)), 'allow') AS verdict
FROM split
"""
