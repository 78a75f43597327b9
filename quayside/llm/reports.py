"""The operators applied to the tables of a data folder (``documents``, ``benchmark``, ``pages``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import (
    byte_dedup,
    decontamination,
    host_rules,
    jaccard_join,
    language_mixture,
    license_scan,
    passage_dedup,
    ranked_search,
    sequence_packing,
    token_files,
    url_rules,
)
from quayside.llm.native import split_words
from quayside.session import work_dir


def vocabulary() -> str:
    """The word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document, and whether it and its host pass the quality rules."""
    return host_rules.quality_verdicts(documents(spark, data_dir))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 tokens."""
    return sequence_packing.pack_documents(documents(spark, data_dir), vocabulary())


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document names or quotes."""
    return license_scan.scan_licenses(documents(spark, data_dir))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids, written as ORC files, read back and digested."""
    path = work_dir(spark, "token-files")
    token_files.write_token_files(documents(spark, data_dir), path, vocabulary())
    return token_files.token_digests(token_files.read_token_files(spark, path))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main language of every document and its share of the text."""
    docs = documents(spark, data_dir).select("doc_id", "text", "lang")
    return language_mixture.identify_languages(docs).select("doc_id", "held_out", "lang_pred", "score", "languages")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items standing in documents, with their edit distance."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return decontamination.find_benchmark_items(documents(spark, data_dir), benchmark)


def documents_without_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document before and after the removal of repeated passages of 50 words."""
    docs = documents(spark, data_dir).select("doc_id", "text", F.size(split_words(F.col("text"))).cast("long").alias("n_words"))
    kept = split_words(F.col("text"))
    return passage_dedup.remove_repeated_passages(docs).select(
        "doc_id", "n_words", (F.col("n_words") - F.size(kept)).alias("n_removed"), F.sha2(F.array_join(kept, " "), 256).alias("kept_sha256")
    )


def documents_without_byte_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document before and after the removal of repeated strings of 100 bytes."""
    left = byte_dedup.remove_repeated_bytes(documents(spark, data_dir))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents connected by sharing nine tenths of their three-word shingles, and how many others each one does so with."""
    return jaccard_join.near_duplicates(documents(spark, data_dir), shingle=3, percent=90).select("doc_id", "n_shingles", "component_id", "n_links")


#: Sites by country code or owner: the longest rule that fits a page decides.
SITE_RULES = (
    url_rules.UrlRule(url_rules.BLOCK, "net"),
    url_rules.UrlRule(url_rules.ALLOW, "example.net", "/en/"),
    url_rules.UrlRule(url_rules.BLOCK, "example.com", "/de/"),
    url_rules.UrlRule(url_rules.ALLOW, "org", "/fr/"),
)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every page may be used, by the rules for its site or else for pages of its kind."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    judged = url_rules.judge_urls(pages, SITE_RULES + url_rules.FORM_AND_LIST_PAGES)
    return judged.select("page_id", "host", "path", F.when(F.col("site_rule"), F.col("rule")).alias("rule"), "verdict", F.when(~F.col("site_rule"), F.col("rule")).alias("page_rule"))


def best_documents_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item, best first."""
    return ranked_search.rank_documents(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
