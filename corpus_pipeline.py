"""From raw documents to packed training sequences.

Each stage works on all that the one before it kept; the result of every stage is
written to the cluster's shared folder, so a lost executor never costs more than a
stage.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import decontamination, jaccard_join, language_mixture, passage_dedup, reports, sequence_packing
from quayside.llm.storage import written

#: A text whose largest language has less of it than this has no language to file it under.
LEAST_SHARE = 0.35


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a main language, which replaces a missing label."""
    # Other columns may be called what the identification adds.
    plain = docs.toDF(*[c if c in ("doc_id", "text", "lang") else f"column {i}" for i, c in enumerate(docs.columns)])
    found = language_mixture.identify_languages(plain).where((F.col("lang_pred") != language_mixture.UNKNOWN) & (F.col("score") >= LEAST_SHARE))
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(plain.columns).toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return jaccard_join.one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds; those with nothing left go."""
    left = passage_dedup.remove_repeated_passages(docs).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    known = F.coalesce("doc_id", F.xxhash64("text"))  # a document without an id is known by its text
    leaks = written(decontamination.find_benchmark_items(docs.select(known.alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("leak")).distinct(), "leaks")
    return docs.join(leaks, known == F.col("leak"), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences."""
    return sequence_packing.pack_documents(docs, reports.vocabulary())


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder; returns the packed pieces."""
    docs = reports.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
