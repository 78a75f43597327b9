"""Quality rules on documents and on the hosts they come from.

Each document is measured and held against rules of its own.  The failures are
then counted by host.  A host with few documents says little about itself, so its
failure rate is drawn towards the corpus with a beta prior fitted to all hosts;
hosts that still fail too often lose their remaining documents too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.native import let, split_words
from quayside.llm.storage import written


def repeated_words(words: Column) -> Column:
    """Number of words inside three-word windows that the text holds twice or more.

    Each window becomes one long: the upper bits of its hash, then its position.  Sorted,
    equal windows are neighbours; their words are compared to rule out equal hashes.
    """
    n = F.size(words)
    bits = F.length(F.bin(n))
    window = lambda at: F.xxhash64(*(F.get(words, at + k) for k in range(3)))
    packed = F.transform(
        F.slice(words, 1, F.greatest(n - 2, F.lit(0))),
        lambda _, i: F.call_function("shiftleft", F.call_function("shiftrightunsigned", window(i), bits), bits).bitwiseOR(i.cast("long")),
    )

    def positions(order: Column) -> Column:
        place = lambda x: x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1).cast("int")

        def same(x: Column, y: Column) -> Column:
            hashes = F.call_function("shiftright", x.bitwiseXOR(y), bits) == 0
            return F.when(hashes, F.forall(F.sequence(F.lit(0), F.lit(2)), lambda k: F.get(words, place(x) + k) == F.get(words, place(y) + k))).otherwise(False)

        found = F.transform(order, lambda x, i: F.when((i > 0) & same(x, F.get(order, i - 1)) | same(x, F.get(order, i + 1)), place(x)).otherwise(-1))
        return F.array_sort(F.filter(found, lambda p: p >= 0))

    covered = lambda starts: F.aggregate(
        F.transform(starts, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - p, F.lit(3)))),
        F.lit(0).cast("long"), lambda total, x: total + x,
    )
    return let(F.sort_array(packed), lambda order: let(positions(order), covered))


def measure(text: Column) -> Column:
    """Struct of a text's measures; all are 0 for a null text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return let(split_words(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(words).alias("n_repeat_words"),
    ))


def prior_strength(docs: float, failed: float, count: float, squares: float, spread: float) -> float:
    """Documents that the beta prior of the hosts' failure rates is worth, between 1 and a million.

    Takes the sums over all ``count`` hosts of their documents, failures, squared documents
    and squared failures per document.
    """
    if not docs:
        return 1e6
    rate = failed / docs
    # Moments of the hosts' rates: what exceeds the variance of chance is the hosts' own.  Chance
    # explains less of a small host's rate the more the hosts differ, hence its part in the divisor.
    chance, part = rate * (1 - rate), (count - 1) / docs
    left = 1 - squares / docs**2 - part
    own = (spread / docs - rate**2 - chance * part) / left if left > 1e-9 else 0.0
    return min(max(chance / own - 1, 1.0), 1e6) if own > 0 else 1e6


def host_verdicts(measured: DataFrame, max_failures: float) -> DataFrame:
    """Documents, failures and shrunk failure rate of every host, and whether it fails."""
    hosts = measured.where("source IS NOT NULL").groupBy("source").agg(
        F.count("*").alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failed")
    )
    total = hosts.agg(F.sum("n"), F.sum("failed"), F.count("*"), F.sum(F.col("n").cast("double") ** 2), F.sum(F.col("failed").cast("double") ** 2 / F.col("n"))).first()
    docs, failed, count, squares, spread = (float(x or 0) for x in total)
    rate = failed / docs if docs else 0.0
    strength = prior_strength(docs, failed, count, squares, spread)
    shrunk = (F.col("failed") + rate * strength) / (F.col("n") + strength)
    return hosts.select("source", shrunk.alias("host_failure_rate"), (shrunk > max_failures).alias("host_failed"))


def quality_verdicts(docs: DataFrame, min_words: int = 50, max_repeated: float = 0.5, max_host_failures: float = 0.5) -> DataFrame:
    """Measures and verdict of every document.

    ``docs`` needs doc_id, text and source (the host).  A document fails on its own with
    fewer than ``min_words`` words or a larger share of repeated words than
    ``max_repeated``.  Documents without a host have only their own verdict.  Repeated
    rows count and return as often as they come; an empty table gives no rows.
    """
    rows = docs.select("doc_id", "source", measure(F.col("text")).alias("m")).select("doc_id", "source", "m.*")
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    measured = written(rows.withColumn("base_failed", failed), "text-measures")
    judged = measured.join(host_verdicts(measured, max_host_failures), "source", "left")
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~F.coalesce("host_failed", F.lit(False))).alias("kept"), "source", "host_failure_rate",
    )
