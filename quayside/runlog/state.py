"""Watermarks, latest batches and outcome recording over the run log.

The run log has ``source_name``, ``table_name``, ``status`` ('Success' or
'Failed'), ``exec_date`` (the batch id) and ``last_success_exec_date`` (the
batch id of the table's last success at that time, or '-1').  Batch ids are
compared as strings.  Everything is grouped for all sources at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.batch_ids import NO_WATERMARK

LOG_COLUMNS = ["source_name", "table_name", "status", "exec_date", "last_success_exec_date"]
PAIR = ["source_name", "table_name"]
TRIPLE = ["source_name", "table_name", "exec_date"]
SUCCESS = "Success"
FAILED = "Failed"


def latest_batch(log: DataFrame) -> DataFrame:
    """Each source's greatest batch id; status plays no part."""
    return log.groupBy("source_name").agg(F.max("exec_date").alias("latest_exec_date"))


def batch_failures(log: DataFrame) -> DataFrame:
    """Per (source, batch): the number of 'Failed' rows, repeats counted."""
    return log.groupBy("source_name", "exec_date").agg(
        F.count_if(F.col("status") == FAILED).alias("failed_count")
    )


def latest_batch_failures(log: DataFrame) -> DataFrame:
    """Per source: its latest batch id and the number of 'Failed' rows in that batch.

    Rows are first reduced to one per (source, batch), then the newest batch
    of each source is picked by a max over (batch, count) - two map-side
    combined aggregations and no join, so a hot source costs nothing extra.
    """
    per_batch = batch_failures(log)
    newest = F.max(F.struct("exec_date", "failed_count"))
    return per_batch.groupBy("source_name").agg(newest.alias("__n")).select(
        "source_name",
        F.col("__n.exec_date").alias("latest_exec_date"),
        F.col("__n.failed_count").cast("bigint").alias("failed_count"),
    )


def failed_table_count(log: DataFrame) -> DataFrame:
    """Failure rows in each source's latest batch (0 when none)."""
    return latest_batch_failures(log)


def table_watermarks(log: DataFrame) -> DataFrame:
    """Greatest stored last-success batch id per (source, table), whatever the status."""
    return log.groupBy(*PAIR).agg(F.max("last_success_exec_date").alias("watermark"))


def last_success_watermark(config: DataFrame, log: DataFrame, first_load: bool = False) -> DataFrame:
    """Watermark of every configured (source, table): the log's greatest last success, or '-1'.

    Names compare exactly.  With ``first_load`` every watermark is '-1'.
    """
    pairs = config.select(*PAIR).distinct()
    if first_load:
        return pairs.withColumn("watermark", F.lit(NO_WATERMARK))
    return pairs.join(table_watermarks(log), PAIR, "left").select(
        *PAIR, F.coalesce(F.col("watermark"), F.lit(NO_WATERMARK)).alias("watermark")
    )


def configured_table_count(config: DataFrame) -> DataFrame:
    """Config rows per source name (exact spelling), invalid or repeated ones included."""
    return config.groupBy("source_name").agg(F.count(F.lit(1)).alias("table_count"))


def record_outcomes(log: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Replace each outcome's (source, table, batch) rows with the outcome row.

    ``outcomes`` carries the five log columns.  Earlier rows of the same
    triple, repeats included, are removed; recording twice changes nothing.
    """
    outcomes = outcomes.select(*LOG_COLUMNS).distinct()
    kept = log.join(outcomes.select(*TRIPLE), TRIPLE, "left_anti")
    return kept.select(*LOG_COLUMNS).unionByName(outcomes)


def apply_recorded_parts(base: DataFrame, parts: DataFrame | None) -> DataFrame:
    """The log after outcome parts were recorded in order on top of ``base``.

    ``parts`` holds the rows of all parts, with the part's number in ``__part``.  The
    newest part's row replaces those of its (source, table, batch) in ``base`` and in
    earlier parts.  The plan is the same for one part and for hundreds.
    """
    if parts is None:
        return base.select(*LOG_COLUMNS)
    newest = parts.groupBy(*TRIPLE).agg(F.max(F.struct("__part", "status", "last_success_exec_date")).alias("__newest"))
    recorded = newest.select(*PAIR, "__newest.status", "exec_date", "__newest.last_success_exec_date")
    kept = base.select(*LOG_COLUMNS).join(newest.select(*TRIPLE), TRIPLE, "left_anti")
    return kept.select(*LOG_COLUMNS).unionByName(recorded.select(*LOG_COLUMNS))


def record_success(log: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Record successes: status 'Success' and the batch id becomes the watermark.

    ``outcomes`` has (source_name, table_name, exec_date).
    """
    rows = outcomes.select(*TRIPLE).distinct().select(
        *PAIR, F.lit(SUCCESS).alias("status"), "exec_date", F.col("exec_date").alias("last_success_exec_date")
    )
    return record_outcomes(log, rows)


def record_failure(log: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Record failures, carrying each table's previous watermark forward unchanged.

    The stored watermark is the table's greatest last-success batch id in the
    log before recording ('-1' if none), kept as the same string.
    """
    marks = table_watermarks(log)
    rows = (
        outcomes.select(*TRIPLE).distinct()
        .join(marks, PAIR, "left")
        .select(
            *PAIR, F.lit(FAILED).alias("status"), "exec_date",
            F.coalesce(F.col("watermark"), F.lit(NO_WATERMARK)).alias("last_success_exec_date"),
        )
    )
    return record_outcomes(log, rows)


def failed_in_latest_batch(log: DataFrame) -> DataFrame:
    """Distinct (source, table, batch) with a 'Failed' row in the source's latest batch."""
    latest = latest_batch(log).withColumnRenamed("latest_exec_date", "exec_date")
    failed = log.where(F.col("status") == FAILED).select(*TRIPLE).distinct()
    return failed.join(latest, ["source_name", "exec_date"], "left_semi").select(*TRIPLE)
