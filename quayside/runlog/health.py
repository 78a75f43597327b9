"""Health reports over the run log and the control table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.batch_ids import NO_WATERMARK, is_batch_id, parse_batch_id
from quayside.runlog.state import FAILED, PAIR, SUCCESS, LOG_COLUMNS, last_success_watermark, latest_batch


def table_run_summary(log: DataFrame) -> DataFrame:
    """Per logged table: batches, successes, failures, first and last batch, last success.

    Counts are of distinct batch ids, so repeated rows count once.
    """
    success = F.when(F.col("status") == SUCCESS, F.col("exec_date"))
    failure = F.when(F.col("status") == FAILED, F.col("exec_date"))
    return log.groupBy(*PAIR).agg(
        F.count_distinct("exec_date").alias("batches"),
        F.count_distinct(success).alias("successes"),
        F.count_distinct(failure).alias("failures"),
        F.min("exec_date").alias("first_batch"),
        F.max("exec_date").alias("last_batch"),
        F.max(success).alias("last_success"),
    )


def failure_streaks(log: DataFrame) -> DataFrame:
    """Tables whose latest batches failed in a row: the streak length and where it began.

    A batch failed when it has a 'Failed' row and no 'Success' row.  The
    streak is every batch after the table's last batch that did not fail, so
    no ordered scan is needed: one key window finds that batch.
    """
    batches = log.groupBy(*PAIR, "exec_date").agg(
        (F.max((F.col("status") == FAILED).cast("int")) == 1).alias("has_failed"),
        (F.max((F.col("status") == SUCCESS).cast("int")) == 1).alias("has_success"),
    )
    failed = F.col("has_failed") & ~F.col("has_success")
    last_ok = F.max(F.when(~failed, F.col("exec_date"))).over(Window.partitionBy(*PAIR))
    streak = batches.withColumn("__last_ok", last_ok).where(
        F.col("__last_ok").isNull() | (F.col("exec_date") > F.col("__last_ok"))
    )
    return streak.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("streak"),
        F.max("exec_date").alias("last_batch"),
        F.min("exec_date").alias("since_batch"),
    )


def stale_tables(config: DataFrame, log: DataFrame) -> DataFrame:
    """Configured tables whose watermark lags their source's latest batch ('-1' lags)."""
    marks = last_success_watermark(config, log)
    latest = latest_batch(log)
    return (
        marks.join(latest, "source_name", "inner")
        .where(F.col("watermark") < F.col("latest_exec_date"))
        .select(*PAIR, "watermark", "latest_exec_date")
    )


def watermark_lag_days(config: DataFrame, log: DataFrame, now: datetime) -> DataFrame:
    """Days between ``now`` and each configured table's watermark; NULL for '-1' or malformed."""
    marks = last_success_watermark(config, log)
    now_ts = F.lit(now.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", parse_batch_id("watermark"), now_ts)
    return marks.select(*PAIR, "watermark", (micros / F.lit(86400e6)).cast("double").alias("lag_days"))


def invalid_log_watermarks(log: DataFrame) -> DataFrame:
    """Log rows whose batch id, or stored watermark, is not a valid batch id ('-1' allowed)."""
    bad_exec = ~is_batch_id("exec_date")
    bad_mark = ~((F.col("last_success_exec_date") == NO_WATERMARK) | is_batch_id("last_success_exec_date"))
    bad_mark = F.coalesce(bad_mark, F.lit(True))
    which = (
        F.when(bad_exec & bad_mark, F.lit("both"))
        .when(bad_exec, F.lit("exec_date"))
        .when(bad_mark, F.lit("last_success_exec_date"))
    )
    return log.withColumn("bad_column", which).where(F.col("bad_column").isNotNull()).select(*LOG_COLUMNS, "bad_column")


def orphan_log_entries(log: DataFrame, config: DataFrame) -> DataFrame:
    """Logged (source, table) pairs with no config row, and their last batch."""
    logged = log.groupBy(*PAIR).agg(F.max("exec_date").alias("last_exec_date"))
    return logged.join(config.select(*PAIR).distinct(), PAIR, "left_anti")


def source_batch_gaps(log: DataFrame) -> DataFrame:
    """Calendar days between each source's first and last logged batch on which it ran no batch.

    Batch days are reduced to one row per (source, day) before the calendar
    of each source is expanded, so the work grows with sources times days,
    never with log rows; malformed batch ids are ignored.
    """
    days = (
        log.select("source_name", F.to_date(parse_batch_id("exec_date")).alias("day"))
        .where(F.col("day").isNotNull())
        .distinct()
    )
    spans = days.groupBy("source_name").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = spans.select("source_name", F.explode(F.sequence("first", "last")).alias("day"))
    return calendar.join(days, ["source_name", "day"], "left_anti").select(
        "source_name", F.col("day").alias("missing_day")
    )
