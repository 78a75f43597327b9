"""Reports and planning over the run log and the control table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.catalog.erp_core import RUN_BATCH_ID, RUN_NOW, SOURCE, table
from quayside.functions.batch_ids import parse_batch_id
from quayside.operators.rows import delete_where
from quayside.plans import batch as plans
from quayside.runlog import health, state


def _log(spark, data_dir):
    return table(spark, data_dir, "run_log")


def _config(spark, data_dir):
    return table(spark, data_dir, "control_config")


def table_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watermark of every configured table (first-load flag off)."""
    return state.last_success_watermark(_config(spark, data_dir), _log(spark, data_dir))


def latest_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source's latest batch id."""
    return state.latest_batch(_log(spark, data_dir))


def latest_batch_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure rows in each source's latest batch."""
    return state.failed_table_count(_log(spark, data_dir))


def batch_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch id and previous status of every source for the run at ``RUN_NOW``."""
    return plans.resolve_batch(_config(spark, data_dir), _log(spark, data_dir), RUN_NOW)


def tables_to_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables every source loads in the run, retrying failed batches."""
    return plans.list_tables_to_ingest(_config(spark, data_dir), _log(spark, data_dir), retry_failed=True, now=RUN_NOW)


def run_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full plan of the run for every source: tables, batch ids, config ids, watermarks."""
    return plans.ingest_plan(_config(spark, data_dir), _log(spark, data_dir), RUN_NOW, first_load=False, retry_failed=True)


def failed_table_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed tables of every source's latest batch, with the batch id and watermark of their rerun."""
    return plans.retry_plan(_log(spark, data_dir))


def log_after_successful_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run log after every failed table of each latest batch succeeded on retry."""
    log = _log(spark, data_dir)
    return state.record_success(log, state.failed_in_latest_batch(log))


def log_after_erp_core_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run log after erp_core's three tables failed in the run's batch."""
    log = _log(spark, data_dir)
    outcomes = spark.createDataFrame(
        [(SOURCE, t, RUN_BATCH_ID) for t in ("orders", "order_details", "projects")],
        "source_name string, table_name string, exec_date string",
    )
    return state.record_failure(log, outcomes)


def run_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run history of every logged table."""
    return health.table_run_summary(_log(spark, data_dir))


def current_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables failing now and for how many batches in a row."""
    return health.failure_streaks(_log(spark, data_dir))


def lagging_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configured tables whose watermark lags their source's latest batch."""
    return health.stale_tables(_config(spark, data_dir), _log(spark, data_dir))


def watermark_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between ``RUN_NOW`` and each configured table's watermark."""
    return health.watermark_lag_days(_config(spark, data_dir), _log(spark, data_dir), RUN_NOW)


def malformed_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows with a malformed batch id or watermark."""
    return health.invalid_log_watermarks(_log(spark, data_dir))


def unconfigured_log_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged tables with no config row."""
    return health.orphan_log_entries(_log(spark, data_dir), _config(spark, data_dir))


def parsed_batch_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run log with its batch ids read as timestamps."""
    log = _log(spark, data_dir)
    return log.withColumns(
        {"exec_ts": parse_batch_id("exec_date"), "last_success_ts": parse_batch_id("last_success_exec_date")}
    )


def log_without_old_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run log without 'Failed' rows of batches before June 2026."""
    cond = (F.col("status") == "Failed") & (F.col("exec_date") < F.lit("2026-06-01"))
    return delete_where(_log(spark, data_dir), cond)


def days_without_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between each source's first and last batch on which it ran no batch."""
    return health.source_batch_gaps(_log(spark, data_dir))
