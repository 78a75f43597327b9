"""Reports over the orders landing zone, read as one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.catalog.erp_core import LANDED_ORDERS_DDL, ORDERS_TARGET, erp_lake
from quayside.operators import dedup, history, landing
from quayside.sinks.tables import TableStore
from quayside.session import work_dir

QUARANTINE_TABLE = "quarantine.landed_orders"


def landed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing zone of erp_core orders with its declared columns."""
    return spark.read.schema(LANDED_ORDERS_DDL).parquet(f"{data_dir.rstrip('/')}/landed_orders.parquet")


def newest_landed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest landed row of every order."""
    return dedup.keep_newest_landing(landed_orders(spark, data_dir))


def orders_as_of_april(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest landed state of every order as of batch 2026-04-01-00-00-00."""
    landed = landed_orders(spark, data_dir).where(F.col("batch_exec_date") <= F.lit("2026-04-01-00-00-00"))
    return dedup.keep_newest_landing(landed)


def batch_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, orders, landings, repeats and watermark range of each landed batch."""
    return landing.landed_batch_profile(landed_orders(spark, data_dir))


def duplicate_staged_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders held twice or more by one landing."""
    return landing.stage_duplicate_keys(landed_orders(spark, data_dir))


def rows_outside_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows outside their batch's extract window."""
    return landing.landed_out_of_window(landed_orders(spark, data_dir))


def order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's landing per batch classed as insert or update."""
    return landing.change_classification(landed_orders(spark, data_dir))


def order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every landed order, with the batches between which it was valid."""
    return history.version_history(landed_orders(spark, data_dir))


def approx_batch_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct orders and customers per landed batch."""
    return landing.approx_distinct_keys_per_batch(landed_orders(spark, data_dir))


def quarantined_landed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows that cannot be merged or watermarked, written to a quarantine table."""
    good, bad = landing.split_bad_rows(landed_orders(spark, data_dir))
    store = TableStore(spark, work_dir(spark, "quarantine"))
    store.publish(QUARANTINE_TABLE, bad)
    return store.read(QUARANTINE_TABLE)


def orders_replayed_from_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders target rebuilt from the landing zone alone."""
    return landing.replay_batches(landed_orders(spark, data_dir))


def orders_target_recovered(spark: SparkSession, data_dir: str) -> DataFrame:
    """The restored orders target brought up to date from the newer landed batches.

    The resume point is read from the target itself, and the result is
    published as a new version of the target.
    """
    lake = erp_lake(spark, data_dir, "recover")
    target = lake.store.read(ORDERS_TARGET)
    point = landing.resume_point(target).first()["resume_point"]
    updated = landing.apply_batches_after(target, landed_orders(spark, data_dir), point)
    lake.store.publish(ORDERS_TARGET, updated)
    return lake.store.read(ORDERS_TARGET)


def orders_target_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders held by more than one row of the orders target."""
    return landing.duplicate_target_keys(spark.read.schema(LANDED_ORDERS_DDL).parquet(f"{data_dir.rstrip('/')}/tgt_orders.parquet"))


def days_without_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between the first and last landed orders batch with no batch landed."""
    return landing.landing_gaps(landed_orders(spark, data_dir))
