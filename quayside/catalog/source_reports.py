"""Extracts and checks over the erp_core orders source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.catalog.erp_core import (
    LANDED_ORDERS_DDL,
    LAST_SUCCESS,
    ORDERS_DDL,
    ORDERS_SINK_TYPES,
    RUN_BATCH_ID,
    RUN_EXTRACT_TIME,
    source_files,
    table,
)
from quayside.operators import audit, reconcile, schema, watermark
from quayside.sinks import fs
from quayside.sources import balanced, tables as sources


def orders_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders source table with its declared schema."""
    return sources.scan_table(spark, source_files(data_dir), "sales", "orders", ORDERS_DDL)


def balanced_detail_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order lines read in at most 32 ranges of product ids with about equal row counts."""
    lines = table(spark, data_dir, "src_order_details")
    bounds = balanced.balanced_bounds(lines, "product_id", 32)
    return balanced.range_sizes(balanced.read_in_ranges(lines, "product_id", bounds), "product_id")


def german_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """A source-side query: German orders with their customer, date and freight."""
    query = (
        "SELECT order_id, customer_code, order_date, freight FROM {orders} "
        "WHERE ship_country = 'DE'"
    )
    return sources.scan_query(spark, source_files(data_dir), query, {"orders": ("sales", "orders")})


def orders_in_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders source read as 16 parallel ranges of order_id over [1000000, 2000000)."""
    return sources.scan_partitioned(
        spark, source_files(data_dir), "sales", "orders", "order_id", 1_000_000, 2_000_000, 16, ORDERS_DDL
    )


def audited_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source order with the run's audit columns."""
    return audit.add_audit_columns(orders_source(spark, data_dir), RUN_BATCH_ID, RUN_EXTRACT_TIME)


def orders_since_june_first_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders at or after the 2026-06-01 batch looked back three days."""
    return watermark.watermark_filter(orders_source(spark, data_dir), "order_date", "2026-06-01-02-12-43", -3)


def changed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incremental extract of orders: the target exists and the watermark is set."""
    target_exists = fs.exists(spark, f"{data_dir.rstrip('/')}/tgt_orders.parquet")
    return watermark.incremental_extract(orders_source(spark, data_dir), "order_date", LAST_SUCCESS, 0, target_exists)


def orders_with_text_ints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders source with every INT column cast to a string."""
    return schema.cast_columns_by_type(orders_source(spark, data_dir))


def orders_conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders converted to the sink's column types (truncated strings, money in cents)."""
    return schema.conform_types(orders_source(spark, data_dir), ORDERS_SINK_TYPES)


def orphan_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines whose order no longer exists at the source."""
    return reconcile.detail_orphans(table(spark, data_dir, "src_order_details"), orders_source(spark, data_dir))


def orders_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's state in the source against the target."""
    return reconcile.reconcile_source_target(orders_source(spark, data_dir), table(spark, data_dir, "tgt_orders"))


def missed_late_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders behind the watermark whose current values reached neither target nor landing."""
    cutoff = F.lit("2026-06-29 02:28:47").cast("timestamp_ntz")
    landed = spark.read.schema(LANDED_ORDERS_DDL).parquet(f"{data_dir.rstrip('/')}/landed_orders.parquet")
    return reconcile.missed_late_rows(
        orders_source(spark, data_dir), table(spark, data_dir, "tgt_orders"), landed, "order_date", cutoff
    )
