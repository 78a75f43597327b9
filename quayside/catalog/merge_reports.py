"""Merges of the last landed orders batch into the orders target, and row edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.catalog.erp_core import LAST_SUCCESS, ORDERS_TARGET, erp_lake, table
from quayside.catalog.landing_reports import landed_orders
from quayside.operators import dedup, merge, rows, schema
from quayside.sinks.tables import create_target_from_stage


def last_landed_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows landed by erp_core's last batch before the run."""
    return landed_orders(spark, data_dir).where(F.col("batch_exec_date") == F.lit(LAST_SUCCESS))


def _target(spark, data_dir):
    return table(spark, data_dir, "tgt_orders")


def orders_upserted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders target after upserting the last landed batch by order_id, published."""
    lake = erp_lake(spark, data_dir, "upsert")
    target = lake.store.read(ORDERS_TARGET)
    merged = merge.upsert(target, last_landed_batch(spark, data_dir), ["order_id"])
    lake.store.publish(ORDERS_TARGET, merged)
    return lake.store.read(ORDERS_TARGET)


def orders_upserted_per_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """The target after a per-column merge on (customer_code, ship_via)."""
    return merge.upsert_per_column(_target(spark, data_dir), last_landed_batch(spark, data_dir), ["customer_code", "ship_via"])


def orders_upserted_concat_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The target after a merge on customer_code and ship_via joined without separator."""
    return merge.upsert_concat_key(_target(spark, data_dir), last_landed_batch(spark, data_dir), ["customer_code", "ship_via"])


def orders_replaced_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The target after replacing every row sharing an order_date with the stage."""
    return merge.replace_by_watermark(_target(spark, data_dir), last_landed_batch(spark, data_dir), "order_date")


def orders_appended(spark: SparkSession, data_dir: str) -> DataFrame:
    """The target with the last landed batch appended, duplicates kept."""
    return rows.append_rows(_target(spark, data_dir), last_landed_batch(spark, data_dir))


def stage_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last landed batch projected onto the target's columns and types."""
    return schema.align_to_target(last_landed_batch(spark, data_dir), _target(spark, data_dir).schema)


def orders_target_from_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """A first incremental load's target: created from the last landed batch, replacing the old one."""
    lake = erp_lake(spark, data_dir, "create-target")
    return create_target_from_stage(lake.store, ORDERS_TARGET, last_landed_batch(spark, data_dir))


def projects_closed_before_2026(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projects created before 2026 closed with a zero budget; other rows unchanged."""
    projects = table(spark, data_dir, "src_projects")
    cond = F.col("creationtime") < F.lit("2026-01-01 00:00:00").cast("timestamp_ntz")
    return rows.update_where(projects, cond, {"phase": "closed", "budget": 0.0})


def newest_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly one newest row per project (NULL creation times count as oldest)."""
    projects = table(spark, data_dir, "src_projects")
    return dedup.keep_latest(projects, "project", [F.col("creationtime").desc_nulls_last()])
