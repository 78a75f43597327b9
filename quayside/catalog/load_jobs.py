"""The erp_core loads of the run at ``RUN_NOW``, each in a fresh lake.

Each lake starts from the data set's control table, run log and orders
target (adopted, not copied) and reads the source tables in place.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from quayside.catalog.erp_core import (
    LANDED_ORDERS_DDL,
    LAST_SUCCESS,
    ORDER_DETAILS_TARGET,
    ORDERS_TARGET,
    ROWS_PER_RANGE,
    RUN_BATCH_ID,
    RUN_EXTRACT_TIME,
    RUN_NOW,
    SOURCE,
    TARGET_LAST_SUCCESS,
    erp_lake,
    table,
)
from quayside.jobs import backlog, drift, fleet, loads, onboarding, orchestrate, schemas
from quayside.operators.audit import add_audit_columns
from quayside.sinks.ranges import store_in_ranges
from quayside.sinks.tables import land_batch, overwrite_table
from quayside.sources.tables import read_landed_batch
from quayside.streaming import history as history_stream, landed as streams


#: The general ledger: documents are numbered within each company.
LEDGER = loads.TableSpec(
    source_name=SOURCE, table_name="ledger", load_behavior="incr", source_schema="finance", source_table="ledger",
    file_system="raw", directory=SOURCE, file_name=None, partition_col="exec_date",
    target_schema="dest_finance", target_table="ledger", watermark_column="ModifiedDate", primary_key=("CompanyCode", "DocNo"),
)


def _spec(lake, table_name):
    return orchestrate.table_specs(lake.config(), SOURCE, [table_name])[table_name]


def order_lines_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full load of erp_core order lines: landed under the run's batch, target replaced."""
    lake = erp_lake(spark, data_dir, "full-load")
    return loads.full_load(lake, _spec(lake, "order_details"), RUN_BATCH_ID, RUN_EXTRACT_TIME)


def orders_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental load of erp_core orders since the last success, upserted by order_id."""
    lake = erp_lake(spark, data_dir, "incremental-load")
    return loads.incremental_load(lake, _spec(lake, "orders"), RUN_BATCH_ID, LAST_SUCCESS, False, RUN_EXTRACT_TIME)


def changed_orders_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """The restored orders target after a load that looks back a week but writes only orders that changed."""
    lake = erp_lake(spark, data_dir, "merge-changes")
    store_in_ranges(lake.store, ORDERS_TARGET, lake.store.read(ORDERS_TARGET), "order_id", ROWS_PER_RANGE)
    lake.write_only_changes = True
    spec = replace(_spec(lake, "orders"), lookback_days=-7)
    return loads.incremental_load(lake, spec, RUN_BATCH_ID, TARGET_LAST_SUCCESS, False, RUN_EXTRACT_TIME)


def ledger_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental load of the ledger since the last success, upserted by company and document number."""
    lake = erp_lake(spark, data_dir, "ledger-load", with_orders_target=False)
    lake.store.adopt(LEDGER.target_name, f"{data_dir.rstrip('/')}/tgt_ledger.parquet")
    source = table(spark, data_dir, "src_ledger")
    return loads.incremental_load(lake, LEDGER, RUN_BATCH_ID, LAST_SUCCESS, False, RUN_EXTRACT_TIME, source)


def orders_without_deleted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders target without the orders deleted at the source, which go to an archive table."""
    lake = erp_lake(spark, data_dir, "sync-deletes")
    return loads.sync_source_deletes(lake, ORDERS_TARGET, table(spark, data_dir, "src_orders"), "order_id")


def orders_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load of erp_core orders: every source row, the target rebuilt."""
    lake = erp_lake(spark, data_dir, "first-load")
    return loads.incremental_load(lake, _spec(lake, "orders"), RUN_BATCH_ID, LAST_SUCCESS, True, RUN_EXTRACT_TIME)


def orders_table_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest of the erp_core orders table as configured; returns the run log after it."""
    lake = erp_lake(spark, data_dir, "ingest-table")
    return orchestrate.ingest_table(lake, SOURCE, "orders", RUN_BATCH_ID, False, RUN_EXTRACT_TIME)


def erp_core_source_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest of every erp_core table under one batch id; one outcome per table."""
    lake = erp_lake(spark, data_dir, "ingest-source")
    return orchestrate.ingest_source(lake, SOURCE, now=RUN_NOW, extract_time=RUN_EXTRACT_TIME)


def all_sources_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest of every configured table of every source in one run; one outcome per table."""
    lake = erp_lake(spark, data_dir, "ingest-all")
    fleet.store_targets(lake, table(spark, data_dir, "target_rows"))
    return fleet.ingest_all_sources(lake, table(spark, data_dir, "source_rows"), RUN_NOW, RUN_EXTRACT_TIME)


def failed_tables_reloaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun of the tables that failed in their source's latest batch; returns them with that batch id and their watermark."""
    lake = erp_lake(spark, data_dir, "retry-failed")
    fleet.store_targets(lake, table(spark, data_dir, "target_rows"))
    return fleet.retry_failed(lake, table(spark, data_dir, "source_rows"), RUN_NOW, RUN_EXTRACT_TIME)


def targets_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift found and repaired in the targets of all incremental tables of the other sources."""
    lake = erp_lake(spark, data_dir, "repair-drift", with_orders_target=False)
    fleet.store_targets(lake, table(spark, data_dir, "target_rows"))
    return drift.repair_drift(lake, table(spark, data_dir, "source_rows"), RUN_NOW, RUN_EXTRACT_TIME)


def backlog_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every landed orders batch that the restored target lacked, after applying them all."""
    lake = erp_lake(spark, data_dir, "backlog")
    landed = spark.read.schema(LANDED_ORDERS_DDL).parquet(f"{data_dir.rstrip('/')}/landed_orders.parquet")
    return backlog.load_backlog(lake, ORDERS_TARGET, landed, TARGET_LAST_SUCCESS, "order_id", "order_date", ROWS_PER_RANGE)


def source_tables_onboarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source tables without a config, their profiles and the configs registered for them."""
    lake = erp_lake(spark, data_dir, "onboard", with_orders_target=False)
    return onboarding.onboard_tables(lake, table(spark, data_dir, "source_rows"))


def landed_schemas_unified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the tables whose landed batches changed type, each table written to one target."""
    lake = erp_lake(spark, data_dir, "unify-schemas", with_orders_target=False)
    return schemas.unify_landed(lake.store, table(spark, data_dir, "landed_fields"))


def projects_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The project extract landed under the run's batch and read back from its folder."""
    lake = erp_lake(spark, data_dir, "land-batch", with_orders_target=False)
    extract = add_audit_columns(table(spark, data_dir, "src_projects"), RUN_BATCH_ID, RUN_EXTRACT_TIME)
    folder = lake.landing.batch_dir("raw", SOURCE, "ops", "projects", "exec_date", RUN_BATCH_ID)
    return read_landed_batch(spark, land_batch(extract, folder))


def order_lines_replaced(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order_details target replaced by the current order lines."""
    lake = erp_lake(spark, data_dir, "overwrite", with_orders_target=False)
    return overwrite_table(lake.store, ORDER_DETAILS_TARGET, table(spark, data_dir, "src_order_details"))


def _landed_stream(spark, data_dir):
    # In braces the name is a pattern, which may stand for one file as well as for a folder of files.
    return streams.landed_stream(spark, f"{data_dir.rstrip('/')}/{{landed_orders.parquet}}", LANDED_ORDERS_DDL)


def orders_stream_upserted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders target after applying the landing zone as a stream."""
    lake = erp_lake(spark, data_dir, "stream-upsert")
    start = streams.newest_per_key(lake.store.read(ORDERS_TARGET))
    store_in_ranges(lake.store, ORDERS_TARGET, start, "order_id", ROWS_PER_RANGE)
    checkpoint = f"{lake.store.root}/_checkpoints/orders-upsert"
    return streams.stream_upsert(_landed_stream(spark, data_dir), lake.store, ORDERS_TARGET, checkpoint)


def newest_orders_streamed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest landed row of every order, maintained from the landing stream."""
    lake = erp_lake(spark, data_dir, "stream-latest", with_orders_target=False)
    checkpoint = f"{lake.store.root}/_checkpoints/orders-latest"
    return streams.stream_keep_latest(
        _landed_stream(spark, data_dir), lake.store, "views.orders_latest", checkpoint, buckets=lake.target_buckets
    )


def order_versions_streamed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every landed order, maintained from the landing stream."""
    lake = erp_lake(spark, data_dir, "stream-history", with_orders_target=False)
    checkpoint = f"{lake.store.root}/_checkpoints/order-history"
    return history_stream.stream_history(_landed_stream(spark, data_dir), lake.store, "history.orders", checkpoint, rows_per_range=ROWS_PER_RANGE)


def batch_counts_streamed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct orders of every landed batch, counted from the landing stream."""
    lake = erp_lake(spark, data_dir, "stream-counts", with_orders_target=False)
    checkpoint = f"{lake.store.root}/_checkpoints/batch-counts"
    return streams.stream_batch_counts(
        _landed_stream(spark, data_dir), lake.store, "views.batch_order_counts", checkpoint, buckets=lake.target_buckets
    )

