"""The ``erp_core`` source: its tables, declared schemas and the run they describe."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quayside.jobs.lake import CONFIG_TABLE, LOG_TABLE, Lake
from quayside.session import work_dir
from quayside.sources.tables import FileSource

SOURCE = "erp_core"

# Declared schema of the orders source table (order_id is its primary key).
ORDERS_DDL = (
    "order_id bigint, customer_code string, employee_id int, order_date timestamp_ntz, "
    "required_date timestamp_ntz, shipped_date timestamp_ntz, ship_via int, freight double, "
    "ship_name string, ship_city string, ship_postal_code string, ship_country string"
)
# Orders as landed and as held by the target: the source columns plus the audit columns.
LANDED_ORDERS_DDL = ORDERS_DDL + ", row_extract_dttm string, batch_exec_date string"
ORDER_DETAILS_DDL = "order_id bigint, product_id bigint, unit_price double, quantity int, discount double"
PROJECTS_DDL = "project string, creationtime timestamp_ntz, owner string, budget double, phase string"
ORDER_COLUMNS = [c.split()[0] for c in ORDERS_DDL.split(", ")]

# The daily run these reports describe: its clock, batch id and extract time.
RUN_NOW = datetime(2026, 6, 30, 2, 0, 5)
RUN_BATCH_ID = "2026-06-30-02-00-05"
RUN_EXTRACT_TIME = datetime(2026, 6, 30, 2, 3, 17)
# The batch id of erp_core's last success before that run.
LAST_SUCCESS = "2026-06-29-02-28-47"
# The batch after which the restored orders target was backed up.
TARGET_LAST_SUCCESS = "2026-05-31-02-02-30"
# Sink column types of the orders table at the database end.
ORDERS_SINK_TYPES = {
    "customer_code": "varchar(10)",
    "ship_name": "varchar(40)",
    "ship_city": "varchar(30)",
    "ship_postal_code": "varchar(10)",
    "ship_country": "varchar(2)",
    "freight": "decimal(10,2)",
}
ORDERS_TARGET = "erp_core.dest_sales.orders"
# Buckets of incremental targets: each holds about 1/16 of a target, one task per bucket.
TARGET_BUCKETS = 16
# Rows in each key range of targets that are merged in place.
ROWS_PER_RANGE = 1_000_000
ORDER_DETAILS_TARGET = "dest_sales.order_details"
PROJECTS_TARGET = "dest_ops.projects"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of the data set folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def source_files(data_dir: str) -> FileSource:
    """The erp_core source tables, by 'schema.table' as the configs name them."""
    d = data_dir.rstrip("/")
    return FileSource(
        {
            "sales.orders": f"{d}/src_orders.parquet",
            "sales.order details": f"{d}/src_order_details.parquet",
            "ops.projects": f"{d}/src_projects.parquet",
        }
    )


def erp_lake(spark: SparkSession, data_dir: str, purpose: str, with_orders_target: bool = True) -> Lake:
    """A fresh lake whose control tables (and orders target) are the data set's own.

    Incremental targets are kept in ranges of their key, or bucketed where the key has several columns.
    """
    d = data_dir.rstrip("/")
    lake = Lake.at(spark, work_dir(spark, purpose), {SOURCE: source_files(d)}, target_buckets=TARGET_BUCKETS)
    lake.rows_per_range = ROWS_PER_RANGE
    lake.store.adopt(CONFIG_TABLE, f"{d}/control_config.parquet")
    lake.store.adopt(LOG_TABLE, f"{d}/run_log.parquet")
    if with_orders_target:
        lake.store.adopt(ORDERS_TARGET, f"{d}/tgt_orders.parquet")
    return lake
