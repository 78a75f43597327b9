"""Order-dependent values computed without gathering rows into one task.

Rows are range-partitioned on the ordering column and checkpointed (so every
use sees the same partitions).  Each partition is handled by a window over
its own rows; only one summary per partition (its greatest value or its row
count) crosses partitions, through the driver, and that is bounded by the
partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.session import shared_dir

_PART = "__range_part"


def _ranged(df: DataFrame, column: str, partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, F.col(column)).withColumn(_PART, F.spark_partition_id()).checkpoint(eager=True)


def _lookup(mapping: dict, dtype: str) -> Column:
    if not mapping:
        return F.lit(None).cast(dtype)
    pairs = [x for p, v in sorted(mapping.items()) for x in (F.lit(p), F.lit(v))]
    return F.create_map(*pairs)[F.col(_PART)]


def previous_distinct(df: DataFrame, column: str, partitions: int | None = None) -> DataFrame:
    """Each distinct non-NULL value of ``column`` with the next smaller one (``previous``, NULL for the least)."""
    values = df.select(column).where(F.col(column).isNotNull()).distinct()
    ranged = _ranged(values, column, partitions)
    dtype = ranged.schema[column].dataType.simpleString()
    greatest = {r[_PART]: r["m"] for r in ranged.groupBy(_PART).agg(F.max(column).alias("m")).collect()}
    carried, last = {}, None
    for part in sorted(greatest):
        if last is not None:
            carried[part] = last
        last = greatest[part]
    local = F.lag(column).over(Window.partitionBy(_PART).orderBy(column))
    return ranged.select(column, F.coalesce(local, _lookup(carried, dtype)).alias("previous"))


def number_rows(df: DataFrame, order_column: str, start: int = 0, partitions: int | None = None) -> DataFrame:
    """``df`` with ``position`` = ``start`` + 1-based rank of each row in ``order_column`` order (ties broken arbitrarily)."""
    ranged = _ranged(df, order_column, partitions)
    counts = {r[_PART]: r["count"] for r in ranged.groupBy(_PART).count().collect()}
    offsets, running = {}, start
    for part in sorted(counts):
        offsets[part] = running
        running += counts[part]
    local = F.row_number().over(Window.partitionBy(_PART).orderBy(order_column))
    return ranged.withColumn("position", (local + _lookup(offsets, "bigint")).cast("bigint")).drop(_PART)
