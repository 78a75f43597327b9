"""Reconciling a source with its target and landing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile_source_target(
    source: DataFrame, target: DataFrame, key: str = "order_id", columns: Sequence[str] | None = None
) -> DataFrame:
    """Per key: 'source_only', 'target_only', 'same' or 'changed', with the target's row count.

    Values compare NULL-safe over ``columns`` (the source's columns by
    default; audit columns are ignored).  The target is reduced to one row per
    key before the full outer join, so a key repeated in the target cannot
    multiply rows.
    """
    columns = list(columns or source.columns)
    row = F.struct(*[F.col(c) for c in columns])
    t = target.groupBy(key).agg(
        F.count(F.lit(1)).alias("target_rows"),
        F.count_distinct(row).alias("__variants"),
        F.max(row).alias("__t"),
    )
    s = source.select(key, row.alias("__s"))
    joined = s.join(t, key, "full_outer")
    status = (
        F.when(F.col("target_rows").isNull(), F.lit("source_only"))
        .when(F.col("__s").isNull(), F.lit("target_only"))
        .when((F.col("__variants") == 1) & F.col("__t").eqNullSafe(F.col("__s")), F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return joined.select(
        key, status.alias("status"), F.coalesce(F.col("target_rows"), F.lit(0)).cast("bigint").alias("target_rows")
    )


def detail_orphans(details: DataFrame, parents: DataFrame, key: str = "order_id") -> DataFrame:
    """Child rows whose parent key no longer exists; repeats kept."""
    return details.join(parents.select(key).distinct(), key, "left_anti").select(*details.columns)


def missed_late_rows(
    source: DataFrame, target: DataFrame, landed: DataFrame, watermark_column: str, cutoff
) -> DataFrame:
    """Source rows behind the cutoff (or with no watermark) whose values never arrived.

    A row counts as arrived when the target or the landing holds a row equal
    in every source column (NULL equals NULL).  Such rows need a look-back or
    a full reload.
    """
    columns = source.columns
    late = source.where(F.col(watermark_column).isNull() | (F.col(watermark_column) < cutoff))
    arrived = target.select(*columns).unionByName(landed.select(*columns))
    cond = [late[c].eqNullSafe(arrived[c]) for c in columns]
    return late.join(arrived, cond, "left_anti").select(*columns)
