"""What the target does not keep: older versions of a row, and rows deleted at the source."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.landing import BATCH, EXTRACT, last_landings


def version_history(landed: DataFrame, key: str = "order_id") -> DataFrame:
    """Every version of every landed row, with the batches between which it was valid.

    Each batch counts as its last landing left it.  A row landed again unchanged goes
    on with its version; any change starts a new one, also back to older values.
    ``valid_to`` is the next version's ``valid_from``, NULL for the current version.
    Where one landing holds different rows for a key, the greatest counts.
    """
    values = [c for c in landed.columns if c not in (key, BATCH, EXTRACT)]
    # Dealt by key once: the reduction per batch and the windows all work on that.
    states = (
        last_landings(landed).repartition(key)
        .groupBy(key, BATCH).agg(F.max(F.struct(*values)).alias("state"))
    )
    return versions_of(states, key)


def versions_of(states: DataFrame, key: str = "order_id") -> DataFrame:
    """Versions from one ``state`` (a struct) per key and batch."""
    values = states.schema["state"].dataType.names
    in_order = Window.partitionBy(key).orderBy(BATCH)
    starts = (
        states.withColumn("before", F.lag(F.struct("state")).over(in_order))
        .where(F.col("before").isNull() | (F.col("before.state") != F.col("state")))
        .withColumn("valid_to", F.lead(BATCH).over(in_order))
    )
    return starts.select(
        key, *[F.col("state")[c].alias(c) for c in values],
        F.col(BATCH).alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"),
    )


def split_deleted(target: DataFrame, source: DataFrame, key: str = "order_id") -> tuple[DataFrame, DataFrame]:
    """(target rows whose key the source still has, all other target rows), both unchanged.

    ``source`` must be the complete source table, not an extract.
    """
    keys = source.select(key)
    return target.join(keys, key, "left_semi").select(*target.columns), target.join(keys, key, "left_anti").select(*target.columns)
