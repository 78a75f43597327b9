"""Catching up with several landed batches at once, with an account of every row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.jobs.lake import Lake
from quayside.operators.landing import BATCH, last_landings
from quayside.sinks.ranges import merge_ranges, store_in_ranges

LOAD_LOG = "control.load_counts"


def load_backlog(lake: Lake, target: str, landed: DataFrame, after: str, key: str, watermark: str, rows_per_range: int) -> DataFrame:
    """Apply the batches landed after ``after`` to a target; returns the counts of each batch.

    The result is that of loading the batches one by one: each replaces the target rows whose
    key it holds.  It is reached in one pass, since only a key's last batch stays.  Of a batch its last landing
    counts; rows without a key or a watermark go to ``quarantine.{target}`` and exact repeats are
    dropped.  The counts are also kept in the load log.
    """
    store, stage = lake.store, f"stage.{target}"
    due = last_landings(landed.where(F.col(BATCH) > after))
    reason = F.when(F.col(key).isNull(), "missing_key").when(F.col(watermark).isNull(), "missing_watermark")
    good = due.where(reason.isNull())
    store.publish(f"quarantine.{target}", due.withColumn("reason", reason).where(F.col("reason").isNotNull()))
    store.publish(stage, good.groupBy(*good.columns).agg(F.count("*").alias("copies")))
    staged = store.read(stage)

    before = store.read(target)
    start = before.count()
    held = before.groupBy(key).agg(F.count("*").alias("held"))
    in_order = Window.partitionBy(key).orderBy(BATCH)
    written = staged.groupBy(key, BATCH).agg(F.count("*").alias("rows"), F.sum("copies").alias("copies"))
    written = written.withColumns({"earlier": F.lag("rows").over(in_order), "last": F.lead("rows").over(in_order).isNull()})
    store.publish("stage.keys", written.join(held, key, "left").withColumn("replaced", F.coalesce("earlier", "held")))
    keys = store.read("stage.keys")
    per_batch = keys.groupBy(BATCH).agg(
        F.sum("rows").alias("rows_written"), (F.sum("copies") - F.sum("rows")).alias("rows_repeated"),
        F.count_if(F.col("replaced").isNull()).alias("orders_inserted"), F.count_if(F.col("replaced").isNotNull()).alias("orders_updated"),
        F.sum(F.col("rows") - F.coalesce("replaced", F.lit(0))).alias("growth"),
    )
    rejected = store.read(f"quarantine.{target}").groupBy(BATCH).agg(F.count("*").alias("rows_rejected"))
    counts = per_batch.join(rejected, BATCH, "full").fillna(0)
    # One row per batch: a window over them without a key stays small.
    size = F.lit(start) + F.sum("growth").over(Window.orderBy(BATCH))
    counts = counts.select(
        BATCH, (F.col("rows_written") + F.col("rows_repeated") + F.col("rows_rejected")).alias("rows_read"), "rows_rejected", "rows_repeated",
        "rows_written", "orders_inserted", "orders_updated", size.alias("rows_in_target"))
    store.publish(f"stage.{LOAD_LOG}", counts)
    counts = store.read(f"stage.{LOAD_LOG}")

    if not store.layout(target):
        store_in_ranges(store, target, before, key, rows_per_range)
    store.publish(f"{stage}.newest", staged.join(keys.where("last").select(key, BATCH), [key, BATCH], "left_semi").select(*before.columns))
    merge_ranges(store, target, store.read(f"{stage}.newest"))
    store.append(LOAD_LOG, counts) if store.exists(LOAD_LOG) else store.publish(LOAD_LOG, counts)
    return counts
