"""Finding and repairing what incremental loads cannot see.

Rows that change behind the watermark, and rows deleted at the source, stay as they were
in the target.  Sources and targets are compared by digests that do not depend on the order
of rows: first of blocks of row ids, then of the ids within the blocks that differ.  Only
rows of ids that differ are compared, so a target without drift costs one aggregation.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.batch_ids import batch_id_from_datetime, parse_batch_id
from quayside.jobs.fleet import ROW, TARGET, TARGETS, accepted_configs, stored_settings, target_label
from quayside.jobs.lake import Lake
from quayside.operators.audit import add_audit_columns
from quayside.runlog.state import last_success_watermark

ARCHIVE = "archive.shared.targets"
IDS_PER_BLOCK = 4096


def _difference(rows: DataFrame, by: list[Column | str]) -> DataFrame:
    """Groups in which the rows of the two sides (``side`` 1 and -1) are not the same."""
    # Two independent sums of hashes: equal ones mean equal rows.
    sums = [F.sum(F.col("side") * F.xxhash64(F.lit(seed), *ROW).cast("decimal(20,0)")) for seed in (1, 2)]
    found = rows.groupBy(*by).agg(F.sum("side").alias("n"), sums[0].alias("a"), sums[1].alias("b"), F.count_if(F.col("side") == 1).alias("in_source"))
    return found.where("n <> 0 OR a <> 0 OR b <> 0").drop("n", "a", "b")


def checked_tables(lake: Lake) -> DataFrame:
    """Incremental tables with a valid config and a watermark: their names, source, target (``part``) and watermark (``since``)."""
    config = lake.config()
    marks = last_success_watermark(config, lake.log())
    tables = accepted_configs(config, stored_settings(lake)).where("loads AND load_behavior = 'incr'").join(marks, ["source_name", "table_name"])
    tables = tables.withColumn("since", parse_batch_id("watermark")).where("since IS NOT NULL")
    return tables.withColumn("part", target_label()).select("table_name", "source_schema", "source_table", *TARGET, "part", "since")


def repair_drift(lake: Lake, source_rows: DataFrame, now: datetime, extract_time: datetime | None = None) -> DataFrame:
    """Repair the targets of all jointly delivered incremental tables; returns one row per table checked.

    A source row is missed if its ``changed_at`` is NULL or before the watermark and the target
    does not hold it; all source rows of its ``row_id`` then replace the target's.  Target rows whose ``row_id`` is
    gone from the source go to an archive table first.  ``lookback_days`` is the look-back
    with which a load would have found every missed row that has a date.  Tables without
    source rows are left out.  Targets without drift are not written.
    """
    store = lake.store
    store.publish("control.drift_tables", checked_tables(lake))
    tables = store.read("control.drift_tables")
    rows = source_rows.withColumnsRenamed({"schema_name": "source_schema", "table_name": "source_table"})
    source = rows.join(tables.select("source_name", "source_schema", "source_table", "part", "since"), ["source_name", "source_schema", "source_table"]).select("part", "since", *ROW)
    delivered = source.select("part").distinct()
    target = store.read(TARGETS).withColumn("part", target_label()).join(delivered, "part", "left_semi")

    sides = source.select("part", *ROW, F.lit(1).alias("side")).unionByName(target.select("part", *ROW, F.lit(-1).alias("side")))
    sides = sides.withColumn("block", F.floor(F.col("row_id") / IDS_PER_BLOCK))
    blocks = _difference(sides, ["part", "block"]).select("part", "block")
    store.publish("control.drift_ids", _difference(sides.join(blocks, ["part", "block"], "left_semi"), ["part", "row_id"]))
    ids = store.read("control.drift_ids")

    key = ["part", "row_id"]
    suspects = source.join(ids.where("in_source > 0"), key, "left_semi").where("changed_at IS NULL OR changed_at < since")
    held = target.select("part", *ROW).alias("t")
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"t.{c}")) for c in ("changed_at", "body")] + [F.col(f"s.{c}") == F.col(f"t.{c}") for c in key]
    missed = suspects.alias("s").join(held, same, "left_anti")
    # Whole days, rounded down, from the watermark back to the earliest missed row.
    seconds = (F.col("changed_at") - F.col("since")).cast("interval second").cast("decimal(18,6)")
    per_id = missed.groupBy(*key).agg(F.min(F.floor(seconds / 86400)).alias("days")).withColumn("deleted", F.lit(False))
    gone = ids.where("in_source = 0").select(*key, F.lit(None).cast("long").alias("days"), F.lit(True).alias("deleted"))
    store.publish("control.drift", per_id.select(*key, F.col("days").cast("long").alias("days"), "deleted").unionByName(gone))
    drift = store.read("control.drift")

    if not drift.isEmpty():
        touched = drift.select("part").distinct()
        old = store.read(TARGETS).withColumn("part", target_label()).join(touched, "part", "left_semi")
        removed = old.join(drift.where("deleted"), key, "left_semi").drop("part")
        store.append(ARCHIVE, removed) if store.exists(ARCHIVE) else store.publish(ARCHIVE, removed)
        fresh = source.join(drift.where("NOT deleted"), key, "left_semi").select("part", *ROW).distinct().join(tables.select("part", *TARGET), "part")
        fresh = add_audit_columns(fresh, batch_id_from_datetime(now), extract_time or now)
        store.replace_small_parts(TARGETS, old.join(drift, key, "left_anti").unionByName(fresh.select(*old.columns)), "part", touched)

    counts = drift.groupBy("part").agg(F.count_if(~F.col("deleted")).alias("missed_ids"), F.count_if("deleted").alias("deleted_ids"), F.min("days").alias("days"))
    sizes = store.read(TARGETS).groupBy(target_label().alias("part")).agg(F.count("*").alias("rows"))
    report = tables.join(delivered, "part", "left_semi").join(counts, "part", "left").join(sizes, "part", "left")
    zero = F.lit(0)
    return report.select(
        "source_name", "table_name", F.coalesce("missed_ids", zero).cast("long").alias("missed_ids"), F.coalesce("deleted_ids", zero).cast("long").alias("deleted_ids"),
        F.coalesce("rows", zero).cast("long").alias("rows_in_target"), F.least(F.coalesce("days", zero), zero).cast("int").alias("lookback_days"),
    )
