"""Checks and reductions over a landing zone read as one table.

A landing zone holds one folder per batch; each batch may have been landed
more than once, each landing carrying its own extract time.  These operators
profile it, check the watermark logic and rebuild targets from it.  They are
aggregations and key windows; nothing loops over batches on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.batch_ids import is_batch_id, parse_batch_id
from quayside.operators.ordering import previous_distinct

BATCH = "batch_exec_date"
EXTRACT = "row_extract_dttm"


def _whole_row(df: DataFrame):
    return F.struct(*[F.col(c) for c in df.columns])


def _landing_keys(key: str) -> list[str]:
    return [BATCH, EXTRACT, key]


def _rows_of_repeated_keys(landed: DataFrame, repeated: DataFrame, key: str) -> DataFrame:
    """Landed rows whose (batch, landing, key) is in ``repeated`` (a small, pre-aggregated set)."""
    return landed.alias("l").join(repeated.alias("r"), [F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")) for c in _landing_keys(key)], "left_semi")


def landed_batch_profile(landed: DataFrame, watermark_column: str = "order_date", key: str = "order_id") -> DataFrame:
    """Per batch: rows, distinct keys, landings, repeated rows, NULL watermarks and range.

    Exact repeats share their (batch, landing, key), so the rows are first
    reduced to one per (batch, landing, key) over those narrow columns; whole
    rows are compared only for the keys held more than once.  No wide row is
    shuffled except those few.
    """
    per_key = landed.groupBy(*_landing_keys(key)).agg(
        F.count(F.lit(1)).alias("__n"),
        F.count_if(F.col(watermark_column).isNull()).alias("__nulls"),
        F.min(watermark_column).alias("__min"),
        F.max(watermark_column).alias("__max"),
    )
    repeated_keys = per_key.where(F.col("__n") >= 2)
    repeats = (
        _rows_of_repeated_keys(landed, repeated_keys, key)
        .groupBy(*landed.columns)
        .agg(F.count(F.lit(1)).alias("__copies"))
        .groupBy(BATCH)
        .agg(F.sum(F.col("__copies") - 1).alias("__repeated"))
    )
    profile = per_key.groupBy(BATCH).agg(
        F.sum("__n").alias("row_count"),
        F.count_distinct(key).alias("distinct_orders"),
        F.count_distinct(EXTRACT).alias("landings"),
        F.sum("__nulls").alias("null_order_dates"),
        F.min("__min").alias("min_order_date"),
        F.max("__max").alias("max_order_date"),
    )
    return profile.join(repeats, BATCH, "left").select(
        BATCH,
        F.col("row_count").cast("bigint").alias("row_count"),
        "distinct_orders",
        "landings",
        F.coalesce(F.col("__repeated"), F.lit(0)).cast("bigint").alias("repeated_rows"),
        F.col("null_order_dates").cast("bigint").alias("null_order_dates"),
        "min_order_date",
        "max_order_date",
    )


def stage_duplicate_keys(landed: DataFrame, key: str = "order_id") -> DataFrame:
    """Keys held by two or more rows of one landing (batch id, extract time).

    A plain upsert would insert such a key twice.  ``distinct_rows`` counts
    the different whole rows among them; whole rows are compared only for
    these keys.
    """
    counts = (
        landed.groupBy(*_landing_keys(key)).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") >= 2)
    )
    variants = (
        _rows_of_repeated_keys(landed, counts, key)
        .groupBy(*_landing_keys(key))
        .agg(F.count_distinct(_whole_row(landed)).alias("distinct_rows"))
    )
    return counts.join(variants, _landing_keys(key), "inner").select(*_landing_keys(key), "rows", "distinct_rows")


def batch_windows(landed: DataFrame) -> DataFrame:
    """Extract window of every landed batch: from the previous batch id to its own.

    The window runs from the previous distinct batch id present, inclusive,
    to the batch's own id, exclusive; the earliest batch has no lower end.
    """
    return previous_distinct(landed, BATCH).select(
        BATCH,
        parse_batch_id(F.col("previous")).alias("window_start"),
        parse_batch_id(F.col(BATCH)).alias("window_end"),
    )


def landed_out_of_window(landed: DataFrame, watermark_column: str = "order_date") -> DataFrame:
    """Landed rows whose watermark value falls outside their batch's extract window."""
    windows = batch_windows(landed)
    value = F.col(watermark_column)
    issue = (
        F.when(F.col("window_start").isNotNull() & (value < F.col("window_start")), F.lit("before_window"))
        .when(value >= F.col("window_end"), F.lit("after_window"))
    )
    return (
        landed.where(value.isNotNull())
        .join(windows, BATCH, "inner")
        .withColumn("issue", issue)
        .where(F.col("issue").isNotNull())
        .select(*landed.columns, "issue")
    )


def change_classification(landed: DataFrame, key: str = "order_id") -> DataFrame:
    """Each (key, batch) landing as 'insert' (the key's first batch) or 'update'.

    The first batch per key is an aggregate combined map-side and joined back,
    so a key landing in many batches is never gathered into one task.
    """
    pairs = landed.select(key, BATCH).distinct()
    first = landed.groupBy(key).agg(F.min(BATCH).alias("__first"))
    return pairs.join(first, key, "inner").select(
        key, BATCH,
        F.when(F.col(BATCH) == F.col("__first"), F.lit("insert")).otherwise(F.lit("update")).alias("change_type"),
    )


QUARANTINE_REASONS = ("null_order_date", "bad_batch_id", "bad_extract_time")


def quarantine_reason(watermark_column: str = "order_date"):
    """First reason a landed row cannot be merged or watermarked, or NULL for a good row."""
    return (
        F.when(F.col(watermark_column).isNull(), F.lit("null_order_date"))
        .when(~is_batch_id(BATCH), F.lit("bad_batch_id"))
        .when(~is_batch_id(EXTRACT), F.lit("bad_extract_time"))
    )


def split_bad_rows(landed: DataFrame, watermark_column: str = "order_date") -> tuple[DataFrame, DataFrame]:
    """(good rows unchanged, bad rows with a ``reason`` column)."""
    reason = quarantine_reason(watermark_column)
    bad = landed.withColumn("reason", reason).where(F.col("reason").isNotNull())
    good = landed.where(reason.isNull())
    return good, bad


def approx_distinct_keys_per_batch(landed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct orders and customers per batch.

    With ``rsd`` 0.01 the relative error stays well inside 5%; the sketches
    merge map-side, so no exact distinct set is ever built.
    """
    return landed.groupBy(BATCH).agg(
        F.approx_count_distinct("order_id", rsd).cast("double").alias("approx_orders"),
        F.approx_count_distinct("customer_code", rsd).cast("double").alias("approx_customers"),
    )


def last_landings(landed: DataFrame) -> DataFrame:
    """Rows of each batch's last landing (its greatest extract time)."""
    last = landed.groupBy(BATCH).agg(F.max(EXTRACT).alias(EXTRACT))
    return landed.join(last, [BATCH, EXTRACT], "left_semi").select(*landed.columns)


def replay_batches(landed: DataFrame, key: str = "order_id") -> DataFrame:
    """Target left by applying every batch's last landing as an upsert, in batch order.

    Sequential upserts leave, for each key, the rows of the last batch that
    holds it, exact repeats kept.  That closed form is computed in one pass
    (the newest batch per key, aggregated map-side and semi-joined back), so
    the result is the same however a run is interrupted.
    """
    rows = last_landings(landed)
    newest = rows.groupBy(key).agg(F.max(BATCH).alias(BATCH))
    return rows.join(newest, [key, BATCH], "left_semi").select(*landed.columns)


def resume_point(target: DataFrame):
    """Greatest batch id written into the target, as a one-row DataFrame."""
    return target.agg(F.max(BATCH).alias("resume_point"))


def apply_batches_after(target: DataFrame, landed: DataFrame, resume_point: str | None, key: str = "order_id") -> DataFrame:
    """Bring a target up to date with the landed batches newer than ``resume_point``.

    Target rows whose key occurs in no applied batch stay unchanged; every
    other key takes the rows of the last applied batch holding it.
    """
    newer = landed if resume_point is None else landed.where(F.col(BATCH) > F.lit(resume_point))
    applied = replay_batches(newer, key)
    kept = target.join(applied.select(key).distinct(), key, "left_anti")
    return kept.select(*target.columns).unionByName(applied.select(*target.columns))


def duplicate_target_keys(target: DataFrame, key: str = "order_id") -> DataFrame:
    """Keys held by more than one target row, with the number of different rows and batches.

    A stage that held a key twice leaves it twice in the target; such keys
    break one-row-per-key readers and are fixed by :func:`keep_latest`.
    """
    return (
        target.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(_whole_row(target)).alias("distinct_rows"),
            F.min(BATCH).alias("first_batch"),
            F.max(BATCH).alias("last_batch"),
        )
        .where(F.col("rows") > 1)
    )


def landing_gaps(landed: DataFrame) -> DataFrame:
    """Calendar days between the first and last landed batch on which no batch landed.

    Works on the distinct batch days (one row per day), never on the rows.
    """
    days = landed.select(F.to_date(parse_batch_id(BATCH)).alias("day")).where(F.col("day").isNotNull()).distinct()
    span = days.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    return calendar.join(days, "day", "left_anti").select(F.col("day").alias("missing_day"))
