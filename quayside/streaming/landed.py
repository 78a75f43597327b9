"""Applying landed batches as a stream.

Each run of a query (``trigger(availableNow=True)``) processes the files
landed since the last run; the checkpoint records which files were applied,
so a restart after a stop resumes without losing or re-applying files.
Results are published as new table versions after every micro-batch, so
readers never see a partial one.  The outcome does not depend on the order
in which files arrive: every merge keeps, per key, the row with the greatest
(batch id, extract time), which is commutative and idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.sinks.ranges import RANGE, range_of, touched_ranges
from quayside.sinks.tables import TableStore, bucketed_input

BATCH = "batch_exec_date"
EXTRACT = "row_extract_dttm"


def landed_stream(
    spark: SparkSession, path: str, schema: StructType | str, glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Landed Parquet files under ``path`` (recursively) as a stream of rows.

    ``max_files_per_trigger`` bounds each micro-batch on a large backlog;
    left unset, one run applies everything new in one micro-batch, which
    suits targets that are republished after every micro-batch.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    return reader.parquet(path)


def _newest_struct(columns: list[str], key: str):
    rest = [c for c in columns if c not in (key, BATCH, EXTRACT)]
    return F.max(F.struct(BATCH, EXTRACT, *rest))


def newest_per_key(df: DataFrame, key: str = "order_id") -> DataFrame:
    """One row per key: greatest (batch id, extract time); exact repeats collapse."""
    columns = df.columns
    return df.groupBy(key).agg(_newest_struct(columns, key).alias("__r")).select(key, "__r.*").select(*columns)


def run_available(writer, checkpoint: str) -> None:
    """Run a streaming query over everything that arrived since its checkpoint."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_upsert(
    stream: DataFrame, store: TableStore, target: str, checkpoint: str, key: str = "order_id", buckets: int | None = None
) -> DataFrame:
    """Apply landed rows to ``target`` so each key keeps its newest landed row.

    The target must exist (adopt or publish it first) and hold one row per
    key.  Of a target kept in ranges of its key, a micro-batch rewrites only those it
    touches.  With ``buckets`` the target is kept bucketed by key, so the joins
    against it shuffle only the micro-batch.  Every micro-batch recomputes only the keys it touches (their
    target rows against the arrived rows); untouched rows pass through the
    anti join unchanged, and the result is published as a new version.
    """
    columns = store.read(target).columns

    bucket_by = (buckets, [key]) if buckets else None

    def apply(batch: DataFrame, _epoch: int) -> None:
        arrived = batch.select(*columns)
        if layout := store.layout(target):
            touched = touched_ranges(store, target, arrived)
            merged = newest_per_key(store.read_some(target, touched).unionByName(arrived), key)
            store.replace_parts(target, merged.withColumn(RANGE, range_of(layout)), RANGE, touched)
            return
        current = store.read(target)
        touched = arrived.select(key).distinct()
        contenders = current.join(touched, key, "left_semi").select(*columns).unionByName(arrived)
        untouched = current.join(touched, key, "left_anti").select(*columns)
        if bucket_by is not None and store.bucket_spec(target) != bucket_by:
            untouched = bucketed_input(untouched, bucket_by)
        merged = untouched.unionByName(bucketed_input(newest_per_key(contenders, key), bucket_by))
        store.publish(target, merged, bucket_by=bucket_by)

    run_available(stream.writeStream.foreachBatch(apply), checkpoint)
    return store.read(target)


def _merge_by_keys(store: TableStore, result: str, updates: DataFrame, keys: list[str], buckets: int | None) -> None:
    """Replace the result rows of the updated keys and publish (bucketed by the keys when asked)."""
    bucket_by = (buckets, keys) if buckets else None
    updates = bucketed_input(updates, bucket_by)
    if store.exists(result):
        kept = store.read(result).join(updates.select(*keys), keys, "left_anti").select(*updates.columns)
        if bucket_by is not None and store.bucket_spec(result) != bucket_by:
            kept = bucketed_input(kept, bucket_by)
        updates = kept.unionByName(updates)
    store.publish(result, updates, bucket_by=bucket_by)


def stream_keep_latest(
    stream: DataFrame, store: TableStore, result: str, checkpoint: str, key: str = "order_id", buckets: int | None = None
) -> DataFrame:
    """Maintain the newest landed row of every key in ``result``.

    The streaming aggregation keeps, per key, only the newest row in its
    state store; each micro-batch's changed keys replace their rows in the
    published result.
    """
    columns = stream.columns
    newest = stream.groupBy(key).agg(_newest_struct(columns, key).alias("__r"))

    def apply(batch: DataFrame, _epoch: int) -> None:
        _merge_by_keys(store, result, batch.select(key, "__r.*").select(*columns), [key], buckets)

    run_available(newest.writeStream.outputMode("update").foreachBatch(apply), checkpoint)
    return store.read(result)


def stream_batch_counts(
    stream: DataFrame, store: TableStore, result: str, checkpoint: str, key: str = "order_id", buckets: int | None = None
) -> DataFrame:
    """Rows and distinct keys of every landed batch, kept up to date from the stream.

    The streaming state holds a row count per (batch, key); each micro-batch
    replaces the changed counts in the published table, and the per-batch
    totals are an aggregation over it.
    """
    counts = stream.groupBy(BATCH, key).agg(F.count(F.lit(1)).alias("rows"))

    def apply(batch: DataFrame, _epoch: int) -> None:
        _merge_by_keys(store, result, batch.select(BATCH, key, "rows"), [BATCH, key], buckets)

    run_available(counts.writeStream.outputMode("update").foreachBatch(apply), checkpoint)
    return store.read(result).groupBy(BATCH).agg(
        F.sum("rows").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("distinct_orders")
    )
