"""Targets for tables whose source columns changed over the months."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.type_union import TABLE, landed_columns, typed_row
from quayside.sinks.tables import TableStore

log = logging.getLogger(__name__)

LANDED = "landed.fields"
COLUMNS = "control.landed_columns"


#: Columns that tables written by one job may have together.
COLUMNS_TOGETHER = 100


def tables_together(tables: list[dict[str, str]]) -> tuple[list[int], list[dict[str, str]]]:
    """Deal tables (type by column) to jobs: the job of each table, and the columns of each job.

    Tables share a job if columns of the same name have the same type in all of them.
    """
    jobs: list[dict[str, str]] = []
    known: dict[tuple, int] = {}
    for columns in tables:
        like = tuple(sorted(columns.items()))
        if like in known:
            continue
        fits = (i for i, job in enumerate(jobs) if all(job.get(n, t) == t for n, t in like) and len(job.keys() | columns.keys()) <= COLUMNS_TOGETHER)
        if (at := next(fits, None)) is None:
            at = len(jobs)
            jobs.append({})
        jobs[at].update(columns)
        known[like] = at
    return [known[tuple(sorted(columns.items()))] for columns in tables], jobs


def unify_landed(store: TableStore, landed: DataFrame, max_workers: int = 8) -> DataFrame:
    """Write every table's landed batches to one target in types that hold them all; returns its columns.

    A target ``unified.{source}.{table}`` has every landed row with its ``landed_row_id`` and
    ``landed_batch``, and NULL where a batch lacks a column.  A table with conflicting types keeps the target it has.
    Tables whose columns go together are written by one job.  The rows are dealt by job once, so each reads only its own.
    """
    label = F.md5(F.to_json(F.struct(*TABLE)).cast("binary"))
    store.publish(COLUMNS, landed_columns(landed))
    columns = store.read(COLUMNS)
    tables = columns.groupBy(*TABLE, label.alias("part")).agg(
        F.collect_list(F.struct("column_name", "target_type")).alias("columns"), F.count_if(F.col("target_type").isNull()).alias("conflicts"))
    good = []
    for row in tables.collect():
        if row.conflicts:
            log.warning("%s.%s: %d columns have types that do not fit each other", row.source_name, row.table_name, row.conflicts)
        else:
            good.append(row)
    numbers, jobs = tables_together([dict(row.columns) for row in good])
    dealt = landed.sparkSession.createDataFrame([(row.part, n) for row, n in zip(good, numbers)], "target string, job int")
    rows = landed.withColumn("target", label).join(dealt, "target", "left")
    store.replace_parts(LANDED, rows.withColumn("part", F.coalesce(F.col("job").cast("string"), F.lit("none"))).drop("job"), "part")
    audit = [F.col("row_id").alias("landed_row_id"), F.col("batch_exec_date").alias("landed_batch")]

    def write(job: int) -> None:
        rows = store.read_some(LANDED, [str(job)]).select(F.col("target").alias("__target"), *audit, *typed_row(dict(sorted(jobs[job].items()))))
        own = [row for row, n in zip(good, numbers) if n == job]
        store.publish_together(rows, "__target", {
            row.part: (f"unified.{row.source_name}.{row.table_name}", ["landed_row_id", "landed_batch", *sorted(dict(row.columns))]) for row in own})

    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        list(pool.map(write, range(len(jobs))))
    return columns
