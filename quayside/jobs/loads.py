"""Full and incremental loads of one table.

Order of writes: land the extract, publish the target, then (in the caller)
log the outcome.  A crash before the log write replays the delta on the next
run, which is harmless for non-NULL keys because the upsert is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F

from quayside.functions.batch_ids import NO_WATERMARK
from quayside.jobs.lake import Lake
from quayside.operators.audit import BATCH_COLUMN, EXTRACT_TIME_COLUMN, add_audit_columns
from quayside.operators.dedup import keep_latest
from quayside.operators.history import split_deleted
from quayside.operators.landing import quarantine_reason, split_bad_rows
from quayside.operators.merge import upsert
from quayside.operators.schema import align_to_target
from quayside.operators.watermark import incremental_extract
from quayside.sinks.jdbc import jdbc_table_writer
from quayside.sinks.ranges import can_range, changed_rows, merge_ranges, store_in_ranges
from quayside.sinks.tables import bucketed_input, land_batch
from quayside.sources.tables import read_landed_batch, scan_partitioned, scan_query, scan_table


#: Rows that every load read, rejected and wrote, where the lake counts them.
ROW_COUNTS = "control.row_counts"
COUNTS = "source_name string, table_name string, exec_date string, rows_read long, rows_rejected long, rows_written long"


@dataclass(frozen=True)
class TableSpec:
    """The typed settings of one table config."""

    source_name: str
    table_name: str
    load_behavior: str
    source_schema: str | None
    source_table: str
    file_system: str
    directory: str
    file_name: str | None
    partition_col: str
    target_schema: str | None
    target_table: str
    stage_schema: str | None = None
    watermark_column: str | None = None
    lookback_days: int = 0
    primary_key: tuple[str, ...] = ()
    config_id: int | None = None
    reader_query: str | None = None
    partition_column: str | None = None
    partition_lower: str | None = None
    partition_upper: str | None = None
    partition_count: int = 16
    connection: Row | None = field(default=None, compare=False)

    @property
    def target_name(self) -> str:
        """Name in the table store; sources may use the same schema and table names."""
        return ".".join(part for part in (self.source_name, self.target_schema, self.target_table) if part)

    @classmethod
    def from_row(cls, row: Row) -> "TableSpec":
        """Build from a row of :func:`quayside.config.control.parse_config` joined with names."""
        d = row.asDict()
        return cls(
            source_name=d["source_name"],
            table_name=d["table_name"],
            load_behavior=d["load_behavior"],
            source_schema=d["source_schema"],
            source_table=d["source_table"],
            file_system=d["file_system"],
            directory=d["directory"],
            file_name=d.get("file_name"),
            partition_col=d.get("partition_col") or "exec_date",
            target_schema=d.get("target_schema"),
            target_table=d.get("target_table") or d["table_name"],
            stage_schema=d.get("stage_schema"),
            watermark_column=d.get("watermark_column"),
            lookback_days=d.get("lookback_days") or 0,
            primary_key=tuple(d.get("primary_key") or ()),
            config_id=d.get("id"),
            reader_query=_setting(d.get("reader_query")),
            partition_column=_setting(d.get("partition_column")),
            partition_lower=_setting(d.get("partition_lower")),
            partition_upper=_setting(d.get("partition_upper")),
            connection=row,
        )

    def check(self) -> None:
        """Reject settings a load cannot run with."""
        if self.load_behavior not in ("full", "incr"):
            raise ValueError(f"unknown load behaviour {self.load_behavior!r}")
        if self.load_behavior == "incr" and not self.watermark_column:
            raise ValueError("an incremental load needs a watermark column")
        if self.load_behavior == "incr" and not self.primary_key:
            raise ValueError("an incremental load needs a primary key")


def _setting(value: str | None) -> str | None:
    return None if value in (None, "", "None") else value


def read_source(lake: Lake, spec: TableSpec) -> DataFrame:
    """The source table as the config says: a query, parallel ranges or the whole table."""
    source = lake.source_for(spec.source_name, spec.connection)
    if spec.reader_query:
        return scan_query(lake.spark, source, spec.reader_query)
    if spec.partition_column and spec.partition_lower and spec.partition_upper:
        return scan_partitioned(
            lake.spark, source, spec.source_schema, spec.source_table, spec.partition_column,
            int(spec.partition_lower), int(spec.partition_upper), spec.partition_count,
        )
    return scan_table(lake.spark, source, spec.source_schema, spec.source_table)


def batch_dir(lake: Lake, spec: TableSpec, batch_id: str) -> str:
    """The landing folder of one batch of a configured table."""
    folder = lake.landing.batch_dir(
        spec.file_system, spec.directory, spec.source_schema or "", spec.source_table, spec.partition_col, batch_id
    )
    return f"{folder}/{spec.file_name}.parquet" if spec.file_name else folder


def _set_aside(lake: Lake, name: str, rows: DataFrame) -> None:
    """Add rows to a quarantine table, creating it on first use."""
    if lake.store.exists(name):
        lake.store.append(name, rows)
    else:
        lake.store.publish(name, rows)


def _counted(lake: Lake, rows: DataFrame, write: Callable[[DataFrame], object], rejected: Column | None = None) -> dict[str, int]:
    """Write ``rows``; returns how many they were and, if the lake counts rows, how many are ``rejected``."""
    if not lake.count_rows:
        write(rows)
        return {}
    seen = Observation()
    write(rows.observe(seen, F.count("*").alias("rows"), F.count_if(rejected if rejected is not None else F.lit(False)).alias("rejected")))
    return seen.get


def _log_counts(lake: Lake, spec: TableSpec, batch_id: str, landed: dict[str, int], written: int | None = None) -> None:
    """Keep the counts of a load that has replaced its target; without ``written`` all good rows were."""
    if not lake.count_rows:
        return
    read, rejected = landed["rows"], landed["rejected"]
    row = (spec.source_name, spec.table_name, batch_id, read, rejected, read - rejected if written is None else written)
    lake.store.ensure(ROW_COUNTS, COUNTS)
    lake.store.append(ROW_COUNTS, lake.spark.createDataFrame([row], COUNTS))


def _database_copy(lake: Lake, spec: TableSpec) -> Callable[[DataFrame], None] | None:
    """Replaces the target's copy in the database, when one is configured.

    It runs on the new version before readers see it: if the database refuses the
    rows, the old target stays.
    """
    if lake.target_database is None:
        return None
    return lambda version: jdbc_table_writer(version, lake.target_database, spec.target_schema, spec.target_table).save()


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def full_load(lake: Lake, spec: TableSpec, batch_id: str, extract_time: datetime | None = None, source: DataFrame | None = None) -> DataFrame:
    """Snapshot the source into landing folder ``batch_id`` and replace the target from it.

    Rows deleted at the source disappear from the target.  A rerun with the
    same batch id replaces only that landing folder.  The previous target
    stays whole until the new version is published.
    """
    extract = add_audit_columns(source if source is not None else read_source(lake, spec), batch_id, extract_time or _now())
    landed_at = batch_dir(lake, spec, batch_id)
    counts = _counted(lake, extract, lambda rows: land_batch(rows, landed_at))
    landed = read_landed_batch(lake.spark, landed_at)
    lake.store.publish(spec.target_name, landed, before_switch=_database_copy(lake, spec))
    _log_counts(lake, spec, batch_id, counts)
    return lake.store.read(spec.target_name)


def incremental_load(
    lake: Lake,
    spec: TableSpec,
    batch_id: str,
    last_success: str,
    first_load: bool = False,
    extract_time: datetime | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Land the rows changed since ``last_success`` and upsert them into the target by key.

    The target is rebuilt from the stage on a first load, when the watermark
    is '-1' or when the target does not exist; otherwise the stage replaces
    every target row with a staged key.  The landed folder is the batch's
    stage.  Readers see the old or the new target, never a mix.
    """
    spec.check()
    target_exists = lake.store.exists(spec.target_name)
    watermark = NO_WATERMARK if first_load else last_success
    rebuild = first_load or watermark in (None, NO_WATERMARK) or not target_exists
    src = source if source is not None else read_source(lake, spec)
    delta = incremental_extract(src, spec.watermark_column, watermark, spec.lookback_days, target_exists and not rebuild)
    extract = add_audit_columns(delta, batch_id, extract_time or _now())
    landed_at = batch_dir(lake, spec, batch_id)
    bad_row = quarantine_reason(spec.watermark_column).isNotNull() if lake.quarantine_stage_rows else None
    counts = _counted(lake, extract, lambda rows: land_batch(rows, landed_at), bad_row)
    stage = read_landed_batch(lake.spark, landed_at)
    if lake.keep_stage_tables and spec.stage_schema:
        lake.store.publish(f"{spec.stage_schema}.{spec.target_table}", stage)
    keys = list(spec.primary_key)
    if lake.quarantine_stage_rows:
        stage, bad = split_bad_rows(stage, spec.watermark_column)
        _set_aside(lake, f"quarantine.{spec.target_table}", bad)
    if lake.dedupe_stage_keys:
        stage = keep_latest(stage, keys, [F.col(EXTRACT_TIME_COLUMN).desc()])
    if lake.write_only_changes and not rebuild:
        columns = [c for c in stage.columns if c not in (EXTRACT_TIME_COLUMN, BATCH_COLUMN)]
        stage = changed_rows(stage, lake.store.read(spec.target_name), keys, columns)
    written = None
    if lake.count_rows and (lake.dedupe_stage_keys or lake.write_only_changes):
        left = f"stage.{spec.target_name}.left"
        written = _counted(lake, stage, lambda rows: lake.store.publish(left, rows))["rows"]
        stage = lake.store.read(left)
    _merge_stage(lake, spec, stage, keys, rebuild)
    _log_counts(lake, spec, batch_id, counts, written)
    return lake.store.read(spec.target_name)


def _merge_stage(lake: Lake, spec: TableSpec, stage: DataFrame, keys: list[str], rebuild: bool) -> None:
    """Upsert the stage into the target, or make it the target."""
    if lake.rows_per_range and can_range(stage, keys) and lake.target_database is None:
        _load_ranges(lake, spec.target_name, stage, keys, rebuild)
        return
    bucket_by = (lake.target_buckets, keys) if lake.target_buckets else None
    if rebuild:
        lake.store.publish(spec.target_name, bucketed_input(stage, bucket_by), bucket_by=bucket_by, before_switch=_database_copy(lake, spec))
    else:
        target = lake.store.read(spec.target_name)
        aligned = bucketed_input(align_to_target(stage, target.schema), bucket_by)
        merged = upsert(target, aligned, keys)
        if bucket_by is not None and lake.store.bucket_spec(spec.target_name) != bucket_by:
            # First write of this layout: the old target arrives unbucketed.
            merged = bucketed_input(merged, bucket_by)
        lake.store.publish(spec.target_name, merged, bucket_by=bucket_by, before_switch=_database_copy(lake, spec))


def _load_ranges(lake: Lake, target: str, stage: DataFrame, keys: list[str], rebuild: bool) -> None:
    """Put the stage into a target kept in ranges of its key; a target not kept so yet is written whole."""
    store = lake.store
    if rebuild:
        store_in_ranges(store, target, stage, keys[0], lake.rows_per_range)
        return
    if not store.layout(target):
        old = store.read(target)
        store_in_ranges(store, target, upsert(old, align_to_target(stage, old.schema), keys), keys[0], lake.rows_per_range)
        return
    staged = f"stage.{target}"
    store.publish(staged, align_to_target(stage, store.read(target).schema))
    merge_ranges(store, target, store.read(staged))


def sync_source_deletes(lake: Lake, target_name: str, source: DataFrame, key: str) -> DataFrame:
    """Move the target rows whose key is gone from the complete ``source`` to ``archive.{target_name}``.

    The archive is written before the rows leave the target and holds every version of a row once,
    so a job that stopped in between can run again.
    """
    store, archive = lake.store, f"archive.{target_name}"
    kept, removed = split_deleted(store.read(target_name), source, key)
    # An order that comes back and is deleted again has another version, written by a later batch.
    version = [c for c in (key, BATCH_COLUMN) if c in removed.columns]
    store.publish(archive, upsert(store.read(archive), removed, version) if store.exists(archive) else removed)
    buckets = store.bucket_spec(target_name)
    store.publish(target_name, bucketed_input(kept, buckets), bucket_by=buckets)
    return store.read(target_name)


def load_table(lake: Lake, spec: TableSpec, batch_id: str, watermark: str, first_load: bool, extract_time: datetime | None = None) -> DataFrame:
    """Run the load the config asks for."""
    spec.check()
    if spec.load_behavior == "full":
        return full_load(lake, spec, batch_id, extract_time)
    return incremental_load(lake, spec, batch_id, watermark, first_load, extract_time)
