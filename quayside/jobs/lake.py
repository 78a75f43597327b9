"""Where a run reads and writes: sources, landing zone, targets and control tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession

from quayside.runlog.state import apply_recorded_parts
from quayside.sinks.tables import LandingZone, TableStore
from quayside.sources.tables import FileSource, JdbcSource

CONFIG_TABLE = "control.control_config"
LOG_TABLE = "control.run_log"


@dataclass
class Lake:
    """Sources by source name, the landing zone and the versioned table store.

    ``target_buckets`` stores incremental targets bucketed by their key into
    that many buckets, so each upsert joins the target without shuffling it.
    ``jdbc_url_template`` turns a config's ``url`` (a host) and ``database``
    into a JDBC URL for sources not registered by name, for example
    ``"jdbc:sqlserver://{url};databaseName={database}"``.  With
    ``keep_stage_tables`` each incremental batch's delta is also published as
    ``{stageSchema}.{targetTable}`` (the landed folder is the stage either way).
    With ``target_database`` every published target version is also written
    to the database table ``targetSchema.targetTable`` from that Parquet copy.
    ``rows_per_range`` keeps incremental targets whose key is one column of whole numbers
    in ranges of about that many rows instead: a load then writes only the ranges
    that it changes.  With ``write_only_changes`` staged rows that the target already holds, audit
    columns aside, are left out.
    With ``dedupe_stage_keys`` a stage that holds a key more than once keeps
    only one row for it (the latest extract) before the upsert, instead of
    inserting every copy.  With ``quarantine_stage_rows`` staged rows that
    cannot be merged or watermarked are appended, with their reason, to
    ``quarantine.{targetTable}`` and only the good rows are merged.
    With ``count_rows`` every load adds the rows that it read, rejected and wrote to
    ``control.row_counts``.  They are counted while they are written, not by another scan.
    """

    spark: SparkSession
    store: TableStore
    landing: LandingZone
    sources: Mapping[str, FileSource | JdbcSource] = field(default_factory=dict)
    config_table: str = CONFIG_TABLE
    log_table: str = LOG_TABLE
    target_buckets: int | None = None
    jdbc_url_template: str = "{url}"
    keep_stage_tables: bool = False
    target_database: JdbcSource | None = None
    dedupe_stage_keys: bool = False
    quarantine_stage_rows: bool = False
    rows_per_range: int | None = None
    write_only_changes: bool = False
    count_rows: bool = False

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        root: str,
        sources: Mapping[str, FileSource | JdbcSource] | None = None,
        target_buckets: int | None = None,
    ) -> "Lake":
        root = root.rstrip("/")
        return cls(
            spark, TableStore(spark, f"{root}/tables"), LandingZone(f"{root}/landing"), dict(sources or {}),
            target_buckets=target_buckets,
        )

    def config(self) -> DataFrame:
        return self.store.read(self.config_table)

    def log(self) -> DataFrame:
        """The run log: its last compacted version with the recorded outcome parts applied."""
        base, parts = self.store.read_parts(self.log_table)
        return apply_recorded_parts(base, parts)

    def compact_log(self) -> DataFrame:
        """Write the run log as one version again, in which each outcome replaced the earlier ones of its table and batch.

        Outcomes that other runs record in the meantime stay on top of it.
        """
        self.store.compact(self.log_table, apply_recorded_parts)
        return self.log()

    def source_for(self, source_name: str, settings: Row | None = None) -> FileSource | JdbcSource:
        """The registered source, or a JDBC source built from the config's connection settings."""
        if source_name in self.sources:
            return self.sources[source_name]
        if settings is not None and settings["url"]:
            url = self.jdbc_url_template.format(url=settings["url"], database=settings["source_database"] or "")
            return JdbcSource(url=url, user=settings["username"], password_env=settings["password_setting"])
        raise KeyError(f"no connection for source {source_name!r}")
