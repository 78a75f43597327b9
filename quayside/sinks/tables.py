"""Targets published as versions, so readers never see a partial table.

A table lives in a folder of the lake: each write goes to new folders, then a
small pointer file says which folders the table now consists of.  Pointers are
numbered, the greatest number counts, and a number can be taken only once: of two
writers that change a table at the same time, the second one applies its change on
top of the first one's.  Writing a new version while reading the current one is
safe (the job may read its own target), a failed write leaves the previous
target whole, and an existing Parquet dataset can be adopted as the first
version without copying it.

A table may be kept in parts (:meth:`TableStore.replace_parts`), of which a write
replaces some and leaves the others' files alone.  Very many small parts share files
(:meth:`TableStore.replace_small_parts`), so the number of files follows the rows, not the parts.

A version may be bucketed by key (``bucket_by``).  Reading it then gives a
DataFrame already hash-partitioned by that key, so a join on the key (the
upsert's anti join) shuffles only the other side, never the target.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quayside.sinks import fs

#: Start of the names of pointer files; a number follows.
POINTER = "_current-"
#: Number of the appended part that a row comes from.
PART = "__part"
#: Write option: with value 2, tasks and not the driver move finished files into place.
COMMIT_IN_TASKS = "mapreduce.fileoutputcommitter.algorithm.version"
#: Of tables whose parts share files: the part of a row, and the write that it comes from.
SMALL_PART, WRITTEN = "__small_part", "__written"


def _safe(name: str) -> str:
    return name.replace("/", "_")


@dataclass
class TableStore:
    """Versioned Parquet tables under ``root``; tables are named 'schema.table'."""

    spark: SparkSession
    root: str

    def folder(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{_safe(name)}"

    def _newest_pointer(self, name: str) -> tuple[int, dict | None]:
        """(number of the newest pointer, what it says); (0, None) for a table that does not exist."""
        pointers = [n for n in fs.list_names(self.spark, self.folder(name)) if n.startswith(POINTER)]
        if not pointers:
            return 0, None
        return int(pointers[-1].removeprefix(POINTER)), json.loads(fs.read_text(self.spark, f"{self.folder(name)}/{pointers[-1]}"))

    def _pointer_value(self, name: str) -> dict | None:
        return self._newest_pointer(name)[1]

    def _existing(self, name: str) -> dict:
        value = self._pointer_value(name)
        if value is None:
            raise FileNotFoundError(f"table {name!r} does not exist")
        return value

    def location(self, name: str) -> str | None:
        """Folder of the current version; None for tables that do not exist or are kept in parts."""
        return (self._pointer_value(name) or {}).get("path")

    def exists(self, name: str) -> bool:
        return self._pointer_value(name) is not None

    def read(self, name: str) -> DataFrame:
        """The current version, with any appended parts (a bag union)."""
        base, parts = self.read_parts(name)
        return base if parts is None else base.unionByName(parts.drop(PART))

    def read_parts(self, name: str) -> tuple[DataFrame, DataFrame | None]:
        """(current version, rows of all appended parts or None).

        However many parts there are, they are one scan; the column ``PART`` numbers
        them in append order.
        """
        return self._read_value(self._existing(name))

    def _read_value(self, value: dict) -> tuple[DataFrame, DataFrame | None]:
        if "parts" in value:
            return self._read_folders(value, value["parts"].values()), None
        if "part_list" in value:
            return self._read_small_parts(value), None
        if "buckets" in value:
            base = self._read_bucketed(value["path"], value["buckets"], value["bucket_columns"])
        else:
            base = self.spark.read.parquet(value["path"])
        parts = value.get("appended", [])
        if not parts:
            return base, None
        number = F.regexp_extract(F.col("_metadata.file_path"), r"/a-(\d+)-[0-9a-f]+/[^/]*$", 1).cast("int")
        return base, self.spark.read.parquet(*parts).withColumn(PART, number)

    def append(self, name: str, df: DataFrame) -> str:
        """Add rows as a new part of the current version without rewriting it.

        The part is written first, then listed in the pointer in one step, after all
        parts that others listed in the meantime.  Appends accumulate until :meth:`compact`
        or the next :meth:`publish`.
        """
        self._existing(name)
        unique = uuid.uuid4().hex
        written = f"{self.folder(name)}/new-{unique}"
        df.write.mode("errorifexists").parquet(written)

        def add(value: dict) -> dict:
            nonlocal written
            number = value.get("parts_so_far", 0)
            part = f"{self.folder(name)}/a-{number}-{unique}"
            if part != written:  # no pointer lists it yet
                fs.rename(self.spark, written, part)
                written = part
            return {**value, "parts_so_far": number + 1, "appended": [*value.get("appended", []), part]}

        self._change(name, add)
        return written

    def ensure(self, name: str, schema: str) -> None:
        """Create an empty table unless there is one, also if several writers try at once."""
        if not self.exists(name):
            version = f"{self.folder(name)}/v-{uuid.uuid4().hex}"
            self.spark.createDataFrame([], schema).write.mode("errorifexists").parquet(version)
            self._change(name, lambda value: value or {"path": version})

    def compact(self, name: str, fold: Callable[[DataFrame, DataFrame | None], DataFrame]) -> None:
        """Write the table as one version: ``fold`` of its current version and its appended parts.

        Parts that others append while this runs stay as parts on top of the new version.
        """
        before = self._existing(name)
        version = f"{self.folder(name)}/v-{uuid.uuid4().hex}"
        fold(*self._read_value(before)).write.mode("errorifexists").parquet(version)

        def replace(value: dict) -> dict:
            if value.get("path") != before.get("path"):
                raise RuntimeError(f"{name!r} was published anew while it was being compacted")
            later = value.get("appended", [])[len(before.get("appended", [])):]
            return {"path": version, "appended": later, "parts_so_far": value.get("parts_so_far", 0)}

        self._change(name, replace)

    def _read_folders(self, value: dict, folders: Iterable[str]) -> DataFrame:
        schema, paths = StructType.fromJson(value["schema"]), list(folders)
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def parts(self, name: str) -> dict[str, str]:
        """Folder of each part of a table kept in parts; of small parts, the write that each comes from."""
        value = self._pointer_value(name) or {}
        if "part_list" in value:
            return dict(map(tuple, self.spark.read.parquet(value["part_list"]).select(SMALL_PART, WRITTEN).collect()))
        return dict(value.get("parts", {}))

    def layout(self, name: str) -> dict:
        """What :meth:`replace_parts` was told about how rows are dealt to parts."""
        return dict((self._pointer_value(name) or {}).get("layout", {}))

    def read_some(self, name: str, labels: Iterable[str]) -> DataFrame:
        """Rows of the given parts; those without rows are passed over."""
        value = self._existing(name)
        return self._read_folders(value, [value["parts"][p] for p in labels if p in value["parts"]])

    def replace_parts(self, name: str, df: DataFrame, part: str, labels: Iterable[str] | None = None, layout: dict | None = None) -> None:
        """Replace the parts ``labels`` of a table by the rows of ``df``, in one step; all other parts keep their files.

        The column ``part`` says which part a row belongs to (letters, digits, ``-`` and
        ``_``); it is not stored.  Without ``labels`` the whole table is replaced.  One job
        writes all parts; Spark splits large ones and joins small ones.  Writers of different parts can run at once.
        """
        version = f"{self.folder(name)}/p-{uuid.uuid4().hex}"
        df.hint("rebalance", part).write.mode("errorifexists").partitionBy(part).parquet(version)
        found = [n for n in fs.list_names(self.spark, version) if n.startswith(f"{part}=")]
        new = {n.removeprefix(f"{part}="): f"{version}/{n}" for n in found}
        gone = None if labels is None else set(map(str, labels))

        def replace(value: dict | None) -> dict:
            old = {} if gone is None or value is None else {k: v for k, v in value["parts"].items() if k not in gone}
            return {"schema": df.drop(part).schema.jsonValue(), "parts": old | new, "layout": layout or (value or {}).get("layout", {})}

        self._change(name, replace)

    def replace_small_parts(self, name: str, df: DataFrame, part: str, labels: DataFrame | None = None) -> None:
        """Like :meth:`replace_parts`, for very many small parts, which share files.

        ``labels`` has the replaced parts in its column ``part``.  A list kept beside the rows says which write
        each part comes from; rows of earlier writes of a part stay in their files, and readers pass them over.
        """
        unique = uuid.uuid4().hex
        version = f"{self.folder(name)}/s-{unique}"
        df.withColumnRenamed(part, SMALL_PART).hint("rebalance", SMALL_PART).write.mode("errorifexists").parquet(version)
        schema = df.drop(part).schema.jsonValue()
        new = self.spark.read.parquet(version).select(SMALL_PART).distinct().withColumn(WRITTEN, F.lit(f"s-{unique}"))
        gone = None if labels is None else labels.select(F.col(part).alias(SMALL_PART))

        def replace(value: dict | None) -> dict:
            listed = new
            if gone is not None and value is not None:
                old = self.spark.read.parquet(value["part_list"])
                listed = old.join(gone.unionByName(new.select(SMALL_PART)), SMALL_PART, "left_anti").unionByName(new)
            part_list = f"{self.folder(name)}/l-{uuid.uuid4().hex}"
            listed.write.mode("errorifexists").parquet(part_list)
            writes = [r[0] for r in self.spark.read.parquet(part_list).select(WRITTEN).distinct().collect()]
            return {"schema": schema, "part_list": part_list, "writes": sorted(writes), "folder": self.folder(name)}

        self._change(name, replace)

    def _read_small_parts(self, value: dict) -> DataFrame:
        schema = StructType.fromJson(value["schema"])
        if not value["writes"]:
            return self.spark.createDataFrame([], schema)
        stored = StructType([*schema.fields, StructField(SMALL_PART, StringType())])
        rows = self.spark.read.schema(stored).parquet(*[f"{value['folder']}/{w}" for w in value["writes"]])
        if len(value["writes"]) > 1:
            # The folder of a row's file; a regular expression would take longer than reading the row.
            written = F.substring_index(F.substring_index(F.col("_metadata.file_path"), "/", -2), "/", 1)
            current = self.spark.read.parquet(value["part_list"])
            rows = rows.withColumn(WRITTEN, written).join(current, [SMALL_PART, WRITTEN], "left_semi")
        return rows.select(*schema.names)

    def publish_together(self, df: DataFrame, part: str, tables: dict[str, tuple[str, list[str]]]) -> None:
        """Write new versions of several tables with one job, then switch to each.

        ``tables`` gives the name and the columns of the table for every value of the column ``part``
        (letters, digits, ``-`` and ``_``).
        """
        version = f"{self.root.rstrip('/')}/_together/p-{uuid.uuid4().hex}"
        df.hint("rebalance", part).write.mode("errorifexists").partitionBy(part).parquet(version)
        for value, (name, columns) in tables.items():
            schema = StructType([df.schema[c] for c in columns])
            self._switch(name, {"schema": schema.jsonValue(), "parts": {"all": f"{version}/{part}={value}"}, "layout": {}})

    def _read_bucketed(self, path: str, buckets: int, columns: list[str]) -> DataFrame:
        # The bucket layout is known only to the catalog: describe the version
        # as an external table for as long as it takes to resolve it.
        schema = self.spark.read.parquet(path).schema.toDDL()
        alias = f"quayside_read_{uuid.uuid4().hex}"
        cols = ", ".join(f"`{c}`" for c in columns)
        self.spark.sql(
            f"CREATE TABLE `{alias}` ({schema}) USING parquet "
            f"CLUSTERED BY ({cols}) INTO {int(buckets)} BUCKETS LOCATION '{path}'"
        )
        try:
            return self.spark.table(alias)
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS `{alias}`")

    def bucket_spec(self, name: str) -> tuple[int, list[str]] | None:
        """(buckets, key columns) of the current version, or None when it is not bucketed."""
        value = self._pointer_value(name)
        if not value or "buckets" not in value:
            return None
        return int(value["buckets"]), list(value["bucket_columns"])

    def _change(self, name: str, change: Callable[[dict | None], dict]) -> None:
        """Take the next pointer number with ``change`` of the newest pointer; again if another writer was first."""
        while True:
            number, value = self._newest_pointer(name)
            if fs.create_text(self.spark, f"{self.folder(name)}/{POINTER}{number + 1:012d}", json.dumps(change(value))):
                return

    def _switch(self, name: str, value: dict) -> None:
        self._change(name, lambda _: value)

    def adopt(self, name: str, path: str) -> None:
        """Make an existing Parquet dataset the current version of ``name`` (no copy)."""
        fs.mkdirs(self.spark, self.folder(name))
        self._switch(name, {"path": path})

    def publish(
        self,
        name: str,
        df: DataFrame,
        partition_by: list[str] | None = None,
        bucket_by: tuple[int, list[str]] | None = None,
        before_switch: Callable[[DataFrame], None] | None = None,
    ) -> str:
        """Write ``df`` as a new version, then switch the pointer to it in one step.

        ``bucket_by`` = (buckets, key columns) writes the version bucketed by
        key; rows should arrive hash-partitioned by the same key into the same
        number of partitions (as :func:`bucketed_input` arranges) so each task
        writes one file per bucket.  Returns the version folder.  The old
        version is left for readers still using it.  ``before_switch`` is called with
        the new version while readers still see the old one; if it fails, they go on to.
        """
        version = f"{self.folder(name)}/v-{uuid.uuid4().hex}"
        if bucket_by is None:
            writer = df.write.mode("errorifexists")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(version)
            if before_switch:
                before_switch(self.spark.read.parquet(version))
            self._switch(name, {"path": version})
            return version
        buckets, columns = int(bucket_by[0]), list(bucket_by[1])
        alias = f"quayside_write_{uuid.uuid4().hex}"
        writer = df.write.format("parquet").option("path", version).bucketBy(buckets, *columns)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        try:
            writer.saveAsTable(alias)
        finally:
            # An external table: dropping its catalog entry keeps the files.
            self.spark.sql(f"DROP TABLE IF EXISTS `{alias}`")
        if before_switch:
            before_switch(self.spark.read.parquet(version))
        self._switch(name, {"path": version, "buckets": buckets, "bucket_columns": columns})
        return version


def bucketed_input(df: DataFrame, bucket_by: tuple[int, list[str]] | None) -> DataFrame:
    """Hash-partition rows by the bucket key into the bucket count (no-op without buckets)."""
    if bucket_by is None:
        return df
    return df.repartition(int(bucket_by[0]), *bucket_by[1])


@dataclass(frozen=True)
class LandingZone:
    """Landed batches: ``{root}/{fileSystem}/{directory}/{schema}/{table}/{partitionColName}={batch}/``."""

    root: str

    def table_dir(self, file_system: str, directory: str, schema: str, table: str) -> str:
        return "/".join([self.root.rstrip("/"), file_system, directory, schema, table])

    def batch_dir(self, file_system: str, directory: str, schema: str, table: str, partition_col: str, batch_id: str) -> str:
        return f"{self.table_dir(file_system, directory, schema, table)}/{partition_col}={batch_id}"


def land_batch(df: DataFrame, batch_dir: str) -> str:
    """Write an extract as compressed Parquet into its batch folder, replacing only that folder.

    The extract is written as many part files in parallel.  An empty extract
    still leaves a readable folder with the schema.
    """
    df.write.mode("overwrite").option("compression", "snappy").parquet(batch_dir)
    return batch_dir


def overwrite_table(store: TableStore, name: str, df: DataFrame) -> DataFrame:
    """Replace a table with new contents: write the new version, then switch to it."""
    store.publish(name, df)
    return store.read(name)


def create_target_from_stage(store: TableStore, name: str, stage: DataFrame) -> DataFrame:
    """First incremental load: the target becomes the stage, schema taken from the stage."""
    return overwrite_table(store, name, stage)
