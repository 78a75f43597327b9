"""Source scans.

A source is either a set of files (Parquet by default) or a JDBC database.
Scans are lazy DataFrames: filters and projections applied afterwards reach
the Parquet reader (``PushedFilters``, ``ReadSchema``) or the database's
WHERE clause, so an incremental extract never reads the whole table.
"""

from __future__ import annotations

import os
import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Environment-variable names accepted as password settings.
_ENV_NAME = re.compile(r"[A-Z][A-Z0-9_]*")


@dataclass(frozen=True)
class JdbcSource:
    """A JDBC connection.  ``password_env`` names the environment variable holding the secret."""

    url: str
    user: str | None = None
    password_env: str | None = None
    driver: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def secret(self) -> str | None:
        """The password, read from the environment variable the config names."""
        if not self.password_env:
            return None
        if not _ENV_NAME.fullmatch(self.password_env):
            # The setting is not a variable name (it may be a plaintext secret): never echo it.
            raise ValueError("the password setting must name an environment variable")
        value = os.environ.get(self.password_env)
        if value is None:
            raise KeyError(f"environment variable {self.password_env} is not set")
        return value

    def reader(self, spark: SparkSession):
        r = spark.read.format("jdbc").option("url", self.url)
        if self.user:
            r = r.option("user", self.user)
        secret = self.secret()
        if secret is not None:
            r = r.option("password", secret)
        if self.driver:
            r = r.option("driver", self.driver)
        # Timestamps without zone read as TIMESTAMP_NTZ, like the landed data.
        r = r.option("preferTimestampNTZ", "true")
        for k, v in self.options.items():
            r = r.option(k, v)
        return r


@dataclass(frozen=True)
class FileSource:
    """Tables stored as files: ``paths`` maps 'schema.table' to a path."""

    paths: Mapping[str, str]
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def path(self, schema: str | None, table: str) -> str:
        name = f"{schema}.{table}" if schema else table
        if name not in self.paths:
            raise KeyError(f"no files registered for source table {name!r}")
        return self.paths[name]

    def reader(self, spark: SparkSession, schema: StructType | str | None = None):
        r = spark.read.format(self.format).options(**self.options)
        return r.schema(schema) if schema is not None else r


def quote_identifier(name: str, quote: str = '"') -> str:
    """Quote one SQL identifier, doubling embedded quotes (names may hold spaces)."""
    return quote + name.replace(quote, quote * 2) + quote


def qualified_name(schema: str | None, table: str, quote: str = '"') -> str:
    """``schema.table`` with both parts quoted."""
    parts = [schema, table] if schema else [table]
    return ".".join(quote_identifier(p, quote) for p in parts)


def jdbc_table_reader(spark: SparkSession, source: JdbcSource, schema: str | None, table: str):
    """The reader of a whole database table (quoted name, so spaces are allowed)."""
    return source.reader(spark).option("dbtable", qualified_name(schema, table))


def jdbc_query_reader(spark: SparkSession, source: JdbcSource, query: str):
    """The reader of a query run by the database."""
    return source.reader(spark).option("query", query)


def jdbc_ranges_reader(
    spark: SparkSession, source: JdbcSource, schema: str | None, table: str,
    column: str, lower: int, upper: int, num_partitions: int,
):
    """The reader of a table split into ``num_partitions`` ranges of ``column`` (one query per range)."""
    return (
        jdbc_table_reader(spark, source, schema, table)
        .option("partitionColumn", column)
        .option("lowerBound", str(lower))
        .option("upperBound", str(upper))
        .option("numPartitions", str(num_partitions))
    )


def scan_table(
    spark: SparkSession,
    source: FileSource | JdbcSource,
    schema: str | None,
    table: str,
    declared: StructType | str | None = None,
) -> DataFrame:
    """Every row and column of a source table.

    ``declared`` fixes the schema instead of taking it from the data; for a
    JDBC source the database's own types are used and must match it.
    """
    if isinstance(source, JdbcSource):
        df = jdbc_table_reader(spark, source, schema, table).load()
        if declared is not None:
            want = declared if isinstance(declared, StructType) else StructType.fromDDL(declared)
            df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in want.fields])
        return df
    return source.reader(spark, declared).load(source.path(schema, table))


def scan_query(spark: SparkSession, source: FileSource | JdbcSource, query: str, tables: Mapping[str, tuple] | None = None) -> DataFrame:
    """The result of a query run at the source.

    For JDBC the query text is sent to the database, so only its rows and
    columns leave it.  For files, ``tables`` maps each name used in the query
    to (schema, table); Spark pushes
    the query's filters and projection into the file scans.
    """
    if isinstance(source, JdbcSource):
        return jdbc_query_reader(spark, source, query).load()
    return spark.sql(query, **{name: source.reader(spark).load(source.path(*table)) for name, table in (tables or {}).items()})


def range_predicates(column: str, lower: int, upper: int, num_partitions: int) -> list[Column]:
    """Predicates splitting ``column`` into ``num_partitions`` ranges over [lower, upper).

    The bounds only split the work: the first range also takes values below
    ``lower`` and NULLs, the last one values at or above its start, so no row
    is dropped or read twice.
    """
    if num_partitions < 1:
        raise ValueError("num_partitions must be positive")
    if num_partitions == 1 or upper <= lower:
        return [F.lit(True)]
    n = min(num_partitions, upper - lower)
    bounds = [lower + (upper - lower) * i // n for i in range(1, n)]
    c = F.col(column)
    preds = [(c < bounds[0]) | c.isNull()]
    for lo, hi in zip(bounds, bounds[1:]):
        preds.append((c >= lo) & (c < hi))
    preds.append(c >= bounds[-1])
    return preds


def scan_partitioned(
    spark: SparkSession,
    source: FileSource | JdbcSource,
    schema: str | None,
    table: str,
    column: str,
    lower: int,
    upper: int,
    num_partitions: int,
    declared: StructType | str | None = None,
) -> DataFrame:
    """Read a table as parallel ranges of a numeric column; the bounds never filter.

    JDBC uses Spark's ``partitionColumn``/``lowerBound``/``upperBound``/
    ``numPartitions``, one query and one task per range.  Files are read
    once, by as many tasks as they need, and their rows dealt to one task per range.
    """
    if isinstance(source, JdbcSource):
        return jdbc_ranges_reader(spark, source, schema, table, column, lower, upper, num_partitions).load()
    base = scan_table(spark, source, schema, table, declared)
    ranges = range_predicates(column, lower, upper, num_partitions)
    return base.repartitionById(len(ranges), F.coalesce(*[F.when(inside, number) for number, inside in enumerate(ranges)]))


def read_landed_batch(spark: SparkSession, batch_dir: str, schema: StructType | str | None = None) -> DataFrame:
    """Every Parquet file under one landed batch folder, recursively; no partition column is added."""
    r = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(batch_dir)
