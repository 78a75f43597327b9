"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from quayside.session import work_dir


#: Lets Spark delete a query's shuffle files when the query ends.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """The rows of ``df``, written as Parquet to the shared folder and read back.

    Cuts the lineage: what follows reads files that every executor sees, so a
    lost executor costs no recomputation, and a result used twice is computed once.
    The shuffle files that led to it are not needed again and make room at once.
    """
    return _write(df, work_dir(df.sparkSession, purpose))


@contextmanager
def written_for_now(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """As :func:`written`, but the files make room when the ``with`` block ends."""
    context, path = df.sparkSession.sparkContext, work_dir(df.sparkSession, purpose)
    try:
        yield _write(df, path)
    finally:
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def _write(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
