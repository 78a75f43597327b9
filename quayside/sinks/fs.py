"""Small file-system helpers over Hadoop's FileSystem API (works for any Hadoop path)."""

from __future__ import annotations

import threading
import uuid
from functools import cache
from urllib.parse import unquote, urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _conf(spark: SparkSession):
    return spark.sparkContext._jsc.hadoopConfiguration()


@cache
def _path_class(jvm):
    # Looking a class up by its packages takes longer than most calls on a file.
    return jvm.org.apache.hadoop.fs.Path


def _path(spark: SparkSession, path: str):
    return _path_class(_jvm(spark))(path)


def _fs(spark: SparkSession, path: str):
    return _path(spark, path).getFileSystem(_conf(spark))


def exists(spark: SparkSession, path: str) -> bool:
    """Whether the path exists."""
    return bool(_fs(spark, path).exists(_path(spark, path)))


def read_text(spark: SparkSession, path: str) -> str | None:
    """Whole content of a small text file, or None when it does not exist."""
    fs = _fs(spark, path)
    p = _path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = _jvm(spark).java.io.BufferedReader(_jvm(spark).java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


#: Local file systems rename over an existing file: within a process, one commit at a time.
_LOCAL_COMMITS = threading.Lock()


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small text file in one step; False, and no change, if it exists already.

    The text goes to a scratch file that is renamed without overwriting, so of several
    writers of one name exactly one succeeds, and readers never see a partial file.
    """
    jvm = _jvm(spark)
    target, fs = _path(spark, path), _fs(spark, path)
    scratch = _path(spark, f"{target.getParent().toString()}/.new-{uuid.uuid4().hex}")
    out = fs.create(scratch, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), _conf(spark))
    with _LOCAL_COMMITS:
        try:
            context.rename(scratch, target, spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0))
            return True
        except Py4JJavaError as error:
            fs.delete(scratch, False)
            if "FileAlreadyExistsException" in error.java_exception.getClass().getName():
                return False
            raise


def listed_files(spark: SparkSession, root: str) -> list[tuple[str, str]]:
    """(path below a folder, percent-encoded path without scheme and host) of all files below it.

    Names that start with ``_`` or ``.`` belong to other jobs and are left out.
    """
    # Spark's listing, as Hadoop's recursive one also asks for the owner of every file, which takes long on local disks.
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root).inputFiles()
    base = _fs(spark, root).makeQualified(_path(spark, root)).toUri().getRawPath().rstrip("/")
    raws = [urlsplit(f).path for f in files]
    found = [(unquote(raw[len(base) + 1:]), raw) for raw in raws]
    return [(path, raw) for path, raw in found if not any(step.startswith(("_", ".")) for step in path.split("/"))]


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or folder to a path that does not exist yet, and make the folders above it."""
    mkdirs(spark, new_path.rpartition("/")[0])
    if not _fs(spark, path).rename(_path(spark, path), _path(spark, new_path)):
        raise OSError(f"could not move {path} to {new_path}")


def mkdirs(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents."""
    _fs(spark, path).mkdirs(_path(spark, path))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Sorted names of the entries of a folder (empty when it does not exist)."""
    fs = _fs(spark, path)
    p = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def decoded(spark: SparkSession, raw_path: str) -> str:
    """The path that a percent-encoded one stands for."""
    return _jvm(spark).java.net.URI(raw_path).getPath()
