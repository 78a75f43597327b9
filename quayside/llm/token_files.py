"""Token ids of a corpus as ORC files, in ascending order of the document ids.

ORC keeps integers run-length encoded in stripes that are read in parallel, with
row indexes and Bloom filters on the document id: looking up some documents reads
only the stripes, and within them the row groups, that can hold them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.slices import text_slices
from quayside.llm.token_ids import TokenIds

FILE_SCHEMA = "part int, doc_id long, stop long, ids array<int>"
TOTALS_SCHEMA = "part int, total long"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2, stripe_bytes: int = 64 << 20) -> None:
    """Encode every document, ``end_id`` last, into a new folder.

    ``docs`` needs doc_id and text; a null text is empty, and an empty table gives no
    rows.  Rows with the same id follow each other in order of their texts, rows without an id come
    first.  The ids are in the ORC files of ``ids``, where ``part`` numbers the files in
    order and ``stop`` counts the ids of one file up to the document's last.  ``totals`` has
    the ids of each file, so that a reader knows where a file starts without opening the others.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, part, before = TokenIds(tokenizer), TaskContext.get().partitionId(), 0
        for batch in text_slices(batches):
            ids, ends = encoder.encode(batch.column("text"))
            rows = batch.num_rows
            ids = np.insert(ids, ends[1:], end_id).astype(np.int32)
            ends = ends + np.arange(rows + 1)
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(rows, part, np.int32)), batch.column("doc_id"), pa.array(before + ends[1:]), lists],
                names=["part", "doc_id", "stop", "ids"],
            )
            before += int(ends[-1])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    (
        ordered.mapInArrow(encode, FILE_SCHEMA)
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.create.index", "true")
        .option("orc.stripe.size", str(stripe_bytes))
        .orc(f"{path}/ids")
    )
    files = docs.sparkSession.read.schema(FILE_SCHEMA).orc(f"{path}/ids")
    files.groupBy("part").agg(F.max("stop").alias("total")).write.parquet(f"{path}/totals")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token folder: doc_id, start (ids of all documents before it) and ids."""
    files = spark.read.schema(FILE_SCHEMA).orc(f"{path}/ids")
    # One row per file: a window over them without a key stays small.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = spark.read.schema(TOTALS_SCHEMA).parquet(f"{path}/totals")
    before = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    start = F.col("before") + F.col("stop") - F.size("ids")
    return files.join(F.broadcast(before), "part").select("doc_id", start.alias("start"), "ids")


def token_digests(tokens: DataFrame) -> DataFrame:
    """Length and CRC-32 (of the ids as little-endian 32-bit integers) of every document's ids."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            ends, flat = np.asarray(lists.offsets), np.asarray(lists.values).astype("<u4")
            sums = [zlib.crc32(flat[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), pa.array(np.diff(ends).astype(np.int64)), pa.array(sums, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return tokens.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
