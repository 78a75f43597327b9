"""Packing of documents into as few fixed-length training sequences as possible.

Best fit over the lengths, not over the documents: however many documents there
are, they have at most ``capacity`` different lengths.  The counts by length are
matched on the Spark driver in bulk ("300 pairs of 1,400 and 640"), and each
document then finds its place from its rank among those of its length.

Pieces longer than a third of a sequence go first: a sequence holds two of them at
most, so each takes the largest partner that still fits.  Shorter pieces then fill
the smallest gap that takes them.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.slices import text_slices
from quayside.llm.storage import written
from quayside.llm.token_ids import TokenIds

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, place long"


def match_lengths(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Sequences for ``counts[length]`` pieces of each length.

    Returns runs (length, first rank, end rank, first sequence, offset): the pieces
    of that length with these ranks go one each into consecutive sequences.
    """
    left, used, runs = dict(counts), defaultdict(int), []
    gaps: dict[int, list[tuple[int, int, int]]] = defaultdict(list)  # gap: (first sequence, end, offset)
    sequences = 0

    def put(length: int, first: int, n: int, offset: int) -> None:
        runs.append((length, used[length], used[length] + n, first, offset))
        used[length] += n
        left[length] -= n

    large = sorted((x for x in counts if 3 * x > capacity), reverse=True)
    for length in large:
        for partner in (x for x in large if x <= min(length, capacity - length)):
            n = left[length] // 2 if partner == length else min(left[length], left[partner])
            if n:
                put(length, sequences, n, 0)
                put(partner, sequences, n, length)
                gaps[capacity - length - partner].append((sequences, sequences + n, length + partner))
                sequences += n
        if n := left[length]:
            put(length, sequences, n, 0)
            gaps[capacity - length].append((sequences, sequences + n, length))
            sequences += n
    for length in sorted((x for x in counts if 3 * x <= capacity), reverse=True):
        gap = length
        while left[length]:
            while gap <= capacity and not gaps.get(gap):
                gap += 1
            if gap > capacity:
                n = -(-left[length] // (capacity // length))
                gaps[capacity].append((sequences, sequences + n, 0))
                sequences, gap = sequences + n, capacity
            first, end, offset = gaps[gap].pop()
            n = min(end - first, left[length])
            put(length, first, n, offset)
            if first + n < end:
                gaps[gap].append((first + n, end, offset))
            gaps[gap - length].append((first, first + n, offset + length))
            gap = max(length, gap - length) if gap - length >= length else gap
    return runs


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Every document's ids, ``end_id`` last, cut into pieces of at most ``capacity``.

    ``task`` and ``place`` number the pieces of one length within each task.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, seen, task = TokenIds(tokenizer), defaultdict(int), TaskContext.get().partitionId()
        for batch in text_slices(batches):
            ids, ends = encoder.encode(batch.column("text"))
            rows = []
            for k, doc in enumerate(batch.column("doc_id").to_pylist()):
                own = np.append(ids[ends[k] : ends[k + 1]], np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(own), capacity)):
                    part = own[start : start + capacity]
                    rows.append((doc, piece, start, len(part), zlib.crc32(part), task, seen[len(part)]))
                    seen[len(part)] += 1
            schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("task", pa.int32()), ("place", pa.int64())])
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Place of every piece of every document in the packed sequences.

    ``docs`` needs doc_id and text; a null text is empty, so its document is the end
    id alone.  Repeated rows are packed as often as they come.  An empty table gives
    no rows.  Columns: doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    """
    spark = docs.sparkSession
    pieces = written(token_pieces(docs, tokenizer, capacity, end_id), "token-pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = {r.length: r.n for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    # At most some runs for each pair of lengths, whatever the number of documents: safe to broadcast.
    runs = spark.createDataFrame(match_lengths(counts, capacity), "length long, low long, high long, first long, offset long")
    ranked = pieces.join(before, ["length", "task"]).withColumn("rank", F.col("before") + F.col("place"))
    inside = (ranked.length == runs.length) & (ranked["rank"] >= runs.low) & (ranked["rank"] < runs.high)
    return ranked.join(F.broadcast(runs), inside).select(
        "doc_id", "piece", "start", ranked.length, "ids_crc32",
        (runs["first"] + ranked["rank"] - runs.low).alias("sequence_id"), "offset",
    )
