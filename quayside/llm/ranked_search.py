"""Ranked lexical search: the documents that share the weightiest words with each query.

Documents and queries are vectors over the words of the queries, and a score is their
inner product.  Every task arranges its documents in ball trees: a ball has a centre and a
radius, so no document in it can score above ``query . centre + |query| * radius``.  A query
opens balls best first and stops when no ball left can reach its list.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from quayside.llm.slices import text_slices
from quayside.llm.storage import written

#: Words: runs of ASCII letters and digits and of all characters beyond ASCII.
_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_LOWER = {c: c + 32 for c in range(65, 91)}

VECTORS = "doc_id long, n long, terms array<int>, tfs array<long>"
FOUND = "item int, doc_id long, score long"
#: Sorts documents without an id behind all others.
_NO_ID = np.iinfo(np.int64).max

TREE_ROWS, TREE_TERMS, LEAF_ROWS = 8192, 4_000_000, 64


def term_counts(text: str | None) -> Counter:
    """Words of a whole text, A to Z in lower case, with the number of times each occurs."""
    return Counter(map(itemgetter(0), _TERM.finditer((text or "").translate(_LOWER))))


def _vectors(docs: DataFrame, numbers: dict[str, int]) -> DataFrame:
    """Every document with words: how many it has, and how often it has each word of the queries."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            ids, sizes, terms, tfs = [], [], [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                counts = term_counts(text.as_py())
                if counts:
                    known = sorted((numbers[t], n) for t, n in counts.items() if t in numbers)
                    ids.append(doc_id)
                    sizes.append(counts.total())
                    terms.append([t for t, _ in known])
                    tfs.append([n for _, n in known])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(tfs, pa.list_(pa.int64()))],
                names=["doc_id", "n", "terms", "tfs"],
            )

    return docs.select("doc_id", "text").mapInArrow(count, VECTORS)


@dataclass
class _Rows:
    """Sparse rows: those of row i lie from ``starts[i]`` to ``starts[i + 1]``; none is empty."""

    ids: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    values: np.ndarray  # exact integers

    def take(self, rows: np.ndarray) -> _Rows:
        sizes = np.diff(self.starts)[rows]
        starts = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(self.starts[rows] - starts[:-1], sizes) + np.arange(starts[-1])
        return _Rows(self.ids[rows], starts, self.terms[at], self.values[at])

    def dot(self, dense: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
        return np.add.reduceat((self.values if values is None else values) * dense[self.terms], self.starts[:-1])


@dataclass
class _Ball:
    terms: np.ndarray
    centre: np.ndarray
    radius: float
    rows: _Rows | None = None
    parts: tuple[_Ball, ...] = ()


def _ball(rows: _Rows, weights: np.ndarray) -> _Ball:
    """The tree over some rows; each ball is halved along the line between two of its far ends."""
    # Floats: squares of weighty words pass 64-bit integers.
    values, n = rows.values * weights[rows.terms].astype(float), len(rows.ids)
    centre = np.bincount(rows.terms, values, len(weights)) / n
    norms = np.add.reduceat(values * values, rows.starts[:-1])
    squares = norms - 2 * rows.dot(centre, values) + centre @ centre
    # Rounding moves a square by far less than this part of what it was computed from.
    radius = math.sqrt(max(squares.max(), 0) + 1e-11 * (norms.max() + centre @ centre))
    held = np.flatnonzero(centre)
    ball = _Ball(held.astype(np.int32), centre[held], radius)
    if n <= LEAF_ROWS:
        ball.rows = rows
        return ball

    def far(row: int) -> np.ndarray:
        a, b = rows.starts[row], rows.starts[row + 1]
        return np.bincount(rows.terms[a:b], values[a:b], len(weights))

    one = far(int(squares.argmax()))
    other = far(int((norms - 2 * rows.dot(one, values)).argmax()))
    order = np.argsort(rows.dot(one - other, values), kind="stable")
    ball.parts = tuple(_ball(rows.take(half), weights) for half in (order[:n // 2], order[n // 2:]))
    return ball


class _Best:
    """The documents found so far for one query, best first."""

    def __init__(self, size: int) -> None:
        self.size, self.scores, self.ids = size, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """The lowest score that can still enter the list."""
        return int(self.scores[-1]) if len(self.scores) == self.size else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            ids, scores = np.concatenate([self.ids, ids[good]]), np.concatenate([self.scores, scores[good]])
            order = np.lexsort((ids, -scores))[:self.size]
            self.ids, self.scores = ids[order], scores[order]


def _search(tree: _Ball, counts: np.ndarray, weights: np.ndarray, best: _Best) -> None:
    """Adds the tree's best documents for the query with these word counts."""
    length, exact = math.sqrt(counts @ counts), counts * weights

    def bound(ball: _Ball) -> float:
        return (counts[ball.terms] @ ball.centre + length * ball.radius) * (1 + 1e-9) + 1

    heap, opened = [(-bound(tree), 0, tree)], 0
    while heap and -heap[0][0] >= best.least:
        ball = heapq.heappop(heap)[2]
        if ball.rows is not None:
            best.add(ball.rows.ids, ball.rows.dot(exact))
        for part in ball.parts:
            opened += 1
            heapq.heappush(heap, (-bound(part), opened, part))


def _trees(batches: Iterator[pa.RecordBatch], n_docs: int, n_terms: int, weights: np.ndarray) -> Iterator[_Ball]:
    """Ball trees over the documents of a task, each small enough for memory."""
    parts: list[tuple] = []

    def tree() -> _Ball:
        ids, sizes, terms, values = (np.concatenate(x) for x in zip(*parts))
        parts.clear()
        return _ball(_Rows(ids, np.concatenate([[0], np.cumsum(sizes)]), terms, values), weights)

    for batch in batches:
        for start in range(0, batch.num_rows, 1024):
            some = batch.slice(start, 1024)
            sizes = np.diff(np.asarray(some.column("terms").offsets))
            if not sizes.any():
                continue
            terms, tfs = (np.asarray(some.column(c).flatten()) for c in ("terms", "tfs"))
            # Python's integers: the product may pass 64 bits in a corpus of billions of documents.
            lengths = np.array([75 + 25 * n * n_docs // n_terms for n in some.column("n").to_pylist()], np.int64)
            values = 1_000_000_000 * tfs // (1000 * tfs + 12 * np.repeat(lengths, sizes))
            ids = np.asarray(some.column("doc_id").fill_null(_NO_ID))
            parts.append((ids[sizes > 0], sizes[sizes > 0], terms, values))
            if sum(len(p[0]) for p in parts) >= TREE_ROWS or sum(len(p[2]) for p in parts) >= TREE_TERMS:
                yield tree()
    if parts:
        yield tree()


def _found(vectors: DataFrame, queries: list[Counter], n_docs: int, n_terms: int, weights: np.ndarray, top: int) -> DataFrame:
    """Each task's best documents for every query."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(top) for _ in queries]
        for tree in _trees(batches, n_docs, n_terms, weights):
            counts = np.zeros(len(weights), np.int64)
            for query, own in zip(queries, best):
                terms = np.fromiter(query, np.int64, len(query))
                counts[terms] = np.fromiter(query.values(), np.int64, len(query))
                _search(tree, counts, weights, own)
                counts[terms] = 0
        for item, own in enumerate(best):
            if len(own.ids):
                ids = pa.array(own.ids, mask=own.ids == _NO_ID)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), item, np.int32)), ids, pa.array(own.scores)], names=["item", "doc_id", "score"])

    return vectors.mapInArrow(search, FOUND)


def _ranked(docs: DataFrame, items: list[Row], top: int) -> DataFrame:
    queries = [term_counts(item["text"]) for item in items]
    numbers = {t: i for i, t in enumerate(sorted(set().union(*queries)))}
    vectors = written(_vectors(docs, numbers), "term-vectors")
    n_docs, n_terms = vectors.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(numbers), np.int64)
    for term, held in vectors.select(F.explode("terms").alias("t")).groupBy("t").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held + 1)))
    numbered = [Counter({numbers[t]: n for t, n in q.items()}) for q in queries]
    found = _found(vectors, numbered, n_docs, n_terms, weights, top)
    in_order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    best = found.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= top)
    names = docs.sparkSession.createDataFrame([(i, item["item_id"]) for i, item in enumerate(items)], "item int, item_id long")
    return best.join(names, "item").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 20, items_at_once: int = 20_000) -> DataFrame:
    """The ``top`` documents (doc_id, text) with the highest scores above 0 for every item (item_id, text).

    Returns item_id, rank (from 1), doc_id and score.  A word weighs more the fewer documents
    hold it, counts less each time it is repeated in a document, and less in long documents.
    Scores are exact integers; equal ones go by ascending doc_id, missing ids last.

    A null text has no words.  Repeated rows, of either table, count one by one.  Empty tables and
    items without known words give no rows.  Other columns, whatever their names, are ignored.  Items are held
    in memory, ``items_at_once`` at most; more of them take several passes over the documents.
    """
    items = items.select("item_id", "text")
    blocks = max(1, -(-items.count() // items_at_once))
    if blocks == 1:
        return _ranked(docs, items.collect(), top)
    # Dealt by place in a written table, so that repeated rows do not meet in one block.
    dealt = written(items.repartition(blocks).withColumn("block", F.spark_partition_id()), "search-items")
    ranked = [_ranked(docs, dealt.where(F.col("block") == b).collect(), top) for b in range(blocks)]
    result = ranked[0]
    for more in ranked[1:]:
        result = result.unionAll(more)
    return result
