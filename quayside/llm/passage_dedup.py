"""Removal of long word passages that an earlier document already holds.

Recompression: in rounds, short runs of one symbol and then pairs of neighbouring
symbols are replaced by new symbols.  A symbol's name is a hash of what it stands
for, so all tasks give the same names without asking each other, and which pairs
merge depends on their names alone.  Two occurrences of a passage may therefore be
named differently near their ends, but alike in their interior.  The smallest
interior symbol of every window says where in it to look: the words around that
symbol mark the window.  Documents that share marks may share the window, and those
windows are then compared as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.candidates import with_shared_marks, without_spans
from quayside.llm.slices import SLICE_BYTES, raw_bytes, text_slices
from quayside.llm.storage import written
from quayside.llm.word_hashes import as_longs, hash_words, joined, mixed, sliding_min, window_hashes, within_texts

#: Most words that a symbol may stand for after each round.
ROUNDS = (2, 4, 4)
#: A run or pair across a passage's end hides fewer words of it than the symbol has, twice a round.
MARGIN = sum(2 * (most - 1) for most in ROUNDS)
#: Makes the second hash of a window independent of the first.
CHECK = np.uint64(0xA5A5F00D5EED1234)
SHORTEST_WINDOW = 2 * MARGIN + 2 * max(ROUNDS)


def recompress(names: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the symbols after all rounds, and the word that each starts with."""
    start, width = np.arange(len(names)), np.ones(len(names), np.int64)
    for number, most in enumerate(ROUNDS):
        if len(names) < 2:
            break
        first = np.ones(len(names), bool)
        first[1:] = (names[1:] != names[:-1]) | (text[1:] != text[:-1])
        heads = np.flatnonzero(first)
        count = np.diff(heads, append=len(names))
        folded = (count > 1) & (count * width[heads] <= most)
        names, width = names.copy(), width.copy()
        names[heads[folded]] = joined(names[heads[folded]], count[folded].astype(np.uint64))
        width[heads[folded]] *= count[folded]
        left = first | ~np.repeat(folded, count)
        names, text, start, width = names[left], text[left], start[left], width[left]

        side = (mixed(names + np.uint64(number + 1)) & np.uint64(1)).astype(bool)
        pair = np.flatnonzero(~side[:-1] & side[1:] & (text[:-1] == text[1:]) & (width[:-1] + width[1:] <= most))
        names[pair] = joined(names[pair], names[pair + 1])
        width[pair] += width[pair + 1]
        left = np.ones(len(names), bool)
        left[pair + 1] = False
        names, text, start, width = names[left], text[left], start[left], width[left]
    return names, start


def window_marks(words: np.ndarray, bounds: np.ndarray, window: int) -> np.ndarray:
    """Hash of the words around the smallest interior symbol of the window from each word on.

    Where that symbol stands depends on the window alone, and those words lie inside it.
    """
    if len(words) < window:
        return np.zeros(0, np.uint64)
    names, start = recompress(words, np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)))
    places = np.uint64(len(words).bit_length())  # the first of equal symbols is the smallest
    at = np.full(len(words), np.uint64(2**64 - 1))
    at[start] = names >> places << places | start.astype(np.uint64)
    inner = window - 2 * MARGIN - max(ROUNDS) + 1
    smallest = sliding_min(at, inner)[MARGIN : MARGIN + len(words) - window + 1]
    symbol = (smallest & np.uint64((1 << int(places)) - 1)).astype(np.int64)
    return window_hashes(words, 2 * MARGIN + max(ROUNDS))[symbol - MARGIN]


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Documents without the words that stand in a repeated window.

    ``docs`` needs doc_id and text; all columns are kept.  A window is ``window``
    consecutive words of one document; it is repeated if a document with a smaller id
    holds the same words.  Windows are judged on the texts as given.  White space around
    what is cut stays; untouched texts stay as they are, and null texts become empty.
    Rows with the same id do not cut each other; rows without an id come last.  An empty
    table gives no rows.  Windows are the same if two independent 64-bit hashes of their words agree.
    """
    if window < SHORTEST_WINDOW:
        raise ValueError(f"windows need {SHORTEST_WINDOW} words at least")

    def marks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, _, _, bounds = hash_words(texts)
        valid = np.flatnonzero(within_texts(bounds, window))
        return window_marks(words, bounds, window)[valid], np.searchsorted(bounds, valid, side="right") - 1

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, starts, ends, bounds = hash_words(batch.column("text"))
            offsets = raw_bytes(batch.column("text"))[1]
            found, valid = window_marks(words, bounds, window), within_texts(bounds, window)
            whole, check = window_hashes(words, window), window_hashes(mixed(words ^ CHECK), window)
            wanted = np.zeros(len(valid), bool)
            for n, shared in enumerate(batch.column("shared")):
                part = slice(bounds[n], min(bounds[n + 1], len(valid)))
                wanted[part] = np.isin(found[part], np.asarray(shared.values).view(np.uint64))
            at = np.flatnonzero(wanted & valid)
            text = np.searchsorted(bounds, at, side="right") - 1
            yield pa.RecordBatch.from_arrays([
                as_longs(whole[at]), as_longs(check[at]), batch.column("doc_id").take(pa.array(text)), batch.column("variant").take(pa.array(text)),
                pa.array((starts[at] - offsets[text]).astype(np.int32)), pa.array((ends[at + window - 1] - offsets[text]).astype(np.int32)),
            ], names=["window", "check", "doc_id", "variant", "start", "end"])

    marked = written(with_shared_marks(docs, marks, within=False, slice_bytes=SLICE_BYTES), "marked-texts")
    searched = marked.where("shared IS NOT NULL").select("doc_id", "variant", "text", "shared")
    found = searched.mapInArrow(windows, "window long, check long, doc_id long, variant int, start int, end int")
    first = found.groupBy("window", "check").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id")
    first = written(first.select("window", "check", "first_id"), "repeated-windows")  # a table of its own, so that Spark can split a frequent window's join
    spans = found.join(first, ["window", "check"]).where("doc_id > first_id")
    left = without_spans(marked, spans, lambda data: len(data.split()), window)
    columns = [F.col("kept").cast("string").alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]
    return left.select(*columns)
