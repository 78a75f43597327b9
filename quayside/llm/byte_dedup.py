"""Removal of long byte strings that stand earlier in the corpus.

Every window of bytes is placed by the smallest 32-byte hash in it and the 32 bytes next
to that on its longer side, its anchor; equal windows have equal anchors at equal
places.  The surroundings of anchors that occur more than once are sorted column by
column, from the right: each round puts one more byte in front of every string and
brings their order (the Burrows-Wheeler order of the collection) and the lengths of
the common prefixes of neighbours up to date.  Neighbours with a common prefix as long
as a window are repeats, byte for byte.  Spark's sorted shuffle files are the
sequential storage the rounds read from.

Copies of a string are told apart from it where the texts are read, so what many
documents share, or one repeats over and over, is not sent on time and again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.candidates import with_shared_marks, without_spans
from quayside.llm.slices import raw_bytes, text_slices
from quayside.llm.storage import written
from quayside.llm.word_hashes import joined, mixed, sliding_min, within_texts

GRAM = 32
#: Bits for a place within a slice; the rest of a key orders the hashes.
PLACE = np.uint64(28)
#: Byte-wise arrays take a multiple of the text's memory.
SLICE = 1_000_000
#: Strings sorted at once.
STRINGS = 100_000
#: Strings that a reading task remembers at once, to know their copies.
REMEMBERED = 100_000
#: ``string`` is null where all of it, up to ``end``, is known to stand earlier.
CONTEXT = "anchor long, doc_id long, variant int, start int, before int, end int, string binary"


def anchored_windows(texts: pa.Array, window: int) -> tuple[np.ndarray, ...]:
    """Windows with one anchor in common, as runs: place and hash of its smallest part, its own hash and place, first and last window, text."""
    data, offsets = raw_bytes(texts)
    valid = np.flatnonzero(within_texts(offsets, window))
    if not len(valid):
        return tuple(np.zeros(0, t) for t in (np.int64, np.uint64, np.uint64, *[np.int64] * 4))
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.empty(len(data), np.uint64)
    for k in range(min(8, len(data))):
        part = eight[k::8]
        part[:] = np.frombuffer(padded, np.uint64, len(part), k)
    sixteen = joined(eight[:-8], eight[8:])
    grams = joined(sixteen[:-16], sixteen[16:])[: len(data) - GRAM + 1]
    keys = grams >> PLACE << PLACE | np.arange(len(grams), dtype=np.uint64)
    smallest = (sliding_min(keys, window - GRAM + 1)[valid] & np.uint64((1 << int(PLACE)) - 1)).astype(np.int64)
    text = np.searchsorted(offsets, valid, side="right") - 1
    # Common phrases are told apart by what stands next to them, on the side where the window has more.
    anchor = smallest - GRAM * (smallest - valid >= (window - GRAM) // 2)
    new = np.ones(len(valid), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (smallest[1:] != smallest[:-1]) | (text[1:] != text[:-1])
    heads = np.flatnonzero(new)
    tails = np.append(heads[1:], len(valid)) - 1
    part, place = smallest[heads], anchor[heads]
    return part, grams[part], joined(grams[place], grams[place + GRAM]), place, valid[heads], valid[tails], text[heads]


class KnownStrings:
    """The earliest place seen of each string, for as many strings as there is room for."""

    def __init__(self) -> None:
        self.places: dict[tuple[bytes, int], tuple[int, int, int]] = {}

    def repeats(self, strings: list[bytes], before: list[int], places: list[tuple[int, int, int]]) -> np.ndarray:
        """Which strings are known from an earlier place; the others become known."""
        repeated = np.zeros(len(strings), bool)
        for n, (key, place) in enumerate(zip(zip(strings, before), places)):
            if self.places.get(key, place) < place:
                repeated[n] = True
            else:
                if len(self.places) >= REMEMBERED:
                    self.places.clear()
                self.places[key] = place
        return repeated


def merged_spans(text: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first and the last of each run of overlapping spans, given in order, of one text."""
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (start[1:] > end[:-1])
    first = np.flatnonzero(new)
    return first, np.append(first[1:], len(text))[: len(first)] - 1


def repeated_columns(strings: list[bytes], before: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last window of each string that an earlier string holds at the same place.

    The strings are in order of the corpus and aligned at their anchors, ``before`` bytes
    from the start.  Strings without such a window have a first one of -1.
    """
    n, left = len(strings), int(before.max())
    sizes = np.fromiter(map(len, strings), np.int64, n)
    begin = left - before
    table = np.zeros((int((begin + sizes).max()), n), np.uint8)
    rows = np.repeat(np.arange(n), sizes)
    inside = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    table[inside + begin[rows], rows] = np.frombuffer(b"".join(strings), np.uint8)
    last_column = begin + sizes - 1
    first, last = np.full(n, -1), np.full(n, -1)
    order, common = np.zeros(0, np.int64), np.zeros(1, np.int32)  # common[i]: of order[i - 1] and order[i]
    for column in range(len(table) - 1, -1, -1):
        entering = np.flatnonzero(last_column == column)
        if len(entering):  # nothing follows their last byte, which sorts before everything
            order = np.concatenate([entering, order])
            common = np.concatenate([np.zeros(len(entering), np.int32), common])
        symbol = table[column, order]
        moved = np.argsort(symbol, kind="stable")
        low, high = moved[:-1] + 1, moved[1:] + 1
        same = symbol[moved[1:]] == symbol[moved[:-1]]
        fresh = np.zeros(len(order) + 1, np.int32)
        ranges = np.column_stack([low[same], high[same]]).ravel()
        if len(ranges):
            fresh[1:-1][same] = np.minimum.reduceat(common, ranges)[::2] + 1
        order, common = order[moved], fresh
        if column > left:
            continue
        blocks = np.flatnonzero(common[:-1] < window)
        mine = (begin[order] <= column) & (column + window <= last_column[order] + 1)
        earliest = np.minimum.reduceat(np.where(mine, order, n), blocks)
        repeat = order[mine & (order > np.repeat(earliest, np.diff(blocks, append=len(order))))]
        last[repeat] = np.where(last[repeat] < 0, column, last[repeat])
        first[repeat] = column
    return np.where(first < 0, -1, first - begin), last - begin


def remove_repeated_bytes(docs: DataFrame, window: int = 100) -> DataFrame:
    """Bytes of every document that no repeated window covers.

    ``docs`` needs doc_id and text (UTF-8; null is empty).  A window of ``window`` bytes (96 at least) of
    one document is repeated if the same bytes start earlier: in a document with a smaller
    id, or before it in the same one.  Returns doc_id, n_bytes, kept (the remaining
    bytes, which may break a character) and n_spans (removed stretches).  Different texts
    under one id count as following each other; documents without an id come last.
    Repeated rows are one document and are cut alike.  An empty table gives no rows.
    """

    def marks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        part, mark, _, _, _, _, text = anchored_windows(texts, window)
        once = np.diff(part, prepend=-1) != 0  # a part may belong to two anchors, one on each side
        return mark[once], text[once]

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = KnownStrings()
        for batch in text_slices(batches, limit=SLICE):
            _, mark, anchors, place, head, tail, text = anchored_windows(batch.column("text"), window)
            data, offsets = raw_bytes(batch.column("text"))
            wanted = np.zeros(len(anchors), bool)
            ends = np.searchsorted(text, np.arange(batch.num_rows + 1))
            for n, shared in enumerate(batch.column("shared")):
                part = slice(ends[n], ends[n + 1])
                wanted[part] = np.isin(mark[part], np.asarray(shared.values).view(np.uint64))
            at, whole = np.flatnonzero(wanted), data.tobytes()
            row, before = text[at], place[at] - head[at]
            start, end = head[at] - offsets[row], tail[at] + window - offsets[row]
            strings = [whole[a : b + window] for a, b in zip(head[at].tolist(), tail[at].tolist())]
            ids, variants = (batch.column(c).to_numpy()[row] for c in ("doc_id", "variant"))
            repeated = known.repeats(strings, before.tolist(), list(zip(ids.tolist(), variants.tolist(), start.tolist())))
            new, old = np.flatnonzero(~repeated), np.flatnonzero(repeated)
            first, last = merged_spans(row[old], start[old], end[old])
            # Anything spreads the repeats over the tasks; they are compared with nothing.
            spread = mixed((ids[old[first]] + start[old[first]]).astype(np.uint64))
            rows = np.concatenate([new, old[first]])
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([anchors[at[new]], spread]).view(np.int64)), pa.array(ids[rows]), pa.array(variants[rows]),
                pa.array(start[rows].astype(np.int32)), pa.array(before[rows].astype(np.int32)),
                pa.array(end[np.concatenate([new, old[last]])].astype(np.int32)),
                pa.array([strings[n] for n in new.tolist()] + [None] * len(first), pa.binary()),
            ], names=["anchor", "doc_id", "variant", "start", "before", "end", "string"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, known = None, 0  # the first ``known`` rows held stand for rows already reported
        for batch in _then_none(_without_repeated_rows(batches)):
            if batch is not None:
                sure = batch.column("string").is_null()
                yield batch.filter(sure).select(["doc_id", "variant", "start", "end"])
                batch = batch.filter(pc.invert(sure))
                held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
                if held.num_rows - known < STRINGS:
                    continue
            if held is None or held.num_rows == known:
                return
            anchors = held["anchor"].to_numpy()
            # The last anchor may go on in the next batch, so it waits unless it fills all the room.
            cut = held.num_rows if batch is None else _last_group(anchors)
            whole_group = cut <= known
            ready = held if batch is None or whole_group else held.slice(0, cut)
            strings, before = ready["string"].to_pylist(), ready["before"].to_numpy().astype(np.int64)
            first, last = repeated_columns(strings, before, window)
            hit = np.flatnonzero(first >= 0)
            hit = hit[hit >= known]
            start = ready["start"].to_numpy()[hit]
            rows = pa.array(hit)
            yield pa.RecordBatch.from_arrays([
                ready["doc_id"].take(rows).combine_chunks(), ready["variant"].take(rows).combine_chunks(),
                pa.array((start + first[hit]).astype(np.int32)), pa.array((start + last[hit] + window).astype(np.int32)),
            ], names=["doc_id", "variant", "start", "end"])
            if batch is None:
                return
            if whole_group:  # one string stands for all that are equal
                seen: dict[tuple[bytes, int], int] = {}
                for n, key in enumerate(zip(strings, before.tolist())):
                    seen.setdefault(key, n)
                held, known = held.take(pa.array(list(seen.values()))), len(seen)
            else:
                held, known = held.slice(cut), 0

    marked = written(with_shared_marks(docs.select("doc_id", "text"), marks, within=True, slice_bytes=SLICE), "marked-texts")
    searched = marked.where("shared IS NOT NULL").select("doc_id", "variant", "text", "shared")
    strings = searched.mapInArrow(surroundings, CONTEXT)
    ordered = strings.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "variant", "start")
    spans = ordered.mapInArrow(compare, "doc_id long, variant int, start int, end int")
    left = without_spans(marked.withColumn("row", F.struct("row.doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"))), spans, len, window)
    return left.select("row.doc_id", "row.n_bytes", "kept", "n_spans")


def _without_repeated_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted strings once each, where a document was given twice."""
    last = None
    for batch in batches:
        keys = np.column_stack([batch.column(c).to_numpy().astype(np.int64) for c in ("anchor", "doc_id", "variant", "start")])
        if len(keys):
            new = np.append(last is None or (keys[0] != last).any(), (keys[1:] != keys[:-1]).any(axis=1))
            last = keys[-1]
            yield batch if new.all() else batch.filter(pa.array(new))


def _then_none(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _last_group(anchors: np.ndarray) -> int:
    """Where the run of the last anchor starts."""
    other = np.flatnonzero(anchors != anchors[-1])
    return int(other[-1]) + 1 if len(other) else 0
