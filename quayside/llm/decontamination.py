"""Documents that hold benchmark items, also with a few characters changed.

If an item with at most k edits stands in a text and the item is cut into k + 1 pieces,
one piece at least is untouched.  All pieces are looked up by their hashes, in one pass
over the texts.  Around every hit, Myers' bit-parallel distance verifies two pieces, then
about four, and so on up to the whole item, so hits by chance cost little.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.slices import text_slices

#: Shorter items stand inside longer words by chance, so they must be whole words.
SHORT = 16
#: Thai to Khmer, Japanese and Chinese are written without spaces: any letter may begin or end a word.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]")
HITS = "doc_id long, item_id long, distance int, start long"
#: Characters hashed at once.
STRETCH = 1_000_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPREAD = np.uint64(0xD6E8FEB86659FD93)


def plain(text: str | None) -> str:
    """Lower case, with one space between words."""
    return " ".join((text or "").lower().split())


def edit_budget(length: int, max_edits: float) -> int:
    """Edits allowed in an item; one character at least must be left of it."""
    return min(int(max_edits * length + 1e-9), length - 1)


@lru_cache(1_000_000)
def spans_around(piece: int, length: int, edits: int) -> list[tuple[int, int, int]]:
    """Parts of an item around one of its edits + 1 pieces, the whole item last.

    Each span is (start, end, edits), with one edit less than it has pieces.  Halving an
    item with no more edits than that leaves a half of which the same is true, down to an
    untouched piece; so around that piece every span stays within its edits.
    """
    cut = lambda k: length * k // (edits + 1)
    low, high, spans = 0, edits + 1, [(0, length, edits)]
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (low, middle) if piece < middle else (middle, high)
        spans.append((cut(low), cut(high), high - low - 1))
    return spans[:-1][::-1] or spans


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Characters of all texts, a line end after each, and where each text starts."""
    codes = np.frombuffer("".join(t + "\n" for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    return codes, np.cumsum([0, *(len(t) + 1 for t in texts)])[:-1]


def string_hashes(codes: np.ndarray, lengths: Iterable[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each of the lengths, in order, the hash of as many characters from each place on."""
    codes, sums = codes.astype(np.uint64), np.zeros(len(codes) + 1, np.uint64)
    for length in range(1, min(len(codes), max(lengths, default=0)) + 1):
        sums = sums[:-1] * _BASE + codes[length - 1 :]
        if length in lengths:
            yield length, sums * _SPREAD


class PieceIndex:
    """Finds the pieces of many items in texts; 16 bytes hold a piece."""

    def __init__(self, items: list[str], max_edits: float) -> None:
        codes, starts = code_points(items)
        edits = [edit_budget(len(item), max_edits) for item in items]
        cuts = [start + len(item) * np.arange(e + 2) // (e + 1) for start, item, e in zip(starts.tolist(), items, edits)]
        begin = np.concatenate([np.zeros(0, int), *(c[:-1] for c in cuts)])
        sizes = np.concatenate([np.zeros(0, int), *(np.diff(c) for c in cuts)])
        number = np.repeat(np.arange(len(items), dtype=np.int32), np.array(edits, int) + 1)
        piece = np.concatenate([np.zeros(0, np.int32), *(np.arange(e + 1, dtype=np.int32) for e in edits)])
        self.of_length: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        for length, sums in string_hashes(codes, set(sizes.tolist())):
            mine = np.flatnonzero(sizes == length)
            keys = sums[begin[mine]]
            order = np.argsort(keys)
            self.of_length[length] = keys[order], number[mine[order]], piece[mine[order]]

    def filters(self) -> dict[int, tuple[np.uint64, np.ndarray]]:
        """Tables that rule out nearly all other strings at one look: how far to shift a hash, and the entries in use."""
        made = {}
        for length, (keys, _, _) in self.of_length.items():
            bits = max(16, int(16 * len(keys)).bit_length())
            used = np.zeros(1 << bits, bool)
            used[keys >> np.uint64(64 - bits)] = True
            made[length] = np.uint64(64 - bits), used
        return made

    def hits(self, codes: np.ndarray, filters: dict[int, tuple[np.uint64, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(place, item, piece) of all pieces in the characters, in order of their places."""
        longest, parts = max(self.of_length, default=1), [np.zeros((3, 0), int)]
        for at in range(0, len(codes), STRETCH):
            for length, sums in string_hashes(codes[at : at + STRETCH + longest - 1], self.of_length.keys()):
                shift, used = filters[length]
                keys, number, piece = self.of_length[length]
                place = np.flatnonzero(used[sums[:STRETCH] >> shift])
                first, end = np.searchsorted(keys, sums[place]), np.searchsorted(keys, sums[place], side="right")
                runs = end - first
                entry = np.repeat(first - np.cumsum(runs) + runs, runs) + np.arange(int(runs.sum()))
                parts.append(np.stack([at + np.repeat(place, runs), number[entry], piece[entry]]))
        place, number, piece = np.concatenate(parts, axis=1)
        order = np.argsort(place, kind="stable")
        return place[order], number[order], piece[order]


def best_match(item: str, text: str) -> tuple[int, int]:
    """Smallest edit distance of the item to any part of the text, and where that part ends.

    One bit per character of the item holds how the distance changes along a column.
    """
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, distance = full, 0, len(item)
    best = (distance, 0)
    for end, c in enumerate(text, 1):
        equal = places.get(c, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        right_up, right_down = down | ~(diagonal | up) & full, up & diagonal
        distance += bool(right_up & last) - bool(right_down & last)
        right_up, right_down = right_up << 1 & full, right_down << 1 & full
        up, down = right_down | ~(diagonal | right_up) & full, right_up & diagonal
        best = min(best, (distance, end))
    return best


def between_words(text: str, place: int) -> bool:
    """Whether no word goes on from before the place to after it."""
    return not 0 < place < len(text) or any(unicodedata.category(c)[0] not in "LMN" or UNSPACED.match(c) for c in text[place - 1 : place + 1])


def best_words(item: str, text: str, start: int, budget: int) -> tuple[int, int]:
    """As :func:`best_match`, for whole words that begin and end within ``budget`` of where the item would."""
    ends = [e for e in range(start + len(item) - budget, min(len(text), start + len(item) + budget) + 1) if between_words(text, e)]
    starts = [s for s in range(max(0, start - budget), start + budget + 1) if ends and between_words(text, s)]
    wall = "\n" * (budget + 1)  # in neither text; keeps the match from leaving out ends of the words
    spans = [(best_match(wall + item + wall, wall + text[s:e] + wall)[0], e) for s in starts for e in ends if s < e]
    return min(spans, default=(len(item), 0))


def matches(text: str, items: list[str], max_edits: float, hits: Iterable[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """(item, distance, start) of the best match of every item that the text holds, from the (place, item, piece) found in it."""
    found: dict[int, tuple[int, int]] = {}
    tried: dict[int, int] = {}
    for place, number, piece in hits:
        if found.get(number, (1,))[0] == 0:
            continue
        item = items[number]
        budget = edit_budget(len(item), max_edits)
        spans = spans_around(piece, len(item), budget)
        start = place - len(item) * piece // (budget + 1)
        if len(item) < SHORT:
            low, (distance, stop) = 0, best_words(item, text, start, budget)
        elif number in tried and abs(start - tried[number]) <= budget:
            continue
        elif any(best_match(item[a:b], text[max(0, start + a - edits) : start + b + edits])[0] > edits for a, b, edits in spans[:-1]):
            continue
        else:
            tried[number] = start
            low = max(0, start - 2 * budget)  # also holds what the skipped hits next to this one could match
            distance, stop = best_match(item, text[low : start + len(item) + 2 * budget])
        if distance <= budget:
            found[number] = min(found.get(number, (distance, low + stop)), (distance, low + stop))
    for number, (distance, stop) in found.items():
        yield number, distance, max(0, stop - len(items[number]))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, max_edits: float = 0.1, block: int = 20_000_000) -> DataFrame:
    """Benchmark items standing in documents: doc_id, item_id, edit distance and start.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text.  Case and white space
    do not count; start is in characters of the text without them.  At most
    ``max_edits`` of an item's characters may differ.  Items below 16 characters match
    whole words only; null and blank ones never match.  Repeated documents give repeated
    rows, and empty tables none.  The documents are read once for every ``block``
    characters of the benchmark, which is what a task holds of it.
    """
    usable = benchmark.select("item_id", "text").where("text IS NOT NULL").distinct()
    blocks = max(1, math.ceil((usable.agg(F.sum(F.length("text"))).first()[0] or 0) / block))
    found = None
    for number in range(blocks):
        rows = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).collect()
        named = [(r.item_id, p) for r in rows if (p := plain(r.text))]
        ids, items = [i for i, _ in named], [p for _, p in named]
        index = PieceIndex(items, max_edits)

        def search(batches: Iterator[pa.RecordBatch], ids=ids, items=items, index=index) -> Iterator[pa.RecordBatch]:
            filters = index.filters()
            for batch in text_slices(batches):
                texts = [plain(t) for t in batch.column("text").to_pylist()]
                codes, starts = code_points(texts)
                place, item, piece = index.hits(codes, filters)
                bounds = np.searchsorted(place, np.append(starts, len(codes)))
                docs, columns = batch.column("doc_id").to_pylist(), ([], [], [], [])
                for n in np.flatnonzero(np.diff(bounds)).tolist():
                    mine = slice(bounds[n], bounds[n + 1])
                    hits = zip((place[mine] - starts[n]).tolist(), item[mine].tolist(), piece[mine].tolist())
                    for found, distance, start in matches(texts[n], items, max_edits, hits):
                        for column, value in zip(columns, (docs[n], ids[found], distance, start)):
                            column.append(value)
                types = (pa.int64(), pa.int64(), pa.int32(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "item_id", "distance", "start"])

        part = docs.select("doc_id", "text").mapInArrow(search, HITS)
        found = part if found is None else found.unionAll(part)
    return found
