"""Words of many texts as 64-bit hashes, computed on whole Arrow batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from quayside.llm.slices import raw_bytes

_BLANK = np.zeros(256, bool)
_BLANK[[32, 9, 10, 11, 12, 13]] = True
_CODES = np.random.default_rng(7).integers(0, 2**64, 256, np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_LAST = np.uint64(0xFFFFFFFFFFFFFFFF)


def mixed(x: np.ndarray) -> np.ndarray:
    """The values with all bits spread over the word."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(32))


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of left followed by right."""
    return mixed(left * np.uint64(3) + mixed(right))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each word, where it starts and ends in the texts' bytes, and where each text's words start and the last end."""
    data, offsets = raw_bytes(texts)
    filled = ~_BLANK[data]
    before, after = np.roll(filled, 1), np.roll(filled, -1)
    inside = offsets[(offsets > 0) & (offsets < len(data))]
    before[inside] = False
    after[inside - 1] = False
    if len(data):
        before[0] = after[-1] = False
    starts, ends = np.flatnonzero(filled & ~before), np.flatnonzero(filled & ~after) + 1
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, ends, bounds
    place = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    powers = np.cumprod(np.full(int(place.max()) + 1, _BASE))
    values = np.where(filled[starts[0] :], _CODES[data[starts[0] :]] * powers[place], np.uint64(0))
    return mixed(np.add.reduceat(values, starts - starts[0])), starts, ends, bounds


def window_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` symbols from each place on; none where fewer are left."""
    out, done, power, size = None, 0, symbols, 1
    while True:
        if length & size:
            out = power if out is None else joined(out[: len(power) - done], power[done:])
            done += size
        if done == length:
            return out[: max(0, len(symbols) - length + 1)]
        power, size = joined(power[:-size], power[size:]) if len(power) > size else power[:0], size * 2


def within_texts(bounds: np.ndarray, length: int) -> np.ndarray:
    """Whether the window from each place on stays in one text."""
    count = int(bounds[-1]) - length + 1
    if count <= 0:
        return np.zeros(0, bool)
    end_of = np.repeat(bounds[1:], np.diff(bounds))
    return np.arange(count) + length <= end_of[:count]


def sliding_min(values: np.ndarray, length: int) -> np.ndarray:
    """Smallest of the ``length`` values from each place on."""
    least, size = values, 1
    while size * 2 <= length:
        least, size = np.minimum(least[:-size], least[size:]), size * 2
    rest = length - size
    return np.minimum(least[: len(least) - rest], least[rest:]) if rest else least


def as_longs(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))
