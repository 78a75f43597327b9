"""Languages of a text, as the mixture that best explains its words.

Every language has likelihoods of letter triples.  A text's words are taken as drawn
from several languages; expectation-maximisation finds the proportions.  More languages
always fit better, so each one must raise the likelihood by more than a penalty that
grows with the text; the smallest set that no other set beats is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.slices import raw_bytes, text_slices

BUCKETS = 1 << 16
UNKNOWN = "und"
#: Letters in lower case; bytes of other alphabets as they are; all else separates words.
_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def letter_triples(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of the triple around each letter, where each word starts among them, and each word's text."""
    data, offsets = raw_bytes(texts)
    # A space between texts keeps their words apart.
    padded = np.full(len(data) + len(offsets) + 1, 32, np.uint32)
    text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    padded[np.arange(len(data)) + text_of + 1] = _LETTERS[data]
    inner = np.flatnonzero(padded[1:-1] != 32) + 1
    triple = padded[inner - 1] << np.uint32(16) | padded[inner] << np.uint32(8) | padded[inner + 1]
    buckets = triple * np.uint32(2654435761) >> np.uint32(16)
    starts = np.flatnonzero(padded[inner - 1] == 32)
    text_starts = offsets[:-1] + np.arange(len(offsets) - 1) + 1
    return buckets, starts, np.searchsorted(text_starts, inner[starts], side="right") - 1


def sample_limits(counts: dict[str, int], per_language: int) -> dict[str, int]:
    """Below which 62-bit hash of its id a document is in the sample: all of a small language, about ``per_language`` of a large one."""
    return {lang: (per_language << 62) // max(n, per_language) for lang, n in counts.items()}


def learn_triples(labelled: DataFrame, per_language: int) -> tuple[list[str], np.ndarray]:
    """Languages and log likelihoods (buckets by languages) of letter triples.

    Takes about ``per_language`` documents of each language, chosen by a hash of their ids.
    """
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return [], np.zeros((BUCKETS, 0), np.float32)
    limits = F.create_map(*(F.lit(x).cast(t) for pair in sample_limits(counts, per_language).items() for x, t in zip(pair, ("string", "long"))))
    sample = labelled.where(F.shiftrightunsigned(F.xxhash64("doc_id"), 2) < F.element_at(limits, F.col("lang")))

    def count(table: pa.Table) -> pa.Table:
        total = np.zeros(BUCKETS, np.int64)
        for batch in text_slices(iter(table.to_batches())):
            total += np.bincount(letter_triples(batch.column("text"))[0], minlength=BUCKETS)
        return pa.table({"lang": table["lang"][:1], "counts": [total.astype(np.float32).tobytes()]})

    rows = sorted(sample.select("lang", "text").groupBy("lang").applyInArrow(count, "lang string, counts binary").collect())
    seen = np.stack([np.frombuffer(r.counts, np.float32) for r in rows], axis=1) + 0.5
    return [r.lang for r in rows], np.log(seen / seen.sum(axis=0)).astype(np.float32)


def fit_mixture(fits: np.ndarray, text: np.ndarray, n_texts: int, allowed: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of the allowed languages in each text, and the log likelihood they reach.

    ``fits`` (words by languages) are likelihoods relative to each word's best language.
    """
    starts = np.flatnonzero(np.diff(text, prepend=-1))
    present = text[starts]
    words = np.bincount(text, minlength=n_texts)[present, None]
    shares = np.where(allowed, 1.0, 0.0).astype(np.float32)
    shares /= np.maximum(shares.sum(axis=1, keepdims=True), 1)
    for _ in range(rounds):
        parts = fits * shares[text]
        parts /= parts.sum(axis=1, keepdims=True) + 1e-30
        shares[present] = np.add.reduceat(parts, starts, axis=0) / words
    reached = np.zeros(n_texts)
    reached[present] = np.add.reduceat(np.log((fits * shares[text]).sum(axis=1) + 1e-30), starts)
    return shares, reached


def language_shares(texts: pa.Array, likelihoods: np.ndarray, penalty: float, rounds: int) -> np.ndarray:
    """Proportions (texts by languages) under the best set of languages of each text."""
    n, languages = len(texts), likelihoods.shape[1]
    buckets, starts, text = letter_triples(texts)
    if not len(starts):
        return np.zeros((n, languages), np.float32)
    logs = np.add.reduceat(likelihoods[buckets], starts, axis=0)
    fits = np.exp(logs - logs.max(axis=1, keepdims=True))
    price = penalty * np.log(np.bincount(text, minlength=n) + 1.0)
    shares, most = fit_mixture(fits, text, n, np.ones((n, languages), bool), rounds)
    order = np.argsort(-shares, axis=1)
    best, best_score, open_ = shares, most - languages * price, np.arange(n)
    for size in range(1, languages):
        allowed = np.zeros((n, languages), bool)
        np.put_along_axis(allowed, order[:, :size], True, axis=1)
        mine = np.isin(text, open_) if len(open_) < n else slice(None)
        if size == 1:  # one language: nothing to estimate
            tried, reached = allowed.astype(np.float32), np.bincount(text, np.log(fits[np.arange(len(text)), order[text, 0]] + 1e-30), n)
        else:
            tried, reached = fit_mixture(fits[mine], text[mine], n, allowed, rounds)
        better = np.zeros(n, bool)
        better[open_] = (reached - size * price >= best_score)[open_]
        best = np.where(better[:, None], tried, best)
        best_score = np.where(better, reached - size * price, best_score)
        # No larger set can reach more than all languages together.
        open_ = open_[(most - (size + 1) * price > best_score)[open_]]
        if not len(open_):
            break
    return best


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: a third of all, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def identify_languages(docs: DataFrame, per_language: int = 1000, penalty: float = 2.0, rounds: int = 5) -> DataFrame:
    """Main language of every document, with its share of the words.

    ``docs`` needs doc_id, text and lang; lang is only learned from, on documents that are
    not held out.  Returns the input's columns (without any of the added names) and held_out, lang_pred, score and languages
    (the set found, largest share first).  A text that is null or without a letter is
    ``und`` with score 0, and so is every text if nothing can be learned.
    """
    docs = docs.drop("held_out", "lang_pred", "score", "languages")
    marked = docs.withColumn("held_out", held_out(F.col("doc_id")))
    learned = docs.where(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull() & F.col("lang").isNotNull() & F.col("text").isNotNull())
    names, likelihoods = learn_triples(learned.select("doc_id", "lang", "text"), per_language)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = batch.column("text")
            lettered = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
            shares = language_shares(texts, likelihoods, penalty, rounds) if names else np.zeros((len(texts), 1))
            order, top = np.argsort(-shares, axis=1), shares.max(axis=1)
            known = lettered & (top > 0)
            found = [[names[k] for k in order[i] if shares[i, k] > 0] if known[i] else [] for i in range(len(texts))]
            added = [
                pa.array([f[0] if f else UNKNOWN for f in found], pa.string()),
                pa.array(np.where(known, np.minimum(top, 1.0), 0.0), pa.float64()),
                pa.array(found, pa.list_(pa.string())),
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, "lang_pred", "score", "languages"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in marked.schema)
    return marked.mapInArrow(predict, f"{fields}, lang_pred string, score double, languages array<string>")
