"""Ranked search against scoring every document for every item."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from quayside.llm import ranked_search
from quayside.llm.ranked_search import rank_documents

DOCS, ITEMS = "doc_id long, text string, score string, item_id int", "item_id long, text string, rank int"


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower))


def by_hand(docs, items, top):
    counts = [(i, words(t)) for i, t in docs if words(t)]
    n, total = len(counts), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counts:
            m = 100 - 25 + (25 * c.total() * n) // total
            score = sum(
                k * math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m))
                for t, k in words(text).items() if c[t])
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        out += [(item_id, r + 1, d, -s) for r, (s, _, d) in enumerate(sorted(scores)[:top])]
    return sorted(out, key=str)


def made_up(n):
    """Texts of made-up words, some frequent and some rare."""
    rng = np.random.default_rng(n)
    return [" ".join(f"w{x}" for x in rng.zipf(1.3, rng.integers(1, 60)) % 500) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    texts = made_up(400)
    docs = list(enumerate(texts)) + [(900 + i, texts[0]) for i in range(30)] + [(3, texts[3]), (None, texts[5]), (950, None), (951, ""), (952, "- !"), (953, "W1 É w1 é " * 20_000)]
    items = list(enumerate(made_up(25))) + [(40, texts[0]), (41, None), (42, "unheard"), (43, "É w7 w7"), (40, texts[0]), (None, texts[9])]
    return docs, items


@pytest.mark.parametrize("leaf,tree,at_once", [(64, 8192, 20_000), (2, 50, 20_000), (4, 100, 10)])
def test_same_lists_as_scoring_everything(spark, monkeypatch, rows, leaf, tree, at_once):
    monkeypatch.setattr(ranked_search, "LEAF_ROWS", leaf)
    monkeypatch.setattr(ranked_search, "TREE_ROWS", tree)
    docs, items = rows
    got = rank_documents(
        spark.createDataFrame([(i, t, "x", 1) for i, t in docs], DOCS), spark.createDataFrame([(i, t, 0) for i, t in items], ITEMS), 20, at_once)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == by_hand(docs, items, 20)


def test_weighty_words_keep_their_documents(spark):
    """Words that few documents repeat often: the squares of their scores pass 64-bit integers."""
    rng = np.random.default_rng(3)
    docs = [(i, " ".join([f"t{i // 4}"] * (1 + i % 4 * 5) + [f"c{x}" for x in rng.integers(0, 50, 20)])) for i in range(2000)]
    items = [(k, f"t{k * 7} c1 c2") for k in range(40)]
    got = rank_documents(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1), spark.createDataFrame(items, "item_id long, text string"), 20)
    assert sorted(map(tuple, got.collect()), key=str) == by_hand(docs, items, 20)


def test_balls_leave_far_documents_out(rows):
    """A query for one of two unlike groups of documents never opens the other group's ball."""
    n, opened = 64, []
    terms = np.repeat(np.arange(2), n).astype(np.int32)
    tree = ranked_search._ball(
        ranked_search._Rows(np.arange(2 * n), np.arange(2 * n + 1), terms, np.full(2 * n, 1000) + np.arange(2 * n) % 3), np.array([5, 5]))

    class Best(ranked_search._Best):
        def add(self, ids, scores):
            opened.extend(ids.tolist())
            super().add(ids, scores)

    ranked_search._search(tree, np.array([0, 1]), np.array([5, 5]), Best(20))
    assert sorted(opened) == list(range(n, 2 * n))


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    some = spark.createDataFrame([(1, "a b", 0)], ITEMS)
    assert rank_documents(docs, some).count() == 0
    assert rank_documents(spark.createDataFrame([(1, "a b", "", 0)], DOCS), items).count() == 0
