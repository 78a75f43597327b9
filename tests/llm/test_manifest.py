"""The hash tree against one built in memory."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm.manifest import addresses, verify_records

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string, n_now long"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def tree(nodes):
    """(root, for every leaf the (siblings, its place) of each level)."""
    paths, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, at in zip(paths, place):
            run = nodes[at // 2 * 2:at // 2 * 2 + 2]
            path.append((run, at % 2))
        place = [p // 2 for p in place]
        nodes = [sha(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


def by_hand(rows):
    groups = {}
    for r in rows:
        groups.setdefault(r[2], []).append(r)
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    for name in names:
        groups[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, bytes.fromhex(leaf(*r[:5]))))
    inner = {name: tree([leaf(*r[:5]) for r in groups[name]]) for name in names}
    root, tops = tree([inner[n][0] for n in names])
    out = []
    for name, top in zip(names, tops):
        for r, path in zip(groups[name], inner[name][1]):
            node, siblings = leaf(*r[:3], r[6], r[4]), []
            for run, at in path + top:
                siblings += [x for i, x in enumerate(run) if i != at]
                node = sha(*[node if i == at else x for i, x in enumerate(run)])
            out.append((r[0], leaf(*r[:5]), inner[name][0], root, sha(*siblings), node, node == root))
    return sorted(out, key=str)


def records(n):
    """Made-up records; every fifth one was changed after it was signed."""
    rows = [(i, "s" if i % 3 else None, ["en", "de", "é", None, ""][min(i % 17, 4)], i, f"tëxt {i}", "x", i + (i % 5 == 0)) for i in range(n)]
    return rows + [(None, None, None, None, None, "x", None), (None, "a", "one", 5, "", "x", 5), (n, "s", "en", None, "t" * 300_000, "x", None)]


@pytest.mark.parametrize("height,n", [(10, 60), (1, 60), (2, 61), (3, 200)])
def test_same_tree_as_in_memory(spark, height, n):
    rows = records(n)
    got = verify_records(spark.createDataFrame(rows, SCHEMA).repartition(5), {"n_chars": "n_now"}, height=height)
    assert sorted(map(tuple, got.collect()), key=str) == by_hand(rows)


def test_repeated_rows_have_leaves_of_their_own(spark):
    rows = [(1, "s", "en", 1, "a", "", 1)] * 3
    got = [tuple(r) for r in verify_records(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(got, key=str) == by_hand(rows)
    assert all(r[-1] for r in got)


def test_no_records(spark):
    assert verify_records(spark.createDataFrame([], SCHEMA), {"n_chars": "n_now"}).count() == 0


def test_an_unchanged_table_is_verified(spark, small_dir):
    got = verify_records(spark.read.parquet(f"{small_dir}/documents.parquet"))
    assert got.agg(F.count_if("verified"), F.count("*"), F.count_distinct("root")).first() == (200, 200, 1)


@pytest.mark.parametrize("levels", range(1, 12))
def test_every_node_has_a_place_and_subtrees_lie_together(levels):
    places = np.concatenate([addresses(levels, d) for d in range(levels)])
    assert sorted(places) == list(range(2 ** levels - 1))
    upper = levels // 2
    if upper:
        below = [np.concatenate([addresses(levels, upper + d)[s << d:(s + 1) << d] for d in range(levels - upper)]) for s in range(1 << upper)]
        assert all(b.max() - b.min() + 1 == len(b) for b in below)
