"""Near-duplicate documents: every pair whose shingle sets overlap enough, and what they connect.

Documents with equal sets are one node.  A node whose shingles are mostly its own
cannot link to anything and drops out early.  For the others, sharing one of their
rarest shingles is necessary for a link; that puts them into clusters.  Inside a
cluster each set is searched for with DivideSkip: the short inverted lists of its
shingles are merged and counted, and only candidates that the long lists could still
bring to the required overlap are probed there by binary search; where they are many,
the long lists are merged too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.components import connected_components
from quayside.llm.slices import ascii_lower, text_slices
from quayside.llm.storage import written
from quayside.llm.word_hashes import hash_words, joined, mixed, window_hashes

#: Clusters with more shingles than this are joined by Spark instead of in one task.
CLUSTER_SHINGLES = 5_000_000
#: Looking into one candidate takes as long as counting so many entries of lists.
PROBE = 2000


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the ``size``-word shingles of each text.

    A text with fewer words has all of them as its one shingle; one without words has none.
    """
    words, _, _, bounds = hash_words(ascii_lower(texts))
    shingles = window_hashes(words, size)
    sets = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - start >= size:
            sets.append(np.unique(shingles[start : end - size + 1]))
        elif end > start:
            whole = words[start]
            for word in words[start + 1 : end]:
                whole = joined(np.array([whole]), np.array([word]))[0]
            sets.append(mixed(np.array([whole + np.uint64(end - start)])))
        else:
            sets.append(words[:0])
    return sets


def set_name(tokens: np.ndarray) -> int | None:
    """One long for a whole set, null for an empty one."""
    return int(mixed(np.array([mixed(tokens).sum() + np.uint64(len(tokens))])).view(np.int64)[0]) if len(tokens) else None


def divide_skip(sets: list[np.ndarray], percent: int, copies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest index that each set is connected to by overlaps of ``percent`` of the union, and the copies of all sets it overlaps so."""
    n, parent = len(sets), np.arange(len(sets))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    order = np.array(sorted(range(n), key=lambda i: len(sets[i])))
    sizes = np.array([len(sets[i]) for i in order])
    _, names = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    ends = np.cumsum(sizes)
    owner, lists = np.repeat(np.arange(n), sizes)[np.argsort(names, kind="stable")], np.bincount(names)
    begin, filled = np.cumsum(lists) - lists, np.zeros(len(lists), np.int64)  # each list holds the smaller sets so far
    links = np.zeros(n, np.int64)

    def counted(tokens: np.ndarray, x: int) -> np.ndarray:
        runs = filled[tokens]
        merged = owner[np.repeat(begin[tokens] - np.cumsum(runs) + runs, runs) + np.arange(int(runs.sum()))]
        return np.bincount(merged, minlength=x)

    for x in range(n):
        mine, tokens = sets[order[x]], names[ends[x] - sizes[x] : ends[x]]
        length = filled[tokens]
        needed = -(-percent * len(mine) // 100)  # by any smaller set
        low = int(np.searchsorted(sizes, needed))
        if low >= x or not length.any():
            filled[tokens] += 1
            continue
        # The longest lists are put off; more of them the more overlap is needed.
        put_off = int(needed / (0.01 * np.log2(length.max() + 1) + 1)) if length.max() > 8 else 0
        by_length = np.argsort(length, kind="stable")
        short, long = by_length[: len(mine) - put_off], np.sort(by_length[len(mine) - put_off :])
        counts = counted(tokens[short], x)
        near = np.flatnonzero(counts[low:] >= max(1, needed - put_off)) + low
        if PROBE * len(near) > length[long].sum():
            overlap = (counts + counted(tokens[long], x))[near]
        else:
            overlap = counts[near]
            for k, y in enumerate(near.tolist()):
                other = sets[order[y]]
                place = np.minimum(np.searchsorted(other, mine[long]), len(other) - 1)
                overlap[k] += (other[place] == mine[long]).sum()
        filled[tokens] += 1
        near = near[100 * overlap >= percent * (len(mine) + sizes[near] - overlap)]
        links[order[x]] += copies[order[near]].sum()
        links[order[near]] += copies[order[x]]
        for other in np.unique(parent[order[near]]).tolist():
            a, b = sorted((root(order[x]), root(other)))
            parent[b] = a
    return np.array([root(i) for i in range(n)]), links


def rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """(node, token) for those shingles of which any two linked nodes share one.

    Two linked sets miss at most a share of each other.  In order of rarity, one
    shingle more than that share must contain a common one.
    """
    each = sets.select("node", F.explode("tokens").alias("token"))
    common = each.groupBy("token").agg(F.count("*").alias("nodes")).where("nodes > 1")
    ranked = each.join(common, "token").groupBy("node").agg(F.array_sort(F.collect_list(F.struct("nodes", "token"))).alias("shared"))
    missing = F.floor(F.col("size") * (100 - percent) / 100)
    first = F.greatest(F.lit(0), missing + 1 - (F.col("size") - F.size("shared"))).cast("int")  # its own shingles are rarer still
    return ranked.join(sets.select("node", "size"), "node").select("node", F.explode(F.slice("shared", 1, first)).alias("s")).select("node", "s.token")


def linked_nodes(sets: DataFrame, percent: int) -> DataFrame:
    """(node, component, links) of all nodes that link to another; links counts the copies of those it links to."""
    rare = written(rare_shingles(sets, percent), "rare-shingles")
    centre = rare.groupBy("token").agg(F.min("node").alias("a"), F.count("*").alias("n")).where("n > 1")
    clusters = written(connected_components(rare.join(centre, "token").select("a", F.col("node").alias("b"))), "clusters")
    sized = sets.join(clusters.withColumnRenamed("component", "cluster"), "node")
    large = written(sized.groupBy("cluster").agg(F.sum("size").alias("shingles")).where(F.col("shingles") > CLUSTER_SHINGLES), "large-clusters")

    def search(group: pa.Table) -> pa.Table:
        nodes = group["node"].to_numpy()
        order = np.argsort(nodes)
        lists = group["tokens"].combine_chunks()
        ends, flat = np.asarray(lists.offsets), np.asarray(lists.values).view(np.uint64)
        roots, links = divide_skip([flat[ends[i] : ends[i + 1]] for i in order], percent, group["copies"].to_numpy()[order])
        return pa.table({"node": nodes[order], "component": nodes[order][roots], "links": links})

    found = sized.join(large, "cluster", "left_anti").select("cluster", "node", "tokens", "copies").groupBy("cluster").applyInArrow(search, "node long, component long, links long")
    if large.isEmpty():
        return found
    inside = rare.join(clusters.withColumnRenamed("component", "cluster").join(large, "cluster"), "node").join(sets.select("node", "size"), "node").select("token", "node", "size")
    other = inside.select("token", F.col("node").alias("other"), F.col("size").alias("other_size"))
    near = (F.col("node") < F.col("other")) & (F.least("size", "other_size") * 100 >= F.greatest("size", "other_size") * percent)
    pairs = inside.join(other, "token").where(near).select("node", "other").distinct()
    both = pairs.join(sets.drop("copies"), "node").join(sets.select(F.col("node").alias("other"), F.col("tokens").alias("others"), F.col("size").alias("other_size")), "other")
    overlap = F.size(F.array_intersect("tokens", "others"))
    links = written(both.where(100 * overlap >= percent * (F.col("size") + F.col("other_size") - overlap)).select("node", "other"), "linked-pairs")
    ways = links.unionAll(links.select("other", "node")).join(sets.select(F.col("node").alias("other"), "copies"), "other")
    counts = ways.groupBy("node").agg(F.sum("copies").alias("links"))
    return found.unionAll(connected_components(links.select(F.col("node").alias("a"), F.col("other").alias("b"))).join(counts, "node"))


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, text_sum, n_shingles, component_id, n_links and group of every document.

    ``docs`` needs doc_id and text.  Two documents link when their distinct shingles of
    ``shingle`` words (A to Z in lower case) have ``percent`` per cent of their union in
    common; component_id is the smallest id reachable by links, the own one included, and
    n_links the number of other rows that the document itself links to.
    Null texts and those without words link to nothing.  ``text_sum`` tells apart
    different texts under one id, and ``group`` unlinked documents under one id; it is null
    without words.  A missing id is never the smallest unless all are.
    """
    docs = docs.select("doc_id", "text", F.md5(F.coalesce("text", F.lit("")).cast("binary")).alias("text_sum"))

    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = shingle_sets(batch.column("text"), shingle)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("text_sum"),
                pa.array([set_name(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
            ], names=["doc_id", "text_sum", "node", "size"])

    # Enough of all shingles, by hash, to see that most of a set occurs nowhere else.
    top = np.uint64(min(1.0, 2.5 * (100 - percent) / 100) * (2**64 - 2**11))

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = shingle_sets(batch.column("text"), shingle)
            few = [s[: np.searchsorted(s, top)] for s in sets]
            own = np.repeat(np.array([set_name(s) or 0 for s in sets], np.int64), [len(s) for s in few])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(few).view(np.int64)), pa.array(own)], names=["token", "node"])

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = shingle_sets(batch.column("text"), shingle)
            ends = np.cumsum([0, *map(len, sets)])
            tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(sets).view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("copies"), pa.array(np.diff(ends)), tokens], names=["node", "copies", "size", "tokens"])

    named = written(docs.mapInArrow(names, "doc_id long, text_sum string, node long, size long"), "set-names")
    holders = docs.select("text").mapInArrow(sampled, "token long, node long").groupBy("token").agg(F.min("node").alias("node"), F.max("node").alias("last"))
    own = holders.where("node = last").groupBy("node").agg(F.count("*").alias("own"))
    nodes = named.where("node IS NOT NULL").groupBy("node", "size").agg(F.min(F.struct("doc_id", "text_sum")).alias("one"), F.count("*").alias("copies"))
    open_ = nodes.join(own, "node", "left").where((F.col("size") - F.coalesce("own", F.lit(0))) * 100 >= F.col("size") * percent)
    chosen = open_.select("node", "copies", F.col("one.doc_id").alias("id"), F.col("one.text_sum").alias("sum"))
    texts = docs.join(chosen, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_sum") == F.col("sum"))).select("node", "copies", "text")
    sets = written(texts.mapInArrow(whole, "node long, copies long, size long, tokens array<long>").dropDuplicates(["node"]), "shingle-sets")
    copied = nodes.where("copies > 1").select("node", "copies")
    links = written(linked_nodes(sets, percent).join(copied, "node", "full"), "links")
    n_links = F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1
    groups = written(named.join(links, "node", "left").select("doc_id", "text_sum", "node", "size", F.coalesce("component", "node").alias("group"), n_links.alias("n_links")), "groups")
    # A table of its own, so that Spark can split a large group's join.
    several = groups.where("node IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("least"), F.count("*").alias("rows")).where("rows > 1")
    least = written(several.select("group", "least"), "smallest-ids")
    return groups.join(least, "group", "left").select("doc_id", "text_sum", F.col("size").alias("n_shingles"), F.coalesce("least", "doc_id").alias("component_id"), "n_links", "group")


def one_of_each_group(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group, the row with the smallest id stays.

    Repeated rows count as copies.  Rows without words stay.  All columns are kept.
    """
    found = written(near_duplicates(docs, shingle, percent).drop("n_links"), "near-duplicates")
    counted = found.where("doc_id <=> component_id").groupBy("group", "doc_id", "text_sum").agg(F.count("*").alias("rows"))
    # Near copies under one id are told apart by their texts; rows without words are in no group.
    one = counted.groupBy("group", "doc_id", F.when(F.col("group").isNull(), F.col("text_sum"))).agg(F.min(F.struct("text_sum", "rows")).alias("one"))
    first = one.select("doc_id", "one.*")
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    summed = F.md5(F.coalesce("row.text", F.lit("")).cast("binary")) == F.col("text_sum")
    left = row.join(first, F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & summed)
    once = left.where("rows = 1").select("row")
    repeated = left.where("rows > 1").dropDuplicates(["doc_id", "text_sum"]).select("row")
    return once.unionAll(repeated).select("row.*")
