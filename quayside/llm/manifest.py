"""A hash tree over a dataset, to prove that a record belongs to it unchanged.

Each group of records has a tree over its leaves, and one more tree joins the groups' roots.
A tree is stored in blocks, each an aligned subtree of a fixed height whose nodes lie in van
Emde Boas order: the upper half of the levels first, then every subtree below it,
each again so.  However small the pages in which it is read, a path then crosses few of them.
The blocks' roots are the leaves of the next layer of blocks, until one block holds all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.storage import written

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

#: How a sibling stands to the node it is hashed with.  A node without one is hashed alone.
BEFORE, AFTER, ALONE = 0, 1, 2
#: Bytes of a step of a proof: the place of the sibling and its digest.
STEP = 33

NODES = "tree string, total long, pos long, digest binary"
BLOCKS = "tree string, total long, block long, nodes binary, root binary"


def record_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of a record: each value as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


@cache
def addresses(levels: int, depth: int) -> np.ndarray:
    """Places, in van Emde Boas order, of all nodes at one depth of a full binary tree."""
    if levels == 1:
        return np.zeros(1, np.int64)
    upper = levels // 2
    if depth < upper:
        return addresses(upper, depth)
    lower = levels - upper
    subtrees = (1 << upper) - 1 + np.arange(1 << upper) * ((1 << lower) - 1)
    return (subtrees[:, None] + addresses(lower, depth - upper)).ravel()


def _levels(total: int, height: int) -> int:
    """Levels of a block in a layer of ``total`` nodes: a tree that fits one block ends at its root."""
    return min(height, (total - 1).bit_length()) + 1


def _hash(*digests: bytes) -> bytes:
    return hashlib.sha256("".join(d.hex() for d in digests).encode()).digest()


def _build(height: int, leaves: pa.Table) -> pa.Table:
    """The block over up to ``2 ** height`` consecutive nodes."""
    leaves = leaves.sort_by("pos")
    total, first = leaves["total"][0].as_py(), leaves["pos"][0].as_py()
    levels, row = _levels(total, height), leaves["digest"].to_pylist()
    nodes = np.zeros((1 << levels) - 1, "V32")
    for depth in range(levels - 1, -1, -1):
        nodes[addresses(levels, depth)[:len(row)]] = np.frombuffer(b"".join(row), "V32")
        root, row = row[0], [_hash(*row[i:i + 2]) for i in range(0, len(row), 2)]
    return pa.table({
        "tree": leaves["tree"][:1], "total": [total], "block": [first >> height],
        "nodes": pa.array([nodes.tobytes()], pa.binary()), "root": pa.array([root], pa.binary()),
    })


def _proofs(height: int, nodes: pa.Table, blocks: pa.Table) -> pa.Table:
    """Steps from every node to the root of its block, then those of the block itself."""
    total, above = blocks["total"][0].as_py(), blocks["above"][0].as_py()
    levels, stored = _levels(total, height), np.frombuffer(blocks["nodes"][0].as_py(), "V32").view(np.uint8).reshape(-1, 32)
    place = nodes["pos"].to_numpy() & ((1 << height) - 1)
    held = min(1 << height, total - (blocks["block"][0].as_py() << height))
    steps = np.zeros((len(place), levels - 1, STEP), np.uint8)
    for step, depth in enumerate(range(levels - 1, 0, -1)):
        sibling = place ^ 1
        there = sibling < held
        steps[:, step, 0] = np.where(there, np.where(sibling < place, BEFORE, AFTER), ALONE)
        steps[there, step, 1:] = stored[addresses(levels, depth)[sibling[there]]]
        place, held = place >> 1, (held + 1) >> 1
    own = steps.reshape(len(place), -1).tobytes()
    size = (levels - 1) * STEP
    return nodes.append_column("proof", pa.array([own[i * size:(i + 1) * size] + above for i in range(len(place))], pa.binary()))


def _numbered(rows: DataFrame, order: Sequence[str], purpose: str) -> DataFrame:
    """``rows`` with each one's place (``pos``) in its tree and the tree's size (``total``); no tree is gathered in one task."""
    by = ["tree", *order]
    placed = written(rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("row", F.monotonically_increasing_id()), purpose)
    placed = placed.withColumn("part", F.shiftright("row", 33))
    runs = placed.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("tree", "part", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(whole).alias("total"))
    return placed.join(runs, ["tree", "part"]).withColumn("pos", F.col("row") - F.col("first") + F.col("before")).drop("row", "part", "first", "before")


def _next_layer(blocks: DataFrame, height: int) -> DataFrame:
    """The roots of blocks as nodes of the next layer."""
    return blocks.select("tree", F.shiftright(F.col("total") + ((1 << height) - 1), height).alias("total"), F.col("block").alias("pos"), F.col("root").alias("digest"))


@dataclass
class HashTrees:
    """The stored blocks of some trees, by layer from the leaves up; ``roots`` has each tree's root."""

    height: int
    layers: list[DataFrame]
    roots: DataFrame

    @classmethod
    def over(cls, nodes: DataFrame, height: int) -> HashTrees:
        """Trees over numbered leaves: tree, total, pos and digest."""
        layers, roots = [], None
        nodes, largest = nodes.select("tree", "total", "pos", "digest"), nodes.agg(F.max("total")).first()[0] or 0
        while True:
            blocks = written(nodes.groupBy("tree", F.shiftright("pos", height)).applyInArrow(lambda leaves: _build(height, leaves), BLOCKS), "tree-blocks")
            layers.append(blocks)
            one = F.col("total") <= 1 << height
            done = blocks.where(one).select("tree", "root")
            roots = done if roots is None else roots.unionAll(done)
            if largest <= 1 << height:
                return cls(height, layers, roots)
            nodes = _next_layer(blocks.where(~one), height)
            largest = -(-largest >> height)

    def proofs(self, leaves: DataFrame, above: DataFrame | None = None) -> DataFrame:
        """``leaves`` with the steps (``proof``) from each to its tree's root, then those ``above`` (tree, proof) it."""
        height, paths = self.height, None
        for depth in range(len(self.layers) - 1, -1, -1):
            blocks = self.layers[depth]
            one = F.col("total") <= 1 << height
            ends = blocks.where(one)
            ends = ends.withColumn("above", F.lit(b"")) if above is None else ends.join(above.select("tree", F.col("proof").alias("above")), "tree")
            if paths is not None:
                inner = blocks.where(~one).join(paths.select("tree", F.col("pos").alias("block"), F.col("proof").alias("above")), ["tree", "block"])
                ends = ends.unionByName(inner)
            nodes = leaves if depth == 0 else _next_layer(self.layers[depth - 1].where(~one), height)
            schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema) + ", proof binary"
            paths = nodes.groupBy("tree", F.shiftright("pos", height)).cogroup(ends.groupBy("tree", "block")).applyInArrow(lambda left, right: _proofs(height, left, right), schema)
        return paths


def folded(digest: str | None, proof: bytes) -> tuple[str, str]:
    """(root that a proof gives for a leaf's digest, SHA-256 of the proof's digests in order)."""
    node, siblings = bytes.fromhex(digest), []
    for at in range(0, len(proof), STEP):
        sibling = proof[at + 1:at + STEP]
        if proof[at] == ALONE:
            node = _hash(node)
            continue
        siblings.append(sibling)
        node = _hash(sibling, node) if proof[at] == BEFORE else _hash(node, sibling)
    return node.hex(), _hash(*siblings).hex()


def verify_records(records: DataFrame, received: Mapping[str, str] | None = None, fields: Sequence[str] = FIELDS, group: str = "lang", key: str = "doc_id",
                   height: int = 10) -> DataFrame:
    """Build the tree of all ``records`` and check each one, as received, against its root.

    A record's leaf is the digest of its ``fields``.  Leaves stand by ascending ``key`` within
    their ``group``, groups in the order of their UTF-8 bytes.  ``received`` names, for fields that may have changed since, the
    column with the value to check.  Returns the key, leaf, subroot (of the group), root, proof_sha256,
    folded_root (from the received record and its stored siblings) and verified.
    A stored block has ``2 ** height`` leaves.

    Nulls are values of their own and come first, also as key or group.  Repeated rows
    have a leaf each; an empty table gives no rows.  Columns that are not named are ignored.
    """
    now = [F.col((received or {}).get(f, f)) for f in fields]
    leaf = record_digest([F.col(f) for f in fields])
    changed = ~F.lit(True) if not received else F.array(*[F.col(f).cast("string") for f in received]) != F.array(*[F.col(c).cast("string") for c in received.values()])
    leaves = records.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-")).alias("tree"), F.col(key).alias("id"),
        F.unhex(leaf).alias("digest"), F.when(changed, F.unhex(record_digest(now))).alias("received"),
    )
    leaves = _numbered(written(leaves, "leaves"), ["id", "digest", "received"], "numbered-leaves")
    trees = HashTrees.over(leaves, height)
    groups = _numbered(trees.roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("digest")), ["name"], "groups")
    top = HashTrees.over(groups, height)
    root = top.roots.first()
    above = written(top.proofs(groups).select(F.col("name").alias("tree"), "proof", F.col("digest").alias("subroot")), "group-proofs")
    proven = trees.proofs(leaves, above).join(above.select("tree", "subroot"), "tree")
    return _checked(proven, key, records.schema[key].dataType.simpleString(), root["root"].hex() if root else "")


def _checked(proven: DataFrame, key: str, key_type: str, root: str) -> DataFrame:
    def check(batches):
        for batch in batches:
            leaves, received = (batch.column(c).to_pylist() for c in ("digest", "received"))
            pairs = [folded((r or d).hex(), p) for d, r, p in zip(leaves, received, batch.column("proof").to_pylist())]
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array([d.hex() for d in leaves], pa.string()), pa.array([s.hex() for s in batch.column("subroot").to_pylist()], pa.string()),
                pa.array([root] * len(pairs), pa.string()), pa.array([s for _, s in pairs], pa.string()), pa.array([r for r, _ in pairs], pa.string()),
                pa.array([r == root for r, _ in pairs], pa.bool_()),
            ], names=[key, "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])

    return proven.select("id", "digest", "received", "proof", "subroot").mapInArrow(
        check, f"`{key}` {key_type}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
