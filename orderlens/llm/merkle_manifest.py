"""Hash trees over the rows of a table, one per group of rows, joined under a single root.

The leaves of a tree stand in order; every `RUN` neighbours become one node, level by
level, until one is left, the group's subroot. The subroots are the leaves of the last tree.

To check a row, its hash is folded up to the root. A parent is the hash of its children
one after another, so the state of the hash before each child is kept when the parent is
made. Folding copies the state at the row's place and adds only the new hash and what stands
to its right. The left siblings are never hashed again.

Trees are made in blocks of `RUN ** LEVELS` nodes, each in one task, and their tops are
the leaves of the next step. A group of any size is thus spread over many tasks. On the
way down every block gets the states and siblings above it once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.lineage import materialize

RUN = 8
LEVELS = 4

_PATH = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def row_hash(*values: Column) -> Column:
    """SHA-256 over values that tells apart null, empty text and values that run into each other."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in text]), 256)


def _levels(size: int, most: int) -> int:
    """Levels from `size` nodes to one, at most `most`."""
    count = 0
    while size > 1 and count < most:
        size, count = -(-size // RUN), count + 1
    return count


def _runs(digests: list[bytes]) -> list[list[bytes]]:
    return [digests[low:low + RUN] for low in range(0, len(digests), RUN)]


def _placed(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add the position of every node in its tree, from 0, and the size of the tree.

    Nodes are sorted by ranges over all tasks; only the counts per range and tree are summed up in order.
    """
    sorted_nodes = materialize(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                               .withColumn("row", F.monotonically_increasing_id()))
    part = F.shiftright("row", 33)
    parts = sorted_nodes.groupBy("tree", part.alias("part")).agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
                          F.sum("rows").over(tree).alias("size"))
    return (sorted_nodes.withColumn("part", part).join(starts, ["tree", "part"])
            .withColumn("position", F.col("row") + F.col("shift")).drop("row", "part", "shift"))


def _tops(nodes: DataFrame, levels: int) -> DataFrame:
    """The node over each block, as (tree, block, size, digest); size is the number of blocks of the tree."""
    width = RUN ** levels

    def climb(key: tuple, block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        digests, size = [d.encode() for d in block["digest"].to_pylist()], block["size"][0].as_py()
        for _ in range(_levels(size, levels)):
            digests = [hashlib.sha256(b"".join(run)).hexdigest().encode() for run in _runs(digests)]
        return pa.table({"tree": [key[0].as_py()], "block": [key[1].as_py()], "size": [-(-size // width)],
                         "digest": [digests[0].decode()]})

    return (nodes.select("tree", F.floor(F.col("position") / width).alias("block"), "position", "size", "digest")
            .groupBy("tree", "block").applyInArrow(climb, "tree string, block long, size long, digest string"))


def _siblings(digests: list[bytes], levels: int) -> list[list[tuple[bytes, bytes]]]:
    """Per level and node, what its parent hashes before and after it."""
    found = []
    for _ in range(levels):
        runs = _runs(digests)
        found.append([(b"".join(run[:i]), b"".join(run[i + 1:])) for run in runs for i in range(len(run))])
        digests = [hashlib.sha256(b"".join(run)).hexdigest().encode() for run in runs]
    return found


def _paths(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """What stands beside every node on its way to the root, as (tree, block, subroot, path) of the block under it."""
    def descend(key: tuple, block: pa.Table, above: pa.Table) -> pa.Table:
        if not block.num_rows:
            return block.select(["below_tree", "below_block", "subroot"]).append_column("path", pa.array([], _PATH)) \
                .rename_columns(["tree", "block", "subroot", "path"])
        block = block.sort_by("position")
        inside = _siblings([d.encode() for d in block["digest"].to_pylist()],
                           _levels(block["size"][0].as_py(), levels))
        upper = above["path"][0].as_py() if above.num_rows else []
        subroot = above["subroot"][0].as_py() if above.num_rows else None
        paths = []
        for i in range(block.num_rows):
            steps = [level[i // RUN ** k] for k, level in enumerate(inside)]
            paths.append([{"before": b.decode(), "after": a.decode()} for b, a in steps] + upper)
        own = [subroot or s for s in block["subroot"].to_pylist()]
        return pa.table({"tree": block["below_tree"], "block": block["below_block"], "subroot": pa.array(own, pa.string()),
                         "path": pa.array(paths, _PATH)})

    blocks = nodes.withColumn("block", F.floor(F.col("position") / RUN ** levels)).groupBy("tree", "block")
    return blocks.cogroup(above.groupBy("tree", "block")).applyInArrow(
        descend, "tree string, block long, subroot string, path array<struct<before string, after string>>")


def prove_rows(rows: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Put rows into hash trees and fold a hash offered for each row up to the root.

    `rows` has tree (text or null), key, leaf (the hash of the row) and offered (the hash to check,
    null for the leaf itself). Leaves stand in order of key, null first, and equal keys in order of leaf;
    trees in order of their UTF-8 bytes, null first. Repeated rows are leaves of their own.

    Returns key, leaf, subroot, root, proof_sha256 (of all siblings from the leaf to the root, each
    level from left to right) and folded_root, which equals root if and only if the offered hash is the leaf.
    An empty table gives no rows. `levels` sets how many levels one task makes at once, not the result.
    """
    spark, width = rows.sparkSession, RUN ** levels
    key = rows.schema["key"].dataType.simpleString()
    leaves = _placed(rows.select(F.coalesce(F.concat(F.lit("1"), "tree"), F.lit("0")).alias("tree"), "key",
                                 F.col("leaf").alias("digest"), "offered"), ["key", "digest"])
    steps, nodes, joined, root = [], leaves, False, None
    while root is None:
        tops = materialize(_tops(nodes, levels))
        last, some = tops.agg(F.max("size"), F.min("digest")).first()
        if last is None:
            break
        below = [F.col("tree").alias("below_tree"), F.col("block").alias("below_block")]
        if last > 1:
            nodes = tops.select("tree", F.col("block").alias("position"), "size", "digest", *below,
                                F.lit(None).cast("string").alias("subroot"))
        elif not joined:
            joined = True
            nodes = _placed(tops.select(F.lit("").alias("tree"), "digest", *below, F.col("digest").alias("subroot")),
                            ["below_tree"])
        else:
            root = some
            break
        steps.append(nodes)
    above = spark.createDataFrame([], "tree string, block long, subroot string, path array<struct<before string, after string>>")
    for nodes in reversed(steps):
        above = _paths(nodes, above, levels)

    def fold(key: tuple, block: pa.Table, above: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        digests = [d.encode() for d in block["digest"].to_pylist()]
        beside = _siblings(digests, _levels(block["size"][0].as_py(), levels) if block.num_rows else 0)
        # One state per child, made once; copies of it go on with what is new.
        states = [[hashlib.sha256(before) for before, _ in level] for level in beside]
        path = above["path"][0].as_py() if above.num_rows else []
        upper = [(hashlib.sha256(p["before"].encode()), p["after"].encode()) for p in path]
        upper_proof = "".join(p["before"] + p["after"] for p in path).encode()
        proofs, roots = [], []
        for i, offered in enumerate(block["offered"].to_pylist()):
            value, proof, at = offered.encode() if offered else digests[i], hashlib.sha256(), i
            for level, state in zip(beside, states):
                before, after = level[at]
                proof.update(before + after)
                folded = state[at].copy()
                folded.update(value + after)
                value, at = folded.hexdigest().encode(), at // RUN
            for state, after in upper:
                folded = state.copy()
                folded.update(value + after)
                value = folded.hexdigest().encode()
            proof.update(upper_proof)
            proofs.append(proof.hexdigest())
            roots.append(value.decode())
        subroot = above["subroot"][0].as_py() if above.num_rows else None
        return pa.table({"key": block["key"], "leaf": block["digest"],
                         "subroot": pa.array([subroot] * len(roots), pa.string()),
                         "root": pa.array([root] * len(roots), pa.string()),
                         "proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(roots, pa.string())})

    blocks = leaves.withColumn("block", F.floor(F.col("position") / width)).groupBy("tree", "block")
    return blocks.cogroup(above.groupBy("tree", "block")).applyInArrow(
        fold, f"key {key}, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
