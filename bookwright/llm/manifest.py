"""A Merkle manifest of a dataset: one root digest for all rows, and a proof for each row.

The rows of a group (such as a language) are the leaves of one tree, in the order of
their keys.  Every two neighbouring nodes are hashed into one, and a last node
without a neighbour is hashed alone, until one is left: the group's root.  The groups'
roots are the leaves of a further tree that ends in the dataset's root.

Trees are built in aligned blocks of ``2 ** LEVELS`` leaves, each by one builder.
A builder appends every node to its log the moment the node is complete, so a node
stands right behind the two below it.  Where any node stands follows from the number
of leaves alone (``address``), and proofs read their siblings from the log by that
address.  The roots of the blocks are the leaves of the next, 1,024 times smaller
round of blocks.

Defined cases: a null value has a leaf text of its own, so null and empty differ; rows
of equal keys stand in the order of their digests; repeated rows each get a leaf; an
empty table gives no row.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookwright.llm.tables import stored

LEVELS = 10

SEGMENT = ("tree int, block long, leaves long, root string, doc_ids array<long>, received array<string>, "
           "log array<string>")
PROOF = ("doc_id long, log_position long, leaf string, subroot string, root string, proof_sha256 string, "
         "folded_root string")
#: How a sibling stands to the path: before it, behind it, or there is none.
BEFORE, BEHIND, ALONE = "<", ">", "-"


def joined_digest(*digests: str) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values as text, each led by its length in bytes; ``-`` stands for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def numbered(leaves: DataFrame) -> DataFrame:
    """Replace ``lang`` by ``tree`` and add ``leaf_no`` and ``leaves``: trees and their leaves, numbered from 0.

    The rows are sorted over all tasks, so a language of most rows is spread; only
    the number of rows of each language in each task is gathered.
    """
    keys = ["lang", "doc_id", "leaf"]
    rows = stored(leaves.repartitionByRange(*keys).sortWithinPartitions(*keys)
                  .withColumn("row", F.monotonically_increasing_id()), "leaves")
    part = F.shiftright("row", 33)
    in_tree = Window.partitionBy("tree_lang")
    before = F.sum("n").over(in_tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = stored(
        rows.groupBy(F.col("lang").alias("tree_lang"), part.alias("part"))
        .agg(F.count("*").alias("n"), F.min("row").alias("first")).select(
            "tree_lang", "part", (F.dense_rank().over(Window.orderBy("tree_lang")) - 1).alias("tree"),
            F.sum("n").over(in_tree).alias("leaves"), (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift")),
        "leaf-counts")
    return rows.join(parts, F.col("lang").eqNullSafe(F.col("tree_lang")) & (part == F.col("part"))).select(
        "tree", (F.col("row") + F.col("shift")).alias("leaf_no"), "leaves", "doc_id", "leaf", "received")


def height(leaves: int, tree_leaves: int, levels: int) -> int:
    """Levels above the leaves of a block; a tree of several blocks needs all of them to be equally high."""
    return levels if tree_leaves > 1 << levels else (leaves - 1).bit_length()


def address(level: int, i: int, leaves: int) -> int:
    """Where node ``i`` of a level stands in the log of a block with so many leaves."""
    last = (i + 1 << level) - 1
    if last < leaves:
        # Before leaf n stand n leaves and n - bit_count(n) nodes above them.
        return 2 * last - last.bit_count() + level
    # Nodes that lack a leaf close the log, the lowest first.
    lowest = (leaves & -leaves).bit_length()
    return 2 * leaves - leaves.bit_count() + level - lowest


def completion_log(leaves: list[str], levels: int) -> list[str]:
    """All nodes of a block, each appended when it is complete."""
    log, open_nodes = [], []
    for n, node in enumerate(leaves, 1):
        log.append(node)
        while n % 2 == 0:
            node = joined_digest(open_nodes.pop(), node)
            log.append(node)
            n //= 2
        open_nodes.append(node)
    n = len(leaves)
    node = open_nodes.pop()
    for level in range((n & -n).bit_length() - 1, levels):
        node = joined_digest(open_nodes.pop(), node) if n - 1 >> level & 1 else joined_digest(node)
        log.append(node)
    return log


def _segment(levels: int):
    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("leaf_no")
        first = {c: rows.column(c)[0].as_py() for c in ("tree", "leaf_no", "leaves")}
        leaves = rows.column("leaf").to_pylist()
        log = completion_log(leaves, height(len(leaves), first["leaves"], levels))
        return pa.table({
            "tree": pa.array([first["tree"]], pa.int32()), "block": [first["leaf_no"] >> levels],
            "leaves": [first["leaves"]], "root": [log[-1]],
            "doc_ids": pa.array([rows.column("doc_id").to_pylist()], pa.list_(pa.int64())),
            "received": pa.array([rows.column("received").to_pylist()], pa.list_(pa.string())), "log": [log]})

    return build


def completion_logs(leaves: DataFrame, levels: int = LEVELS) -> list[DataFrame]:
    """The logs of all blocks, one table for each round of blocks, from numbered leaves."""
    rounds = []
    while True:
        block = F.shiftright("leaf_no", levels).alias("block")
        rounds.append(stored(leaves.groupBy("tree", block).applyInArrow(_segment(levels), SEGMENT), "log"))
        leaves = rounds[-1].where(F.col("leaves") > 1 << levels).select(
            "tree", F.col("block").alias("leaf_no"), F.ceil(F.col("leaves") / (1 << levels)).alias("leaves"),
            F.lit(None).cast("long").alias("doc_id"), F.col("root").alias("leaf"),
            F.lit(None).cast("string").alias("received"))
        if leaves.isEmpty():
            return rounds


def block_steps(log: list[str], leaves: int, levels: int) -> list[list[str]]:
    """The siblings of each leaf from the bottom up, each marked by its side."""
    by_level = []
    for level in range(levels):
        steps = []
        for i in range((leaves - 1 >> level) + 1):
            other = i ^ 1
            exists = other << level < leaves
            steps.append((BEFORE if i & 1 else BEHIND) + log[address(level, other, leaves)] if exists else ALONE)
        by_level.append(steps)
    return [[steps[i >> level] for level, steps in enumerate(by_level)] for i in range(leaves)]


def folded(leaf: str, steps: list[str]) -> str:
    """The root that a leaf leads to with the given siblings."""
    for step in steps:
        side, other = step[0], step[1:]
        leaf = joined_digest(other, leaf) if side == BEFORE else joined_digest(leaf, other)
    return leaf


def _paths(levels: int):
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i].as_py() for c in ("tree", "block", "leaves", "doc_ids", "log", "above")}
                n = len(row["doc_ids"])
                steps = block_steps(row["log"], n, height(n, row["leaves"], levels))
                yield pa.RecordBatch.from_pydict({
                    "tree": pa.array([row["tree"]] * n, pa.int32()),
                    "block": [(row["block"] << levels) + k for k in range(n)],
                    "above": pa.array([s + row["above"] for s in steps], pa.list_(pa.string()))})

    return walk


def with_paths(rounds: list[DataFrame], tops: DataFrame, levels: int = LEVELS) -> DataFrame:
    """The first round's blocks with ``above``: the siblings from each block's root up to the dataset's root.

    ``tops`` holds ``tree`` and the siblings ``above`` its root.
    """
    paths = None
    for blocks in reversed(rounds):
        lone = F.col("leaves") <= 1 << levels
        found = blocks.where(lone).join(tops, "tree")
        if paths is not None:
            found = found.unionByName(blocks.where(~lone).join(paths, ["tree", "block"]))
        if blocks is not rounds[0]:
            paths = found.mapInArrow(_paths(levels), "tree int, block long, above array<string>")
    return found


def _proofs(levels: int):
    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
                ids, log, above = row["doc_ids"], row["log"], row["above"]
                n, first = len(ids), row["block"] << levels
                paths = [s + above for s in block_steps(log, n, height(n, row["leaves"], levels))]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(ids, pa.int64()),
                    "log_position": [2 * k - k.bit_count() for k in range(first, first + n)],
                    "leaf": [log[address(0, k, n)] for k in range(n)],
                    "subroot": [row["subroot"]] * n, "root": [row["dataset_root"]] * n,
                    "proof_sha256": [joined_digest(*[s[1:] for s in path]) for path in paths],
                    "folded_root": [folded(leaf, path) for leaf, path in zip(row["received"], paths)]})

    return prove


def proven(leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Build the manifest of ``leaves`` and check every received row against it.

    ``leaves`` holds doc_id, lang, ``leaf`` (the digest of the row) and ``received`` (that
    of the copy to check, equal to ``leaf`` if the copy is true).  The result has, per row, its place in
    its language's log, the digests on its way, and whether the received row leads to the root.
    """
    rounds = completion_logs(numbered(leaves), levels)
    roots = None
    for blocks in rounds:
        found = blocks.where(F.col("leaves") <= 1 << levels).select("tree", F.col("root").alias("subroot"))
        roots = found if roots is None else roots.union(found)
    top = completion_logs(roots.select(
        F.lit(0).alias("tree"), F.col("tree").cast("long").alias("leaf_no"),
        F.lit(roots.count()).cast("long").alias("leaves"), F.col("tree").cast("long").alias("doc_id"),
        F.col("subroot").alias("leaf"), F.lit(None).cast("string").alias("received")), levels)
    root = top[-1].where(F.col("leaves") <= 1 << levels).select(F.lit(0).alias("tree"), F.col("root").alias("dataset_root"))
    ends = with_paths(top, root.select("tree", F.array().cast("array<string>").alias("above")), levels).mapInArrow(
        _paths(levels), "tree int, block long, above array<string>")
    tops = stored(ends.join(root, "tree").select(F.col("block").cast("int").alias("tree"), "above", "dataset_root")
                  .join(roots, "tree"), "roots")
    known = tops.select("tree", "subroot", "dataset_root")
    blocks = with_paths(rounds, tops.select("tree", "above"), levels).join(known, "tree")
    return blocks.mapInArrow(_proofs(levels), PROOF).withColumn("verified", F.col("folded_root") == F.col("root"))
