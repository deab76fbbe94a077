"""The dataset manifest against trees hashed level by level."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from bookwright.llm import manifest


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root of a tree, and the siblings on the way from each leaf."""
    at, siblings = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [nodes[i:i + 2] for i in range(0, len(nodes), 2)]
        for leaf, i in enumerate(at):
            siblings[leaf] += [n for k, n in enumerate(runs[i // 2]) if k != i % 2]
        nodes, at = [digest(*run) for run in runs], [i // 2 for i in at]
    return nodes[0], siblings


def field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


@pytest.mark.parametrize("levels", [1, 2, 10])
def test_proofs_equal_trees_hashed_level_by_level(spark, levels):
    sizes = {None: 1, "": 2, "de": 7, "en": 21, "é": 8}
    rows = [(i * 7 % 101, lang, None if i == 3 else "t" * i) for i, lang in
            enumerate(lang for lang, n in sizes.items() for _ in range(n))]
    leaf = manifest.leaf_digest(F.col("doc_id"), F.col("lang"), F.col("text"))
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(5)
    received = F.when(F.col("doc_id") % 5 == 0, F.sha2(leaf, 256)).otherwise(leaf)
    found = {r.doc_id: r for r in manifest.proven(
        docs.select("doc_id", "lang", leaf.alias("leaf"), received.alias("received")), levels).collect()}
    assert len(found) == len(rows)
    trees = []
    for lang in sizes:
        members = sorted(r for r in rows if r[1] == lang)
        trees.append((members, [digest(*map(field, r)) for r in members]))
    subroots = [climb(leaves)[0] for _, leaves in trees]
    root, above = climb(subroots)
    for (members, leaves), subroot, upper in zip(trees, subroots, above):
        for (doc_id, *_), leaf, below in zip(members, leaves, climb(leaves)[1]):
            r = found[doc_id]
            assert (r.leaf, r.subroot, r.root, r.proof_sha256) == (leaf, subroot, root, digest(*below, *upper))
            assert r.verified == (r.folded_root == root) == (doc_id % 5 != 0)


def test_nodes_stand_in_the_log_where_their_address_says():
    for n in range(1, 70):
        leaves = [f"{i:064x}" for i in range(n)]
        levels = manifest.height(n, n, 10)
        log, nodes = manifest.completion_log(leaves, levels), leaves
        for level in range(levels + 1):
            assert [log[manifest.address(level, i, n)] for i in range(len(nodes))] == nodes
            nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        assert len(log) == manifest.address(levels, 0, n) + 1


def test_repeated_and_missing_rows(spark, docs, no_docs):
    leaf = manifest.leaf_digest(F.col("doc_id"), F.col("text"))
    for df in (docs, no_docs):
        found = manifest.proven(df.select("doc_id", "lang", leaf.alias("leaf"), leaf.alias("received")))
        assert found.count() == df.count() == found.where("verified").count()
