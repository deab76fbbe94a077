"""Near-duplicate documents: an exact Jaccard join on word shingles by PartEnum signatures.

The shingle domain is cut into equal hash ranges.  Two sets of one size band
whose Jaccard similarity is at least 3/4 differ in at most a third of the
smaller set's shingles, hence agree on all ranges but that many.  If the ranges
of each set are put in one common order, the first ``size // 3 + 1`` of both then
hold a range on which they agree, so each set signs with these.  The order puts
ranges filled alike in many documents last, so a common passage rarely signs.

Each set has parity bits, about one or two for a shingle: whether an odd number of its
shingles lies in each part of the hash domain.  Two sets differ in at least as many
shingles as bits, so most pairs are told apart by their bits alone.

Documents that share a signature are compared with the most central of them, the one
whose ranges are filled like those of most documents: near copies of one text are
closer to it than to each other.  A document in several groups meets one of these, and
what this links is merged.  In groups that still hold several components, the bits of
all sets are compared, a tile of sets against a tile at a time.  Sets that may be similar,
directly or over others, form a cluster; its members are written down, not their pairs.
Every link is found by counting the common shingles exactly, where the texts of one
document's partners or of one cluster meet.

Defined cases: null, empty and wordless texts have no shingles and link with
nothing; a text of fewer than five words is one shingle; equal sets always link;
a repeated doc_id is judged row by row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bookwright.llm.blocks import whole_blocks
from bookwright.llm.components import components
from bookwright.llm.tables import checked_keys, corpus_table, free_name, stored
from bookwright.llm.words import STEPS, WHITE_SPACE, find_words, mixed, text_chunks, window_hashes

SHINGLE_WORDS = 5
#: Two sets link when 100 * intersection >= MIN_PERCENT * union.
MIN_PERCENT = 75
#: Counters of how often each range content occurs; more of them tell rarer contents apart.
SKETCH_BITS = 22
SKETCH_ROW = 1 << 16
#: Signatures of this level (twice as common with each level) may form large groups.
COMMON_LEVEL = 10
#: Sets of a group whose bits meet in one task, and partners of a document that meet its text there.
TILE = 1024
#: Columns of a block: rows of one tile, or of two tiles, of one group.
BLOCK = ["signature", "tile", "other"]
#: Shingles of all sets of a tile, about, so that the texts of two tiles fit one task.
TILE_SHINGLES = 1 << 23
#: Where whole sets are at hand, they get 2 ** FINER times as many parity bits.
FINER = 3
#: Pairs listed at once, and 64-bit words of their parity bits compared at once.
PAIRS = 1 << 18
PARITY_WORDS = 1 << 21
#: Rows of one common signature are dealt to this many tasks.
SALTS = 64


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text."""
    for texts in text_chunks(column):
        words = find_words(texts, WHITE_SPACE)
        grams = window_hashes(words.hashes, SHINGLE_WORDS)
        for a, b in zip(words.offsets[:-1], words.offsets[1:]):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(grams[a:b - SHINGLE_WORDS + 1])
            elif b > a:
                yield mixed(np.array([b - a], np.uint64) + (words.hashes[a:b] * STEPS[:b - a]).sum(dtype=np.uint64))
            else:
                yield np.empty(0, np.uint64)


def set_key(shingles: np.ndarray) -> int:
    """One 64-bit value for a whole set; 0 for the empty set."""
    if not len(shingles):
        return 0
    total = mixed(shingles).sum(dtype=np.uint64)
    return int(mixed(np.array([total], np.uint64) + np.uint64(len(shingles))).view(np.int64)[0])


def parity_bits(shingles: np.ndarray, finer: int = 0) -> bytes:
    """For each of 2 ** k parts of the hash domain, whether an odd number of shingles lies there."""
    parts = max(64, 1 << len(shingles).bit_length() + finer)
    counts = np.bincount((shingles & np.uint64(parts - 1)).view(np.int64), minlength=parts)
    return np.packbits((counts & 1).astype(bool)).tobytes()


def differing_bits(parity: pa.Array, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many parity bits of values a[i] and b[i] differ.

    If one value has twice as many bits, its halves are added, which gives the bits of half as many
    parts.  Sets of more different sizes are told apart by these before.
    """
    _, offsets, data = parity.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(parity) + 1, parity.offset * 8) // 8
    words = np.frombuffer(data, np.uint64, offsets[-1]) if len(a) else np.empty(0, np.uint64)
    starts, sizes = offsets[:-1], np.diff(offsets)
    width = np.minimum(sizes[a], sizes[b])
    found = np.empty(len(a), np.int64)
    for n in np.unique(width):
        same = np.flatnonzero(width == n)
        step = max(PARITY_WORDS // int(n), 1)
        for part in (same[i:i + step] for i in range(0, len(same), step)):
            total = np.zeros((len(part), n), np.uint64)
            for side in (a[part], b[part]):
                at = starts[side][:, None] + np.arange(n)
                total ^= words[at]
                wider = sizes[side] > n
                total[wider] ^= words[at[wider] + n]
            found[part] = np.bitwise_count(total).sum(axis=1, dtype=np.int64)
    return found


def may_link(differing: np.ndarray | int, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Whether sets of these sizes can be similar if they differ in at least so many shingles."""
    differing = np.maximum(differing, np.abs(n_a - n_b))
    return (100 - MIN_PERCENT) * (n_a + n_b) >= (100 + MIN_PERCENT) * differing


def are_similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sets share enough shingles, by an exact count."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= MIN_PERCENT * (len(a) + len(b) - both)


def size_bands(size: int) -> list[int]:
    """The set's own band of sizes (powers of two), and the next if a similar set may lie there."""
    band = size.bit_length()
    return [band, band + 1] if 4 * size >= 3 << band else [band]


def range_contents(shingles: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of what the set has in each range that it fills, and the numbers of the empty ranges."""
    ranges = max(64, (2 << band) // 3)
    place = ((shingles >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
    first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    contents = mixed(np.add.reduceat(mixed(shingles), first) + place[first] * STEPS[0]
                     + np.array([band], np.uint64) * STEPS[1])
    return contents, np.setdiff1d(np.arange(ranges, dtype=np.uint64), place[first], assume_unique=True)


def content_levels(docs: DataFrame) -> np.ndarray:
    """How common each range content is: counts over all documents, hashed into a fixed number of counters.

    The level is the binary logarithm of the count, so each level more doubles it.
    """
    size = 1 << SKETCH_BITS
    shift = np.uint64(64 - SKETCH_BITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size, np.int32)
        pending, waiting = [], 0
        for batch in batches:
            for shingles in shingle_sets(batch.column("text")):
                if len(shingles):
                    pending += [range_contents(shingles, band)[0] >> shift for band in size_bands(len(shingles))]
                    waiting += len(shingles)
                if waiting > size:
                    np.add(totals, np.bincount(np.concatenate(pending).view(np.int64), minlength=size), out=totals,
                           casting="unsafe")
                    pending, waiting = [], 0
        if pending:
            np.add(totals, np.bincount(np.concatenate(pending).view(np.int64), minlength=size), out=totals,
                   casting="unsafe")
        for row in range(size // SKETCH_ROW if totals.any() else 0):
            counts = totals[row * SKETCH_ROW:(row + 1) * SKETCH_ROW]
            yield pa.RecordBatch.from_pydict({"row": pa.array([row], pa.int32()), "counts": [counts.tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, counts in zip(batch.column("row").to_pylist(), batch.column("counts")):
                totals[row] = totals.get(row, 0) + np.frombuffer(counts.as_py(), np.int32).astype(np.int64)
        for row, total in totals.items():
            levels = np.log2(np.maximum(total, 1)).astype(np.uint8)
            yield pa.RecordBatch.from_pydict({"row": pa.array([row], pa.int32()), "levels": [levels.tobytes()]})

    rows = (docs.select(F.col("text").cast("string")).mapInArrow(count, "row int, counts binary")
            .repartition("row").mapInArrow(add, "row int, levels binary").collect())
    found = np.zeros(size, np.uint8)
    for row, levels in rows:
        found[row * SKETCH_ROW:(row + 1) * SKETCH_ROW] = np.frombuffer(bytes(levels), np.uint8)
    return found


def signatures(shingles: np.ndarray, levels: np.ndarray) -> tuple[np.ndarray, float]:
    """The signatures of a set, and how common the contents of its ranges are on average.

    The highest byte of each signature tells how common it is.
    """
    need = len(shingles) // 3 + 1
    found, common = [], 0.0
    for band in size_bands(len(shingles)):
        contents, empty = range_contents(shingles, band)
        level = levels[contents >> np.uint64(64 - SKETCH_BITS)].astype(np.uint64)
        common = common or float(level.mean())
        ranked = (level << np.uint64(56)) | (contents >> np.uint64(8))
        if need < len(ranked):
            ranked = np.partition(ranked, need - 1)[:need]
        elif need > len(ranked):
            # All that is filled, and then the first empty ranges, which rank last of all.
            rest = (np.uint64(127 << 56) | (np.uint64(band) << np.uint64(40)) | empty)[:need - len(ranked)]
            ranked = np.concatenate([ranked, rest])
        found.append(ranked)
    return np.concatenate(found), common


def _document_sets(docs: DataFrame) -> DataFrame:
    """doc_id, size, key and parity bits of every document's set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), set_key(s), parity_bits(s)) for s in shingle_sets(batch.column("text"))]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "row_key": batch.column("row_key"),
                "n_shingles": pa.array([n for n, _, _ in sets], pa.int64()),
                "node": pa.array([k for _, k, _ in sets], pa.int64()),
                "parity": pa.array([p for _, _, p in sets], pa.binary())})

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), _row_key().alias("row_key"))
            .mapInArrow(describe, "doc_id long, row_key long, n_shingles long, node long, parity binary"))


def _row_key() -> Column:
    """The same for rows that repeat both doc_id and text, nulls included."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def _signature_groups(docs: DataFrame, levels: np.ndarray) -> DataFrame:
    """signature, node, rank: every group of sets that may share a signature; the most central set ranks lowest.

    Documents with a common passage share dozens of signatures.  Groups of the same
    sets are merged into one, named by a hash of its members.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pending, total = [], 0
            for shingles in shingle_sets(batch.column("text")):
                if len(shingles):
                    signed, common = signatures(shingles, levels)
                    pending.append((signed, set_key(shingles), -round(common * 512)))
                    total += len(signed)
                if total > 1 << 19:
                    yield _signed(pending)
                    pending, total = [], 0
            if pending:
                yield _signed(pending)

    common = F.shiftright("signature", 56) >= COMMON_LEVEL
    signed = (docs.select(F.col("text").cast("string")).mapInArrow(sign, "signature long, node long, rank smallint")
              .withColumn("salt", F.when(common, F.pmod("node", F.lit(SALTS))).otherwise(0).cast("int")))
    group = Window.partitionBy("signature", "salt")
    # A signature that isn't common has fewer than 2 ** COMMON_LEVEL rows, so sums of 48 bits fit.
    members = F.sum(F.when(~common, F.shiftrightunsigned(F.xxhash64("node"), 16))).over(group)
    return (signed.withColumn("low", F.min("node").over(group)).withColumn("high", F.max("node").over(group))
            .withColumn("members", members).where(common | (F.col("low") != F.col("high")))
            .select(F.when(common, F.col("signature")).otherwise(F.xxhash64("members", "low", "high")).alias("signature"),
                    "node", "rank").distinct())


def _signed(sets: list[tuple[np.ndarray, int, int]]) -> pa.RecordBatch:
    signed, nodes, ranks = zip(*sets)
    sizes = [len(s) for s in signed]
    return pa.RecordBatch.from_pydict({
        "signature": np.concatenate(signed).view(np.int64), "node": np.repeat(np.array(nodes, np.int64), sizes),
        "rank": np.repeat(np.array(ranks, np.int16), sizes)})


def _near(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs (a, b, order) of set keys that may be similar by their sizes and parity bits."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_a, n_b = batch.column("n_a").to_numpy(), batch.column("n_b").to_numpy()
            a = np.flatnonzero(may_link(0, n_a, n_b))
            parity = pa.concat_arrays([batch.column(c).cast(pa.large_binary()) for c in ("parity_a", "parity_b")])
            differing = differing_bits(parity, a, a + len(n_a))
            near = a[may_link(differing, n_a[a], n_b[a])]
            yield batch.select(["a", "b", "order"]).take(pa.array(near))

    sides = [nodes.select(F.col("node").alias(x), F.col("n_shingles").alias(f"n_{x}"),
                          F.col("parity").alias(f"parity_{x}")) for x in "ab"]
    return (pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "order", "n_a", "n_b", "parity_a", "parity_b")
            .mapInArrow(compare, "a long, b long, order long"))


def _similar(near: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) of set keys that are similar enough.

    The text of each ``b`` goes to that of its ``a``; many partners are dealt to several tasks.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        center = known = None
        for batch in batches:
            links = []
            for a, node, shingles in zip(batch.column("a").to_pylist(), batch.column("node").to_pylist(),
                                         shingle_sets(batch.column("text"))):
                if a == node:
                    center, known = shingles, a
                elif a == known and are_similar(center, shingles):
                    links.append((a, node))
            yield _linked(links)

    near = stored(near.select("a", "b"), "near-pairs")
    parts = near.groupBy("a").agg(F.ceil(F.count("*") / TILE).alias("parts"))
    partners = near.join(parts, "a").select("a", F.pmod(F.xxhash64("b"), "parts").alias("part"), F.col("b").alias("node"))
    met = partners.union(partners.select("a", "part", F.col("a").alias("node")).distinct())
    return (_with_texts(met, nodes, docs).select("a", "part", "node", "text").repartition("a", "part")
            .sortWithinPartitions("a", "part", F.col("node") != F.col("a")).mapInArrow(compare, "a long, b long"))


def _linked(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"a": pa.array([a for a, _ in links], pa.int64()),
                                       "b": pa.array([b for _, b in links], pa.int64())})


def _with_texts(rows: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows, each with a text that has the set named by ``node``."""
    rows = stored(rows.join(nodes.select("node", "row_key"), "node"), "compared-rows")
    wanted = checked_keys(stored(rows.select("row_key").distinct(), "compared-keys"))
    texts = (docs.select(F.col("text").cast("string"), _row_key().alias("row_key"))
             .join(wanted, "row_key", "left_semi").dropDuplicates(["row_key"]))
    return texts.join(rows, "row_key").drop("row_key")


def _still_mixed(groups: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of groups whose sets lie in several components, with the component of each."""
    known = (groups.drop("component").join(labels, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    mixed_groups = (known.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                    .where("low != high").select("signature"))
    return known.join(mixed_groups, "signature", "left_semi")


def close_in_blocks(rows: pa.Table, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of one block whose sets lie in different components and may be similar by their bits.

    In blocks of two tiles, only pairs across them count.
    """
    sizes, component, tile, other, own = (
        rows.column(c).to_numpy() for c in ("n_shingles", "component", "tile", "other", "own"))
    parity = rows.column("parity").cast(pa.large_binary()).combine_chunks()
    # Each row is paired with those that follow it in its block.
    partners = np.repeat(cuts[1:], np.diff(cuts)) - np.arange(len(sizes)) - 1
    total = np.r_[0, np.cumsum(partners)]
    found, start = [np.empty((2, 0), np.int64)], 0
    while start < len(sizes):
        end = max(start + 1, int(np.searchsorted(total, total[start] + PAIRS, "right")) - 1)
        a = np.repeat(np.arange(start, end), partners[start:end])
        b = a + 1 + np.arange(len(a)) - (total[a] - total[start])
        near = (component[a] != component[b]) & ((tile[a] == other[a]) | (own[a] != own[b]))
        near &= may_link(0, sizes[a], sizes[b])
        a, b = a[near], b[near]
        near = may_link(differing_bits(parity, a, b), sizes[a], sizes[b])
        found.append(np.stack([a[near], b[near]]))
        start = end
    a, b = np.concatenate(found, axis=1)
    return a, b


def clusters_of_pairs(node: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rows that are in a pair (a[i], b[i]); for each, one node of all that pairs tie to it, and a hash of them."""
    lowest = np.arange(len(node))
    while (lowest[a] != lowest[b]).any():
        low = np.minimum(lowest[a], lowest[b])
        for side in (a, b):
            np.minimum.at(lowest, lowest[side], low)
            np.minimum.at(lowest, side, low)
        lowest = lowest[lowest]
    rows = np.union1d(a, b)
    members = np.zeros(len(node), np.uint64)
    np.add.at(members, lowest[rows], mixed(node[rows].view(np.uint64)))
    return rows, node[lowest[rows]], members[lowest[rows]].view(np.int64)


def _in_tiles(groups: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """The rows of each group in blocks (group, tile, other), so that any two of them meet in one block."""
    tiles = (groups.join(nodes.select("node", "n_shingles"), "node").groupBy("signature")
             .agg(F.ceil(F.greatest(F.count("*") / size, F.sum("n_shingles") / TILE_SHINGLES)).cast("int").alias("tiles")))
    return (groups.join(tiles, "signature").withColumn("own", F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int"))
            .withColumn("met", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
            .select("signature", "node", "component", F.least("own", "met").alias("tile"),
                    F.greatest("own", "met").alias("other"), "own"))


def _close_sets(groups: DataFrame, nodes: DataFrame) -> DataFrame:
    """cluster, low, node, component: sets of a group, not all in one component, that their bits allow to be linked.

    Two sets that may be similar are together in a cluster, in which ``low`` is one of the nodes.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, cuts in whole_blocks(batches, BLOCK):
            node, component = (rows.column(c).to_numpy() for c in ("node", "component"))
            near, low, names = clusters_of_pairs(node, *close_in_blocks(rows, cuts))
            yield pa.RecordBatch.from_pydict({"cluster": names, "low": low, "node": node[near],
                                              "component": component[near]})

    return (_in_tiles(groups, nodes, TILE).join(nodes.select("node", "n_shingles", "parity"), "node")
            .repartition(*BLOCK).sortWithinPartitions(*BLOCK)
            .mapInArrow(compare, "cluster long, low long, node long, component long").distinct())


def _fewest_rows(close: DataFrame) -> DataFrame:
    """signature, node, component: groups in which all sets of a cluster are together.

    Clusters of different groups often have most sets in common.  They are merged where
    that takes fewer rows, the tiles of the merged cluster included.
    """
    merged = components(close.select("low", "node").toDF("a", "b")).withColumnRenamed("component", "merged")
    known = close.join(merged, "node")
    sizes = known.groupBy("merged", "node").agg(F.count("*").alias("n")).groupBy("merged").agg(
        F.count("*").alias("sets"), F.sum("n").alias("rows"))
    whole = F.col("sets") * F.ceil(F.col("sets") / (2 * TILE)) <= F.col("rows")
    return known.join(sizes, "merged").select(
        F.when(whole, F.col("merged")).otherwise(F.col("cluster")).alias("signature"), "node", "component").distinct()


def links_in_clusters(rows: pa.Table, cuts: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of similar sets that join the components of each cluster, as few as that takes."""
    sets = list(shingle_sets(rows.column("text").cast(pa.large_string()).combine_chunks()))
    described = pa.table({
        "n_shingles": np.array([len(s) for s in sets], np.int64), "component": rows.column("component"),
        **{c: rows.column(c) for c in ("tile", "other", "own")},
        "parity": pa.array([parity_bits(s, FINER) for s in sets], pa.binary())})
    node, component = (rows.column(c).to_pylist() for c in ("node", "component"))
    joined = {c: c for c in component}

    def root(c: int) -> int:
        while joined[c] != c:
            joined[c] = c = joined[joined[c]]
        return c

    links = []
    for a, b in zip(*(side.tolist() for side in close_in_blocks(described, cuts))):
        low, high = root(component[a]), root(component[b])
        if low != high and are_similar(sets[a], sets[b]):
            joined[high] = low
            links.append((node[a], node[b]))
    return links


def _similar_in_clusters(close: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs (a, b) of set keys that are similar enough and join the components of a cluster."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, cuts in whole_blocks(batches, BLOCK):
            yield _linked(links_in_clusters(rows, cuts))

    # A cluster comes from two tiles at most, so it is hardly ever cut again.
    met = _in_tiles(stored(_fewest_rows(close), "near-sets"), nodes, 2 * TILE)
    return (_with_texts(met, nodes, docs).select(*BLOCK, "own", "node", "component", "text")
            .repartition(*BLOCK).sortWithinPartitions(*BLOCK).mapInArrow(compare, "a long, b long"))


def similarity_components(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, row_key and first.

    component_id is the smallest doc_id reachable over links between similar
    documents, the document's own included.  ``first`` marks the rows of one document of each component.
    """
    documents = stored(_document_sets(docs), "document-sets")
    groups = stored(_signature_groups(docs, content_levels(docs)), "signature-groups")

    nodes = (documents.where("n_shingles > 0").groupBy("node")
             .agg(F.min("row_key").alias("row_key"), F.first("n_shingles").alias("n_shingles"),
                  F.first("parity").alias("parity")))

    # Equal ranks are told apart by the node, so that every signature of a cluster picks the same.
    order = F.shiftleft(F.col("rank").cast("long"), 48) + F.shiftrightunsigned("node", 16)
    central = groups.groupBy("signature").agg(F.min_by("node", order).alias("a"), F.min(order).alias("order"))
    pairs = groups.join(central, "signature").select("a", F.col("node").alias("b"), "order").where("a != b").distinct()
    nearest = _near(pairs, nodes).groupBy("b").agg(F.min_by("a", "order").alias("a"))
    links = stored(_similar(nearest, nodes, docs), "links")
    labels = components(links)
    rest = stored(_still_mixed(groups, labels), "mixed-groups")
    if not rest.isEmpty():
        close = stored(_close_sets(rest, nodes), "close-sets")
        if not close.isEmpty():
            labels = components(links.union(stored(_similar_in_clusters(close, nodes, docs), "links")))

    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    named = (documents.where("n_shingles > 0").groupBy("node").agg(F.min(rank).alias("low"))
             .join(labels, "node", "left").withColumn("component", F.coalesce("component", "node")))
    lowest = named.groupBy("component").agg(F.min("low").alias("lowest"))
    found = named.join(lowest, "component").select("node", "lowest")
    return documents.join(found, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("lowest.doc_id", "doc_id").alias("component_id"),
        "row_key",
        F.coalesce(F.col("row_key") == F.col("lowest.row_key"), F.lit(True)).alias("first"))


def similarity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return similarity_components(corpus_table(spark, base_dir, "documents"))


def one_of_each_component(docs: DataFrame) -> DataFrame:
    """The document with the smallest doc_id of each component, once, with its columns as they were.

    Documents without a word are in no component, so all of them stay.
    """
    judged = stored(similarity_components(docs), "similarity")
    others = judged.where("not first").select(F.col("row_key").alias("other")).distinct()
    repeated = (judged.where("first and n_shingles > 0").groupBy(F.col("row_key").alias("other"))
                .count().where("count > 1").select("other"))
    kept = docs.join(others, _row_key() == others["other"], "left_anti")
    once = kept.join(repeated, _row_key() == repeated["other"], "left_anti")
    key = free_name(docs, "row_key")
    first_of_repeated = (kept.join(repeated, _row_key() == repeated["other"], "left_semi")
                         .withColumn(key, _row_key()).dropDuplicates([key]).drop(key))
    return once.union(first_of_repeated)
