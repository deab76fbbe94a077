"""Repeated passages by a suffix array with its tree of common-prefix intervals.

Every stretch of ``MIN_BYTES`` bytes has an anchor: the start of its byte group
with the smallest hash.  Equal stretches have equal anchors, so Spark deals
suffixes into buckets by anchor and no bucket needs another.  In a bucket the
suffixes are sorted, a stack scan over the common prefixes of neighbours yields
the intervals of suffixes that continue alike, and comparing what stands left of
their members tells how far each repeat reaches back.  The result is every
occurrence of every repeat.

Defined cases: null and empty texts have no bytes; texts shorter than
``MIN_BYTES`` repeat nothing; a text that occurs in several rows is repeated as a
whole; an overlap of a repeat with itself counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwright.llm.tables import checked_keys, corpus_table, stored
from bookwright.llm.words import Texts, prefix_sums, range_hashes, text_chunks

MIN_BYTES = 200
GROUP_BYTES = 64
LOW = np.uint64((1 << 32) - 1)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours, from running minima of blocks in both directions."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    up = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    down = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(down[:n], up[width - 1:width - 1 + n])


def find_anchors(texts: Texts) -> dict[str, np.ndarray]:
    """Anchors of all stretches that lie in one text.

    ``at`` is the anchor's place in its text; the stretches that start from
    ``first`` to ``last`` share it.
    """
    size, offsets = len(texts.data), texts.offsets
    if size < MIN_BYTES:
        return {k: np.empty(0, np.int64) for k in ("text", "anchor", "at", "first", "last")}
    sums = prefix_sums(texts.data)
    starts = np.arange(size - GROUP_BYTES + 1)
    hashes = range_hashes(sums, starts, starts + GROUP_BYTES)
    # The high half orders by hash and the low half by place, so of equal groups the first is taken.
    chosen = sliding_minimum(hashes & ~LOW | starts.astype(np.uint64), MIN_BYTES - GROUP_BYTES + 1) & LOW
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(chosen)]
    inside = np.flatnonzero(np.arange(len(chosen)) + MIN_BYTES <= offsets[1:][text])
    chosen, text = chosen[inside].astype(np.int64), text[inside]
    new = np.flatnonzero(np.r_[True, (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1])][:len(chosen)])
    last = np.r_[new[1:], len(chosen)][:len(new)] - 1
    begin = offsets[text[new]]
    return {"text": text[new], "anchor": hashes[chosen[new]].view(np.int64), "at": chosen[new] - begin,
            "first": inside[new] - begin, "last": inside[last] - begin}


def text_anchors(docs: DataFrame) -> DataFrame:
    """anchor, text_key, at, first and last for all texts."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_chunks(batch.column("text")):
                found = find_anchors(texts)
                keys = batch.column("text_key").take(pa.array(found["text"] + texts.first))
                yield pa.RecordBatch.from_pydict(
                    {"anchor": found["anchor"], "text_key": keys,
                     **{k: pa.array(found[k], pa.int32()) for k in ("at", "first", "last")}})

    return docs.select("text", "text_key").mapInArrow(
        search, "anchor long, text_key long, at int, first int, last int")


def common_prefix(a: bytes, b: bytes) -> int:
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while low < high:
        middle = (low + high + 1) // 2
        if a[:middle] == b[:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def prefix_intervals(ranked: list[bytes]) -> Iterator[tuple[int, int, int]]:
    """(length, first, last): each interval of sorted strings with the longest prefix that all of it shares."""
    stack: list[tuple[int, int]] = []
    for i in range(1, len(ranked) + 1):
        length = common_prefix(ranked[i - 1], ranked[i]) if i < len(ranked) else -1
        first = i - 1
        while stack and stack[-1][0] > length:
            longer, first = stack.pop()
            yield longer, first, i - 1
        if length >= 0 and (not stack or stack[-1][0] < length):
            stack.append((length, first))


def bucket_repeats(members: list[tuple[bytes, bytes]]) -> Iterator[tuple[int, int, int]]:
    """(member, bytes left of the anchor, bytes from it on) of every repeat.

    A member is what stands left of an anchor, reversed, and what follows from
    it on.  For each interval of equal continuations, the neighbours in the order
    of the left sides show how far back a member agrees with another.
    """
    order = sorted(range(len(members)), key=lambda i: members[i][1])
    widest = max(len(left) for left, _ in members)
    for length, first, last in prefix_intervals([members[i][1] for i in order]):
        if length + widest < MIN_BYTES:
            continue
        inside = sorted(order[first:last + 1], key=lambda i: members[i][0])
        before = 0
        for place, i in enumerate(inside):
            after = common_prefix(members[i][0], members[inside[place + 1]][0]) if place + 1 < len(inside) else 0
            if length + max(before, after) >= MIN_BYTES:
                yield i, max(before, after), length
            before = after


def _surroundings(located: DataFrame) -> DataFrame:
    """For each anchor of a text: what its stretches hold on both sides."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, size = [], 0
            for key, text, anchors in zip(batch.column("text_key").to_pylist(), batch.column("text"),
                                          batch.column("anchors")):
                data = text.as_py().encode()
                for a in anchors.as_py():
                    at = a["at"]
                    rows.append((a["anchor"], key, at, data[a["first"]:at][::-1], data[at:a["last"] + MIN_BYTES]))
                    size += a["last"] + MIN_BYTES - a["first"]
                    if size > 1 << 23:
                        yield _batch(rows, SURROUNDINGS)
                        rows, size = [], 0
            if rows:
                yield _batch(rows, SURROUNDINGS)

    return located.select("text_key", "text", "anchors").mapInArrow(
        cut, "anchor long, text_key long, at int, before binary, after binary")


SURROUNDINGS = pa.schema([("anchor", pa.int64()), ("text_key", pa.int64()), ("at", pa.int32()),
                          ("before", pa.binary()), ("after", pa.binary())])
OCCURRENCES = pa.schema([("text_key", pa.int64()), ("start", pa.int32()), ("length", pa.int32()),
                         ("repeat", pa.int64())])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _bucket_occurrences(bucket: dict[tuple[int, int], tuple[bytes, bytes]]) -> Iterator[tuple[int, int, int, int]]:
    if len(bucket) < 2:
        return
    places, members = list(bucket), list(bucket.values())
    for i, before, after in bucket_repeats(members):
        key, at = places[i]
        string = members[i][0][:before][::-1] + members[i][1][:after]
        name = int.from_bytes(hashlib.blake2b(string, digest_size=8).digest(), "little", signed=True)
        yield key, at - before, before + after, name


def repeat_occurrences(docs: DataFrame) -> DataFrame:
    """text_key, start, length and repeat: all places of all repeats; equal strings have equal ``repeat``.

    ``docs`` needs text (never null), text_key and row_key.  A repeat that spans
    several anchors comes in overlapping parts.
    """
    anchors = stored(text_anchors(docs), "anchors")
    place = F.xxhash64("text_key", "at")
    shared = (anchors.select("anchor", place.alias("place")).groupBy("anchor")
              .agg(F.min("place").alias("low"), F.max("place").alias("high"))
              .where("low != high").select("anchor"))
    by_text = (anchors.join(shared, "anchor", "left_semi").groupBy("text_key")
               .agg(F.collect_set(F.struct("anchor", "at", "first", "last")).alias("anchors")))
    one_row = docs.groupBy("text_key").agg(F.min("row_key").alias("row_key"))
    wanted = stored(by_text.join(one_row, "text_key").select("row_key", "anchors"), "shared-anchors")
    # Only texts that hold a shared anchor are moved to where its places are known.
    located = docs.join(checked_keys(wanted.select("row_key")), "row_key", "left_semi").join(wanted, "row_key")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, bucket, found = None, {}, []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[0] != anchor:
                    found.extend(_bucket_occurrences(bucket))
                    anchor, bucket = row[0], {}
                    if len(found) > 100_000:
                        yield _batch(found, OCCURRENCES)
                        found = []
                bucket[row[1:3]] = row[3:]
        found.extend(_bucket_occurrences(bucket))
        if found:
            yield _batch(found, OCCURRENCES)

    return (_surroundings(located).repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(scan, "text_key long, start int, length int, repeat long"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: what of its text is repeated anywhere, and the text that is left.

    Returns doc_id, n_bytes, n_removed, n_spans, kept_sha256 and kept (bytes).
    """
    keyed = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    keyed = keyed.withColumn("text_key", F.xxhash64("text")).withColumn("row_key", F.xxhash64("doc_id", "text"))
    copied = keyed.groupBy("text_key").count().where("count > 1").select("text_key", F.lit(True).alias("copied"))
    spans = (repeat_occurrences(keyed).groupBy("text_key", "start").agg(F.max("length").alias("length"))
             .groupBy("text_key").agg(F.array_sort(F.collect_list(F.struct("start", "length"))).alias("spans")))
    facts = stored(spans.join(copied, "text_key", "full"), "repeat-spans")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, whole, spans in zip(*(batch.column(c).to_pylist()
                                                    for c in ("doc_id", "text", "copied", "spans"))):
                data = text.encode()
                if whole and len(data) >= MIN_BYTES:
                    spans = [{"start": 0, "length": len(data)}]
                kept, done, runs = [], 0, 0
                for span in spans or ():
                    if span["start"] > done or not runs:
                        kept.append(data[done:span["start"]])
                        runs += 1
                    done = max(done, span["start"] + span["length"])
                left = b"".join([*kept, data[done:]])
                rows.append((doc_id, len(data), len(data) - len(left), runs, hashlib.sha256(left).hexdigest(), left))
            yield _batch(rows, KEPT)

    repeated = checked_keys(facts.select("text_key"))
    columns = ["doc_id", "text", "copied", "spans"]
    found = keyed.join(repeated, "text_key", "left_semi").join(facts, "text_key").select(columns)
    untouched = keyed.join(repeated, "text_key", "left_anti").select(
        "doc_id", "text", F.lit(None).cast("boolean").alias("copied"),
        F.lit(None).cast("array<struct<start:int,length:int>>").alias("spans"))
    return (found.union(untouched)
            .mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
                                "kept binary"))


KEPT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                  ("kept_sha256", pa.string()), ("kept", pa.binary())])


def repeat_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document is repeated anywhere."""
    return without_repeats(corpus_table(spark, base_dir, "documents")).drop("kept")
