"""Benchmark decontamination by winnowing.

Of every ten consecutive words, the five-word gram with the smallest hash is
selected.  Equal stretches of ten words select the same gram, so a join of the
selected grams of documents and benchmark items finds every shared stretch.  Each
hit is then extended word by word to both sides, and counts if ten words agree.
Further words belong to further selected grams.

An item of fewer than ten words is one gram of its own length, and documents are
then also searched for grams of that length.  Defined cases: null, empty and
wordless texts have no grams; a repeated item_id counts once per document;
repeated documents are reported each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwright.llm.tables import corpus_table, stored
from bookwright.llm.words import NOT_ALPHANUMERIC, find_words, text_chunks, window_hashes

SPAN_WORDS = 10
GRAM_WORDS = 5
#: The filter that spares documents without any gram of the benchmark the
#: join has this many bits, whatever the size of the benchmark.
FILTER_BITS = 1 << 22
BITMAP_ROW_BITS = 1 << 15

#: Words on each side of a gram that a stretch of SPAN_WORDS around it may reach.
AROUND = SPAN_WORDS - GRAM_WORDS
#: What stands for missing words beyond the ends of a document and of an item, so that they never agree.
NO_WORD = {"document": 0, "item": 1}

FIELDS = [("start", pa.int32()), ("length", pa.int32()), ("gram", pa.int64()), ("before", pa.list_(pa.int64())),
          ("after", pa.list_(pa.int64()))]
GRAM = "start int, length int, gram long, before array<long>, after array<long>"


def _slots(grams: np.ndarray) -> np.ndarray:
    """The filter bit of each gram."""
    return (grams >> np.uint64(64 - FILTER_BITS.bit_length() + 1)).astype(np.int64)


def selected_grams(words: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the smallest gram of each stretch of ten words starts, the first of equal ones, and its hash.

    ``texts`` holds the text of each word; no stretch reaches into the next text.
    """
    grams = window_hashes(words, GRAM_WORDS)
    if len(words) < SPAN_WORDS:
        return np.empty(0, np.int64), grams[:0]
    inside = np.flatnonzero(texts[:1 - SPAN_WORDS] == texts[SPAN_WORDS - 1:])
    smallest = np.lib.stride_tricks.sliding_window_view(grams, AROUND + 1).argmin(axis=1)
    starts = np.unique(smallest[inside] + inside)
    return starts, grams[starts]


def _grams(words: np.ndarray, offsets: np.ndarray, length: int, side: str, known: np.ndarray | None) -> dict[str, np.ndarray]:
    """The grams of a length that pass the filter, with the text's place in the chunk and the words around them."""
    texts = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    if length == GRAM_WORDS + AROUND:
        starts, grams = selected_grams(words, texts)
        size, around = GRAM_WORDS, AROUND
    else:
        grams = window_hashes(words, length)
        starts = np.flatnonzero(texts[:len(grams)] == texts[length - 1:])
        grams, size, around = grams[starts], length, 0
    if known is not None:
        passes = known[_slots(grams)]
        starts, grams = starts[passes], grams[passes]
    first, end = offsets[texts[starts]], offsets[texts[starts] + 1]
    steps = np.arange(1, around + 1)
    before, after = starts[:, None] - steps, starts[:, None] + size - 1 + steps
    none = np.uint64(NO_WORD[side])
    return {"text": texts[starts], "start": starts - first, "length": np.full(len(starts), length),
            "gram": grams.view(np.int64),
            "before": np.where(before >= first[:, None], words[np.maximum(before, 0)], none).view(np.int64),
            "after": np.where(after < end[:, None], words[np.minimum(after, len(words) - 1)], none).view(np.int64)}


def _lists(rows: np.ndarray) -> pa.Array:
    """Each row of a matrix as a list."""
    offsets = np.arange(len(rows) + 1) * (rows.shape[1] if rows.ndim == 2 else 0)
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(rows.reshape(-1), pa.int64()))


def benchmark_grams(benchmark: DataFrame) -> DataFrame:
    """item_id, length, gram and the words around it, for every selected gram of every item."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_chunks(batch.column("text")):
                words = find_words(texts, NOT_ALPHANUMERIC)
                n_words = np.diff(words.offsets)
                for length in range(1, SPAN_WORDS + 1):
                    found = _grams(words.hashes, words.offsets, length, "item", None)
                    # Shorter grams are those of items that have no more words.
                    own = (length == SPAN_WORDS) | (n_words[found["text"]] == length)
                    yield pa.RecordBatch.from_pydict({
                        "item_id": batch.column("item_id").take(pa.array(found["text"][own] + texts.first)),
                        "length": pa.array(found["length"][own], pa.int32()), "gram": found["gram"][own],
                        "before": _lists(found["before"][own]), "after": _lists(found["after"][own])})

    return (benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
            .mapInArrow(select, "item_id string, length int, gram long, before array<long>, after array<long>")
            .withColumn("place", F.xxhash64("length", "gram", "before", "after")).distinct())


def gram_filter(grams: DataFrame) -> dict[int, np.ndarray]:
    """For each length in use, a bitmap of fixed size of the grams it has."""
    bit = F.shiftrightunsigned("gram", 64 - FILTER_BITS.bit_length() + 1)
    rows = (grams.select("length", bit.alias("bit"))
            .groupBy("length", F.floor(F.col("bit") / BITMAP_ROW_BITS).alias("row"))
            .agg(F.bitmap_construct_agg(F.col("bit") % BITMAP_ROW_BITS).alias("bits")).collect())
    known: dict[int, np.ndarray] = {}
    for length, row, bits in rows:
        part = np.unpackbits(np.frombuffer(bytes(bits), np.uint8), bitorder="little").astype(bool)
        known.setdefault(length, np.zeros(FILTER_BITS, bool))[row * BITMAP_ROW_BITS:][:len(part)] = part
    return known


def candidate_grams(docs: DataFrame, known: dict[int, np.ndarray]) -> DataFrame:
    """Per document: its text's key, its number of words and the selected grams that pass the filter."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_chunks(batch.column("text")):
                words = find_words(texts, NOT_ALPHANUMERIC)
                n = len(words.offsets) - 1
                owners, values = [np.empty(0, np.int64)], []
                for length, bits in sorted(known.items()):
                    found = _grams(words.hashes, words.offsets, length, "document", bits)
                    owners.append(found["text"])
                    values.append(pa.StructArray.from_arrays([
                        pa.array(found["start"], pa.int32()), pa.array(found["length"], pa.int32()), pa.array(found["gram"]),
                        _lists(found["before"]), _lists(found["after"])], [name for name, _ in FIELDS]))
                owner = np.concatenate(owners)
                order = np.argsort(owner, kind="stable")
                offsets = np.searchsorted(owner[order], np.arange(n + 1)).astype(np.int32)
                part = batch.slice(texts.first, n)
                grams = (pa.ListArray.from_arrays(pa.array(offsets), pa.concat_arrays(values).take(pa.array(order)))
                         if values else pa.array([[]] * n, pa.list_(pa.struct(FIELDS))))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"), "text_key": part.column("text_key"),
                    "n_words": np.diff(words.offsets), "grams": grams})

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), text_key().alias("text_key"))
            .mapInArrow(search, f"doc_id long, text_key long, n_words long, grams array<struct<{GRAM}>>"))


def text_key() -> Column:
    return F.xxhash64(F.col("text").cast("string"))


def agreeing(a: Column, b: Column) -> Column:
    """How many words agree, from the gram outwards."""
    first_other = F.array_position(F.zip_with(a, b, lambda x, y: x != y), True)
    return F.when(first_other > 0, first_other - 1).otherwise(F.size(a)).cast("int")


def text_hits(candidates: DataFrame, grams: DataFrame) -> DataFrame:
    """Per text that shares a stretch with the benchmark: hit words and the items, sorted as strings.

    Copies of a text are searched once, so a text of many copies is no hot key.  Items with
    the same gram and words around it are met as one, and told apart only in the result.
    """
    places = grams.select("place", "length", "gram", F.col("before").alias("b"), F.col("after").alias("a")).distinct()
    size = F.when(F.col("length") < SPAN_WORDS, F.col("length")).otherwise(GRAM_WORDS)
    hits = (candidates.where(F.size("grams") > 0).select("text_key", F.explode("grams").alias("own")).distinct()
            .select("text_key", "own.*").join(places, ["length", "gram"])
            .withColumn("left", agreeing(F.col("before"), F.col("b"))).withColumn("right", agreeing(F.col("after"), F.col("a")))
            .withColumn("found", size + F.col("left") + F.col("right")).where("found >= length")
            .select("text_key", "place", (F.col("start") - F.col("left")).alias("start"), F.col("found").alias("length")))
    hits = stored(hits, "benchmark-hits")
    ranges = hits.groupBy("text_key").agg(F.array_sort(F.collect_set(F.struct("start", "length"))).alias("ranges"))
    items = (hits.select("text_key", "place").distinct().join(grams.select("place", "item_id"), "place")
             .groupBy("text_key").agg(F.array_sort(F.collect_set("item_id")).alias("items")))
    found = ranges.join(items, "text_key", "left")
    covered = F.aggregate(
        "ranges", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end")),
        lambda done, r: F.struct(
            (done["n"] + F.greatest(r["start"] + r["length"] - F.greatest(done["end"], r["start"]), F.lit(0)))
            .cast("long").alias("n"),
            F.greatest(done["end"], r["start"] + r["length"]).alias("end")))["n"]
    return found.select("text_key", covered.alias("n_hit"), "items")


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: words, words inside benchmark stretches, and the items they come from."""
    grams = stored(benchmark_grams(benchmark), "benchmark-grams")
    candidates = stored(candidate_grams(docs, gram_filter(grams)), "candidate-grams")
    hits = text_hits(candidates, grams)
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return candidates.drop("grams").join(hits, "text_key", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
        items.alias("items"))


def contamination_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overlap of every document with the benchmark."""
    return contamination(corpus_table(spark, base_dir, "documents"), corpus_table(spark, base_dir, "benchmark"))


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no stretch with the benchmark, with their columns as they were."""
    grams = stored(benchmark_grams(benchmark), "benchmark-grams")
    hits = stored(text_hits(candidate_grams(docs, gram_filter(grams)), grams).select("text_key"), "leaked")
    return docs.join(hits, text_key() == hits["text_key"], "left_anti")
