"""Groups of spelling variants: words one letter apart, tied to their more frequent form.

Two words can only be one edit apart if their letter counts are at a squared
distance of at most two, their lengths differ by at most one, and half of the
shorter word stands unchanged at the start or the end of both.  So words are
blocked by length and that half.  Within a block, one matrix product of the letter
counts gives all squared distances, and only the pairs at distance two or less are
compared letter by letter.  A block of more than ``TILE`` words is dealt out as
pairs of tiles, so no task holds more than two tiles of it.

Defined cases: null and empty texts have no words; repeated rows count again;
among near words of equal count the one that sorts first is taken; a word without
a more frequent near word is its own root.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwright.llm.blocks import whole_blocks
from bookwright.llm.tables import stored

MIN_LETTERS = 5
MIN_COUNT = 3
#: A form occurs at least this many times as often as its variant.
FORM_RATIO = 2
#: Words of a block compared in one matrix product.
TILE = 4096
#: Different words counted in a task before they are sent on, and letters of text read at once.
COUNTED_WORDS = 1_000_000
PIECE = 1_000_000

LETTERS = "A-Za-zÀ-ÿ"
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
BLOCK = ["length", "half", "letters", "tile", "other"]


def lowered(text: str) -> str:
    """The text with A-Z, and no other letters, in lower case."""
    return text.encode().translate(LOWER).decode()


def _pieces(text: str) -> Iterator[str]:
    """A long text in pieces that end where no word does."""
    gap, at = re.compile(f"[^{LETTERS}]"), 0
    while at < len(text):
        found = gap.search(text, at + PIECE)
        end = found.start() if found else len(text)
        yield text[at:end]
        at = end


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """word, n: the lower-cased words of all texts, with at least so many letters and occurrences."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, found = re.compile(f"[{LETTERS}]{{{min_letters},}}"), Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"word": pa.array(found.keys(), pa.string()),
                                               "n": pa.array(found.values(), pa.int64())})

        for batch in batches:
            for text in batch.column(0):
                for piece in _pieces(lowered(text.as_py() or "")):
                    found.update(words.findall(piece))
                if len(found) > COUNTED_WORDS:
                    yield counted()
                    found.clear()
        yield counted()

    parts = docs.select(F.col("text").cast("string")).mapInArrow(count, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def blocked(words: DataFrame, tile: int = TILE) -> DataFrame:
    """Each word in every block where it may meet a near word; blocks of one word are left out.

    Block ``length`` holds words of that length and of one letter more.  They agree in the
    first ``length // 2`` letters (half 0) or in as many last ones as are left (half 1).
    """
    size = F.char_length("word")
    spots = words.select("word", "n", F.explode(F.array(size, size - 1)).alias("length"))
    half = F.floor(F.col("length") / 2).cast("int")
    spots = spots.select("word", "n", "length", F.posexplode(F.array(
        F.left("word", half), F.right("word", F.col("length") - half))).alias("half", "letters"))
    block = BLOCK[:3]
    sizes = spots.groupBy(*block).count().where("count > 1").withColumn(
        "tiles", F.ceil(F.col("count") / tile).cast("int"))
    own = F.pmod(F.xxhash64("word"), F.col("tiles")).cast("int")
    return (spots.join(sizes, block).withColumn("own", own)
            .withColumn("met", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
            .select("word", "n", *block, F.least("own", "met").alias("tile"), F.greatest("own", "met").alias("other"),
                    "own"))


def letter_codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the words, one row each and zeros behind, and the words' lengths."""
    codes = np.array(words, "U").view(np.uint32).reshape(len(words), -1)
    return codes, np.count_nonzero(codes, axis=1)


def one_edit_apart(codes: np.ndarray, lengths: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether words a[i] and b[i] differ by one letter; b[i] is as long as a[i] or one letter longer."""
    short, long = codes[a], codes[b]
    extra = lengths[b] > lengths[a]
    differs = short != long
    first = differs.argmax(axis=1)[:, None]
    # Behind the first difference, both words must go on alike.
    shifted = np.zeros_like(long)
    shifted[:, :-1] = long[:, 1:]
    rest = np.where(extra[:, None], shifted, long)
    behind = np.arange(codes.shape[1]) >= first + ~extra[:, None]
    return differs.any(axis=1) & ~((short != rest) & behind).any(axis=1)


def near_in_block(words: list[str], length: int, half: int, own: np.ndarray, across: bool) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the words one edit apart in a block, each pair once over all blocks."""
    codes, lengths = letter_codes(words)
    slot = np.where(codes < 128, codes - 97, codes - 0xC0 + 26)
    row, column = np.nonzero(codes)
    counts = np.bincount(row * 90 + slot[row, column], minlength=90 * len(words)).reshape(-1, 90).astype(np.float32)
    norms = (counts ** 2).sum(axis=1)
    short = np.flatnonzero(lengths == length)
    near = norms[short, None] + norms - 2 * (counts[short] @ counts.T) <= 2.5
    a, b = np.nonzero(near)
    a = short[a]
    keep = (lengths[b] > length) | (a < b)
    if across:
        keep &= own[a] != own[b]
    if half:
        # Pairs that also agree in the first half belong to that block.
        start = length // 2
        keep[keep] = (codes[a[keep], :start] != codes[b[keep], :start]).any(axis=1)
    a, b = a[keep], b[keep]
    good = one_edit_apart(codes, lengths, a, b)
    return a[good], b[good]


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of each word in one block after the other; the rows of a block are sorted by word."""
    for rows, cuts in whole_blocks(batches, BLOCK):
        length, half, tile, other, own, n = (rows.column(c).to_numpy() for c in ("length", "half", "tile", "other", "own", "n"))
        words = rows.column("word").to_numpy()
        out = []
        for start, end in zip(cuts[:-1], cuts[1:]):
            if end - start < 2:
                continue
            a, b = near_in_block(words[start:end].tolist(), length[start], half[start], own[start:end],
                                 tile[start] != other[start])
            out.append(start + np.stack([np.r_[a, b], np.r_[b, a]]))
        if not out:
            continue
        word, near = np.concatenate(out, axis=1)
        # The most frequent near word first; equal ones in the order of the words.
        order = np.lexsort((near, -n[near], word))
        word, near = word[order], near[order]
        _, first, count = np.unique(word, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_pydict({
            "word": pa.array(words[word[first]], pa.string()), "n_near": pa.array(count, pa.int64()),
            "near": pa.array(words[near[first]], pa.string()), "near_n": n[near[first]]})


def near_words(words: DataFrame, tile: int = TILE) -> DataFrame:
    """word, n_near, near and near_n: how many words are one letter apart, and the most frequent of them."""
    rows = blocked(words, tile)
    parts = rows.repartition(*BLOCK).sortWithinPartitions(*BLOCK, "word").mapInArrow(
        _near_words, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    return parts.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.near", (-F.col("best.less")).alias("near_n"))


def with_roots(forms: DataFrame) -> DataFrame:
    """Add ``root``: where the chain of forms that starts at each word ends.

    A form is more frequent than its variant, so chains end.  Each pass doubles the
    steps that a word's pointer spans.
    """
    links = stored(forms.where("form is not null").select("word", F.col("form").alias("root")), "forms")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        if links.join(further, "root", "left_semi").isEmpty():
            break
        links = stored(links.join(further, "root", "left").select(
            "word", F.coalesce("_next", "root").alias("root")), "forms")
    return forms.join(links, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                      ratio: int = FORM_RATIO, tile: int = TILE) -> DataFrame:
    """word, form, root, n, n_near, form_n of each word of the texts that is frequent and long enough."""
    words = stored(word_counts(docs, min_letters, min_count), "words")
    taken = F.col("near_n") >= ratio * F.col("n")
    forms = words.join(near_words(words, tile), "word", "left").select(
        "word", F.when(taken, F.col("near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(taken, F.col("near_n")).alias("form_n"))
    return with_roots(stored(forms, "near-words")).select("word", "form", "root", "n", "n_near", "form_n")
