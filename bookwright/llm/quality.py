"""Quality rules: repetition and length limits, then divergence from the usual text of a language.

Every document gets two histograms, of character classes and of common words.
Reference histograms are summed per language over the whole table.  A document
is kept if it passes the base rules and lies near the reference of at least one
language by the Jensen-Shannon distance of both histograms.

Defined cases: null or empty text has no words and fails the base rules;
documents with a null language are judged but teach no reference; with no
reference at all, or below ``min_words``, the base rules alone decide.  Repeated
rows are judged each by itself, so they stay repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwright.llm.tables import corpus_table
from bookwright.llm.words import (CODES, LOWER, WHITE_SPACE, Texts, find_words, mixed, prefix_sums, range_hashes,
                                  text_chunks, window_hashes)

#: Very frequent words of each language, in lower case.
COMMON_WORDS = {
    "en": "the of and to in a is that it for on was with as be by at are this an from or have not".split(),
    "de": "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch".split(),
    "es": "de la que el en y a los se del las un por con una su para es al lo".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par sur au pas avec".split(),
}

REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: Fewer words than this make a histogram too noisy to judge.
MIN_JUDGED_WORDS = 50
MAX_CLASS_DISTANCE = 0.25
#: A histogram of n words strays from its source by about 1 / sqrt(n), which is allowed on top of this.
MAX_WORD_DISTANCE = 0.21

CLASSES = ("lower", "upper", "digit", "space", "punctuation", "symbol", "other")
SYMBOLS = b"#*$%&|<>"

BASE_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SCHEMA = ("doc_id long, " + ", ".join(f"{c} long" for c in BASE_COLUMNS)
          + ", base_failed boolean, kept boolean, class_distance double, word_distance double, nearest_lang string")


def _character_classes() -> np.ndarray:
    """The class of each first byte of a character; -1 for bytes that continue one."""
    classes = np.full(256, CLASSES.index("other"), np.int8)
    classes[range(97, 123)] = CLASSES.index("lower")
    classes[range(65, 91)] = CLASSES.index("upper")
    classes[range(48, 58)] = CLASSES.index("digit")
    classes[WHITE_SPACE] = CLASSES.index("space")
    classes[list(b".,;:!?'\"()-")] = CLASSES.index("punctuation")
    classes[list(SYMBOLS)] = CLASSES.index("symbol")
    classes[0xC0:] = CLASSES.index("lower")  # letters beyond ASCII
    classes[0x80:0xC0] = -1
    return classes


CLASS_OF = _character_classes()
NOT_NEWLINE = np.zeros(256, bool)
NOT_NEWLINE[10] = True


def _common_word_hashes() -> np.ndarray:
    column = pa.array(dict.fromkeys(w for words in COMMON_WORDS.values() for w in words))
    hashes = [find_words(t, WHITE_SPACE).hashes for t in text_chunks(column)]
    return np.sort(np.concatenate(hashes))


def _per_document(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``marks`` between neighbouring offsets."""
    sums = np.zeros(len(marks) + 1, np.int64)
    np.cumsum(marks, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Marks the keys found twice or more."""
    order = np.argsort(keys)
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    marks = np.zeros(len(keys), bool)
    marks[order[1:]] = same
    marks[order[:-1]] |= same
    return marks


def measure(texts: Texts, common: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Base counts, character-class histograms and common-word histograms of a chunk's documents."""
    data, offsets = texts.data, texts.offsets
    n = len(offsets) - 1
    words = find_words(texts, WHITE_SPACE, fold_case=False)
    n_words = np.diff(words.offsets)
    first_bytes = (data & 0xC0) != 0x80
    counts = {"n_words": n_words, "word_chars": _per_document(first_bytes & ~WHITE_SPACE[data], offsets)}

    class_of = CLASS_OF[data].astype(np.int64)
    doc_of_byte = np.repeat(np.arange(n), np.diff(offsets))
    classes = np.bincount((doc_of_byte * len(CLASSES) + class_of)[first_bytes],
                          minlength=n * len(CLASSES)).reshape(n, -1)
    counts["n_symbols"] = classes[:, CLASSES.index("symbol")]

    doc_of_word = np.repeat(np.arange(n), n_words)
    lines = find_words(texts, NOT_NEWLINE, fold_case=False)
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    doc_of_line = np.repeat(np.arange(n), np.diff(lines.offsets))[has_word]
    line_keys = lines.hashes[has_word] ^ mixed(doc_of_line.astype(np.uint64))
    distinct = np.unique(line_keys, return_index=True)[1]
    counts["n_dup_lines"] = np.bincount(doc_of_line, minlength=n) - np.bincount(doc_of_line[distinct], minlength=n)

    windows = window_hashes(words.hashes, REPEAT_WINDOW)
    covered = np.zeros(len(words.hashes) + 1, np.int64)
    if len(windows):
        docs = doc_of_word[:len(windows)]
        at = np.flatnonzero(docs == doc_of_word[REPEAT_WINDOW - 1:])
        at = at[_repeats(windows[at] ^ mixed(docs[at].astype(np.uint64)))]
        covered[at] += 1
        covered[at + REPEAT_WINDOW] -= 1
    counts["n_repeat_words"] = _per_document(np.cumsum(covered[:-1]) > 0, words.offsets)

    folded = range_hashes(prefix_sums(data, CODES[LOWER]), words.starts, words.ends)
    place = np.minimum(np.searchsorted(common, folded), len(common) - 1)
    place[common[place] != folded] = len(common)
    histogram = np.bincount(doc_of_word * (len(common) + 1) + place,
                            minlength=n * (len(common) + 1)).reshape(n, -1)
    return counts, classes, histogram


def base_failures(counts: dict[str, np.ndarray]) -> np.ndarray:
    n_words = counts["n_words"]
    return (n_words < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words)


def shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row of counts to one reference histogram."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    q = reference / max(reference.sum(), 1)
    middle = (p + q) / 2

    def entropy(x: np.ndarray) -> np.ndarray:
        return -(x * np.log2(np.where(x > 0, x, 1))).sum(axis=-1)

    return np.sqrt(np.maximum(entropy(middle) - (entropy(p) + entropy(q)) / 2, 0))


def language_excess(by_class: np.ndarray, by_word: np.ndarray, n_words: np.ndarray,
                    max_class_distance: float, max_word_distance: float) -> np.ndarray:
    """How far each text (a column) is from each language (a row); at most 1 if it is near enough by both distances."""
    noise = 1 / np.sqrt(np.maximum(n_words, 1))
    return np.maximum(by_class / max_class_distance, by_word / (max_word_distance + noise))


def language_references(docs: DataFrame) -> dict[str, np.ndarray]:
    """Summed histograms of each language over all documents that pass the base rules.

    What reaches the driver is one histogram per language.
    """
    common = _common_word_hashes()

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for texts in text_chunks(batch.column("text")):
                counts, classes, histogram = measure(texts, common)
                both = np.hstack([classes, histogram])
                own = langs[texts.first:texts.first + len(both)]
                good = ~base_failures(counts)
                for lang in set(own[good]):
                    totals[lang] = totals.get(lang, 0) + both[good & (own == lang)].sum(axis=0)
        for lang, total in totals.items():
            yield pa.RecordBatch.from_pydict(
                {"lang": [lang] * len(total), "bin": np.arange(len(total), dtype=np.int32), "n": total})

    rows = (docs.where(F.col("lang").isNotNull()).select(F.col("lang").cast("string"), F.col("text").cast("string"))
            .mapInArrow(sums, "lang string, bin int, n long")
            .groupBy("lang", "bin").agg(F.sum("n").alias("n")).collect())
    references: dict[str, np.ndarray] = {}
    for lang, place, count in sorted(rows):
        references.setdefault(lang, np.zeros(len(CLASSES) + len(common) + 1))[place] = count
    return references


def quality_verdicts(docs: DataFrame, carried: tuple[str, ...] = (),
                     max_class_distance: float = MAX_CLASS_DISTANCE,
                     max_word_distance: float = MAX_WORD_DISTANCE,
                     min_judged_words: int = MIN_JUDGED_WORDS) -> DataFrame:
    """One row per document: base counts, distances to the nearest language, and whether it is kept.

    ``docs`` needs doc_id, text and lang; of its other columns only those named
    in ``carried`` are returned, after the verdict.
    """
    common = _common_word_hashes()
    references = language_references(docs)
    names = [*references, None]
    split = len(CLASSES)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_chunks(batch.column("text")):
                counts, classes, histogram = measure(texts, common)
                n = len(classes)
                failed = base_failures(counts)
                nearest = np.full(n, len(references))
                best = np.full((2, n), np.nan)
                far = np.zeros(n, bool)
                if references:
                    by_class = np.stack([shannon_distance(classes, r[:split]) for r in references.values()])
                    by_word = np.stack([shannon_distance(histogram, r[split:]) for r in references.values()])
                    excess = language_excess(by_class, by_word, counts["n_words"], max_class_distance, max_word_distance)
                    nearest = np.argmin(excess, axis=0)
                    best = np.stack([by_class[nearest, np.arange(n)], by_word[nearest, np.arange(n)]])
                    far = excess.min(axis=0) > 1
                part = batch.slice(texts.first, n)
                columns = {"doc_id": part.column("doc_id"), **{c: counts[c].astype(np.int64) for c in BASE_COLUMNS},
                           "base_failed": failed,
                           "kept": ~failed & ~(far & (counts["n_words"] >= min_judged_words)),
                           "class_distance": best[0], "word_distance": best[1],
                           "nearest_lang": pa.array([names[i] for i in nearest], pa.string())}
                yield pa.RecordBatch.from_pydict(columns | {f"carried_{c}": part.column(c) for c in carried})

    needed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                         *[c for c in carried if c not in ("doc_id", "text")])
    kinds = dict(needed.dtypes)
    schema = SCHEMA + "".join(f", carried_{c} {kinds[c]}" for c in carried)
    return needed.mapInArrow(judge, schema)


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality_verdicts(corpus_table(spark, base_dir, "documents"))


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass every rule, with their columns as they were."""
    judged = quality_verdicts(docs, carried=tuple(docs.columns))
    return judged.where("kept").select(*[F.col(f"`carried_{c}`").alias(c) for c in docs.columns])
