"""Language of each word and document by a linear-chain conditional random field.

A word's features are its prefix, its suffix, its letter pairs and triples and
the word itself, hashed into one table of weights per language.  Learned
transitions tie neighbouring words together, and forward-backward gives each word
its language probabilities, so text that switches language is labelled in parts.
A document's language is the one with the highest mean probability.

The model is fitted on at most ``max_documents`` labelled documents of each
language, cut into pieces that are strung together at random so that it sees
switches.  Everything else runs over all rows and whole texts.

Defined cases: a null text, or one without a letter, is ``und`` with score 0, and
so is every text if nothing is labelled; equal texts get equal labels; ties go
to the language that sorts first.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwright.llm.tables import corpus_table
from bookwright.llm.words import LOWER, Texts, find_words, mixed, text_chunks

UNDETERMINED = "und"
#: Labelled documents per language that the model is fitted on.
MAX_DOCUMENTS = 150
TABLE_BITS = 18
#: Words of one language in a row while fitting, and words of a fitted sequence.
PIECE_WORDS = 12
SEQUENCE_WORDS = 96
ROUNDS = 60
RATE = 0.3
DECAY = 1e-3
#: Text handled at once; forward-backward runs over all its documents side by side.
GROUP_BYTES = 8 << 20

NO_LETTER = np.ones(256, bool)
NO_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False


class Model(NamedTuple):
    languages: list[str]
    #: A row of log-weights for each hashed feature.
    weights: np.ndarray
    #: Log-weight of each language following another.
    transitions: np.ndarray


def _slots(values: np.ndarray, kind: int) -> np.ndarray:
    return (mixed(values + np.uint64(kind << 56)) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def word_features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Features of the different words of a chunk.

    Returns the number of the different word at each word, the first word of each
    document, the features of all different words, and where each of them starts.
    """
    words = find_words(texts, NO_LETTER)
    _, example, which = np.unique(words.hashes, return_index=True, return_inverse=True)
    starts, ends = words.starts[example], words.ends[example]
    # Spaces around each word mark its edges in the letter groups.
    lengths = ends - starts + 2
    offsets = np.cumsum(lengths) - lengths
    at = np.arange(lengths.sum()) - np.repeat(offsets - starts + 1, lengths)
    letters = LOWER[texts.data[np.clip(at, 0, max(len(texts.data) - 1, 0))]].astype(np.uint64)
    last = offsets + lengths - 1
    letters[offsets] = letters[last] = 32
    padded = np.r_[letters, 32, 32]
    pairs = letters << np.uint64(8) | padded[1:-1]
    triples = pairs << np.uint64(8) | padded[2:]
    # Row i of the grid has the features that start at letter i; words hold two letters at least.
    grid = np.stack([_slots(pairs, 1), _slots(triples, 2)], axis=1)
    grid[last, 0] = _slots(words.hashes[example], 3)
    grid[last - 1, 1] = _slots(triples[offsets] << np.uint64(8) | padded[offsets + 3 - (lengths < 4)], 4)
    tail = np.maximum(last - 3, offsets)
    grid[last, 1] = _slots(triples[tail] << np.uint64(8) | padded[tail + 3], 5)
    return which, words.offsets, grid.reshape(-1), 2 * offsets


def word_scores(features: np.ndarray, starts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    if not len(starts):
        return np.empty((0, weights.shape[1]))
    return np.add.reduceat(weights[features], starts, axis=0)


def forward_backward(scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Probability of each language at each word; sequence i has the words offsets[i] to offsets[i + 1].

    All sequences advance together, the longest first, one word at a time.
    """
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    longest = int(lengths.max(initial=0))
    active = len(lengths) - np.searchsorted(lengths[order][::-1], np.arange(longest), "right")
    base = np.r_[0, np.cumsum(active)]
    step = np.repeat(np.arange(longest), active)
    rows = offsets[:-1][order][np.arange(len(step)) - base[step]] + step
    factors = np.exp(scores[rows] - scores[rows].max(axis=1, keepdims=True))
    moves = np.exp(transitions - transitions.max())
    ahead = np.empty_like(factors)
    for t in range(longest):
        now = factors[base[t]:base[t + 1]]
        if t:
            now = now * (ahead[base[t - 1]:base[t - 1] + active[t]] @ moves)
        ahead[base[t]:base[t + 1]] = now / now.sum(axis=1, keepdims=True)
    behind = np.ones((len(lengths), scores.shape[1]))
    for t in range(longest - 2, -1, -1):
        n = active[t + 1]
        after = (behind[:n] * factors[base[t + 1]:base[t + 2]]) @ moves.T
        behind[:n] = after / after.sum(axis=1, keepdims=True)
        both = ahead[base[t]:base[t + 1]] * behind[:active[t]]
        ahead[base[t]:base[t + 1]] = both / both.sum(axis=1, keepdims=True)
    out = np.empty_like(ahead)
    out[rows] = ahead
    return out


def fit(samples: list[tuple[str, str]]) -> Model | None:
    """Fit weights and transitions on (language, text) pairs by gradient ascent on the likelihood."""
    samples = sorted(samples)
    languages = sorted({lang for lang, _ in samples})
    if not languages:
        return None
    column = pa.array([text for _, text in samples], pa.string())
    texts = next(text_chunks(column, max(column.nbytes, 1)))
    which, offsets, features, starts = word_features(texts)
    labels = np.repeat([languages.index(lang) for lang, _ in samples], np.diff(offsets))
    pieces = np.array_split(np.arange(len(which)), max(len(which) // PIECE_WORDS, 1))
    shuffled = np.concatenate([pieces[i] for i in np.random.default_rng(1).permutation(len(pieces))])
    which, labels = which[shuffled], labels[shuffled]
    cuts = np.unique(np.r_[np.arange(0, len(which), SEQUENCE_WORDS), len(which)])
    inner = np.setdiff1d(np.arange(1, len(which)), cuts)

    n = len(languages)
    weights, transitions = np.zeros((1 << TABLE_BITS, n)), np.zeros((n, n))
    squares, transition_squares = np.full_like(weights, 1e-8), np.full_like(transitions, 1e-8)
    per_word = np.diff(np.r_[starts, len(features)])
    truth = np.eye(n)[labels]
    seen = np.zeros((n, n))
    np.add.at(seen, (labels[inner - 1], labels[inner]), 1)
    for _ in range(ROUNDS):
        scores = word_scores(features, starts, weights)[which]
        believed = forward_backward(scores, cuts, transitions)
        error = truth - believed
        by_word = np.stack([np.bincount(which, error[:, i], len(starts)) for i in range(n)], axis=1)
        spread = np.repeat(by_word, per_word, axis=0)
        gradient = np.stack([np.bincount(features, spread[:, i], len(weights)) for i in range(n)], axis=1)
        gradient -= DECAY * len(which) * weights / len(weights)
        squares += gradient ** 2
        weights += RATE * gradient / np.sqrt(squares)
        # Neighbouring labels are taken as independent given the text, close enough where it is clear.
        gradient = seen - believed[inner - 1].T @ believed[inner] - DECAY * len(inner) * transitions
        transition_squares += gradient ** 2
        transitions += RATE * gradient / np.sqrt(transition_squares)
    return Model(languages, weights.astype(np.float32), transitions)


def labelled_sample(docs: DataFrame, max_documents: int) -> list[tuple[str, str]]:
    """About ``max_documents`` labelled documents of each language, and never more, chosen by hash."""
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return []
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, max_documents / n)])
    chosen = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30)
    taken: dict[str, list[str]] = {}
    for lang, text in labelled.where(chosen).select("lang", "text").collect():
        taken.setdefault(lang, []).append(text)
    return [(lang, text) for lang, texts in taken.items() for text in sorted(texts)[:max_documents]]


def document_languages(docs: DataFrame, model: Model | None) -> DataFrame:
    """doc_id, lang_pred, score and n_switches (changes of language from word to word) of each document."""
    letters = F.coalesce(F.regexp_like("text", F.lit(r"\p{L}")), F.lit(False)).alias("letters")
    if model is None:
        return docs.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(0).cast("long").alias("n_switches"))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            for group in text_chunks(batch.column("text"), GROUP_BYTES):
                n = len(group.offsets) - 1
                part = batch.slice(group.first, n)
                scores, counts = [], []
                for texts in text_chunks(part.column("text")):
                    which, offsets, features, starts = word_features(texts)
                    scores.append(word_scores(features, starts, model.weights)[which])
                    counts.append(np.diff(offsets))
                offsets = np.r_[0, np.cumsum(np.concatenate(counts))]
                believed = forward_backward(np.concatenate(scores), offsets, model.transitions)
                sums = np.zeros((len(believed) + 1, len(model.languages)))
                np.cumsum(believed, axis=0, out=sums[1:])
                means = (sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(np.diff(offsets), 1)[:, None]
                best = believed.argmax(axis=1)
                changes = np.r_[0, np.cumsum(np.r_[False, best[1:] != best[:-1]])]
                inside = np.minimum(offsets[:-1] + 1, offsets[1:])
                known = part.column("letters").to_numpy(zero_copy_only=False).astype(bool)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"),
                    "lang_pred": pa.array(names[np.where(known, means.argmax(axis=1), -1)], pa.string()),
                    "score": np.where(known, np.clip(means.max(axis=1), 0, 1), 0.0),
                    "n_switches": changes[offsets[1:]] - changes[inside]})

    return (docs.select("doc_id", "text", letters)
            .mapInArrow(label, "doc_id long, lang_pred string, score double, n_switches long"))


def is_held_out(doc_id: Column) -> Column:
    """A third of the documents, chosen by their id, that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def language_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document; a third of the labels is held out."""
    docs = corpus_table(spark, base_dir, "documents").select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string"))
    model = fit(labelled_sample(docs.where(~is_held_out(F.col("doc_id"))), MAX_DOCUMENTS))
    return document_languages(docs, model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "n_switches")
