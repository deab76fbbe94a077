"""A quality score learned from trusted documents and unlabelled text, without bad examples.

Each text is described by what kinds of characters it holds, how long its words are,
and how much of it repeats.  A small network is fitted on trusted documents and on a
mixture of unknown quality by the non-negative risk estimate: the mixture's loss as if
all of it were bad, less the part that its good share must account for, and never
below zero.  That good share, the class prior, is estimated first: no part of the
mixture may hold more of the good documents than all of the mixture there.

The network is fitted on at most ``MAX_TRUSTED`` and ``MAX_MIXED`` documents, of which
only the described features reach the driver; every text is scored as a whole.

Defined cases: null counts as empty; empty texts are scored like others; equal texts
get equal scores; without a trusted document every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwright.llm.tables import corpus_table
from bookwright.llm.words import WHITE_SPACE, Texts, Words, find_words, text_chunks, window_hashes

MAX_TRUSTED = 4_000
MAX_MIXED = 8_000
HIDDEN = 24
STEPS = 600
RATE = 0.01
DECAY = 1e-3
#: A score from here on counts as good.
GOOD_SCORE = 0.3

#: Character kinds: one for each ASCII symbol, and one each for small letters, capitals, digits, blanks, line ends,
#: other control characters, and bytes of other characters.
KINDS = np.zeros(256, np.int64)
_symbols = [i for i in range(33, 127) if not chr(i).isalnum()]
KINDS[_symbols] = np.arange(7, 7 + len(_symbols))
KINDS[97:123], KINDS[65:91], KINDS[48:58], KINDS[32], KINDS[10], KINDS[128:] = 1, 2, 3, 4, 5, 6
N_KINDS = int(KINDS.max()) + 1
LONGEST = 16
LINE_END = np.zeros(256, bool)
LINE_END[10] = True
N_FEATURES = N_KINDS + LONGEST + 7


def _per_document(words: Words) -> np.ndarray:
    """The document of each word."""
    return np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))


def _distinct(hashes: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Different hashes in each document; 40 bits of a hash tell the words of one document apart."""
    keys = np.sort(owner.astype(np.uint64) << np.uint64(40) | hashes >> np.uint64(24))
    new = np.r_[True, keys[1:] != keys[:-1]][:len(keys)]
    return np.bincount((keys[new] >> np.uint64(40)).astype(np.int64), minlength=n)


def text_features(texts: Texts) -> np.ndarray:
    """One row of features for each document of a chunk."""
    n = len(texts.offsets) - 1
    sizes = np.diff(texts.offsets)
    owner = np.repeat(np.arange(n) * N_KINDS, sizes)
    kinds = np.bincount(owner + KINDS[texts.data], minlength=n * N_KINDS).reshape(n, N_KINDS)
    words, lines = find_words(texts, WHITE_SPACE), find_words(texts, LINE_END)
    of_word, of_line = _per_document(words), _per_document(lines)
    n_words, n_lines = np.diff(words.offsets), np.diff(lines.offsets)
    lengths = np.minimum(words.ends - words.starts, LONGEST) - 1
    by_length = np.bincount(of_word * LONGEST + lengths, minlength=n * LONGEST).reshape(n, LONGEST)
    pairs = window_hashes(words.hashes, 2)
    inside = of_word[1:] == of_word[:-1]
    same = np.bincount(of_word[1:][inside & (words.hashes[1:] == words.hashes[:-1])], minlength=n)
    some_words, some_lines = np.maximum(n_words, 1), np.maximum(n_lines, 1)
    return np.column_stack([
        np.sqrt(kinds / np.maximum(sizes, 1)[:, None]), np.sqrt(by_length / some_words[:, None]),
        np.log1p(n_words), np.log1p(n_words / some_lines), n_words == 0,
        _distinct(words.hashes, of_word, n) / some_words,
        _distinct(pairs[inside], of_word[1:][inside], n) / some_words,
        _distinct(lines.hashes, of_line, n) / some_lines, same / some_words]).astype(np.float32)


class Network(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    out: np.ndarray


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def _layers(net: Network, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    given = np.column_stack([np.clip((features - net.mean) / net.scale, -5, 5), np.ones(len(features))])
    inner = np.column_stack([np.tanh(given @ net.hidden), np.ones(len(features))])
    return given, inner, inner @ net.out


def scores(net: Network, features: np.ndarray) -> np.ndarray:
    """The probability that each text is good."""
    return _sigmoid(_layers(net, features)[2])


def fit(trusted: np.ndarray, mixture: np.ndarray, prior: float, non_negative: bool = True) -> Network:
    """Minimise the risk of trusted and unlabelled features for a given share of good texts in the mixture.

    Without ``non_negative``, the network tells trusted documents from the mixture instead.
    """
    both = np.concatenate([trusted, mixture])
    rng = np.random.default_rng(7)
    net = Network(mixture.mean(axis=0), mixture.std(axis=0) + 0.01,
                  rng.normal(size=(both.shape[1] + 1, HIDDEN)) / np.sqrt(both.shape[1]), np.zeros(HIDDEN + 1))
    p, u = len(trusted), len(mixture)
    sums = [[np.zeros_like(w), np.zeros_like(w)] for w in (net.hidden, net.out)]
    for step in range(1, STEPS + 1):
        given, inner, raw = _layers(net, both)
        good = _sigmoid(raw)
        # Slopes of the logistic loss: as a good text, and as a bad one.
        if non_negative:
            as_good = np.r_[prior * (good[:p] - 1) / p, np.zeros(u)]
            as_bad = np.r_[-prior * good[:p] / p, good[p:] / u]
            loss = np.logaddexp(0, raw)
            bad_risk = loss[p:].mean() - prior * loss[:p].mean()
            slope = as_good + as_bad if bad_risk >= 0 else -as_bad
        else:
            slope = np.r_[(good[:p] - 1) / p, good[p:] / u]
        back = np.outer(slope, net.out[:-1]) * (1 - inner[:, :-1] ** 2)
        for weights, gradient, (first, second) in zip((net.hidden, net.out), (given.T @ back, inner.T @ slope), sums):
            gradient = gradient + DECAY * weights
            first += 0.1 * (gradient - first)
            second += 0.01 * (gradient ** 2 - second)
            weights -= RATE * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return net


def estimated_prior(trusted: np.ndarray, mixture: np.ndarray) -> float:
    """The share of good texts in the mixture.

    Among the texts that look most like trusted ones, the mixture holds at least its
    good share of what the trusted documents hold.  The smallest such ratio over all
    cut-offs, with an allowance for chance, bounds the share.  Each half is judged by
    a network fitted on the other.
    """
    found = []
    for half in (0, 1):
        net = fit(trusted[half::2], mixture[half::2], 0.5, non_negative=False)
        p, u = np.sort(scores(net, trusted[1 - half::2])), np.sort(scores(net, mixture[1 - half::2]))
        if not len(p) or not len(u):
            return 0.5
        above_p = 1 - np.arange(len(p)) / len(p)
        above_u = 1 - np.searchsorted(u, p) / len(u)
        chance = np.sqrt(np.log(20) / 2 / len(p)) + np.sqrt(np.log(20) / 2 / len(u))
        found.append(float(((above_u + chance) / above_p).min() - chance))
    return float(np.clip(np.mean(found), 0.05, 0.95))


def described(docs: DataFrame) -> DataFrame:
    """doc_id and the features of each text."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_chunks(batch.column("text")):
                found = text_features(texts)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(texts.first, len(found)),
                    "features": pa.FixedSizeListArray.from_arrays(found.reshape(-1), N_FEATURES).cast(pa.list_(pa.float32()))})

    return docs.select("doc_id", "text").mapInArrow(describe, "doc_id long, features array<float>")


def _sampled(docs: DataFrame, ids: DataFrame, most: int) -> np.ndarray:
    """Features of at most so many of the named documents, chosen by the hash of their ids.

    The choice looks at ids alone, so no text is shuffled.
    """
    chosen = ids.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).distinct()
    rows = described(docs.join(F.broadcast(chosen), "doc_id")).limit(most).collect()
    return np.array([r.features for r in sorted(rows)], np.float64).reshape(-1, N_FEATURES)


def learned(docs: DataFrame, trusted_ids: DataFrame) -> Network | None:
    """The network fitted on the documents named in ``trusted_ids`` and on a sample of all ``docs``."""
    trusted = _sampled(docs, docs.select("doc_id").join(trusted_ids, "doc_id", "left_semi"), MAX_TRUSTED)
    if not len(trusted):
        return None
    mixture = _sampled(docs, docs, MAX_MIXED)
    return fit(trusted, mixture, estimated_prior(trusted, mixture))


def scored(docs: DataFrame, net: Network | None) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of every text."""
    if net is None:
        return docs.select("doc_id", F.lit(0.5).alias("score"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_chunks(batch.column("text")):
                found = scores(net, text_features(texts))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(texts.first, len(found)), "score": found})

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def is_held_out(doc_id: Column) -> Column:
    """A fifth of the documents, chosen by their id, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality score of every document; a fifth of the labels is held out."""
    docs = corpus_table(spark, base_dir, "documents").select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"))
    labels = corpus_table(spark, base_dir, "labels").where("quality = 1").select(F.col("doc_id").cast("long"))
    held_out = is_held_out(F.col("doc_id"))
    net = learned(docs.where(~held_out), labels.where(~held_out))
    return scored(docs, net).select("doc_id", held_out.alias("held_out"), "score",
                                    (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
