"""Sampled SentencePiece segmentations of whole texts, and the way back to text.

Every text spans a lattice of vocabulary pieces.  No piece holds a space after
another character, so the lattice is a chain of small word lattices.  An A-star search with Gumbel
noise draws segmentations without replacement: the agenda holds disjoint sets of
segmentations ("as this path up to a word, then different"), each with the noisy
score of its best member as bound, and the best set gives the next sample.  All
noise comes from the row key, so a repeated task draws the same samples.

Defined cases: a null or empty text has one empty segmentation; a text with
fewer segmentations than asked for returns them all; characters outside the
vocabulary become byte pieces; repeated rows are drawn alike.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwright.llm.tables import corpus_table
from bookwright.llm.words import Texts, mixed, powers, prefix_sums, range_hashes, text_chunks

SAMPLES = 2
MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARK = "▁"
#: Bytes of text whose lattices are in memory at once; these take some 250 times as much.
CHUNK_BYTES = 1 << 17
#: About the inverse of the mean probability that a character costs.
PER_CHARACTER = 50.0
TABLE_BITS = 20
#: Rows of a lattice that are turned around at once, few enough for a processor's cache.
BLOCK_ROWS = 4096

SCHEMA = "doc_id long, sample int, n_pieces int, log_prob double, inclusion double, pieces array<int>, decoded_sha256 string"


def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


class Vocabulary:
    """Pieces of a SentencePiece model with the log-probability of each.

    The scores of a model made by merging pairs are ranks, the frequent pieces
    first.  A piece's probability is taken as inversely proportional to its rank.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.byte_ids = np.zeros(256, np.int32)
        self.pieces: list[bytes] = []
        usable = []
        for i in ids:
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.pieces.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.pieces.append(b"")
            else:
                self.pieces.append(piece.replace(SPACE_MARK, " ").encode())
                if SPACE_MARK not in piece.lstrip(SPACE_MARK):
                    usable.append(i)
        self.ids = np.array(usable, np.int32)
        ranks = np.array([-model.get_score(int(i)) for i in self.ids])
        ranks = np.argsort(np.argsort(ranks, kind="stable"), kind="stable") + 2
        probabilities = 1 / ranks / (1 / ranks).sum()
        self.longest = max(len(self.pieces[i].decode()) for i in self.ids)
        #: Probability of each piece by its width in characters, times a factor that
        #: keeps products over a word near 1; shares of segmentations don't change by it.
        self.weights = [probabilities * PER_CHARACTER ** width for width in range(self.longest + 1)]
        self.byte_weight = float(probabilities.min()) * PER_CHARACTER

    @cached_property
    def table(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash of each usable piece, and two tables of places in it; the second takes what collides."""
        data = b"".join(self.pieces[i] for i in self.ids)
        ends = np.cumsum([len(self.pieces[i]) for i in self.ids])
        starts = np.r_[0, ends[:-1]]
        hashes = range_hashes(prefix_sums(np.frombuffer(data, np.uint8)), starts, ends)
        first = np.full(1 << TABLE_BITS, -1, np.int32)
        second = first.copy()
        first[hashes >> np.uint64(64 - TABLE_BITS)] = np.arange(len(hashes))
        lost = np.flatnonzero(first[hashes >> np.uint64(64 - TABLE_BITS)] != np.arange(len(hashes)))
        second[hashes[lost] & np.uint64((1 << TABLE_BITS) - 1)] = lost
        return hashes, first, second

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("table", "spelling")}

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hashed piece, or -1."""
        known, first, second = self.table
        place = first[hashes >> np.uint64(64 - TABLE_BITS)]
        wrong = np.flatnonzero((place < 0) | (known[place] != hashes))
        other = second[hashes[wrong] & np.uint64((1 << TABLE_BITS) - 1)]
        place[wrong] = np.where((other >= 0) & (known[other] == hashes[wrong]), other, -1)
        return place

    @cached_property
    def spelling(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes of all pieces end to end, and where each starts and how long it is."""
        sizes = np.array([len(p) for p in self.pieces])
        return np.frombuffer(b"".join(self.pieces), np.uint8), np.cumsum(sizes) - sizes, sizes

    def decoded_bytes(self, pieces: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """The UTF-8 texts that pieces spell; text i has the pieces offsets[i] to offsets[i + 1].

        Every text is spelled with a space in front, which is left out here.
        """
        data, starts, sizes = self.spelling
        spelled = data[_ranges(starts[pieces], sizes[pieces])].tobytes()
        ends = np.r_[0, np.cumsum(sizes[pieces])][offsets]
        return [spelled[a + 1:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]

    def decode(self, pieces: list[int]) -> str:
        return self.decoded_bytes(np.array(pieces, np.int64), np.array([0, len(pieces)]))[0].decode()


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... for each start, ``counts`` long, end to end."""
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(starts - before, counts)


class Lattices:
    """The lattices of all different words of a chunk, and drawing from them.

    A word starts at each run of spaces and holds the characters up to the next run.
    There is a row for each character, ordered by its distance to the word's end,
    then by word, the longest first; so neighbours in a word lie at known rows.
    """

    def __init__(self, texts: Texts, vocabulary: Vocabulary):
        lengths = np.diff(texts.offsets)
        data = np.insert(texts.data, texts.offsets[:-1][lengths > 0], 32)
        text_at = texts.offsets + np.r_[0, np.cumsum(lengths > 0)]
        begins = data == 32
        begins[1:] &= data[:-1] != 32
        begins[text_at[:-1][lengths > 0]] = True
        starts = np.flatnonzero(begins)
        self.word_offsets = np.searchsorted(starts, text_at)
        sums = prefix_sums(data)
        bounds = np.r_[starts, len(data)]
        _, example, word = np.unique(range_hashes(sums, starts, bounds[1:]), return_index=True, return_inverse=True)

        chars = np.flatnonzero((data & 0xC0) != 0x80)
        char_at = np.r_[chars, len(data)]
        first_char = np.searchsorted(chars, bounds)
        order = np.argsort(-np.diff(first_char)[example], kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        #: The different word of each word of the chunk, and the length of each different word.
        self.word = rank[word]
        self.n_chars = np.diff(first_char)[example[order]]
        ends = first_char[1:][example[order]]

        # self.base[d]: the first row at distance d; row base[0] + i stands for the end of word i.
        at_least = len(order) - np.searchsorted(self.n_chars[::-1], np.arange(self.n_chars.max(initial=0) + 1))
        self.base = np.r_[0, np.cumsum(at_least)]
        distance = np.repeat(np.arange(len(at_least)), at_least)
        place = ends[_ranges(np.zeros(len(at_least), np.int64), at_least)] - distance

        widest = min(vocabulary.longest, len(at_least) - 1)
        weights = np.zeros((max(widest, 1), len(place)))
        self.ids = np.full(weights.shape, -1, np.int32)
        sum_at = sums[char_at]
        sum_here, scale = sum_at[place], powers(len(sums))[1][char_at[place]]
        for width in range(1, widest + 1):
            rows = slice(self.base[width], None)
            found = vocabulary.find(mixed((sum_at[place[rows] + width] - sum_here[rows]) * scale[rows]))
            good = np.flatnonzero(found >= 0)
            weights[width - 1, self.base[width] + good] = vocabulary.weights[width][found[good]]
            self.ids[width - 1, self.base[width] + good] = vocabulary.ids[found[good]]
        unknown = np.flatnonzero(self.ids[0, len(order):] < 0) + len(order)
        self.bytes_of = {int(r): vocabulary.byte_ids[data[char_at[place[r]]:char_at[place[r] + 1]]] for r in unknown}
        weights[0, unknown] = [vocabulary.byte_weight ** len(self.bytes_of[int(r)]) for r in unknown]
        self._normalise(weights, at_least)

    def _normalise(self, weights: np.ndarray, at_least: np.ndarray) -> None:
        """Turn weights into the share of each next piece, given that the word's end is reached."""
        widest, size = weights.shape
        mass = np.ones(size)
        for distance in range(1, len(at_least)):
            n, start = at_least[distance], self.base[distance]
            total = np.zeros(n)
            for width in range(1, min(distance, widest) + 1):
                after = self.base[distance - width]
                share = weights[width - 1, start:start + n]
                share *= mass[after:after + n]
                total += share
            weights[:, start:start + n] /= total
            mass[start:start + n] = total
            if distance % 32 == 0:  # only ratios of near masses matter, so they are kept near 1
                for width in range(min(distance, widest) + 1):
                    after = self.base[distance - width]
                    mass[after:after + n] /= total
        self.shares = weights
        # For draw: the sum of the shares up to each width, side by side, a power of two of them.
        # Divided by the last, so that it is exactly 1 from the widest possible piece on.
        self.up_to = np.ones((size, 1 << (widest - 1).bit_length()), np.float32)
        for at in range(self.base[1], size, BLOCK_ROWS):
            sums = np.cumsum(weights[:, at:at + BLOCK_ROWS], axis=0, dtype=np.float32)
            self.up_to[at:at + BLOCK_ROWS, :widest] = (sums / sums[-1]).T

    def row(self, word: int, distance: int) -> int:
        return int(self.base[distance]) + word

    def draw(self, noise: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """A random segmentation of every word of the chunk.

        Returns the log-probability of each, the offsets of its pieces, and the
        row and width (less 1) of every piece.
        """
        words, left = self.word, self.n_chars[self.word]
        active = np.arange(len(words))
        up_to = self.up_to.reshape(-1)
        steps = []
        while len(active):
            noise = mixed(noise + np.uint64(0x9E3779B97F4A7C15))
            u = ((noise >> np.uint64(40)) * 2.0 ** -24).astype(np.float32)
            rows = self.base[left] + words
            width = np.zeros(len(rows), np.int64)
            first, step = rows * self.up_to.shape[1] - 1, self.up_to.shape[1] // 2
            while step:
                width += step * (up_to[first + width + step] <= u)
                step //= 2
            steps.append((active, rows, width))
            left = left - width - 1
            still = np.flatnonzero(left)
            active, noise, words, left = active[still], noise[still], words[still], left[still]
        owner, rows, width = (np.concatenate([s[i] for s in steps] or [np.empty(0, np.int64)]) for i in range(3))
        order = np.argsort(owner, kind="stable")
        offsets = np.r_[0, np.cumsum(np.bincount(owner, minlength=len(self.word)))]
        log_prob = np.bincount(owner, np.log(self.shares[width, rows]), minlength=len(self.word))
        return log_prob, offsets, rows[order], width[order]

    def pieces(self, rows: np.ndarray, widths: np.ndarray) -> np.ndarray:
        """The vocabulary's ids; a character that it lacks becomes its bytes."""
        ids = self.ids[widths, rows]
        unknown = np.flatnonzero(ids < 0)
        if not len(unknown):
            return ids
        parts, done = [], 0
        for i in unknown:
            parts += [ids[done:i], self.bytes_of[int(rows[i])]]
            done = i + 1
        return np.concatenate([*parts, ids[done:]])


#: Sets of segmentations with a smaller share than this count as empty.
LEAST_SHARE = 1e-12


class _Path:
    """A sampled segmentation, and the sets of segmentations that still branch off from it.

    Set i holds what agrees with the path before word ``branch + i`` and differs
    there, from the path and, at the first such word, from ``excluded`` too.
    """

    def __init__(self, log_probs: np.ndarray, offsets: np.ndarray, rows: np.ndarray, widths: np.ndarray,
                 score: float, branch: int, excluded: list[tuple[np.ndarray, np.ndarray]], taken: float, noise: np.random.Generator):
        self.log_probs, self.offsets, self.rows, self.widths = log_probs, offsets, rows, widths
        self.branch, self.excluded = branch, excluded
        self.taken = np.exp(log_probs[branch:])
        self.taken[0] += taken
        rest = 1 - self.taken
        with np.errstate(divide="ignore", over="ignore"):
            masses = np.where(rest > LEAST_SHARE, np.log(np.maximum(rest, LEAST_SHARE)), -np.inf)
            masses += np.cumsum(log_probs)[branch:] - log_probs[branch:]
            # Gumbel noise around each mass, cut off at this path's own score.
            self.bounds = masses - np.log(np.exp(masses - score) - np.log(noise.random(len(masses))))

    def word(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        pieces = slice(self.offsets[i], self.offsets[i + 1])
        return self.rows[pieces], self.widths[pieces]


def _different_word(lattices: Lattices, word: int, excluded: list[tuple[np.ndarray, np.ndarray]],
                    noise: np.random.Generator) -> tuple[float, np.ndarray, np.ndarray]:
    """Draw a segmentation of a word other than those excluded, in proportion to their probabilities."""
    left = int(lattices.n_chars[word])
    log_prob, rows, widths = 0.0, [], []
    agree = [(w, np.cumprod(lattices.shares[w, r][::-1])[::-1]) for r, w in excluded]
    while left:
        rows.append(lattices.row(word, left))
        weights = lattices.shares[:, rows[-1]].copy()
        for path, rest in agree:
            weights[path[len(widths)]] -= rest[len(widths)]
        weights = np.cumsum(np.maximum(weights, 0))
        width = min(int(np.searchsorted(weights, noise.random() * weights[-1], "right")), len(weights) - 1)
        log_prob += np.log(lattices.shares[width, rows[-1]])
        agree = [(path, rest) for path, rest in agree if path[len(widths)] == width]
        widths.append(width)
        left -= width + 1
    return log_prob, np.array(rows), np.array(widths)


def sample_text(lattices: Lattices, text: int, draws: list[tuple], seed: int,
                samples: int) -> list[tuple[float, float, np.ndarray]]:
    """Distinct segmentations of one text, best noisy score first: log-probability, inclusion, pieces.

    ``draws`` holds a free draw of every word of the chunk for each sample.  The
    inclusion score is the probability that a segmentation of this probability
    beats the best one left out.
    """
    a, b = lattices.word_offsets[text], lattices.word_offsets[text + 1]
    if a == b:
        return [(0.0, 1.0, np.empty(0, np.int32))]
    noise = np.random.Generator(np.random.PCG64(seed))
    log_probs, offsets, rows, widths = draws[0]
    whole = slice(offsets[a], offsets[b])
    paths = [_Path(log_probs[a:b], offsets[a:b + 1] - offsets[a], rows[whole], widths[whole],
                   -np.log(-np.log(noise.random())), 0, [], 0.0, noise)]
    while True:
        best = max(paths, key=lambda p: p.bounds.max())
        place = int(best.bounds.argmax())
        threshold = best.bounds[place]
        if len(paths) == samples or threshold == -np.inf:
            break
        best.bounds[place] = -np.inf
        word = best.branch + place
        excluded = [*(best.excluded if place == 0 else []), best.word(word)]
        own = _different_word(lattices, lattices.word[a + word], excluded, noise)
        log_probs, offsets, rows, widths = draws[len(paths)]
        tail = slice(offsets[a + word + 1], offsets[b])
        head = best.offsets[word]
        paths.append(_Path(
            np.concatenate([best.log_probs[:word], own[:1], log_probs[a + word + 1:b]]),
            np.concatenate([best.offsets[:word + 1],
                            offsets[a + word + 1:b + 1] - offsets[a + word + 1] + head + len(own[1])]),
            np.concatenate([best.rows[:head], own[1], rows[tail]]),
            np.concatenate([best.widths[:head], own[2], widths[tail]]),
            threshold, word, excluded, best.taken[place], noise))
    found = []
    for path in paths:
        log_prob = float(path.log_probs.sum())
        inclusion = 1.0 if threshold == -np.inf else float(-np.expm1(-np.exp(min(log_prob - threshold, 50.0))))
        found.append((log_prob, inclusion, lattices.pieces(path.rows, path.widths)))
    return found


def _chunk_rows(texts: Texts, batch: pa.RecordBatch, vocabulary: Vocabulary, samples: int) -> pa.RecordBatch:
    """The sampled segmentations of a chunk's documents; its lattices are gone before the next chunk's are made."""
    lattices = Lattices(texts, vocabulary)
    own = batch.column("seed").to_numpy().view(np.uint64)[texts.first:texts.first + len(texts.offsets) - 1]
    n_words = np.diff(lattices.word_offsets)
    place = _ranges(np.zeros(len(own), np.int64), n_words).astype(np.uint64)
    noise = mixed(np.repeat(own, n_words) + mixed(place))
    draws = [lattices.draw(mixed(noise + np.uint64(i))) for i in range(samples)]
    found = [sample_text(lattices, i, draws, int(seed), samples) for i, seed in enumerate(own)]
    rows = [r for f in found for r in f]
    counts = np.array([len(f) for f in found])
    documents = np.repeat(np.arange(len(found)), counts) + texts.first
    sizes = np.array([len(r[2]) for r in rows], np.int32)
    ids, offsets = np.concatenate([r[2] for r in rows]), np.r_[0, np.cumsum(sizes)]
    decoded = [hashlib.sha256(text).hexdigest() for text in vocabulary.decoded_bytes(ids, offsets)]
    pieces = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids, pa.int32()))
    return pa.RecordBatch.from_pydict({
        "doc_id": batch.column("doc_id").take(pa.array(documents)),
        "sample": _ranges(np.zeros(len(found), np.int64), counts).astype(np.int32), "n_pieces": sizes,
        "log_prob": [r[0] for r in rows], "inclusion": [r[1] for r in rows], "pieces": pieces,
        "decoded_sha256": decoded})


def sampled_segmentations(docs: DataFrame, model_file: str | None = None, samples: int = SAMPLES) -> DataFrame:
    """Up to ``samples`` distinct segmentations of each document, one row each, numbered from 0.

    Each is decoded again; ``decoded_sha256`` is the digest of the text that its pieces spell.
    """
    vocabulary = Vocabulary(model_file or model_path())

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_chunks(batch.column("text"), CHUNK_BYTES):
                yield _chunk_rows(texts, batch, vocabulary, samples)

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                        F.xxhash64(F.col("doc_id").cast("long")).alias("seed"))
            .mapInArrow(segment, SCHEMA))


def decoded_texts(segmentations: DataFrame, model_file: str | None = None) -> DataFrame:
    """doc_id, sample and the text that the pieces spell."""
    vocabulary = Vocabulary(model_file or model_path())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [vocabulary.decode(p) for p in batch.column("pieces").to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "sample": batch.column("sample"),
                                              "text": pa.array(texts, pa.string())})

    return segmentations.select("doc_id", "sample", "pieces").mapInArrow(decode, "doc_id long, sample int, text string")


def segmentation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sampled segmentations of every document."""
    return sampled_segmentations(corpus_table(spark, base_dir, "documents"))
