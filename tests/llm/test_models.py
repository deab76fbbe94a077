"""Token counts, sampled segmentations and language labels."""

import hashlib
import itertools
import math
import os
import re
import tracemalloc
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pyarrow as pa

from bookwright.llm import language, segmentation, token_counts
from bookwright.llm.words import mixed, text_chunks


def test_histogram_answers_every_limit(docs, no_docs):
    lengths = [r.n_tokens for r in token_counts.encoded_lengths(docs).collect()]
    rows = token_counts.length_histogram(token_counts.encoded_lengths(docs)).collect()
    assert {r.context_limit: r.documents for r in rows} == dict(Counter(lengths))
    for r in rows:
        assert r.documents_longer == sum(n > r.context_limit for n in lengths)
        assert r.truncated_tokens == sum(min(n, r.context_limit) for n in lengths)
        assert r.total_tokens == sum(lengths)
    assert token_counts.length_histogram(token_counts.encoded_lengths(no_docs)).count() == 0


def test_token_counts_equal_those_of_whole_texts(spark, texts, monkeypatch):
    ranks = token_counts.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.RANK_FILE))
    tokenizer = token_counts.Tokenizer(ranks)
    spaced = ["a  \n\n\n b", "   ", "\t\t\t\tx \u2003\u2003\u2003", "x" + " " * 9 + "\n\n'll", *[t or "" for t in texts]]
    whole = [len(tokenizer.split.encode_ordinary(t)) for t in spaced]
    monkeypatch.setattr(token_counts, "SPACE_RUN", re.compile(token_counts.SPACE_RUN.pattern.replace("1000", "2")))
    assert [tokenizer.count(t) for t in spaced] == whole
    monkeypatch.undo()
    # As many spaces as make the split fail; each is a token, and the last one belongs to the word.
    assert tokenizer.count(" " * 1_000_000 + "end") == 1_000_000


def test_segmentations_spell_the_text_and_differ(docs, texts, no_docs):
    found = segmentation.sampled_segmentations(docs.where("doc_id > 0"), samples=3)
    for r in segmentation.decoded_texts(found).collect():
        assert r.text == (texts[r.doc_id] or "")
    rows = found.collect()
    assert all(r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest() for r in rows)
    assert len({(r.doc_id, tuple(r.pieces)) for r in rows}) == len(rows)
    assert all(0 <= r.inclusion <= 1 for r in rows)
    again = segmentation.sampled_segmentations(docs.where("doc_id > 0").repartition(3), samples=3).collect()
    assert sorted((r.doc_id, r.sample, r.pieces) for r in again) == sorted((r.doc_id, r.sample, r.pieces) for r in rows)
    assert segmentation.sampled_segmentations(no_docs).count() == 0


def test_samples_follow_sampling_without_replacement():
    n = 20_000
    vocabulary = segmentation.Vocabulary(segmentation.model_path())
    texts = next(text_chunks(pa.array(["cat"] * n)))
    lattices = segmentation.Lattices(texts, vocabulary)
    draws = [lattices.draw(mixed(np.arange(n, dtype=np.uint64) + np.uint64(i * n))) for i in range(2)]
    found = [segmentation.sample_text(lattices, i, draws, i, 2) for i in range(n)]
    p = {tuple(ids): math.exp(log_prob) for pair in found for log_prob, _, ids in pair}
    assert abs(sum(p.values()) - 1) < 1e-3
    pairs = Counter((tuple(a[2]), tuple(b[2])) for a, b in found)
    for a, b in itertools.permutations(p, 2):
        assert abs(pairs[a, b] / n - p[a] * p[b] / (1 - p[a])) < 0.02


def test_forward_backward_equals_all_labelings():
    rng = np.random.default_rng(0)
    scores, moves, offsets = rng.normal(size=(6, 2)), rng.normal(size=(2, 2)), np.array([0, 4, 4, 6])
    found = language.forward_backward(scores, offsets, moves)
    for a, b in ((0, 4), (4, 6)):
        expected = np.zeros((b - a, 2))
        for labels in itertools.product(range(2), repeat=b - a):
            weight = np.exp(sum(scores[a + i, y] for i, y in enumerate(labels))
                            + sum(moves[x, y] for x, y in itertools.pairwise(labels)))
            for i, y in enumerate(labels):
                expected[i, y] += weight
        assert np.allclose(expected / expected.sum(axis=1, keepdims=True), found[a:b])


def test_held_out_texts_and_switches_are_labelled(spark, no_docs):
    sides = {"xx": "ka ko ruk tak kuku karo toka".split(), "yy": "eli lea sie silei esal ilse".split()}
    rng = np.random.default_rng(3)
    rows = [(i, " ".join(rng.choice(sides[k], 30)), k) for i in range(60) for k in sides]
    train = spark.createDataFrame(rows[:80], "doc_id long, text string, lang string")
    model = language.fit(language.labelled_sample(train, 30))
    tests = [*rows[80:], (900, "ka ko ruk tak kuku eli lea sie silei", None), (901, None, None), (902, "12 !", None)]
    found = {}
    for r in language.document_languages(spark.createDataFrame(tests, train.schema), model).collect():
        found.setdefault(r.doc_id, []).append(r)
    right = sum(lang in [r.lang_pred for r in found[i]] for i, _, lang in rows[80:])
    assert right >= 0.95 * len(rows[80:])
    assert found[900][0].n_switches == 1
    assert [(found[i][0].lang_pred, found[i][0].score) for i in (901, 902)] == [("und", 0.0)] * 2
    assert language.fit([]) is None and language.document_languages(no_docs, None).count() == 0


def test_no_drawn_piece_is_wider_than_what_is_left_of_its_word():
    texts = next(text_chunks(pa.array(["international understandings", "a bb ccc dddd", "ü 漢字"])))
    lattices = segmentation.Lattices(texts, segmentation.Vocabulary(segmentation.model_path()))
    for left in range(1, len(lattices.base) - 1):
        rows = lattices.up_to[lattices.base[left]:lattices.base[left + 1]]
        assert (rows[:, left - 1:] == 1).all()


def test_pieces_of_several_spaces_are_drawn(spark):
    text = "if x:\n" + " " * 8 + "return  y  "
    df = spark.createDataFrame([(i, text) for i in range(50)], "doc_id long, text string")
    vocabulary = segmentation.Vocabulary(segmentation.model_path())
    rows = segmentation.sampled_segmentations(df).collect()
    assert {vocabulary.decode(r.pieces) for r in rows} == {text}
    assert any(vocabulary.pieces[i].isspace() and len(vocabulary.pieces[i]) > 1 for r in rows for i in r.pieces)


def test_memory_of_segmenting_does_not_grow_with_the_batch(spark):
    rng = np.random.default_rng(5)
    # Made-up words, nearly all different, so that each has a lattice of its own.
    texts = [bytes(rng.choice(list(b"abcdefghilmnoprstu     "), 2000).tolist()).decode() for _ in range(700)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(700)), "text": texts, "seed": list(range(700))})
    docs = Mock()
    docs.select.return_value.mapInArrow = lambda function, schema: function
    segment = segmentation.sampled_segmentations(docs)
    assert sum(len(found) for found in segment(iter([batch.slice(0, 5)]))) == 10
    tracemalloc.start()
    n = sum(len(found) for found in segment(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n == 1400 and peak < 100e6, peak
