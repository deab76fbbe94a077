"""Quality learned from trusted documents and unlabelled text."""

import random

import numpy as np
import pyarrow as pa

from bookwright.llm import trusted_text as tt
from bookwright.llm.words import text_chunks
from tests.llm.conftest import prose


def junk(seed: int) -> str:
    """Made-up junk: words glued to symbols, or a few words over and over."""
    rng = random.Random(seed)
    words = prose(seed, 60).split()
    return " ".join(w + "###" for w in words) if rng.random() < 0.5 else " ".join(w for w in words[:4] for _ in range(15))


def test_features_describe_whole_texts():
    texts = ["aa aa bb\naa aa bb", "", "A1# é", "aa aa bb\naa aa bb"]
    rows = tt.text_features(next(text_chunks(pa.array(texts))))
    assert rows.shape == (4, tt.N_FEATURES) and (rows[0] == rows[3]).all()
    # Two of six words are different, as are three of the five pairs and one of two lines; two words repeat the one before.
    assert np.allclose(rows[0][-4:], [2 / 6, 3 / 6, 1 / 2, 2 / 6])
    assert not rows[1][:-5].any() and rows[1][-5] == 1


def test_prior_is_the_good_share_of_the_mixture():
    rng = np.random.default_rng(0)
    for share in (0.3, 0.8):
        trusted = rng.normal(2, 1, (3000, 4))
        good = rng.random(6000) < share
        mixture = np.where(good[:, None], rng.normal(2, 1, (6000, 4)), rng.normal(-2, 1, (6000, 4)))
        prior = tt.estimated_prior(trusted, mixture)
        assert abs(prior - share) < 0.08
        found = tt.scores(tt.fit(trusted, mixture, prior), mixture) >= 0.5
        assert (found == good).mean() > 0.97


def test_unseen_junk_scores_below_unseen_prose(spark, no_docs):
    rows = [(i, junk(i) if i % 3 == 0 else prose(i, 60)) for i in range(900)]
    docs = spark.createDataFrame([*rows, (1, rows[1][1]), (-1, None), (-2, ""), (None, "x " * 5)], "doc_id long, text string")
    trusted = spark.createDataFrame([(i,) for i in range(600) if i % 3], "doc_id long")
    net = tt.learned(docs.where("doc_id < 600"), trusted)
    found = {r.doc_id: r.score for r in tt.scored(docs, net).collect()}
    assert len(found) == 903 and all(0 <= s <= 1 for s in found.values())
    unseen = [(found[i] >= tt.GOOD_SCORE) == (i % 3 > 0) for i in range(600, 900)]
    assert np.mean(unseen) > 0.95
    assert found[-1] == found[-2]
    assert tt.learned(docs, trusted.limit(0)) is None
    assert {r.score for r in tt.scored(docs, None).collect()} == {0.5}
    assert tt.scored(no_docs, net).count() == 0


def test_held_out_labels_are_never_learned_from(spark, tmp_path, monkeypatch):
    rows = [(i, prose(i, 30)) for i in range(200)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(200)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    given = []
    monkeypatch.setattr(tt, "learned", lambda docs, ids: given.extend((docs, ids)))
    held_out = {r.doc_id for r in tt.quality_scores(spark, str(tmp_path)).where("held_out").collect()}
    assert 20 < len(held_out) < 60
    for df in given:
        assert not held_out & {r.doc_id for r in df.collect()} and df.count() == 200 - len(held_out)
