"""Spelling variants against every pair of words."""

import random
import re
from collections import Counter

from bookwright.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(texts, ratio=2):
    lower = [re.sub("[A-Z]", lambda m: m.group().lower(), t or "") for t in texts]
    n = {w: k for w, k in Counter(w for t in lower for w in re.findall("[A-Za-zÀ-ÿ]+", t)).items()
         if k >= 3 and len(w) >= 5}
    near = {w: [v for v in n if one_edit(v, w)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= ratio * n[w] else None
    rows = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return rows


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    base = ["".join(rng.choice("abcéÀ÷") for _ in range(rng.randint(4, 8))) for _ in range(60)]
    words = []
    for w in base:
        for _ in range(8):
            i = rng.randrange(len(w))
            v = rng.choice([w, w[:i] + w[i + 1:], w[:i] + rng.choice("abcdé") + w[i:], w[:i] + "d" + w[i + 1:]])
            words += [v] * rng.choice((1, 3, 3, 4, 7, 15, 40))
    rng.shuffle(words)
    texts = [" ".join(words[i:i + 50]) for i in range(0, len(words), 50)]
    return [*texts, texts[0], texts[1].upper(), None, "", "  \n", "aaaaab,aaaaab;aaaaab1aaaaa aaaaa aaaaa", "x" * 3000]


def test_variants_equal_all_pairs(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    want = expected(texts)
    assert len(want) > 100 and any(root not in (w, form) for w, form, root, *_ in want)
    for tile in (spelling.TILE, 3):
        assert {tuple(r) for r in spelling.spelling_variants(docs, tile=tile).collect()} == want


def test_no_text_gives_no_word(spark, no_docs):
    assert spelling.spelling_variants(no_docs).count() == 0


def test_long_texts_are_cut_between_words(monkeypatch):
    monkeypatch.setattr(spelling, "PIECE", 7)
    text = "one twothree, fourfivesix  seven"
    assert "".join(spelling._pieces(text)) == text
    words = re.compile("[a-z]+").findall
    assert [w for p in spelling._pieces(text) for w in words(p)] == words(text)
