"""Operators on whole documents, compared with plain versions of their rules."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from bookwright.llm import decontamination, personal_data, quality, repeats, similarity


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def by_rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_components_equal_all_pairs(docs, no_docs):
    rows = [(r.doc_id, shingles(r.text)) for r in docs.collect()]
    label = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    ids = {c: min((rows[i][0] for i, x in enumerate(label) if x == c and rows[i][0] is not None), default=None)
           for c in label}
    expected = sorted(((d, len(s), ids[label[i]]) for i, (d, s) in enumerate(rows)), key=str)
    assert by_rows(similarity.similarity_components(docs), "doc_id", "n_shingles", "component_id") == expected
    assert similarity.similarity_components(no_docs).count() == 0


def test_clusters_of_near_copies_equal_all_pairs(spark, texts, monkeypatch):
    monkeypatch.setattr(similarity, "TILE", 7)
    copies = []
    for i in range(60):
        words = texts[0].split()
        # From close copies to ones that are similar to few others, and chains of small steps away from the text.
        for place in range(i % 8):
            words[(7 * i + 13 * place) % len(words)] = f"new{i}"
        if i % 3 == 0:
            words[:i] = [f"other{k}" for k in range(i)]
        copies.append(" ".join(words))
    rows = list(enumerate([*copies, texts[4], texts[4] + " end", texts[15]]))
    sets = [frozenset(shingles(t)) for _, t in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 75 * len(a | b):
                label = [min(label[i], label[j]) if x in (label[i], label[j]) else x for x in label]
    assert 5 < len(set(label)) < len(rows) - 5
    found = similarity.similarity_components(spark.createDataFrame(rows, "doc_id long, text string"))
    assert by_rows(found, "doc_id", "component_id") == sorted(enumerate(label), key=str)


def test_long_texts_with_a_common_passage_are_told_apart_without_their_texts(spark, monkeypatch):
    passage = " ".join(f"common{i}" for i in range(6500))
    rows = [(i, passage + " " + " ".join(f"own{i}x{k}" for k in range(3500))) for i in range(6)]
    compared, stored = [], similarity.stored
    monkeypatch.setattr(similarity, "stored", lambda df, name: compared.append((name, stored(df, name))) or compared[-1][1])
    found = similarity.similarity_components(spark.createDataFrame(rows, "doc_id long, text string"))
    assert by_rows(found, "doc_id", "component_id") == [(i, i) for i in range(6)]
    assert sum(df.count() for name, df in compared if name in ("near-pairs", "near-sets")) == 0


def test_texts_of_a_large_group_are_compared_once_each_and_not_in_pairs(spark, monkeypatch):
    rng, rows = random.Random(3), []
    for i in range(300):
        words = [f"common{k}" for k in range(300)]
        for place in rng.sample(range(10, 290, 6), 5):
            words[place] = f"own{i}x{place}"
        rows.append((i, " ".join(words)))
    written, stored = [], similarity.stored
    monkeypatch.setattr(similarity, "stored", lambda df, name: written.append((name, stored(df, name))) or written[-1][1])
    found = similarity.similarity_components(spark.createDataFrame(rows, "doc_id long, text string"))
    sets, label = [shingles(t) for _, t in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 75 * len(a | b) and label[i] != label[j]:
                label = [min(label[i], label[j]) if x in (label[i], label[j]) else x for x in label]
    assert by_rows(found, "doc_id", "component_id") == sorted(enumerate(label), key=str)
    assert sum(df.count() for name, df in written if name in ("near-pairs", "near-sets")) <= 2 * len(rows)


def test_sets_differ_in_at_least_as_many_shingles_as_parity_bits():
    rng = np.random.default_rng(5)
    sets = [np.unique(rng.integers(0, 1 << 63, 1100, dtype=np.uint64))[:n] for n in (1, 60, 70, 900, 1000, 1030, 1100)]
    sets += [np.union1d(sets[4][::2], sets[6][:600]), np.union1d(sets[6][50:], sets[1])]
    pairs = [(i, j) for i in range(len(sets)) for j in range(len(sets)) if similarity.may_link(0, len(sets[i]), len(sets[j]))]
    a, b = np.array(pairs).T
    found = similarity.differing_bits(pa.array([similarity.parity_bits(s) for s in sets], pa.large_binary()), a, b)
    apart = np.array([len(np.setxor1d(sets[i], sets[j])) for i, j in pairs])
    assert (found <= apart).all() and (found[a == b] == 0).all() and (found[apart > 300] > 200).all()
    assert {len(similarity.parity_bits(s)) for s in sets} == {8, 16, 128, 256}


def test_one_document_of_each_component_stays(docs):
    kept = similarity.one_of_each_component(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == [
        0, 4, 5, 6, 7, 8, 9, 10, 12, 13, 14, 15, 16]


def removed(texts):
    """Bytes left of each text after every repeated stretch of 200 bytes is taken out."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    for d in data:
        gone = {k for i in range(len(d) - 199) if seen[d[i:i + 200]] > 1 for k in range(i, i + 200)}
        yield len(d), len(gone), hashlib.sha256(bytes(b for k, b in enumerate(d) if k not in gone)).hexdigest()


def test_repeats_equal_all_stretches(docs, no_docs):
    rows = docs.collect()
    expected = sorted(((r.doc_id, *e) for r, e in zip(rows, removed([r.text for r in rows]))), key=str)
    found = repeats.without_repeats(docs)
    assert by_rows(found, "doc_id", "n_bytes", "n_removed", "kept_sha256") == expected
    assert repeats.without_repeats(no_docs).count() == 0


def test_prefix_intervals_of_sorted_strings():
    found = set(repeats.prefix_intervals([b"a", b"ab", b"abc", b"abd", b"b"]))
    assert {(1, 0, 3), (2, 1, 3)} <= found and all(n < 3 for n, _, _ in found)


def test_leaks_equal_all_windows(spark, docs, texts, no_docs):
    items = [(1, texts[4][-200:]), (10, "TWO three"), (2, ""), (3, None), (4, texts[14]), (4, texts[14])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(t))
    windows = {}
    for item, text in items:
        w = words(text)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[i:i + n]), set()).add(str(item))
    expected = []
    for r in docs.collect():
        w, hit, found = words(r.text), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[tuple(w[i:i + n])]
        expected.append((r.doc_id, len(w), len(hit), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()))
    found = decontamination.contamination(docs, benchmark)
    assert by_rows(found, "doc_id", "n_words", "n_hit", "items_sha256") == sorted(expected, key=str)
    clean = decontamination.clean_documents(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == sum(not e[2] for e in expected)
    assert decontamination.contamination(no_docs, benchmark).count() == 0
    assert decontamination.contamination(docs, benchmark.limit(0)).where("contaminated").count() == 0


def base_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def test_quality_counts_equal_plain_rules(spark, docs, no_docs):
    more = spark.createDataFrame([(90, "a # b\n\na # b\n \nc | d"), (91, "the cat sat on the mat today " * 9)],
                                 "doc_id long, text string").selectExpr("*", "'en' AS lang", "'' AS text_key")
    both = docs.union(more)
    expected = []
    for r in both.collect():
        c = base_counts(r.text)
        expected.append((r.doc_id, *c, c[0] < 20 or 100 * c[4] > 30 * c[0]))
    found = quality.quality_verdicts(both)
    assert by_rows(found, "doc_id", *quality.BASE_COLUMNS, "base_failed") == sorted(expected, key=str)
    assert found.where("base_failed and kept").isEmpty()
    assert quality.good_documents(both).columns == both.columns
    assert quality.quality_verdicts(no_docs).count() == 0


def test_unusual_text_is_rejected(spark):
    usual = ["the work of the day is to go on with it and to be at rest in the end " + "of course " * (i % 3)
             + " ".join(f"word{chr(97 + k // 10)}{chr(97 + k % 10)}{i % 7}" for k in range(50)) for i in range(60)]
    odd = " ".join(f"XQ{chr(65 + k % 26)}{chr(65 + k * 7 % 26)}!!#" for k in range(120))
    df = spark.createDataFrame([(i, t, "en") for i, t in enumerate([*usual, odd])],
                               "doc_id long, text string, lang string")
    assert [r.doc_id for r in quality.quality_verdicts(df).where("not kept").collect()] == [60]


def test_cued_grouped_and_listed_spans_are_found(spark):
    # All names, numbers and passwords here are made up for the test.
    texts = ["Pay to IBAN DE89 3704 0044 0532 0130 00 today", "the password: correct-horse-battery was set",
             "ring tel 030 1234567 after noon", "signed Anna Schmidt, 10115 Berlin",
             "the key point is that a number of people call me", "about 12 500 000 people on 2020-01-02"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [t for _, t in by_rows(personal_data.without_personal_data(df), "doc_id", "text")] == [
        "Pay to IBAN [number] today", "the password: [secret] was set", "ring tel [phone] after noon",
        "signed [name], [place]", *texts[4:]]


def test_personal_data_patterns_and_learned_spans(spark, no_docs):
    # All addresses, numbers and keys here are made up for the test.
    texts = ["write to a.b+c@mail.example.org, or call +1 (555) 010-9999 now", "host 10.0.0.255 but not 10.0.0.256",
             "card 4111 1111 1111 1111 and 4111 1111 1111 1112", None, "", "no data at all", "x@y @z.org a@b.c@d.e.f",
             *[f"password=ab{i}cd9ef8a7b6c5d4e3 then text" for i in range(30)]]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = {r.doc_id: r for r in personal_data.personal_data(df).collect()}
    assert rows[0].spans == "email:9:31,phone:41:58"
    assert rows[1].spans == "ip:5:15" and rows[2].spans == "card:5:24"
    assert rows[6].spans == "email:11:16"
    assert rows[5].spans == "" and rows[3].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert all(rows[i].spans.startswith("secret:9:") for i in range(7, 37))
    masked = {r.doc_id: r.text for r in personal_data.without_personal_data(df).collect()}
    assert masked[0] == "write to [email], or call [phone] now" and masked[3] is None
    assert personal_data.personal_data(no_docs).count() == 0


def plain_spans(text):
    """The fixed patterns read from their plain expressions, one kind after the other."""
    def luhn(digits):
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(map(int, reversed(digits)))]
        return sum(doubled) % 10 == 0

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(re.sub("[ -]", "", m)) <= 19 and luhn(re.sub("[ -]", "", m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15)}
    return [(kind, *m.span()) for kind, (pattern, good) in kinds.items() for m in re.finditer(pattern, text) if good(m[0])]


def test_fixed_patterns_equal_their_plain_expressions():
    # Strings made up of the characters and parts that the patterns look for.
    rng = random.Random(11)
    parts = ["@", ".", "-", "+", " ", "(", ")", "a", "b.c", "0", "25", "255", "256", "1.2.3.4", "4111 1111 1111 1111",
             "+1 555", "x@y.z", "é", "00", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert personal_data.pattern_spans(text) == plain_spans(text), text
    assert personal_data.pattern_spans("0" * 5000 + "1.2.3.4") == [("ip", 0, 5007)]
    assert personal_data.pattern_spans("9" * 5000 + ".2.3.4") == []


def test_a_text_is_near_the_language_that_it_passes():
    # 100 words allow 0.1 more by words: the second language passes, though the first has the smaller distances in all.
    excess = quality.language_excess(np.array([[0.26], [0.10]]), np.array([[0.05], [0.30]]), np.array([100]), 0.25, 0.21)
    assert excess.argmin(axis=0) == [1] and excess[1] <= 1 < excess[0]
