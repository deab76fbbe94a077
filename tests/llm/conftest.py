import random

import pytest

WORDS = [a + b for a in ("ra", "to", "mi", "len", "sor", "vu", "qua", "pel") for b in ("na", "ter", "dor", "is", "um")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Made-up texts: copies, near copies, a shared passage, repeats inside a text, and odd ones."""
    base, passage = prose(1, 120), prose(2, 60)
    near = base.split()
    near[60] = "changed"
    return [base, base, " ".join(near), base.upper(), prose(3, 90) + "\n" + passage, passage + " " + prose(4, 200),
            prose(5, 30) * 8, "", None, " \t\n", "one two three", "one two  three", "ONE two three!", "é" * 450,
            prose(6, 4000), prose(7, 12), "x" * 1000]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as documents with a repeated row, a null id, and columns named like the operators' own."""
    rows = [(i, t, ("en", None)[i % 2], "n") for i, t in enumerate(texts)] + [(0, texts[0], None, "n"), (None, "x", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, text_key string")


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)
