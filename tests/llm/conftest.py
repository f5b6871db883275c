import random

import pytest

ODD_TEXTS = [None, "", " \n ", "a", "one two three", "ÀÉ – 中文 🙂 naïve", "word " * 9000]


@pytest.fixture(scope="session")
def invent():
    """A function that makes up a text of n words, the same ones each time for a seed."""

    def text(seed: int, n: int) -> str:
        r = random.Random(seed)
        return " ".join("".join(r.choices("abcdefghijklmnop", k=r.randint(2, 8))) for _ in range(n))

    return text


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with odd texts, a repeated row, a repeated id, no id, and columns named like results."""
    rows = [(i, t, "x", 0.5) for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[4], (4, "another text", "x", None), (None, "without an id", None, 1.0)]
    return spark.createDataFrame(rows, "doc_id long, text string, spans string, score double")
