"""Periodic runs against a search that tries every period at every place."""

import random

import numpy as np
import pyarrow as pa

from shelfscope.llm.runs import collapse_runs, find_runs, highest_exponent
from shelfscope.llm.words import VISIBLE, find_words


def all_runs(w: list[str]) -> list[tuple[int, int, int]]:
    best = {}
    for q in range(1, len(w) // 3 + 1):
        i = 0
        while i + q < len(w):
            j = i
            while j + q < len(w) and w[j] == w[j + q]:
                j += 1
            if j + q - i >= max(24, 3 * q):
                best.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((s, n, q) for (s, n), q in best.items())


def made_up(r: random.Random) -> list[str]:
    """Words with runs of many periods, some inside others, some next to near copies."""
    out = []
    for _ in range(r.randint(1, 5)):
        unit = [r.choice("abcd"[: r.randint(1, 4)]) for _ in range(r.choice([1, 2, 3, 5, 8, 9, 12, 13, 16, 17, 24, 33, 48, 64, 65, 100]))]
        if r.random() < 0.3:
            unit = [unit[0]] * r.randint(5, 30) + unit
        out += (unit * r.randint(1, 6))[: r.randint(1, 600)]
        if out and r.random() < 0.3:
            out[r.randrange(len(out))] = "x"
    return out


def test_every_run_is_found():
    r = random.Random(7)
    texts = [made_up(r) for _ in range(600)] + [[], ["one"], ["a"] * 24, ["a"] * 23, list("ab" * 700)]
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 1500:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts.append(list(fibonacci[-1]))
    found = find_runs(find_words(pa.array([" ".join(t) for t in texts]), VISIBLE, lower=False))
    for i, t in enumerate(texts):
        assert [tuple(x) for x in found[found[:, 0] == i, 1:].tolist()] == all_runs(t), t
    assert len(np.unique(found[:, 3])) > 60


def test_collapsed_texts_say_each_run_once(spark):
    r = random.Random(8)
    texts = [" ".join(made_up(r)) for _ in range(60)] + [None, "", " \n", "so it goes\n" * 9, "é " * 30 + "end", "word " * 9000, "so it goes\n" * 9]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    rows = collapse_runs(docs).withColumn("top", highest_exponent("runs")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        w = (row.text or "").split()
        runs = all_runs(w)
        assert [tuple(x) for x in row.runs] == runs and row.n_words == len(w)
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert row.collapsed == " ".join(x for i, x in enumerate(w) if i not in gone)
        assert (tuple(row.top) if row.top else None) == min(runs, key=lambda x: (-x[1] / x[2], x[0], x[2]), default=None)
    assert collapse_runs(docs.limit(0)).count() == 0
