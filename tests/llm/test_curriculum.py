"""The training mix of made-up sources against shares worked out one by one."""

import random

import pytest
from pyspark.sql import functions as F

from shelfscope.llm.curriculum import PHASES, WEIGHTS, schedule_documents, training_order


def shared_out(sizes: dict[str | None, int]) -> dict[str | None, float]:
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: WEIGHTS[i % len(WEIGHTS)] for i, s in enumerate(names)}
    targets, excess, open_ = dict.fromkeys(names, 0.0), float(sum(sizes.values())), set(names)
    while excess > 1e-9 and open_:
        whole = sum(weight[s] for s in open_)
        for s in open_:
            targets[s] += excess * weight[s] / whole
        excess = sum(max(0, targets[s] - 3 * sizes[s]) for s in open_)
        full = {s for s in open_ if targets[s] >= 3 * sizes[s]}
        for s in full:
            targets[s] = 3.0 * sizes[s]
        open_ -= full
    return targets


@pytest.fixture(scope="module")
def mixed(spark):
    r = random.Random(3)
    rows = [(i, r.choice(["web"] * 30 + ["books", "Code", "é", "\U0001f600", "tiny", None]), " ".join("w" * r.randint(0, 40)), i) for i in range(3000)]
    rows += [(3000, "none", None, 0), (3001, "none", " \n", 0), rows[5], (None, "web", "no id", 0), (3002, "long", "word " * 9000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, target long")
    return docs, schedule_documents(docs).collect()


def test_sources_meet_their_targets(mixed):
    docs, out = mixed
    assert len(out) == 3005
    sizes = {}
    for row in out:
        sizes[row.source] = sizes.get(row.source, 0) + row.size
        assert 0 <= row.taken <= 3 * row.size and sum(t.words for t in row.takes) == row.taken
    targets = shared_out(sizes)
    assert any(t == 3 * sizes[s] > 0 for s, t in targets.items())
    for source, target in targets.items():
        rows = [r for r in out if r.source == source]
        assert all(r.target == pytest.approx(target) and r.source_size == sizes[source] for r in rows)
        assert abs(sum(r.taken for r in rows) - target) <= 0.5


def test_demand_follows_the_schedule(mixed):
    _, out = mixed
    names = sorted({r.source for r in out}, key=lambda s: (s is None, (s or "").encode()))
    for source in ("web", "books", "é"):
        phases = PHASES[names.index(source) % len(PHASES)]
        takes = [t for r in out if r.source == source for t in r.takes]
        assert all(0 <= t.at < 1 for t in takes)
        for i, factor in enumerate(phases):
            share = sum(t.words for t in takes if i <= t.at * len(phases) < i + 1) / sum(t.words for t in takes)
            assert share == pytest.approx(factor / sum(phases), abs=0.06)


def test_reruns_agree_and_order_is_global(spark, mixed):
    docs, out = mixed
    again = schedule_documents(docs.repartition(7, F.rand(1)))
    key = lambda r: (str(r.doc_id), r.source or "", r.size, r.taken, str(r.takes))
    assert sorted(map(key, again.collect())) == sorted(map(key, out))
    at = [r["at"] for r in training_order(again).collect()]
    assert at == sorted(at) and len(at) == sum(len(r.takes) for r in out)
    assert schedule_documents(docs.limit(0)).count() == 0
