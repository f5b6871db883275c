"""Token ids against the tokenizer itself, and packed sequences put together again."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from shelfscope.llm import packing
from shelfscope.llm.packing import pack, pack_documents, solve_patterns
from shelfscope.llm.tokens import token_pieces

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_ids_are_the_tokenizers(spark, odd_docs):
    r = random.Random(2)
    signs = "aAbZ'st re l.,-!?09 5\n\t\r\x0b\x85 …ȩ́ÜßΣσ中🙂İ<|>_"  # made up to upset word splitting
    rows = [(100 + i, "".join(r.choices(signs, k=r.randint(1, 60))), None, None) for i in range(300)]
    docs = odd_docs.unionByName(spark.createDataFrame(rows, odd_docs.schema)).where("doc_id <> 4")
    tokenizer, got = Tokenizer.from_file(FILE), {}
    for p in sorted(token_pieces(docs, FILE, 50, 2).collect(), key=lambda p: p.start):
        assert p.start == len(got.setdefault(p.doc_id, [])) and p.length <= 50
        got[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
    for d in docs.where("doc_id is not null").collect():
        assert got[d.doc_id] == tokenizer.encode(d.text or "", add_special_tokens=False).ids + [2]


def test_patterns_hold_every_piece_close_to_the_bound():
    rng = np.random.default_rng(3)
    demand = np.bincount(np.clip(rng.lognormal(3, 1, 4000).astype(int), 1, 128), minlength=129)
    plan = solve_patterns(demand, 128)
    assert (sum(p * n for p, n in plan) == demand).all()
    assert all(p @ np.arange(129) <= 128 for p, _ in plan)
    assert sum(n for _, n in plan) <= 1.01 * (demand @ np.arange(129)) / 128 + 2
    assert solve_patterns(np.zeros(129, np.int64), 128) == []


def test_sequences_have_no_gaps(spark):
    r = random.Random(4)
    rows = [(i % 50, r.choice([1, 3, 16, 16, r.randint(1, 16)]), "x") for i in range(500)]
    pieces = spark.createDataFrame(rows, "doc_id long, length long, offset string").repartition(5)
    placed, at = pack(pieces, 16).collect(), {}
    assert len(placed) == 500
    for p in sorted(placed, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == at.get(p.sequence_id, 0)
        at[p.sequence_id] = p.offset + p.length
        assert at[p.sequence_id] <= 16
    assert len(at) <= sum(x[1] for x in rows) / 16 + 3
    assert pack(pieces.limit(0), 16).count() == 0


def test_odd_documents_are_packed_whole(spark, odd_docs):
    packed = pack_documents(odd_docs, FILE)
    assert packed.where("start = 0").count() == odd_docs.count()
    assert packed.where("doc_id in (0, 1, 2)").select("length", "doc_tokens").distinct().collect() == [(1, 1)]


def test_packing_starts_from_written_pieces(spark, monkeypatch):
    given = []
    monkeypatch.setattr(packing, "pack", lambda pieces: given.append(pieces) or pieces.selectExpr("*", "0 AS sequence_id", "0 AS offset"))
    packing.pack_documents(spark.createDataFrame([(1, "a few words")], "doc_id long, text string"))
    assert "MapInArrow" not in given[0]._jdf.queryExecution().executedPlan().toString()
