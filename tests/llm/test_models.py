"""The two text models: probabilities that add up, and held-out texts told apart."""

import numpy as np
import pyarrow as pa

from shelfscope.llm import language_model
from shelfscope.llm.language_model import ORDER, Trie, grams, score_texts
from shelfscope.llm.toxicity import THRESHOLD, fit, score_toxicity


def plain_ppm(texts, text):
    """log10 probability by a trie of dictionaries, one byte at a time."""
    trie = {}
    pad = lambda t: b"\xff" * ORDER + t.encode() + b"\xff"
    for t in map(pad, texts):
        for i in range(ORDER, len(t)):
            for k in range(ORDER + 1):
                after = trie.setdefault(t[i - k : i], {})
                after[t[i]] = after.get(t[i], 0) + 1
    total, t = 0.0, pad(text)
    for i in range(ORDER, len(t)):
        out, p = set(), 1.0
        for k in range(ORDER, -1, -1):
            left = {s: n for s, n in trie.get(t[i - k : i], {}).items() if s not in out}
            if not left:
                continue
            room = sum(left.values()) + len(left)
            if t[i] in left:
                p *= left[t[i]] / room
                break
            p *= len(left) / room
            out |= set(left)
        else:
            p /= 256 - len(out)
        total += np.log10(p)
    return total


def test_scores_equal_a_plain_model(spark, odd_docs, invent):
    learn = [invent(i, 12) for i in range(8)]
    known = spark.createDataFrame([(t,) for t in learn], "text string")
    for r in score_texts(odd_docs.where("doc_id < 6").withColumn("copy", odd_docs["text"]), known).collect():
        assert abs(r.score - plain_ppm(learn, r["copy"] or "")) < 1e-3
    words = [w for t in learn for w in [*t.split(), None]]
    new = score_texts(spark.createDataFrame([(1, learn[0] + " unseen")], "doc_id long, text string"), known).first()
    want = [words.count(w) for w in [*learn[0].split(), "unseen", None]]
    assert (new.n_tokens, new.n_known, new.train_tokens) == (14, 13, len(words))
    assert abs(new.base_score - sum(np.log10((n + 1) / (len(words) + len(set(words)) + 1)) for n in want)) < 1e-6
    assert score_texts(odd_docs, known.limit(0)).count() == odd_docs.count()
    assert score_texts(odd_docs.limit(0), known).count() == 0


def test_rare_contexts_count_too(spark, invent, monkeypatch):
    monkeypatch.setattr(language_model, "CONTEXT_SHARE", 0.01)  # nearly all contexts are rarer
    learn = [invent(i, 12) for i in range(8)]
    known = spark.createDataFrame([(t,) for t in learn], "text string")
    docs = spark.createDataFrame([(learn[0],), (invent(3, 5) + invent(99, 9),), (None,)], "text string")
    for r in score_texts(docs.withColumn("copy", docs["text"]), known).collect():
        assert abs(r.score - plain_ppm(learn, r["copy"] or "")) < 1e-3


def test_probabilities_add_up_to_one():
    gram, _ = grams(pa.array(["abracadabra", "abba", "", None]))
    levels = []
    for k in range(ORDER + 1):
        key, n = np.unique(gram & np.uint32(2 ** (8 * (k + 1)) - 1), return_counts=True)
        levels.append(((key >> 8).astype(np.int64), (key & 255).astype(np.int64), n))
    assert np.allclose((10.0 ** Trie(levels).table.reshape(-1, 256)).sum(axis=1), 1, atol=1e-5)


def test_marked_words_give_toxic_texts_away(spark, odd_docs, invent):
    rude = ["blockhead", "nincompoop", "scoundrel"]  # stand-ins for real insults
    text = lambda i: invent(i, 60) + (f" {rude[i % 3]} {invent(i + 5000, 20)} {rude[i // 2 % 3]}" if i % 4 == 0 else "")
    docs = spark.createDataFrame([(i, text(i)) for i in range(600)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(401, None), (None, 1)], "doc_id long, toxic int")
    model = fit(docs, labels)
    scored = score_toxicity(docs.where("doc_id >= 400"), model).collect()
    right = [(r.toxicity >= THRESHOLD) == (r.doc_id % 4 == 0) for r in scored]
    assert np.mean(right) > 0.95
    assert all(0 <= r.toxicity < THRESHOLD for r in score_toxicity(odd_docs, model).collect())
    assert all(r.toxicity < 0.01 for r in score_toxicity(odd_docs, fit(docs, labels.limit(0))).collect())
