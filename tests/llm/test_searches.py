"""Passage, licence and repetition searches against plain searches by regular expressions."""

import re
from collections import Counter

from shelfscope.llm import decontaminate, licences, repetition

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def windows(text, n=10):
    w = words_of(text)
    return {tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


def test_passages(spark, odd_docs, invent):
    item = invent(1, 25)
    docs = odd_docs.unionByName(spark.createDataFrame([
        (50, invent(2, 40) + " " + item[:90].upper() + " " + invent(3, 10), None, None),
        (51, item.replace(" ", ", ") + "\n" + item, None, None),
        (52, invent(4, 300), None, None),
    ], odd_docs.schema))
    items = [(1, item), (2, "three"), (3, "two three"), (4, None), (5, ""), (None, "another"), (6, "word word")]
    found = decontaminate.find_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(found) == docs.count()
    for r in found:
        w, hit, ids = words_of(r.text), set(), set()
        for item_id, text in items:
            for window in windows(text):
                for i in range(len(w) - len(window) + 1):
                    if tuple(w[i : i + len(window)]) == window:
                        hit |= set(range(i, i + len(window)))
                        ids |= {str(item_id)} - {"None"}
        assert r.n_words == len(w)
        assert {i for s in r.spans for i in range(s.start, s.end)} == hit
        assert r["items"] == sorted(ids)


def test_benchmark_in_parts_finds_the_same(spark, odd_docs, monkeypatch):
    items = spark.createDataFrame([(1, "two three"), (2, "another text"), (3, "one two")], "item_id long, text string")
    whole = sorted(map(str, decontaminate.find_passages(odd_docs, items).collect()))
    monkeypatch.setattr(decontaminate, "PART_BYTES", 10)
    assert sorted(map(str, decontaminate.find_passages(odd_docs, items).collect())) == whole


def test_licence_phrases(spark, odd_docs):
    texts = ["CC-BY 4.0, cc by. All rights reserved", "The GNU General\nPublic License; general public", "Released under the MIT License.", "by cc", "Licensed under CC BY-NC 4.0"]
    docs = odd_docs.unionByName(spark.createDataFrame([(100 + i, t, None, None) for i, t in enumerate(texts)], odd_docs.schema))
    found = licences.scan_licences(docs).collect()
    for r in found:
        w = words_of(r.text)
        want = sorted((i, label) for phrase, label in licences.PHRASES for i in range(len(w)) if w[i : i + len(phrase.split())] == phrase.split())
        assert sorted((x.word, x.label) for x in r.licences if x.phrase) == want
    labels = {r.doc_id: {x.label for x in r.licences} for r in found if r.doc_id and r.doc_id >= 100}
    assert labels == {100: {"cc-by", "reserved"}, 101: {"gpl"}, 102: {"mit"}, 103: set(), 104: {"cc-by", "cc-by-nc"}}


def test_quoted_wordings(spark, odd_docs, invent):
    # Made-up texts that quote every wording whole, without its first word, and in twos.
    quotes = [text for _, text, _ in licences.WORDINGS]
    texts = [f"{invent(i, 9)} {q.upper()}, {invent(i, 5)}" for i, q in enumerate(quotes)] + [q.split(" ", 1)[1] for q in quotes]
    texts += [f"{a} {b}" for a, b in zip(quotes, quotes[1:])] + quotes
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    places = lambda w, phrase: {i for i in range(len(w)) if w[i : i + len(phrase)] == phrase}
    for r in licences.scan_licences(docs).collect():
        w, found = words_of(r.text), {(x.label, x.word): x.share for x in r.licences if not x.phrase}
        for label, text, key in licences.WORDINGS:
            at = next(iter(sorted(places(text.split(), key.split()))))
            assert all(found[label, i + at] > 0.999 for i in places(w, text.split()))
        for label, at in found:
            assert any(at in places(w, key.split()) for own, _, key in licences.WORDINGS if own == label)
    assert all(r.licences == [] for r in licences.scan_licences(odd_docs.where("coalesce(trim(text), '') = ''")).collect())


def test_repetition_counts(spark, odd_docs, invent):
    line = invent(5, 12)
    docs = odd_docs.unionByName(spark.createDataFrame([(60, f"{line}\n{line}\r\n{line}\n#$% x", None, None), (61, invent(6, 400), None, None)], odd_docs.schema))
    for r in repetition.measure_repetition(docs).withColumn("fine", repetition.passes()).collect():
        text = r.text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        n = Counter(zip(w, w[1:], w[2:]))
        again = {j for i, g in enumerate(zip(w, w[1:], w[2:])) if n[g] > 1 for j in (i, i + 1, i + 2)}
        m = r.repetition
        assert (m.n_words, m.word_chars, m.n_dup_lines, m.n_repeat_words) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(again))
        assert m.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        if r.doc_id in (60, 61):
            assert r.fine == (r.doc_id == 61)


def test_empty_tables(spark, odd_docs):
    none = odd_docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.find_passages(none, items).count() == 0
    assert decontaminate.find_passages(odd_docs, items).where("size(spans) > 0").count() == 0
    assert licences.scan_licences(none).count() == 0
    assert repetition.measure_repetition(none).count() == 0
