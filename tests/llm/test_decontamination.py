"""Benchmark passages: compared with a direct search on small rows made up for the test."""

from __future__ import annotations

import random
import re

from platewise.llm.decontamination import decontaminated, find_contamination


def _words(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def _direct(text, items, size=10):
    words, hit, named = _words(text), set(), set()
    for item, passage in items:
        w = _words(passage)
        for s in range(max(1, len(w) - size + 1)) if w else ():
            piece = w[s : s + size]
            for i in range(len(words) - len(piece) + 1):
                if words[i : i + len(piece)] == piece:
                    hit.update(range(i, i + len(piece)))
                    named.add(str(item))
    return len(words), len(hit), sorted(named)


def test_matches_direct_search(spark):
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice(["Ab", "c'd", "é1", "x"]) for _ in range(n))
    items = [(1, text(14)), (2, text(10)), (3, "Only three words!"), (10, text(25)), (4, None), (5, " ,. "), (6, "solo")]
    docs = [(i, text(rng.randrange(60))) for i in range(40)]
    docs += [(90, None), (91, ""), (92, "x " + items[3][1].upper() + " y"), (92, "x " + items[3][1].upper() + " y"),
             (93, "only THREE, words solo"), (94, text(3000) + items[1][1]), (None, "solo")]
    found = find_contamination(
        spark.createDataFrame(docs, "doc_id long, text string").withColumnRenamed("text", "text"),
        spark.createDataFrame(items, "item_id long, text string"),
    ).collect()
    want = sorted(((i, *_direct(t, items)) for i, t in docs), key=repr)
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found), key=repr) == want


def test_empty_tables_and_extra_columns(spark):
    docs = spark.createDataFrame([(1, "one two", 5, "k"), (2, "three", 6, "k")], "doc_id long, text string, n_hit int, hash string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert {(r.doc_id, r.n_hit) for r in find_contamination(docs, none).collect()} == {(1, 0), (2, 0)}
    item = spark.createDataFrame([(1, "three")], "item_id long, text string")
    assert decontaminated(docs, item).collect() == docs.where("doc_id = 1").collect()
    assert find_contamination(docs.limit(0), item).count() == 0
