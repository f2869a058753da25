"""Removed spans, compared with a direct search on texts made up for the test."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from platewise.llm import repeated_spans
from platewise.llm.repeated_spans import without_repeated_spans


def _direct(docs, length, keep_first):
    places = defaultdict(list)
    for d, (_, text) in enumerate(docs):
        for p in range(len(text) - length + 1):
            places[text[p : p + length]].append((d, p))
    gone = [[False] * len(text) for _, text in docs]
    for at in places.values():
        for d, p in (at[1:] if keep_first else at if len(at) > 1 else ()):
            gone[d][p : p + length] = [True] * length
    out = {}
    for (i, text), mask in zip(docs, gone):
        spans = sum(m and (not k or not mask[k - 1]) for k, m in enumerate(mask))
        out[i] = (len(text), sum(mask), spans, bytes(b for b, m in zip(text, mask) if not m))
    return out


@pytest.mark.parametrize("keep_first", [False, True])
def test_matches_direct_search(spark, monkeypatch, keep_first):
    monkeypatch.setattr(repeated_spans, "BUCKET", 4)  # so that small buckets are split too
    rng = random.Random(6)
    text = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    shared = [text(n) for n in (90, 100, 130, 400)]
    docs = []
    for i in range(60):
        docs.append((i, "".join(rng.choice([*shared, text(40), text(150), shared[3][: rng.randrange(400)]]) for _ in range(rng.randrange(5)))))
    docs += [(60, "a" * 700), (61, "ab" * 90 + text(30) + "ab" * 70), (62, text(5000)), (63, docs[5][1]), (64, docs[5][1]), (65, "a" * 101), (66, "")]
    df = spark.createDataFrame([*docs, (70, None)], "doc_id long, text string").selectExpr("*", "1 as digest", "2 as start")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeated_spans(df, 100, keep_first).collect()}
    want = _direct([(i, t.encode()) for i, t in docs], 100, keep_first) | {70: (0, 0, 0, b"")}
    assert {i: (want[i][:3], got[i][:3]) for i in want if want[i] != got[i]} == {}


def test_suffix_order():
    rng = np.random.default_rng(2)
    data = rng.integers(97, 99, 3000).astype(np.uint8)
    data[2000:2400] = data[100:500]
    starts = np.sort(rng.choice(2900, 2000, replace=False))
    heads = [data[s : s + 30].tobytes() for s in starts]
    order, factor = repeated_spans._suffix_order(data, starts, 30)
    assert order.tolist() == sorted(range(len(starts)), key=lambda i: (heads[i], i))
    assert {int(i) for i in order[factor]} == {i for i, h in enumerate(heads) if heads.index(h) < i} != set()


@pytest.mark.parametrize("keep_first", [False, True])
def test_long_texts_are_read_in_pieces(spark, monkeypatch, keep_first):
    monkeypatch.setattr(repeated_spans, "CHUNK_BYTES", 1000)
    rng = random.Random(8)
    text = lambda n: "".join(rng.choice("abcd ") for _ in range(n))
    shared = text(2500)
    docs = [(0, text(900) + shared + text(3000) + shared[:150]), (1, text(37) + shared + text(1200)), (2, shared), (3, text(4000)), (4, "ab" * 2500)]
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeated_spans(
        spark.createDataFrame(docs, "doc_id long, text string"), 100, keep_first).collect()}
    assert got == _direct([(i, t.encode()) for i, t in docs], 100, keep_first)


def test_repeated_rows_and_null_ids(spark):
    rows = [(1, "x" + "0123456789" * 30), (1, "x" + "0123456789" * 30), (None, "short"), (None, "q" * 99)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.n_removed for r in without_repeated_spans(df, 200, False).collect()) == [0, 0, 301, 301]
    assert without_repeated_spans(df.limit(0)).count() == 0
