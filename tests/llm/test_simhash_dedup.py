"""Fingerprints and components, compared with plain Python on rows made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from platewise.llm import simhash_dedup
from platewise.llm.components import connected_components
from platewise.llm.simhash_dedup import close_pairs, near_duplicates, without_near_duplicates


def _fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(values, linked):
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for i, a in enumerate(values):
        for b in values[:i]:
            if linked(a, b):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {v: find(v) for v in values}


def test_documents(spark):
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice(["Uno", "dos", "très", "\x00x", "cinq", "six", "SEPT"]) for _ in range(n))
    long = text(900)
    docs = [(i, text(rng.randrange(9))) for i in range(2, 60)] + [(70, long), (71, long), (72, long + " end"), (1, None), (80, " \n"), (81, ""), (72, long + " end")]
    got = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    prints = {i: _fingerprint(t) for i, t in docs}
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == prints and len(got) == len(docs)
    want = _components(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {r.doc_id: r.component_id for r in got} == want


@pytest.mark.parametrize("max_bits", [1, 3])
def test_trees_lose_no_link(spark, monkeypatch, max_bits):
    monkeypatch.setattr(simhash_dedup, "SHARD", 64)
    rng = np.random.default_rng(1)
    values = rng.integers(0, 2**64, 1500, np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 6), False)) for _ in range(1500)], np.uint64)
    dense = values[0] ^ np.array([1 << int(a) | 1 << int(b) for a, b in rng.integers(0, 64, (1200, 2))], np.uint64)
    values = np.unique(np.concatenate([values, values ^ flips, dense])).view(np.int64)
    pairs = close_pairs(spark.createDataFrame([(int(v),) for v in values], "fingerprint long"), max_bits)
    got = {r.node: r.root for r in connected_components(pairs).collect()}
    near = np.bitwise_count(values[:, None].view(np.uint64) ^ values.view(np.uint64)) <= max_bits
    root = np.arange(len(values))
    while not np.array_equal(new := np.where(near, root, len(root)).min(axis=1), root):
        root = new
    least = {c: min(values[root == c].tolist()) for c in np.unique(root)}
    assert {int(v): got.get(int(v), int(v)) for v in values} == {int(v): least[c] for v, c in zip(values, root)}


def test_empty_table_and_extra_columns(spark):
    docs = spark.createDataFrame([(1, "a b c d", "x"), (2, "a b c d", "y"), (None, "a b c d", "z")], "doc_id long, text string, fingerprint string")
    assert {r.fingerprint for r in without_near_duplicates(docs).collect()} == {"x", "z"}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_long_chain(spark):
    links = spark.range(300).selectExpr("id as a", "id + 1 as b")
    found = connected_components(links).collect()
    assert len(found) == 300 and {r.root for r in found} == {0}
