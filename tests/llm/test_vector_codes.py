"""Vector codes, compared with a plain Lloyd's iteration on vectors made up for the test."""

from __future__ import annotations

import math
import random

import numpy as np

from platewise.llm.vector_codes import assign, compress, distances


def _plain(vectors, parts, entries, rounds):
    whole = [[math.floor(1024 * x) for x in v] for v in vectors]
    width = len(whole[0]) // parts
    cut = [[v[p * width : (p + 1) * width] for v in whole] for p in range(parts)]
    codes, errors, books = [], [0] * len(whole), []
    for rows in cut:
        book = rows[:entries]
        far = lambda r: [sum((a - b) ** 2 for a, b in zip(r, e)) for e in book]
        for _ in range(rounds):
            code = [far(r).index(min(far(r))) for r in rows]
            for e in range(len(book)):
                own = [r for r, c in zip(rows, code) if c == e]
                if own:
                    book[e] = [sum(x) // len(own) for x in zip(*own)]
        codes.append([far(r).index(min(far(r))) for r in rows])
        errors = [e + min(far(r)) for e, r in zip(errors, rows)]
        books.append(book)
    return [list(c) for c in zip(*codes)], errors, books


def test_same_as_plain_rounds(spark):
    rng = random.Random(3)
    # Few different values, so that many distances are equal.
    vectors = [[float(np.float32(rng.choice([-0.2, 0.0, 0.1, 0.11, 3.5]))) for _ in range(8)] for _ in range(300)]
    rows = [(i, v, i % 3) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.5, None] + [0.0] * 6, 1), (902, [float("nan")] + [0.0] * 7, 1), (903, [float("-inf")] * 8, None), (904, [], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, codes int").repartition(5)
    got = compress(table, keep=["codes"], entries=16)
    codes, errors, books = _plain(vectors, 4, 16, 4)
    found = {r[0]: (r[1], r[2], r[3]) for r in got.vectors.collect()}
    assert found == {i: (i % 3, codes[i], errors[i]) for i in range(300)}
    assert got.codebooks.tolist() == books


def test_moved_entries_only():
    rng = np.random.default_rng(0)
    parts, entries = rng.integers(-9, 9, (500, 3)), rng.integers(-9, 9, (20, 3))
    codes, errors = np.full(500, -1), np.zeros(500, np.int64)
    assign(parts, entries, np.ones(20, bool), codes, errors)
    for _ in range(5):
        moved = rng.random(20) < 0.3
        entries[moved] = rng.integers(-9, 9, (moved.sum(), 3))
        assign(parts, entries, moved, codes, errors)
        every = distances(parts, entries)
        assert (codes == every.argmin(1)).all() and (errors == every.min(1)).all()


def test_few_repeated_large_and_no_rows(spark):
    rows = [(None, [1e30, 0.0]), (1, [0.25, -0.0001]), (1, [0.25, -0.0001])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = compress(table, parts=2)
    assert {(r.vec_id, tuple(r.codes), r.error) for r in got.vectors.collect()} == {(1, (0, 0), 0), (None, (2, 2), 0)}
    assert got.codebooks[:, 0].tolist() == [[256], [-1]]
    assert compress(table.limit(0)).vectors.count() == 0
