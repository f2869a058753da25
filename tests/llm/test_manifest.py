"""The manifest, compared with trees built in plain Python over rows made up for the test."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from platewise.llm import manifest


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes):
    """The root, and for each leaf its siblings on every level."""
    proofs, levels = [[] for _ in nodes], [nodes]
    while len(levels[-1]) > 1:
        levels.append([_h(*levels[-1][i : i + 3]) for i in range(0, len(levels[-1]), 3)])
    for i, proof in enumerate(proofs):
        for level in levels[:-1]:
            run = i // 3 * 3
            proof.append((level[run:i], level[i + 1 : run + 3]))
            i //= 3
    return levels[-1][0], proofs


def _plain(rows):
    """{(group, id): [(subroot, root, joined siblings)]}"""
    groups = defaultdict(list)
    for group, i, own in rows:
        groups[group].append((i is not None, i, own))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _tree([own for *_, own in sorted(groups[g])]) for g in names}
    root, upper = _tree([trees[g][0] for g in names])
    found = defaultdict(list)
    for g, above in zip(names, upper):
        for (_, i, own), proof in zip(sorted(groups[g]), trees[g][1]):
            found[g, i].append((trees[g][0], root, "".join("".join(b + a) for b, a in proof + above)))
    return found


@pytest.mark.parametrize("block_levels", [1, 2, 6])
def test_same_as_plain_trees(spark, monkeypatch, block_levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", block_levels)
    sizes = {None: 1, "": 3, "a": 4, "B": 41, "é": 137, "z": 10}
    rows = [(g, i, _h(str(g), str(i))) for g, n in sizes.items() for i in range(n)] + [("a", 2, _h("again")), ("a", None, _h("none"))]
    table = spark.createDataFrame([r + ("x",) for r in rows], "source string, doc_id long, leaf string, root string").repartition(4)
    got = manifest.build(table, "source", "doc_id", "leaf").withColumn("folded", manifest.fold(F.col("leaf"), F.col("proof"))).collect()
    want = _plain(rows)
    assert len(got) == len(rows)
    for r in got:
        assert (r.subroot, r.root, "".join(x.before + x.after for x in r.proof)) in want[r.source, r.doc_id]
        assert r.folded == r.root
    assert manifest.build(table.limit(0), "source", "doc_id", "leaf").count() == 0


def test_leaf(spark):
    row = spark.createDataFrame([(7, None, "é\n", "")], "a int, b string, c string, d string").select(manifest.leaf([F.col(c) for c in "abcd"]).alias("x"))
    assert row.first().x == _h("1:7", "-", "3:é\n", "0:")
