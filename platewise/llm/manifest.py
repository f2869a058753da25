"""A Merkle manifest of a dataset: one digest for all rows, and for each row the proof that it belongs.

Rows are leaves, in order within their group (such as a source). Every ``FANOUT`` consecutive
nodes have the digest of their joined digests as parent, until one node remains, the group's
root. The groups' roots are the leaves of a last tree, whose root stands for the dataset.

A tree may hold a third of all rows, so no task sees a whole one. Its leaves are cut into aligned
blocks, whose inner nodes one task computes. Then the blocks exchange their nodes like a
butterfly: in every round each block sends its node to one block of each sibling subtree and
hashes what it receives. All blocks below a node so compute it for themselves, and each ends up
with all the siblings on its way to the root. No pass back down the tree is needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ids import assign_ids
from ..session import checkpoint_dir
from .stored import stored

FANOUT = 3
#: Levels inside a block, which holds up to FANOUT**BLOCK_LEVELS leaves.
BLOCK_LEVELS = 6


def digest(*parts: Column) -> Column:
    """The SHA-256 of the joined texts, in lower-case hex."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf(columns: Sequence[Column]) -> Column:
    """The digest of a row: each value with its length in bytes before it, ``-`` for a null."""
    texts = [c.cast("string") for c in columns]
    return digest(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts])


def fold(own: Column, proof: Column) -> Column:
    """The root that a leaf leads to with a ``proof``, the digests before and after it on each level."""
    return F.aggregate(proof, own, lambda node, level: digest(level["before"], node, level["after"]))


def _hash(nodes: Sequence[str]) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def block_proofs(leaves: list[str], full: int | None) -> tuple[str, list[list[str]], list[list[str]]]:
    """The node above a block's leaves and, for each leaf, what stands before and after it on each level.

    A block of a larger tree ends at the level where ``full`` leaves have one node; without
    ``full`` it is a whole tree and ends at its root.
    """
    before, after = [[] for _ in leaves], [[] for _ in leaves]
    nodes, span = leaves, 1
    while span < full if full else len(nodes) > 1:
        for i in range(len(leaves)):
            own = i // span
            run = own - own % FANOUT
            before[i].append("".join(nodes[run:own]))
            after[i].append("".join(nodes[own + 1 : run + FANOUT]))
        nodes = [_hash(nodes[i : i + FANOUT]) for i in range(0, len(nodes), FANOUT)]
        span *= FANOUT
    return nodes[0], before, after


def _within_blocks(leaves: DataFrame) -> DataFrame:
    """``leaves`` (tree, place, size, own, ...) with their block, its node ``top``, and the proof up to it."""
    full = FANOUT**BLOCK_LEVELS

    def task(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        top, before, after = block_proofs(table["own"].to_pylist(), full if table["size"][0].as_py() > full else None)
        texts = pa.list_(pa.string())
        for name, values in (("top", pa.array([top] * len(table))), ("before", pa.array(before, texts)), ("after", pa.array(after, texts))):
            table = table.append_column(name, values)
        return table

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in leaves.schema)
    blocks = leaves.withColumn("block", F.floor(F.col("place") / full))
    proved = blocks.groupBy("tree", "block").applyInArrow(task, f"{fields}, block long, top string, before array<string>, after array<string>")
    return proved.withColumn("proof", _levels("before", "after")).drop("before", "after")


def _levels(before: str | Column, after: str | Column) -> Column:
    return F.transform(F.arrays_zip(F.col(before).alias("before"), F.col(after).alias("after")), lambda x: F.struct(x["before"].alias("before"), x["after"].alias("after")))


def _exchanged(blocks: DataFrame) -> DataFrame:
    """(tree, block, root, upper): each block's proof from its node to the root.

    ``blocks`` has (tree, block, blocks, top). In a round a subtree of ``width`` blocks meets its
    siblings. A block sends to those with its own offset in each of them. The last subtree of a
    tree may be short: there each block also stands in for missing ones, in turn.
    """
    most = blocks.agg(F.max("blocks")).first()[0] or 0
    state = blocks.select("tree", "block", "blocks", F.col("top").alias("node"), F.expr("cast(array() as array<struct<before: string, after: string>>)").alias("upper"))
    width = 1
    while width < most:
        span = width * FANOUT
        sent = state.withColumns({
            "slot": F.floor(F.col("block") % span / width), "first": F.col("block") - F.col("block") % span, "offset": F.col("block") % width,
        }).withColumn("present", F.least(F.lit(width), F.col("blocks") - F.col("first") - F.col("slot") * width))
        offsets = F.expr(f"sequence(offset, {width - 1}L, present)")
        targets = F.flatten(F.transform(F.array(*[F.lit(s) for s in range(FANOUT)]), lambda s: F.transform(offsets, lambda o: F.col("first") + s * width + o)))
        received = sent.withColumn("to", F.explode(F.filter(targets, lambda b: b < F.col("blocks"))))
        own = F.col("to") == F.col("block")
        state = received.groupBy("tree", F.col("to").alias("block"), "blocks").agg(
            F.sort_array(F.collect_list(F.struct("slot", "node"))).alias("run"),
            F.max(F.when(own, F.col("slot"))).alias("slot"), F.max(F.when(own, F.struct("upper"))).alias("held"),
        )
        nodes = lambda keep: F.array_join(F.transform(F.filter("run", keep), lambda x: x["node"]), "")
        level = F.struct(nodes(lambda x: x["slot"] < F.col("slot")).alias("before"), nodes(lambda x: x["slot"] > F.col("slot")).alias("after"))
        # A tree of fewer blocks has its root already; all its blocks sent the same one.
        open_ = F.col("blocks") > width
        state = state.select(
            "tree", "block", "blocks", F.when(open_, digest(nodes(lambda x: F.lit(True)))).otherwise(F.col("run")[0]["node"]).alias("node"),
            F.when(open_, F.concat(F.col("held.upper"), F.array(level))).otherwise(F.col("held.upper")).alias("upper"),
        )
        width = span
    return state.select("tree", "block", F.col("node").alias("root"), "upper")


def _proved(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The leaves (tree, place, size, own, ...) with block and proof inside it, and the blocks' way to their root."""
    inner = stored(_within_blocks(leaves))
    count = F.ceil(F.col("size") / FANOUT**BLOCK_LEVELS)
    blocks = inner.where(F.col("place") % FANOUT**BLOCK_LEVELS == 0).select("tree", "block", count.alias("blocks"), "top")
    return inner.drop("place", "size", "top"), stored(_exchanged(stored(blocks)))


def build(rows: DataFrame, group: str, order: str, leaf_column: str) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``proof``, for digests in ``leaf_column``.

    Leaves stand in the order of ``order`` (null first) within their ``group``, and groups in the
    order of their names (null first). Equal keys are ordered by digest, so repeated rows are
    leaves of their own. Existing columns of the three names are replaced. An empty table gives
    no rows. ``rows`` should hold no large columns, as all of them are sorted.
    """
    checkpoint_dir(rows.sparkSession)
    names = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    plain = rows.select(*[F.col(f"`{c}`").alias(f"in{i}") for i, c in enumerate(names)])
    g, o, own = (f"in{names.index(c)}" for c in (group, order, leaf_column))
    numbered = stored(assign_ids(plain, [g, o, own], id_col="row"))
    groups = stored(numbered.groupBy(F.col(g).alias("name")).agg(F.min("row").alias("first"), F.count("*").alias("size")))
    groups = stored(assign_ids(groups, ["name"], id_col="tree"))
    leaves = numbered.join(groups, F.col(g).eqNullSafe(F.col("name"))).withColumns({"place": F.col("row") - F.col("first"), "own": F.col(own)})
    inner, upper = _proved(leaves.drop("row", "first", "name"))

    roots = upper.where("block = 0").select("tree", "root").join(groups.agg(F.count("*").alias("size")))
    last = roots.select(F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("place"), "size", F.col("root").alias("own"))
    top_inner, top_upper = _proved(last.withColumn("group", F.col("place") + 1))
    top = top_inner.join(top_upper, ["tree", "block"]).select(F.col("group").alias("tree"), F.col("root").alias("top_root"), F.concat("proof", "upper").alias("last"))
    ways = upper.join(top, "tree").select("tree", "block", F.col("root").alias("subroot"), F.col("top_root").alias("root"), F.concat("upper", "last").alias("way"))
    return inner.join(stored(ways), ["tree", "block"]).select(
        *[F.col(f"in{i}").alias(c) for i, c in enumerate(names)], "subroot", "root", F.concat("proof", "way").alias("proof")
    )
