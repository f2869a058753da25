"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint has 64 bits: a bit is set if it is set in over half of the hashes of the text's
word shingles. Documents link where their fingerprints differ in few bits, and linked
documents form components.

The pairs are found exactly, without comparing all fingerprints. Two fingerprints within
``max_bits`` differ by at most half of that in their upper or in their lower 32 bits, so one
vantage-point tree is grown for each half. A tree node splits fingerprints by their distance
to a vantage point; by the triangle inequality a close pair that the split parts lies within
a narrow band on both sides of it, so the band goes on as a third, overlapping branch. The
upper levels come from a bounded sample and only deal fingerprints to shards; any sample
gives the same pairs. Each shard grows its own tree further down and emits a spanning
forest of its links, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .byte_text import Chunk, chunks, word_table
from .components import connected_components

_LOWER = word_table(b"\t\n\x0b\x0c\r ").tobytes()
_BYTE_LANES = np.uint64(0x0101010101010101)
#: Fingerprints sampled for the upper levels of the trees, and the size of shard they aim at.
TREE_SAMPLE = 1 << 16
SHARD = 1 << 13


def _shingle_hashes(chunk: Chunk, size: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    raw, hashes, counts, digest = chunk.data.tobytes(), [], [], xxhash.xxh64_intdigest
    bounds = chunk.offsets.tolist()
    for start, end in zip(bounds, bounds[1:]):
        words = raw[start:end].translate(_LOWER).split(b" ")
        words = [w for w in words if w]
        text = b" ".join(words)
        at = np.concatenate([[0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)])
        n = max(len(words) - size + 1, min(1, len(words)))
        last = min(size, len(words))
        hashes += [digest(text[s:e], seed) for s, e in zip(at[:n].tolist(), (at[last:] - 1).tolist())]
        counts.append(n)
    return np.array(hashes, np.uint64), np.array(counts)


def _majority(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each run of ``counts`` hashes, the bits set in over half of them."""
    out = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    # Bits are counted eight at a time in the bytes of a 64-bit word, so in pieces of at most 255.
    firsts, pieces = np.concatenate([[0], np.cumsum(counts[full])[:-1]]), -(-counts[full] // 255)
    heads = np.concatenate([[0], np.cumsum(pieces)[:-1]])
    at = np.repeat(firsts - 255 * heads, pieces) + 255 * np.arange(pieces.sum())
    for low in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(low)) & _BYTE_LANES, at).astype("<u8").view(np.uint8).reshape(-1, 8)
        majority = 2 * np.add.reduceat(sums, heads, axis=0, dtype=np.int64) > counts[full, None]
        for byte in range(8):
            out[full] |= majority[:, byte].astype(np.uint64) << np.uint64(8 * byte + low)
    return out


def fingerprints(docs: DataFrame, shingle_words: int = 3, seed: int = 42) -> DataFrame:
    """(doc_id, fingerprint as a signed 64-bit number) for each row of ``docs``.

    A-Z are lowered; words are runs without ASCII white space. A text of fewer words than a
    shingle is one shingle; null texts and texts without words have fingerprint 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                prints = _majority(*_shingle_hashes(chunk, shingle_words, seed))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(chunk.first, len(chunk)), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"]
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint long")


def _branches(points: np.ndarray, vantage: int, radius: int, slack: int) -> list[np.ndarray]:
    """Places of the points inside the radius, outside it, and in the band that both sides share."""
    far = np.bitwise_count(points ^ points.dtype.type(vantage)).astype(np.int64)
    return [np.flatnonzero(far < radius), np.flatnonzero(far >= radius), np.flatnonzero((far >= radius - slack) & (far < radius + slack))]


def _split(points: np.ndarray, slack: int, rng: np.random.Generator) -> tuple[int, int] | None:
    """A vantage point and radius whose branches are clearly smaller than the whole, if one is found."""
    for vantage in rng.choice(points, 8):
        radius = int(np.median(np.bitwise_count(points ^ vantage))) or 1
        if max(map(len, _branches(points, vantage, radius, slack))) < 0.8 * len(points):
            return int(vantage), radius
    return None


def _grow(sample: np.ndarray, leaf: float, slack: int, rng: np.random.Generator, leaves: list[int]) -> tuple | int:
    split = _split(sample, slack, rng) if len(sample) > max(leaf, 16) else None
    if split is None:
        leaves.append(len(sample))
        return len(leaves) - 1
    return (*split, *(_grow(sample[at], leaf, slack, rng, leaves) for at in _branches(sample, *split, slack)))


def _deal(tree: tuple | int, points: np.ndarray, at: np.ndarray, slack: int) -> Iterator[tuple[int, np.ndarray]]:
    """(shard, places of its points) for the shards that the points reach."""
    if isinstance(tree, int):
        if len(at):
            yield tree, at
        return
    vantage, radius, *below = tree
    for branch, own in zip(below, _branches(points[at], vantage, radius, slack)):
        yield from _deal(branch, points, at[own], slack)


class _Forest:
    """Union-find over array positions, in bulk."""

    def __init__(self, n: int) -> None:
        self.root = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            x, y = self.root[a], self.root[b]
            apart = x != y
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
            while not np.array_equal(above := self.root[self.root], self.root):
                self.root = above


def _link(prints: np.ndarray, halves: np.ndarray, at: np.ndarray, max_bits: int, forest: _Forest, rng: np.random.Generator) -> None:
    """Join all pairs within ``max_bits`` among the places ``at``."""
    slack = max_bits // 2
    split = _split(halves[at], slack, rng) if len(at) > 1024 else None
    if split:
        for own in _branches(halves[at], *split, slack):
            _link(prints, halves, at[own], max_bits, forest, rng)
        return
    rows = max(1, (1 << 21) // max(1, len(at)))
    for first in range(0, len(at), rows):
        a, b = np.nonzero(np.bitwise_count(prints[at[first : first + rows], None] ^ prints[at[first:]]) <= max_bits)
        off = b != a
        forest.join(at[first + a[off]], at[first + b[off]])


def close_pairs(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) between the distinct values of ``prints`` (fingerprint) that connect the
    same values as all pairs within ``max_bits`` bits do."""
    slack = max_bits // 2
    total = prints.count()
    sample = np.array(
        [r.fingerprint for r in prints.orderBy(F.xxhash64("fingerprint")).limit(TREE_SAMPLE).collect()], np.int64
    ).view(np.uint64)
    rng, leaves = np.random.default_rng(0), []
    leaf = SHARD * len(sample) / max(total, 1)
    trees = [_grow(half, leaf, slack, rng, leaves) for half in _halves(sample)]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = np.asarray(batch.column("fingerprint")).view(np.uint64)
            for which, (tree, half) in enumerate(zip(trees, _halves(points))):
                for shard, at in _deal(tree, half, np.arange(len(points)), slack):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(at), 2 * shard + which)), pa.array(points[at].view(np.int64))], ["shard", "fingerprint"]
                    )

    def link(table: pa.Table) -> pa.Table:
        points = np.asarray(table.column("fingerprint")).view(np.uint64)
        forest, which = _Forest(len(points)), table.column("shard")[0].as_py() % 2
        _link(points, _halves(points)[which], np.arange(len(points)), max_bits, forest, np.random.default_rng(0))
        tied = np.flatnonzero(forest.root != np.arange(len(points)))
        return pa.table({"a": points[tied].view(np.int64), "b": points[forest.root[tied]].view(np.int64)})

    return prints.select("fingerprint").mapInArrow(deal, "shard long, fingerprint long").groupBy("shard").applyInArrow(link, "a long, b long")


def _halves(prints: np.ndarray) -> list[np.ndarray]:
    return [(prints >> np.uint64(32)).astype(np.uint32), prints.astype(np.uint32)]


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of ``docs``: documents that chains of
    links connect share the least doc_id among them. Repeated rows are kept; rows with a null
    id take part, and a component of such rows alone has a null id."""
    checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).checkpoint()
    roots = connected_components(close_pairs(distinct, max_bits))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return prints.join(rooted.join(named, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with the document of the least id of each component; documents without an id stay."""
    later = near_duplicates(docs, shingle_words, max_bits).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti")
