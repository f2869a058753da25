"""Exact removal of long byte strings that occur more than once in a corpus.

A suffix array puts equal beginnings side by side: the longest previous factor of a position is
the longer of its matches with the previous and the next smaller position in suffix order. Only
factors of at least ``length`` bytes matter here, so suffixes are ordered by their first ``length``
bytes and then by position. Then the smaller position that a long factor comes from stands directly
before its suffix, and the next smaller one can only match less.

One array over a large corpus fits no machine, and few suffixes have a match. So suffixes
first meet in buckets. The bucket of a suffix is its anchor, the least hash of the short
strings in its first ``length`` bytes, which equal suffixes share. Neighbouring suffixes mostly
have the same anchor and form a stretch. Stretches whose anchor occurs once are done; copies of
a whole stretch are found by its hash; only different stretches with one anchor, at the
borders of a repeat, are ordered suffix by suffix. A bucket with very many of these is split by
the distance from suffix to anchor, on which equal suffixes agree too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .byte_text import CHUNK_BYTES, Chunk, byte_codes, chunks, mix, prefix_hash, sliding, span_hash
from .stored import stored

GRAM = 40
#: Stretches of one anchor that go to one task before its bucket is split.
BUCKET = 4096


def _stretches(chunk: Chunk, length: int) -> tuple[np.ndarray, ...]:
    """For each stretch: text, first suffix in it, number of suffixes, anchor, hash, the anchor's place
    and how often it occurs."""
    size = len(chunk.data)
    if size < length:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64, np.int64, np.int64))
    sums = prefix_hash(byte_codes(chunk.data))
    places = np.arange(size - GRAM + 1)
    grams = mix(span_hash(sums, places, places + GRAM))
    anchors = sliding(grams, length - GRAM + 1, np.minimum)
    text = np.repeat(np.arange(len(chunk)), np.diff(chunk.offsets))
    whole = text[: len(anchors)] == text[length - 1 :]
    change = np.flatnonzero((anchors[1:] != anchors[:-1]) | (text[1 : len(anchors)] != text[: len(anchors) - 1])) + 1
    starts = np.concatenate([[0], change])
    # A stretch ends where its text has no whole suffix left.
    counts = np.add.reduceat(whole.astype(np.int64), starts)
    starts, counts = starts[counts > 0], counts[counts > 0]
    last = starts + counts - 1
    spans = counts + length - GRAM
    heads = np.cumsum(spans) - spans
    inside = np.repeat(starts - heads, spans) + np.arange(spans.sum())
    same = grams[inside] == np.repeat(anchors[starts], spans)
    times = np.add.reduceat(same.astype(np.int64), heads) if len(heads) else heads
    hits = np.flatnonzero(same)
    first = inside[hits[np.searchsorted(hits, heads)]] if len(heads) else heads
    own = text[starts]
    base = chunk.offsets[own]
    return own, starts - base, counts, anchors[starts], span_hash(sums, starts, last + length), first - base, times


def _pieces(chunk: Chunk, length: int, piece: int) -> Iterator[tuple[int, Chunk]]:
    """The chunk itself or, for one very long text, overlapping pieces of it with their first byte."""
    size = len(chunk.data)
    if len(chunk) > 1 or size <= 2 * piece:
        yield 0, chunk
        return
    for first in range(0, size - length + 1, piece):
        data = chunk.data[first : first + piece + length - 1]
        yield first, Chunk(chunk.first, data, np.array([0, len(data)]))


def _suffix_order(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes at ``starts`` by their first ``length`` bytes, equal ones as given, and for each
    whether its longest previous factor has that length.

    Eight bytes are compared at a time, and only among suffixes that were equal so far.
    """
    order, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    words = np.lib.stride_tricks.sliding_window_view(np.concatenate([data, np.zeros(8, np.uint8)]), 8)
    tied = order.copy()
    for depth in range(0, length, 8):
        keys = words[starts[order[tied]] + depth].view(">u8").ravel().astype(np.uint64) >> np.uint64(8 * max(0, depth + 8 - length))
        again = np.lexsort((keys, group[tied]))
        order[tied], keys = order[tied[again]], keys[again]
        border = np.ones(len(tied) + 1, bool)
        border[1:-1] = (group[tied[1:]] != group[tied[:-1]]) | (keys[1:] != keys[:-1])
        group[tied] = tied[np.flatnonzero(border[:-1])][np.cumsum(border[:-1]) - 1]
        tied = tied[~(border[:-1] & border[1:])]
    factor = np.zeros(len(starts), bool)
    factor[tied] = group[tied] != tied
    return order, factor


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("digest"), F.coalesce("text", F.lit("")).alias("text"))


def _same(a: DataFrame, b: DataFrame):
    return a["id"].eqNullSafe(b["id"]) & (a["digest"] == b["digest"])


def repeated_spans(docs: DataFrame, length: int = 200, keep_first: bool = True) -> DataFrame:
    """(id, digest, start, end): spans of bytes covered by strings of ``length`` bytes that occur elsewhere.

    With ``keep_first`` only those that also occur earlier, in the order of ids and places. Spans
    may overlap. ``digest`` is the text's xxhash64, so that repeated ids do not mix; repeated
    rows are copies of each other.
    """
    keyed = _keyed(docs)
    kind = docs.schema["doc_id"].dataType.simpleString()
    window = length - GRAM + 1

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["start", "suffixes", "anchor", "content", "place", "times"]
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                for first, piece in _pieces(chunk, length, CHUNK_BYTES):
                    text, start, suffixes, anchor, content, place, times = _stretches(piece, length)
                    rows, columns = pa.array(text + piece.first), (start + first, suffixes, anchor, content, place + first, times)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id").take(rows), batch.column("digest").take(rows), *(pa.array(c.view(np.int64)) for c in columns)], ["id", "digest", *names]
                    )

    stretches = keyed.mapInArrow(read, f"id {kind}, digest long, start long, suffixes long, anchor long, content long, place long, times long")
    anchors = stretches.groupBy("anchor").agg(
        F.count("*").alias("total"), F.max("times").alias("most"), (F.min("content") != F.max("content")).alias("differ")
    ).where("total > 1 or most > 1").withColumnRenamed("anchor", "shared")
    repeated = stored(stretches.join(anchors, F.col("anchor") == F.col("shared")).drop("shared"))
    contents = repeated.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(F.struct("id", "start")).alias("first"))
    is_first = F.struct("id", "start").eqNullSafe(F.col("first"))
    marked = repeated.join(contents, ["anchor", "content"]).select(
        "id", "digest", "start", "suffixes", "anchor", "place", "times",
        F.least(F.lit(window), F.ceil(F.col("total") / BUCKET)).alias("parts"),
        ((F.col("copies") > 1) & (F.lit(not keep_first) | ~is_first)).alias("whole"),
        (is_first & (F.col("differ") | (F.col("most") > 1))).alias("compare"),
    ).where("whole or compare")
    # A whole copy needs no comparing; it takes the same way, dealt out by its document.
    # Suffixes to compare are dealt by their distance to the anchor; where it stands twice, to all parts.
    step, last = F.ceil(F.lit(window) / F.col("parts")), F.col("start") + F.col("suffixes") - 1
    own = lambda p: F.when(F.col("times") > 1, F.struct(p.alias("part"), F.col("start").alias("from"), last.alias("to"))).otherwise(F.struct(
        p.alias("part"), F.greatest("start", F.col("place") - (p + 1) * step + 1).alias("from"), F.least(last, F.col("place") - p * step).alias("to")
    ))
    parts = F.when(F.col("compare"), F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), own))
    copy = F.when(F.col("whole"), F.array(F.struct((-1 - F.pmod(F.xxhash64("id"), F.lit(1024))).alias("part"), F.col("start").alias("from"), last.alias("to"))))
    empty = F.array().cast("array<struct<part:long,from:long,to:long>>")
    pieces = marked.select("id", "digest", "anchor", F.inline(F.concat(F.coalesce(copy, empty), F.coalesce(parts, empty)))).where("from <= to")
    per_text = pieces.groupBy("id", "digest").agg(F.collect_set(F.struct("anchor", "part", "from", "to")).alias("pieces"))
    data = F.col("text").cast("binary")
    located = keyed.join(per_text, _same(keyed, per_text)).select(keyed["id"], keyed["digest"], F.inline(F.transform("pieces", lambda p: F.struct(
        p["anchor"].alias("anchor"), p["part"].alias("part"), p["from"].alias("from"), p["to"].alias("to"),
        F.when(p["part"] >= 0, F.substring(data, (p["from"] + 1).cast("int"), (p["to"] - p["from"] + length).cast("int"))).alias("bytes"),
    ))))

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([held, rows]) if held is not None else rows
            keys = np.stack([np.asarray(rows.column(c)) for c in ("anchor", "part")])
            ends = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0))
            done = int(ends[-1]) + 1 if len(ends) else 0
            if done:
                yield from _matches(rows.slice(0, done), length, keep_first)
            held = rows.slice(done)
        if held is not None:
            yield from _matches(held, length, keep_first)

    return located.repartition("anchor", "part").sortWithinPartitions("anchor", "part", "id", "digest", "from").mapInArrow(
        order, f"id {kind}, digest long, start long, end long"
    )


def _matches(rows: pa.Table, length: int, keep_first: bool) -> Iterator[pa.RecordBatch]:
    """The spans of whole copies, and of suffixes whose neighbour in suffix order begins alike."""
    rows = rows.combine_chunks()
    start, to, digest, part, anchor = (np.asarray(rows.column(c)) for c in ("from", "to", "digest", "part", "anchor"))
    compare = part >= 0
    compare[1:] &= ~((digest[1:] == digest[:-1]) & (start[1:] == start[:-1]) & (part[1:] == part[:-1]) & (anchor[1:] == anchor[:-1]))  # a repeated row
    copies = np.flatnonzero(part < 0)
    found = [(copies, start[copies], to[copies] + length)]
    picked = np.flatnonzero(compare)
    if len(picked):
        pieces = rows.column("bytes").take(pa.array(picked)).to_pylist()
        data = np.frombuffer(b"".join(pieces), np.uint8)
        counts = (to - start + 1)[picked]
        heads = np.cumsum(counts) - counts
        row = np.repeat(np.arange(len(picked)), counts)
        within = np.arange(len(row)) - heads[row]
        at = within + heads[row] + row * (length - 1)
        suffixes, factor = _suffix_order(data, at, length)
        matched = np.zeros(len(row) + 1, bool)
        matched[suffixes[factor]] = True
        if not keep_first:
            matched[suffixes[:-1][factor[1:]]] = True
        edge = np.ones(len(row), bool)
        edge[1:] = row[1:] != row[:-1]
        before = np.concatenate([[False], matched[:-2]]) & ~edge
        after = matched[1:] & ~np.concatenate([edge[1:], [True]])
        first, last = np.flatnonzero(matched[:-1] & ~before), np.flatnonzero(matched[:-1] & ~after)
        owner = picked[row[first]]
        found.append((owner, start[owner] + within[first], start[owner] + within[last] + length))
    owner, begin, end = map(np.concatenate, zip(*found))
    taken = pa.array(owner)
    yield pa.RecordBatch.from_arrays(
        [rows.column(c).take(taken).combine_chunks() for c in ("id", "digest")] + [pa.array(begin), pa.array(end)], ["id", "digest", "start", "end"]
    )


def without_repeated_spans(docs: DataFrame, length: int = 200, keep_first: bool = True) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for each row of ``docs``: ``kept`` has the bytes that no
    repeated span covers, ``n_spans`` counts the gaps. A null text is empty. Cuts may divide a
    character, so ``kept`` is binary."""
    spans = repeated_spans(docs, length, keep_first)
    per_text = spans.groupBy("id", "digest").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    keyed = _keyed(docs)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, gaps, kept, sizes = [], [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                data, pieces, upto, n = text.as_buffer().to_pybytes(), [], 0, 0
                for start, end in zip(*(spans.values.field(i).to_pylist() for i in (0, 1))) if spans.is_valid else ():
                    if start > upto or not n:
                        pieces.append(data[upto:start])
                        n += 1
                    upto = max(upto, end)
                pieces.append(data[upto:])
                kept.append(b"".join(pieces))
                sizes.append(len(data))
                removed.append(len(data) - len(kept[-1]))
                gaps.append(n)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(x, pa.int64()) for x in (sizes, removed, gaps)), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    joined = keyed.join(per_text, _same(keyed, per_text), "left").select(keyed["id"], "text", "spans")
    return joined.mapInArrow(cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
