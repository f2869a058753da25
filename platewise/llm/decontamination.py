"""Finding benchmark passages in documents by winnowed word n-grams.

A window is ``window`` consecutive words of a benchmark item; a shorter item is one window.
The question is which document words lie inside an occurrence of any window, and which items
occur. Comparing every word window of a corpus with the benchmark in a join would shuffle a
row per corpus word, so both sides are winnowed first: of every window only the smallest
hash of its ``gram``-word grams is looked at. Equal windows have the same smallest hash, so
no shared window is lost. Gram hashes of the benchmark are kept in a bit map of fixed size
that every task reads; a document window whose smallest gram is in the map is extended to
the whole window, and only these few windows are joined with those of the benchmark.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case.
A null or empty text has no words. An item without words never occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .byte_text import Words, chunks, gram_hashes, mix, sliding, split_words, word_table

WORD_BYTES = word_table(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
#: Bits of the map of benchmark grams: 8 MB, whatever the benchmark's size. A fuller map lets
#: more windows through to the exact join; it never loses one.
MAP_BITS = 26


def _smallest_grams(words: Words, hashes: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of all whole windows, and the smallest gram hash of each."""
    if len(hashes) < window:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    smallest = sliding(gram_hashes(hashes, gram)[: len(hashes) - gram + 1], window - gram + 1, np.minimum)
    starts = np.flatnonzero(words.remaining()[: len(smallest)] >= window)
    return starts, smallest[starts]


def _whole(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of ``n``-word windows; those of different lengths never agree."""
    return mix(gram_hashes(hashes, n) + np.uint64(n))


def benchmark_windows(items: DataFrame, window: int = 10, gram: int = 5) -> DataFrame:
    """(item_id, n, hash, gram): every distinct window of each item with its length in words, its
    hash, and the hash by which documents are searched for it."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                words = split_words(chunk, WORD_BYTES)
                hashes, counts = words.hashes(), words.counts
                starts, grams = _smallest_grams(words, hashes, window, gram)
                found = [(starts, np.full(len(starts), window), _whole(hashes, window)[starts] if len(starts) else grams, grams)]
                for n in np.unique(counts[(counts > 0) & (counts < window)]):
                    starts = words.first[:-1][counts == n]
                    whole = _whole(hashes, int(n))[starts]
                    found.append((starts, np.full(len(starts), n), whole, whole))
                starts, n, whole, grams = map(np.concatenate, zip(*found))
                rows = chunk.first + np.searchsorted(words.first, starts, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column("item_id").take(pa.array(rows)), pa.array(n.astype(np.int32)),
                     pa.array(whole.view(np.int64)), pa.array(grams.view(np.int64))],
                    ["item_id", "n", "hash", "gram"],
                )

    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").mapInArrow(read, f"item_id {kind}, n int, hash long, gram long").distinct()


def _bit_map(windows: DataFrame) -> bytes:
    """A bit for each gram hash; at most 2**MAP_BITS bits reach the driver."""
    place = F.expr(f"shiftrightunsigned(gram, {64 - MAP_BITS})")
    parts = windows.groupBy(F.shiftright(place, 5).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(gram, {64 - MAP_BITS}) & 31 as int))")).alias("bits")
    ).toPandas()
    out = np.zeros(1 << (MAP_BITS - 5), np.uint32)
    out[parts["word"].to_numpy(np.int64)] = parts["bits"].to_numpy(np.int64)
    return out.tobytes()


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 10, gram: int = 5) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): n_words, n_hit (words inside an occurrence of a
    window) and items, the sorted distinct ids, as text, of the items with an occurring window.

    Every row is kept, repeated ones too. Items with a null id are named ``null``.
    """
    spark: SparkSession = docs.sparkSession
    checkpoint_dir(spark)
    windows = benchmark_windows(items, window, gram).checkpoint()
    grams = spark.sparkContext.broadcast(_bit_map(windows))
    lengths = sorted(r.n for r in windows.select("n").distinct().collect())  # at most ``window`` rows

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(grams.value, np.uint32)

        def known(hashes: np.ndarray) -> np.ndarray:
            place = hashes >> np.uint64(64 - MAP_BITS)
            return (bits[place >> np.uint64(5)] >> (place & np.uint64(31)).astype(np.uint32)) & 1 != 0

        for batch in batches:
            for chunk in chunks(batch.column("text")):
                words = split_words(chunk, WORD_BYTES)
                hashes, found = words.hashes(), []
                for n in lengths:
                    if n == window:
                        starts, smallest = _smallest_grams(words, hashes, window, gram)
                        starts = starts[known(smallest)]
                        whole = _whole(hashes, n)[starts] if len(starts) else np.empty(0, np.uint64)
                    else:
                        whole = _whole(hashes, n)
                        starts = np.flatnonzero(known(whole) & (words.remaining() >= n))
                        whole = whole[starts]
                    found.append((starts, np.full(len(starts), n), whole))
                starts, n, whole = map(np.concatenate, zip(*found)) if found else [np.empty(0, np.int64)] * 3
                order = np.argsort(starts, kind="stable")
                starts, n, whole = starts[order], n[order], whole[order]
                hits = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(starts, words.first).astype(np.int32)),
                    pa.StructArray.from_arrays(
                        [pa.array(whole.view(np.int64)), pa.array((starts - np.repeat(words.first[:-1], words.counts)[starts]).astype(np.int64)),
                         pa.array(n.astype(np.int64))], ["hash", "start", "n"]),
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(chunk.first, len(chunk)), pa.array(words.counts.astype(np.int64)), hits],
                    ["doc_id", "n_words", "hits"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    searched = (
        docs.select("doc_id", "text")
        .mapInArrow(read, f"doc_id {kind}, n_words long, hits array<struct<hash:long,start:long,n:long>>")
        .withColumn("row", F.monotonically_increasing_id())
        .checkpoint()  # fixes the row numbers
    )
    named = windows.groupBy("hash").agg(F.collect_set(F.coalesce(F.col("item_id").cast("string"), F.lit("null"))).alias("ids"))
    found = searched.select("row", F.inline("hits")).join(named, "hash")
    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("n")).alias("end")))),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto")),
        lambda a, x: F.struct(
            (a["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(a["upto"], x["start"]))).alias("n"),
            F.greatest(a["upto"], x["end"]).alias("upto"),
        ),
        lambda a: a["n"],
    )
    per_row = found.groupBy("row").agg(
        covered.alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("ids")))).alias("items")
    )
    return searched.drop("hits").join(per_row, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def decontaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents in which a benchmark window occurs; null ids are kept.
    Rows that share an id stay or go together."""
    hit = find_contamination(docs, items).where("n_hit > 0").select("doc_id").distinct()
    return docs.join(hit, "doc_id", "left_anti")
