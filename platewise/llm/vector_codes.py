"""Compressing vectors: each part of a vector becomes the number of a codebook entry.

Vectors are cut into parts of equal length, and each part position has a codebook of its own,
fitted by Lloyd's rounds: assign every part to its nearest entry, then move each entry to the
mean of its parts. All of it is integer arithmetic, so results do not depend on how Spark
splits the rows.

Most assignments settle after a round or two. With each part its exact distance to its entry is
stored. While that entry stays where it is, no other resting entry can have become nearer, so
the part is compared with the moved entries only. A part whose entry moved is compared with all.

The codebooks are the only thing that every task gets and that the driver gathers. Their size
depends on the parameters, not on the number of vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .stored import stored


@dataclass(frozen=True)
class Coding:
    """``vectors``: the input's other columns with ``codes``, ``error``; ``codebooks``: parts x entries x components."""

    vectors: DataFrame
    codebooks: np.ndarray


def _limit(width: int) -> int:
    """The greatest component for which squared distances of ``width`` components fit 64 bits."""
    return math.isqrt(2**60 // max(width, 1))


def _integers(vector: str, scale: int, limit: int):
    """Whole multiples of 1 / scale, rounded down."""
    whole = lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(limit))), F.lit(-float(limit)))).cast("int")
    return F.transform(vector, whole)


def _usable(vector: str):
    """Neither null nor with a component that is null or no finite number."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.col(vector).isNotNull() & F.forall(vector, finite)


def distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of every part (rows) to every entry (columns)."""
    most = max(int(np.abs(x).max(initial=0)) for x in (parts, entries))
    # Products of doubles are exact below 2**53 and much faster than those of integers.
    kind = np.float64 if 4 * parts.shape[1] * most**2 < 2**53 else np.int64
    a, b = parts.astype(kind), entries.astype(kind)
    return ((a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)).astype(np.int64)


def assign(parts: np.ndarray, entries: np.ndarray, moved: np.ndarray, codes: np.ndarray, errors: np.ndarray) -> None:
    """Bring ``codes`` and ``errors`` up to date after the entries marked in ``moved`` have moved.

    Of equally near entries the lowest counts. A code of -1 stands for no entry yet.
    """
    again = (codes < 0) | moved[codes]
    if again.any():
        found = distances(parts[again], entries)
        codes[again] = found.argmin(1)
        errors[again] = found.min(1)
    rest, active = np.flatnonzero(~again), np.flatnonzero(moved)
    if len(rest) and len(active):
        found = distances(parts[rest], entries[active])
        least, code = found.min(1), active[found.argmin(1)]
        nearer = (least < errors[rest]) | ((least == errors[rest]) & (code < codes[rest]))
        codes[rest[nearer]], errors[rest[nearer]] = code[nearer], least[nearer]


def _matrix(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _assigned(rows: DataFrame, codebooks: np.ndarray, moved: np.ndarray) -> DataFrame:
    """``rows`` with their codes and errors after the entries in ``moved`` have moved."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _matrix(batch, "parts").reshape(batch.num_rows, len(codebooks), -1)
            codes, errors = _matrix(batch, "codes").astype(np.int64), _matrix(batch, "errors").copy()
            for part, entries in enumerate(codebooks):
                code, error = codes[:, part].copy(), errors[:, part].copy()
                assign(vectors[:, part], entries, moved[part], code, error)
                codes[:, part], errors[:, part] = code, error
            bounds = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * len(codebooks))
            new = {"codes": pa.array(codes.astype(np.int32).ravel()), "errors": pa.array(errors.ravel())}
            columns = {n: pa.ListArray.from_arrays(bounds, new[n]) if n in new else batch.column(n) for n in batch.schema.names}
            yield pa.RecordBatch.from_pydict(columns)

    return rows.mapInArrow(task, rows.schema)


def _means(rows: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with every used entry at the mean of its parts, rounded down."""
    parts, entries, width = codebooks.shape

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last place counts the parts.
        sums = np.zeros((parts * entries, width + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                places = _matrix(batch, "codes") + np.arange(parts) * entries
                vectors = _matrix(batch, "parts").reshape(-1, width)
                np.add.at(sums, places.ravel(), np.column_stack([vectors, np.ones(len(vectors), np.int64)]))
        used = np.flatnonzero(sums[:, -1])
        yield pa.RecordBatch.from_pydict({"place": pa.array(used), "sums": pa.array(sums[used].tolist(), pa.list_(pa.int64()))})

    found = rows.select("parts", "codes").mapInArrow(task, "place long, sums array<long>")
    totals = found.groupBy("place").agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(width + 1)]).alias("sums")).collect()
    new = codebooks.reshape(-1, width).copy()
    for row in totals:
        new[row.place] = [total // row.sums[-1] for total in row.sums[:-1]]
    return new.reshape(codebooks.shape)


def compress(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", keep: Sequence[str] = (), parts: int = 4, entries: int = 256,
             rounds: int = 4, scale: int = 1024) -> Coding:
    """Code every vector: ``key`` and the columns in ``keep``, with ``codes`` (one entry's number
    for each part) and ``error`` (the sum of squared distances to these entries).

    Components count as whole multiples of 1 / scale, rounded down. The codebooks start with the
    vectors of the ``entries`` least keys (null last; of equal keys the lesser vector first).

    Left out are vectors that are null, hold a null or a component that is not finite, or have
    another length than the first one. That length must be a multiple of ``parts``. Repeated rows
    are coded each. An empty table gives no rows and codebooks without entries. Components beyond
    what 64-bit distances can hold (250,000 for parts of 16) count as that much.
    """
    checkpoint_dir(vectors.sparkSession)
    names = [key, *keep]
    usable = vectors.where(_usable(vector)).select(*[F.col(c).alias(f"kept{i}") for i, c in enumerate(names)], F.col(vector).alias("vector"))
    first = usable.orderBy(F.asc_nulls_last("kept0"), "vector").limit(entries)
    width = first.select(F.size("vector")).first()
    width = width[0] // parts if width else 0
    if width and first.first().vector and len(first.first().vector) % parts:
        raise ValueError(f"vectors cannot be cut into {parts} equal parts")
    limit = _limit(width)
    same = F.size("vector") == width * parts
    start = [r[0] for r in first.where(same).select(_integers("vector", scale, limit)).collect()]
    codebooks = np.array(start, np.int64).reshape(len(start), parts, width).transpose(1, 0, 2)

    none, unknown = F.array_repeat(F.lit(-1), parts), F.array_repeat(F.lit(0).cast("long"), parts)
    rows = usable.where(same).select(*[f"kept{i}" for i in range(len(names))], _integers("vector", scale, limit).alias("parts"), none.alias("codes"), unknown.alias("errors"))
    moved = np.ones(codebooks.shape[:2], bool)
    for _ in range(rounds if width and len(start) else 0):
        rows = stored(_assigned(rows, codebooks, moved))
        means = _means(rows, codebooks)
        moved, codebooks = (means != codebooks).any(2), means
    if width and len(start):
        rows = stored(_assigned(rows, codebooks, moved).drop("parts"))
    error = F.aggregate("errors", F.lit(0).cast("long"), lambda a, b: a + b)
    return Coding(rows.select(*[F.col(f"kept{i}").alias(c) for i, c in enumerate(names)], "codes", error.alias("error")), codebooks)
