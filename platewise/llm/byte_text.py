"""Array operations on the UTF-8 bytes of whole Arrow text batches.

Python tasks that read a word or a byte window of every text work on the batch's own
buffer: byte classes, word bounds and rolling hashes are numpy arrays over many texts at
once, so no Python object is made per word. Hashes are 64-bit polynomials over byte
codes. Arithmetic modulo 2**64 lets some regular strings of a thousand bytes and more share
such a hash, so ``piece_hashes`` takes a digest of long pieces instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 1 << 19
#: Pieces of more bytes are hashed by a digest.
LONG_PIECE = 256
_BASE = 0x9E3779B97F4A7C15 | 5  # odd, so that it has an inverse modulo 2**64
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the finaliser of SplitMix64)."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up), CHUNK_BYTES + 1)
            self.up, self.down = (
                np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, b & _MASK, np.uint64)]))
                for b in (_BASE, pow(_BASE, -1, 1 << 64))
            )
        return self.up[:n], self.down[:n]


_powers = _Powers()


@dataclass
class Chunk:
    """Some consecutive texts of a batch: rows ``first`` to ``first + len(offsets) - 1``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def chunks(texts: pa.Array | pa.ChunkedArray, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """The texts' bytes in pieces of about ``chunk_bytes``; a longer text is a piece of its own.

    A null is an empty text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + chunk_bytes, "right")) - 1)
        yield Chunk(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def prefix_hash(codes: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hash`` takes the hash of any span; one longer than ``codes``."""
    up, _ = _powers.upto(len(codes) + 1)
    out = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:-1], out=out[1:])
    return out


def span_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each span, wherever it stands."""
    _, down = _powers.upto(len(prefix))
    return (prefix[ends] - prefix[starts]) * down[starts]


def byte_codes(data: np.ndarray) -> np.ndarray:
    return _BYTE_CODES[data]


def piece_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each piece of ``data``, however long and regular it is."""
    found = span_hash(prefix_hash(byte_codes(data)), starts, ends)
    for i in np.flatnonzero(ends - starts > LONG_PIECE):
        found[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]].tobytes())
    return found


@dataclass
class Words:
    """The words of a chunk: byte bounds, and for each text the index of its first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def remaining(self) -> np.ndarray:
        """For each word, how many words its text has from it on."""
        return np.repeat(self.first[1:], self.counts) - np.arange(len(self.starts))

    def hashes(self) -> np.ndarray:
        return mix(piece_hashes(self.data, self.starts, self.ends))


def word_table(separators: bytes) -> np.ndarray:
    """A byte map for ``split_words``: A-Z become a-z, separators become blanks."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[list(separators)] = 32
    return table


def split_words(chunk: Chunk, table: np.ndarray) -> Words:
    """Runs of bytes that ``table`` does not map to a blank; a word never spans two texts."""
    data = table[chunk.data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = data != 32
    bound = np.zeros(len(data) + 1, bool)
    bound[chunk.offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | bound))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | bound))
    return Words(data, starts, ends, np.searchsorted(starts, chunk.offsets))


def gram_hashes(values: np.ndarray, n: int) -> np.ndarray:
    """The hash of every ``n`` consecutive values; the last ``n - 1`` places are filled up
    with hashes of wrapped values, which callers leave out."""
    out = np.zeros(len(values), np.uint64)
    for k in range(n):
        out = out * np.uint64(_BASE) + np.roll(values, -k)
    return mix(out)


def sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` (np.minimum or np.maximum) over each ``width`` consecutive values.

    Has ``len(values) - width + 1`` places; doubling takes about log2(width) passes.
    """
    have, out = 1, values
    while have < width:
        step = min(have, width - have)
        out = best(out[: len(out) - step], out[step:])
        have += step
    return out
