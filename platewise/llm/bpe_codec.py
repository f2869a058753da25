"""Byte-level BPE encoding and decoding by forced boundaries.

A byte pair that occurs inside no vocabulary token can never be joined by a merge, so the
place between two such bytes is a certain cut: what stands on either side encodes the same
alone as together. Texts are cut at these places, every distinct fragment is encoded once,
and the ids are put together again in text order. Most fragments are single words with
their leading blank, so a worker meets few new ones after its first texts.

A cut must also leave the splitting of text before BPE as it is. That splitting looks ahead
only from white space, and joins an apostrophe with the letters after it; so no cut
follows white space, precedes an apostrophe, or divides a character.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .byte_text import chunks, piece_hashes

#: Distinct fragments a worker keeps the ids of; at this number it starts anew.
KEPT_FRAGMENTS = 1 << 20


def _byte_alphabet() -> dict[str, int]:
    """Vocabulary files write printable bytes as themselves and the others, in order, from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def _flat(lists: list) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.concatenate([[0], np.cumsum(sizes)]), sizes


def _gather(flat: np.ndarray, offsets: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The picked pieces of ``flat`` one after another, and where each ends (with a leading 0)."""
    sizes = offsets[picks + 1] - offsets[picks]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return flat[np.repeat(offsets[picks] - ends[:-1], sizes) + np.arange(ends[-1])], ends


class ForcedBoundaryCodec:
    """Encodes and decodes Arrow columns as the vocabulary file's own library does."""

    def __init__(self, vocabulary: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        spec = json.loads(vocabulary)
        if spec["model"]["type"] != "BPE" or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel" or spec["normalizer"]:
            raise ValueError("forced boundaries are defined for byte-level BPE without a normaliser")
        if spec["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError("a vocabulary that puts a blank before each text cannot be encoded in fragments")
        self._library = Tokenizer.from_str(vocabulary)
        self._library.no_truncation()
        self._library.no_padding()
        self._specials = [t["content"].encode() for t in spec["added_tokens"]]
        alphabet = _byte_alphabet()
        tokens = {i: bytes(alphabet[c] for c in t) for t, i in spec["model"]["vocab"].items()}
        inside = np.zeros((256, 256), bool)
        for token in tokens.values():
            inside[list(token[:-1]), list(token[1:])] = True
        tokens |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
        ordered = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self._token_bytes = np.frombuffer(b"".join(ordered), np.uint8)
        self._token_offsets, _ = _flat(ordered)
        self._certain = ~inside
        self._certain[:0x21] = self._certain[0x7F] = False
        self._certain[:, 0x80:0xC0] = self._certain[:, 0x27] = False
        self._forget()

    def _forget(self) -> None:
        self._index: dict[int, int] = {}
        self._ids, self._offsets = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Sorted starts of all fragments, and the end of the data."""
        cut = np.zeros(len(data) + 1, bool)
        if len(data) > 1:
            cut[1:-1] = self._certain[data[:-1], data[1:]]
            # A character of two bytes is known to be no white space only where it starts with C3.
            wide = data[:-1] >= 0x80
            wide[1:] &= data[:-2] != 0xC3
            wide[0] = False
            cut[1:-1] &= ~wide
        raw = data.tobytes()
        bounds = []
        for special in self._specials:
            at = raw.find(special)
            while at >= 0:
                end = at + len(special)
                if np.searchsorted(offsets, at, "right") == np.searchsorted(offsets, end, "left"):
                    cut[at + 1 : end] = False
                    bounds += [at, end]
                at = raw.find(special, end)
        cut[bounds] = True
        cut[offsets] = True
        return np.flatnonzero(cut)

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first row, ids, where each row's ids end with a leading 0) for consecutive rows."""
        for chunk in chunks(texts):
            cuts = self._cuts(chunk.data, chunk.offsets)
            starts, ends = cuts[:-1], cuts[1:]
            keys, at, back = np.unique(piece_hashes(chunk.data, starts, ends), return_index=True, return_inverse=True)
            if len(self._index) > KEPT_FRAGMENTS:
                self._forget()
            places = np.fromiter((self._index.get(k, -1) for k in keys.tolist()), np.int64, len(keys))
            new = np.flatnonzero(places < 0)
            if len(new):
                raw = chunk.data.tobytes()
                fragments = [raw[s:e].decode() for s, e in zip(starts[at[new]].tolist(), ends[at[new]].tolist())]
                ids = [e.ids for e in self._library.encode_batch_fast(fragments, add_special_tokens=False)]
                offsets, _ = _flat(ids)
                places[new] = np.arange(len(new)) + len(self._index)
                self._index.update(zip(keys[new].tolist(), places[new].tolist()))
                self._ids = np.concatenate([self._ids, np.fromiter((i for x in ids for i in x), np.uint32, offsets[-1])])
                self._offsets = np.concatenate([self._offsets, self._offsets[-1] + offsets[1:]])
            ids, upto = _gather(self._ids, self._offsets, places[back])
            yield chunk.first, ids, upto[np.searchsorted(starts, chunk.offsets)]

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """The text of each row's ids; bytes that are no UTF-8 become replacement characters."""
        data, upto = _gather(self._token_bytes, self._token_offsets, ids.astype(np.int64))
        raw, bounds = data.tobytes(), upto[ends].tolist()
        return [raw[s:e].decode("utf-8", "replace") for s, e in zip(bounds, bounds[1:])]


@functools.lru_cache(maxsize=2)
def codec(vocabulary: str) -> ForcedBoundaryCodec:
    """One codec for each vocabulary and worker."""
    return ForcedBoundaryCodec(vocabulary)


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, ids) for each row of ``docs``; a null text has no ids."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(_read(tokenizer_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, ids, ends in codec(vocabulary.value).encode(batch.column("text")):
                rows = pa.LargeListArray.from_arrays(pa.array(ends), pa.array(ids.view(np.int32))).cast(pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(rows)), rows], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>")


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, text) for each row of ``encoded`` (doc_id, ids); null ids give an empty text."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(_read(tokenizer_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            ends = np.concatenate([[0], np.cumsum(np.asarray(lists.value_lengths().fill_null(0), np.int64))])
            texts = codec(vocabulary.value).decode(np.asarray(lists.flatten(), np.int64), ends)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, text string")


def round_trip_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): each text is encoded and decoded again in
    one task; ids are hashed as little-endian unsigned 32-bit integers, decoded text as UTF-8."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(_read(tokenizer_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = codec(vocabulary.value)
            for first, ids, ends in own.encode(batch.column("text")):
                raw, bounds = memoryview(ids.astype("<u4").tobytes()), (4 * ends).tolist()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(ends) - 1), pa.array(np.diff(ends)),
                     pa.array([hashlib.sha256(raw[s:e]).hexdigest() for s, e in zip(bounds, bounds[1:])], pa.string()),
                     pa.array([hashlib.sha256(t.encode()).hexdigest() for t in own.decode(ids, ends)], pa.string())],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
