"""Language identification by the nearest of several centroids per language.

A text is a vector of hashed byte n-grams, weighted by TF-IDF and normalised. Documents of a
language differ in kind, so each language has several centroids, found by spherical k-means
on a bounded sample of labelled documents. A text gets the language of the centroid with
the greatest cosine. A text that is farther from it than nearly all of that centroid's own
documents is marked as rejected: its language may be none of the learned ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .byte_text import chunks, word_table
from .stored import least_hashed_of_each

TEXT_BYTES = word_table(bytes(b for b in range(128) if not chr(b).isalpha()))
SIZE, LENGTHS, ROWS = 1 << 12, (1, 2, 3), 256
UNDETERMINED = "und"


def _frequencies(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, damped n-gram counts of each text) for at most ``ROWS`` consecutive texts."""
    for chunk in chunks(texts):
        data = TEXT_BYTES[chunk.data].astype(np.uint32)
        for row in range(0, len(chunk), ROWS):
            offsets = chunk.offsets[row : row + ROWS + 1]
            own = data[offsets[0] : offsets[-1]]
            text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
            counts = np.zeros(SIZE * (len(offsets) - 1))
            for n in LENGTHS:
                if len(own) < n:
                    continue
                code = sum(own[k : len(own) - n + 1 + k] << np.uint32(8 * k) for k in range(n)) + np.uint32(n << 24)
                place = (code * np.uint32(2654435761)) >> np.uint32(20)
                whole = (text[: len(code)] == text[n - 1 :]) & (code != np.uint32((n << 24) + 32))
                counts += np.bincount((text[: len(code)] * SIZE + place)[whole], minlength=len(counts))
            yield chunk.first + row, np.log1p(counts).reshape(-1, SIZE).astype(np.float32)


def _normalised(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


def _clusters(vectors: np.ndarray, n: int, rng: np.random.Generator) -> np.ndarray:
    centres = vectors[rng.choice(len(vectors), min(n, len(vectors)), replace=False)]
    for _ in range(10):
        nearest = (vectors @ centres.T).argmax(axis=1)
        centres = _normalised(np.stack([vectors[nearest == c].mean(axis=0) if (nearest == c).any() else centres[c] for c in range(len(centres))]))
    return centres


@dataclass
class LanguageModel:
    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]  # of each centroid
    least: np.ndarray  # the smallest cosine that each centroid accepts

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The language, cosine and rejection of each text; those of a text without letters are
        undetermined, 0 and true."""
        nearest, cosine = np.zeros(len(texts), np.int64), np.zeros(len(texts))
        for row, counts in _frequencies(texts) if self.languages else ():
            near = _normalised(counts * self.idf) @ self.centroids.T
            nearest[row : row + len(near)], cosine[row : row + len(near)] = near.argmax(axis=1), near.max(axis=1)
        readable = np.array([any(map(str.isalpha, t.as_py() or "")) for t in texts], bool) & bool(self.languages)
        names = [self.languages[c] if r else UNDETERMINED for c, r in zip(nearest, readable)]
        cosine = np.where(readable, np.clip(cosine, 0, 1), 0)
        return names, cosine, ~readable | (cosine < self.least[nearest] if self.languages else True)


def train(labelled: DataFrame, sample_rows: int = 3000, centroids: int = 3, accepted: float = 0.99, seed: int = 0) -> LanguageModel:
    """A model from ``labelled`` (doc_id, text, lang): at most ``sample_rows`` documents in equal
    shares for each language, those whose ids have the least hashes. Rows without a language or text are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, counts in _frequencies(batch.column("text")):
                yield pa.RecordBatch.from_arrays([batch.column("lang").slice(row, len(counts)), pa.array([c.tobytes() for c in counts], pa.binary())], ["lang", "counts"])

    sample = least_hashed_of_each(labelled.select("doc_id", "lang", "text").where("lang is not null and text is not null"), "doc_id", "lang", sample_rows)
    table = sample.select("lang", "text").mapInArrow(run, "lang string, counts binary").toArrow()
    langs = np.array(table.column("lang").to_pylist(), object)
    counts = np.frombuffer(b"".join(table.column("counts").to_pylist()), np.float32).reshape(-1, SIZE)
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 0.1
    vectors, rng, found, names, least = _normalised(counts * idf), np.random.default_rng(seed), [], [], []
    for lang in sorted(set(langs)):
        own = vectors[langs == lang]
        centres = _clusters(own, centroids, rng)
        near = own @ centres.T
        for c in range(len(centres)):
            members = near[near.argmax(axis=1) == c, c]
            least.append(np.quantile(members, 1 - accepted) if len(members) else 0)
        found.append(centres)
        names += [lang] * len(centres)
    return LanguageModel(idf, np.concatenate(found) if found else np.empty((0, SIZE), np.float32), names, np.array(least))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, rejected) for each row of ``docs`` (doc_id, text)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, cosine, rejected = shared.value.predict(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(cosine), pa.array(rejected)], ["doc_id", "lang_pred", "score", "rejected"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double, rejected boolean")
