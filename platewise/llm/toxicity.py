"""Toxicity scores from a small convolutional text classifier.

A word is the sum of three hashed embeddings: of the whole word and of its first letters, so
that inflected forms share most of theirs. Filters of several widths slide over the words,
each filter's greatest response over the whole text is kept, and a logistic layer turns
these into a score. Embeddings start from how much oftener a feature stands in toxic documents.
Then the network is trained by gradient descent: in each pass every labelled text adds its
gradient, Spark sums them, and the model takes one step. Every language also gets a threshold of
its own for the verdict, from the scores of all labelled texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .byte_text import byte_codes, chunks, mix, prefix_hash, span_hash, split_words, word_table
from .stored import stored

LETTERS = word_table(bytes(b for b in range(128) if not chr(b).isalpha()))
BUCKETS, SIZE, FILTERS, WIDTHS, PREFIXES = 1 << 17, 8, 4, (1, 2, 3), (4, 5)
#: Thresholds are told apart to this part of a score.
STEPS = 1000
#: Size of the table of bits, 64 in each row, that tells most unlabelled documents from labelled ones.
FILTER_WORDS = 1 << 19


def _features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, embedding buckets of each word, first word of each text with the end) in pieces."""
    for chunk in chunks(texts):
        words = split_words(chunk, LETTERS)
        sums = prefix_hash(byte_codes(words.data))
        ends = [words.ends, *(np.minimum(words.ends, words.starts + n) for n in PREFIXES)]
        hashes = [mix(span_hash(sums, words.starts, e) + np.uint64(i)) for i, e in enumerate(ends)]
        yield chunk.first, (np.stack(hashes, 1) % np.uint64(BUCKETS)).astype(np.int64), words.first


@dataclass
class ToxicityModel:
    embeddings: np.ndarray
    filters: list[np.ndarray]  # for each width: (width, SIZE, FILTERS)
    weights: np.ndarray
    bias: np.ndarray  # one number
    thresholds: dict[str | None, float]

    def parameters(self) -> list[np.ndarray]:
        return [self.embeddings, *self.filters, self.weights, self.bias]

    def responses(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each filter's greatest response over each text, at least 0, and for each width the
        responses at every word from which a whole window fits its text (elsewhere 0)."""
        x = sum(self.embeddings[words[:, i]] for i in range(words.shape[1]))
        left = np.repeat(first[1:], np.diff(first)) - np.arange(len(words))
        full = np.flatnonzero(np.diff(first))
        pooled, found = np.zeros((len(first) - 1, len(self.weights))), []
        for k, f in enumerate(self.filters):
            response = np.zeros((len(words), FILTERS), np.float32)
            fits = len(words) - len(f) + 1
            if fits > 0:
                response[:fits] = sum(x[j : fits + j] @ f[j] for j in range(len(f)))
            response[left < len(f)] = 0
            if len(full):
                pooled[full, k * FILTERS : (k + 1) * FILTERS] = np.maximum(0, np.maximum.reduceat(response, first[full]))
            found.append(response)
        return pooled, found

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(pooled @ self.weights + self.bias[0])))

    def scores(self, texts: pa.Array) -> np.ndarray:
        """A score from 0 to 1 for each text; a text without words has that of no response at all."""
        out = np.zeros(len(texts))
        for row, words, first in _features(texts):
            out[row : row + len(first) - 1] = self.probabilities(self.responses(words, first)[0])
        return out

    def add_gradient(self, sums: list[np.ndarray], words: np.ndarray, first: np.ndarray, toxic: np.ndarray) -> None:
        """Add the texts' gradients to ``sums``, one array for each of ``parameters``. Only the strongest windows carry one."""
        pooled, responses = self.responses(words, first)
        error = self.probabilities(pooled) - toxic
        embeddings, filters, weights, bias = sums[0].reshape(-1), sums[1:-2], sums[-2], sums[-1]
        weights += error @ pooled
        bias += error.sum()
        into = error[:, None] * self.weights * (pooled > 0)
        text_of = np.repeat(np.arange(len(first) - 1), np.diff(first))
        for k, f in enumerate(self.filters):
            strongest = (responses[k] > 0) & (responses[k] == pooled[text_of, k * FILTERS : (k + 1) * FILTERS])
            for c in range(FILTERS):
                at = np.flatnonzero(strongest[:, c])
                text, once = np.unique(text_of[at], return_index=True)
                window, g = words[at[once][:, None] + np.arange(len(f))], into[text, k * FILTERS + c]
                filters[k][:, :, c] += np.einsum("m,mws->ws", g, self.embeddings[window].sum(axis=2))
                steps = np.broadcast_to((g[:, None, None] * f[None, :, :, c])[:, :, None, :], (*window.shape, SIZE))
                np.add.at(embeddings, (window[..., None] * SIZE + np.arange(SIZE)).ravel(), steps.ravel())


def _summed(known: DataFrame, add: Callable[[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray], None], shapes: list[tuple[int, ...]]) -> list[np.ndarray]:
    """Arrays of these shapes to which ``add`` has added every text of ``known`` (text, toxic).

    Each task sums its own texts; the tasks' sums are added in a tree, so that the driver gets few.
    """
    sizes = [int(np.prod(shape)) for shape in shapes]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat = np.zeros(sum(sizes))
        sums = [part.reshape(shape) for part, shape in zip(np.split(flat, np.cumsum(sizes)[:-1]), shapes)]
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(bool)
            for row, words, first in _features(batch.column("text")):
                add(sums, words, first, toxic[row : row + len(first) - 1])
        yield pa.RecordBatch.from_arrays([pa.array([flat.astype(np.float32).tobytes()], pa.binary())], ["sums"])

    parts = known.select("text", "toxic").mapInArrow(run, "sums binary").rdd.map(lambda row: np.frombuffer(row.sums, np.float32))
    total = np.zeros(sum(sizes)) + parts.treeAggregate(0.0, np.add, np.add, depth=3)
    return [part.reshape(shape) for part, shape in zip(np.split(total, np.cumsum(sizes)[:-1]), shapes)]


def _count(sums: list[np.ndarray], words: np.ndarray, first: np.ndarray, toxic: np.ndarray) -> None:
    """Count the texts of each class, and for each feature those that have it."""
    seen, texts = sums
    pairs = np.unique(np.repeat(np.arange(len(toxic)), np.diff(first))[:, None] * BUCKETS + words)
    for label in (0, 1):
        seen[label] += np.bincount(pairs[toxic[pairs // BUCKETS] == label] % BUCKETS, minlength=BUCKETS)
        texts[label] += np.count_nonzero(toxic == label)


def _initial(seen: np.ndarray, texts: np.ndarray, rng: np.random.Generator) -> ToxicityModel:
    odds = np.log((seen[1] + 5) / (texts[1] + 10)) - np.log((seen[0] + 5) / (texts[0] + 10))
    embeddings = rng.normal(0, 0.01, (BUCKETS, SIZE)).astype(np.float32)
    embeddings[:, 0] += np.where(seen.sum(axis=0) > 0, odds - np.log((texts[0] + 10) / (texts[1] + 10)), 0) / 3
    filters = [rng.normal(0, 0.1, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
    for f in filters:
        f[:, 0] = 1 / len(f)
    return ToxicityModel(embeddings, filters, np.full(len(WIDTHS) * FILTERS, 0.3), np.array([-3.0]), {})


def _descend(model: ToxicityModel, known: DataFrame, texts: int, passes: int, rate: float) -> None:
    """Gradient descent with Adam's step sizes, one step for each pass over ``known``."""
    parameters = model.parameters()
    mean, square = ([np.zeros(p.shape) for p in parameters] for _ in range(2))
    for step in range(1, passes + 1):
        shared = known.sparkSession.sparkContext.broadcast(model)
        sums = _summed(known, lambda *args: shared.value.add_gradient(*args), [p.shape for p in parameters])
        shared.unpersist()
        for p, total, m, v in zip(parameters, sums, mean, square):
            gradient = total / texts
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            p -= (rate * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-4)).astype(p.dtype)


def _best_threshold(texts: np.ndarray, toxic: np.ndarray) -> float:
    """The middle of the gap before the score from which on F1 is greatest, from the number of texts with each score."""
    f1 = 2 * np.cumsum(toxic[::-1]) / (np.cumsum(texts[::-1]) + toxic.sum())
    at = len(texts) - 1 - int(np.argmax(f1))
    below = np.flatnonzero(texts[:at])
    return float(at + (below[-1] + 1 if len(below) else 0)) / 2 / len(texts)


def _thresholds(model: ToxicityModel, known: DataFrame) -> dict[str | None, float]:
    """Each language's threshold, and under None the common one; none where a class is missing."""
    shared = known.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = np.minimum(shared.value.scores(batch.column("text")) * STEPS, STEPS - 1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("toxic"), pa.array(step)], ["lang", "toxic", "step"])

    scored = known.select("text", "lang", "toxic").mapInArrow(run, "lang string, toxic boolean, step int")
    counts: dict[str | None, np.ndarray] = {None: np.zeros((2, STEPS))}
    for row in scored.groupBy("lang", "toxic", "step").count().collect():
        for lang in {None, row.lang}:
            counts.setdefault(lang, np.zeros((2, STEPS)))[int(row.toxic), row.step] += row["count"]
    return {lang: _best_threshold(n.sum(axis=0), n[1]) for lang, n in counts.items() if n.any(axis=1).all()}


def _maybe_named(docs: DataFrame, named: DataFrame) -> DataFrame:
    """``docs`` without most rows whose id is not in ``named``, so that few other texts are shuffled in a join.

    Every id sets one of a fixed number of bits. However many ids there are, this table of bits
    is small enough for every task.
    """
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(64 * FILTER_WORDS))
    word, bit = F.floor(place / 64).cast("int"), F.pmod(place, F.lit(64)).cast("int")
    bits = named.select(word.alias("word"), F.expr("1L").alias("one"), bit.alias("bit")).groupBy("word").agg(F.bit_or(F.expr("shiftleft(one, bit)")).alias("bits"))
    found = docs.withColumns({"word": word, "bit": bit}).join(F.broadcast(bits), "word")
    return found.where(F.getbit("bits", F.col("bit")) == 1).select(*docs.columns)


def train(docs: DataFrame, labels: DataFrame, passes: int = 10, rate: float = 0.1, seed: int = 0) -> ToxicityModel:
    """A model from all documents (doc_id, text, lang) that ``labels`` (doc_id, toxic) names.

    Null labels are left out; without both classes every text scores about the share of toxic
    ones. The labelled texts are stored once, so that no pass joins them with their labels again.
    """
    named = labels.select("doc_id", F.col("toxic").cast("boolean").alias("toxic")).where("toxic is not null")
    texts_named = _maybe_named(docs.select("doc_id", "text", "lang"), named)
    known = stored(texts_named.join(named.hint("shuffle_hash"), "doc_id").select("text", "lang", "toxic"))
    seen, texts = _summed(known, _count, [(2, BUCKETS), (2,)])
    model = _initial(seen, texts, np.random.default_rng(seed))
    if texts.all():
        _descend(model, known, texts.sum(), passes, rate)
        model.thresholds = _thresholds(model, known)
    else:
        model.weights[:] = 0
        model.bias[:] = np.log((texts[1] + 0.5) / (texts[0] + 0.5))
    return model


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score, toxic) for each row of ``docs`` (doc_id, text, lang). The score comes from the
    text alone; ``toxic`` compares it with the language's threshold, or with the common one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limits = shared.value.thresholds
        for batch in batches:
            scores = shared.value.scores(batch.column("text"))
            least = [limits.get(lang, limits.get(None, 0.5)) for lang in batch.column("lang").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores), pa.array(scores >= np.array(least, float))], ["doc_id", "score", "toxic"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", "lang").mapInArrow(run, f"doc_id {kind}, score double, toxic boolean")
