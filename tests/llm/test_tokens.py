"""Token ids and counts, compared with the tokenizer libraries on texts made up for the test."""

from __future__ import annotations

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from platewise.llm.bpe_codec import decode, encode, round_trip_digests
from platewise.llm.token_counts import count_tokens

PARTS = ["a", "b", " ", "  ", "\n", "\t", "'s", "'", "'re", "é", "ñ", "ß", "1", "23", ".", "!", "漢", "😀", "<|endoftext|>", "<|endo",
         "　", " ", "\x00", "\x1c", "\x7f", "É", "Ω", "ll", "\u0085", "́", "\r\n"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    made = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(20))) for _ in range(3000)]
    # Two long words that are each other with two letters exchanged, regular enough to share simple hashes.
    regular = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    return [*made, regular, regular.translate({97: 98, 98: 97}), "x" * 5000 + " y" * 5000, "", None, "same text", "same text"]


def _path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_ids_and_texts(spark, texts):
    path = _path("byte_bpe_50k.json")
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, ids long")
    ids = encode(docs, path)
    library = Tokenizer.from_file(path)
    want = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}
    assert {r.doc_id: r.ids for r in ids.collect()} == want
    assert {r.doc_id: r.text for r in decode(ids, path).collect()} == {i: t or "" for i, t in enumerate(texts)}
    assert {r.doc_id: r.n_tokens for r in round_trip_digests(docs, path).collect()} == {i: len(x) for i, x in want.items()}


def test_decoding_broken_characters(spark):
    library = Tokenizer.from_file(_path("byte_bpe_50k.json"))
    ids = library.encode("漢字", add_special_tokens=False).ids
    encoded = spark.createDataFrame([(1, ids[:1]), (2, None), (3, ids[1:])], "doc_id long, ids array<int>")
    got = {r.doc_id: r.text for r in decode(encoded, _path("byte_bpe_50k.json")).collect()}
    assert got == {1: library.decode(ids[:1], skip_special_tokens=False), 2: "", 3: library.decode(ids[1:], skip_special_tokens=False)}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_and_cache(spark, texts, tmp_path, name):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    cache = str(tmp_path / "counts")
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, _path(name), cache).collect()}
    if name.endswith(".json"):
        library = Tokenizer.from_file(_path(name))
        library.no_truncation()
        count = lambda t: len(library.encode(t, add_special_tokens=False).ids)
    else:
        pieces = SentencePieceProcessor(model_file=_path(name))
        count = lambda t: len(pieces.encode(t))
    assert got == {i: (len((t or "").encode()), count(t or "")) for i, t in enumerate(texts)}
    stored = spark.read.parquet(cache).count()
    assert stored == len({t or "" for t in texts})
    assert count_tokens(docs, _path(name), cache).count() == len(texts)
    assert spark.read.parquet(cache).count() == stored, "a second run encodes nothing"


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    path = _path("byte_bpe_50k.json")
    assert encode(none, path).count() == round_trip_digests(none, path).count() == count_tokens(none, path, str(tmp_path / "c")).count() == 0
