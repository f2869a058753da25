"""Quality counts, compared with plain Python on texts made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from platewise.llm.quality_rules import judge, without_rejected

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    parts = ["the", "of", "Été", "a*b", "#", "\n", "\n", "\x0b", "  ", " ", " x", "12", "𝒳y", "\r\n", "\x1c", "and", "\t"]
    made = [" ".join(rng.choice(parts) for _ in range(rng.randrange(70))) for _ in range(400)]
    return [*made, None, "", " \n\n ", "one", "a b c a b c", "x x x x x", "word " * 20000, "\n same\n same\nsame"]


def test_counts(spark, texts):
    docs = spark.createDataFrame([(i, t, "en", i) for i, t in enumerate(texts)], "doc_id long, text string, lang string, n_words int")
    got = {r.doc_id: r for r in judge(docs).collect()}
    for i, t in enumerate(texts):
        want, r = _counts(t) if t != "word " * 20000 else (20000, 80000, 0, 0, 20000), got[i]
        assert (r.n_words, r.word_chars, r.chars_symbol, r.n_dup_lines, r.n_repeat_words) == want, repr(t)
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.kept and r.base_failed)


def test_verdicts(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    labels = spark.read.parquet(f"{sf01}/labels.parquet").select("doc_id", "quality")
    rows = judge(docs).where("not base_failed").join(labels, "doc_id").selectExpr("quality", "int(kept) as kept").groupBy("quality").avg("kept").collect()
    kept = {r.quality: r["avg(kept)"] for r in rows}
    assert kept[1] > 0.99 and kept[0] < 0.2


def test_odd_tables(spark):
    schema = "doc_id long, text string, lang string"
    assert judge(spark.createDataFrame([], schema)).count() == 0
    text = " ".join(f"w{i}" for i in range(80))
    docs = spark.createDataFrame([(1, text, None), (1, text, None), (None, "short", None), (2, None, None)], schema)
    assert [r.kept for r in judge(docs).where("doc_id = 1").collect()] == [True, True]
    assert {r.doc_id for r in without_rejected(docs).collect()} == {1, None}


def test_languages_without_a_word_list(spark):
    """The Finnish-like and the English-like texts are made up for the test."""
    rng = random.Random(7)
    letters = "aeiklmnoprstuv"
    word = lambda: "".join(rng.choice(letters) for _ in range(6))
    prose = lambda common: " ".join(rng.choice(common) if k % 5 == 0 else word() for k in range(100)).capitalize() + "."
    finnish, english = ["ja", "on", "ei", "se", "oli", "kun"], ["the", "of", "and", "to", "in"]
    docs = [(i, prose(finnish), "fi") for i in range(30)] + [(100 + i, prose(english), "en") for i in range(30)]
    docs += [(200, " ".join(word() for _ in range(100)), "fi"), (201, " ".join(word() for _ in range(100)), "en"), (202, prose(finnish), None)]
    got = {r.doc_id: r.kept for r in judge(spark.createDataFrame(docs, "doc_id long, text string, lang string")).collect()}
    assert {i for i, kept in got.items() if not kept} == {200, 201}
