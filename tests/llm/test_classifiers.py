"""Held-out accuracy of the toxicity and language models, and their defined results for odd rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from platewise.llm import jobs, language_id, toxicity


def test_toxicity_held_out(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scored = jobs.document_toxicity(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    counts = {(r.label, r.predicted): r["count"] for r in scored.where("held_out").join(labels, "doc_id").groupBy("label", "predicted").count().collect()}
    print(counts)
    assert counts[1, 1] / (counts[1, 1] + counts.get((1, 0), 0)) > 0.85
    assert counts[1, 1] / (counts[1, 1] + counts.get((0, 1), 0)) > 0.85


def test_language_held_out(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    right = jobs.document_languages(spark, folder).where("held_out").join(docs, "doc_id").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int")).alias("share"), F.avg(F.col("rejected").cast("int")).alias("rejected")).first()
    print(right)
    assert right.share > 0.97 and right.rejected < 0.1


def test_odd_rows(spark):
    rows = [(1, None, "en", 1), (2, "", None, 0), (3, "12 !?", "en", None), (4, "good word", "en", 0), (5, "bad word", "en", 1), (5, "bad word", "en", 1), (None, "a", "fr", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    for known in (docs, docs.limit(0), docs.where("toxic = 0")):
        scores = toxicity.score(docs, toxicity.train(known, known)).collect()
        assert len(scores) == len(rows) and all(0 <= r.score <= 1 for r in scores)
        found = {r.doc_id: r.lang_pred for r in language_id.identify(docs, language_id.train(known)).collect()}
        assert found[1] == found[2] == found[3] == "und" and (found[4] == "und") == (known.count() == 0)
    assert toxicity.score(docs.limit(0), toxicity.train(docs, docs)).count() == 0


def test_toxicity_learns_from_every_labelled_text(spark):
    # Texts made up for the test: 2000 toxic words, each in two of 4000 toxic texts.
    words = ["zl" + "".join(chr(97 + i // 26**k % 26) for k in range(3)) + "orp" for i in range(2000)]
    texts = [(i, f"plain words {words[i % 2000]}", "en", 1) for i in range(4000)] + [(4000 + i, "plain words again", "en", 0) for i in range(4000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string, toxic int")
    _, features, _ = next(toxicity._features(pa.array([" ".join(words)])))
    learned = toxicity.train(docs, docs).embeddings[features[:, 0], 0] > 0.05
    assert learned.mean() > 0.99  # a few may share their embedding with a clean word


def test_toxicity_threshold_counts_every_text():
    texts, toxic = np.zeros(1000), np.zeros(1000)
    texts[[100, 400, 700]], toxic[[400, 700]] = [5000, 10, 10], [9, 10]
    assert toxicity._best_threshold(texts, toxic) == (400 + 101) / 2000


def test_rare_languages_are_learned(spark):
    rows = [(i, f"common words again {i}", "en") for i in range(900)] + [(1000 + i, "žluťoučký kůň", "cs") for i in range(3)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample_rows=40)
    assert set(model.languages) == {"cs", "en"}
