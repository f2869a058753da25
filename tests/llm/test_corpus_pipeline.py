"""The whole preparation of a corpus, over the smallest tables and documents made up for the test."""

from __future__ import annotations

import os

import corpus_pipeline
from platewise.llm.bpe_codec import decode

NOTICE = "Archived copy number {} of the town library, kept for readers"


def test_pipeline(spark, sf001, tmp_path):
    read = lambda name: spark.read.parquet(f"{sf001}/{name}.parquet")
    docs, passages = read("documents"), [r.text for r in read("benchmark").collect()]
    good = {r.doc_id for r in read("labels").where("quality = 1 and toxic = 0").collect()}
    rows = docs.collect()
    texts = [r.text for r in rows]
    usual = [r for r in rows if r.doc_id in good and 800 < len(r.text or "") < 6000 and texts.count(r.text) == 1]
    assert len(usual) >= 40
    copied, noticed, leaked = usual[:5], usual[5:30], usual[30:35]
    made = [(10**6 + r.doc_id, r.text) for r in copied]
    made += [(3 * 10**6, "### ||| $$$ <<< " * 200), (3 * 10**6 + 1, ""), (3 * 10**6 + 2, None)]
    changed = {r.doc_id: f"{r.text}\n{NOTICE.format(n)}" for n, r in enumerate(noticed)}
    changed |= {r.doc_id: f"{r.text}\n{passage}" for r, passage in zip(leaked, sorted(passages, key=len)[-5:])}
    table = [(r.doc_id, changed.get(r.doc_id, r.text), r.lang, r.source, r.n_chars) for r in rows]
    table += [(i, text, "en", "made", len(text or "")) for i, text in made]
    spark.createDataFrame(table, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    read("benchmark").write.parquet(f"{tmp_path}/benchmark.parquet")

    result = corpus_pipeline.run(spark, str(tmp_path))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    kept = {r.doc_id: r.text for r in decode(result, path).collect()}
    assert result.count() == len(kept)
    assert not ({i for i, _ in made} | {r.doc_id for r in leaked}) & set(kept)
    known = {r.doc_id: r.text for r in rows}
    stay = [r for r in usual if r.doc_id in kept]
    assert len(stay) >= 0.8 * (len(usual) - len(leaked)) and any(r.doc_id in kept for r in copied) and any(r.doc_id in kept for r in noticed)
    for r in stay:
        assert "Archived copy number" not in kept[r.doc_id]
        assert set(kept[r.doc_id].split("\n")) <= set(known[r.doc_id].split("\n"))
