"""The corpus jobs: each takes a session and the folder of tables, and returns its result."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_folder
from . import bpe_codec, decontamination, language_id, line_templates, main_text, manifest, quality_rules, repeated_spans, simhash_dedup, token_counts, toxicity, url_filter, vector_codes
from .stored import stored

CONTEXT_TOKENS = 1024
URL_RULES = [
    url_filter.Rule("net", "/", "block"), url_filter.Rule("example.net", "/en/", "allow"),
    url_filter.Rule("example.com", "/de/", "block"), url_filter.Rule("org", "/fr/", "allow"),
]
#: A host with one of these as a part of its name is taken as an unwanted site when the URL trees are trained.
UNWANTED_NAMES = ["ads", "adult", "bets", "casino", "pills", "spam"]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def byte_bpe_path(folder: str | None = None) -> str:
    """The vocabulary file of the byte-level jobs, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without the lines that recur across documents, and how many these are."""
    return line_templates.without_recurring_lines(_table(spark, folder, "documents")).select("doc_id", "text", "dropped_lines")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the least id among its near duplicates."""
    found = simhash_dedup.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def _fold(parts: int, held_out: int) -> Column:
    """Whether a document is kept from training: its id, as text, decides."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == held_out, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity score, from a model trained on three of four folds."""
    docs = _table(spark, folder, "documents")
    model = toxicity.train(docs, _table(spark, folder, "labels").where(~_fold(4, 2)))
    return toxicity.score(docs, model).select(
        "doc_id", _fold(4, 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "toxic"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, from centroids learned on two of three folds."""
    docs = _table(spark, folder, "documents")
    return language_id.identify(docs, language_id.train(docs.where(~_fold(3, 1)))).select(
        "doc_id", _fold(3, 1).alias("held_out"), "lang_pred", "score", "rejected"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of how many items."""
    found = decontamination.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    return bpe_codec.round_trip_digests(_table(spark, folder, "documents"), byte_bpe_path())


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to crawl each page: by rule, else by trees that learn from hosts with telling names."""
    pages = _table(spark, folder, "pages")
    host, _ = url_filter.host_and_path(F.col("url"))
    telling = host.rlike(rf"(^|[.-])({'|'.join(UNWANTED_NAMES)})([.-]|$)")
    return url_filter.judge(pages, URL_RULES, url_filter.train(pages.select("url", telling.cast("int").alias("bad"))))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality counts and whether the quality rules keep it."""
    return quality_rules.judge(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", F.col("chars_symbol").alias("n_symbols"), "n_dup_lines", "n_repeat_words",
        "character_distance", "word_distance", "base_failed", "kept",
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's size in bytes and tokens, and whether it exceeds one context."""
    counted = token_counts.count_tokens(_table(spark, folder, "documents"), byte_bpe_path(), new_work_folder(spark, "token-counts"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without the 200-byte strings that occur anywhere else."""
    cut = repeated_spans.without_repeated_spans(_table(spark, folder, "documents"), length=200, keep_first=False)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def vector_compression(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's code, its error and that of all embeddings with its label, and a digest of the codebooks."""
    coding = vector_codes.compress(_table(spark, folder, "embeddings"), keep=["label"])
    coded = coding.vectors
    totals = stored(coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error")))
    digits = F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0")))
    books = hashlib.sha256(",".join(map(str, coding.codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(totals, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", F.array_join(digits, "").alias("code"), "error", "label_error", F.lit(books).alias("codebooks_sha256")
    )


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in the Merkle manifest, and whether a copy of the table still agrees with it.

    The copy to be checked has lost the line breaks of about half of the documents.
    """
    docs = _table(spark, folder, "documents")
    values = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    harmed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    copied = F.when(harmed, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "source", manifest.leaf([*values, F.col("text")]).alias("leaf"), manifest.leaf([*values, copied]).alias("copy"))
    siblings = F.array_join(F.transform("proof", lambda level: F.concat(level["before"], level["after"])), "")
    return manifest.build(leaves, "source", "doc_id", "leaf").withColumn("folded_root", manifest.fold(F.col("copy"), F.col("proof"))).select(
        "doc_id", "leaf", "subroot", "root", manifest.digest(siblings).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page and its length in characters."""
    return main_text.extract(_table(spark, folder, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
