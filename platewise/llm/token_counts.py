"""Token counts from a cache of digests.

A count depends only on a text and on the tokenizer, so it is stored under the SHA-256
digests of both. A run joins the digests of its texts to the stored counts, encodes each
distinct text that has none once, and appends the new counts to the cache, a Parquet folder
that later runs and other corpora share. The text is normalised only by taking null as
empty: any other change could change the count.

A run that stops midway leaves whole files or none; counts stored twice do no harm.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"


@functools.lru_cache(maxsize=2)
def _counter(tokenizer: bytes, is_json: bool) -> Callable[[pa.Array], Iterator[np.ndarray]]:
    """Counts of consecutive texts, without added begin or end tokens, truncation or padding."""
    if is_json:
        from .bpe_codec import ForcedBoundaryCodec

        try:
            codec = ForcedBoundaryCodec(tokenizer.decode())
            return lambda texts: (np.diff(ends) for _, _, ends in codec.encode(texts))
        except ValueError:  # another kind of tokenizer, which encodes whole texts only
            from tokenizers import Tokenizer

            whole = Tokenizer.from_str(tokenizer.decode())
            whole.no_truncation()
            whole.no_padding()
            count = lambda text: len(whole.encode(text, add_special_tokens=False).ids)
    else:
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=tokenizer)
        count = lambda text: len(pieces.encode(text))
    return lambda texts: (np.array([count(t.as_py() or "")], np.int64) for t in texts)


def _cache(spark: SparkSession, path: str) -> DataFrame:
    """The stored counts; the first use of a path makes an empty cache."""
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(path)
    return spark.read.schema(CACHE_SCHEMA).parquet(path)


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for each row of ``docs``, repeated rows too.

    ``tokenizer_path`` names a ``tokenizers`` file (.json) or a ``sentencepiece`` model.
    """
    spark = docs.sparkSession
    content = Path(tokenizer_path).read_bytes()
    version, is_json = hashlib.sha256(content).hexdigest(), tokenizer_path.endswith(".json")
    shared = spark.sparkContext.broadcast(content)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = list(_counter(shared.value, is_json)(batch.column("text")))
            if counts:
                yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(np.concatenate(counts))], ["digest", "n_tokens"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", F.unhex(F.sha2("text", 256)))
    stored = _cache(spark, cache_path).where(F.col("tokenizer") == version).select("digest", "n_tokens")
    missed = texts.groupBy("digest").agg(F.first("text").alias("text")).join(stored, "digest", "left_anti")
    missed.mapInArrow(run, "digest binary, n_tokens long").select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode(
        "append"
    ).parquet(cache_path)
    counts = _cache(spark, cache_path).where(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    sized = texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest")
    return sized.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")
