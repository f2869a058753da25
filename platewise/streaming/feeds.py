"""Structured Streaming over the raw feeds.

Each feed is read as a file stream with its declared schema and processed with
``foreachBatch``: every micro-batch writes its rows to a folder named after the batch
id, overwriting it, so a batch replayed after a restart replaces its own output and no
row is staged twice. Progress lives in the query's checkpoint, so a restart resumes
after the last committed batch. ``trigger(availableNow=True)`` processes everything
present and stops.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import SOURCE_TABLES
from ..sources.tables import Feeds, table_path


def union_schema() -> T.StructType:
    """Every column of every raw feed, plus ``table_name``: the tagged-row layout."""
    fields = [T.StructField("table_name", T.StringType(), True)]
    seen = {"table_name"}
    for schema in SOURCE_TABLES.values():
        for f in schema.fields:
            if f.name not in seen:
                seen.add(f.name)
                fields.append(T.StructField(f.name, f.dataType, True))
    return T.StructType(fields)


def feed_stream(spark: SparkSession, source_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """One raw feed as a file stream: ``<name>.parquet`` may be one file or a folder to which files are added."""
    reader = spark.readStream.schema(SOURCE_TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Only a path that is a pattern may be a file as well as a folder.
    return reader.parquet(table_path(source_dir, f"{{{name}}}"))


def _as_union(df: DataFrame, name: str) -> DataFrame:
    present = set(df.columns)
    cols = [F.lit(name).alias("table_name")]
    for f in union_schema().fields[1:]:
        cols.append((F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def union_stream(spark: SparkSession, source_dir: str, names: Sequence[str], files_per_batch: int | None = None) -> DataFrame:
    """Several feeds as one stream of tagged rows, so one query sees them all in order."""
    parts = [_as_union(feed_stream(spark, source_dir, n, files_per_batch), n) for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_available_now(stream: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None]) -> None:
    """Process all input available now in micro-batches, then stop."""
    query = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def write_batch(df: DataFrame, folder: str, epoch: int) -> None:
    """Write one micro-batch's rows under ``folder/batch=<epoch>``, replacing a replay."""
    df.write.mode("overwrite").parquet(f"{folder}/batch={epoch}")


def read_batches(spark: SparkSession, folder: str, schema) -> DataFrame:
    """All micro-batches written so far under ``folder``."""
    try:
        return spark.read.schema(schema).parquet(folder)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def staged_union_to_feeds(spark: SparkSession, rows: DataFrame) -> Feeds:
    """Split tagged rows back into the raw feeds they came from."""
    feeds = {}
    for name, schema in SOURCE_TABLES.items():
        part = rows.where(F.col("table_name") == F.lit(name)).select(*[c.name for c in schema.fields])
        feeds[name] = part
    return Feeds(**feeds)
