"""Results written between steps, and bounded samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_work_folder


def stored(found: DataFrame) -> DataFrame:
    """The rows as a written table in the shared work folder.

    Later steps read them instead of computing them again, also after executors are lost. The
    table's size is known before a join with it is planned: Spark sends a small one to every
    task and shuffles both sides of a large one.
    """
    folder = new_work_folder(found.sparkSession, "stored")
    found.write.parquet(folder)
    return found.sparkSession.read.schema(found.schema).parquet(folder)


def least_hashed_of_each(rows: DataFrame, key: str, group: str, n: int) -> DataFrame:
    """About ``n`` of the rows in all, in equal shares for each ``group`` (null apart): those whose ``key`` has the least hashes.

    Meant for groups that are few, such as languages. Every group gets at least one row. All rows
    are compared by their hashes alone, so that long columns are read but never shuffled, except
    those of the chosen rows.
    """
    hashed = rows.withColumn("order", F.xxhash64(key))
    share = max(1, n // max(1, rows.select(group).distinct().count()))
    # Each task passes on only as many rows of a group as can be chosen.
    place = F.row_number().over(Window.partitionBy(group).orderBy("order"))
    chosen = hashed.select(group, "order").withColumn("place", place).where(F.col("place") <= share)
    last = stored(chosen.groupBy(F.col(group).alias("of")).agg(F.max("order").alias("last")))
    found = hashed.join(last, F.col(group).eqNullSafe(F.col("of"))).where(F.col("order") <= F.col("last"))
    return found.drop("of", "last").orderBy("order", group).limit(share * max(1, last.count()))
