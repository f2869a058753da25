"""Deterministic, gap-free row numbers without a single-partition sort.

A global ``row_number()`` moves every row through one task, and
``monotonically_increasing_id()`` alone leaves gaps that depend on the partitioning.
Here the rows are range-partitioned and sorted on the ordering columns, checkpointed
so that the sampled range bounds are fixed, and numbered as
``start + rows in earlier partitions + position in own partition``. Only one row per
partition (its count) is gathered and broadcast, so the broadcast is bounded by the
partition count, never by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir

_PID = "_ids_pid"
_POS = "_ids_pos"


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def assign_ids(
    df: DataFrame,
    order_by: Sequence[str | Column],
    start: int = 0,
    id_col: str = "id",
    num_partitions: int | None = None,
) -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` in ascending ``order_by``.

    The ordering must be total (a unique key) for the numbers to be reproducible.
    Strings order by code point, as Spark compares UTF-8 bytes.
    """
    checkpoint_dir(df.sparkSession)
    n = _partitions(df, num_partitions)
    ranged = (
        df.repartitionByRange(n, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"), F.min(_POS).alias("_p0"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PID, "_p0", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    numbered = ranged.join(F.broadcast(offsets), _PID).withColumn(
        id_col, (F.lit(int(start)) + F.col("_off") + (F.col(_POS) - F.col("_p0")) + F.lit(1)).cast("bigint")
    )
    return numbered.drop(_PID, _POS, "_p0", "_off")


def max_id(df: DataFrame, id_col: str = "id") -> int:
    """Greatest id of a table, 0 when it is empty."""
    return int(df.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("m")).first()["m"])
