"""Version handling: latest version per key, type 2 intervals, changed keys, lateness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import OPEN_END
from .ids import assign_ids



def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """One row per key: the values of its row with the greatest ``order_cols``.

    A grouped ``max`` over a struct led by the ordering columns: partial aggregation
    happens before the shuffle, so a key holding a large share of the rows is reduced
    on the map side instead of landing whole in one task.
    """
    keys, order_cols = list(keys), list(order_cols)
    values = [c for c in value_cols if c not in keys and c not in order_cols]
    best = F.max(F.struct(*[F.col(c) for c in order_cols + values])).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order_cols + values])


def one_row_per_version(df: DataFrame, key: str, ts: str, tiebreak: str, value_cols: Sequence[str]) -> DataFrame:
    """Rows with equal ``(key, ts)`` form one version, taken from the greatest ``tiebreak``."""
    return latest_per_key(df, [key, ts], [tiebreak], value_cols)


def type2_intervals(
    versions: DataFrame, key: str, start_col: str = "active_from", id_col: str = "id", id_start: int = 0
) -> DataFrame:
    """Number versions in ``(key, start)`` order and close each at the next start minus 1 s.

    The successor of version ``i`` is version ``i + 1`` when it has the same key, so the
    interval end comes from an equi-join on the unique id rather than a window over each
    key: a key with very many versions does not become one task.
    """
    numbered = assign_ids(versions, [key, start_col], start=id_start, id_col=id_col)
    successor = numbered.select(
        (F.col(id_col) - F.lit(1)).alias(id_col),
        F.col(key).alias("_next_key"),
        F.col(start_col).alias("_next_start"),
    )
    joined = numbered.join(successor, id_col, "left")
    active_to = F.when(
        F.col("_next_key") == F.col(key), F.col("_next_start") - F.expr("INTERVAL 1 SECOND")
    ).otherwise(F.lit(OPEN_END).cast("timestamp_ntz"))
    return joined.withColumn("active_to", active_to).drop("_next_key", "_next_start")


def keyed_versions(versions: DataFrame, key: str, start_col: str = "active_from") -> DataFrame:
    """Versions that carry their own key as ``id``: ``active_to`` is set for the open ones only.

    Tells versions apart without the sort that numbering needs.
    """
    last = versions.groupBy(F.col(key).alias("_key")).agg(F.max(start_col).alias("_last"))
    active_to = F.when(F.col(start_col).eqNullSafe(F.col("_last")), F.lit(OPEN_END).cast("timestamp_ntz"))
    return versions.join(last, F.col(key) == F.col("_key")).select(
        F.struct(key, start_col).alias("id"), *versions.columns, active_to.alias("active_to")
    )


def is_open(col: str = "active_to"):
    return F.col(col) == F.lit(OPEN_END).cast("timestamp_ntz")


def changed_key_history(staged: DataFrame, cursor: int, key: str = "object_id", id_col: str = "id") -> DataFrame:
    """Every staged row of each key that has a row after the cursor, older rows included."""
    changed = staged.where(F.col(id_col) > F.lit(cursor)).select(key).distinct()
    return staged.join(changed, key, "left_semi")


def greatest_before(df: DataFrame, order_col: str, value_col: str, out_col: str, block: int = 1 << 20) -> DataFrame:
    """For each row, the greatest ``value_col`` among rows with a smaller ``order_col``.

    ``order_col`` is an integer such as a staged id. Rows are cut into blocks of
    ``block`` consecutive ids, so a window inside one block holds at most ``block``
    rows; the maxima of earlier blocks come from a running max over one row per block.
    """
    b = F.floor(F.col(order_col) / F.lit(block)).cast("bigint")
    with_block = df.withColumn("_blk", b)
    in_block = Window.partitionBy("_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    with_local = with_block.withColumn("_local", F.max(value_col).over(in_block))
    block_max = with_block.groupBy("_blk").agg(F.max(value_col).alias("_bmax"))
    earlier = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = block_max.select("_blk", F.max("_bmax").over(earlier).alias("_prefix"))
    joined = with_local.join(prefix, "_blk", "left")
    return joined.withColumn(out_col, F.greatest(F.col("_local"), F.col("_prefix"))).drop("_blk", "_local", "_prefix")


def version_at(rows: DataFrame, versions: DataFrame, key: str, instant: str, start: str = "active_from") -> DataFrame:
    """``rows`` with ``start``, that of the latest version of their ``key`` at or before their ``instant``.

    Null if there is none. Versions and instants are numbered in one order, and the version before
    an instant is the greatest number of a version below it. So neither a key with very many rows
    nor one with very many versions has to fit into one task.
    """
    marks = versions.select(F.col(key).alias("_key"), F.col(start).alias("_at"), F.lit(0).alias("_asked")).union(
        rows.select(key, instant, F.lit(1))
    ).dropna().distinct()
    ordered = assign_ids(marks, ["_key", "_at", "_asked"], id_col="_place")
    placed = greatest_before(ordered.withColumn("_version", F.when(F.col("_asked") == 0, F.col("_place"))), "_place", "_version", "_last")
    known = ordered.where("_asked = 0").select(F.col("_place").alias("_last"), F.col("_key").alias("_same"), F.col("_at").alias(start))
    found = placed.where("_asked = 1").join(known, "_last").where("_key = _same").select(F.col("_key").alias(key), F.col("_at").alias(instant), start)
    return rows.join(found, [key, instant], "left")
