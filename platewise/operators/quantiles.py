"""Exact quantiles of groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ids import assign_ids


def group_quantiles(rows: DataFrame, keys: Sequence[str], value: str, shares: Mapping[str, float]) -> DataFrame:
    """``keys``, ``n`` and one double for each of ``shares`` (name to share, as in ``{"median": 0.5}``).

    The quantile of share ``p`` lies at place ``p * (n - 1)`` of the group's ascending values, between
    two neighbours in proportion. Rows without a value do not count. All rows are numbered in one
    order, and only the neighbours are picked by number, so no task holds a whole group.
    """
    keys = list(keys)
    placed = assign_ids(rows.select(*keys, F.col(value).alias("_value")).where("_value is not null"), [*keys, "_value"], id_col="_place")
    groups = placed.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min("_place").alias("_first"))
    asked = groups.select(*keys, "n", "_first", F.inline(F.array(*[
        F.struct(F.lit(name).alias("_name"), ((F.col("n") - 1) * F.lit(float(share))).alias("_at")) for name, share in shares.items()
    ])))
    below = F.col("_first") + F.floor("_at")
    sides = asked.select(
        *keys, "n", "_name", (F.col("_at") - F.floor("_at")).alias("_part"), F.explode(F.array(below, F.col("_first") + F.ceil("_at"))).alias("_place"))
    low, high = (lambda name, pick=pick: pick(F.when(F.col("_name") == name, F.col("_value"))) for pick in (F.min, F.max))
    part = lambda name: F.max(F.when(F.col("_name") == name, F.col("_part")))
    return sides.join(placed.select("_place", "_value"), "_place").groupBy(*keys, "n").agg(
        *[(low(name) + (high(name) - low(name)) * part(name)).cast("double").alias(name) for name in shares])
