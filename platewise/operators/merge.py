"""Keyed merges that keep surrogate ids: upsert and insert-only.

Both return a new snapshot DataFrame; the caller writes it to a new folder and never
over its input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ids import assign_ids, max_id


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str], id_col: str = "id") -> DataFrame:
    """Rows of ``updates`` replace target rows with the same key and keep their id.

    New keys are numbered after the target's greatest id, in ascending key order; target
    rows whose key is not updated stay as they are. ``updates`` must not carry ``id_col``.
    """
    keys = list(keys)
    cols = [c for c in target.columns]
    known = target.select(*keys, id_col)
    matched = updates.join(known, keys, "left")
    kept_ids = matched.where(F.col(id_col).isNotNull())
    fresh = matched.where(F.col(id_col).isNull()).drop(id_col)
    fresh = assign_ids(fresh, keys, start=max_id(target, id_col), id_col=id_col)
    untouched = target.join(updates.select(*keys), keys, "left_anti")
    return untouched.select(*cols).unionByName(kept_ids.select(*cols)).unionByName(fresh.select(*cols))


def insert_only(target: DataFrame, rows: DataFrame, keys: Sequence[str], id_col: str = "id") -> DataFrame:
    """Append rows whose key is not in the target yet; known rows never change."""
    keys = list(keys)
    cols = list(target.columns)
    fresh = rows.join(target.select(*keys), keys, "left_anti")
    fresh = assign_ids(fresh, keys, start=max_id(target, id_col), id_col=id_col)
    return target.unionByName(fresh.select(*cols))
