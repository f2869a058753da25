"""Decoded views of the staged feeds: typed rows, latest versions, unnested arrays."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions.payloads import decode_columns, decode_strict_json, to_decimal, to_int
from ..operators.versions import latest_per_key
from ..sources.tables import Feeds

BONUS_TRANSACTION = "bonus_transaction"


def decoded(df: DataFrame, table: str, fields: T.StructType | None = None) -> DataFrame:
    """Every staged row with ``p_form``, ``p_json`` and the parsed payload ``p``. Rows that have ``p`` stay as they are."""
    return df if "p" in df.columns else decode_columns(df, "object_value", fields or schemas.PAYLOAD_SCHEMAS[table])


def decodable(df: DataFrame, table: str) -> DataFrame:
    """Staged rows whose payload decodes, with the payload as the struct ``p``."""
    cols = [c for c in df.columns if c not in ("object_value", "p")]
    return decoded(df, table).where(F.col("p").isNotNull()).select(*cols, "p")


def latest_versions(df: DataFrame, table: str) -> DataFrame:
    """Each key's decodable row with the greatest ``(update_ts, id)``."""
    return latest_per_key(decodable(df, table), ["object_id"], ["update_ts", "id"], ["p"])


def decoded_events(outbox: DataFrame, fields: T.StructType = schemas.BONUS_TRANSACTION) -> DataFrame:
    """Every event with its parsed text ``p``, null if that is not JSON. Events that have ``p`` stay as they are."""
    return outbox if "p" in outbox.columns else decode_strict_json(outbox, "event_value", fields)


def bonus_events(outbox: DataFrame) -> DataFrame:
    """``bonus_transaction`` events whose text parses as JSON, payload as ``p``."""
    tx = outbox.where(F.col("event_type") == F.lit(BONUS_TRANSACTION))
    return decoded_events(tx).where(F.col("p").isNotNull()).select("id", "event_ts", "p")


def parsed_once(feeds: Feeds, folder: str) -> Feeds:
    """The feeds with the fields that a load keeps as ``p`` in place of the payload text, kept in ``folder`` for all that read them."""
    def kept(name: str) -> DataFrame:
        rows, fields = feeds.get(name), schemas.LOADED_FIELDS[name]
        parsed = decoded_events(rows, fields) if name == "bonus_outbox" else decoded(rows, name, fields)
        parsed = parsed.select(*[c for c in rows.columns if c not in ("object_value", "event_value")], "p")
        parsed.write.parquet(f"{folder}/{name}")
        return rows.sparkSession.read.schema(parsed.schema).parquet(f"{folder}/{name}")

    return replace(feeds, **{name: kept(name) for name in (*schemas.PAYLOAD_SCHEMAS, "bonus_outbox")})


def order_items(orders: DataFrame) -> DataFrame:
    """Unnest ``p.order_items`` into one row per item, siblings kept together."""
    exploded = orders.select(
        *[c for c in orders.columns if c != "p"],
        F.posexplode(F.col("p.order_items")).alias("_pos", "_it"),
    )
    return exploded.select(
        *[c for c in orders.columns if c != "p"],
        (F.col("_pos") + 1).cast("int").alias("item_pos"),
        F.col("_it.id").alias("product_id"),
        F.col("_it.name").alias("product_name"),
        to_decimal(F.col("_it.price"), schemas.WIDE).alias("price"),
        to_int(F.col("_it.quantity")).alias("quantity"),
    )


def menu_items(restaurants: DataFrame) -> DataFrame:
    """Unnest ``p.menu`` into one row per menu entry."""
    keep = [c for c in restaurants.columns if c != "p"]
    exploded = restaurants.select(*keep, F.posexplode(F.col("p.menu")).alias("_pos", "_it"))
    return exploded.select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias("item_pos"),
        F.col("_it._id").alias("product_id"),
        F.col("_it.name").alias("product_name"),
        F.col("_it.category").alias("category"),
        to_decimal(F.col("_it.price"), schemas.WIDE).alias("price"),
    )


def bonus_lines(events: DataFrame) -> DataFrame:
    """Unnest ``p.product_payments`` of bonus events into one row per line."""
    exploded = events.select(
        "id", "event_ts", F.col("p.user_id").alias("_uid"), F.col("p.order_id").alias("order_id"),
        F.posexplode(F.col("p.product_payments")).alias("_pos", "_ln"),
    )
    return exploded.select(
        F.col("id").alias("event_id"),
        "event_ts",
        F.trim(F.col("_uid")).try_cast("bigint").alias("user_id"),
        "order_id",
        (F.col("_pos") + 1).cast("int").alias("line_pos"),
        F.col("_ln.product_id").alias("product_id"),
        to_decimal(F.col("_ln.bonus_payment"), schemas.WIDE).alias("bonus_payment"),
        to_decimal(F.col("_ln.bonus_grant"), schemas.WIDE).alias("bonus_grant"),
    )


def latest_bonus_event_per_order(events: DataFrame) -> DataFrame:
    """For each order named by a bonus event, its event with the greatest id."""
    named = events.select("id", F.col("p.order_id").alias("order_key"), F.col("p.product_payments").alias("lines"))
    return latest_per_key(named.where(F.col("order_key").isNotNull()), ["order_key"], ["id"], ["lines"])
