"""The warehouse dimensions, built from staged feeds in one batch.

Type 2 dimensions (users, restaurants, products) keep every version with a closed
validity interval; type 1 dimensions (deliveries, orders) keep the latest version of
each key; couriers and timestamps are insert-only. Surrogate ids number rows from 1 in
ascending business-key order, so a rebuild reproduces them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions.calendar import calendar_parts
from ..operators.ids import assign_ids
from ..operators.versions import is_open, latest_per_key, one_row_per_version, type2_intervals
from .decode import decodable, latest_versions, menu_items


def courier_first_names(courier_feed: DataFrame) -> DataFrame:
    """``(courier_id, courier_name)``: the name of each courier's lowest-id named row."""
    named = decodable(courier_feed, "courier_feed").where(F.col("p.name").isNotNull())
    first = named.groupBy("object_id").agg(F.min(F.struct(F.col("id"), F.col("p.name").alias("name"))).alias("_f"))
    return first.select(F.col("object_id").alias("courier_id"), F.col("_f.name").alias("courier_name"))


def dim_couriers(courier_feed: DataFrame) -> DataFrame:
    """id, courier_id, courier_name: one row per named courier; the first name is kept."""
    out = assign_ids(courier_first_names(courier_feed), ["courier_id"])
    return out.select("id", "courier_id", "courier_name")


def _versions(df: DataFrame, table: str, fields: dict[str, str]) -> DataFrame:
    rows = decodable(df, table).select(
        "id", "object_id", "update_ts", *[F.col(f"p.{src}").alias(dst) for dst, src in fields.items()]
    )
    return one_row_per_version(rows, "object_id", "update_ts", "id", list(fields))


def user_versions(user_docs: DataFrame) -> DataFrame:
    """user_id, user_name, user_login and active_from of each version."""
    v = _versions(user_docs, "user_docs", {"user_name": "name", "user_login": "login"})
    return v.select(F.col("object_id").alias("user_id"), "user_name", "user_login", F.col("update_ts").alias("active_from"))


def dim_users(user_docs: DataFrame) -> DataFrame:
    """id, user_id, user_name, user_login, active_from, active_to (type 2)."""
    out = type2_intervals(user_versions(user_docs), "user_id")
    return out.select("id", "user_id", "user_name", "user_login", "active_from", "active_to")


def restaurant_versions(restaurant_docs: DataFrame) -> DataFrame:
    """restaurant_id, restaurant_name and active_from of each version."""
    v = _versions(restaurant_docs, "restaurant_docs", {"restaurant_name": "name"})
    return v.select(F.col("object_id").alias("restaurant_id"), "restaurant_name", F.col("update_ts").alias("active_from"))


def dim_restaurants(restaurant_docs: DataFrame) -> DataFrame:
    """id, restaurant_id, restaurant_name, active_from, active_to (type 2)."""
    out = type2_intervals(restaurant_versions(restaurant_docs), "restaurant_id")
    return out.select("id", "restaurant_id", "restaurant_name", "active_from", "active_to")


def staged_instants(order_docs: DataFrame, delivery_feed: DataFrame) -> DataFrame:
    """Distinct ``ts`` over every staged order and delivery row."""
    both = order_docs.select(F.col("update_ts").alias("ts")).unionByName(delivery_feed.select(F.col("update_ts").alias("ts")))
    return both.distinct()


def dim_timestamps(order_docs: DataFrame, delivery_feed: DataFrame) -> DataFrame:
    """id, ts, year, month, day, time, date: one row per staged instant."""
    out = assign_ids(staged_instants(order_docs, delivery_feed), ["ts"])
    return out.select("id", "ts", *calendar_parts(F.col("ts")))


def product_versions(restaurant_docs: DataFrame, restaurants: DataFrame) -> DataFrame:
    """One version per menu item of each restaurant version, tied to that version's id."""
    rows = decodable(restaurant_docs, "restaurant_docs").select("id", "object_id", "update_ts", "p")
    one = one_row_per_version(rows, "object_id", "update_ts", "id", ["p"])
    items = menu_items(one).select(
        F.col("object_id").alias("_rkey"),
        F.col("update_ts").alias("active_from"),
        F.col("id").alias("_src"),
        (-F.col("item_pos")).alias("_neg_pos"),
        "product_id",
        "product_name",
        F.col("price").cast(schemas.MONEY).alias("product_price"),
    ).where(F.col("product_id").isNotNull())
    items = latest_per_key(items, ["product_id", "active_from"], ["_src", "_neg_pos"], ["_rkey", "product_name", "product_price"])
    rest = restaurants.select(
        F.col("id").alias("restaurant_id"), F.col("restaurant_id").alias("_rkey"), F.col("active_from").alias("active_from")
    )
    return items.join(rest, ["_rkey", "active_from"]).select(
        "product_id", "restaurant_id", "product_name", "product_price", "active_from"
    )


def dim_products(restaurant_docs: DataFrame, restaurants: DataFrame) -> DataFrame:
    """id, product_id, restaurant_id, product_name, product_price, active_from, active_to."""
    out = type2_intervals(product_versions(restaurant_docs, restaurants), "product_id")
    return out.select("id", "product_id", "restaurant_id", "product_name", "product_price", "active_from", "active_to")


def latest_delivery_rows(delivery_feed: DataFrame) -> DataFrame:
    """delivery_id, update_ts, staged_id and typed payload fields of each latest version."""
    latest = latest_versions(delivery_feed, "delivery_feed")
    return latest.select(
        F.col("object_id").alias("delivery_id"),
        "update_ts",
        F.col("id").alias("staged_id"),
        F.col("p.order_id").alias("order_key"),
        F.col("p.courier_id").alias("courier_key"),
        F.col("p.address").alias("address"),
        F.col("p.rate").alias("rate_text"),
        F.col("p.tip_sum").alias("tip_text"),
    ).withColumn("courier_rate", F.trim("rate_text").try_cast(schemas.RATE)).withColumn(
        "tip_sum", F.trim("tip_text").try_cast(schemas.TIP)
    )


def delivery_rejects(latest_deliveries: DataFrame) -> DataFrame:
    """Latest delivery versions missing a rate or a tip, set aside by the delivery load."""
    return latest_deliveries.where(F.col("courier_rate").isNull() | F.col("tip_sum").isNull())


def delivery_values(latest_deliveries: DataFrame, couriers: DataFrame, timestamps: DataFrame | None) -> DataFrame:
    """Latest, complete deliveries with their courier id and, given ``timestamps``, time id.

    ``latest_deliveries`` is ``latest_delivery_rows`` of the feed. Deliveries whose
    courier is unknown are left out. No row ids are assigned here.
    """
    rows = latest_deliveries.where(F.col("courier_rate").isNotNull() & F.col("tip_sum").isNotNull())
    c = couriers.select(F.col("id").alias("courier_id"), F.col("courier_id").alias("courier_key"))
    out = rows.join(c, "courier_key")
    if timestamps is None:
        out = out.withColumn("timestamp_id", F.lit(None).cast("bigint"))
    else:
        t = timestamps.select(F.col("id").alias("timestamp_id"), F.col("ts").alias("update_ts"))
        out = out.join(t, "update_ts")
    return out.select(
        "delivery_id", "timestamp_id", "courier_id", "address", "courier_rate", "tip_sum",
        "courier_key", "update_ts",
    )


def dim_deliveries(latest_deliveries: DataFrame, couriers: DataFrame, timestamps: DataFrame) -> DataFrame:
    """id, delivery_id, timestamp_id, courier_id, address, courier_rate, tip_sum (type 1)."""
    out = assign_ids(delivery_values(latest_deliveries, couriers, timestamps), ["delivery_id"])
    return out.select("id", "delivery_id", "timestamp_id", "courier_id", "address", "courier_rate", "tip_sum")


def latest_order_rows(order_docs: DataFrame) -> DataFrame:
    """order_key, staged_id, update_ts and the payload ``p`` of each latest order version."""
    latest = latest_versions(order_docs, "order_docs")
    return latest.select(F.col("object_id").alias("order_key"), F.col("id").alias("staged_id"), "update_ts", "p")


def order_values(latest_orders: DataFrame, users: DataFrame, restaurants: DataFrame, timestamps: DataFrame | None) -> DataFrame:
    """user_id, restaurant_id, timestamp_id, order_key, order_status of each latest order version.

    ``latest_orders`` is ``latest_order_rows`` of the feed. Orders bind to the user and
    restaurant versions open at load time. Without ``timestamps`` the time id is the
    instant itself. No row ids are assigned here.
    """
    rows = latest_orders.select(
        "order_key", "update_ts",
        F.col("p.user.id").alias("_ukey"), F.col("p.restaurant.id").alias("_rkey"),
        F.col("p.final_status").alias("order_status"),
    )
    u = users.where(is_open()).select(F.col("id").alias("user_id"), F.col("user_id").alias("_ukey"))
    r = restaurants.where(is_open()).select(F.col("id").alias("restaurant_id"), F.col("restaurant_id").alias("_rkey"))
    joined = rows.join(u, "_ukey").join(r, "_rkey")
    if timestamps is None:
        joined = joined.where(F.col("update_ts").isNotNull()).withColumn("timestamp_id", F.col("update_ts"))
    else:
        joined = joined.join(timestamps.select(F.col("id").alias("timestamp_id"), F.col("ts").alias("update_ts")), "update_ts")
    return joined.select("user_id", "restaurant_id", "timestamp_id", "order_key", "order_status")


def dim_orders(latest_orders: DataFrame, users: DataFrame, restaurants: DataFrame, timestamps: DataFrame) -> DataFrame:
    """id, user_id, restaurant_id, timestamp_id, order_key, order_status (type 1)."""
    out = assign_ids(order_values(latest_orders, users, restaurants, timestamps), ["order_key"])
    return out.select("id", "user_id", "restaurant_id", "timestamp_id", "order_key", "order_status")
