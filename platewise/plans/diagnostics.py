"""Views that explain the staged data: decoded rows, latest versions, late rows, gaps."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..operators.cursors import epoch_micros
from ..operators.versions import greatest_before, is_open
from .decode import bonus_events, bonus_lines, decodable, decoded, decoded_events, latest_bonus_event_per_order, menu_items, order_items
from .dimensions import latest_delivery_rows, latest_order_rows


def decode_order_items(order_docs: DataFrame) -> DataFrame:
    rows = decodable(order_docs, "order_docs").select("id", F.col("object_id").alias("order_key"), "p")
    return order_items(rows).select("id", "order_key", "item_pos", "product_id", "product_name", "price", "quantity")


def decode_menu_items(restaurant_docs: DataFrame) -> DataFrame:
    rows = decodable(restaurant_docs, "restaurant_docs").select("id", F.col("object_id").alias("restaurant_id"), "update_ts", "p")
    return menu_items(rows).select(
        "id", "restaurant_id", "update_ts", "item_pos", "product_id", "product_name", "category", "price"
    )


def decode_bonus_lines(bonus_outbox: DataFrame) -> DataFrame:
    return bonus_lines(bonus_events(bonus_outbox))


def latest_order_versions(order_docs: DataFrame) -> DataFrame:
    """Each order's latest decodable version with its main fields and version count."""
    latest = latest_order_rows(order_docs)
    versions = order_docs.groupBy(F.col("object_id").alias("order_key")).agg(F.count(F.lit(1)).alias("versions"))
    return latest.join(versions, "order_key").select(
        "order_key", "staged_id", "update_ts",
        F.col("p.final_status").alias("order_status"),
        F.col("p.user.id").alias("user_id"),
        F.col("p.restaurant.id").alias("restaurant_id"),
        F.when(F.col("p.order_items").isNull(), F.lit(0)).otherwise(F.size("p.order_items")).cast("int").alias("item_count"),
        F.col("versions").cast("bigint").alias("versions"),
    )


def latest_delivery_versions(delivery_feed: DataFrame) -> DataFrame:
    """Each delivery's latest decodable version, decoded, with its fetch count."""
    latest = latest_delivery_rows(delivery_feed)
    fetches = delivery_feed.groupBy(F.col("object_id").alias("delivery_id")).agg(F.count(F.lit(1)).alias("fetches"))
    return latest.join(fetches, "delivery_id").select(
        "delivery_id", "staged_id", "update_ts",
        F.col("order_key").alias("order_id"),
        F.col("courier_key").alias("courier_id"),
        "address",
        F.trim("rate_text").try_cast(schemas.WIDE).cast("int").alias("rate"),
        "tip_sum",
        F.col("fetches").cast("bigint").alias("fetches"),
    )


def out_of_order_versions(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows staged after a row with a newer ``update_ts``, and by how much, in microseconds."""
    parts = []
    for name, df in tables.items():
        marked = greatest_before(df.select("id", "object_id", "update_ts"), "id", "update_ts", "_newest_before")
        late = marked.where(F.col("_newest_before") > F.col("update_ts")).select(
            F.lit(name).alias("table_name"), "id", "object_id", "update_ts",
            (epoch_micros(F.col("_newest_before")) - epoch_micros(F.col("update_ts"))).cast("bigint").alias("behind_us"),
        )
        parts.append(late)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def version_interval_anomalies(users: DataFrame, restaurants: DataFrame, products: DataFrame) -> DataFrame:
    """Versions whose validity ends before it starts."""
    def bad(df: DataFrame, name: str, key: str) -> DataFrame:
        return df.where(F.col("active_to") < F.col("active_from")).select(
            F.lit(name).alias("table_name"), F.col(key).alias("business_key"), "active_from", "active_to"
        )
    return bad(users, "dim_users", "user_id").unionByName(bad(restaurants, "dim_restaurants", "restaurant_id")).unionByName(
        bad(products, "dim_products", "product_id")
    )


def _product_with_restaurant(products: DataFrame, restaurants: DataFrame) -> DataFrame:
    r = restaurants.select(
        F.col("id").alias("restaurant_id"), F.col("restaurant_id").alias("restaurant_key"),
        "restaurant_name", F.col("active_to").alias("restaurant_active_to"),
    )
    return products.join(r, "restaurant_id")


def stale_open_products(products: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Open product versions whose restaurant version has closed."""
    j = _product_with_restaurant(products.where(is_open()), restaurants)
    return j.where(~is_open("restaurant_active_to")).select(
        "product_id", "product_name", "active_from", F.col("restaurant_key").alias("restaurant_id"), "restaurant_active_to"
    )


def current_menu(products: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Products whose latest version is open, with the restaurant version they point at."""
    j = _product_with_restaurant(products.where(is_open()), restaurants)
    return j.select(
        "product_id", "product_name", "product_price", "active_from",
        F.col("restaurant_key").alias("restaurant_id"), "restaurant_name",
        is_open("restaurant_active_to").alias("restaurant_open"),
    )


def order_reconciliation(order_docs: DataFrame, delivery_feed: DataFrame, bonus_outbox: DataFrame) -> DataFrame:
    """For every order: items, deliveries naming it, bonus events, and items with a bonus line."""
    latest = latest_order_rows(order_docs).select(
        "order_key", F.col("p.final_status").alias("order_status"), F.col("p.order_items").alias("items")
    )
    deliveries = latest_delivery_rows(delivery_feed).where(F.col("order_key").isNotNull()).groupBy("order_key").agg(
        F.count_distinct("delivery_id").alias("delivery_count")
    )
    events = bonus_events(bonus_outbox)
    counts = events.groupBy(F.col("p.order_id").alias("order_key")).agg(F.count(F.lit(1)).alias("bonus_events"))
    last = latest_bonus_event_per_order(events).select("order_key", "lines")
    j = latest.join(deliveries, "order_key", "left").join(counts, "order_key", "left").join(last, "order_key", "left")
    line_ids = F.transform(F.coalesce(F.col("lines"), F.array()), lambda ln: ln["product_id"])
    matched = F.size(F.filter(F.coalesce(F.col("items"), F.array()), lambda it: F.array_contains(line_ids, it["id"])))
    return j.select(
        "order_key", "order_status",
        F.when(F.col("items").isNull(), F.lit(0)).otherwise(F.size("items")).cast("int").alias("item_count"),
        F.coalesce(F.col("delivery_count"), F.lit(0)).cast("int").alias("delivery_count"),
        F.coalesce(F.col("bonus_events"), F.lit(0)).cast("int").alias("bonus_events"),
        F.when(F.col("lines").isNull(), F.lit(0)).otherwise(matched).cast("int").alias("matched_items"),
    )


# Payload fields each warehouse load needs, per staged table.
REQUIRED_FIELDS = {
    "user_docs": ["name", "login"],
    "restaurant_docs": ["name", "menu"],
    "order_docs": ["user.id", "restaurant.id", "final_status", "order_items"],
    "courier_feed": ["name"],
    "delivery_feed": ["order_id", "courier_id", "address", "rate", "tip_sum"],
}


def payload_missing_fields(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and needed field: decodable rows lacking it, and decodable rows."""
    parts = []
    for name, fields in REQUIRED_FIELDS.items():
        rows = decodable(tables[name], name)
        agg = rows.agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count_if(F.col(f"p.{f}").isNull()).alias(f"m{i}") for i, f in enumerate(fields)],
        )
        stack = F.explode(F.array(*[
            F.struct(F.lit(f).alias("field"), F.col(f"m{i}").alias("missing")) for i, f in enumerate(fields)
        ])).alias("_s")
        parts.append(agg.select(F.lit(name).alias("table_name"), stack, "rows").select(
            "table_name", F.col("_s.field").alias("field"), F.col("_s.missing").cast("bigint").alias("missing"),
            F.col("rows").cast("bigint").alias("rows"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rewrite_payloads_as_json(tables: dict[str, DataFrame]) -> DataFrame:
    """Every staged payload as standard JSON, with the form it had."""
    parts = []
    for name, df in tables.items():
        d = decoded(df.select("id", "object_id", "object_value"), name)
        parts.append(d.select(
            F.lit(name).alias("table_name"), "id", "object_id", F.col("p_form").alias("form"),
            F.col("p_json").alias("payload_json"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine_undecodable_payloads(tables: dict[str, DataFrame], bonus_outbox: DataFrame) -> DataFrame:
    """Staged rows whose payload cannot be read: table_name, id, object_id."""
    unread = [decoded(df, name).where(F.col("p").isNull()).select(F.lit(name).alias("table_name"), "id", "object_id") for name, df in tables.items()]
    bad_events = decoded_events(bonus_outbox).where(F.col("p").isNull()).select(
        F.lit("bonus_outbox").alias("table_name"), "id", F.col("event_type").alias("object_id")
    )
    return reduce(DataFrame.unionByName, [*unread, bad_events])
