"""The sales fact: order lines reconciled with their delivery and bonus transaction.

Everything an order needs is gathered into one row per order key first (latest
version and its items, the single delivery naming it, its latest bonus event and its
lines), so every join on the way shuffles on ``order_key`` alone. Items are unnested
only at the end, and each item finds its bonus line inside its own order's row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions.payloads import to_decimal, to_int
from ..operators.versions import is_open


@dataclass
class FactParts:
    """The fact with business keys, and the orders held back from it."""

    lines: DataFrame
    rejected: DataFrame
    waiting: DataFrame


def deliveries_per_order(latest_deliveries: DataFrame) -> DataFrame:
    """order_key, delivery_count and (when exactly one) delivery_key, from latest versions."""
    latest = latest_deliveries.where(F.col("order_key").isNotNull())
    per = latest.groupBy("order_key").agg(
        F.count_distinct("delivery_id").alias("delivery_count"),
        F.min("delivery_id").alias("_first"),
    )
    return per.select(
        "order_key", "delivery_count",
        F.when(F.col("delivery_count") == 1, F.col("_first")).alias("delivery_key"),
    )


def _repeats_product(items: str) -> Column:
    """Whether an order lists a product more than once."""
    return F.coalesce(F.size(F.array_distinct(F.transform(items, lambda i: i["id"]))) < F.size(items), F.lit(False))


def build_fact(
    latest_orders: DataFrame,
    latest_deliveries: DataFrame,
    bonus: DataFrame,
    orders: DataFrame,
    deliveries: DataFrame,
    products: DataFrame,
) -> FactParts:
    """Fact lines with both surrogate and business keys.

    ``latest_orders`` and ``latest_deliveries`` are the latest decoded versions of the
    order and delivery feeds, and ``bonus`` has the lines of each order's latest bonus event.

    An order needs its ``dim_orders`` row, exactly one delivery (present in
    ``dim_deliveries``) and a bonus event; orders listing a product twice or named by
    several deliveries are rejected whole. An item needs its bonus line and an open
    product version.
    """
    latest = latest_orders.select("order_key", F.col("p.order_items").alias("items"))
    per_delivery = deliveries_per_order(latest_deliveries)
    bonus = bonus.select("order_key", "lines")
    o = orders.select(F.col("id").alias("order_id"), "order_key")
    d = deliveries.select(F.col("id").alias("delivery_id"), F.col("delivery_id").alias("delivery_key"))

    gathered = (
        latest.join(o, "order_key")
        .join(per_delivery, "order_key", "left")
        .join(bonus, "order_key", "left")
        .withColumn("_dup", _repeats_product("items"))
    )
    rejected = gathered.where(F.col("_dup") | (F.col("delivery_count") > 1)).select(
        "order_key",
        F.when(F.col("_dup"), F.lit("repeated product")).otherwise(F.lit("several deliveries")).alias("reason"),
    )
    ready = gathered.where(~F.col("_dup") & (F.col("delivery_count") == 1) & F.col("lines").isNotNull())
    waiting = gathered.where(~F.col("_dup") & (F.col("delivery_count").isNull() | F.col("lines").isNull())).select(
        "order_key",
        F.when(F.col("delivery_count").isNull(), F.lit("no delivery")).otherwise(F.lit("no bonus event")).alias("reason"),
    )
    ready = ready.join(d, "delivery_key")

    items = ready.select(
        "order_id", "order_key", "delivery_id", "delivery_key", "lines",
        F.explode("items").alias("_it"),
    ).select(
        "order_id", "order_key", "delivery_id", "delivery_key",
        F.col("_it.id").alias("product_key"),
        to_int(F.col("_it.quantity")).alias("_qty"),
        to_decimal(F.col("_it.price"), schemas.WIDE).alias("_price"),
        F.try_element_at(F.filter("lines", lambda ln: ln["product_id"] == F.col("_it.id")), F.lit(1)).alias("_line"),
    ).where(F.col("_line").isNotNull())

    p = products.where(is_open()).select(F.col("id").alias("product_id"), F.col("product_id").alias("product_key"))
    lines = items.join(p, "product_key").select(
        "order_id", "product_id", "delivery_id",
        F.col("_qty").alias("count"),
        F.col("_price").cast(schemas.MONEY).alias("price"),
        (F.col("_qty") * F.col("_price")).cast(schemas.MONEY).alias("total_sum"),
        to_decimal(F.col("_line.bonus_payment"), schemas.WIDE).cast(schemas.MONEY).alias("bonus_payment"),
        to_decimal(F.col("_line.bonus_grant"), schemas.WIDE).cast(schemas.MONEY).alias("bonus_grant"),
        "order_key", "product_key", "delivery_key",
    )
    return FactParts(lines=lines, rejected=rejected, waiting=waiting)


FACT_COLUMNS = ["order_id", "product_id", "delivery_id", "count", "price", "total_sum", "bonus_payment", "bonus_grant"]


def fact_product_sales(parts: FactParts) -> DataFrame:
    return parts.lines.select(*FACT_COLUMNS)


def order_needs(latest_orders: DataFrame) -> DataFrame:
    """order_key, staged_id, the customer and restaurant that an order names, and whether it repeats a product."""
    return latest_orders.select(
        "order_key", "staged_id", F.col("p.user.id").alias("user"), F.col("p.restaurant.id").alias("restaurant"),
        _repeats_product("p.order_items").alias("repeated"),
    )


def held_back_orders(
    needs: DataFrame,
    latest_deliveries: DataFrame,
    bonus: DataFrame,
    users: DataFrame,
    restaurants: DataFrame,
    deliveries: DataFrame,
    lines: DataFrame,
) -> DataFrame:
    """order_key, staged_id, reason, missing: every reason why an order has no row in the fact.

    ``missing`` is the key that the order names and no dimension has, if that is the reason.
    ``needs`` are the ``order_needs`` of the orders in question, ``lines`` the fact lines by
    ``order_key``; the other inputs are those of ``build_fact``.
    """
    def known(rows: DataFrame, key: str, name: str) -> DataFrame:
        return rows.select(F.col(key).alias(name), F.lit(True).alias(f"{name}_known"))

    gathered = (
        needs.join(deliveries_per_order(latest_deliveries), "order_key", "left")
        .join(known(bonus, "order_key", "order_key"), "order_key", "left")
        .join(known(users.where(is_open()), "user_id", "user"), "user", "left")
        .join(known(restaurants.where(is_open()), "restaurant_id", "restaurant"), "restaurant", "left")
        .join(known(deliveries, "delivery_id", "delivery_key"), "delivery_key", "left")
        .join(lines.select("order_key", F.lit(True).alias("sold")).distinct(), "order_key", "left")
    )

    def reason(holds: Column, name: str, missing: Column | None = None) -> Column:
        key = F.lit(None).cast("string") if missing is None else missing
        return F.when(holds, F.struct(F.lit(name).alias("reason"), key.alias("missing")))

    count = F.col("delivery_count")
    reasons = F.filter(F.array(
        reason(F.col("repeated"), "repeated_product"),
        reason(count > 1, "several_deliveries"),
        reason(count.isNull(), "no_delivery"),
        reason((count == 1) & F.col("delivery_key_known").isNull(), "unusable_delivery"),
        reason(F.col("order_key_known").isNull(), "no_bonus_event"),
        reason(F.col("user_known").isNull(), "unknown_customer", F.col("user")),
        reason(F.col("restaurant_known").isNull(), "unknown_restaurant", F.col("restaurant")),
    ), lambda r: r.isNotNull())
    last = F.filter(F.array(reason(F.col("sold").isNull(), "no_sale_line")), lambda r: r.isNotNull())
    found = gathered.withColumn("reasons", reasons)
    return found.select("order_key", "staged_id", F.explode(F.when(F.size("reasons") > 0, F.col("reasons")).otherwise(last)).alias("r")).select(
        "order_key", "staged_id", "r.reason", "r.missing"
    )
