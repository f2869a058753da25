"""Reports that look for money gone astray: prices off the menu, corrected settlements, bonus accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions.payloads import decode_strict_json, to_decimal, to_int
from ..operators.versions import is_open, latest_per_key, one_row_per_version, version_at
from .decode import BONUS_TRANSACTION, bonus_events, decodable, latest_bonus_event_per_order, latest_versions, menu_items
from .dimensions import latest_order_rows
from .marts import FEE_RATE


def menu_price_audit(order_docs: DataFrame, restaurant_docs: DataFrame) -> DataFrame:
    """Order items charged at another price than the menu had when the order was placed, or not on it.

    The menu is that of the restaurant's latest version at or before the order's date. Orders
    without a date and items without a price are left out.
    """
    orders = latest_order_rows(order_docs).select(
        "order_key", F.col("p.restaurant.id").alias("restaurant_id"), F.trim("p.date").try_cast("timestamp_ntz").alias("ordered_at"), "p.order_items"
    ).where("ordered_at is not null")
    staged = decodable(restaurant_docs, "restaurant_docs")
    menus = one_row_per_version(staged, "object_id", "update_ts", "id", ["p"]).withColumnsRenamed({"object_id": "restaurant_id", "update_ts": "active_from"})
    dated = version_at(orders, menus.select("restaurant_id", "active_from"), "restaurant_id", "ordered_at")
    items = dated.select("order_key", "restaurant_id", "ordered_at", "active_from", F.explode("order_items").alias("item")).select(
        "order_key", "restaurant_id", "ordered_at", "active_from", F.col("item.id").alias("product_id"),
        to_decimal(F.col("item.price"), schemas.WIDE).alias("charged"), to_int(F.col("item.quantity")).alias("quantity"),
    ).where("charged is not null")
    listed = menu_items(menus.select("restaurant_id", "active_from", "p")).groupBy("restaurant_id", "active_from", "product_id").agg(
        F.min(F.struct("item_pos", "price")).alias("first"))
    compared = items.join(listed, ["restaurant_id", "active_from", "product_id"], "left").withColumn("listed", F.col("first.price"))
    return compared.where(~F.col("charged").eqNullSafe(F.col("listed"))).select(
        "order_key", "restaurant_id", "product_id", "ordered_at", F.col("charged").cast(schemas.MONEY).alias("charged_price"),
        F.col("listed").cast(schemas.MONEY).alias("menu_price"), "quantity",
        ((F.col("charged") - F.col("listed")) * F.col("quantity")).cast(schemas.MONEY).alias("difference_sum"),
    )


def settlement_corrections(order_docs: DataFrame, latest_orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders that a correction moved to another settlement day or out of settlement, with their money.

    ``latest_orders`` and the fact ``lines`` (by ``order_key``) are those of the sales fact.
    """
    closed = decodable(order_docs, "order_docs").where(F.col("p.final_status") == "CLOSED").groupBy(F.col("object_id").alias("order_key")).agg(
        F.to_date(F.min("update_ts")).alias("first_settled_on"))
    latest = latest_orders.select(
        "order_key", F.col("p.restaurant.id").alias("restaurant_id"), F.col("p.final_status").alias("order_status"),
        F.when(F.col("p.final_status") == "CLOSED", F.to_date("update_ts")).alias("settled_on"),
    )
    moved = closed.join(latest, "order_key").where(~F.col("settled_on").eqNullSafe(F.col("first_settled_on")))
    fee = F.lit(FEE_RATE).cast("decimal(3,2)")
    money = lines.groupBy("order_key").agg(
        F.sum("total_sum").cast(schemas.MONEY).alias("order_total"),
        F.sum(F.col("total_sum") - F.col("total_sum") * fee - F.col("bonus_payment")).cast(schemas.MONEY).alias("restaurant_reward"),
    )
    return moved.join(money, "order_key").select(
        "order_key", "restaurant_id", "order_status", "first_settled_on", "settled_on", "order_total", "restaurant_reward")


def bonus_account_statement(bonus_users: DataFrame, bonus_ranks: DataFrame, bonus_outbox: DataFrame, users: DataFrame) -> DataFrame:
    """Each loyalty account's customer, rank and bonus points. An order's last transaction alone counts."""
    def events(kind: str, schema) -> DataFrame:
        parsed = decode_strict_json(bonus_outbox.where(F.col("event_type") == kind), "event_value", schema).where("p_ok")
        return parsed.select("id", F.trim("p.user_id").try_cast("bigint").alias("account_id"), "p")

    ranked = latest_per_key(events("user_rank", schemas.USER_RANK).where("account_id is not null"), ["account_id"], ["id"], ["p"])
    ranks = ranked.select("account_id", F.trim("p.rank_id").try_cast("bigint").alias("rank_id")).join(
        bonus_ranks.select(F.col("id").alias("rank_id"), F.col("name").alias("rank_name")), "rank_id").drop("rank_id")
    paid = events(BONUS_TRANSACTION, schemas.BONUS_TRANSACTION).withColumn("order_key", F.col("p.order_id")).where("order_key is not null")
    last = latest_per_key(paid, ["order_key"], ["id"], ["account_id", "p"])
    points = lambda field: F.aggregate(
        F.coalesce("p.product_payments", F.array()), F.lit(0).cast("decimal(30,8)"),
        lambda total, line: (total + F.coalesce(to_decimal(line[field], schemas.WIDE), F.lit(0))).cast("decimal(30,8)"))
    sums = last.select("account_id", points("bonus_payment").alias("paid"), points("bonus_grant").alias("granted")).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("orders_count"), F.sum("paid").alias("paid"), F.sum("granted").alias("granted"))
    named = users.where(is_open()).select(F.col("user_id").alias("customer_id"), F.col("user_name").alias("customer_name"))
    accounts = bonus_users.select(F.col("id").alias("account_id"), F.col("order_user_id").alias("customer_id"))
    amount = lambda c: F.coalesce(F.col(c), F.lit(0)).cast(schemas.MONEY)
    return accounts.join(named, "customer_id", "left").join(ranks, "account_id", "left").join(sums, "account_id", "left").select(
        "account_id", "customer_id", "customer_name", "rank_name", F.coalesce("orders_count", F.lit(0)).cast("bigint").alias("orders_count"),
        amount("paid").alias("bonus_paid_sum"), amount("granted").alias("bonus_granted_sum"))


def _sum_of(items: Column, amount) -> Column:
    """The exact sum of ``amount`` over a list; null if the list is empty or an amount is null."""
    total = F.aggregate(items, F.lit(0).cast("decimal(38,12)"), lambda t, i: (t + amount(i)).cast("decimal(38,12)"))
    return F.when(F.size(items) > 0, total)


def reconcile_order_money(latest_orders: DataFrame, delivery_feed: DataFrame, bonus_outbox: DataFrame) -> DataFrame:
    """Amounts that the order, delivery and bonus systems hold differently for one order.

    One row per order, ``check`` and record of the other system. Amounts are compared as rounded to
    cents. A check is left out where one of its numbers is missing.
    """
    number = lambda c: to_decimal(c, schemas.WIDE)
    orders = latest_orders.select(
        "order_key", *[number(F.col(f"p.{c}")).alias(c) for c in ("cost", "payment", "bonus_payment", "bonus_grant")],
        _sum_of(F.col("p.order_items"), lambda i: number(i["price"]) * number(i["quantity"])).alias("items"),
    )

    def pair(check: str, order_amount: Column, source_amount: Column) -> Column:
        return F.struct(F.lit(check).alias("check"), order_amount.cast("decimal(38,12)").alias("a"), source_amount.cast("decimal(38,12)").alias("b"))

    own = orders.select("order_key", F.col("order_key").alias("source_id"), F.inline(F.array(
        pair("items", F.col("cost"), F.col("items")), pair("payment", F.col("cost") - F.col("bonus_payment"), F.col("payment")))))
    delivered = latest_versions(delivery_feed, "delivery_feed").select(
        F.col("p.order_id").alias("order_key"), F.col("object_id").alias("source_id"), number(F.col("p.sum")).alias("sum"))
    deliveries = orders.join(delivered, "order_key").select("order_key", "source_id", F.inline(F.array(pair("delivery", F.col("cost"), F.col("sum")))))
    points = ("bonus_payment", "bonus_grant")
    events = latest_bonus_event_per_order(bonus_events(bonus_outbox)).select(
        "order_key", F.col("id").cast("string").alias("source_id"),
        *[_sum_of(F.col("lines"), lambda line, c=c: number(line[c])).alias(f"{c}_total") for c in points])
    bonus = orders.join(events, "order_key").select(
        "order_key", "source_id", F.inline(F.array(*[pair(c, F.col(c), F.col(f"{c}_total")) for c in points])))
    rounded = own.unionByName(deliveries).unionByName(bonus).select(
        "order_key", "check", "source_id", F.col("a").try_cast(schemas.MONEY).alias("order_amount"), F.col("b").try_cast(schemas.MONEY).alias("source_amount"))
    return rounded.where("order_amount != source_amount").withColumn(
        "difference", (F.col("source_amount") - F.col("order_amount")).cast(schemas.MONEY))
