"""Reports on customers: how long they wait, whether they return, and what they order together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions.payloads import decode_columns
from ..operators.quantiles import group_quantiles
from ..operators.versions import latest_per_key
from .decode import decodable

MICROSECONDS_PER_MINUTE = 60_000_000


def restaurant_service_times(order_docs: DataFrame) -> DataFrame:
    """Median and 0.9 quantile of the minutes from placing an order to its first closing.

    One row per restaurant and month of placing, over orders whose latest version is closed. A
    later correction of a closed order does not lengthen its wait. Orders without a restaurant or
    without either time are left out.
    """
    time = lambda text: F.trim(text).try_cast("timestamp_ntz")
    closings = F.filter("p.statuses", lambda s: s["status"] == "CLOSED")
    versions = decode_columns(order_docs, "object_value", schemas.ORDER_STATUSES).where("p is not null").select(
        "object_id", "update_ts", "id", F.col("p.final_status").alias("status"), F.col("p.restaurant.id").alias("restaurant_id"),
        time(F.col("p.date")).alias("placed"), F.array_min(F.transform(closings, lambda s: time(s["dttm"]))).alias("closed"),
    )
    latest = latest_per_key(versions, ["object_id"], ["update_ts", "id"], ["status", "restaurant_id", "placed", "closed"])
    waits = latest.where("status = 'CLOSED' and restaurant_id is not null").select(
        "restaurant_id", F.year("placed").alias("year"), F.month("placed").alias("month"),
        F.timestamp_diff("MICROSECOND", F.col("placed"), F.col("closed")).alias("wait"),
    )
    found = group_quantiles(waits, ["restaurant_id", "year", "month"], "wait", {"median": 0.5, "p90": 0.9})
    return found.select(
        "restaurant_id", "year", "month", F.col("n").alias("orders_count"),
        *[(F.col(c) / MICROSECONDS_PER_MINUTE).alias(f"{c}_minutes") for c in ("median", "p90")])


def customer_retention(order_docs: DataFrame) -> DataFrame:
    """For the customers won in each month, how many ordered again in each month since.

    Only orders whose latest version is closed count, in the month of that version.
    """
    versions = decodable(order_docs, "order_docs").select(
        "object_id", "update_ts", "id", F.col("p.final_status").alias("status"), F.col("p.user.id").alias("customer"))
    latest = latest_per_key(versions, ["object_id"], ["update_ts", "id"], ["status", "customer"])
    months = latest.where("status = 'CLOSED' and customer is not null and update_ts is not null").groupBy(
        "customer", F.trunc("update_ts", "month").alias("month")).agg(F.count(F.lit(1)).alias("orders"))
    # A customer has one row per month here, so neither window grows with the orders.
    since = months.withColumn("first_month", F.min("month").over(Window.partitionBy("customer")))
    later = (F.year("month") - F.year("first_month")) * 12 + F.month("month") - F.month("first_month")
    active = since.groupBy("first_month", later.cast("int").alias("months_later")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("orders").alias("orders_count"))
    won = F.max(F.when(F.col("months_later") == 0, F.col("active_customers"))).over(Window.partitionBy("first_month"))
    return active.select("first_month", "months_later", won.alias("customers"), "active_customers", "orders_count")


def products_ordered_together(lines: DataFrame, latest_orders: DataFrame) -> DataFrame:
    """Every pair of products that closed orders share, with the orders of both and of each.

    ``lines`` are the fact lines by ``order_key`` and ``product_key``. Equal baskets are counted
    first, so a common basket is paired once, however many orders have it.
    """
    closed = latest_orders.where(F.col("p.final_status") == "CLOSED").select("order_key")
    baskets = lines.select("order_key", "product_key").join(closed, "order_key").groupBy("order_key").agg(
        F.array_sort(F.collect_set("product_key")).alias("basket")).groupBy("basket").agg(F.count(F.lit(1)).alias("orders")).checkpoint()
    single = baskets.select(F.explode("basket").alias("product"), "orders").groupBy("product").agg(F.sum("orders").alias("orders"))
    firsts = baskets.select("basket", "orders", F.posexplode("basket").alias("place", "product_a"))
    pairs = firsts.select("product_a", F.explode(F.slice("basket", F.col("place") + 2, F.size("basket"))).alias("product_b"), "orders").groupBy(
        "product_a", "product_b").agg(F.sum("orders").alias("orders_together"))
    of = lambda side: single.select(F.col("product").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}"))
    return pairs.join(of("a"), "product_a").join(of("b"), "product_b").select("product_a", "product_b", "orders_together", "orders_a", "orders_b")
