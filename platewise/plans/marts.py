"""The two money reports: daily restaurant settlement and monthly courier ledger.

Sums are exact decimals; every output is rounded once, half away from zero, by the
cast to its column type. The courier tier is chosen from the unrounded monthly mean,
compared as ``rate_sum`` against ``threshold × count`` so no division is rounded.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..operators.versions import is_open

FEE_RATE = Decimal("0.25")
TIP_SHARE = Decimal("0.95")


@dataclass(frozen=True)
class Tier:
    """Ratings from ``lower`` (inclusive) up to the next tier's lower bound."""

    lower: Decimal | None
    pct: Decimal
    floor: int


# Payout tiers by mean monthly rating: below 4, [4, 4.5), [4.5, 4.9), 4.9 and up.
DEFAULT_TIERS = (
    Tier(None, Decimal("0.05"), 100),
    Tier(Decimal("4"), Decimal("0.07"), 150),
    Tier(Decimal("4.5"), Decimal("0.08"), 175),
    Tier(Decimal("4.9"), Decimal("0.10"), 200),
)


def _dec(value: Decimal, dtype: str) -> Column:
    return F.lit(value).cast(dtype)


def _dated(rows: DataFrame, timestamps: DataFrame | None) -> DataFrame:
    """Rows with the date, year and month of their ``timestamp_id``; without a table of
    timestamps that column holds the instant itself."""
    if timestamps is None:
        return rows.withColumns({"date": F.to_date("timestamp_id"), "year": F.year("timestamp_id"), "month": F.month("timestamp_id")})
    return rows.join(timestamps.select(F.col("id").alias("timestamp_id"), "date", "year", "month"), "timestamp_id")


def settlement_report(
    fact: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    restaurants: DataFrame,
    timestamps: DataFrame | None,
    versions: str = "open",
    fee_rate: Decimal = FEE_RATE,
) -> DataFrame:
    """What each restaurant is owed per day from CLOSED orders.

    The restaurant is reached through the product version. With ``versions="open"``
    only facts whose product and restaurant versions are both open count; with
    ``versions="all"`` every fact counts, named after the restaurant's open version.
    """
    o = _dated(orders.where(F.col("order_status") == F.lit("CLOSED")), timestamps).select(
        F.col("id").alias("order_id"), F.col("date").alias("settlement_date")
    )
    p = products.select(F.col("id").alias("product_id"), F.col("restaurant_id").alias("_rsid"), F.col("active_to").alias("_pto"))
    r = restaurants.select(
        F.col("id").alias("_rsid"), F.col("restaurant_id"), F.col("restaurant_name"), F.col("active_to").alias("_rto")
    )
    rows = (
        fact.select("order_id", "product_id", "total_sum", "bonus_payment", "bonus_grant")
        .join(o, "order_id")
        .join(p, "product_id")
        .join(r, "_rsid")
    )
    if versions == "open":
        rows = rows.where(is_open("_pto") & is_open("_rto"))
    elif versions == "all":
        current = restaurants.where(is_open()).select("restaurant_id", F.col("restaurant_name").alias("_current"))
        rows = rows.drop("restaurant_name").join(current, "restaurant_id").withColumnRenamed("_current", "restaurant_name")
    else:
        raise ValueError(f"versions must be 'open' or 'all', not {versions!r}")
    fee = _dec(fee_rate, "decimal(3,2)")
    agg = rows.groupBy("restaurant_id", "restaurant_name", "settlement_date").agg(
        F.count_distinct("order_id").alias("orders_count"),
        F.sum("total_sum").alias("_total"),
        F.sum("bonus_payment").alias("_paid"),
        F.sum("bonus_grant").alias("_granted"),
        F.sum(F.col("total_sum") * fee).alias("_fee"),
        F.sum(F.col("total_sum") - F.col("total_sum") * fee - F.col("bonus_payment")).alias("_reward"),
    )
    m = schemas.MONEY
    return agg.select(
        "restaurant_id", "restaurant_name", "settlement_date",
        F.col("orders_count").cast("int").alias("orders_count"),
        F.col("_total").cast(m).alias("orders_total_sum"),
        F.col("_paid").cast(m).alias("orders_bonus_payment_sum"),
        F.col("_granted").cast(m).alias("orders_bonus_granted_sum"),
        F.col("_fee").cast(m).alias("order_processing_fee"),
        F.col("_reward").cast(m).alias("restaurant_reward_sum"),
    )


def order_totals(fact: DataFrame, deliveries: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per (order, delivery) of the fact with its exact total and delivery values."""
    per = fact.groupBy("order_id", "delivery_id").agg(
        F.count(F.lit(1)).cast("int").alias("line_count"),
        F.sum("total_sum").cast(schemas.ORDER_TOTAL).alias("order_total"),
        F.sum("bonus_payment").cast(schemas.ORDER_TOTAL).alias("bonus_payment_sum"),
        F.sum("bonus_grant").cast(schemas.ORDER_TOTAL).alias("bonus_grant_sum"),
    )
    d = deliveries.select(
        F.col("id").alias("delivery_id"), F.col("delivery_id").alias("delivery_key"),
        "courier_id", "tip_sum", "courier_rate", F.col("timestamp_id").alias("delivery_timestamp_id"),
    )
    o = orders.select(F.col("id").alias("order_id"), "order_key", "timestamp_id")
    return per.join(o, "order_id").join(d, "delivery_id")


def tier_columns(rate_sum: Column, n: Column, tiers=DEFAULT_TIERS) -> tuple[Column, Column]:
    """(pct, floor) of the tier holding ``rate_sum / n``, a bound taking the higher tier."""
    ordered = sorted(tiers, key=lambda t: (t.lower is not None, t.lower or 0), reverse=True)
    pct = floor = None
    for tier in ordered:
        cond = F.lit(True) if tier.lower is None else rate_sum >= F.lit(tier.lower).cast("decimal(10,3)") * n
        p_val, f_val = F.lit(tier.pct).cast("decimal(3,2)"), F.lit(tier.floor).cast("int")
        pct = F.when(cond, p_val) if pct is None else pct.when(cond, p_val)
        floor = F.when(cond, f_val) if floor is None else floor.when(cond, f_val)
    return pct, floor


def rounded_mean_3(rate_sum: Column, n: Column) -> Column:
    """``rate_sum / n`` rounded half away from zero to 3 places, exactly.

    ``floor((2 × thousandths + n) / 2n)``, with the floor checked against the remainder
    so that the decimal division's own rounding cannot move it.
    """
    thousandths = (rate_sum * F.lit(1000)).cast("bigint")
    num = F.lit(2) * thousandths + n.cast("bigint")
    den = F.lit(2) * n.cast("bigint")
    q = F.floor(num.cast("decimal(38,0)") / den.cast("decimal(38,0)"))
    exact = F.when(num - q * den < 0, q - 1).otherwise(q)
    return (exact.cast("decimal(20,0)") / F.lit(1000)).cast(schemas.RATE)


def courier_orders(fact: DataFrame, orders: DataFrame, deliveries: DataFrame, couriers: DataFrame, timestamps: DataFrame | None) -> DataFrame:
    """One row per fact order: its exact total, courier, rating, tip and order month."""
    per = fact.groupBy("order_id", "delivery_id").agg(F.sum("total_sum").cast(schemas.ORDER_TOTAL).alias("order_total"))
    o = _dated(orders, timestamps).select(
        F.col("id").alias("order_id"), "order_key",
        F.col("year").cast("int").alias("settlement_year"),
        F.col("month").cast("int").alias("settlement_month"),
    )
    d = deliveries.select(
        F.col("id").alias("delivery_id"), F.col("delivery_id").alias("delivery_key"),
        F.col("courier_id").alias("courier_sid"), "courier_rate", "tip_sum",
    )
    c = couriers.select(F.col("id").alias("courier_sid"), F.col("courier_id").alias("courier_key"), "courier_name")
    return per.join(o, "order_id").join(d, "delivery_id").join(c, "courier_sid")


MONTH_KEYS = ["courier_sid", "settlement_year", "settlement_month"]


def monthly_rating(per_order: DataFrame, tiers=DEFAULT_TIERS) -> DataFrame:
    """Per courier-month: orders, exact rating sum, rounded mean and the chosen tier."""
    stats = per_order.groupBy(*MONTH_KEYS).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("courier_rate").alias("_rate_sum")
    )
    pct, floor = tier_columns(F.col("_rate_sum"), F.col("_n"), tiers)
    return stats.select(
        *MONTH_KEYS,
        F.col("_n").cast("int").alias("orders_count"),
        F.col("_rate_sum").cast("decimal(20,3)").alias("rate_sum"),
        rounded_mean_3(F.col("_rate_sum"), F.col("_n")).alias("rate_avg"),
        pct.alias("tier_pct"),
        floor.alias("tier_floor"),
    )


def order_payouts(per_order: DataFrame, tiers=DEFAULT_TIERS) -> DataFrame:
    """Each order with its courier-month mean, tier and unrounded payout.

    The month statistics are aggregated first (partially, before the shuffle) and
    joined back on the courier-month key; adaptive execution broadcasts them when they
    are small and splits a hot courier-month when they are not.
    """
    month = monthly_rating(per_order, tiers).select(
        *MONTH_KEYS, F.col("rate_avg").alias("month_rate_avg"), "tier_pct", "tier_floor"
    )
    rows = per_order.join(month, MONTH_KEYS)
    payout = F.greatest(F.col("order_total") * F.col("tier_pct"), F.col("tier_floor").cast("decimal(10,0)"))
    return rows.withColumn("_payout", payout)


def courier_ledger(per_order: DataFrame, key: str = "surrogate", tiers=DEFAULT_TIERS,
                   fee_rate: Decimal = FEE_RATE, tip_share: Decimal = TIP_SHARE) -> DataFrame:
    """What each courier is owed per month.

    ``key="surrogate"`` reports the courier dimension id as text; ``key="business"``
    reports the courier's own identifier.
    """
    rows = order_payouts(per_order, tiers)
    agg = rows.groupBy(*MONTH_KEYS, "courier_key", "courier_name", F.col("month_rate_avg").alias("rate_avg")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("order_total").alias("_total"),
        F.sum("_payout").alias("_order_sum"),
        F.sum("tip_sum").alias("_tips"),
    )
    m = schemas.MONEY
    fee = _dec(fee_rate, "decimal(3,2)")
    share = _dec(tip_share, "decimal(3,2)")
    courier_id = F.col("courier_sid").cast("string") if key == "surrogate" else F.col("courier_key")
    return agg.select(
        courier_id.alias("courier_id"),
        "courier_name",
        "settlement_year",
        "settlement_month",
        F.col("rate_avg").cast(schemas.RATE).alias("rate_avg"),
        F.col("_n").cast("int").alias("orders_count"),
        F.col("_total").cast(m).alias("orders_total_sum"),
        (F.col("_total") * fee).cast(m).alias("order_processing_fee"),
        F.col("_order_sum").cast(m).alias("courier_order_sum"),
        F.col("_tips").cast(m).alias("courier_tips_sum"),
        (F.col("_order_sum") + F.col("_tips") * share).cast(m).alias("courier_reward_sum"),
    )
