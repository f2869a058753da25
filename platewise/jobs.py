"""Published jobs: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` is a folder holding the raw feeds as ``<name>.parquet``. Jobs that take
a cursor use the default a first load would (0) unless the job is about a second run,
in which case the split point is read from the data (the middle staged id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators.merge import insert_only, upsert
from .operators.versions import changed_key_history as _changed_key_history
from .plans import audits, checks, diagnostics, insights, staging
from .plans.decode import bonus_events, latest_bonus_event_per_order
from .plans.dimensions import courier_first_names, delivery_values, latest_delivery_rows
from .plans.facts import held_back_orders, order_needs
from .plans.marts import monthly_rating, order_payouts, order_totals as _order_totals
from .plans.warehouse import KeyedWarehouse, Warehouse
from .operators.ids import assign_ids
from .sources.tables import read_feeds, read_table
from .schemas import ENVELOPE_TABLES


def _warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    return Warehouse(read_feeds(spark, source_dir))


def _reports(spark: SparkSession, source_dir: str) -> KeyedWarehouse:
    return KeyedWarehouse(read_feeds(spark, source_dir))


def middle_id(df: DataFrame) -> int:
    """The staged id halfway between a table's least and greatest id."""
    row = df.agg(F.min("id").alias("lo"), F.max("id").alias("hi")).first()
    if row["lo"] is None:
        return 0
    return int((row["lo"] + row["hi"]) // 2)


# Decoding and latest versions.

def decode_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """One typed row per item of every decodable staged order version."""
    return diagnostics.decode_order_items(read_table(spark, source_dir, "order_docs"))


def decode_menu_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """One typed row per menu entry of every decodable staged restaurant version."""
    return diagnostics.decode_menu_items(read_table(spark, source_dir, "restaurant_docs"))


def decode_bonus_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """One typed row per product line of every bonus transaction event."""
    return diagnostics.decode_bonus_lines(read_table(spark, source_dir, "bonus_outbox"))


def latest_order_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's latest staged version, decoded, with its version count."""
    return diagnostics.latest_order_versions(read_table(spark, source_dir, "order_docs"))


def latest_delivery_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each delivery's latest staged version, decoded, with its fetch count."""
    return diagnostics.latest_delivery_versions(read_table(spark, source_dir, "delivery_feed"))


def rewrite_payloads_as_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every staged payload as standard JSON, marked json, literal or undecodable."""
    return diagnostics.rewrite_payloads_as_json({t: read_table(spark, source_dir, t) for t in ENVELOPE_TABLES})


def quarantine_undecodable_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged rows whose payload text cannot be read, set aside from the loads."""
    return diagnostics.quarantine_undecodable_payloads(
        {t: read_table(spark, source_dir, t) for t in ENVELOPE_TABLES}, read_table(spark, source_dir, "bonus_outbox")
    )


def payload_missing_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decodable payloads lacking each field the loads need, per table."""
    return diagnostics.payload_missing_fields({t: read_table(spark, source_dir, t) for t in ENVELOPE_TABLES})


def changed_key_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """All staged versions of every order changed after the middle staged id."""
    orders = read_table(spark, source_dir, "order_docs")
    return _changed_key_history(orders, middle_id(orders)).select("id", "object_id", "update_ts")


def out_of_order_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows staged after newer rows, per versioned table."""
    names = ("user_docs", "restaurant_docs", "order_docs", "delivery_feed")
    return diagnostics.out_of_order_versions({t: read_table(spark, source_dir, t) for t in names})


def order_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order: whether its delivery and bonus transaction arrived."""
    return diagnostics.order_reconciliation(
        read_table(spark, source_dir, "order_docs"),
        read_table(spark, source_dir, "delivery_feed"),
        read_table(spark, source_dir, "bonus_outbox"),
    )


# Dimensions, fact and reports.

def load_dim_couriers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _warehouse(spark, source_dir).dim_couriers


def load_dim_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return _warehouse(spark, source_dir).dim_users


def load_dim_restaurants(spark: SparkSession, source_dir: str) -> DataFrame:
    return _warehouse(spark, source_dir).dim_restaurants


def load_dim_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    return _warehouse(spark, source_dir).dim_timestamps


def load_dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _warehouse(spark, source_dir).dim_products


def load_dim_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    return _warehouse(spark, source_dir).dim_deliveries


def load_dim_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _warehouse(spark, source_dir).dim_orders


def load_fact_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _warehouse(spark, source_dir).fct_product_sales


def settlement_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each restaurant is owed per day from closed orders."""
    return _reports(spark, source_dir).settlement_report()


def settlement_report_all_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily settlement counting facts whatever the state of their versions."""
    return _reports(spark, source_dir).settlement_report(versions="all")


def courier_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each courier is owed per month, keyed by the courier dimension id."""
    return _reports(spark, source_dir).courier_ledger()


def courier_ledger_by_business_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly courier ledger keyed by the courier's own identifier."""
    return _reports(spark, source_dir).courier_ledger(key="business")


def courier_monthly_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each courier's mean monthly rating and the payout tier it selects."""
    w = _reports(spark, source_dir)
    rating = monthly_rating(w.courier_orders)
    keys = w.dim_couriers.select(F.col("id").alias("courier_sid"), F.col("courier_id"))
    return rating.join(keys, "courier_sid").select(
        "courier_id", "settlement_year", "settlement_month", "orders_count", "rate_sum", "rate_avg", "tier_pct", "tier_floor"
    )


def courier_order_payouts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-order courier payout behind the monthly ledger."""
    w = _reports(spark, source_dir)
    rows = order_payouts(w.courier_orders)
    return rows.select(
        "order_key", F.col("delivery_key").alias("delivery_id"), F.col("courier_key").alias("courier_id"),
        "settlement_year", "settlement_month", "order_total", "month_rate_avg", "tier_pct", "tier_floor",
        F.col("_payout").cast("decimal(14,2)").alias("payout"),
    )


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each reconciled order's total with its delivery."""
    w = _reports(spark, source_dir)
    return _order_totals(w.fct_product_sales, w.dim_deliveries, w.dim_orders).select(
        "order_key", F.col("delivery_key").alias("delivery_id"), "line_count", "order_total",
        "bonus_payment_sum", "bonus_grant_sum", "tip_sum", "courier_rate",
    )


def current_menu(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products on offer now, flagging those whose restaurant version has closed."""
    w = _warehouse(spark, source_dir)
    return diagnostics.current_menu(w.dim_products, w.dim_restaurants)


def stale_open_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open product versions tied to a closed restaurant version."""
    w = _warehouse(spark, source_dir)
    return diagnostics.stale_open_products(w.dim_products, w.dim_restaurants)


def version_interval_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions whose validity ends before it starts."""
    w = _warehouse(spark, source_dir)
    return diagnostics.version_interval_anomalies(w.dim_users, w.dim_restaurants, w.dim_products)


# Second runs after a cursor.

def upsert_deliveries_after_cursor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge deliveries staged after the middle id into the dimension built before it."""
    feed = read_table(spark, source_dir, "delivery_feed")
    couriers = _warehouse(spark, source_dir).dim_couriers
    cursor = middle_id(feed)
    cols = ["delivery_id", "courier_id", "delivery_ts", "address", "courier_rate", "tip_sum"]

    def values(rows: DataFrame) -> DataFrame:
        v = delivery_values(latest_delivery_rows(rows), couriers, None)
        return v.select("delivery_id", F.col("courier_key").alias("courier_id"), F.col("update_ts").alias("delivery_ts"),
                        "address", "courier_rate", "tip_sum")

    first = assign_ids(values(feed.where(F.col("id") <= cursor)), ["delivery_id"]).select("id", *cols)
    second = values(_changed_key_history(feed, cursor))
    return upsert(first, second, ["delivery_id"])


def insert_only_couriers_after_cursor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add couriers first seen after the middle id; known couriers never change."""
    feed = read_table(spark, source_dir, "courier_feed")
    cursor = middle_id(feed)
    first = assign_ids(courier_first_names(feed.where(F.col("id") <= cursor)), ["courier_id"]).select(
        "id", "courier_id", "courier_name"
    )
    return insert_only(first, courier_first_names(feed.where(F.col("id") > cursor)), ["courier_id"])


# Staging.

def _stage(spark: SparkSession, source_dir: str, source: str) -> DataFrame:
    spec = staging.FEED_BY_SOURCE[source]
    return staging.extract(spec, read_table(spark, source_dir, source), 0, 0)


def stage_bonus_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stage(spark, source_dir, "bonus_users")


def stage_bonus_ranks(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stage(spark, source_dir, "bonus_ranks")


def stage_bonus_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stage(spark, source_dir, "bonus_outbox")


def stage_order_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stage(spark, source_dir, "user_docs")


def stage_restaurants(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stage(spark, source_dir, "restaurant_docs")


def stage_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stage(spark, source_dir, "order_docs")


def stage_couriers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stage(spark, source_dir, "courier_feed")


def stage_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stage(spark, source_dir, "delivery_feed")


def feed_cursor_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each staging feed's cursor after a first load of all input."""
    parts = []
    for spec in staging.FEEDS:
        batch = staging.extract(spec, read_table(spark, source_dir, spec.source), 0, 0)
        parts.append(staging.cursor_after(spec, batch, 0))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Checks.

def _load_outputs(w: Warehouse) -> dict[str, DataFrame]:
    return {
        "dim_couriers": w.dim_couriers,
        "dim_users": w.dim_users,
        "dim_restaurants": w.dim_restaurants,
        "dim_timestamps": w.dim_timestamps,
        "dim_products": w.dim_products,
        "dim_deliveries": w.dim_deliveries,
        "dim_orders": w.dim_orders,
        "fact_product_sales": w.fct_product_sales,
        "settlement_report": w.settlement_report(),
        "courier_ledger": w.courier_ledger(),
    }


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mandatory warehouse columns holding nulls after a load."""
    return checks.null_violations(_load_outputs(_warehouse(spark, source_dir)))


def check_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warehouse rows breaking the declared value ranges."""
    return checks.range_violations(_load_outputs(_warehouse(spark, source_dir)))


def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged data that would repeat a warehouse key."""
    f = read_feeds(spark, source_dir)
    versioned = {"user_docs": f.user_docs, "restaurant_docs": f.restaurant_docs,
                 "order_docs": f.order_docs, "delivery_feed": f.delivery_feed}
    return checks.staged_key_conflicts(f.order_docs, f.delivery_feed, f.courier_feed, versioned)


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged references to things that do not exist."""
    f = read_feeds(spark, source_dir)
    return checks.staged_orphans(f.order_docs, f.delivery_feed, f.bonus_outbox, f.courier_feed, f.user_docs, f.restaurant_docs)


# Audits.

def menu_price_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order items charged at another price than the restaurant's menu showed at that time."""
    return audits.menu_price_audit(read_table(spark, source_dir, "order_docs"), read_table(spark, source_dir, "restaurant_docs"))


def settlement_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders that a later correction moved to another settlement day or out of settlement."""
    w = _reports(spark, source_dir)
    return audits.settlement_corrections(w.feeds.order_docs, w.latest_orders, w.fact_parts.lines)


def rejected_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders held out of the sales fact, with every reason that holds for them."""
    w = _reports(spark, source_dir)
    bonus = latest_bonus_event_per_order(bonus_events(w.feeds.bonus_outbox))
    found = held_back_orders(order_needs(w.latest_orders), w.latest_deliveries, bonus, w.dim_users, w.dim_restaurants, w.dim_deliveries, w.fact_parts.lines)
    return found.select("order_key", "reason")


def bonus_account_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every loyalty account's customer, rank, and bonus points earned and spent."""
    w = _reports(spark, source_dir)
    return audits.bonus_account_statement(w.feeds.bonus_users, w.feeds.bonus_ranks, w.feeds.bonus_outbox, w.dim_users)


def reconcile_order_money(spark: SparkSession, source_dir: str) -> DataFrame:
    """Amounts that the order, delivery and bonus systems hold differently for one order."""
    w = _reports(spark, source_dir)
    return audits.reconcile_order_money(w.latest_orders, w.feeds.delivery_feed, w.feeds.bonus_outbox)


# Customers.

def restaurant_service_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long each restaurant's customers wait for their orders, per month."""
    return insights.restaurant_service_times(read_table(spark, source_dir, "order_docs"))


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many of the customers won in each month order again in the months after."""
    return insights.customer_retention(read_table(spark, source_dir, "order_docs"))


def products_ordered_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which products are ordered together, and how often."""
    w = _reports(spark, source_dir)
    return insights.products_ordered_together(w.fact_parts.lines, w.latest_orders)
