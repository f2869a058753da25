"""One batch build of the whole model from the staged feeds.

Each table is built once per ``Warehouse`` and shared by everything that reads it, so a
report and the dimensions under it come from one consistent numbering.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.versions import keyed_versions, latest_per_key
from ..schemas import OPEN_END
from ..session import checkpoint_dir
from ..sources.tables import Feeds
from . import dimensions as dims
from . import marts
from .decode import bonus_events, latest_bonus_event_per_order
from .facts import FactParts, build_fact, fact_product_sales


class Warehouse:
    """Lazily built dimensions, fact and reports over one set of staged feeds."""

    def __init__(self, feeds: Feeds):
        self.feeds = feeds
        checkpoint_dir(feeds.order_docs.sparkSession)

    @cached_property
    def latest_orders(self) -> DataFrame:
        """Latest decoded order versions, decoded once and checkpointed for every reader."""
        return dims.latest_order_rows(self.feeds.order_docs).checkpoint(eager=True)

    @cached_property
    def latest_deliveries(self) -> DataFrame:
        """Latest decoded delivery versions, decoded once and checkpointed for every reader."""
        return dims.latest_delivery_rows(self.feeds.delivery_feed).checkpoint(eager=True)

    @cached_property
    def dim_couriers(self) -> DataFrame:
        return dims.dim_couriers(self.feeds.courier_feed)

    @cached_property
    def dim_users(self) -> DataFrame:
        return dims.dim_users(self.feeds.user_docs)

    @cached_property
    def dim_restaurants(self) -> DataFrame:
        return dims.dim_restaurants(self.feeds.restaurant_docs)

    @cached_property
    def dim_timestamps(self) -> DataFrame:
        return dims.dim_timestamps(self.feeds.order_docs, self.feeds.delivery_feed)

    @cached_property
    def dim_products(self) -> DataFrame:
        return dims.dim_products(self.feeds.restaurant_docs, self.dim_restaurants)

    @cached_property
    def dim_deliveries(self) -> DataFrame:
        return dims.dim_deliveries(self.latest_deliveries, self.dim_couriers, self.dim_timestamps)

    @cached_property
    def dim_orders(self) -> DataFrame:
        return dims.dim_orders(self.latest_orders, self.dim_users, self.dim_restaurants, self.dim_timestamps)

    @cached_property
    def fact_parts(self) -> FactParts:
        return build_fact(
            self.latest_orders, self.latest_deliveries, latest_bonus_event_per_order(bonus_events(self.feeds.bonus_outbox)),
            self.dim_orders, self.dim_deliveries, self.dim_products,
        )

    @cached_property
    def fct_product_sales(self) -> DataFrame:
        return fact_product_sales(self.fact_parts)

    def settlement_report(self, versions: str = "open") -> DataFrame:
        return marts.settlement_report(
            self.fct_product_sales, self.dim_orders, self.dim_products, self.dim_restaurants,
            self.dim_timestamps, versions=versions,
        )

    @cached_property
    def courier_orders(self) -> DataFrame:
        """Per-order rows, stored once: the ledger reads them for the monthly means and for the payouts."""
        return marts.courier_orders(
            self.fct_product_sales, self.dim_orders, self.dim_deliveries, self.dim_couriers, self.dim_timestamps
        ).checkpoint(eager=True)

    def courier_ledger(self, key: str = "surrogate") -> DataFrame:
        return marts.courier_ledger(self.courier_orders, key=key)

    def tables(self) -> dict[str, DataFrame]:
        """Every dimension, the fact and both reports, by warehouse table name."""
        return {
            "dm_couriers": self.dim_couriers,
            "dm_users": self.dim_users,
            "dm_restaurants": self.dim_restaurants,
            "dm_timestamps": self.dim_timestamps,
            "dm_products": self.dim_products,
            "dm_deliveries": self.dim_deliveries,
            "dm_orders": self.dim_orders,
            "fct_product_sales": self.fct_product_sales,
            "dm_settlement_report": self.settlement_report(),
            "dm_courier_ledger": self.courier_ledger(),
        }


def _open_rows(versions: DataFrame, key: str) -> DataFrame:
    """The open version of each key, with the key as its id."""
    values = [c for c in versions.columns if c not in (key, "active_from")]
    last = latest_per_key(versions, [key], ["active_from"], values)
    return last.withColumns({"id": F.col(key), "active_to": F.lit(OPEN_END).cast("timestamp_ntz")})


class KeyedWarehouse(Warehouse):
    """The same model with business keys in place of row ids, for reports that show no ids.

    Numbering a table sorts and checkpoints it; joining on its key needs neither. Users and
    products are reduced to their open versions, the only ones that orders and the fact bind
    to. Couriers stay numbered, as their ledger shows the number.
    """

    dim_timestamps = None  # an order's time id is its instant

    @cached_property
    def dim_users(self) -> DataFrame:
        return _open_rows(dims.user_versions(self.feeds.user_docs), "user_id")

    @cached_property
    def dim_restaurants(self) -> DataFrame:
        return keyed_versions(dims.restaurant_versions(self.feeds.restaurant_docs), "restaurant_id")

    @cached_property
    def dim_products(self) -> DataFrame:
        return _open_rows(dims.product_versions(self.feeds.restaurant_docs, self.dim_restaurants), "product_id")

    @cached_property
    def dim_deliveries(self) -> DataFrame:
        known = self.latest_deliveries.where(F.col("update_ts").isNotNull())
        return dims.delivery_values(known, self.dim_couriers, None).withColumn("id", F.col("delivery_id"))

    @cached_property
    def dim_orders(self) -> DataFrame:
        rows = dims.order_values(self.latest_orders, self.dim_users, self.dim_restaurants, None)
        return rows.withColumn("id", F.col("order_key"))
