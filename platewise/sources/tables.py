"""Reading the raw feed tables, with declared schemas, from a folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ..schemas import SOURCE_TABLES
from .paged_api import PagedApi


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw feed, read with its declared schema (no inference)."""
    return spark.read.schema(SOURCE_TABLES[name]).parquet(table_path(folder, name))


@dataclass
class Feeds:
    """The eight raw feeds of one load. Couriers and deliveries may come from an API instead of a table."""

    bonus_users: DataFrame
    bonus_ranks: DataFrame
    bonus_outbox: DataFrame
    user_docs: DataFrame
    restaurant_docs: DataFrame
    order_docs: DataFrame
    courier_feed: DataFrame | PagedApi
    delivery_feed: DataFrame | PagedApi

    def get(self, name: str) -> DataFrame | PagedApi:
        return getattr(self, name)


def read_feeds(spark: SparkSession, folder: str) -> Feeds:
    return Feeds(**{name: read_table(spark, folder, name) for name in SOURCE_TABLES})
