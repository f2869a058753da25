"""Streaming jobs: staging, latest order status and reports kept current per micro-batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.versions import latest_per_key
from ..schemas import BONUS_OUTBOX, SOURCE_TABLES
from ..session import checkpoint_dir, new_work_folder
from ..sources.store import Store, Table
from ..streaming import feeds as sf
from .decode import decodable, parsed_once
from .increments import MODEL, keep_latest, update_model
from .refresh import incremental_refresh, open_warehouse, sales_with_bindings, table_counts

ORDER_STATUS = {"order_status": Table("order_key string, order_status string, update_ts timestamp_ntz, staged_id bigint", ("order_key",))}
#: The position that says which micro-batch comes next.
NEXT_BATCH = "next_batch"

UNION_SCHEMA = sf.union_schema()

REPORT_INPUTS = ("order_docs", "delivery_feed", "bonus_outbox", "restaurant_docs", "user_docs", "courier_feed")


def stage_bonus_events_stream(spark: SparkSession, source_dir: str, work: str) -> DataFrame:
    """Append the outbox to staging as a stream; every event exactly once across restarts."""
    staged = f"{work}/stg_bonus_events"

    def on_batch(batch: DataFrame, epoch: int) -> None:
        sf.write_batch(batch, staged, epoch)

    sf.run_available_now(sf.feed_stream(spark, source_dir, "bonus_outbox"), f"{work}/_chk_bonus", on_batch)
    return sf.read_batches(spark, staged, BONUS_OUTBOX).select(*BONUS_OUTBOX.fieldNames())


def _updated_by_stream(spark: SparkSession, stream: DataFrame, work: str, tables: dict[str, Table], update: Callable[[Store, DataFrame], None]) -> Store:
    """Tables that ``update`` brings up to date with each micro-batch's rows.

    They live in a store under ``work``. Only the parts that a batch touches are written, and a
    batch is published together with its number. So one that runs again after a restart is
    either taken up from the state before it or, if it was published, left out.
    """
    staged, root = f"{work}/rows", f"{work}/tables"

    def on_batch(batch: DataFrame, epoch: int) -> None:
        store = Store(spark, root, tables)
        if epoch < store.cursors.get(NEXT_BATCH, 0):
            return
        sf.write_batch(batch, staged, epoch)
        update(store, spark.read.schema(batch.schema).parquet(f"{staged}/batch={epoch}"))
        store.cursors[NEXT_BATCH] = epoch + 1
        store.publish()

    sf.run_available_now(stream, f"{work}/_progress", on_batch)
    return Store(spark, root, tables)


def latest_order_status_stream(spark: SparkSession, source_dir: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """Upsert each order's latest status per micro-batch; older versions never win."""
    checkpoint_dir(spark)

    def update(store: Store, batch: DataFrame) -> None:
        rows = decodable(batch, "order_docs").select(
            F.col("object_id").alias("order_key"), F.col("p.final_status").alias("order_status"), "update_ts", F.col("id").alias("staged_id")
        )
        order = ["update_ts", "staged_id"]
        keep_latest(store, "order_status", order, latest_per_key(rows, ["order_key"], order, ["order_status"]).checkpoint())

    stream = sf.feed_stream(spark, source_dir, "order_docs", files_per_batch)
    return _updated_by_stream(spark, stream, work, ORDER_STATUS, update).read("order_status")


def model_stream(spark: SparkSession, source_dir: str, work: str, reports: bool = False, files_per_batch: int | None = None) -> Store:
    """The whole model kept current as the six feeds stream in, and with ``reports`` also these.

    An order waits in the store, without time limit, until its delivery and bonus event have come.
    """
    def update(store: Store, batch: DataFrame) -> None:
        update_model(store, parsed_once(sf.staged_union_to_feeds(spark, batch), new_work_folder(spark, "payloads")), reports)

    checkpoint_dir(spark)
    stream = sf.union_stream(spark, source_dir, REPORT_INPUTS, files_per_batch)
    return _updated_by_stream(spark, stream, work, MODEL, update)


def stream_stage_bonus_events_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The outbox staged by a stream, run twice to show a restart adds nothing."""
    work = new_work_folder(spark, "stream-bonus")
    stage_bonus_events_stream(spark, source_dir, work)
    return stage_bonus_events_stream(spark, source_dir, work)


def stream_latest_order_status_job(spark: SparkSession, source_dir: str) -> DataFrame:
    work = new_work_folder(spark, "stream-status")
    return latest_order_status_stream(spark, source_dir, work)


def stream_settlement_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily settlement kept current as the six feeds stream in."""
    return model_stream(spark, source_dir, new_work_folder(spark, "stream-settlement"), reports=True).read("dm_settlement_report")


def stream_fact_with_late_bonus_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines matched with their delivery and bonus event however late either comes."""
    return sales_with_bindings(model_stream(spark, source_dir, new_work_folder(spark, "stream-fact"))).drop("product_active_from")


def stream_refresh_available_now_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The scheduled load run from micro-batches over all input available now."""
    work = new_work_folder(spark, "stream-refresh")
    staged = f"{work}/stream_rows"
    root = f"{work}/warehouse"

    def on_batch(batch: DataFrame, epoch: int) -> None:
        sf.write_batch(batch, staged, epoch)
        rows = sf.read_batches(spark, staged, UNION_SCHEMA)
        incremental_refresh(spark, sf.staged_union_to_feeds(spark, rows), root)

    sf.run_available_now(sf.union_stream(spark, source_dir, tuple(SOURCE_TABLES)), f"{work}/_chk_refresh", on_batch)
    return table_counts(open_warehouse(spark, root))
