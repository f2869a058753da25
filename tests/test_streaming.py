"""Streams over feeds stored as one file or as a folder of part files."""

from __future__ import annotations

from platewise import jobs
from platewise.plans import streaming_jobs
from platewise.plans.warehouse import KeyedWarehouse
from platewise.session import new_work_folder
from platewise.sources.tables import read_feeds, read_table, table_path


def test_file_and_folder_layouts_agree(spark, sf001, tmp_path):
    folder = str(tmp_path / "feeds")
    parts = {name: read_table(spark, sf001, name).repartition(2).persist() for name in ("bonus_outbox", "order_docs")}
    for name, rows in parts.items():
        rows.write.parquet(table_path(folder, name))
    work = new_work_folder(spark, "test-stream")
    staged = streaming_jobs.stage_bonus_events_stream(spark, folder, work)
    assert staged.count() == parts["bonus_outbox"].count() > 0
    parts["bonus_outbox"].limit(5).write.mode("append").parquet(table_path(folder, "bonus_outbox"))
    assert streaming_jobs.stage_bonus_events_stream(spark, folder, work).count() == parts["bonus_outbox"].count() + 5, "only the new file is staged"

    staged_twice = new_work_folder(spark, "test-stream")
    streaming_jobs.latest_order_status_stream(spark, folder, staged_twice, files_per_batch=1)
    assert streaming_jobs.latest_order_status_stream(spark, folder, staged_twice).exceptAll(
        streaming_jobs.latest_order_status_stream(spark, sf001, new_work_folder(spark, "test-stream"))).isEmpty()
    statuses = [
        {tuple(r) for r in streaming_jobs.latest_order_status_stream(spark, source, new_work_folder(spark, "test-stream")).collect()}
        for source in (sf001, folder)
    ]
    assert statuses[0] == statuses[1] and statuses[0]


def test_model_follows_late_files_and_a_restart(spark, sf001, tmp_path):
    folder, work = str(tmp_path / "feeds"), new_work_folder(spark, "test-stream")
    feeds = {name: read_table(spark, sf001, name) for name in streaming_jobs.REPORT_INPUTS}
    # First the orders without most of what they need, then the rest.
    late = {"delivery_feed": "id % 3 = 0", "bonus_outbox": "id % 2 = 0", "order_docs": "id % 5 = 0", "restaurant_docs": "id % 4 = 0"}
    for name, rows in feeds.items():
        rows.where(f"not ({late.get(name, 'false')})").coalesce(1).write.parquet(table_path(folder, name))
    first = streaming_jobs.model_stream(spark, folder, work, reports=True)
    for name, rule in late.items():
        feeds[name].where(rule).coalesce(1).write.mode("append").parquet(table_path(folder, name))
    last = streaming_jobs.model_stream(spark, folder, work, reports=True)
    assert 0 < first.rows("fct_product_sales") < last.rows("fct_product_sales") and last.number == first.number + 1
    got = {tuple(r) for r in last.read("dm_settlement_report").collect()}
    assert got == {tuple(r) for r in jobs.settlement_report(spark, sf001).collect()}
    lines = KeyedWarehouse(read_feeds(spark, sf001)).fact_parts.lines
    columns = ["order_key", "product_key", "delivery_key", "count", "price", "total_sum", "bonus_payment", "bonus_grant"]
    assert {tuple(r) for r in last.read("fct_product_sales").select(*columns).collect()} == {tuple(r) for r in lines.select(*columns).collect()}
