"""The scheduled load over the smallest tables: rerun, restart and staging cursors."""

from __future__ import annotations

import dataclasses
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from platewise.plans import diagnostics
from platewise.plans.decode import parsed_once
from platewise.plans.warehouse import Warehouse
from platewise.schemas import ENVELOPE_TABLES
from platewise.session import new_work_folder
from platewise.sources.tables import read_feeds


BINDING_FREE = ["order_key", "product_id", "delivery_id", "count", "price", "total_sum", "bonus_payment", "bonus_grant"]
INSTANT = "2024-01-01 00:00:00"


def _rows(df, columns=None):
    return sorted(map(tuple, df.select(*(columns or df.columns)).collect()), key=repr)


def _built(feeds):
    """{order: {product: (line, start of the bound product version)}} of a build from scratch."""
    warehouse = Warehouse(feeds)
    versions = warehouse.dim_products.select(F.col("id").alias("product_id"), "active_from")
    lines = warehouse.fact_parts.lines.join(versions, "product_id").drop("product_id", "delivery_id", "order_id")
    found = defaultdict(dict)
    for r in lines.collect():
        found[r.order_key][r.product_key] = ((r.delivery_key, r["count"], r.price, r.total_sum, r.bonus_payment, r.bonus_grant), r.active_from)
    return found


def test_a_load_parses_payloads_once(spark, sf001):
    sources = read_feeds(spark, sf001)
    # A cut payload, made up for the test.
    cut = F.when(F.col("id") == 3, F.lit('{"_id": "x"')).otherwise(F.col("object_value"))
    sources = dataclasses.replace(sources, order_docs=sources.order_docs.withColumn("object_value", cut))
    parsed = parsed_once(sources, new_work_folder(spark, "test-payloads"))
    unread = [diagnostics.quarantine_undecodable_payloads({t: f.get(t) for t in ENVELOPE_TABLES}, f.bonus_outbox) for f in (sources, parsed)]
    plans = [found._jdf.queryExecution().optimizedPlan().toString() for found in unread]
    assert "from_json" in plans[0] and "from_json" not in plans[1]
    assert "name" not in parsed.order_docs.select("p.order_items").schema.simpleString(), "only the fields that a load needs are kept"
    rows = _rows(unread[1])
    assert rows == _rows(unread[0]) and ("order_docs", 3) in {r[:2] for r in rows}
