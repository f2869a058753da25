"""Operators on small rows built here, odd rows included; all values are made up."""

from __future__ import annotations

import datetime as dt
import ast
import json
import math
import re
from decimal import Decimal

from pyspark.sql import functions as F

from platewise import schemas
from platewise.functions.payloads import decode_columns, decode_strict_json
from platewise.operators.ids import assign_ids
from platewise.operators.merge import insert_only, upsert
from platewise.operators.versions import greatest_before, latest_per_key, type2_intervals
from platewise.plans.diagnostics import quarantine_undecodable_payloads
from platewise.plans.marts import monthly_rating


def test_decode_both_forms_and_rejects(spark):
    rows = [
        (1, "a", "{'_id': 'a', 'name': \"O'Neil\", 'login': None}"),
        (2, "b", '{"_id": "b", "name": "Bo", "login": "bo"}'),
        (3, "c", "{'_id': 'c', 'name': 'Ки"),  # truncated on purpose
        (4, "d", "{'_id': 'd', 'name': 'it\\'s', 'login': nan}"),
        (5, "e", "{'_id': 'e', 'name': null}"),  # mixes the two vocabularies
        (6, "f", '{"_id": "f", "name": "x", "login": NaN}'),
        (7, "g", '{"_id": "g", "name": "x"} junk'),
        (8, "h", '{"_id": "h", "name": "} x"} \n'),
        (9, "i", "{'_id': 'i', 'login': None} {'_id': 'j'}"),
    ]
    df = spark.createDataFrame(rows, "id long, object_id string, object_value string")
    out = {r.id: r for r in decode_columns(df, "object_value", schemas.USER_PAYLOAD).collect()}
    assert out[1].p_form == "literal" and out[1].p.name == "O'Neil" and out[1].p.login is None
    assert out[2].p_form == "json" and out[2].p.login == "bo"
    assert out[3].p_form == "undecodable" and out[3].p is None
    assert out[4].p.name == "it's" and out[4].p.login is None
    assert out[5].p_form == "undecodable"
    assert out[6].p_form == "json" and out[6].p.login is None
    assert out[7].p_form == out[9].p_form == "undecodable" and out[7].p is None and out[8].p.name == "} x"
    assert json.loads(out[1].p_json) == {"_id": "a", "name": "O'Neil", "login": None}


def test_filters_do_not_repeat_the_parsing(spark):
    rows = spark.createDataFrame([(1, "a", "{'_id': 'a'}", "bonus_transaction", "{}")], "id long, object_id string, object_value string, event_type string, event_value string")
    payloads = decode_columns(rows, "object_value", schemas.ORDER_PAYLOAD).where("p is not null and p.final_status is not null").select("id", "p")
    events = decode_strict_json(rows, "event_value", schemas.BONUS_TRANSACTION).where("p_ok and p.order_id is not null").select("id", "p")
    for found in (payloads, events):
        # One parse by the schema, and one without it for texts that do not fit.
        assert found._jdf.queryExecution().optimizedPlan().toString().count("from_json(") <= 2


def test_quarantine_does_not_work_out_the_form(spark):
    # The second text is cut off on purpose.
    docs = spark.createDataFrame([(1, "a", "{'_id': 'a'}"), (2, "b", "{'_id': 'b")], "id long, object_id string, object_value string")
    outbox = spark.createDataFrame([(3, "bonus_transaction", "{"), (4, "user_rank", "{}")], "id long, event_type string, event_value string")
    found = quarantine_undecodable_payloads({"user_docs": docs}, outbox)
    assert {tuple(r) for r in found.collect()} == {("user_docs", 2, "b"), ("bonus_outbox", 3, "bonus_transaction")}
    # The only search for all parts of a text is that of texts with bare words.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all(") <= 1


def test_fields_of_unexpected_types_are_null_in_valid_payloads(spark):
    valid = [
        '{"_id": "a", "user": "u1", "order_items": {}, "cost": 3}',
        "{'_id': 'a', 'user': 'u1', 'cost': 3, 'payment': None}",
        '{"_id": "a", "order_items": ["x"], "cost": 3}',
    ]
    broken = ['{"_id": "a", "user": "u1"', '{"_id": "a", "user": "u1"} junk', "", None]
    df = spark.createDataFrame([(t,) for t in valid + broken], "object_value string")
    out = {r.object_value: r for r in decode_columns(df, "object_value", schemas.ORDER_PAYLOAD).collect()}
    for text in valid:
        p = out[text].p
        assert (p["_id"], p.cost, p.user, p.order_items) == ("a", "3", None, None), text
    assert [out[t].p_form for t in valid] == ["json", "literal", "json"]
    assert all(out[t].p is None and out[t].p_form == "undecodable" for t in broken)

    events = [('{"order_id": 7, "product_payments": "none"}', "7"), ("{'order_id': 7}", None), ('{"order_id": 7', None)]
    df = spark.createDataFrame(events, "event_value string, expected string")
    for row in decode_strict_json(df, "event_value", schemas.BONUS_TRANSACTION).collect():
        assert row.p_ok == (row.expected is not None) and (row.p and row.p.order_id) == row.expected


def test_decode_matches_python_literal_parser(spark, sf01):
    df = spark.read.parquet(f"{sf01}/order_docs.parquet")
    out = decode_columns(df, "object_value", schemas.ORDER_PAYLOAD).select("object_value", "p_form", "p_json").collect()

    def py(text):
        try:
            return json.loads(text)
        except ValueError:
            pass
        try:
            return ast.literal_eval(re.sub(r"(?<=: )nan(?=[,}])", "None", text))
        except Exception:
            return None

    def clean(v):
        if isinstance(v, float) and math.isnan(v):
            return None
        if isinstance(v, dict):
            return {k: clean(x) for k, x in v.items()}
        if isinstance(v, list):
            return [clean(x) for x in v]
        return v

    for r in out:
        expected = clean(py(r.object_value))
        got = None if r.p_json is None else json.loads(r.p_json)
        assert got == expected


def test_assign_ids_is_gap_free_and_ordered(spark):
    keys = [f"k{i:04d}" for i in range(500)]
    df = spark.createDataFrame([(k,) for k in reversed(keys)], "key string").repartition(7)
    out = assign_ids(df, ["key"], start=10, num_partitions=5).orderBy("id").collect()
    assert [r.id for r in out] == list(range(11, 511))
    assert [r.key for r in out] == keys


def test_latest_per_key_takes_greatest_time_then_id(spark):
    t = dt.datetime(2023, 1, 1)
    df = spark.createDataFrame(
        [("a", t, 1, "x"), ("a", t, 2, "y"), ("a", t - dt.timedelta(days=1), 3, "z"), ("b", t, 1, "w")],
        "k string, ts timestamp_ntz, id long, v string",
    )
    out = {r.k: r.v for r in latest_per_key(df, ["k"], ["ts", "id"], ["v"]).collect()}
    assert out == {"a": "y", "b": "w"}


def test_type2_intervals_close_at_next_start_minus_one_second(spark):
    t = dt.datetime(2023, 1, 1, 12)
    df = spark.createDataFrame(
        [("a", t), ("a", t + dt.timedelta(milliseconds=500)), ("a", t + dt.timedelta(days=1)), ("b", t)],
        "key string, active_from timestamp_ntz",
    )
    out = sorted(tuple(r) for r in type2_intervals(df, "key").select("id", "key", "active_from", "active_to").collect())
    assert out[0][3] == t + dt.timedelta(milliseconds=500) - dt.timedelta(seconds=1)
    assert out[0][3] < out[0][2]
    assert out[2][3] == schemas.OPEN_END and out[3][3] == schemas.OPEN_END
    assert [r[0] for r in out] == [1, 2, 3, 4]


def test_upsert_keeps_ids_and_numbers_new_keys_after_max(spark):
    target = spark.createDataFrame([(1, "b", "old"), (2, "d", "keep")], "id long, k string, v string")
    updates = spark.createDataFrame([("b", "new"), ("a", "fresh"), ("c", "fresh")], "k string, v string")
    out = {r.k: (r.id, r.v) for r in upsert(target, updates, ["k"]).collect()}
    assert out == {"b": (1, "new"), "d": (2, "keep"), "a": (3, "fresh"), "c": (4, "fresh")}
    ins = {r.k: (r.id, r.v) for r in insert_only(target, updates, ["k"]).collect()}
    assert ins["b"] == (1, "old") and ins["a"] == (3, "fresh")


def test_greatest_before_spans_blocks(spark):
    t0 = dt.datetime(2023, 1, 1)
    rows = [(i, t0 + dt.timedelta(seconds=(i * 37) % 11)) for i in range(1, 60)]
    df = spark.createDataFrame(rows, "id long, ts timestamp_ntz")
    out = {r.id: r.prev for r in greatest_before(df, "id", "ts", "prev", block=8).collect()}
    best = None
    for i, ts in rows:
        assert out[i] == best
        best = ts if best is None else max(best, ts)


def test_tier_boundaries_take_the_higher_tier(spark):
    means = ["3.999", "4", "4.499", "4.5", "4.8996", "4.9"]
    rows = []
    for i, m in enumerate(means):
        # Ten orders per courier-month whose ratings average exactly m.
        total = Decimal(m) * 10
        rest = total - Decimal("4.999") * 9 if Decimal(m) > Decimal("4.5") else None
        vals = [Decimal(m)] * 10 if rest is None else [Decimal("4.999")] * 9 + [rest]
        rows += [(i, 2023, 1, v.quantize(Decimal("0.0001"))) for v in vals]
    df = spark.createDataFrame(rows, "courier_sid long, settlement_year int, settlement_month int, courier_rate decimal(10,4)")
    out = {r.courier_sid: r for r in monthly_rating(df).collect()}
    assert [out[i].tier_floor for i in range(6)] == [100, 150, 150, 175, 175, 200]
    assert out[4].rate_avg == Decimal("4.900")
    assert [out[i].tier_pct for i in range(6)] == [Decimal(x) for x in ("0.05", "0.07", "0.07", "0.08", "0.08", "0.10")]


def test_payload_casts_quoted_numbers(spark):
    df = spark.createDataFrame([(1, "o", "{'_id': 'o', 'order_items': [{'id': 'p', 'price': '12.5', 'quantity': '2'}]}")],
                               "id long, object_id string, object_value string")
    out = decode_columns(df, "object_value", schemas.ORDER_PAYLOAD).select(F.col("p.order_items")[0].alias("i")).first().i
    assert out.price == "12.5" and out.quantity == "2"
