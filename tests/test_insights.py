"""Customer reports and money checks, compared with plain Python over the smallest tables."""

from __future__ import annotations

import json
import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import Decimal
from itertools import combinations

import pytest
from test_audits import _cents, _decoded, _payload

from platewise import jobs
from platewise.operators.quantiles import group_quantiles
from platewise.plans.audits import reconcile_order_money
from platewise.plans.dimensions import latest_order_rows
from platewise.sources.tables import read_table


def _latest(spark, folder, name):
    return {key: (at, p) for key, at, _, p in _decoded(spark, folder, name)}


def _quantile(values, share):
    values, at = sorted(values), share * (len(values) - 1)
    low = values[math.floor(at)]
    return low + (values[math.ceil(at)] - low) * (at - math.floor(at))


def test_group_quantiles(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "a", "b", None]), rng.choice([None, rng.randrange(50)])) for _ in range(300)] + [("one", 7), ("none", None)]
    groups = defaultdict(list)
    for k, v in rows:
        if v is not None:
            groups[k].append(v)
    got = {r.k: (r.n, r.low, r.mid) for r in group_quantiles(spark.createDataFrame(rows, "k string, v long"), ["k"], "v", {"low": 0.1, "mid": 0.5}).collect()}
    assert got == {k: (len(v), pytest.approx(_quantile(v, 0.1)), pytest.approx(_quantile(v, 0.5))) for k, v in groups.items()}


def test_service_times(spark, sf001):
    waits = defaultdict(list)
    for _, p in _latest(spark, sf001, "order_docs").values():
        closed = [datetime.fromisoformat(s["dttm"]) for s in p.get("statuses") or [] if s["status"] == "CLOSED" and s.get("dttm")]
        if p.get("final_status") == "CLOSED" and p.get("date") and closed and (p.get("restaurant") or {}).get("id"):
            placed = datetime.fromisoformat(p["date"])
            waits[p["restaurant"]["id"], placed.year, placed.month].append((min(closed) - placed).total_seconds() / 60)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.restaurant_service_times(spark, sf001).collect()}
    assert got and got == {k: (len(v), pytest.approx(_quantile(v, 0.5)), pytest.approx(_quantile(v, 0.9))) for k, v in waits.items()}


def test_retention(spark, sf001):
    months = defaultdict(Counter)
    for at, p in _latest(spark, sf001, "order_docs").values():
        if p.get("final_status") == "CLOSED" and (p.get("user") or {}).get("id") is not None:
            months[p["user"]["id"]][at.year * 12 + at.month - 1] += 1
    won, active, orders = Counter(min(m) for m in months.values()), Counter(), Counter()
    for own in months.values():
        for month, n in own.items():
            active[min(own), month - min(own)] += 1
            orders[min(own), month - min(own)] += n
    want = {(date(f // 12, f % 12 + 1, 1), later, won[f], n, orders[f, later]) for (f, later), n in active.items()}
    assert {tuple(r) for r in jobs.customer_retention(spark, sf001).collect()} == want and want


def test_products_ordered_together(spark, sf001):
    w = jobs._reports(spark, sf001)
    closed = {k for k, (_, p) in _latest(spark, sf001, "order_docs").items() if p.get("final_status") == "CLOSED"}
    baskets = defaultdict(set)
    for r in w.fact_parts.lines.select("order_key", "product_key").collect():
        if r.order_key in closed:
            baskets[r.order_key].add(r.product_key)
    single = Counter(p for b in baskets.values() for p in b)
    pairs = Counter(pair for b in baskets.values() for pair in combinations(sorted(b), 2))
    want = {(a, b, n, single[a], single[b]) for (a, b), n in pairs.items()}
    assert {tuple(r) for r in jobs.products_ordered_together(spark, sf001).collect()} == want and want


def test_money_of_all_systems(spark, sf001):
    want, orders = set(), _latest(spark, sf001, "order_docs")
    number = lambda x: None if x is None else Decimal(x)

    def total(items, amount):
        found = [amount(i) for i in items or []]
        return sum(found) if found and None not in found else None

    def check(key, name, source, a, b):
        if a is not None and b is not None and _cents(a) != _cents(b):
            want.add((key, name, source, _cents(a), _cents(b), _cents(b) - _cents(a)))

    for key, (_, p) in orders.items():
        cost, spent = number(p.get("cost")), number(p.get("bonus_payment"))
        check(key, "items", key, cost, total(p.get("order_items"), lambda i: Decimal(i["price"]) * Decimal(i["quantity"])))
        check(key, "payment", key, None if None in (cost, spent) else cost - spent, number(p.get("payment")))
    for key, (_, p) in _latest(spark, sf001, "delivery_feed").items():
        if p.get("order_id") in orders:
            check(p["order_id"], "delivery", key, number(orders[p["order_id"]][1].get("cost")), number(p.get("sum")))
    events = {}
    for e in read_table(spark, sf001, "bonus_outbox").where("event_type = 'bonus_transaction'").orderBy("id").collect():
        p = _payload(e.event_value)
        if p and p.get("order_id") in orders:
            events[p["order_id"]] = (str(e.id), p)
    for key, (source, p) in events.items():
        for c in ("bonus_payment", "bonus_grant"):
            check(key, c, source, number(orders[key][1].get(c)), total(p.get("product_payments"), lambda i: number(i.get(c))))
    assert {tuple(r) for r in jobs.reconcile_order_money(spark, sf001).collect()} == want


def test_money_that_disagrees(spark):
    """Orders and deliveries made up for the test."""
    order = {"cost": "10.005", "payment": 8, "bonus_payment": 2, "bonus_grant": None, "order_items": [{"id": "p", "price": 5, "quantity": 2}]}
    at = datetime(2024, 1, 1)
    rows = lambda found: spark.createDataFrame([(i, k, json.dumps(p), at) for i, (k, p) in enumerate(found)], "id long, object_id string, object_value string, update_ts timestamp_ntz")
    events = spark.createDataFrame([(4, at, "bonus_transaction", json.dumps({"order_id": "a", "product_payments": [{"bonus_payment": 3, "bonus_grant": 1}]}))],
                                   "id long, event_ts timestamp_ntz, event_type string, event_value string")
    orders = rows([("a", order), ("b", {**order, "cost": 10, "order_items": []}), ("c", {"cost": None})])
    deliveries = rows([("d", {"order_id": "a", "sum": 10.01}), ("e", {"order_id": "b", "sum": 9}), ("f", {"order_id": None, "sum": 9})])
    got = {(r.order_key, r.check, r.source_id): str(r.difference) for r in reconcile_order_money(latest_order_rows(orders), deliveries, events).collect()}
    assert got == {("a", "items", "a"): "-0.01", ("a", "payment", "a"): "-0.01", ("b", "delivery", "e"): "-1.00", ("a", "bonus_payment", "4"): "1.00"}
