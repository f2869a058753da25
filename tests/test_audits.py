"""Audits, compared with plain Python over the smallest tables, and their building blocks on rows made up for the test."""

from __future__ import annotations

import ast
import json
import random
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from platewise import jobs
from platewise.operators.versions import version_at
from platewise.sources.tables import read_table


def _payload(text):
    try:
        return json.loads(text, parse_float=Decimal, parse_constant=lambda _: None)
    except ValueError:
        try:
            return json.loads(json.dumps(ast.literal_eval(text.replace(": nan", ": None"))), parse_float=Decimal)
        except (ValueError, SyntaxError):
            return None


def _decoded(spark, folder, name):
    rows = [(r, _payload(r.object_value)) for r in read_table(spark, folder, name).collect()]
    return sorted(((r.object_id, r.update_ts, r.id, p) for r, p in rows if p is not None), key=lambda x: x[:3])


def _cents(x):
    return x if x is None else Decimal(x).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_menu_price_audit(spark, sf001):
    menus = defaultdict(dict)
    for key, at, _, p in _decoded(spark, sf001, "restaurant_docs"):
        menus[key][at] = {i["_id"]: Decimal(i["price"]) for i in reversed(p.get("menu") or [])}
    want = []
    for key, p in {k: p for k, _, _, p in _decoded(spark, sf001, "order_docs")}.items():
        if not p.get("date"):
            continue
        at, restaurant = datetime.fromisoformat(p["date"]), (p.get("restaurant") or {}).get("id")
        before = [t for t in menus[restaurant] if t <= at]
        menu = menus[restaurant][max(before)] if before else {}
        for i in p.get("order_items") or []:
            listed = menu.get(i["id"])
            if i.get("price") is not None and Decimal(i["price"]) != listed:
                off = None if listed is None else (Decimal(i["price"]) - listed) * int(i["quantity"])
                want.append((key, restaurant, i["id"], at, _cents(i["price"]), _cents(listed), int(i["quantity"]), _cents(off)))
    got = [tuple(r) for r in jobs.menu_price_audit(spark, sf001).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr) and got


def test_bonus_accounts(spark, sf001):
    ranks = {r.id: r.name for r in read_table(spark, sf001, "bonus_ranks").collect()}
    rank, last = {}, {}
    for e in read_table(spark, sf001, "bonus_outbox").orderBy("id").collect():
        p = _payload(e.event_value) if e.event_value.startswith("{") else None
        if p and e.event_type == "user_rank":
            rank[int(p["user_id"])] = ranks.get(int(p["rank_id"]))
        elif p and e.event_type == "bonus_transaction" and p.get("order_id"):
            last[p["order_id"]] = p
    sums = defaultdict(lambda: [0, Decimal(0), Decimal(0)])
    for p in last.values():
        own = sums[int(p["user_id"])]
        own[0] += 1
        for place, field in ((1, "bonus_payment"), (2, "bonus_grant")):
            own[place] += sum(Decimal(line.get(field) or 0) for line in p.get("product_payments") or [])
    names = {k: p.get("name") for k, _, _, p in _decoded(spark, sf001, "user_docs")}
    want = {
        (u.id, u.order_user_id, names.get(u.order_user_id), rank.get(u.id), sums[u.id][0], _cents(sums[u.id][1]), _cents(sums[u.id][2]))
        for u in read_table(spark, sf001, "bonus_users").collect()
    }
    assert {tuple(r) for r in jobs.bonus_account_statement(spark, sf001).collect()} == want


def test_every_order_is_sold_or_held_back(spark, sf001):
    held = {r.order_key for r in jobs.rejected_orders(spark, sf001).collect()}
    sold = {r.order_key for r in jobs.order_totals(spark, sf001).collect()} if "order_key" in jobs.order_totals(spark, sf001).columns else None
    orders = {key for key, *_ in _decoded(spark, sf001, "order_docs")}
    assert held and held < orders and (sold is None or (held | sold == orders and not held & sold))


def test_version_at_an_instant(spark):
    rng = random.Random(4)
    start = datetime(2024, 1, 1)
    time = lambda: start + timedelta(seconds=rng.randrange(60))
    versions = [(rng.choice("aab"), time()) for _ in range(40)]
    rows = [(i, rng.choice(["a", "b", "c", None]), time()) for i in range(200)] + [(999, "a", None)]
    got = version_at(
        spark.createDataFrame(rows, "n int, k string, at timestamp_ntz"), spark.createDataFrame(versions, "k string, active_from timestamp_ntz"), "k", "at")
    want = {n: max((v for key, v in versions if at and key == k and v <= at), default=None) for n, k, at in rows}
    assert {r.n: r.active_from for r in got.collect()} == want and got.count() == len(rows)
