"""A five-order scenario whose reports were worked out by hand.

All names, ids and amounts below are made up for the test. One user, one restaurant
with two menu versions, two couriers; every order has one delivery 30 minutes later.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from platewise import schemas
from platewise.plans.warehouse import KeyedWarehouse, Warehouse
from platewise.sources.tables import Feeds


def ts(month, day, hour, minute=0):
    return dt.datetime(2022, month, day, hour, minute)


def lit(d) -> str:
    return repr(d)


@pytest.fixture(scope="module")
def feeds(spark):
    users = [(1, "u1", lit({"_id": "u1", "name": "Ann", "login": "ann"}), ts(1, 1, 9)),
             (2, "u1", lit({"_id": "u1", "name": "Anna", "login": "ann"}), ts(1, 15, 9))]
    menu1 = [{"_id": "p1", "name": "Soup", "price": 100}, {"_id": "p2", "name": "Pie", "price": 500}]
    menu2 = [{"_id": "p1", "name": "Soup", "price": 120}, {"_id": "p3", "name": "Chef's special", "price": 2000}]
    rests = [(1, "r1", lit({"_id": "r1", "name": "Alpha", "menu": menu1}), ts(1, 1, 10)),
             (2, "r1", lit({"_id": "r1", "name": "Alpha II", "menu": menu2}), ts(2, 1, 10))]
    couriers = [(1, "c1", lit({"_id": "c1", "name": "Kim"})), (2, "c2", lit({"_id": "c2", "name": "Lee"}))]
    orders_spec = [
        ("o1", ts(2, 10, 12), "CLOSED", [("p1", 2, 120), ("p3", 1, 2000)], [("p1", 40, 10), ("p3", 0, 100)], "c1", 5, 100),
        ("o2", ts(2, 10, 13), "CLOSED", [("p1", 1, 120.10)], [("p1", 0, 6)], "c1", 4, 10.10),
        ("o3", ts(2, 11, 12), "CANCELLED", [("p3", 1, 2000)], [("p3", 0, 0)], "c2", 3, 0),
        ("o4", ts(1, 31, 23, 50), "CLOSED", [("p2", 1, 500)], [("p2", 0, 25)], "c2", 5, 20),
        ("o5", ts(2, 9, 12), "CLOSED", [("p1", 1, 120)], None, "c2", 1, 0),
    ]
    order_rows, delivery_rows, events = [], [], []
    for i, (key, when, status, items, lines, courier, rate, tip) in enumerate(orders_spec, start=1):
        payload = {
            "_id": key, "user": {"id": "u1"}, "restaurant": {"id": "r1"}, "final_status": status,
            "order_items": [{"id": p, "name": p, "price": price, "quantity": q} for p, q, price in items],
            "update_ts": when.isoformat(),
        }
        order_rows.append((i, key, lit(payload), when))
        dwhen = when + dt.timedelta(minutes=30)
        d = {"delivery_id": f"d{i}", "order_id": key, "courier_id": courier, "address": "street 1",
             "rate": rate, "tip_sum": tip, "delivery_ts": str(dwhen)}
        delivery_rows.append((i, f"d{i}", lit(d), dwhen))
        if lines is not None:
            tx = {"user_id": 1, "order_id": key, "product_payments": [
                {"product_id": p, "bonus_payment": paid, "bonus_grant": granted} for p, paid, granted in lines]}
            events.append((i, when, "bonus_transaction", json.dumps(tx)))
    return Feeds(
        bonus_users=spark.createDataFrame([(1, "u1")], schemas.BONUS_USERS),
        bonus_ranks=spark.createDataFrame([], schemas.BONUS_RANKS),
        bonus_outbox=spark.createDataFrame(events, schemas.BONUS_OUTBOX),
        user_docs=spark.createDataFrame(users, schemas.ENVELOPE),
        restaurant_docs=spark.createDataFrame(rests, schemas.ENVELOPE),
        order_docs=spark.createDataFrame(order_rows, schemas.ENVELOPE),
        courier_feed=spark.createDataFrame(couriers, schemas.COURIER_ENVELOPE),
        delivery_feed=spark.createDataFrame(delivery_rows, schemas.ENVELOPE),
    )


@pytest.fixture(scope="module")
def warehouse(feeds):
    return Warehouse(feeds)


@pytest.fixture(scope="module", params=[Warehouse, KeyedWarehouse])
def reports(request, feeds):
    """Both ways of telling rows apart give the same reports."""
    return request.param(feeds)


def test_row_counts(warehouse):
    counts = {name: df.count() for name, df in warehouse.tables().items()}
    assert counts["dm_users"] == 2
    assert counts["dm_restaurants"] == 2
    assert counts["dm_products"] == 4
    assert counts["dm_couriers"] == 2
    assert counts["dm_timestamps"] == 10
    assert counts["dm_deliveries"] == 5
    assert counts["dm_orders"] == 5
    assert counts["fct_product_sales"] == 5


def test_version_intervals(warehouse):
    users = {r.user_name: r for r in warehouse.dim_users.collect()}
    assert users["Ann"].active_to == dt.datetime(2022, 1, 15, 8, 59, 59)
    assert users["Anna"].active_to == schemas.OPEN_END
    products = sorted((r.product_id, r.active_from, r.active_to) for r in warehouse.dim_products.collect())
    assert products[0] == ("p1", ts(1, 1, 10), dt.datetime(2022, 2, 1, 9, 59, 59))
    assert ("p2", ts(1, 1, 10), schemas.OPEN_END) in products


def test_settlement_report(reports):
    rows = [r.asDict() for r in reports.settlement_report().collect()]
    assert rows == [{
        "restaurant_id": "r1", "restaurant_name": "Alpha II", "settlement_date": dt.date(2022, 2, 10),
        "orders_count": 2, "orders_total_sum": Decimal("2360.10"), "orders_bonus_payment_sum": Decimal("40.00"),
        "orders_bonus_granted_sum": Decimal("116.00"), "order_processing_fee": Decimal("590.03"),
        "restaurant_reward_sum": Decimal("1730.08"),
    }]


def test_courier_ledger(reports):
    rows = sorted(tuple(r) for r in reports.courier_ledger().collect())
    d = Decimal
    assert rows == [
        ("1", "Kim", 2022, 2, d("4.500"), 2, d("2360.10"), d("590.03"), d("354.20"), d("110.10"), d("458.80")),
        ("2", "Lee", 2022, 1, d("5.000"), 1, d("500.00"), d("125.00"), d("200.00"), d("20.00"), d("219.00")),
        ("2", "Lee", 2022, 2, d("3.000"), 1, d("2000.00"), d("500.00"), d("100.00"), d("0.00"), d("100.00")),
    ]


def test_all_versions_report_keeps_closed_restaurant_version(reports):
    rows = {(r.restaurant_name, r.settlement_date): r for r in reports.settlement_report(versions="all").collect()}
    jan = rows[("Alpha II", dt.date(2022, 1, 31))]
    assert jan.orders_count == 1 and jan.orders_total_sum == Decimal("500.00")
