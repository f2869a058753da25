"""Declared schemas of the raw feeds, the decoded payloads and the warehouse tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

# The open end of a type 2 validity interval.
OPEN_END = _dt.datetime(5999, 1, 1, 0, 0, 0)

S = T.StringType()
L = T.LongType()
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw feeds as the sources deliver them.
BONUS_USERS = _struct(("id", L), ("order_user_id", S))
BONUS_RANKS = _struct(
    ("id", L), ("name", S), ("bonus_percent", T.DecimalType(19, 5)),
    ("min_payment_threshold", T.DecimalType(19, 5)),
)
BONUS_OUTBOX = _struct(("id", L), ("event_ts", TS), ("event_type", S), ("event_value", S))
ENVELOPE = _struct(("id", L), ("object_id", S), ("object_value", S), ("update_ts", TS))
COURIER_ENVELOPE = _struct(("id", L), ("object_id", S), ("object_value", S))

SOURCE_TABLES = {
    "bonus_users": BONUS_USERS,
    "bonus_ranks": BONUS_RANKS,
    "bonus_outbox": BONUS_OUTBOX,
    "user_docs": ENVELOPE,
    "restaurant_docs": ENVELOPE,
    "order_docs": ENVELOPE,
    "courier_feed": COURIER_ENVELOPE,
    "delivery_feed": ENVELOPE,
}

ENVELOPE_TABLES = ("user_docs", "restaurant_docs", "order_docs", "courier_feed", "delivery_feed")

# Payloads. Every leaf is read as text: numbers keep their written digits, quoted numbers
# read the same, and the casts happen once, in the decoders.
USER_PAYLOAD = _struct(("_id", S), ("name", S), ("login", S), ("registration_ts", S), ("update_ts", S))
MENU_ITEM = _struct(("_id", S), ("name", S), ("price", S), ("category", S))
RESTAURANT_PAYLOAD = _struct(("_id", S), ("name", S), ("update_ts", S), ("menu", T.ArrayType(MENU_ITEM)))
ORDER_ITEM = _struct(("id", S), ("name", S), ("price", S), ("quantity", S))
ORDER_PAYLOAD = _struct(
    ("_id", S), ("user", _struct(("id", S))), ("restaurant", _struct(("id", S))), ("date", S),
    ("final_status", S), ("order_items", T.ArrayType(ORDER_ITEM)), ("cost", S), ("payment", S),
    ("bonus_payment", S), ("bonus_grant", S), ("update_ts", S),
)
ORDER_STATUSES = _struct(
    ("restaurant", _struct(("id", S))), ("date", S), ("final_status", S),
    ("statuses", T.ArrayType(_struct(("status", S), ("dttm", S)))),
)
COURIER_PAYLOAD = _struct(("_id", S), ("name", S))
DELIVERY_PAYLOAD = _struct(
    ("delivery_id", S), ("order_id", S), ("order_ts", S), ("courier_id", S), ("address", S),
    ("delivery_ts", S), ("rate", S), ("sum", S), ("tip_sum", S),
)
BONUS_LINE = _struct(
    ("product_id", S), ("product_name", S), ("price", S), ("quantity", S), ("product_cost", S),
    ("bonus_payment", S), ("bonus_grant", S),
)
BONUS_TRANSACTION = _struct(
    ("user_id", S), ("order_id", S), ("order_date", S), ("product_payments", T.ArrayType(BONUS_LINE)),
)

USER_RANK = _struct(("user_id", S), ("rank_id", S))

PAYLOAD_SCHEMAS = {
    "user_docs": USER_PAYLOAD,
    "restaurant_docs": RESTAURANT_PAYLOAD,
    "order_docs": ORDER_PAYLOAD,
    "courier_feed": COURIER_PAYLOAD,
    "delivery_feed": DELIVERY_PAYLOAD,
}

# The payload fields that a load keeps. Whether a payload is valid does not depend on them.
LOADED_FIELDS = {
    "user_docs": _struct(("name", S), ("login", S)),
    "restaurant_docs": _struct(("name", S), ("menu", T.ArrayType(MENU_ITEM))),
    "order_docs": _struct(
        ("user", _struct(("id", S))), ("restaurant", _struct(("id", S))), ("final_status", S),
        ("order_items", T.ArrayType(_struct(("id", S), ("price", S), ("quantity", S)))),
    ),
    "courier_feed": _struct(("name", S)),
    "delivery_feed": _struct(("order_id", S), ("courier_id", S), ("address", S), ("rate", S), ("tip_sum", S)),
    "bonus_outbox": _struct(
        ("order_id", S), ("product_payments", T.ArrayType(_struct(("product_id", S), ("bonus_payment", S), ("bonus_grant", S)))),
    ),
}

# Types of warehouse columns.
MONEY = T.DecimalType(14, 2)
TIP = T.DecimalType(19, 5)
RATE = T.DecimalType(4, 3)
WIDE = T.DecimalType(20, 8)
ORDER_TOTAL = T.DecimalType(18, 2)
