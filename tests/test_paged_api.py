"""Paged reading against fake APIs; the records are made up for the test."""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta

import pytest
from platewise.sources.paged_api import PagedApi, read_pages


def fake_api(total: int, fail_at: int | None = None, **settings):
    records = [{"_id": f"c{i:03d}", "name": f"Courier {i}"} for i in range(total)]

    def fetch(offset: int, limit: int, from_s: int):
        if fail_at is not None and offset >= fail_at:
            return {"error": "server error"}
        return records[offset:offset + limit]

    return PagedApi(fetch, "_id", **settings)


def fake_deliveries(total: int):
    start = datetime(2024, 1, 1)
    records = [{"delivery_id": f"d{i}", "delivery_ts": str(start + timedelta(seconds=0.4 * i))} for i in range(total)]
    seconds = lambda r: datetime.fromisoformat(r["delivery_ts"]).replace(tzinfo=UTC).timestamp()
    return PagedApi(lambda offset, limit, from_s: [r for r in records if seconds(r) >= from_s][offset:offset + limit], "delivery_id", "delivery_ts", 7, 3)


@pytest.mark.parametrize("total", [0, 50, 51, 130])
def test_pages_until_first_empty_page(spark, total):
    rows = read_pages(spark, fake_api(total, readers=2)).orderBy("place").collect()
    assert [r.place for r in rows] == list(range(1, total + 1))
    assert [r.object_id for r in rows] == [f"c{i:03d}" for i in range(total)]
    if rows:
        assert json.loads(rows[0].object_value)["name"] == "Courier 0"


def test_resumes_from_offset(spark):
    rows = read_pages(spark, fake_api(120), offset=100).orderBy("place").collect()
    assert len(rows) == 20 and rows[0].place == 101 and rows[0].object_id == "c100"


def test_error_response_fails_the_load(spark):
    with pytest.raises(Exception, match="expected a list"):
        read_pages(spark, fake_api(200, fail_at=100, readers=4))
