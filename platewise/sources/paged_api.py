"""Lists that an API serves in pages, read as a Spark data source.

The API takes an offset, a page size and a time to start from, and gives no total: the end is the
first empty page. Each of ``readers`` partitions walks its own stride of pages (the first, the
``readers``-th after it, and so on) until it meets an empty one. So pages are fetched side by side
with at most ``readers`` requests in flight, and nobody has to know the length. A fetch that raises,
or returns something other than a list, fails its task, and so the load.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from ..session import checkpoint_dir


class BadResponse(RuntimeError):
    """The API answered with something other than a list of records."""


@dataclass(frozen=True)
class PagedApi:
    """A list served in pages, in a stable order that new records only extend.

    ``fetch(offset, limit, from_s)`` returns the records at that offset of the list of all records
    from ``from_s`` (epoch seconds) on. APIs without times ignore it. ``time_field`` names the
    record's time, if it has one.
    """

    fetch: Callable[[int, int, int], list]
    key_field: str
    time_field: str | None = None
    page_size: int = 50
    readers: int = 8


def _page_source(api: PagedApi, offset: int, from_s: int) -> type[DataSource]:
    # Spark sends these classes to its workers by value, the fetch function with them.
    text = lambda record, field: None if field is None or record.get(field) is None else str(record[field])

    class PageReader(DataSourceReader):
        def partitions(self) -> list[InputPartition]:
            return [InputPartition(n) for n in range(api.readers)]

        def read(self, partition: InputPartition) -> Iterator[tuple]:
            start = offset + partition.value * api.page_size
            while True:
                records = api.fetch(start, api.page_size, from_s)
                if not isinstance(records, list):
                    raise BadResponse(f"page at offset {start}: expected a list, got {type(records).__name__}")
                if not records:
                    return
                for place, record in enumerate(records, start + 1):
                    yield place, text(record, api.key_field), json.dumps(record, ensure_ascii=False), text(record, api.time_field)
                start += api.readers * api.page_size

    class PageSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return "paged_api"

        def schema(self) -> str:
            return "place long, object_id string, object_value string, time string"

        def reader(self, schema) -> DataSourceReader:
            return PageReader()

    return PageSource


def read_pages(spark: SparkSession, api: PagedApi, offset: int = 0, from_s: int = 0) -> DataFrame:
    """place, object_id, object_value (JSON) and update_ts of every record after ``offset``.

    ``place`` counts the list from 1. The result is checkpointed, so nothing is fetched twice.
    """
    checkpoint_dir(spark)
    spark.dataSource.register(_page_source(api, offset, from_s))
    fetched = spark.read.format("paged_api").load()
    return fetched.select("place", "object_id", "object_value", F.trim("time").try_cast("timestamp_ntz").alias("update_ts")).checkpoint(eager=True)
