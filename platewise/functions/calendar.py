"""Calendar parts of zone-free timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_OF_DAY = "HH:mm:ss.SSSSSS"
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
DATE_TEXT = "yyyy-MM-dd"


def calendar_parts(ts: Column) -> list[Column]:
    """year, month, day (smallint), time (HH:MM:SS.ffffff text) and date of ``ts``."""
    return [
        F.year(ts).cast("smallint").alias("year"),
        F.month(ts).cast("smallint").alias("month"),
        F.dayofmonth(ts).cast("smallint").alias("day"),
        F.date_format(ts, TIME_OF_DAY).alias("time"),
        F.to_date(ts).alias("date"),
    ]


def ts_text(ts: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS.ffffff``."""
    return F.date_format(ts, TIMESTAMP_TEXT)


def date_text(d: Column) -> Column:
    return F.date_format(d, DATE_TEXT)
