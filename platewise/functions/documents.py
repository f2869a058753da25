"""Documents with native keys and times, as document stores export them in JSON.

JSON has neither type, so exports write a key as ``{"$oid": "<24 hex digits>"}`` and a time as
``{"$date": "<ISO time>Z"}``, at any depth. Inside a JSON string every quote is escaped, so these
forms cannot be part of a text. They are rewritten without parsing the document, and fields that
no schema knows stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY = r'\{\s*"\$oid"\s*:\s*"([0-9a-f]{24})"\s*\}'
TIME = r'\{\s*"\$date"\s*:\s*"(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)%s(?:Z|\+00:?00)"\s*\}'
#: Fractions of a second as exports write them, and as plain text has them: none or six digits.
FRACTIONS = {r"(?:\.0+)?": '"$1"', r"\.(\d{3})": '"$1.$2000"', r"\.(\d{6})": '"$1.$2"'}


def plain_json(document: Column) -> Column:
    """Standard JSON with keys as 24 hex digits and times as ``YYYY-MM-DDTHH:MM:SS[.ffffff]``."""
    text = F.regexp_replace(document, KEY, '"$1"')
    for fraction, written in FRACTIONS.items():
        text = F.regexp_replace(text, TIME % fraction, written)
    return text


def native_time(document: Column, field: str) -> Column:
    """A top-level field as a time; null if it is missing or holds something else."""
    text = F.get_json_object(document, f"$.{field}['$date']")
    return F.regexp_replace(text, r"(?:Z|\+00:?00)$", "").try_cast("timestamp_ntz")
