"""Helpers for TIMESTAMP_NTZ values, all independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import hour, lit, make_dt_interval, trunc, when

DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
CATALOG_TIMESTAMP_PATTERN = (
    rf"\A{DATE_PATTERN}(?: {TIME_PATTERN}(?:\.[0-9]{{1,6}})?)?\z"
)


def timestamp_literal(timestamp: datetime) -> Column:
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def parse_catalog_timestamp(text: Column) -> Column:
    """Parse a date, or a timestamp with up to six fractional digits. Returns null if invalid."""
    return when(text.rlike(CATALOG_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def month_start(timestamp: Column) -> Column:
    return trunc(timestamp.cast("date"), "month")


def hour_start(timestamp: Column) -> Column:
    """Truncate to the hour. Avoids ``date_trunc``, which converts via the session time zone."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(lit(0), hour(timestamp))
