"""Timestamp helpers. All timestamps are timezone-naive UTC and independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import lit, substring_index, translate


def utc_now() -> datetime:
    """Return the current UTC time truncated to seconds. Jobs call this once so all their rows share a timestamp."""
    return datetime.now(UTC).replace(tzinfo=None, microsecond=0)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal in UTC. Naive datetimes are assumed to be in UTC already."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def format_compact_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as yyyyMMdd_HHmmss. `date_format` would shift times in the session time zone's DST gaps."""
    return translate(substring_index(timestamp.cast("string"), ".", 1), " -:", "_")
