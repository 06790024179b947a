"""Arithmetic on TIMESTAMP_NTZ columns that hold UTC.

``date_trunc``, ``unix_timestamp`` and ``timestampdiff`` convert through the session time zone and
shift times that fall in its daylight-saving gap. These expressions avoid that conversion.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    floor,
    hour,
    timestamp_add,
    to_date,
    unix_micros,
    when,
)

from fairline.functions.columns import ColumnOrName, as_column

EPOCH = datetime(1970, 1, 1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

ISO_DATE_PATTERN = r"\A\d{4}-\d\d-\d\d"
ISO_TIMESTAMP_TZ_PATTERN = ISO_DATE_PATTERN + r"[T ][\d:.]+(Z|[+-][\d:]+)\z"


def utc_literal(moment: datetime) -> Column:
    """Convert a datetime to a TIMESTAMP_NTZ literal in UTC. Naive datetimes are treated as UTC."""
    naive_utc = moment.replace(tzinfo=None) - (moment.utcoffset() or timedelta())
    return expr(f"TIMESTAMP_NTZ '{naive_utc.isoformat()}'")


def snapshot_date(time: ColumnOrName = "snapshot_ts") -> Column:
    """Return the UTC date of a timestamp, aliased as ``snapshot_date``."""
    return to_date(time).alias("snapshot_date")


def time_bucket(time: ColumnOrName, width: timedelta) -> Column:
    """Return the index of a timestamp's fixed-width bucket. ``width`` must be whole seconds."""
    seconds = (as_column(time) - utc_literal(datetime.min)).cast("bigint")
    return floor(seconds / width.total_seconds())


def time_bucket_start(bucket_index: int, width: timedelta) -> datetime:
    """Return the start time of the ``time_bucket`` with the given index."""
    return datetime.min + bucket_index * width


def hour_start(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return timestamp_add("HOUR", hour(time), to_date(time).cast("timestamp_ntz"))


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a TIMESTAMP to a TIMESTAMP_NTZ in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), utc_literal(EPOCH))


def parse_utc(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 string to UTC, assuming UTC if it has no offset; null if invalid."""
    text = as_column(text)
    zoned_ts = to_utc_ntz(text.try_cast("timestamp"))
    naive_ts = text.try_cast("timestamp_ntz")
    return when(text.rlike(ISO_TIMESTAMP_TZ_PATTERN), zoned_ts).when(
        text.rlike(ISO_DATE_PATTERN), naive_ts
    )
