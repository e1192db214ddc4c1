"""Time helpers that never depend on the session time zone.

Epoch seconds are the source of truth.  Days and months are derived by
integer arithmetic on the epoch, so results are the same in any
``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import calendar

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600


def year_start_epoch(year: int) -> int:
    """Epoch seconds of 1 January ``year`` 00:00 UTC; years before 1970 are rejected."""
    if year < 1970:
        raise ValueError("year must be 1970 or later for epoch timestamps")
    return calendar.timegm((int(year), 1, 1, 0, 0, 0))


def epoch_to_ts(epoch: Column) -> Column:
    """Epoch seconds to a timestamp (an instant); null stays null."""
    return F.timestamp_seconds(epoch)


def utc_date(epoch: Column) -> Column:
    """UTC calendar day of epoch seconds."""
    return F.date_from_unix_date(F.floor(epoch / F.lit(SECONDS_PER_DAY)).cast("int"))


def hour_start(epoch: Column) -> Column:
    """Timestamp of the UTC hour holding epoch seconds."""
    return F.timestamp_seconds(F.floor(epoch / F.lit(SECONDS_PER_HOUR)) * F.lit(SECONDS_PER_HOUR))


def month_start(epoch: Column) -> Column:
    """First day of the UTC month holding epoch seconds."""
    return F.trunc(utc_date(epoch), "month")


def parse_utc(text: Column) -> Column:
    """Timestamp text to a timestamp: bad text gives null, text without an offset is
    read as UTC (whatever the session time zone), a date alone is its UTC midnight."""
    t = F.trim(text)
    return F.coalesce(
        F.try_to_timestamp(F.concat(t, F.lit("Z"))),
        F.try_to_timestamp(F.concat(t, F.lit(" 00:00:00Z"))),
        F.try_to_timestamp(t),
    )
