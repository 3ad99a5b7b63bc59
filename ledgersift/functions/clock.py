"""Date and time expressions for ``TIMESTAMP_NTZ`` columns.

``date_trunc`` uses the session time zone and shifts timestamps that fall in a daylight-saving gap. These expressions
count hours since the epoch instead, so their results are independent of the session time zone.
"""

from __future__ import annotations

import datetime
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_add,
    expr,
    hour,
    lit,
    make_dt_interval,
    unix_date,
)

from ledgersift.functions.numeric import as_column

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def calendar_date(ts: Column | str) -> Column:
    """Return the date part of ``ts``."""
    return as_column(ts).cast("date")


def epoch_hour(ts: Column | str) -> Column:
    """Convert ``ts`` to hours since the Unix epoch, rounded down."""
    return unix_date(calendar_date(ts)).cast("long") * 24 + hour(ts)


def add_hours(ts: Column | str, hours: Column) -> Column:
    """Add a whole number of hours to ``ts``."""
    return as_column(ts) + make_dt_interval(hours=hours.cast("int"))


def from_epoch_hour(hours: Column) -> Column:
    """Convert hours since the Unix epoch to the timestamp at the start of that hour."""
    return add_hours(expr(_EPOCH), hours)


def truncate_to_hour(ts: Column | str) -> Column:
    """Truncate ``ts`` to the start of the hour."""
    return from_epoch_hour(epoch_hour(ts))


def epoch_microsecond(ts: Column | str) -> Column:
    """Convert ``ts`` to microseconds since the Unix epoch."""
    return ((as_column(ts) - expr(_EPOCH)).cast("decimal(19, 6)") * 1_000_000).cast(
        "long"
    )


def from_epoch_microsecond(microseconds: Column | str) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return expr(_EPOCH) + expr("INTERVAL '0.000001' SECOND") * as_column(
        microseconds
    ).cast("long")


def is_on_days(ts: str, days: Collection[datetime.date]) -> Column:
    """True if ``ts`` falls on one of ``days``. A range filter on the raw column enables predicate pushdown."""
    if not days:
        return lit(False)
    start, end = (
        lit(day).cast("timestamp_ntz")
        for day in (min(days), date_add(lit(max(days)), 1))
    )
    return (col(ts) >= start) & (col(ts) < end) & calendar_date(ts).isin(*days)
