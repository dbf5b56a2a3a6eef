"""UTC time bucketing and date filters that do not depend on the session time zone."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def time_bucket(time_col: Column | str, interval: timedelta) -> Column:
    """Return the number of whole intervals between the epoch and the timestamp."""
    epoch_micros = F.unix_micros(time_col)
    step = F.lit(to_micros(interval))
    return F.call_function("div", epoch_micros - F.pmod(epoch_micros, step), step)


def utc_date(time_col: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(time_col, timedelta(days=1)).cast("int"))


def utc_hour(time_col: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return F.timestamp_seconds(time_bucket(time_col, timedelta(hours=1)) * 3600)


def _utc_midnight(day: str) -> datetime:
    return datetime.fromisoformat(day).replace(tzinfo=UTC)


def date_filter(time_col: str, dates: Sequence[str]) -> Column:
    """Build a filter for ISO dates (UTC), using range predicates so scans can skip other days."""
    ts, day = F.col(time_col), timedelta(days=1)
    ranges = [(ts >= start) & (ts < start + day) for start in map(_utc_midnight, dates)]
    return reduce(or_, ranges, F.lit(False))


def period_filters(time_col: str, boundaries: Sequence[str]) -> list[Column]:
    """Build filters that split rows at ascending ISO dates (UTC). Nulls go to the last period."""
    ts = F.col(time_col)
    conditions, start_condition = [], F.lit(True)
    for boundary in boundaries:
        end = _utc_midnight(boundary)
        conditions.append(start_condition & (ts < end))
        start_condition = ts >= end
    return [*conditions, start_condition | ts.isNull()]
