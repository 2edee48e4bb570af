"""Calendar helpers for instants stored as timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_TIME_ZONE = "Asia/Tokyo"


def local_time(ts: Column | str, time_zone: str = DEFAULT_TIME_ZONE) -> Column:
    """Wall-clock time of an instant in ``time_zone``, as ``timestamp_ntz``.

    Independent of the session time zone: the cast renders the instant in the
    session zone and ``convert_timezone`` moves it from there to the target.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.convert_timezone(None, F.lit(time_zone), col.cast("timestamp_ntz"))


def local_month(ts: Column | str, time_zone: str = DEFAULT_TIME_ZONE) -> Column:
    """First day of the calendar month of an instant in ``time_zone``; NULL stays NULL."""
    return F.trunc(F.to_date(local_time(ts, time_zone)), "month")


def month_of(df, column: str, time_zone: str = DEFAULT_TIME_ZONE) -> Column:
    """Calendar month of ``df[column]``, aware of the column's type.

    An instant (``timestamp``) is converted to ``time_zone`` first; a
    ``timestamp_ntz`` value already is local wall-clock time and is kept as it
    is; a ``date`` is truncated directly.
    """
    from pyspark.sql import types as T

    data_type = df.schema[column].dataType
    if isinstance(data_type, (T.TimestampNTZType, T.DateType)):
        return F.trunc(F.to_date(F.col(column)), "month")
    return local_month(column, time_zone)
