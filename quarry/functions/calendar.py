"""US-style date and 12-hour date-time text as zone-less timestamps.

Built from ``rlike``, ``split`` and ``try_make_timestamp_ntz``, so the result never depends
on the session time zone and text that is not a real date or time becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4}\z"
DATETIME_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:[0-5]\d [AP]M\z"


def us_date(text: Column) -> Column:
    """``M/d/yyyy`` (one- or two-digit month and day) as midnight of that day."""
    p = F.split(text, "/")
    return F.when(
        text.rlike(DATE_PATTERN),
        F.try_make_timestamp_ntz(
            p[2].try_cast("int"), p[0].try_cast("int"), p[1].try_cast("int"), F.lit(0), F.lit(0), F.lit(0)
        ),
    )


def us_datetime(text: Column) -> Column:
    """``M/d/yyyy h:mm:ss AM|PM`` on a 12-hour clock (hour 1..12)."""
    p = F.split(text, "[/ :]")
    hour12 = p[3].try_cast("int")
    hour = F.when(hour12.between(1, 12), (hour12 % 12) + F.when(p[6] == "PM", 12).otherwise(0))
    return F.when(
        text.rlike(DATETIME_PATTERN),
        F.try_make_timestamp_ntz(
            p[2].try_cast("int"),
            p[0].try_cast("int"),
            p[1].try_cast("int"),
            hour,
            p[4].try_cast("int"),
            p[5].try_cast("int"),
        ),
    )


def year_range(ts: Column, year: int) -> Column:
    """``ts`` falls in calendar ``year``, written as a range so a scan can use it."""
    return (ts >= F.make_timestamp_ntz(F.lit(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))) & (
        ts < F.make_timestamp_ntz(F.lit(year + 1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    )
