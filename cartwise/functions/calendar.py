"""Date helpers. Log timestamps have no time zone, so the session time zone has no effect here."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_sub,
    floor,
    hour,
    lit,
    unix_date,
    weekday,
)

from cartwise.functions.text import as_column

# Calendar date of day d-0 in the logs (a Monday).
FIRST_DAY = date(2025, 3, 3)


def week_number(day_no: Column | str) -> Column:
    return floor(as_column(day_no) / 7).cast("int")


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's calendar week."""
    day = as_column(timestamp).cast("date")
    return date_sub(day, weekday(day))


def day_start(day_no: Column | str, first_day: date = FIRST_DAY) -> Column:
    return date_add(lit(first_day), as_column(day_no)).cast("timestamp_ntz")


def epoch_hour(timestamp: Column | str) -> Column:
    """Return the number of whole wall-clock hours since 1970-01-01."""
    return unix_date(as_column(timestamp).cast("date")).cast("bigint") * 24 + hour(
        timestamp
    )
