"""Date and time expressions that are independent of the session locale and time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# English names, matching the values in the date dimension.
DAY_NAMES = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]
MONTH_NAMES = [
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
]


def month_start(day: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(day, "month")


def month_number(month_name: Column) -> Column:
    """Convert an English month name to its number (1-12), or null if it is not recognised."""
    return F.nullif(F.array_position(F.lit(MONTH_NAMES), month_name), F.lit(0))


def date_range(start: Column, end: Column) -> Column:
    """Return an array of all dates from ``start`` to ``end``, inclusive."""
    return F.transform(
        F.sequence(F.unix_date(start), F.unix_date(end)),
        lambda day: F.date_from_unix_date(day),
    )


def at_hour(day: Column, hour: Column) -> Column:
    """Build a ``timestamp_ntz`` from a date and an hour."""
    return day.cast("timestamp_ntz") + F.make_dt_interval(hours=hour)


def hour_start(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour. ``date_trunc`` would convert it through the session time zone."""
    return at_hour(timestamp.cast("date"), F.hour(timestamp))


def hours_since_epoch(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to hours since the Unix epoch.

    Parquet scans support data skipping on this integer, but not on the timestamp itself.
    """
    return F.unix_date(timestamp.cast("date")) * 24 + F.hour(timestamp)


def next_run_day(timestamp: Column, hour: int) -> Column:
    """Return the date of the first daily run at ``hour`` strictly after ``timestamp``."""
    return F.date_add(timestamp.cast("date"), (F.hour(timestamp) >= hour).cast("int"))


def calendar_attributes(day: Column) -> dict[str, Column]:
    """Return the date dimension's attribute columns. Weeks are ISO weeks; the weekend is Saturday and Sunday."""
    return {
        "day_no": F.dayofmonth(day).cast("long"),
        "day_name": F.get(F.lit(DAY_NAMES), F.weekday(day)),
        "week_no": F.weekofyear(day).cast("long"),
        "month_name": F.element_at(F.lit(MONTH_NAMES), F.month(day)),
        "quarter_name": F.concat(F.lit("Q"), F.quarter(day).cast("string")),
        "year_no": F.year(day).cast("long"),
        "is_weekend": F.when(
            F.weekday(day) >= DAY_NAMES.index("Saturday"), "Yes"
        ).otherwise("No"),
    }
