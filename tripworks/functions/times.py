"""Date and time expressions for timezone-naive timestamps.

`date_trunc`, `date_format` and `timestamp_diff` convert these through the session time zone,
which shifts values that fall in a daylight saving gap. These expressions avoid that conversion.
"""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    concat,
    convert_timezone,
    lit,
    substring_index,
    trunc,
)

from tripworks.functions.columns import ColumnOrName, any_of, as_column
from tripworks.functions.macro import Macro, let
from tripworks.functions.parsing import decimal_number
from tripworks.schemas import TIMESTAMP_TYPE

TimeLike = date | str
"""A date, a datetime, or an ISO string representing either."""

EPOCH = "1970-01-01 00:00:00"
YEAR_ZERO = "0000-01-01 00:00:00"

# Inclusive bounds of years 1 to 9999, in epoch milliseconds.
_MIN_EPOCH_MILLIS = -62_135_596_800_000
_MAX_EPOCH_MILLIS = 253_402_300_799_999


def time_literal(value: TimeLike) -> Column:
    """Return a timestamp literal; a date is interpreted as midnight."""
    return lit(str(value)).cast(TIMESTAMP_TYPE)


@Macro
def time_text(time: str) -> str:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss`, truncating fractional seconds."""
    return f"substring_index(CAST({time} AS string), '.', 1)"


def date_of(time: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return as_column(time).cast("date")


def month_start(time: ColumnOrName) -> Column:
    """Return the first day of a timestamp's month, as a date."""
    return trunc(date_of(time), "month")


def year_and_month(time: ColumnOrName) -> list[Column]:
    """Return `year` and `month` columns as bigint, matching the models' other integer columns."""
    return [
        F.year(time).cast("bigint").alias("year"),
        F.month(time).cast("bigint").alias("month"),
    ]


def month_label(time: ColumnOrName) -> Column:
    """Format a timestamp's month as a label such as `2019-01`."""
    return substring_index(date_of(time).cast("string"), "-", 2)


def quarter_label(year: ColumnOrName, quarter: ColumnOrName) -> Column:
    """Format a year and quarter as a label such as `2019/Q1`."""
    return concat(
        as_column(year).cast("string"), lit("/Q"), as_column(quarter).cast("string")
    )


@Macro
def seconds_between(start: str, end: str) -> str:
    """Return the whole seconds elapsed from `start` to `end`; negative if `end` is earlier."""
    return f"CAST({end} - {start} AS bigint)"


@Macro
def second_number(time: str) -> str:
    """Return whole seconds since year 0. This origin ensures fractions always round down."""
    return seconds_between.sql(f"{TIMESTAMP_TYPE} '{YEAR_ZERO}'", time)


@Macro
def from_second_number(number: str) -> str:
    """Convert a `second_number` value to the timestamp at the start of that second."""
    return f"{TIMESTAMP_TYPE} '{YEAR_ZERO}' + CAST({number} AS INTERVAL SECOND)"


@Macro
def hours_between(start: str, end: str) -> str:
    """Return the hours between two timestamps, after truncating each to the second."""
    return f"({second_number.sql(end)} - {second_number.sql(start)}) / 3600"


def in_period(
    time: ColumnOrName, start: TimeLike | None, end: TimeLike | None
) -> Column:
    """Build a pushdown-friendly predicate for `start <= time < end`; None means unbounded."""
    time = as_column(time)
    condition = lit(True)
    if start is not None:
        condition &= time >= time_literal(start)
    if end is not None:
        condition &= time < time_literal(end)
    return condition


def on_day(time: ColumnOrName, day: date) -> Column:
    """Build a pushdown-friendly predicate matching timestamps on the given day."""
    return in_period(time, day, day + timedelta(days=1))


def in_months(time: ColumnOrName, months: Collection[str | None]) -> Column:
    """Build a pushdown-friendly predicate matching timestamps or dates in the given months.

    Each month is specified by its first day, as a string. None matches null values.
    """
    time = as_column(time)
    month_starts = [date_of(lit(month)) for month in sorted(filter(None, months))]
    conditions = [
        (time >= start) & (time < add_months(start, 1)) for start in month_starts
    ]
    return any_of([*conditions, time.isNull()] if None in months else conditions)


def next_month(day: date) -> date:
    """Return the first day of the month following `day`."""
    return date(day.year + day.month // 12, day.month % 12 + 1, 1)


def local_time(time: ColumnOrName, timezone: str) -> Column:
    """Convert a UTC timestamp to local time in the given time zone."""
    return convert_timezone(lit("UTC"), lit(timezone), as_column(time))


@Macro
def from_epoch_millis(text: str) -> str:
    """Parse epoch millis as a UTC timestamp, truncating fractions; null outside years 1-9999."""
    millis = f"CAST({decimal_number.sql(text, 'decimal(38,20)')} AS bigint)"
    timestamp = f"{TIMESTAMP_TYPE} '{EPOCH}' + INTERVAL '0.001' SECOND * millis"
    in_range = f"millis >= {_MIN_EPOCH_MILLIS} AND millis <= {_MAX_EPOCH_MILLIS}"
    return let.sql("millis", millis, f"IF({in_range}, {timestamp}, NULL)")
