"""Column expressions for dates and relative ages, all independent of the session time zone."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from vacantia.functions.text import digits_as_int

_SECONDS_PER_DAY = 86_400

# An age that resolves to a date before this one is treated as invalid and yields null.
_EARLIEST_EPOCH_DAY = (date(1900, 1, 1) - date(1970, 1, 1)).days


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(_epoch_day(F.unix_seconds(timestamp)))


def in_date_range(
    date_col: Column | str, start_date: date | None, end_date: date | None
) -> Column:
    """Check whether a date is in an inclusive range. A bound of None leaves that end unbounded."""
    return F.to_date(date_col).between(
        str(start_date or date.min), str(end_date or date.max)
    )


def format_day_first(date_col: Column | str) -> Column:
    """Format a date as dd-MM-yyyy."""
    return F.date_format(date_col, "dd-MM-yyyy")


def extract_age_value(text: Column | str) -> Column:
    """Extract the number from an age like 'Posted 3 jam yang lalu'; null if absent or too large."""
    return digits_as_int(F.regexp_extract(text, r"Posted (\d+)", 1))


def extract_age_unit(text: Column | str) -> Column:
    """Extract the lowercased unit after an age's number; '' unless whitespace separates them."""
    return F.lower(F.regexp_extract(text, r"Posted \d+\s+(\w+)", 1))


def date_before(
    timestamp: Column | str,
    value: Column,
    unit: Column,
    unit_seconds: Mapping[str, int],
    default_days: int,
) -> Column:
    """Return the UTC date ``value`` units before a timestamp.

    If the unit is unknown, subtract ``default_days`` instead.
    """
    unit_seconds_map = F.create_map(
        *(F.lit(item) for entry in unit_seconds.items() for item in entry)
    )
    seconds_per_unit = F.try_element_at(unit_seconds_map, unit).cast("bigint")
    epoch_day = _epoch_day(F.unix_seconds(timestamp) - value * seconds_per_unit)
    return F.when(
        seconds_per_unit.isNull(), F.date_sub(utc_date(timestamp), default_days)
    ).when(epoch_day >= _EARLIEST_EPOCH_DAY, F.date_from_unix_date(epoch_day))


def _epoch_day(epoch_seconds: Column) -> Column:
    return F.floor(epoch_seconds / _SECONDS_PER_DAY)
