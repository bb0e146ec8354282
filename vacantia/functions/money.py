"""Column expressions for salaries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from vacantia.functions.text import digits_as_int


def parse_amount(text: Column | str) -> Column:
    """Parse all digits in the text as one int; 0 if there are none or it overflows 32 bits."""
    return F.coalesce(digits_as_int(F.regexp_replace(text, "[^0-9]+", "")), F.lit(0))


def midpoint(low: Column, high: Column) -> Column:
    """Return the mean of two ints, truncated toward zero. Their sum may safely exceed 32 bits."""
    return ((low.cast("bigint") + high) / 2).cast("int")


def strip_thousands_separators(number: Column) -> Column:
    """Cast a number to a string and remove its commas."""
    return F.replace(number.cast("string"), F.lit(","))


def rupiah_label(amount: Column | str) -> Column:
    """Format an amount as 'Rp 1,234,568', rounding half to even."""
    return F.concat(F.lit("Rp "), F.format_number(amount, 0))


def has_salary_range() -> Column:
    """Check whether a curated posting has both a minimum and a maximum salary."""
    return (F.col("min_salary") > 0) & (F.col("max_salary") > 0)
