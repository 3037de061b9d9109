"""Lenient and strict parsers for the feeds' text values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermart.functions.text import strip_whitespace

# A plain decimal number: sign, digits with an optional fraction (or a fraction
# alone), optional exponent.  No grouping marks, comma decimals, NaN or infinity.
DECIMAL_SHAPE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# The one timestamp layout the feeds promise: yyyy-MM-dd HH:mm:ss.
TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

AMOUNT = "decimal(20,6)"


def to_number(c: Column, dtype: str = AMOUNT) -> Column:
    """Lenient number: surrounding white space is ignored, anything that is not
    a plain decimal number, or does not fit ``dtype``, is NULL.  Extra places
    round half away from zero."""
    s = strip_whitespace(c)
    return F.when(s.rlike(DECIMAL_SHAPE), s.try_cast(dtype))


def strict_number(c: Column, dtype: str = AMOUNT) -> Column:
    """Strict number: junk raises an error, as a database cast would, whatever
    ``spark.sql.ansi.enabled`` says."""
    s = strip_whitespace(c)
    number = s.try_cast(dtype)
    junk = F.raise_error(F.concat(F.lit("not a number: "), s)).cast(dtype)
    return F.when(s.isNotNull() & number.isNull(), junk).otherwise(number)


def to_timestamp(c: Column) -> Column:
    """Wall-clock timestamp if the text has exactly the layout
    ``yyyy-MM-dd HH:mm:ss`` and names a real date and time, else NULL."""
    return F.when(c.rlike(TIMESTAMP_SHAPE), c.try_cast("timestamp_ntz"))
