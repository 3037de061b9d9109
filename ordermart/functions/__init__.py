"""Column expressions: text cleaning, lenient parsing and calendar arithmetic.

Every function returns a built-in Spark ``Column`` so it runs inside
whole-stage code generation; none of them is a Python UDF.
"""

from ordermart.functions.dates import (
    date_key,
    date_names,
    date_parts,
    days_between,
    hours_between,
    iso_weekday,
    round_hours,
)
from ordermart.functions.parse import strict_number, to_number, to_timestamp
from ordermart.functions.text import (
    NULL_TOKENS,
    WHITESPACE,
    normalize_city,
    normalize_state,
    null_if_token,
    strip_whitespace,
    zip_key,
)

__all__ = [
    "NULL_TOKENS",
    "WHITESPACE",
    "date_key",
    "date_names",
    "date_parts",
    "days_between",
    "hours_between",
    "iso_weekday",
    "normalize_city",
    "normalize_state",
    "null_if_token",
    "round_hours",
    "strict_number",
    "strip_whitespace",
    "to_number",
    "to_timestamp",
    "zip_key",
]
