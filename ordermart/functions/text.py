"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Values that a feed uses for "missing"; an exact match (case and white space
# count) is read as NULL.  These are the tokens pandas reads as missing.
NULL_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Every character with the Unicode White_Space property, written as a regex
# class body (the one range is U+2000 to U+200A).  Python turns the escapes
# into the characters themselves, so the class works in Java and RE2 alike.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
)
# The same characters listed one by one, for trim().
WHITESPACE_CHARS = "".join(
    ["\t\n\x0b\x0c\r \x85\xa0\u1680"] + [chr(c) for c in range(0x2000, 0x200B)]
    + ["\u2028\u2029\u202f\u205f\u3000"])


def null_if_token(c: Column) -> Column:
    """NULL when the value is exactly one of the missing-value tokens."""
    return F.when(~c.isin(*NULL_TOKENS), c)


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner text is kept.

    A character-set trim, not a regular expression, so it stays cheap."""
    return F.trim(c, F.lit(WHITESPACE_CHARS))


def normalize_city(c: Column) -> Column:
    """Lower-case, then strip; accents and inner spaces stay."""
    return strip_whitespace(F.lower(c))


def normalize_state(c: Column) -> Column:
    """Upper-case, then strip."""
    return strip_whitespace(F.upper(c))


_HEX, _TEXT = "01", "00"  # first byte of a short id: how the rest is written


def short_id(c: Column) -> Column:
    """An id's text as bytes: half as many if it consists of lower-case hex digits
    in pairs, else one more.  Different texts give different bytes, so short ids
    can be joined and grouped like the texts, but far less is shuffled."""
    digits = F.unhex(c)
    return F.when(F.lower(F.hex(digits)) == c, F.concat(F.unhex(F.lit(_HEX)), digits)) \
        .otherwise(F.concat(F.unhex(F.lit(_TEXT)), c.cast("binary")))


def long_id(c: Column) -> Column:
    """The text that ``short_id`` was given."""
    rest = F.substring(c, 2, 2 ** 31 - 1)
    return F.when(F.hex(F.substring(c, 1, 1)) == _HEX, F.lower(F.hex(rest))).otherwise(rest.cast("string"))


def shorten(df: DataFrame, *ids: str) -> DataFrame:
    """``df`` with the columns ``ids`` as short ids; those that are short already stay as they are."""
    texts = [c for c, kind in df.select(*ids).dtypes if kind != "binary"]
    return df.withColumns({c: short_id(F.col(c)) for c in texts})


def lengthen(df: DataFrame, *ids: str) -> DataFrame:
    """``df`` with the short ids in the columns ``ids`` as texts again."""
    return df.withColumns({c: long_id(F.col(c)) for c in ids})


def zip_key(c: Column) -> Column:
    """The zip prefix as stored in a dimension: its text, or 'None' when missing."""
    return F.coalesce(c.cast("string"), F.lit("None"))
