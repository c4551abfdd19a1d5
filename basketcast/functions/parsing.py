"""Lenient parsers for the text, number and date fields of an order line.

Each parser has a fast path that detects the common format with a few comparisons, so only other values need a regex.
"""

import datetime
import math
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    ltrim,
    nanvl,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    when,
)

from basketcast.columns import UNKNOWN

# Values treated as missing: the empty string and the null markers used by spreadsheets and DataFrame libraries.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
# Values treated as missing even when they only match after stripping whitespace.
MISSING_WHEN_STRIPPED = ("", "nan", "None")

# The date range of a nanosecond timestamp. Dates outside it are placeholders such as 31/12/9999.
FIRST_VALID_DATE = datetime.date(1677, 9, 22)
LAST_VALID_DATE = datetime.date(2262, 4, 11)

# A double represents every integer with up to this many digits exactly.
_EXACT_DIGITS = 15

# Under (?U), \s matches all Unicode whitespace, including tabs and no-break spaces but not zero-width spaces.
_STRIPPED_TEXT_PATTERN = r"(?sU)\S(?:.*\S)?"
_DECIMAL_PATTERN = (
    r"(?U)\A\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)
_DATE_OR_ANY_PATTERN = r"(?s)\A(?:([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})|.*)\z"


def null_if_missing(field: Column) -> Column:
    """Return null if the field exactly matches a missing-value marker, otherwise the field unchanged."""
    return when(~field.isin(*MISSING_MARKERS), field)


def clean_text(field: Column) -> Column:
    """Strip surrounding whitespace and replace missing values with 'UNKNOWN'."""
    stripped = regexp_extract(field, _STRIPPED_TEXT_PATTERN, 0)
    has_visible_ascii_ends = field.between("!", "~") & field.substr(-1, 1).between(
        "!", "~"
    )
    return (
        when(field.isNull() | field.isin(*MISSING_MARKERS), UNKNOWN)
        .when(
            has_visible_ascii_ends | field.rlike(rf"\A{_STRIPPED_TEXT_PATTERN}\z"),
            field,
        )
        .when(stripped.isin(*MISSING_WHEN_STRIPPED), UNKNOWN)
        .otherwise(stripped)
    )


def parse_number(field: Column) -> Column:
    """Parse a decimal number, ignoring commas. Return 0 for invalid input.

    A plain cast is too permissive: it parses '5d' as 5 and 'nan' as NaN, which compares greater than every number.
    """
    value = regexp_extract(replace(field, lit(",")), _DECIMAL_PATTERN, 1).try_cast(
        "double"
    )
    is_integer = octet_length(field).between(1, _EXACT_DIGITS) & (
        ltrim(field, lit(string.digits)) == ""
    )
    integer_value = when(is_integer, field.try_cast("bigint").cast("double"))
    # Modulo infinity preserves finite values and turns an overflow into NaN, without parsing twice.
    return coalesce(integer_value, nanvl(value % math.inf, lit(0.0)), lit(0.0))


def parse_date(field: Column) -> Column:
    """Parse a day/month/year date. Return null if it is invalid or has any surrounding characters."""
    has_slashes = (
        (octet_length(field) == 10)
        & (field.substr(3, 1) == "/")
        & (field.substr(6, 1) == "/")
    )
    # The cast validates every digit except the second digit of the day, where it would accept a space or a 'T'.
    is_fixed_width = has_slashes & field.substr(2, 1).between("0", "9")
    iso_from_substr = concat_ws(
        "-", field.substr(7, 4), field.substr(4, 2), field.substr(1, 2)
    )
    iso_from_regex = regexp_replace(field, _DATE_OR_ANY_PATTERN, "$3-$2-$1")
    return (
        when(is_fixed_width, iso_from_substr).otherwise(iso_from_regex).try_cast("date")
    )


def date_string_variants(date: datetime.date) -> set[str]:
    """Return all strings that ``parse_date`` parses to this date."""
    return {
        f"{date.day:0{d_width}}/{date.month:0{m_width}}/{date.year:04}"
        for d_width in (1, 2)
        for m_width in (1, 2)
    }


def null_if_out_of_range(date: Column) -> Column:
    """Replace dates outside the valid range with null."""
    return when(
        date.between(FIRST_VALID_DATE.isoformat(), LAST_VALID_DATE.isoformat()), date
    )
