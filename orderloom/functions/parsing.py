"""Parse strings as timestamps and numbers, returning null for malformed values.

Spark's casts are too lenient for sales data: they accept `1.5d` as a number and `2018` as a
timestamp. These functions validate the format before casting, and return the same result whether
ANSI mode is on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    raise_error,
    try_to_timestamp,
    when,
)

TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"

_DATE_REGEX = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_REGEX = _DATE_REGEX + r" \d\d:\d\d:\d\d"
_ISO_TIMESTAMP_REGEX = (
    _DATE_REGEX
    + r"(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d{1,9})?(?:Z|[+-]\d\d(?::?\d\d)?)?)?)?"
)
_INTEGER_REGEX = r"[+-]?\d++"
_NUMBER_REGEX = r" *+[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN|Infinity) *+"

# Accepted text format for each data type.
_REGEX_BY_TYPE = {
    "int": _INTEGER_REGEX,
    "bigint": _INTEGER_REGEX,
    "double": _NUMBER_REGEX,
    "date": _DATE_REGEX,
    "timestamp": _ISO_TIMESTAMP_REGEX,
}


def parse_time(text: Column, pattern: str = TIME_PATTERN) -> Column:
    """Parse a valid timestamp that matches `pattern` exactly."""
    if pattern == TIME_PATTERN:
        return _cast_if_matches(text, _TIMESTAMP_REGEX, "timestamp")
    return try_to_timestamp(text, lit(pattern))


def parse_number(text: Column) -> Column:
    """Parse a number with optional sign, exponent and surrounding spaces, or NaN or Infinity."""
    return parse_as(text, "double")


def parse_as(text: Column, data_type: str) -> Column:
    """Parse text as `string`, `int`, `bigint`, `double`, `date` or any ISO 8601 `timestamp`."""
    if data_type == "string":
        return text
    return _cast_if_matches(text, _REGEX_BY_TYPE[data_type], data_type)


def raise_if_unparsed(parsed: Column, text: Column, column_name: str) -> Column:
    """Return `parsed`, failing the job if it is null for a non-null `text`."""
    message = concat(lit(f"Unreadable value in {column_name}: "), text)
    return when(text.isNotNull(), coalesce(parsed, raise_error(message)))


def _cast_if_matches(text: Column, regex: str, data_type: str) -> Column:
    return when(text.rlike(rf"\A(?:{regex})\z"), text.try_cast(data_type))
