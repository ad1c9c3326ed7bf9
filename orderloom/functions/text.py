"""Clean, normalize and tokenize free text."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    trim,
)

UNKNOWN = "unknown"


def fill_unknown(column: Column | str) -> Column:
    """Replace nulls with `UNKNOWN` so they form their own group in reports."""
    return coalesce(column, lit(UNKNOWN))


def normalize_unicode(text: Column | str, form: str) -> Column:
    """Apply Unicode normalization, for which Spark has no built-in function."""

    # Nested functions are pickled by value, so executors do not need to import this package.
    def normalize(values: pd.Series) -> pd.Series:
        return values.str.normalize(form)

    return pandas_udf(normalize, "string")(text)


def tidy_text(text: Column | str) -> Column:
    """Normalize to NFC, then collapse and trim whitespace; null if the result is empty."""
    return _collapse_whitespace(normalize_unicode(text, "NFC"), r"[ \t\r\n]+")


def plain_text(text: Column | str) -> Column:
    """Strip accents, lowercase and collapse whitespace so that variants of a name compare equal."""
    unaccented = regexp_replace(normalize_unicode(text, "NFD"), r"\p{M}+", "")
    return _collapse_whitespace(lower(unaccented), r"\s+")


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase alphanumeric words; null yields an empty array."""
    lowered = lower(coalesce(text, lit("")))
    return regexp_extract_all(lowered, lit(r"[\p{L}\p{N}][\p{L}\p{M}\p{N}]*+"), 0)


def _collapse_whitespace(text: Column, whitespace_regex: str) -> Column:
    return nullif(trim(regexp_replace(text, whitespace_regex, " ")), lit(""))
