"""Rule-driven cleaning: rename columns, parse timestamps and numbers, and drop invalid rows.

Cleaning uses only lazy, row-level transformations: no shuffles, actions or Python UDFs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    nanvl,
    struct,
    when,
)

from orderloom.functions.parsing import (
    TIME_PATTERN,
    raise_if_unparsed,
    parse_number,
    parse_time,
)
from orderloom.schema import require_columns

REJECT_REASON = "reject_reason"
INVALID_STATUS_REASON = "status"


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning configuration for a table. All fields after `renames` use the new column names.

    A row is dropped if a `required` column is null or NaN after parsing, or else if its status is
    not one of `allowed_statuses`. With `strict`, unparseable text fails the job instead of becoming
    null.
    """

    renames: Mapping[str, str]
    times: tuple[str, ...]
    numbers: tuple[str, ...]
    required: tuple[str, ...]
    status_column: str
    allowed_statuses: tuple[str, ...]
    time_pattern: str = TIME_PATTERN
    strict: bool = False


def clean(df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Standardize the columns and return the rows that pass the rules."""
    complete_df = drop_missing(standardize(df, rules), rules.required)
    return keep_allowed(complete_df, rules.status_column, rules.allowed_statuses)


def standardize(df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Rename and parse the columns without dropping any rows."""
    df = rename_columns(df, rules.renames)
    expected = dict.fromkeys(
        [*rules.times, *rules.numbers, *rules.required, rules.status_column]
    )
    require_columns(df.columns, expected, "Input of cleaning")
    df = parse_times(df, rules.times, rules.time_pattern, rules.strict)
    return parse_numbers(df, rules.numbers, rules.strict)


def rename_columns(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename the columns that are present, raising an error if this creates duplicate names."""
    names = [renames.get(name, name) for name in df.columns]
    require_columns(
        names, [name for name in renames.values() if name in names], "After renaming"
    )
    return df.toDF(*names)


def parse_times(
    df: DataFrame,
    columns: Iterable[str],
    pattern: str = TIME_PATTERN,
    strict: bool = False,
) -> DataFrame:
    """Convert columns to timestamps, parsing strings and casting other types."""
    return _parse_columns(
        df, columns, partial(parse_time, pattern=pattern), "timestamp", strict
    )


def parse_numbers(
    df: DataFrame, columns: Iterable[str], strict: bool = False
) -> DataFrame:
    """Convert columns to doubles, parsing strings and casting other types."""
    return _parse_columns(df, columns, parse_number, "double", strict)


def drop_missing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null or NaN in any of the columns.

    Unlike `dropna`, the plain null checks are pushed down into a Parquet scan.
    """
    return df.filter(all_present(df, columns))


def keep_allowed(df: DataFrame, column: str, allowed: Iterable[str]) -> DataFrame:
    """Keep rows where `column` exactly matches an allowed value. Nulls are always dropped."""
    return df.filter(col(column).isin(*allowed))


def all_present(df: DataFrame, columns: Iterable[str]) -> Column:
    """Build a predicate that is true when none of the columns is null or NaN."""
    dtypes = dict(df.dtypes)
    checks = [
        isnotnull(
            nanvl(name, lit(None)) if dtypes[name] in ("float", "double") else name
        )
        for name in columns
    ]
    return reduce(and_, checks) if checks else lit(True)


def reject_reason(standardized_df: DataFrame, rules: CleaningRules) -> Column:
    """Return the first missing required column, else `INVALID_STATUS_REASON`, or null if valid."""
    missing = [
        when(~all_present(standardized_df, [name]), name) for name in rules.required
    ]
    is_allowed = col(rules.status_column).isin(*rules.allowed_statuses)
    return coalesce(*missing, when(is_allowed, None).otherwise(INVALID_STATUS_REASON))


def with_reject_reason(df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Add a `reject_reason` column to the unmodified raw rows. It is null for valid rows."""
    combined_df = standardize(df.withColumn("_raw", struct("*")), rules)
    return combined_df.select(
        "_raw.*", reject_reason(combined_df, rules).alias(REJECT_REASON)
    )


def audit_counts(reason: Column) -> list[Column]:
    """Count input, missing-value, invalid-status and output rows. The last three sum to input."""
    return [
        count("*").alias("input_rows"),
        count_if(reason != INVALID_STATUS_REASON).alias("dropped_missing"),
        count_if(reason == INVALID_STATUS_REASON).alias("dropped_status"),
        count_if(reason.isNull()).alias("output_rows"),
    ]


def audit_cleaning(df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Aggregate raw rows into a single row of `audit_counts`."""
    return with_reject_reason(df, rules).agg(*audit_counts(col(REJECT_REASON)))


def _parse_columns(
    df: DataFrame,
    columns: Iterable[str],
    parse: Callable[[Column], Column],
    data_type: str,
    strict: bool,
) -> DataFrame:
    dtypes = dict(df.dtypes)

    def parse_column(name: str) -> Column:
        raw = col(name)
        value = parse(raw) if dtypes[name] == "string" else raw.try_cast(data_type)
        return raise_if_unparsed(value, raw, name) if strict else value

    return df.withColumns({name: parse_column(name) for name in columns})
