"""Extract tables from wide rows, deduplicating deterministically by key."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, lit

from orderloom.operators.cleaning import drop_missing
from orderloom.operators.ranking import top_n_per_group
from orderloom.schema import (
    SchemaError,
    quoted,
    require_columns,
    make_unique_column_name,
)

# Deduplication strategy that keeps the minimum row per key: `least_row` or `least_row_by_window`.
RowSelector = Callable[[DataFrame, Sequence[str]], DataFrame]


@dataclass(frozen=True)
class TableDefinition:
    """A table's name, ordered columns and primary key."""

    name: str
    columns: tuple[str, ...]
    key: tuple[str, ...]

    def __post_init__(self) -> None:
        validate_table_name(self.name)
        if not self.key:
            raise SchemaError(f"Table {self.name} has no key")
        require_columns(self.key, self.key, f"Key of table {self.name}")
        expected = dict.fromkeys([*self.key, *self.columns])
        require_columns(self.columns, expected, f"Definition of table {self.name}")

    @property
    def attributes(self) -> tuple[str, ...]:
        """The non-key columns, in order."""
        return tuple(name for name in self.columns if name not in self.key)

    def up_to(self, last_col: str) -> TableDefinition:
        """Drop the columns after `last_col`. They only break ties, so the rest are unaffected."""
        return replace(self, columns=self.columns[: self.columns.index(last_col) + 1])

    def check(self, rows: DataFrame) -> None:
        """Raise `SchemaError` if `rows` is missing any of this table's columns."""
        require_columns(rows.columns, self.columns, f"Input of table {self.name}")

    def candidates(self, rows: DataFrame, *extra_cols: Column | str) -> DataFrame:
        """Select this table's columns from rows with no missing key values, keeping duplicates."""
        self.check(rows)
        return drop_missing(rows, self.key).select(*self.columns, *extra_cols)

    def extract(
        self, rows: DataFrame, selector: RowSelector | None = None
    ) -> DataFrame:
        """Extract the deduplicated table, keeping the minimum candidate row per key."""
        return (selector or least_row)(self.candidates(rows), self.key)


def validate_definitions(
    definitions: Sequence[TableDefinition], rows: DataFrame
) -> None:
    """Raise `SchemaError` if a table name is duplicated or `rows` is missing a table's column."""
    names = [definition.name for definition in definitions]
    for definition in definitions:
        if names.count(definition.name) > 1:
            raise SchemaError(f"Table {definition.name} is defined twice")
        definition.check(rows)


def validate_table_name(name: str) -> None:
    """Raise `SchemaError` unless `name` is safe as a non-hidden directory under an output root."""
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise SchemaError(
            f"{name!r} is not a table name of letters, digits and underscores"
        )


def least_row(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by key, keeping the minimum row by `order_by` and then the non-key columns.

    `dropDuplicates` keeps whichever row comes first, which depends on the partitioning. Using
    `min` makes the result deterministic and allows partial aggregation before the shuffle, so even
    a heavily skewed key shuffles only one row per task.
    """
    value_cols = [name for name in rows.columns if name not in key]
    if not value_cols:
        return rows.distinct()
    deduped_df = rows.groupBy(*key).agg(
        F.min(build_sort_key(value_cols, order_by)).alias("_least")
    )
    return deduped_df.selectExpr(
        *(
            quoted(name) if name in key else f"_least.{quoted(name)}"
            for name in rows.columns
        )
    )


def least_row_by_window(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate like `least_row`, using a window to avoid shuffling and sorting its null flags.

    Each task still shuffles only one row per key. Spark cannot infer that the result's key is
    unique, which would help it optimize joins, so use this for tables that are written immediately.
    """
    order_by = [
        asc_nulls_last(quoted(name)) for name in rows.columns if name not in key
    ]
    if not order_by:
        return rows.distinct()
    rank_col = make_unique_column_name(rows.columns, "place")
    return top_n_per_group(rows, key, order_by, 1, rank_col).drop(rank_col)


def build_sort_key(columns: Sequence[str], order_by: Sequence[str] = ()) -> Column:
    """Build a struct that sorts by the SQL expressions in `order_by`, then `columns`, nulls last.

    Spark sorts null fields first, so each value is preceded by an is-null flag. The columns keep
    their names inside the struct.
    """
    sort_exprs = [(expr, f"_term_{index}") for index, expr in enumerate(order_by)]
    sort_exprs += [(quoted(name), quoted(name)) for name in columns]
    fields = [
        f"isnull({expr}) AS _null_{index}, {expr} AS {name}"
        for index, (expr, name) in enumerate(sort_exprs)
    ]
    return F.expr(f"struct({', '.join(fields)})")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def describe_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's name, row count and first-column min and max, including empty tables."""
    return union_by_name(
        table.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            F.min(table.columns[0]).cast("string").alias("least_key"),
            F.max(table.columns[0]).cast("string").alias("greatest_key"),
        )
        for name, table in tables.items()
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return `table_name` and `row_count` for each table, without scanning stored column data."""
    return describe_tables(tables).select("table_name", "row_count")
