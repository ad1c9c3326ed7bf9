"""Maintain the sales tables as live tables by merging incremental batches."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, trunc

from orderloom.functions.dates import date_literal
from orderloom.incremental.live_table import (
    INSERTED,
    PERIOD_COLUMN,
    UNCHANGED,
    UPDATED,
    LiveTable,
)
from orderloom.operators.cleaning import CleaningRules, drop_missing, standardize
from orderloom.operators.joins import broadcast_if_small, skew_aware_join
from orderloom.operators.tables import TableDefinition, count_table_rows
from orderloom.plans.sales import (
    LINKED_TABLES,
    ORDER_CUSTOMER,
    ORDERS,
    SALES_RULES,
    SALES_TABLES,
    TABLE_COLUMNS,
    Tables,
    restore_source_column_names,
)
from orderloom.plans.stored_rules import (
    resolve_rules,
    save_rules,
    resolve_and_save_rules,
)
from orderloom.schema import to_ddl
from orderloom.session import create_report_df, run_concurrently
from orderloom.sources.files import Location, join_uri
from orderloom.sources.table_set import has_table_set

EXPORTED_AT = "exported_at"

# Default partition for stored rows with no order date, such as sellers and products.
_DEFAULT_PERIOD = date(1970, 1, 1)


@dataclass(frozen=True)
class LiveTableSet:
    """Live tables at `<root>/<name>` that keep the latest export of each key.

    Each table has an additional `exported_at` column. Cleaned rows without it, such as those of the
    full extract, are treated as older than any increment. Merges never delete rows. The cleaning
    `rules` are persisted at the root, and conflicting rules are rejected.
    """

    spark: SparkSession
    root: str
    definitions: Sequence[TableDefinition] = SALES_TABLES
    rules: CleaningRules | None = None

    def __post_init__(self) -> None:
        if has_table_set(self.spark, self.root):
            raise ValueError(
                f"{self.root} has batch output; live tables need a root of their own"
            )

    @classmethod
    def stored_at(
        cls, spark: SparkSession, root: str, rules: CleaningRules | None = None
    ) -> LiveTableSet:
        """Open the sales tables under `root`, including the link table if it exists."""
        has_link_table = Location(spark, join_uri(root, ORDER_CUSTOMER.name)).exists()
        return cls(
            spark, root, LINKED_TABLES if has_link_table else SALES_TABLES, rules
        )

    def cleaning_rules(self) -> CleaningRules:
        """Return the cleaning rules that must be applied to incoming rows."""
        return resolve_rules(self.spark, self.root, self.rules)

    def read(self) -> Tables:
        """Return the stored tables by name."""
        return {table.name: self._live(table).read() for table in self.definitions}

    def read_sold(self) -> Tables:
        """Return the tables, excluding orders canceled by a later raw batch."""
        canceled = broadcast_if_small(
            self._outcomes.read().filter("removed").select(*ORDERS.key)
        )
        return {
            name: (
                skew_aware_join(table, canceled, ORDERS.key, "left_anti").select(
                    table.columns
                )
                if "order_id" in table.columns
                else table
            )
            for name, table in self.read().items()
        }

    def finish_pending(self) -> None:
        """Complete the pending writes of an interrupted merge so that all tables are readable."""
        for table in self.definitions:
            self._live(table).finish_pending()

    def reset(self, cleaned: DataFrame) -> None:
        """Rebuild all tables from the cleaned rows of a full extract."""
        self._start_anew(
            self._jobs(LiveTable.reset, cleaned, self.rules or SALES_RULES)
        )

    def take_over(self, tables: Tables) -> None:
        """Rebuild all tables from the batch job's output, without reading its source extract."""
        loads = [
            (self._live(table), _prepare_stored_table(tables, table))
            for table in self.definitions
        ]
        self._start_anew([partial(live_table.reset, df) for live_table, df in loads])

    def merge(
        self, cleaned: DataFrame, raw: DataFrame | None = None
    ) -> dict[str, Counter[str]]:
        """Upsert cleaned rows into all tables and return the change counts per table.

        Cleaning drops cancellations, so `read_sold` reflects them only if `raw` is provided.
        """
        rules = resolve_and_save_rules(self.spark, self.root, self.rules)
        jobs = self._jobs(LiveTable.merge, cleaned, rules)
        if raw is not None:
            jobs.append(
                partial(self._outcomes.merge, _prepare_order_versions(raw, rules))
            )
        return dict(zip((table.name for table in self.definitions), self._run(jobs)))

    def append(self, cleaned: DataFrame, piece_no: int) -> None:
        """Append cleaned rows to all tables as batch `piece_no`, without reading the tables."""
        action = partial(LiveTable.append, piece_no=piece_no)
        self._run(
            self._jobs(
                action,
                cleaned,
                resolve_and_save_rules(self.spark, self.root, self.rules),
            )
        )

    def compact(self) -> None:
        """Merge the appended batches into the tables."""
        self._run([self._live(table).compact for table in self.definitions])

    def _start_anew(self, jobs: Sequence[Callable]) -> None:
        """Run the table overwrite jobs and clear the recorded cancellations."""
        outcomes = self._outcomes
        if Location(self.spark, outcomes.uri).exists():
            empty_df = create_report_df(
                self.spark, [], to_ddl({**outcomes.columns, PERIOD_COLUMN: "date"})
            )
            jobs = [*jobs, partial(outcomes.reset, empty_df)]
        self._run(jobs)
        save_rules(self.spark, self.root, self.rules or SALES_RULES)

    def _jobs(
        self, action: Callable, cleaned: DataFrame, rules: CleaningRules
    ) -> list[Callable]:
        df = restore_source_column_names(cleaned, rules)
        return [
            partial(action, self._live(table), _prepare_incoming_rows(df, table))
            for table in self.definitions
        ]

    def _run(self, jobs: Sequence[Callable]) -> list:
        return run_concurrently(self.spark, lambda job: job(), jobs, len(jobs))

    @property
    def _outcomes(self) -> LiveTable:
        columns = {"removed": "boolean", "order_id": "string", EXPORTED_AT: "timestamp"}
        uri = join_uri(self.root, "order_outcomes")
        return LiveTable(self.spark, uri, columns, ORDERS.key, EXPORTED_AT)

    def _live(self, table: TableDefinition) -> LiveTable:
        columns = _live_table_schema(table)
        return LiveTable(
            self.spark, join_uri(self.root, table.name), columns, table.key, EXPORTED_AT
        )


def merge_and_report(
    tables: LiveTableSet, cleaned: DataFrame, raw: DataFrame | None = None
) -> DataFrame:
    """Merge cleaned rows and report each table's changes and row counts before and after."""
    tables.finish_pending()
    counts_before = dict(count_table_rows(tables.read()).collect())
    changes = [
        (
            name,
            counts_before[name],
            counts[INSERTED],
            counts[UPDATED],
            counts[UNCHANGED],
        )
        for name, counts in tables.merge(cleaned, raw).items()
    ]
    schema = (
        "table_name string, rows_before bigint, "
        "inserted_rows bigint, updated_rows bigint, unchanged_rows bigint"
    )
    counts_after = count_table_rows(tables.read()).withColumnRenamed(
        "row_count", "rows_after"
    )
    return create_report_df(tables.spark, changes, schema).join(
        counts_after, "table_name"
    )


@dataclass(frozen=True)
class LiveOrders:
    """A live orders table that soft-deletes an order when its latest export is not a sale.

    Deleted orders stay in storage as tombstones, flagged as `removed`. Otherwise, a late-arriving
    older export would reinsert them.
    """

    spark: SparkSession
    uri: str
    rules: CleaningRules | None = None

    def read(self) -> DataFrame:
        """Return the delivered or shipped orders, with the `exported_at` of their version."""
        return self._live.read().filter("NOT removed").drop("removed")

    def reset(self, raw: DataFrame) -> None:
        """Rebuild the table from the raw rows of a full extract."""
        rules = self.rules or SALES_RULES
        self._live.reset(_prepare_order_versions(raw, rules))
        save_rules(self.spark, self.uri, rules)

    def merge(self, raw: DataFrame) -> Counter[str]:
        """Insert, update and soft-delete orders from a raw incremental batch."""
        rules = resolve_and_save_rules(self.spark, self.uri, self.rules)
        return self._live.merge(_prepare_order_versions(raw, rules))

    @property
    def _live(self) -> LiveTable:
        # `removed` is the first tie-breaker, so sale rows take precedence within the same export.
        columns = {"removed": "boolean"} | _live_table_schema(ORDERS)
        return LiveTable(self.spark, self.uri, columns, ORDERS.key, EXPORTED_AT)


def _prepare_order_versions(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    """Prepare raw rows of any status for a live orders table, dropping incomplete rows."""
    complete = drop_missing(standardize(raw, rules), rules.required)
    return _prepare_incoming_rows(
        restore_source_column_names(complete, rules), ORDERS, _removed_flag(rules)
    )


def _removed_flag(rules: CleaningRules) -> Column:
    is_sale = col("order_status").isin(*rules.allowed_statuses)
    return (~is_sale.eqNullSafe(True)).alias("removed")


def _live_table_schema(table: TableDefinition) -> dict[str, str]:
    return {name: TABLE_COLUMNS[name] for name in table.columns} | {
        EXPORTED_AT: "timestamp"
    }


def _prepare_incoming_rows(
    df: DataFrame, table: TableDefinition, *extra_cols: Column
) -> DataFrame:
    """Project denormalized rows onto a live table's schema."""
    exported_at = col(EXPORTED_AT) if EXPORTED_AT in df.columns else lit(None)
    period = _partition_period(table).alias(PERIOD_COLUMN)
    return table.candidates(df, exported_at.alias(EXPORTED_AT), period, *extra_cols)


def _prepare_stored_table(tables: Tables, table: TableDefinition) -> DataFrame:
    """Prepare batch output for a live table, deriving partitions from the related orders."""
    df = tables[table.name]
    period = date_literal(_DEFAULT_PERIOD)
    join_keys = [name for name in ("order_id", "customer_id") if name in table.columns]
    if "order_purchase_timestamp" in table.columns:
        period = coalesce(_partition_period(table), period)
    elif join_keys:
        first_periods = (
            tables[ORDERS.name]
            .groupBy(join_keys[0])
            .agg(F.min(_partition_period(table)).alias(PERIOD_COLUMN))
        )
        df = skew_aware_join(df, first_periods, join_keys[0])
        period = coalesce(PERIOD_COLUMN, period)
    return df.withColumns({EXPORTED_AT: lit(None), PERIOD_COLUMN: period})


def _partition_period(table: TableDefinition) -> Column:
    """Truncate the purchase timestamp to the table's partition granularity.

    Order rows stop changing after a few months. Customers, sellers and products can recur at any
    time, so partitions finer than a year would only mean more files to rewrite for them.
    """
    return trunc(
        "order_purchase_timestamp", "quarter" if "order_id" in table.columns else "year"
    )
