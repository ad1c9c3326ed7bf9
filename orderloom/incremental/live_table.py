"""A keyed Parquet table with idempotent, order-independent upserts.

Parquet files are immutable, so an upsert has to rewrite some. With hash bucketing, any sizeable
batch would touch every bucket. Instead, each key is permanently assigned to the date partition in
which it first appeared. Batches mostly contain recent orders, so older partitions stay untouched.
Within a rewritten partition, unaffected rows are copied without a shuffle.

Each key always stores the highest-precedence row seen so far. That makes merging idempotent and
order-independent: a failed merge can be retried with the same rows.

Small, frequent batches go to an append log instead of being merged, at a cost independent of the
table size. They are immediately visible to readers, and `compact` merges them in bulk.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnull, when

from orderloom.operators.joins import split_by_bloom_filter
from orderloom.operators.tables import least_row, build_sort_key
from orderloom.schema import to_ddl
from orderloom.sources.files import Location, join_uri
from orderloom.sources.formats import read_table, write_table
from orderloom.sources.partitioned import PartitionedTable
from orderloom.sources.scratch import staged

PERIOD_COLUMN = "first_period"
INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


@dataclass(frozen=True)
class LiveTable:
    """A stored table with one row per `key`, whose `columns` map names to types.

    The row with the highest `version` takes precedence, with null treated as oldest. Ties are
    broken by the remaining columns in order, ascending with nulls last. Incoming rows must have no
    null key fields, all table columns, and `PERIOD_COLUMN`, the date partition for a new key.
    """

    spark: SparkSession
    uri: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    version: str

    def read(self) -> DataFrame:
        """Return the current rows, merging the append log on read."""
        stored, key = self._files.read(), list(self.key)
        if (appended := self._appended()) is not None:
            appended_keys = appended.select(*key).distinct()
            merged = self._best(
                stored.join(appended_keys, key, "left_semi").unionByName(appended)
            )
            stored = stored.join(appended_keys, key, "left_anti").unionByName(merged)
        return stored.select(*self.columns)

    def finish_pending(self) -> None:
        """Complete a merge that was interrupted while overwriting files."""
        self._files.finish_pending()

    def reset(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, deduplicated by key."""
        self._files.replace_all(self._best(self._typed(df)), is_spread=True)

    def merge(self, df: DataFrame) -> Counter[str]:
        """Upsert `df` and return the counts of `INSERTED`, `UPDATED` and `UNCHANGED` keys."""
        if not Location(self.spark, self.uri).exists():
            self.reset(df)
            return Counter({INSERTED: self.read().count()})
        self.compact()
        return self._upsert(df)

    def append(self, df: DataFrame, piece_no: int) -> None:
        """Append batch `piece_no` without reading the table, overwriting any earlier attempt."""
        write_table(self._best(self._typed(df)), join_uri(self._log, str(piece_no)))

    def compact(self) -> None:
        """Merge the append log into the table without changing its logical contents.

        Later batches go to the next generation directory in `_appended`. Older generations are
        never read again, and their cleanup is left to the storage retention policy.
        """
        if (appended := self._appended()) is not None:
            self._upsert(appended)
            self._generation.write_text(str(int(self._generation.read_text() or 0) + 1))

    def _appended(self) -> DataFrame | None:
        if not Location(self.spark, self._log).exists():
            return None
        schema = self._files.schema
        df = read_table(self.spark, self._log, schema=schema, recursiveFileLookup=True)
        return df if df.inputFiles() else None

    def _upsert(self, df: DataFrame) -> Counter[str]:
        with staged(self._compare(df)) as compared:
            return self._apply(compared)

    def _compare(self, df: DataFrame) -> DataFrame:
        """Compare deduplicated incoming rows with the stored rows, without applying them.

        Adds `previous` (the stored row or null) and `wins` (the incoming row takes precedence).
        """
        self.finish_pending()
        df, key = self._typed(df), list(self.key)
        sort_key = build_sort_key(self._attributes, self._precedence)
        candidates, _ = split_by_bloom_filter(self._files.read(), df, key)
        existing = candidates.select(
            *key, sort_key.alias("previous"), col(PERIOD_COLUMN).alias("stored_period")
        )
        compared = self._best(df).join(existing, key, "left")
        return compared.select(
            *self.columns,
            coalesce("stored_period", PERIOD_COLUMN).alias(PERIOD_COLUMN),
            "previous",
            (isnull("previous") | (sort_key < col("previous"))).alias("wins"),
        )

    def _apply(self, compared: DataFrame) -> Counter[str]:
        """Write the rows that `_compare` flagged as `wins`, rewriting only their partitions."""
        counts = (
            compared.groupBy(PERIOD_COLUMN, "wins", self._change.alias("change"))
            .count()
            .collect()
        )
        affected_periods = {row[PERIOD_COLUMN] for row in counts if row.wins}
        if affected_periods:
            upserts = compared.filter("wins").select(*self.columns, PERIOD_COLUMN)
            stored = self._files.read().filter(self._files.in_periods(affected_periods))
            candidates, unaffected = split_by_bloom_filter(stored, upserts, self.key)
            retained = candidates.join(upserts, list(self.key), "left_anti")
            self._files.replace_periods(
                upserts.unionByName(retained), carried_over=unaffected
            )
        return sum((Counter({row.change: row["count"]}) for row in counts), Counter())

    @property
    def _files(self) -> PartitionedTable:
        schema = to_ddl({**self.columns, PERIOD_COLUMN: "date"})
        return PartitionedTable(
            self.spark, self.uri, schema, PERIOD_COLUMN, compression="zstd"
        )

    @property
    def _log(self) -> str:
        return join_uri(self.uri, "_appended", self._generation.read_text() or "0")

    @property
    def _generation(self) -> Location:
        return Location(self.spark, join_uri(self.uri, "_appended", "generation"))

    @property
    def _attributes(self) -> list[str]:
        return [name for name in self.columns if name not in (*self.key, self.version)]

    @property
    def _precedence(self) -> list[str]:
        is_timestamp = self.columns[self.version] == "timestamp"
        return [f"-unix_micros({self.version})" if is_timestamp else f"-{self.version}"]

    @property
    def _change(self) -> Column:
        all_equal = " AND ".join(
            ["true", *(f"{name} <=> previous.{name}" for name in self._attributes)]
        )
        inserted = when(isnull("previous"), INSERTED)
        return inserted.when(col("wins") & ~expr(all_equal), UPDATED).otherwise(
            UNCHANGED
        )

    def _typed(self, df: DataFrame) -> DataFrame:
        casts = [
            f"cast({name} AS {dtype}) AS {name}" for name, dtype in self.columns.items()
        ]
        return df.selectExpr(*casts, PERIOD_COLUMN)

    def _best(self, df: DataFrame) -> DataFrame:
        return least_row(df, self.key, self._precedence)
