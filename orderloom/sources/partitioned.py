"""A date-partitioned Parquet table whose partitions can be read or overwritten individually."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from orderloom.functions.dates import date_literal
from orderloom.sources.files import Location, IncompleteWriteError, join_uri
from orderloom.sources.formats import read_or_empty, read_table, write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PartitionedTable:
    """A table partitioned by the date column `period`. Concurrent writers are not supported.

    `schema` includes the partition column. It is explicit because an empty table has no files to
    infer it from.
    """

    spark: SparkSession
    uri: str
    schema: str
    period: str
    compression: str = "snappy"

    def read(self) -> DataFrame:
        """Read the current table; filtering on the period column enables partition pruning."""
        if self._pending.read_text():
            raise IncompleteWriteError(
                f"Periods of {self.uri} are half replaced; run the job again"
            )
        return read_or_empty(self.spark, self.uri, self.schema)

    def in_periods(self, periods: Iterable[date]) -> Column:
        """Return a predicate that matches rows in the given periods."""
        return col(self.period).isin([date_literal(period) for period in periods])

    def replace_all(self, df: DataFrame, is_spread: bool = False) -> None:
        """Overwrite the entire table.

        Set `is_spread` if the data is already evenly distributed across tasks, e.g. after grouping
        by a key. This skips the shuffle, and each task writes one file per period.
        """
        self._overwrite(df if is_spread else self._balanced(df), "static")

    def replace_periods(
        self,
        df: DataFrame,
        emptied: Iterable[date] = (),
        carried_over: DataFrame | None = None,
    ) -> None:
        """Overwrite the partitions present in `df` and truncate those listed in `emptied`.

        Other partitions are untouched. The input usually derives from this table and overwrites are
        not atomic, so it is staged first; `finish_pending` recovers from the staged copy if the job
        fails midway. `carried_over` holds additional rows read directly from the affected
        partitions. These are already partitioned by period and are not shuffled.
        """
        emptied, df = [period.isoformat() for period in emptied], self._balanced(df)
        if carried_over is not None:
            df = df.unionByName(carried_over)
        with Location(self.spark, self.uri).temporary_folder(
            keep_on_error=True
        ) as staging_dir:
            staged_uri = join_uri(staging_dir, "rows")
            write_table(df, staged_uri, compression="zstd")
            self._pending.write_text(
                json.dumps({"saved": staged_uri, "emptied": emptied})
            )
            self._swap_in(staged_uri, emptied)

    def finish_pending(self) -> None:
        """Complete an interrupted partition overwrite. Writers must call this before reading."""
        if pending_json := self._pending.read_text():
            pending = json.loads(pending_json)
            self._swap_in(**pending)
            log.warning(
                "Finished an interrupted write; %s is no longer needed",
                pending["saved"],
            )

    @property
    def _pending(self) -> Location:
        return Location(self.spark, join_uri(self.uri, "_pending.json"))

    def _swap_in(self, saved: str, emptied: Sequence[str]) -> None:
        df = read_table(self.spark, saved, schema=self.schema)
        self._overwrite(df, "dynamic")
        for period in map(date.fromisoformat, emptied):
            write_table(
                df.drop(self.period).limit(0),
                join_uri(self.uri, f"{self.period}={period}"),
            )
        self._pending.write_text("")

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance so that small partitions get one file and large ones are split across tasks."""
        return df.hint("rebalance", self.period)

    def _overwrite(self, df: DataFrame, overwrite_mode: str) -> None:
        options = {
            "partitionOverwriteMode": overwrite_mode,
            "compression": self.compression,
        }
        write_table(df, self.uri, partition_by=[self.period], **options)
