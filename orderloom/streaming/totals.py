"""A small table of running totals, updated exactly once per micro-batch."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderloom.session import create_report_df
from orderloom.sources.files import Location, join_uri
from orderloom.sources.formats import read_or_empty, read_table, write_table


@dataclass(frozen=True)
class RunningTotals:
    """Totals at `<root>/current`, with a snapshot per micro-batch at `<root>/history/<piece_no>`."""

    spark: SparkSession
    root: str
    schema: str

    def read(self) -> DataFrame:
        """Return the current totals, which are empty before the first micro-batch."""
        return read_or_empty(self.spark, join_uri(self.root, "current"), self.schema)

    def advance(
        self, piece_no: int, update_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply `update_fn` to the previous snapshot; a replay reuses the committed result."""
        commit_marker = Location(
            self.spark, join_uri(self._version(piece_no), "_FINISHED")
        )
        if not commit_marker.exists():
            write_table(update_fn(self._after(piece_no - 1)), self._version(piece_no))
            commit_marker.write_text("")
        write_table(self._after(piece_no), join_uri(self.root, "current"))

    def _version(self, piece_no: int) -> str:
        return join_uri(self.root, "history", str(piece_no))

    def _after(self, piece_no: int) -> DataFrame:
        if piece_no < 0:
            return create_report_df(self.spark, [], self.schema)
        return read_table(self.spark, self._version(piece_no), schema=self.schema)
