"""Assemble physical CSV lines into records within a single task."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_OPTION_FIELDS = {
    "sep": "sep",
    "delimiter": "sep",
    "quote": "quote",
    "encoding": "encoding",
    "charset": "encoding",
}


@dataclass(frozen=True)
class Dialect:
    """Format of CSV files with a header, quotes escaped by doubling, and LF or CRLF line endings.

    A multiline record larger than `max_record_bytes` is an error.
    """

    sep: str = ","
    quote: str = '"'
    encoding: str = "UTF-8"
    max_record_bytes: int = 16 * 2**20

    @classmethod
    def of(cls, options: Mapping[str, object]) -> Dialect | None:
        """Build a dialect from Spark CSV options, or return None if any are unsupported."""
        normalized = {name.lower(): str(value) for name, value in options.items()}
        if (
            normalized.pop("header", "true").lower() != "true"
            or normalized.keys() - _OPTION_FIELDS.keys()
        ):
            return None
        dialect = cls(
            **{_OPTION_FIELDS[name]: value for name, value in normalized.items()}
        )
        special_chars = (dialect.sep, dialect.quote, "\n")
        is_supported = all(
            char.isascii() and len(char.encode(dialect.encoding)) == 1
            for char in special_chars
        )
        return dialect if is_supported else None

    def width(self, record: bytes) -> int:
        """Count the fields of a properly quoted record."""
        return (
            b"".join(record.split(self.quote.encode())[::2]).count(self.sep.encode())
            + 1
        )


class Cut(NamedTuple):
    """Record boundaries, as line indices.

    `starts` holds the first line of each record, `unclosed` the lines with an unclosed quote, and
    `rest` the first unresolved line. A record over the size limit sets `closes_late` if it ends
    within these lines, or `stays_open` if it continues past them.
    """

    starts: np.ndarray
    unclosed: list[int]
    rest: int
    closes_late: bool
    stays_open: bool


class Lines:
    """Consecutive CSV lines as bytes. Only lines that contain a quote need further parsing."""

    def __init__(self, lines: pa.Array, dialect: Dialect) -> None:
        self.lines, self._dialect = lines, dialect
        self.offsets = np.append(0, np.cumsum(pc.binary_length(lines).to_numpy() + 1))
        sep = re.escape(dialect.sep)
        quote = re.escape(dialect.quote)
        content = f"(?:[^{quote}]|{quote}{quote})*"
        unquoted_field = f"(?:[^{quote}{sep}][^{sep}]*)?"
        open_field = quote + content
        field = f"(?:{open_field}{quote}|{unquoted_field})"
        self._opens = (
            f"^(?:(?:{open_field}{quote})?{unquoted_field}{sep})*{open_field}$"
        )
        self._continues = f"^{content}(?:{quote}{sep}(?:{field}{sep})*{open_field})?$"
        self._closes = f"^{content}{quote}(?:{sep}{field})*\r?$"
        self._quoted = np.flatnonzero(pc.match_substring_regex(lines, quote))

    def head(self) -> tuple[int, bool]:
        """Return how many leading lines would continue an open record, and whether it ends here."""
        end_lines, closes = self._enders
        line_count = (
            len(self.lines) if not end_lines else end_lines[0] + 1 if closes[0] else 0
        )
        return (line_count if self._fits(0, line_count) else 0), bool(end_lines)

    def closes_head(self) -> bool:
        """Return whether these lines would properly close an open record, regardless of size."""
        return any(self._enders[1][:1])

    def cut(
        self, first_line: int = 0, is_final: bool = False, width: int | None = None
    ) -> Cut:
        """Find record boundaries from `first_line`; unless `is_final`, the last may stay open.

        A line with an unclosed quote becomes its own record, and parsing resumes on the next line.
        A properly quoted multiline record without `width` fields is split into one record per line.
        """
        line_count, unclosed = len(self.lines), []
        closes_late = stays_open = False
        is_start = np.arange(line_count) >= first_line
        opening_lines = self._quoted[self._matches(self._quoted, self._opens)]
        end_lines, closes = self._enders if len(opening_lines) else ([], [])
        for start, end_idx in zip(
            opening_lines.tolist(),
            np.searchsorted(end_lines, opening_lines, "right").tolist(),
        ):
            if start < first_line:
                continue
            if (
                end_idx == len(end_lines)
                and not is_final
                and self._fits(start, line_count)
            ):
                starts = np.flatnonzero(is_start[:start])
                return Cut(starts, unclosed, start, closes_late, stays_open)
            if (
                end_idx == len(end_lines)
                or not closes[end_idx]
                or not self._fits(start, end_lines[end_idx] + 1)
            ):
                unclosed.append(start)
                stays_open |= end_idx == len(end_lines)
                closes_late |= end_idx < len(end_lines) and closes[end_idx]
                continue
            first_line = end_lines[end_idx] + 1
            if (
                width is None
                or self._dialect.width(self.text(start, first_line)) == width
            ):
                is_start[start + 1 : first_line] = False
        return Cut(
            np.flatnonzero(is_start), unclosed, line_count, closes_late, stays_open
        )

    def records(self, boundaries: Cut) -> pa.Array:
        """Return the records at `boundaries`, dropping trailing line endings and blank lines."""
        record_lines = pa.ListArray.from_arrays(
            np.append(boundaries.starts, boundaries.rest), self.lines
        )
        records = pc.binary_join(record_lines, b"\n")
        if pc.any(ends_with_cr := pc.ends_with(records, "\r")).as_py():
            records = pc.if_else(ends_with_cr, pc.binary_slice(records, 0, -1), records)
        return records.filter(pc.not_equal(records, b""))

    def text(self, start: int, stop: int) -> bytes:
        return join_lines(self.lines[start:stop])

    @cached_property
    def _enders(self) -> tuple[list[int], list[bool]]:
        """Indices of lines that terminate an open record, and whether each closes it properly."""
        end_lines = self._quoted[~self._matches(self._quoted, self._continues)]
        return end_lines.tolist(), self._matches(end_lines, self._closes).tolist()

    def _matches(self, line_indices: np.ndarray, pattern: str) -> np.ndarray:
        return np.asarray(
            pc.match_substring_regex(self.lines.take(line_indices), pattern)
        )

    def _fits(self, start: int, stop: int) -> bool:
        return (
            self.offsets[stop] - self.offsets[start] <= self._dialect.max_record_bytes
        )


def join_lines(lines: pa.Array) -> bytes:
    return pc.binary_join(pa.ListArray.from_arrays([0, len(lines)], lines), b"\n")[
        0
    ].as_py()
