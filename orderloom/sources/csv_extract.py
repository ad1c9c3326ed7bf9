"""Read CSV extracts losslessly, matching columns by header name.

Spark maps a schema to CSV columns by position, and its type inference turns the zip prefix `01310`
into 1310. To avoid both, columns are read as strings using each file's own header and then cast.
All files go through the Arrow CSV parser, regardless of their size or number.
"""

from __future__ import annotations

import csv
from collections.abc import Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv as arrow_csv
from pyspark.sql import DataFrame, SparkSession

from orderloom.schema import SALES_COLUMNS, to_ddl, require_columns
from orderloom.sources.csv_lines import Dialect, join_lines
from orderloom.sources.csv_splitting import read_first_header, map_records
from orderloom.sources.formats import cast_columns

# Arrow treats a carriage return as a record terminator, so substitute a byte that UTF-8 never uses.
_CARRIAGE_RETURN_PLACEHOLDER = b"\xff"


def read_extract(
    spark: SparkSession,
    uri: str,
    columns: Mapping[str, str] = SALES_COLUMNS,
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Read `columns` and cast them to the given types; values that fail to cast become null."""
    return cast_columns(read_as_text(spark, uri, list(columns), dialect), columns)


def read_as_text(
    spark: SparkSession,
    uri: str,
    names: Sequence[str] | None = None,
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Read CSV files with headers as string columns; empty fields become null.

    `names` defaults to the columns of the first header read. Files may reorder or add columns. A
    missing source, or a column missing from that first header, raises immediately. Each task then
    validates its own files: an incomplete header, wrong field count, unclosed quote or encoding
    mismatch fails the read with an error that names the file.
    """
    first_file_columns = _parse_header(read_first_header(spark, uri), dialect)
    names = list(names or first_file_columns)
    require_columns(first_file_columns, names, f"A header in {uri}")

    def parse_batch(file: str, header: bytes, records: pa.Array) -> pa.RecordBatch:
        file_columns = _parse_header(header, dialect)
        require_columns(file_columns, names, f"The header of {file}")
        try:
            fields = _parse_fields(
                records,
                len(file_columns),
                list(map(file_columns.index, names)),
                dialect,
            )
        except (pa.ArrowInvalid, UnicodeDecodeError) as error:
            raise ValueError(f"Malformed CSV record in {file}: {error}") from None
        return pa.record_batch(fields, names=names)

    return map_records(
        spark, uri, dialect, parse_batch, to_ddl(dict.fromkeys(names, "string"))
    )


def _parse_fields(
    records: pa.Array, field_count: int, column_indices: Sequence[int], dialect: Dialect
) -> list[pa.Array]:
    # Prepend a blank line so Arrow does not treat a record's leading U+FEFF as a byte order mark.
    data = b"\n" + join_lines(records).decode(dialect.encoding).encode()
    column_names = list(map(str, range(field_count)))
    table = arrow_csv.read_csv(
        pa.py_buffer(data.replace(b"\r", _CARRIAGE_RETURN_PLACEHOLDER)),
        arrow_csv.ReadOptions(
            column_names=column_names, use_threads=False, block_size=len(data) + 1
        ),
        arrow_csv.ParseOptions(
            delimiter=dialect.sep, quote_char=dialect.quote, newlines_in_values=True
        ),
        arrow_csv.ConvertOptions(
            column_types=dict.fromkeys(column_names, pa.binary()),
            include_columns=list(map(str, column_indices)),
            null_values=[""],
            strings_can_be_null=True,
        ),
    )
    fields = [column.combine_chunks() for column in table.columns]
    if b"\r" in data:
        fields = [
            pc.replace_substring(column, _CARRIAGE_RETURN_PLACEHOLDER, b"\r")
            for column in fields
        ]
    return [column.view(pa.string()) for column in fields]


def _parse_header(header: bytes, dialect: Dialect) -> list[str]:
    text = header.decode(dialect.encoding, "replace")
    return next(csv.reader([text], delimiter=dialect.sep, quotechar=dialect.quote))
