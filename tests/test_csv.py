"""Test that CSV files round-trip by header name regardless of split and batch size.

All test data is synthetic, and much of it is intentionally malformed.
"""

from __future__ import annotations

import csv
import gzip
import io
import random

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from orderloom.schema import SchemaError
from orderloom.session import create_report_df, settings
from orderloom.sources.csv_extract import read_as_text
from orderloom.sources.csv_lines import Dialect, Lines
from orderloom.sources.csv_records import (
    MALFORMED_RECORD,
    REJECTED_HEADER,
    parse_records,
)
from orderloom.sources.csv_splitting import read_records
from orderloom.sources.csv_types import infer_types, read_inferred
from tests.awkward import format_csv_record
from tests.support import collect_sorted_rows

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
LOW_PARALLELISM_CONFIG = {
    "spark.sql.files.openCostInBytes": 0,
    "spark.sql.files.maxPartitionNum": 4,
}
SPLIT_CONFIGS = {
    "whole": {},
    "batches": {ARROW_BATCH_SIZE_KEY: 3},
    "blocks": LOW_PARALLELISM_CONFIG | {MAX_PARTITION_BYTES_KEY: 200},
    "crumbs": LOW_PARALLELISM_CONFIG
    | {MAX_PARTITION_BYTES_KEY: 13, ARROW_BATCH_SIZE_KEY: 2},
}


@pytest.fixture(params=SPLIT_CONFIGS)
def any_cut(request, spark):
    """Run a test with unsplit files and with small splits and batches that simulate large files."""
    with settings(spark, SPLIT_CONFIGS[request.param]):
        yield


def generate_special_char_rows(seed: int, count: int = 150) -> list[tuple]:
    """Generate synthetic rows consisting mostly of CSV special characters."""
    rng = random.Random(seed)
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        "\n\n",
        "\\",
        " ",
        "é",
        "\U0001f4e6",
        '\n0,"a",b\n',
    ]

    def random_text() -> str | None:
        return "".join(rng.choices(tokens, k=rng.choice([0, 1, 3, 8]))) or None

    long_field_row = (f"{count:04}", "a line without quotes\n" * 60, "z")
    return [
        *((f"{i:04}", random_text(), random_text()) for i in range(count)),
        long_field_row,
    ]


def write_csv(path, header, rows, line_end="\n") -> str:
    path.write_bytes(
        "".join(format_csv_record(row) + line_end for row in [header, *rows]).encode()
    )
    return str(path)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["lf", "crlf"])
def test_special_characters_round_trip(spark, tmp_path, any_cut, line_end):
    rows = generate_special_char_rows(len(line_end))
    uri = write_csv(
        tmp_path / "odd name %20 é.csv", ["id", "a.b", "c d"], rows, line_end
    )
    result = read_as_text(spark, uri)
    assert result.columns == ["id", "a.b", "c d"]
    assert collect_sorted_rows(result) == rows


def test_each_file_is_read_by_its_own_header(spark, tmp_path, any_cut):
    (tmp_path / "plain.csv").write_text("id,zip\n1,01310\n\n")
    (tmp_path / "marked.csv").write_text('\ufeff"zip",extra,id\n02,x,2')
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b'zip,id\r\n"",3\r\n'))
    (tmp_path / "no_rows.csv").write_text("id,zip")
    (tmp_path / "nothing.csv").touch()
    (tmp_path / "nothing.csv.gz").write_bytes(gzip.compress(b""))
    result = read_as_text(spark, tmp_path.as_uri(), ["id", "zip"])
    assert collect_sorted_rows(result) == [("1", "01310"), ("2", "02"), ("3", None)]


def test_small_and_large_files_are_each_read_once(spark, tmp_path):
    rows = generate_special_char_rows(1)
    write_csv(tmp_path / "small.csv", "abc", rows[:2])
    write_csv(tmp_path / "large.csv", "abc", rows[2:])
    with settings(spark, {MAX_PARTITION_BYTES_KEY: 1000}):
        assert collect_sorted_rows(read_as_text(spark, str(tmp_path))) == rows


def test_each_line_of_malformed_csv_belongs_to_one_record(spark, tmp_path, any_cut):
    body = "".join(random.Random(1).choices(['"', ",", "\n", "x", ',"', '",'], k=3000))
    (tmp_path / "damaged.csv").write_text("a,b\n" + body)
    records = read_records(spark, str(tmp_path)).collect()
    assert len({record.record_id for record in records}) == len(records)
    assert {record.header_line for record in records} == {"a,b"}
    texts = [record.record_text for record in records]
    assert sorted("\n".join(texts).split()) == sorted(body.split())
    assert all(len(list(csv.reader(io.StringIO(text)))) == 1 for text in texts)
    all_lines = Lines(pa.array(body.encode().split(b"\n")), Dialect())
    expected = all_lines.records(all_lines.cut(is_final=True, width=2))
    assert sorted(texts) == sorted(expected.cast(pa.string()).to_pylist())


@pytest.mark.parametrize(
    "later", ["9,plain", '9,"quoted"', '9,"two\nlines"', '9,",",x']
)
def test_unclosed_quote_does_not_consume_later_records(spark, tmp_path, any_cut, later):
    lines = ['0,"open', *(f"{i},text" for i in range(1, 60)), later, "10,last"]
    (tmp_path / "open.csv").write_text("\n".join(["a,b", *lines]))
    texts = [
        record.record_text for record in read_records(spark, str(tmp_path)).collect()
    ]
    assert sorted(texts) == sorted(lines)


@pytest.mark.parametrize(
    "record", [b"3", b"3,4,5", b'3,"open\n4,x', b'3,"open\n4,"x"', b"3,\xe9"], ids=ascii
)
def test_malformed_record_fails_read(spark, tmp_path, any_cut, record):
    (tmp_path / "short.csv").write_bytes(b"a,b\n1,2222\n" + record + b"\n")
    with pytest.raises(Exception, match=r"Malformed CSV record in .*short\.csv"):
        read_as_text(spark, str(tmp_path), ["a"]).collect()


def test_record_exceeding_max_bytes_fails_read(spark, tmp_path, any_cut):
    rows = [("1", "2,looks like a record\n" * 40)]
    uri = write_csv(tmp_path / "long.csv", "ab", rows)
    size = len(format_csv_record(rows[0])) + 1
    assert (
        collect_sorted_rows(
            read_as_text(spark, uri, dialect=Dialect(max_record_bytes=size))
        )
        == rows
    )
    with pytest.raises(Exception, match=r"long\.csv shortly after byte 0"):
        read_as_text(spark, uri, dialect=Dialect(max_record_bytes=size - 1)).collect()


@pytest.mark.parametrize("limit", [100, 884], ids=["far beyond", "one byte beyond"])
def test_recovery_does_not_split_well_formed_oversized_record(
    spark, tmp_path, any_cut, limit
):
    uri = write_csv(
        tmp_path / "long.csv", "ab", [("1", "2,looks like a record\n" * 40)]
    )
    with pytest.raises(Exception, match=rf"long\.csv .* is longer than {limit} bytes"):
        read_records(spark, uri, Dialect(max_record_bytes=limit)).collect()


def test_unclosed_quote_exceeding_max_bytes_affects_only_its_line(
    spark, tmp_path, any_cut
):
    records = ['1,"never closed', *["2,sound"] * 40, '3,"quoted"', '4,"two\nlines"']
    (tmp_path / "open.csv").write_text("\n".join(["a,b", *records, ""]))
    actual = read_records(spark, str(tmp_path), Dialect(max_record_bytes=100)).collect()
    assert sorted(row.record_text for row in actual) == records


def test_nonstandard_quoting_is_parsed_consistently_across_splits(
    spark, tmp_path, any_cut
):
    text = 'id,size\n1,a 5" screen\n2,"two\nlines"\n3,\uffff~1\n4,"5" x"\n5,"x\\" y"\n'
    (tmp_path / "loose.csv").write_bytes(f"{text}6,a\rb\r\n\ufeff7,\x00\n".encode())
    assert collect_sorted_rows(read_as_text(spark, str(tmp_path))) == [
        ("1", 'a 5" screen'),
        ("2", "two\nlines"),
        ("3", "\uffff~1"),
        ("4", '5 x"'),
        ("5", 'x\\ y"'),
        ("6", "a\rb"),
        ("\ufeff7", "\x00"),
    ]


def test_custom_separator_quote_and_encoding(spark, tmp_path, any_cut):
    (tmp_path / "latin.csv").write_bytes(
        "é;b\n'São;\n''Paulo''';\"ÿ,\n".encode("latin-1")
    )
    dialect = Dialect.of(
        {"sep": ";", "quote": "'", "encoding": "ISO-8859-1", "header": True}
    )
    result = read_as_text(spark, str(tmp_path), dialect=dialect)
    assert result.columns == ["é", "b"] and collect_sorted_rows(result) == [
        ("São;\n'Paulo'", '"ÿ,')
    ]


def test_missing_or_invalid_source_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_as_text(spark, str(tmp_path / "absent"))
    with pytest.raises(FileNotFoundError):
        read_as_text(spark, str(tmp_path))
    (tmp_path / "lacking.csv").write_text("a,a\n")
    with pytest.raises(SchemaError, match="a is repeated, b is missing"):
        read_as_text(spark, str(tmp_path), ["a", "b"])
    (tmp_path / "good.csv").write_text("a,b\n1,2\n")
    with pytest.raises(
        Exception, match=r"lacking\.csv: column a is repeated, b is missing"
    ):
        read_as_text(spark, str(tmp_path), ["a", "b"]).collect()


def test_block_size_change_between_passes_raises(spark, tmp_path):
    with settings(spark, SPLIT_CONFIGS["blocks"]):
        df = read_as_text(
            spark,
            write_csv(tmp_path / "moved.csv", "abc", generate_special_char_rows(1)),
        )
    with pytest.raises(Exception, match="block size changed"):
        df.collect()


def parse_and_collect(spark, records: list[tuple[str, str]]) -> list[tuple]:
    indexed_records = [(record_id, *record) for record_id, record in enumerate(records)]
    df = create_report_df(
        spark,
        indexed_records,
        "record_id bigint, header_line string, record_text string",
    )
    result = parse_records(df, {"a": "string", "b": "string"})
    return [
        row[1:]
        for row in collect_sorted_rows(result.select("record_id", "fault", "a", "b"))
    ]


@examples(
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(*[st.text('",\n\r\\ x', max_size=6)] * 2), min_size=60, max_size=100
    )
)
def test_arbitrary_records_round_trip(spark, pairs):
    records = [("b,a", format_csv_record([b, a])) for a, b in pairs]
    assert parse_and_collect(spark, records) == [
        (None, a or None, b or None) for a, b in pairs
    ]


def test_parser_flags_invalid_records_and_accepts_long_records(spark):
    long_text = 'say "hi",\n' * 20_000
    malformed = ['1,"open', '1,"a"b', '1,a"b', '1, "a"', "1", "1,2,", ""]
    records = [
        ("a,b", format_csv_record([1, long_text])),
        ("a;b", "1;2"),
        ("a,b,a", "1,2,3"),
    ]
    assert parse_and_collect(
        spark, records + [("a,b", text) for text in malformed]
    ) == [
        (None, "1", long_text),
        *[(REJECTED_HEADER, None, None)] * 2,
        *[(MALFORMED_RECORD, None, None)] * len(malformed),
    ]


def test_single_incompatible_value_widens_inferred_type(spark, tmp_path):
    columns = {
        "zip": ("int", "01310", "-7"),
        "wide": ("bigint", "1", "2147483648"),
        "fraction": ("double", "1", "NaN"),
        "day": ("date", "2023-01-02", None),
        "time": ("timestamp", "2023-01-02", "2023-01-02T03:04:05.678Z"),
        "unreal": ("string", "2023-01-02", "2023-02-30"),
        "mixed": ("string", "2023", "2023-01-02"),
        "nothing": ("string", None, None),
    }
    expected_types, *rows = zip(*columns.values(), strict=True)
    uri = write_csv(tmp_path / "typed.csv", columns, rows)
    assert read_inferred(spark, uri).dtypes == list(
        zip(columns, expected_types, strict=True)
    )
    report = {
        row[0]: row[1:]
        for row in collect_sorted_rows(infer_types(read_as_text(spark, uri)))
    }
    assert report["day"] == (4, "date", 1) and report["nothing"] == (8, "string", 2)
