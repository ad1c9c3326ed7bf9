"""Test parsing, cleaning rules and deduplication by key on hand-written rows."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from orderloom.functions.geo import great_circle_km
from orderloom.functions.money import to_money
from orderloom.functions.parsing import parse_as, parse_number, parse_time
from orderloom.functions.text import plain_text, tidy_text
from orderloom.operators.cleaning import clean, rename_columns, with_reject_reason
from orderloom.operators.tables import TableDefinition, least_row
from orderloom.plans.etl import cleaned_once, run_cleaning
from orderloom.plans.queries import table_from_custom_definition, table_orders
from orderloom.plans.sales import SALES_RULES
from orderloom.schema import SchemaError
from orderloom.session import create_report_df, settings
from tests.awkward import INFINITY, NAN
from tests.support import (
    assert_results_equal,
    create_df,
    collect_sorted_rows,
    make_sale,
    write_data_folder,
)

# Synthetic rows with their expected reject reasons; most are intentionally invalid.
REJECT_REASON_CASES = [
    (make_sale("plain"), None),
    (make_sale("padded", price=" 1e3 ", order_status="shipped"), None),
    (make_sale("negative", price="-2"), None),
    (make_sale("infinite", price="Infinity"), None),
    (make_sale("", freight_value="n/a", shipping_limit_date="tbd"), None),
    (make_sale(None, customer_id=None), "order_id"),
    (make_sale("no buyer", customer_id=None), "customer_id"),
    (make_sale("bare date", order_purchase_timestamp="2018-01-02"), "order_date"),
    (
        make_sale("no such day", order_purchase_timestamp="2018-02-30 00:00:00"),
        "order_date",
    ),
    (make_sale("comma", price="1,5"), "sales_price"),
    (make_sale("nan", price="NaN"), "sales_price"),
    (make_sale("both", price=None, order_status="canceled"), "sales_price"),
    (make_sale("canceled", order_status="canceled"), "status"),
    (make_sale("case", order_status="Delivered"), "status"),
    (make_sale("no status", order_status=None), "status"),
]


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"])
def any_mode(request, spark):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


def apply_column_function(spark, function, values, data_type="string") -> list:
    df = create_report_df(spark, enumerate(values), f"n int, v {data_type}")
    return [
        value for _, value in collect_sorted_rows(df.select("n", function(col("v"))))
    ]


def test_parse_time_accepts_only_valid_timestamps_in_exact_format(any_mode):
    valid = ["2020-02-29 23:59:59", "0021-01-01 00:00:00"]
    assert apply_column_function(any_mode, parse_time, valid) == [
        datetime.fromisoformat(text) for text in valid
    ]
    invalid = [
        "2021-02-29 00:00:00",
        "2021-01-01 24:00:00",
        "2021-01-01 23:59:60",
        "0000-01-01 00:00:00",
        "-2021-01-01 00:00:00",
        "2021-01-01 00:00:00\n",
        "2021-01-01 00:00:00Z",
        "\u0662021-01-01 00:00:00",
        None,
    ]
    assert set(apply_column_function(any_mode, parse_time, invalid)) == {None}


def test_parse_number_accepts_only_decimal_notation(any_mode):
    valid = {
        " +1.5 ": 1.5,
        "1.": 1.0,
        "-.5E1": -5.0,
        "-Infinity": -INFINITY,
        "1e400": INFINITY,
    }
    assert apply_column_function(any_mode, parse_number, valid) == list(valid.values())
    invalid = [
        "1.5d",
        "1f",
        "0x1p3",
        "inf",
        "nan",
        "\t1",
        "1 000",
        ".",
        "1e",
        "",
        "9" * 50_000 + "x",
    ]
    assert set(apply_column_function(any_mode, parse_number, invalid)) == {None}


def test_overflowing_or_malformed_integers_parse_to_null(any_mode):
    cases = {
        "-2147483648": -(2**31),
        "+007": 7,
        "2147483648": None,
        "1.0": None,
        " 1": None,
    }
    assert apply_column_function(
        any_mode, lambda text: parse_as(text, "int"), cases
    ) == list(cases.values())


def test_to_money_rounds_half_away_from_zero(any_mode):
    amounts = [1.005, -2.675, 0.004, 1e16, NAN, -INFINITY]
    expected = [Decimal("1.01"), Decimal("-2.68"), Decimal("0"), None, None, None]
    assert (
        apply_column_function(any_mode, lambda _: to_money("v"), amounts, "double")
        == expected
    )


def test_normalizes_whitespace_case_and_accents(spark):
    texts = [" Sa\u0303o\t\r\n JOSÉ ", "no\u00a0break \U0001f4e6", " \n", None]
    normalized = ["São JOSÉ", "no\u00a0break \U0001f4e6", None, None]
    assert (
        apply_column_function(spark, tidy_text, texts)
        == apply_column_function(spark, tidy_text, normalized)
        == normalized
    )
    assert apply_column_function(spark, plain_text, texts) == [
        "sao jose",
        *normalized[1:],
    ]


def test_great_circle_distances(spark):
    coordinates = [
        (0.0, 0.0, 0.0, 0.0),
        (0.0, 179.5, 0.0, -179.5),
        (8.0, 0.0, -8.0, 180.0),
        (None,) * 4,
    ]
    df = create_report_df(spark, coordinates, "a double, b double, c double, d double")
    distances = [
        km for (km,) in collect_sorted_rows(df.select(great_circle_km(*"abcd")))
    ]
    assert distances == pytest.approx([0, 111.195, 20015.087, None], abs=0.001)


def test_rows_are_kept_or_rejected_by_first_failed_rule(any_mode):
    raw_df = create_df(any_mode, [row for row, _ in REJECT_REASON_CASES])
    reasons_df = with_reject_reason(raw_df, SALES_RULES)
    assert dict(reasons_df.select("order_id", "reject_reason").collect()) == {
        row["order_id"]: reason for row, reason in REJECT_REASON_CASES
    }
    assert_results_equal(reasons_df.drop("reject_reason"), raw_df)

    cleaned_df, counts = run_cleaning(raw_df)
    valid_order_ids = {
        row["order_id"] for row, reason in REJECT_REASON_CASES if not reason
    }
    assert {row.order_id for row in cleaned_df.collect()} == valid_order_ids
    assert list(counts.values()) == [15, 7, 3, 5]
    with cleaned_once(raw_df) as single_pass_result:
        assert single_pass_result.counts == counts
        assert_results_equal(single_pass_result.rows, cleaned_df)


def test_cleaning_is_idempotent(spark):
    cleaned_df = clean(
        create_df(spark, [row for row, _ in REJECT_REASON_CASES]), SALES_RULES
    )
    assert_results_equal(clean(cleaned_df, SALES_RULES), cleaned_df)


def test_strict_rules_fail_on_unparseable_values_but_not_on_nulls(spark):
    strict_rules = replace(SALES_RULES, strict=True)
    assert (
        len(
            clean(
                create_df(spark, [make_sale(), make_sale(price=None)]), strict_rules
            ).collect()
        )
        == 1
    )
    with pytest.raises(PySparkException, match="Unreadable value in sales_price: 1,5"):
        clean(create_df(spark, [make_sale(price="1,5")]), strict_rules).collect()


def test_rules_support_custom_timestamp_format(spark):
    raw_df = create_df(
        spark, [make_sale(order_purchase_timestamp="02/01/2023 03:04"), make_sale()]
    )
    cleaned_df = clean(raw_df, replace(SALES_RULES, time_pattern="dd/MM/yyyy HH:mm"))
    assert collect_sorted_rows(cleaned_df.select("order_date")) == [
        (datetime(2023, 1, 2, 3, 4),)
    ]


def test_timestamps_are_utc_regardless_of_session_time_zone(spark, tmp_path):
    # This time falls in a daylight saving gap in America/Sao_Paulo.
    timestamp = datetime(2017, 10, 15, 0, 30)
    rows = [
        make_sale(order_purchase_timestamp=str(timestamp), order_approved_at=timestamp)
    ]
    with settings(spark, {"spark.sql.session.timeZone": "America/Sao_Paulo"}):
        orders_df = table_orders(spark, write_data_folder(tmp_path, sales_wide=rows))
        assert collect_sorted_rows(orders_df)[0][3:5] == (timestamp, timestamp)


def test_rejects_missing_and_duplicate_columns(spark):
    raw_df = create_df(spark, [])
    with pytest.raises(SchemaError, match="customer_id is missing"):
        clean(raw_df.drop("customer_id"), SALES_RULES)
    with pytest.raises(SchemaError, match="status is repeated"):
        clean(raw_df.withColumn("status", lit("x")), SALES_RULES)


def test_renames_apply_simultaneously_and_skip_missing_columns(spark):
    df = create_report_df(spark, [(1, 2)], "a int, b int")
    renamed_df = rename_columns(df, {"a": "b", "b": "a", "absent": "c"})
    assert renamed_df.first().asDict() == {"b": 1, "a": 2}


@pytest.mark.parametrize(
    ("loser", "winner"),
    [
        (("b", 1.0), ("a", 2.0)),
        ((None, 1.0), ("z", 2.0)),
        (("a", 1.0), ("B", 1.0)),
        (("\U0001f4e6", 1.0), ("\uff5e", 1.0)),
        (("a", NAN), ("a", INFINITY)),
        (("a", None), ("a", NAN)),
    ],
)
def test_deduplication_keeps_min_row_regardless_of_input_order(spark, loser, winner):
    schema = "k int, a string, b double"
    rows = [(1, *loser), (1, *winner), (2, *winner), (2, *loser), (2, *winner)]
    expected_df = create_report_df(spark, [(1, *winner), (2, *winner)], schema)
    assert_results_equal(
        least_row(create_report_df(spark, rows, schema), ["k"]), expected_df
    )


def test_extract_drops_null_keys_but_keeps_null_attributes(spark):
    rows = [("x", None, "a"), (None, 1, "a"), ("x", 1, None), ("x", 2, None)]
    table = TableDefinition("t", ("a", "k1", "k2"), ("k1", "k2"))
    extracted_df = table.extract(
        create_report_df(spark, rows, "k1 string, k2 int, a string")
    )
    assert collect_sorted_rows(extracted_df) == [(None, "x", 1), (None, "x", 2)]


@pytest.mark.parametrize(
    ("name", "columns", "key"),
    [
        ("t", ("a",), ()),
        ("t", ("a",), ("b",)),
        ("t", ("a", "b", "b"), ("a",)),
        ("t", ("a",), ("a", "a")),
        ("../t", ("a",), ("a",)),
        ("", ("a",), ("a",)),
    ],
)
def test_rejects_invalid_table_definitions(name, columns, key):
    with pytest.raises(SchemaError):
        TableDefinition(name, columns, key)


def test_rejects_custom_definition_with_unknown_column(spark, data_dirs):
    with pytest.raises(SchemaError, match="colour is missing"):
        table_from_custom_definition(
            spark, data_dirs["empty"], columns=("order_id", "colour"), key=("order_id",)
        )
