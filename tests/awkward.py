"""Synthetic edge-case data for the four input tables.

IDs are sampled from small pools to produce duplicate and conflicting keys. Text values are
deliberately malformed.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from orderloom.schema import SALES_COLUMNS

NAN, INFINITY = float("nan"), float("inf")

_INVALID_TIMESTAMPS = [
    "2022-03-04",
    "2022-03-04T05:06:07",
    "2022-03-04 05:06:07.5",
    "2022-3-4 5:6:7",
    " 2022-03-04 05:06:07",
    "2022-03-04 05:06:07\n",
    "2022-02-30 00:00:00",
    "2022-03-04 25:00:00",
    "+12022-03-04 05:06:07",
    "tbd",
    "",
]
_EDGE_CASE_AMOUNTS = (
    "0|-0|-3.25| 1e2 |+.5|7.|1.005|2.675|-0.005|NaN|Infinity|-Infinity|1e17|5000|"
    "1,5|1.5d|0x10|1_000|nan|inf|\t2|$ 3|n/a|"
).split("|")
_EDGE_CASE_PAYMENTS = [NAN, INFINITY, 1e17, -4.5, 0.0, 1.005]
_TEXTS = [
    "",
    " ",
    "all",
    "unknown",
    "São  Tomé ",
    "Sa\u0303o Tome\u0301",
    "SAO TOME",
    'said "no", twice',
    "first\r\nsecond\nthird\r",
    'ends with \\"',
    "back\\slash\\",
    "tab\tand | bar",
    "#hash",
    "\uff5e",
    "\U0001f4e6",
]
_PREFIXES = ["01310", "1310", "20000", "30000", "40000", "50000", ""]
_STATUSES = (
    ["delivered"] * 9
    + ["shipped"] * 3
    + ["canceled", "Delivered", "delivered ", "unknown"]
)
_ID_COUNTS = {
    "order_id": 150,
    "customer_id": 1500,
    "customer_unique_id": 400,
    "seller_id": 12,
    "product_id": 25,
    "review_id": 1500,
}


def tables(seed: int = 7) -> dict[str, list[dict]]:
    """Return the rows of the four input tables."""
    rng = random.Random(seed)
    sales = [_generate_sale(rng) for _ in range(700)]
    increments = [
        {
            **_generate_sale(rng),
            "batch_id": rng.choice([1, 2, 3, 7]),
            "exported_at": datetime(2024, 1, 1) + timedelta(hours=9 * rng.randrange(6)),
        }
        for _ in range(300)
    ]
    points = [
        {
            "zip_code_prefix": rng.choice([*_PREFIXES[:5], None]),
            "lat": rng.choice([rng.uniform(-30, 5)] * 6 + [0.0, 90.0, 91.0, NAN, None]),
            "lng": rng.choice(
                [rng.uniform(-70, -30)] * 6 + [0.0, -180.0, -181.0, NAN, None]
            ),
        }
        for _ in range(60)
    ]
    replayed = [
        {**row, "batch_id": 2, "exported_at": datetime(2024, 2, 1)}
        for row in sales[:25]
    ]
    return {
        "sales_wide": [*sales, *sales[:30], {}],
        "sales_increments": [*increments, *increments[:20], *replayed],
        "extract_records": _generate_records(rng),
        "zip_points": points + points[:10],
    }


def format_csv_record(values: list) -> str:
    """Format values as a CSV record, quoting fields where needed."""
    fields = ["" if value is None else str(value) for value in values]
    return ",".join(
        '"' + text.replace('"', '""') + '"' if set(text) & set('",\r\n') else text
        for text in fields
    )


def _generate_sale(rng: random.Random) -> dict:
    # Skip the tenth month so that every monthly series has a gap.
    day = rng.choice([day for day in range(800) if not 273 <= day < 304])
    purchase_ts = datetime(2021, 1, 1) + timedelta(
        days=day, seconds=rng.choice([0, 86_399, 4_000])
    )
    return {
        name: (
            None
            if rng.random() < 0.06
            else _generate_value(rng, name, data_type, purchase_ts)
        )
        for name, data_type in SALES_COLUMNS.items()
    }


def _generate_value(
    rng: random.Random, name: str, data_type: str, purchase_ts: datetime
) -> object:
    is_edge_case = rng.random() < 0.15
    if name in _ID_COUNTS:
        index = rng.randrange(_ID_COUNTS[name])
        return ["", " ", "\uff5e", "\U0001f4e6"][index] if index < 4 else f"id{index}"
    if name == "order_status":
        return rng.choice(_STATUSES)
    if name in ("order_purchase_timestamp", "shipping_limit_date"):
        return rng.choice(_INVALID_TIMESTAMPS) if is_edge_case else str(purchase_ts)
    if name in ("price", "freight_value"):
        return (
            rng.choice(_EDGE_CASE_AMOUNTS)
            if is_edge_case
            else f"{rng.uniform(5, 90):.2f}"
        )
    if name.endswith("prefix"):
        return rng.choice(_PREFIXES)
    if data_type == "timestamp":
        return purchase_ts + timedelta(
            hours=12 * rng.randrange(-3, 30), microseconds=123_456 * is_edge_case
        )
    if data_type == "double":
        return (
            rng.choice(_EDGE_CASE_PAYMENTS) if is_edge_case else rng.randrange(99) / 4
        )
    if data_type == "string":
        return rng.choice(_TEXTS)
    return rng.choice([-1, 0, 10, 2**31 - 1]) if is_edge_case else rng.randint(1, 5)


def _generate_records(rng: random.Random) -> list[dict]:
    columns = list(SALES_COLUMNS)
    headers = [
        ("s3://landing.example/s3://plain.csv", columns),
        ("s3a://landing.example/reversed.csv", columns[::-1]),
        ("file:///landing/extra.csv", ["note", *columns, "note", ""]),
        ("file:///landing/mixed.csv", columns),
        ("file:///landing/mixed.csv", columns[1:]),
        ("S3://landing.example/repeated.csv", [*columns, "price"]),
        ("file:///landing/upper.csv", [name.upper() for name in columns]),
    ]
    corruptions = [
        lambda text: text + ",",
        lambda text: text + ',"open',
        lambda text: '"a"b' + text,
        lambda text: 'a"b' + text,
        lambda text: text.replace(",1,", ", 1,")
        .replace(",2,", ",2.0,")
        .replace(",3,", ",+03,"),
        lambda text: text.replace(",,", ',"",').replace(",4,", ",2147483648,"),
        lambda text: "",
    ]
    records = []
    for record_id in range(200):
        uri, header = rng.choice(headers)
        row = _generate_sale(rng)
        text = format_csv_record([row.get(name) for name in header])
        records.append(
            {
                "record_id": record_id,
                "file_uri": uri,
                "header_line": ",".join(header),
                "record_text": (
                    rng.choice(corruptions)(text) if rng.random() < 0.4 else text
                ),
            }
        )
    return records
