"""Small synthetic corpora, including edge-case rows that every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from orderloom.session import create_report_df

Rows = list[tuple[int | None, str | None]]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "doc_key",
        "_key",
        "_key_hash",
        "_part",
        "_terms",
        "_result",
        "_spans",
        "_metadata",
        "a.b",
    ),
    *(
        "kept",
        "rows",
        "count",
        "digest",
        "fingerprint",
        "ids",
        "start",
        "length",
        "words",
        "term",
    ),
)

# Characters that tokenizers and word splitters treat specially.
_EDGE_CASE_FRAGMENTS = (
    *" \n\t\r\x0b\x0c\x00\x1f\x85\xa0\u2003\u2028\u3000\ufeff\uffff▁",
    *"aAbtheZé\u0301ßİΣ日本\U0001f600.,:;!?'#&|<>_-09",
    *("  ", "'s", " the", " The", "ing", "<s>", "<|endoftext|>", "<0x41>"),
)


def generate_text(seed: int, num_words: int = 120) -> str:
    """Generate sentences of random pseudo-words. Different seeds produce unrelated texts."""
    rng = random.Random(seed)
    syllables = [
        "an",
        "ble",
        "cor",
        "de",
        "el",
        "fin",
        "gu",
        "ha",
        "ing",
        "lo",
        "mer",
        "nu",
        "or",
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    sentences = [
        " ".join(words[i : i + 12]).capitalize() for i in range(0, num_words, 12)
    ]
    return ".\n".join(sentences) + "."


def noise(seed: int, length: int = 40) -> str:
    return "".join(random.Random(seed).choices(_EDGE_CASE_FRAGMENTS, k=length))


def make_edge_case_rows() -> Rows:
    """Return null, empty, blank and very long texts, null and duplicate IDs, and duplicate rows."""
    return [
        *enumerate(
            [
                None,
                "",
                " \n\t ",
                "One",
                "two words",
                generate_text(1),
                generate_text(1).upper(),
            ]
        ),
        *((100 + seed, noise(seed)) for seed in range(40)),
        (-5, generate_text(2, 30_000)),
        (2**62, "a" * 20_000 + " " * 5_000 + "7" * 20_000),
        *[(7, generate_text(3))] * 3,
        (7, generate_text(4)),
        (None, generate_text(5)),
        (None, None),
    ]


def corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame with `doc_id`, `text` and `CONFLICTING_COLUMNS`."""
    docs = create_report_df(spark, rows, "doc_id long, text string")
    return docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def load_sample_rows(data_dir: str) -> Rows:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows for comparison, with nulls last."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def lower_ascii(text: str | None) -> bytes:
    return (text or "").encode().lower()


def has_no_python_udfs(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
