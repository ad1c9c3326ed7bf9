"""Profile an extract before loading: column stats, cast failures, hot keys, sizes and samples."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_replace,
    struct,
    trim,
    when,
    xxhash64,
)

from orderloom.functions.parsing import parse_number, parse_time
from orderloom.operators.cleaning import CleaningRules, all_present, drop_missing
from orderloom.operators.tables import TableDefinition
from orderloom.schema import quoted
from orderloom.session import create_report_df

# 2**14 HyperLogLog registers give a standard error below 1% in at most 8 KiB.
_SKETCH_BITS = 14
# A frequent-items sketch with this many counters has an error below 0.05% of the row count.
_MAX_TRACKED_VALUES = 10_000


def profile_columns(df: DataFrame) -> DataFrame:
    """Report each column's null count, exact cardinality, top value count and string lengths.

    All columns are counted in one scan; partial aggregation reduces a hot value to one row per task.
    """
    # Add zero to normalize -0.0 to 0.0, so that both cast to the same string.
    cast_exprs = [
        f"string({quoted(name)}{' + 0' if data_type in ('float', 'double') else ''})"
        for name, data_type in df.dtypes
    ]
    value_counts_df = (
        df.selectExpr(
            f"posexplode(array({', '.join(cast_exprs)})) AS (position, value)"
        )
        .groupBy("position", "value")
        .count()
    )

    def count_when(condition: Column) -> Column:
        return when(condition, col("count"))

    stats_df = value_counts_df.groupBy("position").agg(
        F.sum("count").alias("row_count"),
        F.sum(count_when(isnull("value"))).alias("null_count"),
        count("value").alias("distinct_count"),
        F.max(count_when(isnotnull("value"))).alias("top_count"),
        F.sum(count_when(trim("value") == "")).alias("blank_count"),
        F.max(length("value")).alias("max_length"),
    )
    columns_df = create_report_df(
        df.sparkSession,
        [
            (index, name, data_type == "string")
            for index, (name, data_type) in enumerate(df.dtypes)
        ],
        "position int, column_name string, is_text boolean",
    )
    common_metrics = ["row_count", "null_count", "distinct_count", "top_count"]
    return (
        columns_df.join(stats_df, "position", "left")
        .fillna(0, [*common_metrics, "blank_count"])
        .selectExpr(
            "column_name",
            *common_metrics,
            "if(is_text, blank_count, NULL) AS blank_count",
            "if(is_text, max_length, NULL) AS max_length",
        )
    )


def summarize_cast_failures(raw_df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Group unparseable timestamps and numbers by column and pattern, masking digits as 9."""
    raw_names = {new: old for old, new in rules.renames.items()}
    failure_exprs = {}
    for name in (*rules.times, *rules.numbers):
        raw_name = raw_names.get(name, name)
        text = col(raw_name)
        parsed = (
            parse_time(text, rules.time_pattern)
            if name in rules.times
            else parse_number(text)
        )
        failure_exprs[raw_name] = when(parsed.isNull(), text)
    return (
        raw_df.withColumns(failure_exprs)
        .unpivot([], list(failure_exprs), "column_name", "text")
        .filter(isnotnull("text"))
        .groupBy("column_name", "text")
        .count()
        .groupBy(
            "column_name", regexp_replace("text", "[0-9]", "9").alias("value_shape")
        )
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("distinct_values"),
            F.min("text").alias("example_value"),
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find all values that occur in at least `min_share` of the rows, in one scan and fixed memory.

    Values down to 75% of `min_share` are also reported to allow for sketch error. This prevents
    false negatives for any `min_share` of 0.2% or more.
    """
    top_k = int(2 / min_share) + 1
    sketches = [
        struct(
            lit(name).alias("column_name"),
            expr(f"approx_top_k({quoted(name)}, {top_k}, {_MAX_TRACKED_VALUES})").alias(
                "values"
            ),
        )
        for name in columns
    ]
    return (
        df.agg(count("*").alias("total_rows"), array(*sketches).alias("sketches"))
        .select("total_rows", inline("sketches"))
        .select("column_name", inline("values"), "total_rows")
        .toDF("column_name", "key_value", "estimated_rows", "total_rows")
        .filter(isnotnull("key_value"))
        .filter(col("estimated_rows") >= 0.75 * min_share * col("total_rows"))
    )


def estimate_table_sizes(
    df: DataFrame, definitions: Iterable[TableDefinition]
) -> DataFrame:
    """Estimate each table's row count with HyperLogLog in one scan, without shuffling keys."""

    def estimate_size(table: TableDefinition) -> Column:
        key_hash = when(all_present(df, table.key), xxhash64(*table.key))
        return struct(
            lit(table.name).alias("table_name"),
            count(key_hash).alias("keyed_rows"),
            hll_sketch_estimate(hll_sketch_agg(key_hash, _SKETCH_BITS)).alias(
                "estimated_rows"
            ),
        )

    return df.agg(array(*map(estimate_size, definitions)).alias("sizes")).select(
        inline("sizes")
    )


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int = 0) -> DataFrame:
    """Sample each key with probability `fraction`, keeping all rows of the sampled keys.

    Sampling depends only on a hash of the key and seed, so it is deterministic and needs no shuffle.
    """
    normalized_hash = xxhash64(lit(seed), key) / 2.0**64 + 0.5
    return drop_missing(df, [key]).filter(normalized_hash <= fraction)
