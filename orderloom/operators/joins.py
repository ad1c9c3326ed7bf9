"""Many-to-one joins that handle skewed join keys.

Adaptive query execution (AQE) alone is not enough: it detects skew by compressed size, and beyond
2,000 shuffle partitions it sees only average sizes. Skewed keys are therefore counted and salted
explicitly.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from orderloom.schema import quoted, make_unique_column_name
from orderloom.session import get_shuffle_partitions, will_broadcast
from orderloom.sources.scratch import checkpoint

MAX_BROADCAST_BYTES = 8 * 2**20

# Fewer rows than this do not justify the overhead of a separate task.
_MIN_ROWS_PER_SALT = 256
# Bloom filter size in 64-bit words. Caps the broadcast size regardless of the number of keys.
_FILTER_WORDS = 2**19
_UNHASHABLE_TYPE_REGEX = re.compile(r"map<|variant(?!:)")


def skew_aware_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    key: str | Sequence[str],
    how: str = "left",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join a potentially skewed `fact_df` to a `dim_df` with few rows per key.

    Unless one side is small enough to broadcast, the fact keys are counted first. Fact rows with a
    skewed key are salted across several tasks, and matching dimension rows are replicated per salt.
    Pass `keys_like` to count a cheaper DataFrame with a similar key distribution instead.

    `how` is `left`, `inner`, `left_semi` or `left_anti`; the result equals that of a plain join.
    """
    key = [key] if isinstance(key, str) else list(key)
    if will_broadcast(dim_df):
        return fact_df.join(dim_df, key, how)

    columns = [*fact_df.columns, *dim_df.columns]
    hash_col, count_col, salt_col = (
        make_unique_column_name(columns, name) for name in ("key_hash", "parts", "part")
    )
    keys_df = fact_df if keys_like is None else keys_like
    skewed_keys = {} if will_broadcast(keys_df) else find_skewed_keys(keys_df, key)
    # Adding the hash to the join key forces a separate shuffle for a freshly aggregated table.
    # Without it, AQE would not split even the partitions that are large in bytes.
    fact_df, dim_df = (
        df.withColumn(hash_col, xxhash64(*key)) for df in (fact_df, dim_df)
    )
    if not skewed_keys:
        return fact_df.join(dim_df, [hash_col, *key], how).drop(hash_col)

    values = ", ".join(
        f"({key_hash}L, {count})" for key_hash, count in skewed_keys.items()
    )
    salt_counts = broadcast(
        fact_df.sparkSession.sql(f"VALUES {values}").toDF(hash_col, count_col)
    )
    salt = when(isnull(count_col), 0).otherwise(pmod(_salt(fact_df), col(count_col)))
    salted = fact_df.join(salt_counts, hash_col, "left").withColumn(salt_col, salt)
    replicated = dim_df.join(salt_counts, hash_col, "left").withColumn(
        salt_col, explode(sequence(lit(0), coalesce(count_col, lit(1)) - 1))
    )
    return (
        salted.drop(count_col)
        .join(replicated.drop(count_col), [hash_col, salt_col, *key], how)
        .drop(hash_col, salt_col)
    )


def find_skewed_keys(df: DataFrame, key: Sequence[str]) -> dict[int, int]:
    """Map the hash of each skewed key to the number of salt values it needs.

    A skewed key has over twice the rows of an average shuffle partition, so there are fewer skewed
    keys than partitions. This bounds the data that is collected and broadcast.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    counts = df.select(xxhash64(*key).alias("key_hash")).rollup("key_hash").count()
    top_counts = dict(
        counts.orderBy(desc("count")).limit(num_partitions // 2 + 2).collect()
    )
    target = max(top_counts.pop(None, 0) // num_partitions, _MIN_ROWS_PER_SALT)
    return {
        key_hash: -(-size // target)
        for key_hash, size in top_counts.items()
        if size > 2 * target
    }


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize a DataFrame and add a broadcast hint if its measured size is within `max_bytes`.

    Spark overestimates aggregates of a large input, and would learn their actual size only after
    shuffling the other side of the join. Larger DataFrames fall back to a shuffle join.
    """
    df = checkpoint(df)
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return broadcast(df) if size_bytes <= max_bytes else df


def split_by_bloom_filter(
    df: DataFrame, others: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into possible matches and definite non-matches in `others`.

    The possible matches still need an exact join, as the Bloom filter's false positive rate grows
    with the number of keys. The key columns must have the same types on both sides.
    """
    word_col, bits_col = (
        make_unique_column_name(df.columns, name) for name in ("word", "bits")
    )
    hash_sql = f"xxhash64({', '.join(map(quoted, key))})"
    word_index = expr(f"pmod({hash_sql}, {_FILTER_WORDS})").alias(word_col)
    bit_indices = (
        f"int(shiftright({hash_sql}, {shift}) & 63)" for shift in (40, 48, 56)
    )
    bitmask = expr(" | ".join(f"shiftleft(1L, {index})" for index in bit_indices))
    bloom_filter = others.groupBy(word_index).agg(bit_or(bitmask).alias(bits_col))
    joined = df.select("*", word_index).join(broadcast(bloom_filter), word_col, "left")
    may_match = col(bits_col).bitwiseAND(bitmask).eqNullSafe(bitmask)
    return joined.filter(may_match).drop(word_col, bits_col), joined.filter(
        ~may_match
    ).drop(word_col, bits_col)


def _salt(df: DataFrame) -> Column:
    """Hash each row with its partition ID to spread duplicates and keep retries deterministic."""
    hashable = [
        quoted(name)
        for name, dtype in df.dtypes
        if not _UNHASHABLE_TYPE_REGEX.search(dtype)
    ]
    return F.hash(spark_partition_id(), *hashable)
