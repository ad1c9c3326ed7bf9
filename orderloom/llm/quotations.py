"""Reconstruct conversation threads from quoted text, using only built-in DataFrame functions.

Email and forum archives often lose their reply headers, but replies still quote their parents.
Each message is parsed into blocks by quote level. Quoted sentences are normalised, hashed and
joined to their source messages, so matching is robust to trimming and re-wrapping. The reply links
form trees, which are split into chains so that every message is exactly one turn of one
conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    expr,
    flatten,
    floor,
    get,
    inline,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    transform,
    trim,
    when,
    xxhash64,
)

from orderloom.llm.documents import text_or_empty
from orderloom.llm.expressions import let
from orderloom.operators.joins import (
    broadcast_if_small,
    find_skewed_keys,
    skew_aware_join,
)
from orderloom.operators.tables import least_row
from orderloom.sources.scratch import checkpoint, spilled

_QUOTE_PREFIX_REGEX = r"^[\x20\t>]*>"
# The attribution line that email clients add before a quote (English, German, French and Spanish).
_ATTRIBUTION_REGEX = (
    r"(?iu)^(?=.*:\s*+$).*\b(?:wrote|writes|schrieb|a écrit|escribió)(?:\b|(?=[\s:]))"
)
# Any horizontal whitespace except a single plain space, which is too common to be worth replacing.
_IRREGULAR_WHITESPACE_REGEX = r"\h(?:\h++|(?<!\x20))"
# Only full-width punctuation ends a sentence without a trailing space.
_SENTENCE_END_REGEX = r"([.!?。！？])(?:\x20|(?<![.!?]))"
# ChatML turn delimiters.
_TURN_START = "<|im_start|>"
_TURN_END = "<|im_end|>"


def parse_quoted_lines(text: Column) -> Column:
    """Parse each line into its quote `level` and `body`, dropping "... wrote:" attributions."""

    def parse_line(line: Column) -> Column:
        def split_prefix(prefix: Column) -> Column:
            level = length(prefix) - length(replace(prefix, lit(">")))
            return struct(
                level.alias("level"), substr(line, length(prefix) + 1).alias("body")
            )

        return let(regexp_extract(line, _QUOTE_PREFIX_REGEX, 0), split_prefix)

    def drop_attributions(lines: Column) -> Column:
        def is_attribution(line: Column, idx: Column) -> Column:
            blank_offset = when(get(lines, idx + 1).body.rlike(r"\S"), 0).otherwise(1)
            precedes_quote = get(lines, idx + 1 + blank_offset).level > line.level
            return coalesce(precedes_quote, lit(False)) & line.body.rlike(
                _ATTRIBUTION_REGEX
            )

        return F.filter(lines, lambda line, idx: ~is_attribution(line, idx))

    return let(transform(split(text, r"\r?\n"), parse_line), drop_attributions)


def extract_unquoted_text(lines: Column) -> Column:
    """Join the unquoted lines, collapsing consecutive empty lines into one."""
    joined = array_join(F.filter(lines, lambda line: line.level == 0).body, "\n")
    return btrim(regexp_replace(joined, r"\n{3,}", "\n\n"), lit("\n"))


def passages(lines: Column) -> Column:
    """Return the distinct sentences as structs of `level`, `passage` hash and `weight` (length)."""

    def add_separator(line: Column, idx: Column) -> Column:
        previous = get(lines, idx - 1)
        is_continuation = (previous.level == line.level) & previous.body.rlike(r"\S")
        separator = when(is_continuation, " ").otherwise(
            concat(lit("\n"), line.level, lit(" "))
        )
        return concat(separator, line.body)

    def extract_sentences(paragraph: Column) -> Column:
        def hash_sentence(sentence: Column) -> Column:
            level = paragraph[0].try_cast("int")
            weight = length(sentence)
            passage = xxhash64(sentence)
            return struct(
                level.alias("level"), passage.alias("passage"), weight.alias("weight")
            )

        body = coalesce(get(paragraph, 1), lit(""))
        return transform(array_remove(split(body, "\t"), ""), hash_sentence)

    # Put each paragraph on one line, prefixed with its quote level, with tab-separated sentences.
    joined = lower(array_join(transform(lines, add_separator), ""))
    delimited = regexp_replace(
        regexp_replace(joined, _IRREGULAR_WHITESPACE_REGEX, " "),
        _SENTENCE_END_REGEX,
        "$1\t",
    )
    paragraphs = transform(
        split(delimited, "\n"), lambda line: split(trim(line), " ", 2)
    )
    return let(
        sort_array(flatten(transform(paragraphs, extract_sentences))),
        _deduplicate_sorted,
    )


def link_replies(parsed: DataFrame) -> DataFrame:
    """Return the `parent` and `quote_level` of each `message` that quotes an earlier one.

    A quoted passage is attributed to the latest earlier message in the same scope that contains it
    unquoted. Its score is its length divided by its number of source messages, which down-weights
    greetings and signatures. The parent is the top-scoring message at the shallowest quote level.
    """
    occurrences = parsed.select("scope", "message", inline("passages"))
    occurrences = occurrences.withColumn("passage", xxhash64("scope", "passage")).drop(
        "scope"
    )
    parent_scores = (
        _with_last_writer(occurrences)
        .filter("level > 0 AND parent IS NOT NULL")
        .groupBy("message", "level", "parent")
        .agg(F.sum(expr("1000L * weight DIV writers")).alias("score"))
    )
    best = F.max(struct((-col("level")).alias("nearness"), "score", "parent"))
    return parent_scores.groupBy("message").agg(
        best["parent"].alias("parent"), (-best["nearness"]).alias("quote_level")
    )


def thread_messages(messages: DataFrame) -> DataFrame:
    """Assign each message to a conversation and a turn within it.

    The input has `message_id`, `scope`, `sent` (any sortable type), `role` and `text`. Quotes are
    matched only within a scope, such as a mailing list. The output has the same columns, with
    quotes removed from `text`, plus `parent_id`, `quote_level`, `conversation_id` and a zero-based
    `turn`. The first reply to a message continues its conversation. Later replies and messages with
    no matched quotes start a new conversation, using their own id as the `conversation_id`.

    Rows with the same id, including null, are deduplicated by keeping the row that sorts first.
    Null scopes are treated as one scope. Null `sent` values sort first, and ties are broken by id.
    Null text is treated as empty, a null role defaults to `user`, and other columns are ignored.
    Empty input returns no rows.
    """
    header_cols = ("message_id", "sent", "scope", "role")
    lines = col("lines")
    extracted = messages.select(
        *header_cols, parse_quoted_lines(text_or_empty()).alias("lines")
    ).select(
        *header_cols,
        extract_unquoted_text(lines).alias("text"),
        let(lines, passages).alias("passages"),
    )
    parsed = _deduplicate_messages(spilled(extracted)).withColumn(
        "message", struct("sent", "message_id")
    )
    links = checkpoint(link_replies(parsed))
    positions = links.join(_resolve_chain_positions(links), "message", "left")
    return parsed.join(positions, "message", "left").select(
        coalesce("head", "message")["message_id"].alias("conversation_id"),
        coalesce("turn", lit(0)).alias("turn"),
        "message_id",
        col("parent.message_id").alias("parent_id"),
        "quote_level",
        "scope",
        "sent",
        coalesce("role", lit("user")).alias("role"),
        "text",
    )


def format_chats(turns: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Format conversations as ChatML: `conversation_id`, `part`, `message_ids` and `chat`.

    Long conversations are split into consecutive parts, so no row or task has to hold a whole one.
    Turn delimiters inside a role or text are escaped with a space after `<`, so a message cannot
    inject a turn.
    """
    content = regexp_replace(
        concat_ws("\n", "role", "text"), r"<(?=\|im_(start|end)\|>)", "< "
    )
    formatted_turn = concat(lit(_TURN_START), content, lit(f"{_TURN_END}\n")).alias(
        "written"
    )
    sorted_turns = sort_array(
        collect_list(struct("turn", "message_id", formatted_turn))
    )
    part = floor(col("turn") / turns_per_part).alias("part")
    chat = array_join(sorted_turns["written"], "").alias("chat")
    message_ids = sorted_turns["message_id"].alias("message_ids")
    return turns.groupBy("conversation_id", part).agg(message_ids, chat)


def _with_last_writer(occurrences: DataFrame) -> DataFrame:
    """Add each passage occurrence's latest source so far (`parent`) and source count (`writers`).

    A source is a message that contains the passage unquoted. Skewed passages with too many rows
    for one task are range-partitioned by time. Each partition carries forward the latest source
    from the preceding partitions.
    """
    key_cols = ["passage", "weight"]
    source = when(col("level") == 0, col("message"))
    passage_window = Window.partitionBy(*key_cols)

    def get_latest_source(*partition_cols: str) -> Column:
        # Sort a message's quotes before its unquoted text so it cannot become its own parent.
        time_window = Window.partitionBy(*partition_cols).orderBy(
            "message", desc("level")
        )
        return F.max(source).over(time_window.rowsBetween(Window.unboundedPreceding, 0))

    unskewed_cols = {
        "parent": get_latest_source(*key_cols),
        "writers": count(source).over(passage_window),
    }
    if not (skewed_keys := find_skewed_keys(occurrences, key_cols)):
        return occurrences.withColumns(unskewed_cols)

    is_skewed = xxhash64(*key_cols).isin(*skewed_keys)
    partitioned = occurrences.filter(is_skewed).repartitionByRange(
        sum(skewed_keys.values()), *key_cols, "message"
    )
    # Checkpoint because Spark would otherwise pick different range boundaries on each evaluation.
    partitioned = checkpoint(partitioned.withColumn("block", spark_partition_id()))
    preceding_window = passage_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_summary = (
        partitioned.groupBy(*key_cols, "block")
        .agg(F.max(source).alias("parent"), count(source).alias("writers"))
        .withColumn("parent", F.max("parent").over(preceding_window))
        .withColumn("writers", F.sum("writers").over(passage_window))
    )
    skewed_rows = partitioned.join(broadcast(partition_summary), [*key_cols, "block"])
    skewed_rows = skewed_rows.withColumn(
        "parent", coalesce(get_latest_source(*key_cols, "block"), "parent")
    )
    return (
        occurrences.filter(~is_skewed)
        .withColumns(unskewed_cols)
        .unionByName(skewed_rows.drop("block"))
    )


def _deduplicate_sorted(sorted_entries: Column) -> Column:
    """Deduplicate a sorted array. Avoids `array_distinct`, which compares all pairs of structs."""
    return F.filter(
        sorted_entries,
        lambda entry, idx: ~entry.eqNullSafe(get(sorted_entries, idx - 1)),
    )


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Keep the row that sorts first per `message_id`, comparing texts only for duplicate ids."""
    keyed = messages.withColumn("key", struct("message_id"))
    duplicate_keys = broadcast_if_small(
        keyed.groupBy("key").count().filter("count > 1").select("key")
    )
    if not duplicate_keys.count():
        return messages
    unique_rows, duplicate_rows = (
        skew_aware_join(keyed, duplicate_keys, "key", how).select(*messages.columns)
        for how in ("left_anti", "left_semi")
    )
    return unique_rows.unionByName(spilled(least_row(duplicate_rows, ["message_id"])))


def _resolve_chain_positions(links: DataFrame) -> DataFrame:
    """Compute the chain `head` and `turn` of each first reply using pointer jumping.

    Each iteration doubles the distance covered. Unresolved messages all point to different
    ancestors, so the join key is never skewed, regardless of chain length.
    """
    first_reply_aggs = F.min("message").alias("message"), lit(1).cast("long").alias(
        "turn"
    )
    positions = checkpoint(
        links.groupBy(col("parent").alias("head")).agg(*first_reply_aggs)
    )
    jump_distance = 1
    while (unresolved := positions.filter(col("turn") == jump_distance)).count():
        next_hops = positions.selectExpr(
            "message AS head", "head AS next_head", "turn AS next_turns"
        )
        updated = unresolved.join(next_hops, "head", "left").selectExpr(
            "coalesce(next_head, head) AS head",
            "message",
            "turn + coalesce(next_turns, 0) AS turn",
        )
        resolved = positions.filter(col("turn") < jump_distance)
        positions = checkpoint(resolved.unionByName(updated).hint("rebalance"))
        jump_distance *= 2
    return positions
