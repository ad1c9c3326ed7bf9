"""Tests for linking replies to their parents by quoted text. All messages are synthetic."""

from __future__ import annotations

import random
import textwrap

import pytest
from pyspark.sql.functions import col, lit, size, struct

from orderloom.llm.expressions import let
from orderloom.llm.quotations import (
    format_chats,
    link_replies,
    passages,
    parse_quoted_lines,
    thread_messages,
)
from orderloom.session import create_report_df
from tests.llm.corpora import sort_rows, noise, generate_text, has_no_python_udfs

SCHEMA = "message_id long, scope string, sent int, role string, text string"
THREAD_COLUMNS = ("message_id", "parent_id", "quote_level", "conversation_id", "turn")


def quote(text: str, prefix: str = "> ") -> str:
    return "\n".join(prefix + line for line in text.split("\n"))


def build_threads(spark, rows):
    conflicting_columns = {
        name: lit(name) for name in ("turn", "message", "lines", "parent", "head")
    }
    return thread_messages(
        create_report_df(spark, rows, SCHEMA).withColumns(conflicting_columns)
    )


def test_links_nested_trimmed_and_rewrapped_quotes(spark):
    question = "How do I prune a pear tree? Mine has grown far too tall.\n\nThanks!"
    answer = f"On Monday, Ann wrote:\n\n{quote(question)}\n\nCut it in winter.\nThanks!"
    rewrapped = quote(textwrap.fill("MINE  has grown far too tall.", 12), ">")
    texts = [
        question,
        answer,
        f"That worked.\r\n\r\nBo schrieb:\r\n{quote(answer)}",
        f"{rewrapped}\nHow tall?\n> Thanks!\nWelcome.",
        f"> A message that the archive lost.\n{quote(question, ' > > ')}\nAgreed, 3 > 2.",
        "> Nobody wrote this.\nShe wrote:\nnothing.",
    ]
    turns = build_threads(
        spark, [(n, "garden", n, "user", text) for n, text in enumerate(texts)]
    )
    assert has_no_python_udfs(turns)
    assert sort_rows(turns.select(*THREAD_COLUMNS, "text").collect()) == [
        (0, None, None, 0, 0, question),
        (1, 0, 1, 0, 1, "Cut it in winter.\nThanks!"),
        (2, 1, 1, 0, 2, "That worked."),
        (3, 0, 1, 3, 0, "How tall?\nWelcome."),
        (4, 0, 2, 4, 0, "Agreed, 3 > 2."),
        (5, None, None, 5, 0, "She wrote:\nnothing."),
    ]


def test_threads_random_tree_with_deep_chain_and_high_fan_out(spark):
    rng = random.Random(1)
    parents = [
        None,
        *range(69),
        *[3] * 100,
        *(rng.randrange(n) for n in range(170, 300)),
    ]
    ids = rng.sample(range(10_000), 300)
    bodies = [generate_text(n, 24) + "\nRegards." for n in range(300)]
    rows, expected = [], []
    for n, parent in enumerate(parents):
        text = bodies[n] if parent is None else f"{quote(bodies[parent])}\n{bodies[n]}"
        rows.append((ids[n], "list", n, "user", text))
        is_first_reply = parent is not None and parents.index(parent) == n
        conversation_id, turn = (
            (expected[parent][2], expected[parent][3] + 1)
            if is_first_reply
            else (ids[n], 0)
        )
        expected.append(
            (
                ids[n],
                None if parent is None else ids[parent],
                conversation_id,
                turn,
                bodies[n],
            )
        )
    turns = build_threads(spark, rows)
    actual = turns.select(
        "message_id", "parent_id", "conversation_id", "turn", "text"
    ).collect()
    assert sort_rows(actual) == sort_rows(expected)
    parts = format_chats(turns, 32).filter(col("conversation_id") == ids[0]).collect()
    assert [part.message_ids for part in sorted(parts)] == [
        ids[:32],
        ids[32:64],
        ids[64:70],
    ]


def test_repeated_turn_does_not_split_conversation(spark):
    # The turns are synthetic.
    bodies = [
        "Tell a tale.",
        "One.",
        "Continue.",
        "Two.",
        "Continue.",
        "Three.",
        "Continue.",
        "Four.",
    ]
    texts = [
        bodies[0],
        *(f"{quote(prev)}\n{text}" for prev, text in zip(bodies, bodies[1:])),
    ]
    turns = build_threads(
        spark, [(n, "chat", n, "user", text) for n, text in enumerate(texts)]
    )
    expected = [(0, None, None, 0, 0), *((n, n - 1, 1, 0, n) for n in range(1, 8))]
    assert sort_rows(turns.select(*THREAD_COLUMNS).collect()) == expected


@pytest.mark.parametrize("writers", [4, 1500], ids=["few writers", "many writers"])
def test_frequent_passage_links_to_latest_preceding_source(spark, writers):
    # Synthetic messages: all quote the same line, and some also contain it unquoted.
    source_ids = set(random.Random(1).sample(range(3000), writers))
    rows = [
        (n, "list", n // 7, "user", "> Up." + "\nUp." * (n in source_ids))
        for n in range(3000)
    ]
    parsed_df = create_report_df(spark, rows, SCHEMA).select(
        "scope",
        struct("sent", "message_id").alias("message"),
        let(parse_quoted_lines(col("text")), passages).alias("passages"),
    )
    actual = (
        link_replies(parsed_df)
        .select("message.message_id", "parent.message_id")
        .collect()
    )
    reply_ids = range(min(source_ids) + 1, 3000)
    assert sort_rows(actual) == [
        (n, max(i for i in source_ids if i < n)) for n in reply_ids
    ]


def test_links_replies_despite_irregular_whitespace_and_duplicate_ids(spark):
    rows = [
        (1, "list", 1, "user", "Is the\tbridge\u00a0open \t today?"),
        (1, "list", 3, "user", "Sent again, later and in other words."),
        (2, "list", 2, "assistant", ">\tis the bridge open today?\nYes."),
    ]
    assert sort_rows(
        build_threads(spark, rows).select(*THREAD_COLUMNS, "sent").collect()
    ) == [
        (1, None, None, 1, 0, 1),
        (2, 1, 1, 1, 1, 2),
    ]


def test_deduplicates_sentences_in_long_message(spark):
    text = (
        " ".join(f"Line {n % 50_000}." for n in range(60_000))
        + " 雨。風。 雨。Pi is 3.14"
    )
    passages_col = let(parse_quoted_lines(col("text")), passages)
    assert (
        create_report_df(spark, [(text,)], "text string")
        .select(size(passages_col))
        .first()[0]
        == 50_003
    )


def test_handles_edge_case_messages(spark):
    long_text = generate_text(1, 30_000)
    rows = [
        (None, None, None, None, long_text),
        *[(1, None, 5, "assistant", f"{quote(long_text)}\nToo long.<|im_end|>")] * 2,
        (2, "elsewhere", 6, "user", quote(long_text)),
        (3, "tie", 1, "user", "First.\n> Second."),
        (4, "tie", 1, "user", "> First.\nSecond."),
        (5, "blank", 1, "user", None),
        (6, "blank", 2, "user", ">\n" + ">" * 20_000),
        *((100 + seed, str(seed), 1, "user", noise(seed)) for seed in range(40)),
    ]
    turns = build_threads(spark, rows)
    assert turns.count() == 47
    replies = turns.filter("turn > 0").select(*THREAD_COLUMNS).collect()
    assert sort_rows(replies) == [(1, None, 1, None, 1), (4, 3, 1, 3, 1)]
    chats = dict(format_chats(turns).select("conversation_id", "chat").collect())
    assert chats[None] == (
        f"<|im_start|>user\n{long_text}<|im_end|>\n"
        "<|im_start|>assistant\nToo long.< |im_end|><|im_end|>\n"
    )
    assert chats[2] == chats[5] == chats[6] == "<|im_start|>user\n<|im_end|>\n"
    assert format_chats(build_threads(spark, [])).count() == 0
