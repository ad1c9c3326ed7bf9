"""CLI for text corpora: one subcommand per operator, reading and writing Parquet."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderloom.llm.exact_dedup import DuplicateIndex, drop_exact_duplicates
from orderloom.llm.packing import assemble_sequences, tokenize_and_chunk, pack_pieces
from orderloom.llm.piece_codec import encode_documents
from orderloom.llm.quality import drop_low_quality
from orderloom.llm.quotations import format_chats, thread_messages
from orderloom.llm.sanitising import DisclosurePolicy, sanitise
from orderloom.llm.secret_scan import scan_secrets
from orderloom.llm.simhash import drop_near_duplicates
from orderloom.llm.token_counts import count_tokens
from orderloom.llm.token_shards import write_token_store
from orderloom.llm.vocabulary import Vocabulary
from orderloom.schema import quoted
from orderloom.session import build_session, scale_shuffle_partitions
from orderloom.sources.files import Location
from orderloom.sources.formats import read_table, write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in its own Spark session, which is stopped even if the command fails."""
    options = parse_arguments(argv)
    with build_session("orderloom corpus") as spark:
        run(spark, options)


def run(spark: SparkSession, options: Namespace) -> None:
    """Run a parsed command in the caller's session, failing fast if the output already exists."""
    if Location(spark, options.output).exists():
        raise FileExistsError(f"{options.output} exists already")
    scale_shuffle_partitions(spark, Location(spark, options.source).total_bytes())
    result = options.command(read_table(spark, options.source), options)
    if result is not None:
        write_table(result, options.output, mode="error")


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    parser = ArgumentParser(prog="orderloom.llm", description="Jobs on text corpora.")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *option_adders: Callable
    ) -> ArgumentParser:
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=handler)
        subparser.add_argument(
            "--source", required=True, metavar="URI", help="Parquet to read"
        )
        subparser.add_argument(
            "--output", required=True, metavar="URI", help="a new folder"
        )
        for add_option in option_adders:
            add_option(subparser)
        return subparser

    add_command(
        "quality",
        _filter_quality,
        _make_option("--threshold", 0.5, "least probability of being good"),
    )
    add_command("dedup", _dedup)
    add_command("index-copies", _index_duplicates).add_argument(
        "--index",
        required=True,
        metavar="URI",
        help="state that is kept from run to run",
    )
    add_command(
        "near-dedup",
        _near_dedup,
        _make_option("--shingle-words", 3, "words in a shingle"),
        _make_option(
            "--max-distance", 2, "bits in which linked fingerprints may differ"
        ),
    )
    add_command(
        "sanitise",
        _sanitise,
        _make_option("--max-disclosure", 0.8, "share that a term may reveal"),
    )
    add_command(
        "secrets",
        _scan_secrets,
        _make_option("--repository", "doc_id", "column that names the repository"),
        _make_option("--owner", "source", "column that names the owner"),
    )
    add_command("encode", _encode, _add_model_option)
    add_command("count-tokens", _count_tokens, _add_model_option)
    add_command("store-tokens", _store_tokens, _add_tokenizer_options)
    add_command(
        "pack",
        _pack,
        _add_tokenizer_options,
        _make_option("--capacity", 4096, "tokens in a sequence"),
    )
    add_command("chats", _build_chats)
    return parser.parse_args(argv)


def _make_option(
    flag: str, default: object, description: str
) -> Callable[[ArgumentParser], object]:
    help_text = f"{description} (default: {default})"
    return lambda parser: parser.add_argument(
        flag, type=type(default), default=default, help=help_text
    )


def _add_model_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--model", required=True, metavar="FILE", help="a SentencePiece model"
    )


def _add_tokenizer_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--tokenizer", required=True, metavar="FILE", help="a tokenizer as JSON"
    )
    parser.add_argument(
        "--end-id", required=True, type=int, help="the id that ends a document"
    )


def _filter_quality(docs: DataFrame, options: Namespace) -> DataFrame:
    """Filter out low-quality documents using a weighted vote of the quality rules."""
    return drop_low_quality(docs, threshold=options.threshold)


def _dedup(docs: DataFrame, options: Namespace) -> DataFrame:
    """Remove exact duplicates, keeping one document per distinct text."""
    return drop_exact_duplicates(docs)


def _index_duplicates(docs: DataFrame, options: Namespace) -> DataFrame:
    """Add new files to a persistent index and map each document to its canonical copy."""
    index = DuplicateIndex(docs.sparkSession, options.source, options.index)
    return index.catch_up().verdicts().drop("doc_key")


def _near_dedup(docs: DataFrame, options: Namespace) -> DataFrame:
    """Remove near-duplicates, keeping one document per cluster of similar SimHash fingerprints."""
    return drop_near_duplicates(docs, options.shingle_words, options.max_distance)


def _sanitise(docs: DataFrame, options: Namespace) -> DataFrame:
    """Replace personal data and the terms that reveal it, and list the replaced spans."""
    return sanitise(docs, DisclosurePolicy(options.max_disclosure))


def _scan_secrets(docs: DataFrame, options: Namespace) -> DataFrame:
    """Scan each document for credentials and classify them by how many owners share them."""
    return scan_secrets(
        docs, col(quoted(options.repository)), col(quoted(options.owner))
    )


def _encode(docs: DataFrame, options: Namespace) -> DataFrame:
    """Encode each document with a SentencePiece BPE model."""
    return encode_documents(docs, options.model)


def _count_tokens(docs: DataFrame, options: Namespace) -> DataFrame:
    """Count each document's tokens using a unigram vocabulary."""
    return count_tokens(docs, Vocabulary.read(options.model).scores)


def _store_tokens(docs: DataFrame, options: Namespace) -> None:
    """Store the token ids of all documents as wavelet matrices."""
    write_token_store(docs, options.output, options.tokenizer, options.end_id)


def _pack(docs: DataFrame, options: Namespace) -> DataFrame:
    """Pack the token ids of all documents into training sequences."""
    pieces = tokenize_and_chunk(
        docs, options.tokenizer, options.end_id, options.capacity
    )
    return assemble_sequences(pack_pieces(pieces, options.capacity))


def _build_chats(messages: DataFrame, options: Namespace) -> DataFrame:
    """Thread messages by their quoted text and write the conversations as ChatML."""
    return format_chats(thread_messages(messages))
