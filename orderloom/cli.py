"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderloom.catalog import discover_queries
from orderloom.forecasting.trends import forecast_revenue
from orderloom.incremental.backfill import backfill
from orderloom.incremental.merges import LiveTableSet, merge_and_report
from orderloom.incremental.refresh import refresh
from orderloom.operators.cleaning import CleaningRules, clean
from orderloom.operators.tables import describe_tables
from orderloom.plans import etl
from orderloom.plans.cleaned_store import (
    open_cleaned_store,
    describe_months,
    write_cleaned,
)
from orderloom.plans.landing import load_files
from orderloom.plans.sales import (
    LINKED_TABLES,
    SALES_RULES,
    SALES_TABLES,
    SplitTables,
    Tables,
)
from orderloom.plans.stored_rules import resolve_rules
from orderloom.quality.reconciliation import reconcile_stored
from orderloom.quality.table_cleaning import run_table_cleaning
from orderloom.reports.items import series_columns, sold_items, sold_orders
from orderloom.reports.revenue import monthly_metrics
from orderloom.schema import INCREMENT_COLUMNS, SALES_COLUMNS, SchemaError
from orderloom.session import build_session, scale_shuffle_partitions
from orderloom.sources.files import Location, require_source_outside_output
from orderloom.sources.formats import SAVE_MODES, StorageConfig, read_table, store
from orderloom.sources.scratch import staged
from orderloom.sources.table_set import has_table_set, read_table_set
from orderloom.streaming.batch_audit import start_batch_audit
from orderloom.streaming.daily_sales import start_daily_sales
from orderloom.streaming.loading import start_cleaning, start_table_set
from orderloom.streaming.order_status import start_order_status
from orderloom.streaming.runner import read_file_stream

STORED_TABLES_FORMAT = "tables"
STREAMING_JOBS = {
    "clean": start_cleaning,
    "tables": start_table_set,
    "audit": start_batch_audit,
    "status": start_order_status,
    "daily": start_daily_sales,
}
_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in its own Spark session, which is stopped even if the command fails."""
    options = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    with build_session() as spark:
        result = run(spark, options)
        if result is not None:
            result.show(_MAX_DISPLAY_ROWS, truncate=60)


def run(spark: SparkSession, options: Namespace) -> DataFrame | None:
    """Run a parsed command in the caller's session and return the DataFrame to display, if any."""
    if options.output:
        require_source_outside_output(spark, options.source, options.output)
    locations = [
        Location(spark, uri) for uri in (options.source, options.output) if uri
    ]
    scale_shuffle_partitions(
        spark, sum(location.total_bytes() for location in locations)
    )
    return options.command(spark, options)


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    parser = ArgumentParser(
        prog="orderloom", description="Jobs on marketplace sales extracts."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable, *option_adders: Callable
    ) -> ArgumentParser:
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command, output=None)
        subparser.add_argument(
            "--source", required=True, metavar="URI", help="what to read"
        )
        for add_options in option_adders:
            add_options(subparser)
        return subparser

    add_command(
        "etl",
        _etl,
        _add_output_option,
        _add_format_options,
        _add_cleaning_options,
        _add_link_table_option,
        _add_storage_options,
    )
    add_command("ingest", _ingest, _add_format_options).add_argument(
        "--output", metavar="URI", help="also store the records here"
    )
    add_command(
        "clean", _clean, _add_output_option, _add_format_options, _add_cleaning_options
    )
    add_command(
        "quarantine",
        _quarantine,
        _add_output_option,
        _add_format_options,
        _add_cleaning_options,
    )
    add_command("normalize", _normalize, _add_output_option, _add_link_table_option)
    add_command("clean-tables", _clean_tables, _add_output_option)
    add_command(
        "reconcile",
        _reconcile,
        _add_output_option,
        _add_format_options,
        _add_tables_option,
    )
    load_parser = add_command(
        "load-files", _load_files, _add_output_option, _add_cleaning_options
    )
    load_parser.add_argument(
        "--sep", default=",", help="field separator (default: a comma)"
    )
    load_parser.add_argument(
        "--encoding", default="UTF-8", help="text encoding (default: UTF-8)"
    )
    add_command(
        "metrics",
        _metrics,
        _add_output_option,
        _add_format_options,
        _add_cleaning_options,
    )
    add_command(
        "forecast",
        _forecast,
        _add_output_option,
        _add_format_options,
        _add_cleaning_options,
        _add_horizon_option,
    )
    add_command("seed", _seed, _add_output_option, _add_link_table_option)
    add_command(
        "merge", _merge, _add_output_option, _add_format_options, _add_cleaning_options
    )
    add_command(
        "refresh",
        _refresh,
        _add_output_option,
        _add_format_options,
        _add_tables_option,
        _add_horizon_option,
    )
    add_command(
        "backfill",
        _backfill,
        _add_output_option,
        _add_format_options,
        _add_cleaning_options,
    )

    stream_parser = add_command(
        "stream", _stream, _add_output_option, _add_cleaning_options
    )
    stream_parser.add_argument("job", choices=STREAMING_JOBS)
    stream_parser.add_argument(
        "--every", help="look for files at this interval instead of ending"
    )
    stream_parser.add_argument(
        "--piece-bytes", type=int, help="take at most this much input at a time"
    )

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    query_parser.add_argument(
        "--output", metavar="URI", help="overwrite this folder with the result"
    )
    return parser.parse_args(argv)


def _add_output_option(parser: ArgumentParser) -> None:
    parser.add_argument("--output", required=True, metavar="URI", help="where to write")


def _add_format_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--format", default="csv", help="format of the source (default: csv)"
    )
    parser.add_argument(
        "--option",
        dest="reader_options",
        action="append",
        default=[],
        type=lambda text: text.partition("=")[::2],
        metavar="NAME=VALUE",
        help="an option of the reader, such as sep=; or encoding=ISO-8859-1",
    )


def _add_storage_options(parser: ArgumentParser) -> None:
    parser.add_argument("--output-format", default="parquet", help="default: parquet")
    parser.add_argument("--compression", help="default for parquet: snappy")
    parser.add_argument(
        "--mode", choices=SAVE_MODES, default="overwrite", help="if output exists"
    )


def _add_tables_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--tables", required=True, metavar="URI", help="root of the stored tables"
    )


def _add_horizon_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--horizon", type=int, default=1, help="months to forecast (default: 1)"
    )


def _add_link_table_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--link-table",
        dest="definitions",
        action="store_const",
        const=LINKED_TABLES,
        default=SALES_TABLES,
        help="also store order_customer, which the reports need",
    )


def _add_cleaning_options(parser: ArgumentParser) -> None:
    parser.add_argument("--statuses", nargs="+", help="statuses to keep")
    parser.add_argument("--time-pattern", help="how purchase times are written")
    parser.add_argument(
        "--strict", action="store_true", help="fail on unreadable times or amounts"
    )


def _rules(options: Namespace, base: CleaningRules = SALES_RULES) -> CleaningRules:
    return replace(
        base,
        allowed_statuses=tuple(options.statuses or base.allowed_statuses),
        time_pattern=options.time_pattern or base.time_pattern,
        strict=options.strict,
    )


def _load_stored_rules(spark: SparkSession, options: Namespace) -> CleaningRules:
    """Return the cleaning rules used to build the output; jobs reject conflicting options."""
    return _rules(options, resolve_rules(spark, options.output))


def _read_source(
    spark: SparkSession, options: Namespace, columns: Mapping[str, str] = SALES_COLUMNS
) -> DataFrame:
    reader_options = dict(options.reader_options)
    return etl.read_sales(
        spark, options.source, options.format, columns, **reader_options
    )


def _etl(spark: SparkSession, options: Namespace) -> DataFrame:
    """Read an extract, clean it, and replace the stored tables."""
    return etl.run_etl(
        spark,
        options.source,
        options.output,
        file_format=options.format,
        reader_options=dict(options.reader_options),
        storage=StorageConfig(options.output_format, options.compression, options.mode),
        rules=_rules(options),
        definitions=options.definitions,
    ).report


def _ingest(spark: SparkSession, options: Namespace) -> DataFrame:
    """Read an extract, count its records, and show five."""
    ingest_args = (options.source, options.format, options.output)
    return etl.ingest(spark, *ingest_args, **dict(options.reader_options)).limit(5)


def _clean(spark: SparkSession, options: Namespace) -> DataFrame:
    """Clean an extract and write the valid rows, partitioned by purchase month."""
    rules = _rules(options)
    with etl.cleaned_once(_read_source(spark, options), rules) as (cleaned, _):
        return describe_months(write_cleaned(cleaned, options.output, rules))


def _quarantine(spark: SparkSession, options: Namespace) -> DataFrame:
    """Quarantine the rows of an extract that fail cleaning, each with its reject reason."""
    rejected = etl.quarantine_rejects(
        _read_source(spark, options), options.output, _rules(options)
    )
    return rejected.groupBy("reject_reason").count()


def _normalize(spark: SparkSession, options: Namespace) -> DataFrame:
    """Split the output of `clean` into normalized tables."""
    cleaned = read_table(spark, options.source)
    rules = resolve_rules(spark, options.source)
    return etl.normalize(cleaned, options.output, options.definitions, rules).report


def _clean_tables(spark: SparkSession, options: Namespace) -> DataFrame:
    """Repair and flag the rows of stored tables, and write them to a separate table set."""
    return run_table_cleaning(spark, options.source, options.output).report


def _reconcile(spark: SparkSession, options: Namespace) -> DataFrame:
    """Reconcile an extract against its stored tables and write the mismatched orders."""
    require_source_outside_output(spark, options.tables, options.output)
    mismatches = reconcile_stored(spark, _read_source(spark, options), options.tables)
    return store(mismatches, options.output)


def _load_files(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load a directory of CSV files into the tables, quarantining bad files and records."""
    csv_options = (options.sep, options.encoding)
    return load_files(
        spark, options.source, options.output, _rules(options), *csv_options
    ).report


def _metrics(spark: SparkSession, options: Namespace) -> DataFrame:
    """Store the monthly metrics of an extract or, with `--format tables`, of stored tables."""
    return _write_report(
        spark, options, lambda tables: monthly_metrics(sold_orders(tables))
    )


def _forecast(spark: SparkSession, options: Namespace) -> DataFrame:
    """Store the revenue forecast of an extract or, with `--format tables`, of stored tables."""

    def build_forecast(tables: Tables) -> DataFrame:
        return forecast_revenue(
            sold_items(tables, series_columns("category")), options.horizon
        )

    return _write_report(spark, options, build_forecast)


def _write_report(
    spark: SparkSession, options: Namespace, build_report: Callable[[Tables], DataFrame]
) -> DataFrame:
    if options.format == STORED_TABLES_FORMAT:
        return store(
            build_report(_read_stored_tables(spark, options.source)), options.output
        )
    with etl.cleaned_once(_read_source(spark, options), _rules(options)) as (
        cleaned,
        _,
    ):
        return store(build_report(SplitTables(cleaned)), options.output)


def _read_stored_tables(spark: SparkSession, root: str) -> Tables:
    if has_table_set(spark, root) or not Location(spark, root).exists():
        return read_table_set(spark, root)
    return LiveTableSet.stored_at(spark, root).read_sold()


def _seed(spark: SparkSession, options: Namespace) -> DataFrame:
    """Seed live tables for incremental loads from the output of `clean` or `etl`."""
    # Include any existing link table, which would otherwise go stale.
    existing = LiveTableSet.stored_at(
        spark, options.output, resolve_rules(spark, options.source)
    )
    tables = replace(
        existing, definitions=max(options.definitions, existing.definitions, key=len)
    )
    if has_table_set(spark, options.source):
        batch = read_table_set(spark, options.source)
        if missing := [
            table.name for table in tables.definitions if table.name not in batch
        ]:
            raise SchemaError(f"{options.source} lacks the tables {', '.join(missing)}")
        tables.take_over(batch)
    else:
        tables.reset(read_table(spark, options.source))
    return describe_tables(tables.read())


def _merge(spark: SparkSession, options: Namespace) -> DataFrame:
    """Merge incremental batches into all live tables created by `seed`."""
    tables = LiveTableSet.stored_at(
        spark, options.output, _load_stored_rules(spark, options)
    )
    rules = tables.cleaning_rules()
    with staged(_read_source(spark, options, INCREMENT_COLUMNS)) as raw:
        return merge_and_report(tables, clean(raw, rules), raw)


def _refresh(spark: SparkSession, options: Namespace) -> DataFrame:
    """Merge incremental batches into linked live tables, and refresh the metrics and forecast."""
    scale_shuffle_partitions(spark, Location(spark, options.tables).total_bytes())
    tables = LiveTableSet.stored_at(spark, options.tables)
    with staged(_read_source(spark, options, INCREMENT_COLUMNS)) as raw:
        return refresh(tables, raw, options.output, options.horizon).by_month()


def _backfill(spark: SparkSession, options: Namespace) -> DataFrame:
    """Backfill the monthly partitions written by `clean` from incremental batches."""
    with staged(_read_source(spark, options, INCREMENT_COLUMNS)) as raw:
        return backfill(
            open_cleaned_store(spark, options.output),
            raw,
            _load_stored_rules(spark, options),
        )


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in a directory."""
    stream = read_file_stream(
        spark, options.source, maxBytesPerTrigger=options.piece_bytes
    )
    start_job = STREAMING_JOBS[options.job]
    if start_job is not start_order_status:
        start_job = partial(start_job, rules=_load_stored_rules(spark, options))
    start_job(stream, options.output, options.every).awaitTermination()


def _query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a built-in query on a data directory."""
    result = discover_queries()[options.name](spark, options.source)
    return store(result, options.output) if options.output else result
