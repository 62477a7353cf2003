"""Command-line interface. Run with ``python -m casewatch <command> ...`` or ``spark-submit``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from casewatch.codebook import CASE_COLUMNS
from casewatch.jobs import merge, standardise, tables
from casewatch.jobs.backfill import backfill_details
from casewatch.jobs.load import load_folder
from casewatch.jobs.merge import read_cases, reload_year, upsert_corrections
from casewatch.jobs.open_data import publish_cases
from casewatch.jobs.questions import query_cases
from casewatch.jobs.raw_tables import write_notifications
from casewatch.jobs.report import surveillance_report
from casewatch.jobs.summary import refresh_daily_summary
from casewatch.jobs.update import update_from_portal
from casewatch.jobs.withdrawals import remove_withdrawn_cases
from casewatch.operators.frames import empty_frame
from casewatch.plans.catalog import QUERIES
from casewatch.quality import layouts
from casewatch.quality.profiles import select_column_block, column_profile
from casewatch.session import build_session
from casewatch.sources.datasets import SCHEMAS
from casewatch.sources.extracts import ENCODING, Dialect, Extracts
from casewatch.sources.store import Store
from casewatch.streaming import notifications, portal, states
from casewatch.streaming.cases import LATEST_CASES, ingest_extracts
from casewatch.streaming.feeds import FEED_JOBS, follow_feed
from casewatch.streaming.runner import run_available_now

_PLAIN_TABLES = (
    tables.CASES,
    tables.WITHDRAWN_CASES,
    tables.LOAD_LOG,
    tables.LOADED_FILES,
    tables.REJECTED_LINES,
    tables.FETCH_LOG,
    tables.DAILY_SUMMARY,
    standardise.TYPED_COLUMNS,
    standardise.REJECTED_VALUES,
    notifications.DAILY_CASES,
    notifications.HOSPITAL_CLUSTERS,
    states.STATE_INDICATORS,
    states.GROWTH_ALERTS,
)
# Maps each table name to a function that reads it from a store.
_TABLES = {
    **{table.name: partial(Store.read, table=table) for table in _PLAIN_TABLES},
    **{keyed.table.name: keyed.read for keyed in (LATEST_CASES, portal.FILE_EVENTS)},
    standardise.TYPED_RECORDS: standardise.read_typed_records,
}
_PROFILES = {
    "headers": layouts.header_check,
    "sizes": layouts.extract_sizes,
    "types": layouts.inferred_types,
    "drift": layouts.type_drift,
    "rejects": Extracts.rejected_lines,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("casewatch").setLevel(logging.INFO)
    if arguments.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:32}{query.__doc__}")
        return
    result = arguments.run(build_session(arguments.local), arguments)
    if result is not None and arguments.output:
        result.write.parquet(arguments.output)
    elif result is not None:
        result.show(arguments.rows, truncate=80)


def _run_update(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Download and load new and changed files linked from the portal's pages."""
    store = Store(spark, arguments.store)
    dialect = _build_dialect(arguments)
    result = update_from_portal(
        arguments.page, arguments.base_url, arguments.folder, store, dialect
    )
    return result.audit.orderBy("source_file")


def _run_load(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Load new cases from a folder of extracts into the case table and show the load audit."""
    store = Store(spark, arguments.store)
    return load_folder(
        arguments.folder, store, dialect=_build_dialect(arguments)
    ).orderBy("source_file")


def _run_watch(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Ingest extracts as they arrive in a folder."""
    store = Store(spark, arguments.store)
    _execute_stream(
        ingest_extracts(arguments.folder, store, dialect=_build_dialect(arguments)),
        arguments,
    )


def _run_follow(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Incrementally update a table from Parquet files arriving in a folder."""
    store = Store(spark, arguments.store)
    _execute_stream(follow_feed(arguments.job, arguments.feed, store), arguments)


def _run_stage(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Write all fields of a folder of extracts as a new table of raw notification rows."""
    write_notifications(
        spark, arguments.folder, arguments.raw, _build_dialect(arguments)
    )


def _run_correct(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Upsert the latest raw row of each case and show row counts by action."""
    actions = upsert_corrections(
        spark.read.parquet(arguments.raw), Store(spark, arguments.store)
    )
    return actions.groupBy("action").count()


def _run_reload(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Replace one year of the case table with the latest raw rows."""
    reload_year(
        spark.read.parquet(arguments.raw), Store(spark, arguments.store), arguments.year
    )


def _run_summarise(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Refresh the stored summary by day and state."""
    summary = refresh_daily_summary(Store(spark, arguments.store))
    return summary.orderBy("notified_on", "state", ascending=[False, True])


def _run_compact(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Compact the small files left in the case table by repeated loads."""
    merge.compact_cases(Store(spark, arguments.store))


def _run_withdraw(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Move cases missing from reissued extracts to the archive and show them."""
    return remove_withdrawn_cases(
        spark.read.parquet(arguments.raw), Store(spark, arguments.store)
    )


def _run_backfill(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Add date, municipality and age columns to the case table and backfill them from raw rows."""
    backfill_details(spark.read.parquet(arguments.raw), Store(spark, arguments.store))


def _run_drop(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Drop a table from a store if it exists."""
    merge.drop_table(arguments.table_name, Store(spark, arguments.store))


def _run_standardise(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Convert a folder of extracts into one typed table, and describe its columns."""
    store = Store(spark, arguments.store)
    dialect = _build_dialect(arguments)
    return standardise.standardise_folder(
        arguments.folder, store, dialect=dialect
    ).sort("position")


def _run_columns(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Show the types and non-null counts of ten columns of the typed table."""
    return standardise.describe_column_block(
        Store(spark, arguments.store), arguments.block
    )


def _run_fields(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Profile ten fields of the raw rows, without reading the others."""
    block = select_column_block(spark.read.parquet(arguments.raw), arguments.block)
    return column_profile(block).sort("position").drop("position", "block")


def _run_publish(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Publish case-level open data, generalising residence for k-anonymity (k=5)."""
    raw = spark.read.parquet(arguments.raw)
    municipalities = spark.read.parquet(arguments.register)
    publish_cases(raw, municipalities, arguments.release)


def _run_profile(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Profile a folder of extracts without loading it."""
    extracts = Extracts.from_folder(spark, arguments.folder, _build_dialect(arguments))
    return _PROFILES[arguments.aspect](extracts).orderBy("source_file")


def _run_report(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Write the Markdown report on the case table, with the latest stored news search."""
    empty_responses = empty_frame(spark, SCHEMAS["news_responses"])
    responses = (
        spark.read.parquet(arguments.news) if arguments.news else empty_responses
    )
    surveillance_report(
        _read_case_table(spark, arguments), responses, arguments.reports
    )


def _run_show(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Show or export a table from a store, such as the load log or rejected lines."""
    return _TABLES[arguments.table](Store(spark, arguments.store))


def _run_sql(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Run a Spark SQL query with the case table available as "cases"."""
    return query_cases(_read_case_table(spark, arguments), arguments.text)


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Run a named query over a data folder."""
    return QUERIES[arguments.name](spark, arguments.data_dir)


def _read_case_table(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    store = Store(spark, arguments.store)
    return (
        LATEST_CASES.read(store).select(*CASE_COLUMNS)
        if arguments.latest
        else read_cases(store)
    )


def _execute_stream(writer: DataStreamWriter, arguments: argparse.Namespace) -> None:
    if arguments.every:
        writer.trigger(processingTime=arguments.every).start().awaitTermination()
    else:
        run_available_now(writer)


def _build_dialect(arguments: argparse.Namespace) -> Dialect:
    return Dialect(
        arguments.encoding, arguments.multiline, arguments.day_first, arguments.bom
    )


_ARGUMENTS = {
    "store": {"help": "the location of the case table and its logs"},
    "folder": {"help": "the folder of extracts"},
    "raw": {"help": "a Parquet table of raw notification rows"},
    "job": {"choices": FEED_JOBS},
    "feed": {"help": "the folder in which Parquet files arrive"},
    "year": {"type": int},
    "table": {"choices": _TABLES},
    "table_name": {"help": "the table, such as withdrawn_cases"},
    "block": {"type": int, "help": "which ten columns, counted from 0"},
    "register": {"help": "a Parquet table of municipalities"},
    "release": {"help": "the new folder for the public files"},
    "aspect": {"choices": _PROFILES},
    "reports": {"help": "the folder of reports"},
    "data_dir": {"help": "the folder of input tables"},
    "text": {"help": "the query"},
    "name": {"choices": QUERIES, "metavar": "name", "help": 'a name that "list" shows'},
    "--page": {
        "action": "append",
        "required": True,
        "help": "the url of an index page",
    },
    "--base-url": {"required": True, "help": "what relative links are appended to"},
    "--news": {"help": "a Parquet table of stored news searches"},
    "--latest": {
        "action": "store_true",
        "help": 'use the cases that "follow latest-cases" keeps',
    },
    "--encoding": {"default": ENCODING},
    "--multiline": {"action": "store_true", "help": "let quoted fields span lines"},
    "--day-first": {
        "action": "store_true",
        "help": "also read dates written as dd/MM/yyyy",
    },
    "--bom": {
        "action": "store_true",
        "help": "drop a byte order mark before the header",
    },
    "--every": {"help": 'keep running and look this often, such as "5 minutes"'},
    "--output": {"help": "write the whole result to this new Parquet folder"},
    "--rows": {"type": int, "default": 50, "help": "how many rows to show otherwise"},
}
_DIALECT_OPTIONS = ("--encoding", "--multiline", "--day-first", "--bom")
_OUTPUT_OPTIONS = ("--output", "--rows")
_COMMANDS = {
    "update": (
        _run_update,
        "folder",
        "store",
        "--page",
        "--base-url",
        *_DIALECT_OPTIONS,
        *_OUTPUT_OPTIONS,
    ),
    "load": (_run_load, "folder", "store", *_DIALECT_OPTIONS, *_OUTPUT_OPTIONS),
    "watch": (_run_watch, "folder", "store", "--every", *_DIALECT_OPTIONS),
    "follow": (_run_follow, "job", "feed", "store", "--every"),
    "stage": (_run_stage, "folder", "raw", *_DIALECT_OPTIONS),
    "correct": (_run_correct, "raw", "store", *_OUTPUT_OPTIONS),
    "reload": (_run_reload, "raw", "store", "year"),
    "summarise": (_run_summarise, "store", *_OUTPUT_OPTIONS),
    "compact": (_run_compact, "store"),
    "withdraw": (_run_withdraw, "raw", "store", *_OUTPUT_OPTIONS),
    "backfill": (_run_backfill, "raw", "store"),
    "drop": (_run_drop, "table_name", "store"),
    "standardise": (
        _run_standardise,
        "folder",
        "store",
        *_DIALECT_OPTIONS,
        *_OUTPUT_OPTIONS,
    ),
    "columns": (_run_columns, "store", "block", *_OUTPUT_OPTIONS),
    "fields": (_run_fields, "raw", "block", *_OUTPUT_OPTIONS),
    "publish": (_run_publish, "raw", "register", "release"),
    "profile": (_run_profile, "aspect", "folder", *_DIALECT_OPTIONS, *_OUTPUT_OPTIONS),
    "report": (_run_report, "store", "reports", "--news", "--latest"),
    "show": (_run_show, "table", "store", *_OUTPUT_OPTIONS),
    "sql": (_run_sql, "store", "text", "--latest", *_OUTPUT_OPTIONS),
    "query": (_run_query, "name", "data_dir", *_OUTPUT_OPTIONS),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="casewatch")
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")
    for name, (handler, *argument_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in argument_names:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser
