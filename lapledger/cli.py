"""Load, warehouse and analyse a motor-racing results archive on Spark.

A SOURCE is a folder of loaded operational tables, or an export with one <table>.parquet per table.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from lapledger.catalog import QUERIES
from lapledger.operators import profiling
from lapledger.plans.end_to_end import (
    OUTPUT_STAGES,
    STAGES,
    Layout,
    ingest_export,
    run_from_database,
    run_stages,
)
from lapledger.plans.loading import load_files, staged_manifest
from lapledger.plans.publishing import publish_reports
from lapledger.plans.quarantine import load_staged_with_quarantine
from lapledger.plans.staging import stage_raw_files, usual_files
from lapledger.plans.updating import apply_export
from lapledger.reports.adhoc import run_sql
from lapledger.reports.parameters import ReportParameters
from lapledger.reports.standard import REPORTS
from lapledger.runtime import build_session
from lapledger.schemas import OPERATIONAL, WAREHOUSE
from lapledger.sources import files
from lapledger.sources.archive import typed_tables
from lapledger.sources.csv_files import read_csv
from lapledger.sources.database import Database, append_table
from lapledger.sources.store import TableStore
from lapledger.streaming.feeds import StreamTarget
from lapledger.streaming.jobs import STREAM_JOBS
from lapledger.warehouse.build import build_warehouse
from lapledger.warehouse.refresh import merge_driver_standings, merge_late_rows

Options = argparse.Namespace

_MAX_DISPLAY_ROWS = 50


def profile(spark: SparkSession, options: Options) -> None:
    """Show the inferred types, gaps and statistics of any headed CSV file."""
    table = read_csv(spark, options.path)
    profiling.column_info(table).show(len(table.columns), truncate=False)
    if profiling.numeric_columns(table):
        profiling.describe_numeric(table).show(len(table.columns), truncate=False)


def stage(spark: SparkSession, options: Options) -> None:
    """Profile and clean raw CSV files, and write the staged files."""
    file_tables = _file_to_table_map(options)
    stage_raw_files(
        spark,
        options.raw_dir,
        options.staged_dir,
        file_tables,
        options.quarantine,
        options.compression,
    )


def ingest(spark: SparkSession, options: Options) -> None:
    """Stage and load an export as it was delivered, setting aside whatever is malformed or breaks a constraint."""
    store = TableStore(spark, options.store)
    for outcome in ingest_export(
        options.raw_dir,
        _file_to_table_map(options),
        store,
        compression=options.compression,
    ):
        print(outcome)


def load(spark: SparkSession, options: Options) -> bool:
    """Append staged files to the operational tables, each whole or not at all. Safe to run again."""
    store = TableStore(spark, options.store)
    if options.quarantine:
        load_staged_with_quarantine(options.staged_dir, store)
        return True
    listed = [(f"{options.staged_dir}/{name}", table) for name, table in options.file]
    steps = load_files(store, listed or staged_manifest(options.staged_dir))
    return all(step.outcome != "failed" for step in steps)


def apply(spark: SparkSession, options: Options) -> None:
    """Bring the operational tables up to date with a newer staged export, and log every row that changes."""
    apply_export(options.staged_dir, TableStore(spark, options.store))


def warehouse(spark: SparkSession, options: Options) -> bool:
    """Build the star schema."""
    source = typed_tables(spark, options.source)
    store = TableStore(spark, options.store)
    steps = build_warehouse(
        source, store, options.tables, options.quarantine, options.build_id
    )
    return all(step.outcome != "failed" for step in steps)


def refresh(spark: SparkSession, options: Options) -> None:
    """Merge the results and pit stops of the export LATE_DIR, which SOURCE already holds, into the race fact."""
    source = typed_tables(spark, options.source)
    late = typed_tables(spark, options.late_dir)
    changes = merge_late_rows(
        TableStore(spark, options.store), source, late.results, late.pit_stops
    )
    changes.groupBy("action").count().show()


def standings(spark: SparkSession, options: Options) -> None:
    """Merge the driver standings of SOURCE into the current standing per race and driver."""
    batch = typed_tables(spark, options.source).driver_standings
    print(
        merge_driver_standings(TableStore(spark, options.store), batch),
        "standings changed",
    )


def publish(spark: SparkSession, options: Options) -> None:
    """Publish standard reports as JSON records."""
    source = typed_tables(spark, options.source)
    publish_reports(
        spark, source, options.output_dir, options.reports, _report_parameters(options)
    )


def run(spark: SparkSession, options: Options) -> None:
    """Run all stages, or chosen ones, from raw CSV files to warehouse and reports."""
    layout = Layout(spark, options.root)
    parameters = _report_parameters(options)
    file_tables = _file_to_table_map(options)
    run_stages(
        options.raw_dir,
        layout,
        options.stages,
        parameters,
        file_tables,
        options.compression,
    )


def pull(spark: SparkSession, options: Options) -> None:
    """Build the warehouse and the reports from a SQL database. CONNECTION is as for export."""
    database = _load_database_config(spark, options)
    layout = Layout(spark, options.root)
    run_from_database(
        database, layout, options.stages, _report_parameters(options), options.prefix
    )


def sql(spark: SparkSession, options: Options) -> None:
    """Run a SQL query, with values bound to its :markers. SOURCE may be any store, also the warehouse."""
    store = TableStore(spark, options.source)
    stored = store.names()
    tables = store.tables() if stored else typed_tables(spark, options.source)
    _write_or_show(
        run_sql(
            spark,
            tables,
            options.statement,
            _parse_set_options(options),
            stored or OPERATIONAL,
        ),
        options,
    )


def query(spark: SparkSession, options: Options) -> None:
    """Run one named report, check, analysis or model. Names and output folders that it takes must be set."""
    function = QUERIES[options.name]
    values = _parse_set_options(options)
    _, _, *parameters = inspect.signature(function).parameters
    needed = [
        name
        for name in parameters
        if name.endswith("_dir") or name in ("forename", "surname", "team")
    ]
    if unset := [name for name in needed if name not in values]:
        raise SystemExit(
            f"{options.name} needs " + " ".join(f"--set {name}=..." for name in unset)
        )
    _write_or_show(function(spark, options.source, **values), options)


def stream(spark: SparkSession, options: Options) -> None:
    """Keep a stored table current from the Parquet files that arrive in FEED_DIR/<table>."""
    target = StreamTarget(
        TableStore(spark, options.store), options.progress_dir, options.interval
    )
    parents = typed_tables(spark, options.source)
    STREAM_JOBS[options.job].start(
        options.feed_dir, parents, target, options.files_per_batch
    ).awaitTermination()


def export(spark: SparkSession, options: Options) -> None:
    """Append a stored table to a SQL database. CONNECTION is a JSON file with its url and properties."""
    append_table(
        TableStore(spark, options.store).read(options.table),
        _load_database_config(spark, options),
        options.table,
    )


def compact(spark: SparkSession, options: Options) -> None:
    """Rewrite a stored table into full-sized files, clustered on the given columns."""
    TableStore(spark, options.store).compact(options.table, options.columns)


def _write_or_show(rows: DataFrame, options: Options) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(_MAX_DISPLAY_ROWS, truncate=False)


def _load_database_config(spark: SparkSession, options: Options) -> Database:
    return Database(**json.loads(files.read_text(spark, options.connection)))


def _file_to_table_map(options: Options) -> dict[str, str]:
    named = dict(options.file)
    return (
        usual_files(table for table in options.tables if table not in named.values())
        | named
    )


def _report_parameters(options: Options) -> ReportParameters:
    return ReportParameters(
        **{
            field.name: getattr(options, field.name)
            for field in fields(ReportParameters)
        }
    )


def _parse_set_options(options: Options) -> dict[str, object]:
    def typed(text: str) -> object:
        try:
            return json.loads(text, parse_constant=str)
        except ValueError:
            return text

    return {name: typed(text) for name, text in options.set}


def _pair(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(
            f"expected two parts joined by '=', not {text!r}"
        )
    return name, value


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("lapledger", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(handler: Callable, *positionals: str) -> argparse.ArgumentParser:
        summary = inspect.getdoc(handler)
        arguments = commands.add_parser(
            handler.__name__, help=summary, description=summary
        )
        arguments.set_defaults(handler=handler)
        for name in positionals:
            choices = {"name": QUERIES, "job": STREAM_JOBS}.get(name)
            arguments.add_argument(
                name,
                metavar=name.upper(),
                choices=choices,
                help=choices and "one of %(choices)s",
            )
        if handler in (stage, ingest, run):
            arguments.set_defaults(tables=OPERATIONAL)
            arguments.add_argument(
                "--file",
                type=_pair,
                action="append",
                default=[],
                metavar="FILE=TABLE",
                help="if not TABLE.csv",
            )
            arguments.add_argument(
                "--compression",
                metavar="CODEC",
                help="of the staged files, such as gzip",
            )
        if handler in (publish, run, pull):
            for field in fields(ReportParameters):
                arguments.add_argument(
                    f"--{field.name.replace('_', '-')}",
                    type=field.type,
                    default=field.default,
                )
        if handler in (sql, query):
            arguments.add_argument(
                "--set",
                type=_pair,
                action="append",
                default=[],
                metavar="NAME=VALUE",
                help="JSON or plain text",
            )
            arguments.add_argument(
                "--output",
                help="a new Parquet folder for all rows; else the first are shown",
            )
        return arguments

    command(profile, "path")

    arguments = command(stage, "raw_dir", "staged_dir")
    arguments.add_argument("--tables", nargs="+", choices=OPERATIONAL, metavar="TABLE")
    arguments.add_argument(
        "--quarantine",
        action="store_true",
        help="set malformed records aside instead of failing",
    )

    command(ingest, "raw_dir", "store")
    command(apply, "staged_dir", "store")

    arguments = command(load, "staged_dir", "store").add_mutually_exclusive_group()
    arguments.add_argument(
        "--file",
        type=_pair,
        action="append",
        default=[],
        metavar="FILE=TABLE",
        help="in order",
    )
    arguments.add_argument(
        "--quarantine",
        action="store_true",
        help="replace all tables and set bad rows aside",
    )

    arguments = command(warehouse, "source", "store")
    arguments.add_argument(
        "--tables",
        nargs="+",
        choices=WAREHOUSE,
        default=tuple(WAREHOUSE),
        metavar="TABLE",
    )
    arguments.add_argument(
        "--quarantine",
        action="store_true",
        help="set key violations aside instead of failing",
    )
    arguments.add_argument(
        "--build-id", help="give the same id again to resume a stopped build"
    )

    command(refresh, "source", "late_dir", "store")
    command(standings, "source", "store")

    arguments = command(publish, "source", "output_dir")
    arguments.add_argument(
        "--reports",
        nargs="+",
        choices=REPORTS,
        default=tuple(REPORTS),
        metavar="REPORT",
    )

    command(run, "raw_dir", "root").add_argument(
        "--stages", nargs="+", choices=STAGES, default=STAGES
    )

    arguments = command(pull, "connection", "root")
    arguments.add_argument(
        "--stages", nargs="+", choices=OUTPUT_STAGES, default=OUTPUT_STAGES
    )
    arguments.add_argument(
        "--prefix",
        default="",
        help="what stands before each table's name, such as 'archive.'",
    )

    command(sql, "source", "statement")
    command(query, "name", "source")

    arguments = command(stream, "job", "feed_dir", "source", "store", "progress_dir")
    arguments.add_argument(
        "--interval", help="such as '30 seconds'; without it, stop when caught up"
    )
    arguments.add_argument(
        "--files-per-batch",
        type=int,
        help="work a backlog off in batches of this many files",
    )

    command(export, "store", "table", "connection")
    command(compact, "store", "table").add_argument(
        "columns", nargs="+", metavar="COLUMN"
    )
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command. The exit status is 1 if a table failed."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("lapledger").setLevel(logging.INFO)
    return 1 if options.handler(spark or build_session(), options) is False else 0
