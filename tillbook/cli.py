"""Tillbook CLI: ``python -m tillbook <command>`` or ``spark-submit tillbook/__main__.py``."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tillbook import schema
from tillbook.functions.measures import page_measures
from tillbook.incremental.order_facts import merge_order_batch
from tillbook.incremental.session_facts import merge_session_batch
from tillbook.models import conversion_propensity, refund_risk
from tillbook.operators import constraints, conversion
from tillbook.operators.slicing import evaluate, slice_star
from tillbook.plans import dashboard, reconciliation, star_schema
from tillbook.plans.append import append_deliveries
from tillbook.plans.end_to_end import run_folder
from tillbook.plans.gate import QualityGateError, run_quality_gate
from tillbook.plans.load import load_csv_exports
from tillbook.plans.quarantine import load_with_quarantine
from tillbook.plans.recovery import recover_csv
from tillbook.plans.sql import run_sql
from tillbook.queries import publishing
from tillbook.queries.catalog import all_queries
from tillbook.session import build_session
from tillbook.sources.exports import (
    Export,
    find_exports,
    find_missing_files,
    read_exports,
)
from tillbook.sources.scratch import create_scratch_folder
from tillbook.sources.store import Store
from tillbook.sources.tables import open_tables
from tillbook.streaming import jobs

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], None]


class CommandFailed(Exception):
    """Raised when a command finishes and reports its results, but the data fails validation."""


def _output_result(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=80)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load each CSV export atomically into typed tables."""
    report = load_csv_exports(spark, args.source, args.target)
    _output_result(report.orderBy(schema.EXPORT_NAME_COLUMN, "table_name"), args)
    if not report.filter("status = 'failed'").isEmpty():
        raise CommandFailed(
            "Some exports were not loaded; the diagnose command says why"
        )


def _append(spark: SparkSession, args: Namespace) -> None:
    """Atomically append an incremental CSV delivery to loaded tables."""
    report = append_deliveries(spark, find_exports(spark, args.source, args.target))
    _output_result(report.orderBy(schema.EXPORT_NAME_COLUMN, "table_name"), args)
    if not report.filter("status = 'failed'").isEmpty():
        raise CommandFailed("Some deliveries were not added")


def _reconcile(spark: SparkSession, args: Namespace) -> None:
    """Reconcile loaded row counts and amounts with the source or a CSV of its control totals."""
    reconciliation.reconcile(spark, args.source, args.target)


def _recover(spark: SparkSession, args: Namespace) -> None:
    """Recover valid records from a corrupt CSV file and quarantine the rest."""
    records_df = recover_csv(
        spark, args.file, schema.TABLES_BY_NAME[args.contents], args.target
    )
    _output_result(records_df.groupBy("outcome").count(), args)


def _find_complete_exports(
    spark: SparkSession, source: str, target: str = ""
) -> Iterator[Export]:
    for export in find_exports(spark, source, target):
        if missing_files := find_missing_files(spark, export.source):
            log.error("Export %s lacks %s", export.name, ", ".join(missing_files))
        else:
            yield export


def _salvage(spark: SparkSession, args: Namespace) -> None:
    """Load valid rows from CSV exports that contain errors and quarantine the rest."""
    exports = list(_find_complete_exports(spark, args.source, args.target))
    raw_tables = read_exports(spark, {export.name: export.source for export in exports})
    targets = {export.name: export.target for export in exports}
    _output_result(load_with_quarantine(spark, raw_tables, targets), args)


def _diagnose(spark: SparkSession, args: Namespace) -> None:
    """Show malformed records, malformed fields and constraint violations in CSV exports."""
    exports = list(_find_complete_exports(spark, args.source))
    raw_tables = read_exports(spark, {export.name: export.source for export in exports})
    for issues_df in (
        conversion.malformed_records(raw_tables),
        conversion.malformed_fields(raw_tables),
        constraints.validate_column_rules(raw_tables).filter("violation_count > 0"),
        constraints.validate_primary_keys(raw_tables).filter("violation_count > 0"),
        constraints.validate_foreign_keys(raw_tables).filter("violation_count > 0"),
    ):
        issues_df.show(args.rows, truncate=80)


def _check(spark: SparkSession, args: Namespace) -> None:
    """Run and report the ten data quality checks, then exit with an error if any failed."""
    target = args.report or create_scratch_folder(spark, "quality")
    run_quality_gate(spark, open_tables(spark, args.data), target)


def _certify(spark: SparkSession, args: Namespace) -> None:
    """After a failed quality check, quarantine the failing rows and publish the rest."""
    summary = publishing.certify_after_failed_gate(
        spark, args.data, args.target, args.database
    )
    _output_result(summary, args)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the star schema and show its control totals."""
    _output_result(
        publishing.publish_star_schema(spark, args.data, args.target, args.database),
        args,
    )


def _analyse(spark: SparkSession, args: Namespace) -> None:
    """Publish the ten standard analyses."""
    _output_result(publishing.run_analysis_suite(spark, args.data, args.target), args)


def _get_slicers(args: Namespace) -> dict[str, str | None]:
    return {
        name: getattr(args, name) for name in ("date", "product", "user", "marketing")
    }


def _report(spark: SparkSession, args: Namespace) -> None:
    """Show a dashboard report with optional filters."""
    star = star_schema.open_star(spark, args.data)
    _output_result(dashboard.report(star, args.chart, **_get_slicers(args)), args)


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Refresh the BI model and the tables behind the dashboard's pages."""
    _output_result(
        publishing.refresh_dashboard(
            spark, args.data, args.target, **_get_slicers(args)
        ),
        args,
    )


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run the full pipeline on CSV exports: load, quality gate, star schema and analyses."""
    outcomes_df = run_folder(spark, args.source, args.target, args.database)
    _output_result(outcomes_df, args)
    if not outcomes_df.filter("outcome != 'published'").isEmpty():
        raise CommandFailed("Some exports were not published")


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query."""
    _output_result(all_queries()[args.name](spark, args.data, **dict(args.set)), args)


def _show(spark: SparkSession, args: Namespace) -> None:
    """Read a published table, or list the tables in a target."""
    store = Store(spark, args.target)
    if args.table:
        _output_result(store.read(args.table), args)
    else:
        print(*store.names, sep="\n")


def _measures(spark: SparkSession, args: Namespace) -> None:
    """Evaluate the dashboard measures with optional grouping and filters."""
    star = slice_star(star_schema.open_star(spark, args.data), **_get_slicers(args))
    result_df = evaluate(star, args.by, measures=page_measures())
    _output_result(result_df.orderBy(*args.by) if args.by else result_df, args)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL against the six source tables and the dimension and fact tables."""
    _output_result(run_sql(spark, args.data, args.statement), args)


def _merge_orders(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of orders and refunds into the order fact table."""
    batch = open_tables(spark, args.batch)
    sessions = open_tables(spark, args.data).sessions
    merge_order_batch(args.target, args.number, batch.orders, batch.refunds, sessions)


def _merge_sessions(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of sessions, pageviews and orders into the session fact table."""
    batch = open_tables(spark, args.batch)
    merge_session_batch(
        args.target, args.number, batch.sessions, batch.pageviews, batch.orders
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a table from incoming Parquet files."""
    paths = args.inbox, args.target, args.data
    jobs.start(spark, args.job, *paths, args.every, args.archive).awaitTermination()


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train a model on data before the cutoff date and save it."""
    tables = open_tables(spark, args.data)
    _MODELS[args.model].fit(tables, before=args.day).save(args.model_path)


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score sessions or items on or after the given date with a saved model."""
    tables = open_tables(spark, args.data)
    model = PipelineModel.load(args.model_path)
    _output_result(_MODELS[args.model].score(tables, model, since=args.day), args)


def _parse_setting(text: str) -> tuple[str, object]:
    """Parse ``name=value``, trying JSON, then an ISO date, and falling back to a string."""
    name, value = text.split("=", 1)
    for parse in (json.loads, date.fromisoformat):
        with suppress(ValueError):
            return name, parse(value)
    return name, value


_MODELS = {"conversion": conversion_propensity, "refund-risk": refund_risk}

_DATA_HELP = "folder with the six tables: a load's target or <table>.parquet files"

_ARGUMENTS = {
    "source": {
        "help": "folder with an export's six CSV files, or with one subfolder per export"
    },
    "data": {"help": _DATA_HELP},
    "target": {"help": "folder that the job publishes into"},
    "batch": {"help": "folder with the batch's rows as <table>.parquet files"},
    "number": {"type": int, "help": "the batch's number; 0 is the initial build"},
    "inbox": {"help": "folder with one subfolder of arriving Parquet files per table"},
    "statement": {"help": "a SELECT statement"},
    "name": {
        "choices": all_queries(),
        "metavar": "name",
        "help": "see the queries command",
    },
    "chart": {"choices": dashboard.REPORTS},
    "file": {"help": "a CSV file, or a folder of them"},
    "contents": {
        "choices": schema.TABLES_BY_NAME,
        "help": "the table whose rows the file holds",
    },
    "job": {"choices": jobs.JOB_NAMES},
    "table": {"nargs": "?", "help": "the table to read"},
    "model": {"choices": _MODELS},
    "model_path": {"help": "folder of the saved model"},
    "day": {"type": date.fromisoformat, "help": "a date such as 2024-10-01"},
    "--set": {
        "type": _parse_setting,
        "nargs": "+",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "keyword arguments of the query, such as count=20 or first_day=2024-01-01",
    },
    "--data": {"help": f"{_DATA_HELP}, for jobs that look up sessions or items"},
    "--every": {"help": "interval such as '1 minute' (default: stop when caught up)"},
    "--archive": {"help": "folder outside the inbox to which merged files are moved"},
    "--report": {"help": "folder to keep the report in"},
    "--database": {"help": "catalog database whose views follow the published tables"},
    "--by": {
        "nargs": "+",
        "default": [],
        "help": "dimension columns or labels to group by",
    },
    "--date": {"help": "SQL condition on dim_date"},
    "--product": {"help": "SQL condition on dim_product"},
    "--user": {"help": "SQL condition on dim_user"},
    "--marketing": {"help": "SQL condition on the session's columns and labels"},
    "--output": {
        "help": "write the whole result to this new Parquet folder instead of showing it"
    },
    "--rows": {"type": int, "default": 50, "help": "rows to show (default: 50)"},
}
_OUTPUT_OPTIONS = "--output --rows"
_SLICER_OPTIONS = "--date --product --user --marketing"

_COMMANDS: dict[str, tuple[Command, str]] = {
    "run": (_run, f"source target --database {_OUTPUT_OPTIONS}"),
    "load": (_load, f"source target {_OUTPUT_OPTIONS}"),
    "append": (_append, f"source target {_OUTPUT_OPTIONS}"),
    "reconcile": (_reconcile, "source target"),
    "diagnose": (_diagnose, "source --rows"),
    "salvage": (_salvage, f"source target {_OUTPUT_OPTIONS}"),
    "recover": (_recover, f"file contents target {_OUTPUT_OPTIONS}"),
    "check": (_check, "data --report"),
    "certify": (_certify, f"data target --database {_OUTPUT_OPTIONS}"),
    "publish": (_publish, f"data target --database {_OUTPUT_OPTIONS}"),
    "analyse": (_analyse, f"data target {_OUTPUT_OPTIONS}"),
    "dashboard": (_dashboard, f"data target {_SLICER_OPTIONS} {_OUTPUT_OPTIONS}"),
    "report": (_report, f"chart data {_SLICER_OPTIONS} {_OUTPUT_OPTIONS}"),
    "query": (_query, f"name data --set {_OUTPUT_OPTIONS}"),
    "show": (_show, f"target table {_OUTPUT_OPTIONS}"),
    "measures": (_measures, f"data --by {_SLICER_OPTIONS} {_OUTPUT_OPTIONS}"),
    "sql": (_sql, f"data statement {_OUTPUT_OPTIONS}"),
    "merge-orders": (_merge_orders, "batch number data target"),
    "merge-sessions": (_merge_sessions, "batch number target"),
    "stream": (_stream, "job inbox target --data --every"),
    "train": (_train, "model data model_path day"),
    "score": (_score, f"model data model_path day {_OUTPUT_OPTIONS}"),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "tillbook", description="Sales and web analytics for an online shop."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("queries", help="List the ready-made queries.")
    for name, (command, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit code 1 if an export, quality check or reconciliation failed."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in all_queries().items():
            print(f"{name:30}{query.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(levelname)-8s%(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    command, _ = _COMMANDS[args.command]
    try:
        command(build_session(), args)
    except (
        CommandFailed,
        QualityGateError,
        reconciliation.ReconciliationError,
    ) as error:
        log.error("%s", error)
        return 1
    return 0
