"""Run the end-to-end pipeline on CSV exports: load, quality gate, star schema and analyses.

Each stage publishes independently under the export's target::

    <target>            the six typed tables
    <target>/quality    the quality report and the reconciliation totals
    <target>/star       the dimensions and facts
    <target>/analyses   the ten standard analyses
"""

import logging
from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillbook.frames import create_small_df
from tillbook.plans.analyses import run_analyses
from tillbook.plans.gate import QualityGateError, run_quality_gate
from tillbook.plans.load import Load, Status
from tillbook.plans.names import register_database, update_catalog
from tillbook.plans.star_schema import publish_star, read_star
from tillbook.session import run_concurrently
from tillbook.sources.exports import Export, find_exports, safe_folder_name
from tillbook.sources.store import Store
from tillbook.sources.tables import open_tables

log = logging.getLogger(__name__)


class _Outcome(NamedTuple):
    export_name: str
    outcome: str
    failed_checks: int | None = None
    sessions: int | None = None
    orders: int | None = None
    net_revenue_usd: Decimal | None = None


_OUTCOME_COLUMNS = (
    "export_name string, outcome string, failed_checks int, "
    "sessions long, orders long, net_revenue_usd decimal(38,2)"
)


def _certify_and_publish(
    spark: SparkSession, export: Export, database: str | None
) -> _Outcome:
    if database:
        with Store(spark, export.target).change() as transaction:
            register_database(transaction, database)
        update_catalog(Store(spark, export.target))
    tables = open_tables(spark, export.target)
    try:
        quality_store = run_quality_gate(spark, tables, f"{export.target}/quality")
    except QualityGateError as error:
        log.error("Export %s: %s", export.name, error)
        return _Outcome(export.name, "gate_failed", len(error.failed_checks))
    star = read_star(publish_star(spark, tables, f"{export.target}/star", database))
    results = run_analyses(spark, tables, f"{export.target}/analyses", star)
    totals = quality_store.read("reconciliation").first()
    net_revenue = results.read("sales_kpis").first().net_revenue_usd or Decimal(0)
    return _Outcome(
        export.name, "published", 0, totals.session_rows, totals.order_rows, net_revenue
    )


def run_exports(
    spark: SparkSession, exports: Sequence[Export], database: str | None = None
) -> DataFrame:
    """Run the pipeline for each export and return one row per export with its outcome.

    The outcome is ``load_failed``, ``gate_failed``, ``published``, or ``crashed`` if a stage after
    the load raised an exception, which is logged. If the quality gate fails, the loaded tables and
    the quality report are kept. A rerun skips completed loads and repeats the later stages.

    If ``database`` is set, the loaded tables and the star schema get persistent catalog entries in
    that database, or in ``<database>_<export>`` when there are multiple exports.
    """
    load = Load(spark, exports).run()

    def run_post_load_stages(export: Export) -> _Outcome:
        if load.status[export.name] is Status.FAILED:
            return _Outcome(export.name, "load_failed")
        suffix = (
            f"_{safe_folder_name(export.name).replace('-', '__')}"
            if len(exports) > 1
            else ""
        )
        try:
            return _certify_and_publish(spark, export, database and database + suffix)
        except Exception:
            log.exception("Export %s broke off after its load", export.name)
            return _Outcome(export.name, "crashed")

    return create_small_df(
        spark, run_concurrently(spark, run_post_load_stages, exports), _OUTCOME_COLUMNS
    )


def run_folder(
    spark: SparkSession, source: str, target: str, database: str | None = None
) -> DataFrame:
    """Call :func:`run_exports` on the export in ``source``, or on the exports in its subfolders."""
    return run_exports(spark, find_exports(spark, source, target), database)
