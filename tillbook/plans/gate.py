"""Data quality gate that keeps inconsistent data out of the reports."""

import logging

from pyspark.sql import SparkSession
from pyspark.sql.functions import desc

from tillbook.operators.quality import quality_report, snapshot_reconciliation
from tillbook.sources.store import Store, publish
from tillbook.sources.tables import Tables

log = logging.getLogger(__name__)


class QualityGateError(RuntimeError):
    """Raised when one or more data quality checks fail."""

    def __init__(self, failed_checks: list[str]):
        super().__init__(f"Data quality checks failed: {'; '.join(failed_checks)}")
        self.failed_checks = failed_checks


def run_quality_gate(spark: SparkSession, tables: Tables, target: str) -> Store:
    """Run the quality checks, then publish and log ``quality_report`` and ``reconciliation``.

    Raises :class:`QualityGateError` if any check failed, but only after the full report has been
    published and logged. The input tables are never modified.
    """
    results = {
        "quality_report": quality_report(tables),
        "reconciliation": snapshot_reconciliation(tables),
    }
    store = publish(spark, target, results)
    checks = (
        store.read("quality_report")
        .orderBy(desc("issue_count"), "check_name")
        .collect()
    )
    failed_checks = [check.check_name for check in checks if check.issue_count]
    totals = store.read("reconciliation").first().asDict()
    # Log a single message so that reports for concurrently checked exports do not interleave.
    lines = [
        f"Quality report, kept in {target}:",
        *(
            f"  {check.status} {check.issue_count:12d}  {check.check_name}"
            for check in checks
        ),
        *(f"  {name}: {value}" for name, value in totals.items()),
    ]
    log.log(logging.WARNING if failed_checks else logging.INFO, "\n".join(lines))
    if failed_checks:
        raise QualityGateError(failed_checks)
    return store
