"""Source-to-target reconciliation of row counts and monetary totals."""

import logging
from collections.abc import Sequence
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tillbook.frames import union_all
from tillbook.functions.arithmetic import cast_money, zero_if_null
from tillbook.functions.parsing import parse_amount
from tillbook.plans.load import describe_targets
from tillbook.schema import EXPORT_NAME_COLUMN, TABLES
from tillbook.sources.exports import Export, find_exports, read_exports
from tillbook.sources.files import escape_glob

log = logging.getLogger(__name__)


class ReconciliationError(RuntimeError):
    """Raised when a loaded table does not match its source."""


def compute_source_totals(spark: SparkSession, exports: Sequence[Export]) -> DataFrame:
    """Count all source records and sum the well-formed prices or refunds, per export and table."""
    raw = read_exports(spark, {export.name: export.source for export in exports})
    records_df = union_all(
        raw[table].select(
            EXPORT_NAME_COLUMN,
            lit(table.name).alias("table_name"),
            (col(table.control_amount) if table.control_amount else lit("")).alias(
                "amount"
            ),
        )
        for table in TABLES
    )
    return records_df.groupBy(EXPORT_NAME_COLUMN, "table_name").agg(
        count("*").alias("source_rows"),
        F.sum(parse_amount(col("amount"))).alias("source_amount_usd"),
    )


def read_control_totals(spark: SparkSession, export: Export) -> DataFrame:
    """Read an export's control totals (table, row count, amount) from a CSV file with a header."""
    schema = "table_name string, source_rows long, source_amount_usd dec(38,2)"
    totals_df = spark.read.csv(
        escape_glob(export.source), schema, header=True, mode="FAILFAST"
    )
    return totals_df.withColumn(EXPORT_NAME_COLUMN, lit(export.name))


def compare_with_source(
    exports: Sequence[Export], source_totals_df: DataFrame
) -> DataFrame:
    """Return source and target totals, differences and ``PASS``/``FAIL`` per export and table.

    A table missing from either side is treated as empty. The targets are never modified.
    """
    has_amounts = col("table_name").isin([t.name for t in TABLES if t.control_amount])
    source_usd, loaded_usd = (
        when(has_amounts, cast_money(zero_if_null(name)))
        for name in ("source_amount_usd", "amount_usd")
    )
    row_diff = zero_if_null("source_rows") - col("loaded_rows")
    amount_diff = source_usd - loaded_usd
    return (
        describe_targets(source_totals_df.sparkSession, exports)
        .join(source_totals_df, [EXPORT_NAME_COLUMN, "table_name"], "left")
        .select(
            EXPORT_NAME_COLUMN,
            "table_name",
            zero_if_null("source_rows").alias("source_rows"),
            "loaded_rows",
            row_diff.alias("row_gap"),
            source_usd.alias("source_amount_usd"),
            loaded_usd.alias("loaded_amount_usd"),
            cast_money(amount_diff).alias("amount_gap_usd"),
            when((row_diff != 0) | (amount_diff != 0), "FAIL")
            .otherwise("PASS")
            .alias("status"),
        )
    )


def reconcile(spark: SparkSession, source: str, target: str) -> None:
    """Log the full :func:`compare_with_source` report, then raise if any table differs.

    ``source`` is the folder that was loaded into ``target``, or a ``.csv`` file of control totals.
    """
    if source.endswith(".csv"):
        exports = [Export(basename(target.rstrip("/")), source, target)]
        source_totals_df = read_control_totals(spark, exports[0])
    else:
        exports = find_exports(spark, source, target)
        source_totals_df = compute_source_totals(spark, exports)
    report_df = compare_with_source(exports, source_totals_df).orderBy(
        EXPORT_NAME_COLUMN, "table_name"
    )
    rows = report_df.collect()
    failed_tables = [
        f"{row[EXPORT_NAME_COLUMN]}/{row.table_name}"
        for row in rows
        if row.status == "FAIL"
    ]
    lines = (
        "  ".join(f"{value!s:>18}" for value in row)
        for row in [report_df.columns, *rows]
    )
    log.log(
        logging.WARNING if failed_tables else logging.INFO,
        "Reconciliation:\n%s",
        "\n".join(lines),
    )
    if failed_tables:
        raise ReconciliationError(
            f"These tables differ from their source: {', '.join(failed_tables)}"
        )
