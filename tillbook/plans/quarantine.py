"""Lenient load that publishes valid rows and quarantines the rest with a rejection reason.

Each target receives the six typed tables, which satisfy all key and column constraints, plus a
``quarantined_<table>`` for each one containing the rejected rows with their raw values.
"""

from collections.abc import Iterator, Mapping
from contextlib import closing
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, monotonically_increasing_id, struct

from tillbook.frames import create_small_df, union_all
from tillbook.operators.conversion import cast_to_schema
from tillbook.operators.triage import (
    REJECTION_REASONS,
    compare_duplicates,
    rejected_rows,
    find_duplicate_keys,
)
from tillbook.plans.staging import Staging, is_already_loaded
from tillbook.schema import EXPORT_NAME_COLUMN, TABLES, TABLES_BY_NAME, Table
from tillbook.session import run_concurrently
from tillbook.sources.scratch import materialize, work_folder
from tillbook.sources.tables import Tables

OUTCOMES = (*REJECTION_REASONS, "loaded")

_REPORT_SCHEMA = ", ".join(
    [f"{EXPORT_NAME_COLUMN} string, table_name string, staged_rows long"]
    + [f"{outcome}_rows long" for outcome in OUTCOMES]
)


def quarantine_table_name(table: Table) -> str:
    """Return the name of the table that stores the rejected rows of ``table``."""
    return f"quarantined_{table.name}"


def _dependency_levels() -> Iterator[list[Table]]:
    """Yield groups of tables in topological order, with parent tables in earlier groups."""
    sorter = TopologicalSorter(
        {t.name: [key.parent for key in t.foreign_keys] for t in TABLES}
    )
    sorter.prepare()
    while names := sorter.get_ready():
        yield [TABLES_BY_NAME[name] for name in names]
        sorter.done(*names)


class _Triage:
    """Tracks each table's staged rows and, after validation, the IDs of its rejected rows."""

    def __init__(self, raw: Tables, folder: str):
        self._raw = raw
        self._folder = folder
        self._rows: dict[Table, DataFrame] = {}
        self._copies: dict[Table, DataFrame] = {}
        self._rejected: dict[Table, DataFrame] = {}

    def stage(self, table: Table) -> None:
        """Assign row IDs and materialize them so that they stay stable across task retries."""
        raw_df = self._raw[table]
        raw_values = struct(*raw_df.drop(EXPORT_NAME_COLUMN).columns)
        df = raw_df.withColumns(
            {"delivered": raw_values, "row_id": monotonically_increasing_id()}
        )
        df = self._rows[table] = self._keep(table, "rows", cast_to_schema(df, table))
        # Materialize these usually tiny tables so Spark knows their size and can broadcast them.
        duplicate_keys_df = self._keep(
            table, "repeated", find_duplicate_keys(df, table)
        )
        duplicates_df = compare_duplicates(df, table, duplicate_keys_df)
        self._copies[table] = self._keep(table, "copies", duplicates_df)

    def judge(self, table: Table) -> None:
        rejected_df = rejected_rows(
            self._rows[table], table, self._copies[table], self.loaded
        )
        self._rejected[table] = self._keep(table, "rejected", rejected_df)

    def loaded(self, table: Table) -> DataFrame:
        valid_df = self._rows[table].join(self._rejected[table], "row_id", "left_anti")
        return valid_df.select(*table.columns, EXPORT_NAME_COLUMN)

    def quarantined(self, table: Table) -> DataFrame:
        rejected_df = self._rows[table].join(self._rejected[table], "row_id")
        return rejected_df.select("delivered.*", "outcome", EXPORT_NAME_COLUMN)

    def outcomes(self, table: Table) -> DataFrame:
        classified_df = self._rows[table].join(self._rejected[table], "row_id", "left")
        return classified_df.select(
            EXPORT_NAME_COLUMN,
            lit(table.name).alias("table_name"),
            coalesce("outcome", lit("loaded")).alias("outcome"),
        )

    def _keep(self, table: Table, step: str, df: DataFrame) -> DataFrame:
        return materialize(df, f"{self._folder}/{table.name}/{step}")


def _report_rows(triage: _Triage, export_names: list[str]) -> Iterator[tuple]:
    outcomes_df = union_all(map(triage.outcomes, TABLES))
    counts = {
        row[:3]: row[3]
        for row in outcomes_df.groupBy(*outcomes_df.columns).count().collect()
    }
    for export_index, export_name in enumerate(export_names):
        for table in TABLES:
            outcome_counts = [
                counts.get((export_index, table.name, outcome), 0)
                for outcome in OUTCOMES
            ]
            yield export_name, table.name, sum(outcome_counts), *outcome_counts


def load_with_quarantine(
    spark: SparkSession, raw: Tables, targets: Mapping[str, str]
) -> DataFrame:
    """Load each export's valid rows into its target and quarantine the rest.

    ``targets`` maps export names to paths. Returns outcome counts per export and table. Exports
    whose target already contains rows are skipped and omitted from the report.
    """
    targets = {
        name: path
        for name, path in targets.items()
        if not is_already_loaded(spark, path)
    }
    if not targets:
        return create_small_df(spark, [], _REPORT_SCHEMA)
    with closing(Staging(spark, targets)) as staging, work_folder(
        spark, "triage"
    ) as scratch:
        triage = _Triage(
            Tables(lambda table: staging.numbered(raw[table])), scratch.path
        )
        run_concurrently(spark, triage.stage, TABLES)
        for level in _dependency_levels():
            run_concurrently(spark, triage.judge, level)

        results = {table.name: triage.loaded(table) for table in TABLES}
        results |= {
            quarantine_table_name(table): triage.quarantined(table) for table in TABLES
        }
        run_concurrently(
            spark,
            lambda name: staging.write(name, results[name], EXPORT_NAME_COLUMN),
            results,
        )
        report_df = create_small_df(
            spark, _report_rows(triage, staging.exports), _REPORT_SCHEMA
        )

        schemas = {
            name: df.drop(EXPORT_NAME_COLUMN).schema for name, df in results.items()
        }
        run_concurrently(
            spark, lambda export_name: staging.publish(export_name, schemas), targets
        )
    return report_df
