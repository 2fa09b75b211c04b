"""Strict, all-or-nothing load of six CSV files into six typed, validated tables.

Multiple exports are batched into the same Spark jobs, but each passes or fails independently.
"""

import logging
from collections.abc import Sequence
from contextlib import ExitStack
from enum import Enum

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillbook.frames import create_small_df
from tillbook.functions.arithmetic import cast_money
from tillbook.operators.constraints import count_bad_rows
from tillbook.operators.conversion import cast_to_schema
from tillbook.plans.staging import Staging, is_already_loaded
from tillbook.schema import EXPORT_NAME_COLUMN, TABLES, Table
from tillbook.session import run_concurrently
from tillbook.sources.exports import (
    Export,
    find_exports,
    find_missing_files,
    read_exports,
)
from tillbook.sources.tables import Tables, find_existing_tables, open_tables

log = logging.getLogger(__name__)


class Status(Enum):
    """Load status of an export."""

    PENDING = "pending"
    STAGED = "staged"
    LOADED = "loaded"
    SKIPPED = "skipped"
    FAILED = "failed"


class Load:
    """A two-phase load of a batch of exports: :meth:`stage`, then :meth:`publish`.

    An export is visible to readers only once it is fully published. If a run is interrupted at any
    point, the next run starts from scratch and skips the exports that were already loaded.
    """

    def __init__(self, spark: SparkSession, exports: Sequence[Export]):
        self._spark = spark
        self._exports = exports
        self._clean_up = ExitStack()
        self._staged_in: dict[str, Staging] = {}
        self._counts: dict[tuple[str, str], tuple[int, int]] = {}
        self.status = {export.name: Status.PENDING for export in exports}
        if len(self.status) < len(exports) or len({e.target for e in exports}) < len(
            exports
        ):
            raise ValueError("Every export needs a name and a target of its own")

    def run(self) -> "Load":
        """Stage and publish the exports, then remove the staging folders."""
        with self._clean_up:
            self.stage()
            self.publish()
        return self

    def stage(self) -> None:
        """Write the files to typed staging tables outside the targets, and validate them."""
        self.status = dict(
            zip(self.status, run_concurrently(self._spark, self._admit, self._exports))
        )
        if pending := self._with_status(Status.PENDING):
            self._stage_readable(pending)

    def publish(self) -> None:
        """Publish each export that passed validation to its target."""
        schemas = {table.name: table.schema for table in TABLES}

        def publish_export(export: Export) -> None:
            self._staged_in[export.name].publish(export.name, schemas, "is_valid=true")
            self.status[export.name] = Status.LOADED

        run_concurrently(self._spark, publish_export, self._with_status(Status.STAGED))

    def report(self) -> DataFrame:
        """Return this run's staged and bad row counts with target totals, per export and table."""
        run_stats_df = create_small_df(
            self._spark,
            [
                (
                    name,
                    table.name,
                    *self._counts.get((name, table.name), (0, 0)),
                    status.value,
                )
                for name, status in self.status.items()
                for table in TABLES
            ],
            f"{EXPORT_NAME_COLUMN} string, table_name string, staged_rows long, bad_rows long, status string",
        )
        return run_stats_df.join(
            describe_targets(self._spark, self._exports),
            [EXPORT_NAME_COLUMN, "table_name"],
        )

    def _admit(self, export: Export) -> Status:
        if is_already_loaded(self._spark, export.target):
            return Status.SKIPPED
        if missing_files := find_missing_files(self._spark, export.source):
            log.error("Export %s lacks %s", export.name, ", ".join(missing_files))
            return Status.FAILED
        return Status.PENDING

    def _stage_readable(self, exports: Sequence[Export]) -> None:
        """Stage the exports, bisecting to isolate unreadable files, which fail the whole batch."""
        try:
            self._stage_together(exports)
        except (PySparkException, Py4JJavaError) as error:
            if "FAILED_READ_FILE" not in str(error):
                raise
            if len(exports) == 1:
                log.exception("Export %s has an unreadable file", exports[0].name)
                self.status[exports[0].name] = Status.FAILED
                return
            midpoint = len(exports) // 2
            self._stage_readable(exports[:midpoint])
            self._stage_readable(exports[midpoint:])

    def _stage_together(self, exports: Sequence[Export]) -> None:
        raw = read_exports(
            self._spark, {export.name: export.source for export in exports}
        )
        staging = Staging(
            self._spark, {export.name: export.target for export in exports}
        )
        self._clean_up.callback(staging.close)

        def stage_table(table: Table) -> tuple[str, DataFrame]:
            typed_df = cast_to_schema(staging.numbered(raw[table]), table)
            return table.name, staging.write(
                table.name, typed_df, EXPORT_NAME_COLUMN, "is_valid"
            )

        staged_tables = Tables.of(
            dict(run_concurrently(self._spark, stage_table, TABLES))
        )
        statuses = dict.fromkeys(staging.exports, Status.STAGED)
        for export_index, table_name, staged_rows, bad_rows in count_bad_rows(
            staged_tables
        ).collect():
            name = staging.exports[export_index]
            self._counts[name, table_name] = staged_rows, bad_rows
            if bad_rows:
                log.error("Export %s: %d bad rows in %s", name, bad_rows, table_name)
                statuses[name] = Status.FAILED
        self._staged_in |= dict.fromkeys(staging.exports, staging)
        self.status |= statuses

    def _with_status(self, status: Status) -> list[Export]:
        return [
            export for export in self._exports if self.status[export.name] is status
        ]


def describe_targets(spark: SparkSession, exports: Sequence[Export]) -> DataFrame:
    """Return the published row count, latest timestamp and total amount per export and table."""
    default_rows = [
        (export.name, table.name, 0, None, None)
        for export in exports
        for table in TABLES
    ]
    schema = f"{EXPORT_NAME_COLUMN} string, table_name string, rows int, time timestamp_ntz, usd dec(12,2)"
    df = create_small_df(spark, default_rows, schema)
    for export in exports:
        tables = open_tables(spark, export.target)
        for table in find_existing_tables(spark, export.target):
            literals = map(lit, (export.name, table.name, 1))
            amount = table.control_amount or lit(None)
            df = df.union(tables[table].select(*literals, "created_at", amount))
    return df.groupBy(EXPORT_NAME_COLUMN, "table_name").agg(
        F.sum("rows").alias("loaded_rows"),
        F.max("time").alias("last_created_at"),
        cast_money(F.sum("usd")).alias("amount_usd"),
    )


def load_csv_exports(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load the export in ``source``, or each one in its subfolders, and return the report."""
    return Load(spark, find_exports(spark, source, target)).run().report()
