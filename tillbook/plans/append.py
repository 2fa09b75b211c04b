"""Append incremental deliveries to previously loaded shops, each one atomically.

Deliveries may overlap. Rows already stored with the same values are marked ``known`` and skipped,
so replaying or restarting a delivery is idempotent. Only the ID ranges that a delivery touches are
read from the stored tables, and only new rows are written.
"""

import logging
from collections.abc import Callable, Sequence
from contextlib import closing

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from tillbook.frames import create_empty_df, create_small_df, union_all
from tillbook.functions.rules import any_of, false_if_null
from tillbook.joins import prune_by_id_ranges
from tillbook.operators.constraints import with_orphan_flag
from tillbook.operators.conversion import cast_to_schema
from tillbook.plans.load import describe_targets
from tillbook.plans.names import update_catalog
from tillbook.plans.staging import Staging
from tillbook.schema import EXPORT_NAME_COLUMN, TABLES, TABLES_BY_NAME, Table
from tillbook.session import run_concurrently
from tillbook.sources.exports import Export, find_missing_files, read_exports
from tillbook.sources.store import Store
from tillbook.sources.tables import Tables, find_existing_tables

log = logging.getLogger(__name__)

_REPORT_SCHEMA = (
    f"{EXPORT_NAME_COLUMN} string, table_name string, delivered_rows long, bad_rows long, known_rows long, "
    "status string, stored_rows long"
)


def _for_each_table(
    spark: SparkSession, build_df: Callable[[Table], DataFrame]
) -> Tables:
    return Tables.of(
        dict(zip(TABLES_BY_NAME, run_concurrently(spark, build_df, TABLES)))
    )


def _read_candidate_rows(
    stores: Sequence[Store], incoming: Tables, table: Table
) -> DataFrame:
    """Read the stored rows that a delivery may duplicate or reference, tagged by export index."""
    stored_dfs = [
        store.read(table.name).withColumn(EXPORT_NAME_COLUMN, lit(index))
        for index, store in enumerate(stores)
        if table.name in store.names
    ]
    if not stored_dfs:
        return create_empty_df(stores[0].spark, table.schema).withColumn(
            EXPORT_NAME_COLUMN, lit(0)
        )
    key_columns = [(table, table.key)]
    key_columns += [
        (t, fk.name) for t in TABLES for fk in t.foreign_keys if fk.parent == table.name
    ]
    ids = union_all(
        incoming[t].select(col(column).alias(table.key)) for t, column in key_columns
    )
    return prune_by_id_ranges(union_all(stored_dfs), ids.dropna(), table.key)


def _flag_bad_rows(
    staging: Staging, incoming: Tables, stored: Tables, table: Table
) -> DataFrame:
    """Flag incoming rows as ``is_bad`` if they are invalid, duplicated in their file or orphaned.

    The key checks use only the key columns. Violating keys are materialized so that Spark knows
    their size and can broadcast them instead of shuffling full rows, unless there are too many.
    """

    def get_parent_keys(parent: Table) -> DataFrame:
        key_dfs = (
            tables[parent].select(EXPORT_NAME_COLUMN, parent.key)
            for tables in (incoming, stored)
        )
        return union_all(key_dfs).distinct()

    df = incoming[table]
    violations = {
        "repeated": df.groupBy(EXPORT_NAME_COLUMN, table.key)
        .count()
        .filter("count > 1")
        .drop("count")
    }
    if fk_columns := [field.name for field in table.foreign_keys]:
        references = with_orphan_flag(
            df.select(EXPORT_NAME_COLUMN, *fk_columns).distinct(),
            table,
            get_parent_keys,
        )
        violations["orphaned"] = references.filter("is_orphan").drop("is_orphan")
    for violation, keys in violations.items():
        staged_keys = staging.write(f"{violation}_{table.name}", keys)
        df = df.join(
            staged_keys.withColumn(violation, lit(True)), staged_keys.columns, "left"
        )
    is_bad = any_of([~col("is_valid"), *map(isnotnull, violations)])
    return df.select(*table.columns, EXPORT_NAME_COLUMN, is_bad.alias("is_bad"))


def _in_key_range(df: DataFrame, key: str) -> Column:
    """Build a predicate that tests whether a key is within its export's min/max range in ``df``."""
    bounds = df.groupBy(EXPORT_NAME_COLUMN).agg(F.min(key), F.max(key)).collect()
    predicates = [
        (col(EXPORT_NAME_COLUMN) == index) & col(key).between(low, high)
        for index, low, high in bounds
    ]
    return any_of(predicates) if predicates else lit(False)


def _classify_rows(incoming: DataFrame, stored: DataFrame, table: Table) -> DataFrame:
    """Classify each incoming row as ``bad``, ``known`` or ``new`` in a ``verdict`` column.

    Full rows are joined only where a delivery's ID range overlaps that of its shop's stored rows.
    """
    join_keys = [EXPORT_NAME_COLUMN, table.key]
    row_values = struct(*table.columns[1:])
    may_be_stored = _in_key_range(stored, table.key) & ~col("is_bad")
    candidates = incoming.filter(may_be_stored)
    stored_in_range = stored.filter(_in_key_range(candidates, table.key)).select(
        *join_keys, row_values.alias("stored")
    )
    combined = union_all(
        [
            incoming.filter(~false_if_null(may_be_stored)),
            candidates.join(stored_in_range, join_keys, "left"),
        ]
    )
    is_bad = col("is_bad") | (col("stored") != row_values)
    verdict = when(is_bad, "bad").when(isnull("stored"), "new").otherwise("known")
    return combined.select(*table.columns, EXPORT_NAME_COLUMN, verdict.alias("verdict"))


def _append(
    spark: SparkSession, exports: Sequence[Export]
) -> dict[tuple[str, str, str], int]:
    """Publish the deliveries with no bad rows and return row counts by export, table and verdict."""
    raw = read_exports(spark, {export.name: export.source for export in exports})
    stores = [Store(spark, export.target) for export in exports]
    with closing(
        Staging(spark, {export.name: export.target for export in exports})
    ) as staging:

        def stage_table(table: Table) -> DataFrame:
            typed = cast_to_schema(staging.numbered(raw[table]), table)
            return staging.write(f"delivered_{table.name}", typed)

        def classify_table(table: Table) -> DataFrame:
            classified = _classify_rows(
                _flag_bad_rows(staging, incoming, stored, table), stored[table], table
            )
            classified = staging.write(
                table.name, classified, EXPORT_NAME_COLUMN, "verdict"
            )
            return classified.select(
                EXPORT_NAME_COLUMN, lit(table.name).alias("table_name"), "verdict"
            )

        def publish_export(export: Export) -> None:
            schemas = {table.name: table.schema for table in TABLES}
            staging.publish(export.name, schemas, "verdict=new", append=True)
            update_catalog(Store(spark, export.target))

        incoming = _for_each_table(spark, stage_table)
        stored = _for_each_table(
            spark, lambda table: _read_candidate_rows(stores, incoming, table)
        )
        verdicts = union_all(run_concurrently(spark, classify_table, TABLES))
        verdict_counts = (
            verdicts.groupBy(EXPORT_NAME_COLUMN, "table_name", "verdict")
            .count()
            .collect()
        )
        failed_indices = {
            index for index, _, verdict, _ in verdict_counts if verdict == "bad"
        }
        valid_exports = [
            export
            for index, export in enumerate(exports)
            if index not in failed_indices
        ]
        run_concurrently(spark, publish_export, valid_exports)
    return {
        (exports[index].name, table, verdict): count
        for index, table, verdict, count in verdict_counts
    }


def append_deliveries(spark: SparkSession, exports: Sequence[Export]) -> DataFrame:
    """Append each export's six files to its target and return one report row per export and table.

    A single bad row fails the whole delivery. A row is bad if it conflicts with the stored row for
    its key, or if a strict load would reject it, except that foreign keys may reference stored rows.
    """
    complete_exports = []
    for export in exports:
        if (
            find_existing_tables(spark, export.target)
            and not Store(spark, export.target).version
        ):
            raise ValueError(
                f"{export.target} is a plain data folder, not the target of a load"
            )
        if missing := find_missing_files(spark, export.source):
            log.error("Export %s lacks %s", export.name, ", ".join(missing))
        else:
            complete_exports.append(export)
    counts = _append(spark, complete_exports) if complete_exports else {}
    loaded_names = {export.name for export in complete_exports} - {
        key[0] for key in counts if key[2] == "bad"
    }

    report = []
    for name, table, stored_rows, *_ in describe_targets(spark, exports).collect():
        bad, known, new = (
            counts.get((name, table, verdict), 0) for verdict in ("bad", "known", "new")
        )
        status = "loaded" if name in loaded_names else "failed"
        report.append((name, table, bad + known + new, bad, known, status, stored_rows))
    return create_small_df(spark, report, _REPORT_SCHEMA)
