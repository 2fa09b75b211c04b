"""Validation and quarantine for raw exports stored as ``raw_<table>.parquet`` string tables."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import constraints, conversion
from tillbook.plans import quarantine
from tillbook.queries.sql import TYPED_CTES, union_all_sql, has_parent
from tillbook.schema import TABLES, Field, FieldKind, Table
from tillbook.sources.exports import safe_folder_name
from tillbook.sources.scratch import create_scratch_folder
from tillbook.sources.tables import open_raw_tables


def malformed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw values that cannot be cast to their column's type, to diagnose a failed load."""
    return conversion.malformed_fields(open_raw_tables(spark, data_dir))


MALFORMED_FIELDS_SQL = TYPED_CTES + union_all_sql(
    f"""SELECT export_name, '{table.name}' AS table_name, '{field.name}' AS column_name,
               raw.{field.name} AS raw_value, count(*) AS row_count
        FROM typed_{table.name} WHERE {field.name} IS NULL AND raw_value <> '' GROUP BY ALL"""
    for table in TABLES
    for field in table.fields
    if not field.is_text
)


def validate_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate primary keys per export and table."""
    return constraints.validate_primary_keys(open_raw_tables(spark, data_dir))


VALIDATE_PRIMARY_KEYS_SQL = TYPED_CTES + union_all_sql(
    f"""SELECT export_name, '{table.name}' AS table_name,
               count(*) FILTER (copy_number = 2) AS violation_count,
               count(*) FILTER (copy_number > 1) AS surplus_rows
        FROM delivery LEFT JOIN (
            SELECT export_name,
                   row_number() OVER (PARTITION BY export_name, {table.key}) AS copy_number
            FROM typed_{table.name} WHERE {table.key} IS NOT NULL
        ) USING (export_name) GROUP BY ALL""" for table in TABLES
)


def validate_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows per export for each of the seven foreign keys."""
    return constraints.validate_foreign_keys(open_raw_tables(spark, data_dir))


VALIDATE_FOREIGN_KEYS_SQL = TYPED_CTES + union_all_sql(
    f"""SELECT export_name, '{table.name}' AS table_name, '{field.name}' AS column_name,
               count({field.name}) AS violation_count, count(DISTINCT {field.name}) AS missing_keys
        FROM delivery LEFT JOIN (
            FROM typed_{table.name} child WHERE NOT {has_parent(field, "typed")}
        ) USING (export_name) GROUP BY ALL"""
    for table in TABLES
    for field in table.foreign_keys
)


def validate_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the required, range and length rules per export and column."""
    return constraints.validate_column_rules(open_raw_tables(spark, data_dir))


def _rule_violations(field: Field) -> Iterator[tuple[str, str]]:
    if field.is_required:
        yield "required", f"coalesce(raw.{field.name}, '') = ''"
    if field.kind in (FieldKind.QUANTITY, FieldKind.AMOUNT):
        yield "range", f"{field.name} < {1 if field.kind is FieldKind.QUANTITY else 0}"
    if field.max_length:
        yield "length", f"length({field.name}) > {field.max_length}"


VALIDATE_COLUMN_RULES_SQL = TYPED_CTES + union_all_sql(
    f"""SELECT export_name, '{table.name}' AS table_name, '{field.name}' AS column_name,
               '{rule}' AS rule,
               (SELECT count(*) FROM typed_{table.name} t
                WHERE t.export_name = delivery.export_name AND {condition}) AS violation_count
        FROM delivery"""
    for table in TABLES
    for field in table.fields
    for rule, condition in _rule_violations(field)
)


def load_with_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load each export's valid rows, quarantine the rest, and return row counts by outcome.

    Each export is written to its own folder under ``target``, which defaults to a scratch folder.
    """
    raw_tables = open_raw_tables(spark, data_dir)
    target = target or create_scratch_folder(spark, "loaded")
    export_names = sorted(
        name for (name,) in constraints.export_names(raw_tables).collect()
    )
    target_paths = {name: f"{target}/{safe_folder_name(name)}" for name in export_names}
    return quarantine.load_with_quarantine(spark, raw_tables, target_paths)


def _build_validation_cte(table: Table) -> str:
    fk_condition = " AND ".join(
        has_parent(field, "loaded") for field in table.foreign_keys
    )
    return f""", judged_{table.name} AS (
        SELECT *, CASE WHEN NOT is_valid THEN 'invalid'
                       WHEN count(DISTINCT ({", ".join(table.columns)})) OVER same_key > 1
                           THEN 'conflicting'
                       WHEN row_number() OVER same_key > 1 THEN 'duplicate'
                       WHEN {fk_condition or "true"} THEN 'loaded' ELSE 'orphan' END AS outcome
        FROM typed_{table.name} child
        WINDOW same_key AS (PARTITION BY export_name, {table.key}, is_valid)
    ), loaded_{table.name} AS (FROM judged_{table.name} WHERE outcome = 'loaded')"""


# Adds ``judged_<table>`` (each row's validation outcome) and ``loaded_<table>`` (accepted rows).
WITH_TRIAGE = TYPED_CTES + "".join(map(_build_validation_cte, TABLES))

LOAD_WITH_QUARANTINE_SQL = WITH_TRIAGE + union_all_sql(
    f"""SELECT export_name, '{table.name}' AS table_name, count(outcome) AS staged_rows,
               count(*) FILTER (outcome = 'invalid') AS invalid_rows,
               count(*) FILTER (outcome = 'conflicting') AS conflicting_rows,
               count(*) FILTER (outcome = 'duplicate') AS duplicate_rows,
               count(*) FILTER (outcome = 'orphan') AS orphan_rows,
               count(*) FILTER (outcome = 'loaded') AS loaded_rows
        FROM delivery LEFT JOIN judged_{table.name} USING (export_name) GROUP BY ALL"""
    for table in TABLES
)
