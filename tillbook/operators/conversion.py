"""Cast raw text rows to typed rows and flag those that violate the schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnotnull, isnull, lit

from tillbook.frames import explode_rows, union_all
from tillbook.functions.parsing import is_missing, parse_field
from tillbook.functions.rules import any_of, false_if_null, is_out_of_range, is_too_long
from tillbook.schema import (
    EXPORT_NAME_COLUMN,
    CORRUPT_RECORD_COLUMN,
    TABLES,
    FieldKind,
    Table,
)
from tillbook.sources.tables import Tables


def _is_valid(table: Table) -> Column:
    """Return whether a typed row satisfies its table's required, range and length rules."""
    violations = [isnull(field.name) for field in table.fields if field.is_required]
    violations += [
        is_out_of_range(field, col(field.name))
        for field in table.fields_of(FieldKind.QUANTITY, FieldKind.AMOUNT)
    ]
    violations += [
        is_too_long(field, col(field.name))
        for field in table.fields
        if field.max_length
    ]
    return ~false_if_null(any_of(violations))


def cast_to_schema(raw_df: DataFrame, table: Table) -> DataFrame:
    """Cast each raw row to the table's schema and add ``is_valid``; extra columns pass through.

    A missing or malformed field becomes null. A row is valid if its source record has the expected
    number of fields and it satisfies every column rule. Key constraints are not checked here.
    """
    passthrough_columns = [name for name in raw_df.columns if name not in table.columns]
    typed_df = raw_df.select(
        *passthrough_columns, *[parse_field(f).alias(f.name) for f in table.fields]
    )
    is_valid = _is_valid(table)
    if CORRUPT_RECORD_COLUMN in passthrough_columns:
        is_valid &= isnull(CORRUPT_RECORD_COLUMN)
    return typed_df.withColumn("is_valid", is_valid).drop(CORRUPT_RECORD_COLUMN)


def _malformed_values(raw_df: DataFrame, table: Table) -> DataFrame:
    fields = [field for field in table.fields if not field.is_text]
    parse_results = [
        (field.name, col(field.name), parse_field(field).isNull()) for field in fields
    ]
    return (
        raw_df.select(
            EXPORT_NAME_COLUMN,
            explode_rows(["column_name", "raw_value", "unparsed"], parse_results),
        )
        .filter(col("unparsed") & ~is_missing(col("raw_value")))
        .withColumn("table_name", lit(table.name))
    )


def malformed_fields(raw: Tables) -> DataFrame:
    """Return each distinct raw value that fails to parse, with its row count."""
    return (
        union_all(_malformed_values(raw[table], table) for table in TABLES)
        .groupBy(EXPORT_NAME_COLUMN, "table_name", "column_name", "raw_value")
        .agg(count("*").alias("row_count"))
    )


def malformed_records(raw: Tables) -> DataFrame:
    """Count occurrences of each distinct CSV record with a wrong field count or unclosed quote."""
    # Spark disallows reading only the corrupt record column, so also group by the first field.
    columns = [EXPORT_NAME_COLUMN, "table_name", "first_field", CORRUPT_RECORD_COLUMN]
    records = union_all(
        raw[table]
        .select(EXPORT_NAME_COLUMN, lit(table.name), table.key, CORRUPT_RECORD_COLUMN)
        .toDF(*columns)
        for table in TABLES
    )
    corrupt_records = records.filter(isnotnull(CORRUPT_RECORD_COLUMN))
    return corrupt_records.groupBy(*columns).agg(count("*").alias("row_count"))
