"""Key constraint and column rule validation, run in Spark because Parquet enforces neither.

All exports are validated in one pass, each against its own keys only. Keys are compared as parsed
values and are partially aggregated before the shuffle, so heavily duplicated keys are cheap.
"""

from collections.abc import Callable, Collection, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_if, isnull, lit, when

from tillbook.frames import explode_rows, union_all
from tillbook.functions.arithmetic import zero_if_null
from tillbook.functions.parsing import is_missing, parse_field, parse_id
from tillbook.functions.rules import is_out_of_range, is_too_long
from tillbook.joins import splittable
from tillbook.schema import (
    EXPORT_NAME_COLUMN,
    TABLES,
    TABLES_BY_NAME,
    Field,
    FieldKind,
    Table,
)
from tillbook.sources.tables import Tables

COLUMN_RULES = ("required", "range", "length")


def export_names(raw: Tables) -> DataFrame:
    """Return the distinct names of the exports that have a row in any table."""
    return union_all(
        raw[table].select(EXPORT_NAME_COLUMN) for table in TABLES
    ).distinct()


def _fill_missing_counts(
    raw: Tables,
    counts: DataFrame,
    label_columns: Sequence[str],
    labels: Sequence[tuple],
) -> DataFrame:
    """Return ``counts`` with one row per export and label, filling missing counts with zero."""
    keys = [EXPORT_NAME_COLUMN, *label_columns]
    expected = export_names(raw).select(
        EXPORT_NAME_COLUMN, explode_rows(label_columns, labels)
    )
    sums = [
        zero_if_null(F.sum(name)).alias(name)
        for name in counts.columns
        if name not in keys
    ]
    return union_all([counts, expected]).groupBy(*keys).agg(*sums)


def _ids(raw_df: DataFrame, column: str) -> DataFrame:
    """Parse ``column`` as ``id``. Nulls stay: counts skip them and a filter would parse twice."""
    return raw_df.select(EXPORT_NAME_COLUMN, parse_id(col(column)).alias("id"))


def validate_primary_keys(raw: Tables) -> DataFrame:
    """Count duplicate keys, and the rows in excess of one per key, for each export and table."""
    keys = union_all(
        _ids(raw[table], table.key).withColumn("table_name", lit(table.name))
        for table in TABLES
    )
    duplicates = (
        keys.groupBy(EXPORT_NAME_COLUMN, "table_name", "id")
        .agg((count("id") - 1).alias("surplus"))
        .filter("surplus > 0")
        .groupBy(EXPORT_NAME_COLUMN, "table_name")
        .agg(
            count("*").alias("violation_count"), F.sum("surplus").alias("surplus_rows")
        )
    )
    return _fill_missing_counts(
        raw, duplicates, ["table_name"], [(table.name,) for table in TABLES]
    )


def validate_foreign_keys(raw: Tables) -> DataFrame:
    """Count orphan rows and distinct missing parent keys for each export and foreign key."""
    foreign_keys = [(table, field) for table in TABLES for field in table.foreign_keys]

    def find_orphans(table: Table, field: Field) -> DataFrame:
        parent = TABLES_BY_NAME[field.parent]
        per_id = _ids(raw[table], field.name).groupBy(EXPORT_NAME_COLUMN, "id")
        children = per_id.agg(count("id").alias("violation_count")).filter(
            "violation_count > 0"
        )
        parents = _ids(raw[parent], parent.key).distinct()
        return children.join(parents, [EXPORT_NAME_COLUMN, "id"], "left_anti").select(
            EXPORT_NAME_COLUMN,
            lit(table.name).alias("table_name"),
            lit(field.name).alias("column_name"),
            "violation_count",
            lit(1).alias("missing_keys"),
        )

    labels = [(table.name, field.name) for table, field in foreign_keys]
    orphans = union_all(find_orphans(table, field) for table, field in foreign_keys)
    return _fill_missing_counts(raw, orphans, ["table_name", "column_name"], labels)


def _rule_violations(field: Field) -> Iterator[tuple[str, Column]]:
    """Yield the name and violation condition of each rule that applies to a raw field."""
    if field.is_required:
        yield "required", is_missing(col(field.name))
    if field.kind in (FieldKind.QUANTITY, FieldKind.AMOUNT):
        yield "range", is_out_of_range(field, parse_field(field))
    if field.max_length:
        yield "length", is_too_long(field, parse_field(field))


def validate_column_rules(
    raw: Tables, rules: Collection[str] = COLUMN_RULES
) -> DataFrame:
    """Count the violating rows for each export, column and rule. Each table is scanned once.

    ``required`` rejects null and empty fields, ``range`` rejects quantities below 1 and negative
    amounts, and ``length`` rejects text longer than the column's limit.
    """
    label_columns = ["table_name", "column_name", "rule"]
    labels, counts = [], []
    for table in TABLES:
        rows = [
            (table.name, field.name, rule, count_if(is_violation))
            for field in table.fields
            for rule, is_violation in _rule_violations(field)
            if rule in rules
        ]
        if rows:
            labels += [row[:-1] for row in rows]
            per_rule = explode_rows([*label_columns, "violation_count"], rows)
            counts.append(raw[table].groupBy(EXPORT_NAME_COLUMN).agg(per_rule))
    return _fill_missing_counts(raw, union_all(counts), label_columns, labels)


def with_orphan_flag(
    df: DataFrame, table: Table, get_parent_rows: Callable[[Table], DataFrame]
) -> DataFrame:
    """Add ``is_orphan`` to typed rows. ``get_parent_rows`` must return one row per parent key."""
    df = df.withColumn("is_orphan", lit(False))
    for field in table.foreign_keys:
        parent = TABLES_BY_NAME[field.parent]
        parent_keys = get_parent_rows(parent).select(
            EXPORT_NAME_COLUMN,
            col(parent.key).alias(field.name),
            lit(True).alias("has_parent"),
        )
        df = (
            df.join(splittable(parent_keys), [EXPORT_NAME_COLUMN, field.name], "left")
            .withColumn("is_orphan", col("is_orphan") | isnull("has_parent"))
            .drop("has_parent")
        )
    return df


def count_bad_rows(typed: Tables) -> DataFrame:
    """Count staged rows, and those a strict load rejects, for each export and non-empty table.

    ``typed`` contains converted rows. A row is bad if it is invalid, has a duplicate key or
    references a parent key that no row in its export has, good or bad. Each row is counted once.
    """

    def get_parent_keys(parent: Table) -> DataFrame:
        return typed[parent].select(EXPORT_NAME_COLUMN, parent.key).distinct()

    def count_good_rows(table: Table) -> DataFrame:
        fk_columns = [field.name for field in table.foreign_keys]
        # All rows with a duplicate key are bad anyway, so foreign keys only matter for unique rows.
        is_unique_and_valid = (count("*") == 1) & bool_and("is_valid")
        counts = [
            count("*").alias("rows"),
            is_unique_and_valid.cast("long").alias("sound_rows"),
        ]
        groups = typed[table].groupBy(EXPORT_NAME_COLUMN, table.key)
        groups = groups.agg(*counts, *[F.min(name).alias(name) for name in fk_columns])
        if len(fk_columns) == 1:
            # Rows with the same parent have the same orphan status, so aggregate before the join.
            sums = [F.sum(name).alias(name) for name in ("rows", "sound_rows")]
            groups = groups.groupBy(EXPORT_NAME_COLUMN, *fk_columns).agg(*sums)
        good_rows = when(col("is_orphan"), 0).otherwise(col("sound_rows"))
        return with_orphan_flag(groups, table, get_parent_keys).select(
            EXPORT_NAME_COLUMN,
            lit(table.name).alias("table_name"),
            "rows",
            good_rows.alias("good_rows"),
        )

    return (
        union_all(map(count_good_rows, TABLES))
        .groupBy(EXPORT_NAME_COLUMN, "table_name")
        .agg(
            F.sum("rows").alias("staged_rows"),
            (F.sum("rows") - F.sum("good_rows")).alias("bad_rows"),
        )
    )
