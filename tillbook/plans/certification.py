"""Quarantine the rows that failed the quality gate and publish the rest.

A sale consists of an order, its items and the refunds for those items. It is kept or quarantined as
a unit, because a partial sale would fail the checks again. Output layout::

    <target>            the six tables of kept rows, each with a ``quarantined_<table>``
    <target>/quality    the quality report on the kept rows
    <target>/star       their dimensions and facts, if the quality checks pass
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_if,
    isnull,
    lit,
    sort_array,
    when,
)

from tillbook.frames import union_all
from tillbook.functions.arithmetic import cast_money, zero_if_null
from tillbook.functions.parsing import normalize_null_tokens
from tillbook.joins import salted_join
from tillbook.operators.quality import failed_rows
from tillbook.plans.gate import run_quality_gate
from tillbook.plans.quarantine import quarantine_table_name
from tillbook.plans.star_schema import publish_star
from tillbook.schema import (
    ITEMS,
    ORDERS,
    PAGEVIEWS,
    PRODUCTS,
    REFUNDS,
    SESSIONS,
    TABLES,
    FieldKind,
    Table,
)
from tillbook.sources.scratch import materialize, work_folder
from tillbook.sources.store import Store, publish
from tillbook.sources.tables import Tables, open_tables


def _replace_null_tokens(tables: Tables) -> Tables:
    def normalize_table(table: Table) -> DataFrame:
        columns = [field.name for field in table.fields_of(FieldKind.MARKETING)]
        return tables[table].withColumns(
            {c: normalize_null_tokens(col(c)) for c in columns}
        )

    return Tables(normalize_table)


def _filter_by_ids(df: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    return salted_join(df, ids.toDF(column), column, "left_semi")


def _find_dependent_rows(
    tables: Tables, failures: DataFrame, scratch_path: str
) -> Iterator[DataFrame]:
    """Yield ``(table_name, row_id, reason)`` DataFrames for rows of failed sales and sessions."""

    def get_failed_ids(table: Table) -> DataFrame:
        return failures.filter(col("table_name") == table.name).select("row_id")

    failed_refund_item_ids = _filter_by_ids(
        tables.refunds, REFUNDS.key, get_failed_ids(REFUNDS)
    ).select(ITEMS.key)
    affected_dfs = [
        get_failed_ids(ORDERS).toDF(ORDERS.key),
        _filter_by_ids(tables.orders, SESSIONS.key, get_failed_ids(SESSIONS)),
        _filter_by_ids(tables.orders, "primary_product_id", get_failed_ids(PRODUCTS)),
        _filter_by_ids(tables.items, PRODUCTS.key, get_failed_ids(PRODUCTS)),
        _filter_by_ids(
            tables.items, ITEMS.key, get_failed_ids(ITEMS).union(failed_refund_item_ids)
        ),
    ]
    order_ids = union_all(df.select(ORDERS.key) for df in affected_dfs).distinct()
    order_ids = materialize(order_ids, f"{scratch_path}/sales")
    item_ids = _filter_by_ids(tables.items, ORDERS.key, order_ids).select(ITEMS.key)
    item_ids = materialize(item_ids, f"{scratch_path}/items")
    for table, df, reason in [
        (
            PAGEVIEWS,
            _filter_by_ids(tables.pageviews, SESSIONS.key, get_failed_ids(SESSIONS)),
            "session",
        ),
        (ORDERS, order_ids, "sale"),
        (ITEMS, item_ids, "sale"),
        (REFUNDS, _filter_by_ids(tables.refunds, ITEMS.key, item_ids), "sale"),
    ]:
        columns = lit(table.name), table.key, lit(f"Its {reason} was set aside")
        yield df.select(*columns).toDF("table_name", "row_id", "reason")


def _find_rows_to_quarantine(tables: Tables, scratch_path: str) -> DataFrame:
    """Return one ``(table_name, row_id, offends, reason)`` record per row to quarantine."""
    failures = materialize(failed_rows(tables), f"{scratch_path}/offenders")
    failed_checks = array_join(sort_array(collect_set("check_name")), "; ")
    has_failed_checks = count("check_name") > 0
    reason = (
        when(has_failed_checks, failed_checks)
        .otherwise(F.max("reason"))
        .alias("reason")
    )
    flagged_rows = union_all(
        [failures, *_find_dependent_rows(tables, failures, scratch_path)]
    )
    deduplicated = flagged_rows.groupBy("table_name", "row_id").agg(
        has_failed_checks.alias("offends"), reason
    )
    return materialize(deduplicated, f"{scratch_path}/withheld")


def certify(
    spark: SparkSession, tables: Tables, target: str, database: str | None = None
) -> Store:
    """Quarantine failed and dependent rows, then validate the rest and publish their star schema.

    Missing-value tokens are converted to null first. The input tables are not modified.
    """
    tables, results = _replace_null_tokens(tables), {}
    with work_folder(spark, "certification") as scratch:
        quarantined = _find_rows_to_quarantine(tables, scratch.path)
        for table in TABLES:
            quarantined_keys = quarantined.filter(col("table_name") == table.name).drop(
                "table_name"
            )
            quarantined_keys = quarantined_keys.withColumnRenamed("row_id", table.key)
            results[table.name] = tables[table].join(
                quarantined_keys, table.key, "left_anti"
            )
            results[quarantine_table_name(table)] = tables[table].join(
                quarantined_keys, table.key
            )
        store = publish(spark, target, results)
    clean_tables = open_tables(spark, target)
    run_quality_gate(spark, clean_tables, f"{target}/quality")
    publish_star(spark, clean_tables, f"{target}/star", database)
    return store


def quarantine_summary(store: Store) -> DataFrame:
    """Return failed, dependent and kept row counts per table, with kept and quarantined amounts."""

    def summarize_table(table: Table) -> DataFrame:
        is_kept = isnull("offends")
        amount = col(table.control_amount or table.key)
        amounts = [
            cast_money(
                zero_if_null(F.sum(when(condition, amount)))
                if table.control_amount
                else lit(None)
            )
            for condition in (is_kept, ~is_kept)
        ]
        return union_all(
            map(store.read, [table.name, quarantine_table_name(table)])
        ).agg(
            lit(table.name).alias("table_name"),
            count_if("offends").alias("offending_rows"),
            count_if(~col("offends")).alias("dependent_rows"),
            count_if(is_kept).alias("kept_rows"),
            amounts[0].alias("kept_amount_usd"),
            amounts[1].alias("set_aside_amount_usd"),
        )

    return union_all(map(summarize_table, TABLES))
