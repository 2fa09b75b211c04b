"""Data quality reports for the loaded tables: failing rows, counts for ten checks, and control totals.

Each check counts exactly the rows in its row-level report, so failures can always be traced.
Equal timestamps pass, and a row with several violations counts once per check.
"""

from collections.abc import Callable, Collection, Iterator
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from tillbook import schema
from tillbook.frames import explode_rows, combine_single_rows, union_all
from tillbook.functions.arithmetic import cast_money, zero_if_null
from tillbook.functions.dates import seconds_between
from tillbook.functions.parsing import is_null_token
from tillbook.functions.rules import any_of, false_if_null, is_blank, is_out_of_range
from tillbook.joins import salted_join, join_totals
from tillbook.operators.star import aggregate_refunds
from tillbook.schema import FieldKind, Table
from tillbook.sources.tables import Tables


class Check(Enum):
    """The ten data quality checks. Values are the display names used in the report."""

    ORDER_LINKS = "Orders: missing session/product or inconsistent user"
    ITEM_LINKS = "Items: missing order/product"
    PAGEVIEW_LINKS = "Pageviews: missing session or pageview before session"
    ORDER_BEFORE_SESSION = "Orders: created before their session"
    REFUND_LINKS = "Refunds: missing item/order, mismatched order or invalid date"
    OVER_REFUND = "Items: total refund exceeds item price"
    ORDER_ROLLUP = "Orders: item count/revenue/cost mismatch or invalid primary item"
    NEGATIVE_AMOUNTS = "Orders/items/refunds: negative amounts or invalid quantity"
    NULL_TOKENS = "Sessions: unnormalized missing marketing fields"
    BLANK_TEXT = "Products/pageviews/sessions: empty descriptive fields"


def _join_parent(
    df: DataFrame, foreign_key: str, parent: DataFrame, prefix: str
) -> DataFrame:
    """Left-join a parent table. Its key becomes ``<prefix>_key``, other columns ``<prefix>_<name>``."""
    aliases = [
        f"{prefix}_key",
        *(f"{prefix}_{column}" for column in parent.columns[1:]),
    ]
    return df.join(parent.toDF(*aliases), col(foreign_key) == col(aliases[0]), "left")


def _with_issue_flags(df: DataFrame, **flags: Column) -> DataFrame:
    """Add a ``flags`` struct of non-null booleans and ``has_issue``, true if any flag is set."""
    flag_cols = [
        false_if_null(condition).alias(name) for name, condition in flags.items()
    ]
    return df.withColumns(
        {
            "flags": struct(*flag_cols),
            "has_issue": false_if_null(any_of(flags.values())),
        }
    )


def _flag_orders(
    orders: DataFrame, sessions: DataFrame, products: DataFrame
) -> DataFrame:
    joined = _join_parent(orders, "website_session_id", sessions, "session")
    return _with_issue_flags(
        _join_parent(joined, "primary_product_id", products, "product"),
        missing_session=isnull("session_key"),
        missing_product=isnull("product_key"),
        user_mismatch=col("user_id") != col("session_user_id"),
        before_session=col("created_at") < col("session_created_at"),
    )


def order_integrity_issues(
    orders: DataFrame, sessions: DataFrame, products: DataFrame
) -> DataFrame:
    """Return orders whose session or product is missing, or that are inconsistent with their session."""
    issues = _flag_orders(orders, sessions, products).filter("has_issue")
    return issues.select("order_id", "flags.*")


def _flag_items(
    items: DataFrame, orders: DataFrame, products: DataFrame, refunds: DataFrame
) -> DataFrame:
    items_with_refunds = items.join(
        aggregate_refunds(refunds, "order_item_id"), "order_item_id", "left"
    )
    joined = _join_parent(items_with_refunds, "order_id", orders, "order")
    return _with_issue_flags(
        _join_parent(joined, "product_id", products, "product"),
        missing_order=isnull("order_key"),
        missing_product=isnull("product_key"),
        over_refunded=col("refunded_usd") > col("price_usd"),
    )


def item_issues(
    items: DataFrame, orders: DataFrame, products: DataFrame, refunds: DataFrame
) -> DataFrame:
    """Return items whose order or product is missing, or whose total refunds exceed their price."""
    issues = _flag_items(items, orders, products, refunds).filter("has_issue")
    refunded_amount = cast_money("refunded_usd").alias("refunded_usd")
    return issues.select("order_item_id", "price_usd", refunded_amount, "flags.*")


def _flag_pageviews(pageviews: DataFrame, sessions: DataFrame) -> DataFrame:
    session_starts = sessions.select(
        "website_session_id", col("created_at").alias("started_at")
    )
    return _with_issue_flags(
        salted_join(
            pageviews, session_starts, "website_session_id", "left", narrow=True
        ),
        missing_session=isnull("started_at"),
        before_session=col("created_at") < col("started_at"),
    )


def pageview_integrity_issues(pageviews: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return pageviews that have no session or precede its start, with the difference in seconds."""
    issue = when(col("flags.missing_session"), "missing_session").otherwise(
        "before_session"
    )
    seconds_early = seconds_between(col("created_at"), col("started_at")).alias(
        "seconds_early"
    )
    issues = _flag_pageviews(pageviews, sessions).filter("has_issue")
    return issues.select(
        "website_pageview_id", "website_session_id", issue.alias("issue"), seconds_early
    )


def _flag_refunds(refunds: DataFrame, items: DataFrame, orders: DataFrame) -> DataFrame:
    joined = _join_parent(refunds, "order_item_id", items, "item")
    return _with_issue_flags(
        _join_parent(joined, "order_id", orders, "order"),
        missing_item=isnull("item_key"),
        missing_order=isnull("order_key"),
        order_mismatch=col("order_id") != col("item_order_id"),
        before_item=col("created_at") < col("item_created_at"),
    )


def refund_integrity_issues(
    refunds: DataFrame, items: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return refunds whose item or order is missing, or that are inconsistent with their item."""
    issues = _flag_refunds(refunds, items, orders).filter("has_issue")
    return issues.select("order_item_refund_id", "flags.*")


def order_rollup_mismatches(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return orders that do not reconcile with their items on count, price, cost or primary item.

    An order must have exactly one primary item, matching its primary product. Each gap column is
    the order's value minus the total of its items.
    """
    is_primary = col("is_primary_item")
    item_totals = items.groupBy("order_id").agg(
        count("*").alias("items"),
        count_if(is_primary).alias("primaries"),
        F.sum("price_usd").alias("item_prices"),
        F.sum("cogs_usd").alias("item_costs"),
        F.max(when(is_primary, col("product_id"))).alias("primary_sold"),
    )
    diffs = {
        "count_gap": col("items_purchased") - zero_if_null("items"),
        "price_gap_usd": cast_money(col("price_usd") - zero_if_null("item_prices")),
        "cogs_gap_usd": cast_money(col("cogs_usd") - zero_if_null("item_costs")),
    }
    has_mismatch = any_of(col(name) != 0 for name in diffs)
    return (
        join_totals(orders, item_totals, "order_id")
        .select(
            "order_id",
            zero_if_null("items").alias("item_count"),
            zero_if_null("primaries").alias("primary_count"),
            *[diff.alias(name) for name, diff in diffs.items()],
            false_if_null(col("primary_sold") != col("primary_product_id")).alias(
                "wrong_primary"
            ),
        )
        .filter(has_mismatch | (col("primary_count") != 1) | col("wrong_primary"))
    )


# Column-level checks, mapped to the issue label reported by value_issues.
_VALUE_ISSUES = {
    Check.NEGATIVE_AMOUNTS: "bad_amount",
    Check.NULL_TOKENS: "null_token",
    Check.BLANK_TEXT: "blank_text",
}


def _value_violations(table: Table) -> dict[Check, Column]:
    """Map each column-level check that applies to ``table`` to its failure condition."""
    violations = {
        Check.NEGATIVE_AMOUNTS: [
            is_out_of_range(field, col(field.name))
            for field in table.fields_of(FieldKind.QUANTITY, FieldKind.AMOUNT)
        ],
        Check.NULL_TOKENS: [
            is_null_token(col(field.name))
            for field in table.fields_of(FieldKind.MARKETING)
        ],
        Check.BLANK_TEXT: [
            is_blank(col(field.name)) for field in table.fields_of(FieldKind.TEXT)
        ],
    }
    return {
        check: any_of(conditions)
        for check, conditions in violations.items()
        if conditions
    }


def _explode_violations(
    df: DataFrame, table: Table, conditions: dict[str, Column]
) -> DataFrame:
    issue_names = array_compact(
        array(*[when(cond, name) for name, cond in conditions.items()])
    )
    violations = df.filter(any_of(conditions.values()))
    violations = violations.select(lit(table.name), table.key, explode(issue_names))
    return violations.toDF("table_name", "row_id", "issue")


def value_issues(tables: Tables) -> DataFrame:
    """Return rows from any table with an invalid amount or quantity, a null token or blank text."""

    def find_issues(table: Table) -> DataFrame:
        conditions = {
            _VALUE_ISSUES[check]: cond
            for check, cond in _value_violations(table).items()
        }
        return _explode_violations(tables[table], table, conditions)

    return union_all(map(find_issues, schema.TABLES))


# One pass per table: (table, function that joins and flags its rows, SQL failure condition per check).
_CHECK_PASSES: list[
    tuple[Table, Callable[[DataFrame, Tables], DataFrame], dict[Check, str]]
] = [
    (schema.PRODUCTS, lambda df, tables: df, {}),
    (schema.SESSIONS, lambda df, tables: df, {}),
    (
        schema.PAGEVIEWS,
        lambda df, tables: _flag_pageviews(df, tables.sessions),
        {Check.PAGEVIEW_LINKS: "has_issue"},
    ),
    (
        schema.ORDERS,
        lambda df, tables: _flag_orders(df, tables.sessions, tables.products),
        {
            Check.ORDER_LINKS: (
                "flags.missing_session OR flags.missing_product OR flags.user_mismatch"
            ),
            Check.ORDER_BEFORE_SESSION: "flags.before_session",
        },
    ),
    (
        schema.ITEMS,
        lambda df, tables: _flag_items(
            df, tables.orders, tables.products, tables.refunds
        ),
        {
            Check.ITEM_LINKS: "flags.missing_order OR flags.missing_product",
            Check.OVER_REFUND: "flags.over_refunded",
        },
    ),
    (
        schema.REFUNDS,
        lambda df, tables: _flag_refunds(df, tables.items, tables.orders),
        {Check.REFUND_LINKS: "has_issue"},
    ),
]


def _iter_check_conditions(
    tables: Tables, checks: Collection[Check]
) -> Iterator[tuple[Table, DataFrame, dict[Check, Column]]]:
    """Yield ``(table, df, failure conditions)`` for each pass that covers any of ``checks``.

    Column-level checks run in the same pass as the referential integrity checks, before the joins,
    so that only their boolean results are shuffled.
    """
    for table, add_flags, integrity_conditions in _CHECK_PASSES:
        value_flags = {
            check.name: cond for check, cond in _value_violations(table).items()
        }
        conditions = integrity_conditions | {Check[name]: name for name in value_flags}
        if selected := {
            check: expr(cond) for check, cond in conditions.items() if check in checks
        }:
            yield table, add_flags(
                tables[table].withColumns(value_flags), tables
            ), selected
    if Check.ORDER_ROLLUP in checks:
        mismatches = order_rollup_mismatches(tables.orders, tables.items)
        yield schema.ORDERS, mismatches, {Check.ORDER_ROLLUP: lit(True)}


def failed_rows(tables: Tables) -> DataFrame:
    """Return ``(table_name, row_id, check_name)`` for each row and each check it fails."""
    return union_all(
        _explode_violations(
            df, table, {check.value: cond for check, cond in conditions.items()}
        )
        for table, df, conditions in _iter_check_conditions(tables, Check)
    ).withColumnRenamed("issue", "check_name")


def quality_report(
    tables: Tables, checks: Collection[Check] = tuple(Check)
) -> DataFrame:
    """Return each check's ``issue_count`` and ``PASS`` or ``FAIL`` status, highest count first."""
    flags = union_all(
        df.select(
            *[cond.alias(check.name) for check, cond in conditions.items()]
        ).filter(any_of(col(check.name) for check in conditions))
        for _, df, conditions in _iter_check_conditions(tables, checks)
    )
    counts = [(check.value, count_if(check.name)) for check in checks]
    report = flags.agg(explode_rows(["check_name", "issue_count"], counts))
    status = when(col("issue_count") == 0, "PASS").otherwise("FAIL")
    return report.withColumn("status", status).orderBy(
        desc("issue_count"), "check_name"
    )


def table_totals(
    tables: Tables, selected_tables: Collection[Table] = schema.TABLES
) -> DataFrame:
    """Return each table's row count, latest timestamp and total price or refund amount."""
    return union_all(
        tables[table].agg(
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            F.max("created_at").alias("last_created_at"),
            cast_money(F.sum(table.control_amount or lit(None))).alias("amount_usd"),
        )
        for table in selected_tables
    )


def snapshot_reconciliation(tables: Tables) -> DataFrame:
    """Return row counts and three independent control totals to reconcile a load with its source.

    The result is a single row covering both valid and invalid records. Order and item revenue are
    both reported, but a difference between them is not flagged.
    """
    count_aliases = {
        schema.PRODUCTS: "product_rows",
        schema.SESSIONS: "session_rows",
        schema.PAGEVIEWS: "pageview_rows",
        schema.ORDERS: "order_rows",
        schema.ITEMS: "item_rows",
        schema.REFUNDS: "refund_rows",
    }
    sum_aliases = {
        schema.ORDERS: "order_revenue_usd",
        schema.ITEMS: "item_revenue_usd",
        schema.REFUNDS: "refunded_usd",
    }

    def summarize(table: Table) -> DataFrame:
        amounts = (
            [cast_money(F.sum(table.control_amount)).alias(sum_aliases[table])]
            if table in sum_aliases
            else []
        )
        return tables[table].agg(count("*").alias(count_aliases[table]), *amounts)

    return combine_single_rows(map(summarize, count_aliases)).select(
        *count_aliases.values(), *sum_aliases.values()
    )
