"""Filtering and grouping the star schema the way a BI model does.

Filters propagate from a dimension to its related fact tables, never from one fact to another:

===========  ==============  ==================  ===============  ================
filter       fact_orders     fact_order_items    fact_refunds     fact_sessions
===========  ==============  ==================  ===============  ================
date         ``order_date``  ``order_date``      ``refund_date``  ``session_date``
product      no              ``product_id``      ``product_id``   no
user         ``user_id``     ``user_id``         ``user_id``      ``user_id``
marketing    no              no                  no               own columns
===========  ==============  ==================  ===============  ================

A condition is a ``Column`` or SQL expression string over the columns of its dimension.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, lit, struct

from tillbook.frames import grand_total, combine_single_rows, union_all
from tillbook.functions.dates import (
    ALL_GRAINS,
    calendar_attributes,
    explode_date_range,
    year_month,
)
from tillbook.functions.labels import item_labels, session_labels
from tillbook.functions.measures import key_measures
from tillbook.joins import prune_by_id_ranges, splittable
from tillbook.operators import totals
from tillbook.operators.star import DATE_KEYS, Star

Condition = Column | str

_FACT_AGGREGATORS = {
    "fact_orders": totals.order_totals,
    "fact_order_items": totals.item_totals,
    "fact_refunds": totals.refund_totals,
    "fact_sessions": totals.session_totals,
}
_ALL_FACTS = tuple(_FACT_AGGREGATORS)
_PRODUCT_FACTS = ("fact_order_items", "fact_refunds")

_DATE_ATTRIBUTES = (
    "calendar_date",
    "calendar_year",
    "month_number",
    "quarter_number",
    "year_month",
    "year_month_sort",
)
_PRODUCT_ATTRIBUTES = ("product_name", "product_created_at")
_USER_ATTRIBUTES = ("first_observed_session_at",)
_SESSION_LABELS = ("visitor_type", "traffic_source", "campaign")
_SESSION_COLUMNS = (
    "utm_source",
    "utm_campaign",
    "utm_content",
    "device_type",
    "http_referer",
    "is_repeat_session",
    "landing_page",
)

# The attributes that measures can be grouped by, mapped to their related fact tables.
_FACTS_BY_ATTRIBUTE = {
    **dict.fromkeys(_DATE_ATTRIBUTES, _ALL_FACTS),
    **dict.fromkeys(("product_id", *_PRODUCT_ATTRIBUTES), _PRODUCT_FACTS),
    **dict.fromkeys(("user_id", *_USER_ATTRIBUTES), _ALL_FACTS),
    **dict.fromkeys(_SESSION_LABELS + _SESSION_COLUMNS, ("fact_sessions",)),
    "item_type": ("fact_order_items",),
}


def _filter_by_attributes(
    df: DataFrame, attributes: dict[str, Column], condition: Condition
) -> DataFrame:
    return df.withColumns(attributes).filter(condition).select(*df.columns)


def _filter_by_dimension(
    star: Star,
    dimension: str,
    join_key: str,
    facts: Iterable[str],
    condition: Condition,
) -> Star:
    filtered_dim = star[dimension].filter(condition)
    keys = splittable(filtered_dim.select(join_key))
    filtered_facts = {
        fact: splittable(star[fact].join(keys, join_key, "left_semi")) for fact in facts
    }
    filtered_facts = {
        fact: df.select(*star[fact].columns) for fact, df in filtered_facts.items()
    }
    return star.replace(**{dimension: filtered_dim}, **filtered_facts)


def slice_by_date(star: Star, condition: Condition) -> Star:
    """Filter to the dates matching ``condition``, using each fact table's own date column.

    Calendar columns are derived from the date alone, so no join is needed. Stored facts also get a
    min/max date filter, which enables file skipping for any form of condition. A session fact that
    is not yet materialized is pruned by session ID ranges instead. Those are pushed down to the
    pageviews and orders, which belong to a session regardless of their own date.
    """
    selected_dates = star.dim_date.filter(condition)
    facts = {
        fact: _filter_by_attributes(
            star[fact], calendar_attributes(DATE_KEYS[fact]), condition
        )
        for fact in _ALL_FACTS
    }
    if star.is_stored:
        bounds = selected_dates.agg(
            F.min("calendar_date"), F.max("calendar_date")
        ).first()
        for fact, df in facts.items():
            facts[fact] = df.filter(col(DATE_KEYS[fact]).between(*bounds))
    else:
        sessions = facts["fact_sessions"]
        facts["fact_sessions"] = prune_by_id_ranges(
            sessions, sessions, "website_session_id"
        )
    return star.replace(dim_date=selected_dates, **facts)


def slice_by_product(star: Star, condition: Condition) -> Star:
    """Filter items and refunds to the matching products. Orders and sessions are unaffected."""
    return _filter_by_dimension(
        star, "dim_product", "product_id", _PRODUCT_FACTS, condition
    )


def slice_by_user(star: Star, condition: Condition) -> Star:
    """Filter orders, items, refunds and sessions to the matching users."""
    return _filter_by_dimension(star, "dim_user", "user_id", _ALL_FACTS, condition)


def slice_by_marketing(star: Star, condition: Condition) -> Star:
    """Filter sessions by their columns or labels. Orders, items and refunds are unaffected."""
    return star.replace(
        fact_sessions=_filter_by_attributes(
            star.fact_sessions, session_labels(), condition
        )
    )


def slice_star(
    star: Star,
    *,
    date: Condition | None = None,
    product: Condition | None = None,
    user: Condition | None = None,
    marketing: Condition | None = None,
) -> Star:
    """Apply any combination of the four filters."""
    for slicer, condition in (
        (slice_by_date, date),
        (slice_by_product, product),
        (slice_by_user, user),
        (slice_by_marketing, marketing),
    ):
        if condition is not None:
            star = slicer(star, condition)
    return star


def _with_attributes(star: Star, fact: str, attributes: Sequence[str]) -> DataFrame:
    """Return a fact table with any missing ``attributes`` derived or joined from its dimensions."""
    df = star[fact]
    missing = set(attributes) - set(df.columns)
    if missing.intersection(_DATE_ATTRIBUTES):
        df = df.withColumns(calendar_attributes(DATE_KEYS[fact]))
    if missing.intersection(_SESSION_LABELS):
        df = df.withColumns(session_labels())
    if "item_type" in missing:
        df = df.withColumns(item_labels())
    if missing.intersection(_PRODUCT_ATTRIBUTES):
        df = splittable(df.join(star.dim_product, "product_id", "left"))
    if missing.intersection(_USER_ATTRIBUTES):
        df = splittable(df.join(splittable(star.dim_user), "user_id", "left"))
    return df


def _join_coarser_totals(
    df: DataFrame, coarser_totals: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left-join ``coarser_totals`` to ``df`` using null-safe equality on ``join_keys``."""
    values = struct(
        *[name for name in coarser_totals.columns if name not in join_keys]
    ).alias("values")
    if not join_keys:
        return df.withColumn("values", coarser_totals.select(values).scalar()).select(
            *df.columns, "values.*"
        )
    # Null fields compare equal inside structs, so joining on a struct is null-safe.
    key_struct = struct(*join_keys).alias("group")
    joined = df.select("*", key_struct).join(
        coarser_totals.select(key_struct, values), "group", "left"
    )
    return joined.select(*df.columns, "values.*")


def star_totals(
    star: Star, group_by: Sequence[str], members: DataFrame | None = None
) -> DataFrame:
    """Aggregate each of the four fact tables separately, then combine them into one row per group."""
    unknown = set(group_by) - set(_FACTS_BY_ATTRIBUTE)
    if unknown:
        raise ValueError(
            f"Cannot group by {sorted(unknown)}; choose from {sorted(_FACTS_BY_ATTRIBUTE)}"
        )
    totals_by_grain = defaultdict(list)
    for fact, aggregate in _FACT_AGGREGATORS.items():
        group_keys = tuple(
            attribute
            for attribute in group_by
            if fact in _FACTS_BY_ATTRIBUTE[attribute]
        )
        totals_by_grain[group_keys].append(
            aggregate(_with_attributes(star, fact, group_keys), *group_keys)
        )
    finest_totals = totals_by_grain.pop(tuple(group_by), None)
    if finest_totals is None:
        raise ValueError(f"No fact is related to all of {list(group_by)}")
    if members is not None:
        finest_totals.append(members.select(*group_by))
    result = totals.roll_up(union_all(finest_totals), *group_by)
    for group_keys, coarser_totals in totals_by_grain.items():
        result = _join_coarser_totals(
            result, totals.roll_up(union_all(coarser_totals), *group_keys), group_keys
        )
    return result


def evaluate(
    star: Star,
    group_by: Sequence[str] = (),
    members: DataFrame | None = None,
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Compute measures grouped by any dimension columns, labels or marketing columns.

    ``measures`` come from :mod:`tillbook.functions.measures` and default to the ten key measures.
    A fact table unrelated to an attribute repeats its total across that attribute's values.
    Groups without any activity appear only if they are listed in ``members``.
    """
    return star_totals(star, group_by, members).select(
        *group_by, *(measures or key_measures())
    )


def calendar_measures(star: Star, grains: Sequence[str] = ALL_GRAINS) -> DataFrame:
    """Return the key measures for every calendar period, including periods with no activity."""
    daily_totals = star_totals(star, ["calendar_date"], members=star.dim_date)
    period_totals = totals.roll_up_by_period(daily_totals, "calendar_date", grains)
    return period_totals.select("grain", "period_start", *key_measures())


def monthly_measures(star: Star, first_day: date, last_day: date) -> DataFrame:
    """Return the key measures from ``first_day`` to ``last_day``, one row per month the range overlaps."""
    if first_day > last_day:
        raise ValueError(f"The first day {first_day} is after the last day {last_day}")
    sliced = slice_by_date(star, col("calendar_date").between(first_day, last_day))
    days = star.dim_date.sparkSession.range(1).select(
        explode_date_range(lit(first_day), lit(last_day))
    )
    months = days.select(year_month("calendar_date").alias("year_month"))
    return evaluate(sliced, ["year_month"], members=months)


def product_month_measures(star: Star) -> DataFrame:
    """Return the key measures for every product and calendar month, including those with no sales."""
    months = grand_total(star.dim_date, collect_set("year_month")).alias("months")
    members = star.dim_product.select("product_id", months)
    members = members.withColumn("year_month", explode("months"))
    product_names = star.dim_product.select("product_id", "product_name")
    return product_names.join(
        evaluate(star, ["product_id", "year_month"], members), "product_id"
    )


def product_measures(star: Star, condition: Condition) -> DataFrame:
    """Return a single row with the product count and key measures after filtering by ``condition``."""
    sliced = slice_by_product(star, condition)
    product_count = sliced.dim_product.agg(count("*").alias("selected_products"))
    return combine_single_rows([product_count, evaluate(sliced)])


def user_measures(star: Star, condition: Condition) -> DataFrame:
    """Return the key measures for each user matching ``condition``.

    This is equivalent to grouping :func:`slice_by_user` by user, but filters one row per user
    instead of shuffling four full fact tables.
    """
    return evaluate(star, ["user_id"]).join(
        star.dim_user.filter(condition), "user_id", "left_semi"
    )
