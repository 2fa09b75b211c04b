"""Clickstream analysis of each session's pageviews, ordered by pageview id.

A single kiosk or crawler session can account for a large share of all pageviews, so no step sorts
or collects a whole session. Sessions are split into blocks by id range. Each block is reduced to a
fixed-size summary, and adjacent summaries are merged hierarchically until one remains per session.
Pageview ids are unique, so the width of a block bounds its row count.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    isnotnull,
    isnull,
    lead,
    lit,
    max_by,
    min_by,
    octet_length,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
)

from tillbook.frames import explode_rows, union_all
from tillbook.functions.arithmetic import zero_if_null, ratio
from tillbook.functions.dates import seconds_between
from tillbook.functions.rules import any_of, false_if_null
from tillbook.joins import fits_broadcast, salted_join, splittable
from tillbook.operators.star import orders_per_session
from tillbook.sources.scratch import checkpoint, materialize

SESSION = "website_session_id"
VIEW = "website_pageview_id"

# Checkout funnel steps in order, as URL LIKE patterns.
CHECKOUT_STEPS = ("/product/%", "/basket", "/delivery", "/payment", "/confirmation")

# Limits each group to about a million pageviews or summaries.
_MAX_BLOCK_BITS = 20

_TRANSITIONS_PER_CHECKPOINT = 5


def _block_levels(pageviews: DataFrame) -> list[Column]:
    """Return an expression mapping ``position`` to its block id for each level below the session.

    One level covers a trillion consecutive ids; ids spread over 64 bits need three.
    """
    min_id, max_id = pageviews.agg(F.min(VIEW), F.max(VIEW)).first()
    bits = (max_id - min_id).bit_length() if min_id is not None else 0
    num_levels = max(2, ceil(bits / _MAX_BLOCK_BITS))
    return [shiftright("position", ceil(bits / num_levels))] * (num_levels - 1)


def _steps_from_min_max(pageviews: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Derive each session's ``furthest_step`` from the first and last view of each step.

    Nearly all visitors first see the steps in funnel order. The result is null only if a step was
    viewed both before and after the preceding step, which requires a search for the exact view.
    """
    view_ids = [when(col("pageview_url").like(pattern), col(VIEW)) for pattern in steps]
    first_ids = list(map(F.min, view_ids))
    last_ids = list(map(F.max, view_ids))
    furthest = when(first_ids[0].isNull(), 0)
    for step in range(1, len(steps)):
        prev_first_id = first_ids[step - 1]
        furthest = furthest.when(~false_if_null(last_ids[step] > prev_first_id), step)
        furthest = furthest.when(first_ids[step] <= prev_first_id, None)
    return pageviews.groupBy(SESSION).agg(
        furthest.otherwise(len(steps)).alias("furthest_step")
    )


def _steps_from_blocks(
    pageviews: DataFrame, steps: Sequence[str], levels: Sequence[Column]
) -> DataFrame:
    """Compute each session's ``furthest_step`` for any sequence of pageviews.

    Each block is summarised as a state transition array, mapping the funnel step on entry to the
    step on exit. Composing two such arrays gives the array for both blocks.
    """
    states = list(range(len(steps) + 1))
    increments = [
        col("pageview_url").like(pattern).cast("int") for pattern in steps
    ] + [lit(0)]
    next_states = array(
        *[increment + state for state, increment in zip(states, increments)]
    )
    summaries = pageviews.select(
        SESSION, col(VIEW).alias("position"), next_states.alias("exits")
    )
    sorted_summaries = sort_array(collect_list(struct("position", "exits"))).alias(
        "in_order"
    )
    composed = transform(
        lit(states),
        lambda state: aggregate(
            "in_order", state, lambda acc, summary: summary.exits[acc]
        ),
    )
    for block in [*levels, lit(0)]:
        blocks = summaries.groupBy(SESSION, block.alias("position")).agg(
            sorted_summaries
        )
        summaries = blocks.select(SESSION, "position", composed.alias("exits"))
    return summaries.select(SESSION, col("exits")[0].alias("furthest_step"))


def furthest_steps(pageviews: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Count the ``steps`` completed in order, with none skipped, per session with a pageview."""
    sessions = materialize(_steps_from_min_max(pageviews, steps))
    unresolved = sessions.filter(isnull("furthest_step")).select(SESSION)
    step_views = pageviews.filter(
        any_of(col("pageview_url").like(step) for step in steps)
    )
    if fits_broadcast(unresolved.count()):
        unresolved_views = step_views.join(broadcast(unresolved), SESSION, "left_semi")
    else:
        unresolved_views = salted_join(step_views, unresolved, SESSION, "left_semi")
    resolved = _steps_from_blocks(unresolved_views, steps, _block_levels(pageviews))
    return sessions.filter(isnotnull("furthest_step")).unionByName(resolved)


def checkout_funnel(
    sessions: DataFrame, pageviews: DataFrame, steps: Sequence[str] = CHECKOUT_STEPS
) -> DataFrame:
    """Compute the session count and step-to-step conversion rate per device and funnel step.

    Step 0 is any pageview. Other pages may be viewed between two steps.
    """
    step_counts = [
        count_if(col("furthest_step") >= step) for step in range(len(steps) + 1)
    ]
    rates = [lit(None).cast("double"), *map(ratio, step_counts[1:], step_counts)]
    rows = zip(range(len(step_counts)), step_counts, rates)
    return (
        furthest_steps(pageviews, steps)
        .join(sessions, SESSION)
        .groupBy("device_type")
        .agg(explode_rows(["step_number", "sessions", "step_rate"], rows))
    )


def _build_transitions(
    df: DataFrame, from_col: str, to_col: str, partition_keys: Sequence[str]
) -> DataFrame:
    """Pair each row with the next in its group by ``position``; the last has null ``next_page``."""
    next_page = lead(to_col).over(
        Window.partitionBy(*partition_keys).orderBy("position")
    )
    return df.select(SESSION, from_col, next_page).toDF(SESSION, "page", "next_page")


def _with_next_page(
    views: DataFrame, page: Column, levels: Sequence[Column], orders: DataFrame
) -> DataFrame:
    """Return one row per view with its ``page`` (any expression) and the session's ``next_page``.

    The last view of a session has a null next page and is the only row with the session's
    ``order_count``. Each block is summarised by its first and last page.
    """
    df = views.select(SESSION, col(VIEW).alias("position"), page.alias("page"))
    first_col = last_col = "page"
    block_keys = [SESSION, "block"]

    transitions = []
    for block in levels:
        # Reuse one shuffle for both the within-block transitions and the block summaries.
        blocks = df.withColumn("block", block).repartition(*block_keys)
        transitions.append(
            _build_transitions(blocks, last_col, first_col, block_keys).filter(
                isnotnull("next_page")
            )
        )
        boundary_pages = min_by(first_col, "position"), max_by(last_col, "position")
        first_col, last_col = "first_page", "last_page"
        df = (
            blocks.groupBy(*block_keys)
            .agg(*boundary_pages)
            .toDF(SESSION, "position", first_col, last_col)
        )
    between_blocks = _build_transitions(df, last_col, first_col, [SESSION])
    return union_all(
        [*transitions, between_blocks.join(orders_per_session(orders), SESSION, "left")]
    )


def page_transitions(
    pageviews: DataFrame, sessions: DataFrame, orders: DataFrame
) -> DataFrame:
    """Count transitions from ``pageview_url`` to ``next_url``, for existing sessions only.

    A null ``next_url`` marks a session exit; ``purchases`` counts the exits of sessions that have
    an order.
    """
    views = salted_join(
        pageviews, sessions.select(SESSION), SESSION, "left_semi", narrow=True
    )
    is_purchase = isnull("next_page") & isnotnull("order_count")
    return (
        _with_next_page(views, col("pageview_url"), _block_levels(pageviews), orders)
        .groupBy(col("page").alias("pageview_url"), col("next_page").alias("next_url"))
        .agg(count("*").alias("moves"), count_if(is_purchase).alias("purchases"))
    )


def page_exits(
    pageviews: DataFrame, sessions: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute exits, exits without an order and median dwell time per page and device.

    Dwell time runs until the session's next view, and is null for a last view or a negative
    interval. The median is exact and is computed from a histogram of dwell times, so a popular
    page does not become a hot key.
    """
    devices = sessions.select(SESSION, "device_type")
    views = salted_join(pageviews, devices, SESSION, "inner", narrow=True)
    keys = ["pageview_url", "device_type"]
    seconds = seconds_between(col("page.created_at"), col("next_page.created_at"))
    dwell_time = when(seconds >= 0, seconds)
    is_exit = isnull("next_page")
    histogram = (
        _with_next_page(
            views, struct(*keys, "created_at"), _block_levels(pageviews), orders
        )
        .groupBy("page.pageview_url", "page.device_type", dwell_time.alias("stay"))
        .agg(
            count("*").alias("views"),
            count(dwell_time).alias("stays"),
            count_if(is_exit).alias("ends"),
            count_if(is_exit & isnull("order_count")).alias("idle_ends"),
        )
    )
    page_window = Window.partitionBy(*keys)
    running_count = F.sum("stays").over(page_window.orderBy("stay"))
    midpoint = F.sum("stays").over(page_window) / 2
    median_candidate = when(
        midpoint.between(running_count - col("stays"), running_count), col("stay")
    )
    return (
        histogram.withColumn("middle", median_candidate)
        .groupBy(*keys)
        .agg(
            F.sum("views").alias("pageviews"),
            F.sum("ends").alias("exits"),
            ratio(F.sum("ends"), F.sum("views")).alias("exit_rate"),
            F.sum("idle_ends").alias("exits_without_order"),
            avg("middle").alias("median_stay_seconds"),
        )
    )


def purchase_probability(transitions: DataFrame, horizon: int = 20) -> DataFrame:
    """Compute each page's probability of leading to a purchase within ``horizon`` transitions.

    Models :func:`page_transitions` as a Markov chain in which every observed transition from a
    page is equally likely. The probability within n steps is the share of transitions that are
    purchases, plus the next pages' probabilities within n - 1 steps, weighted by their shares.
    """
    if horizon < 1:
        raise ValueError("The horizon must be at least one move")
    transitions = checkpoint(transitions)
    urls = transitions.select("pageview_url").distinct()
    lookup_size = urls.agg(
        count("*"), zero_if_null(F.sum(octet_length("pageview_url")))
    ).first()
    prepare_lookup = splittable
    if fits_broadcast(*lookup_size):
        # Few pages also mean few transitions per page, so all iterations can reuse this shuffle.
        prepare_lookup = broadcast
        transitions = transitions.repartition("pageview_url")

    def build_probability_aggs(successes: Column) -> list[Column]:
        probability = ratio(F.sum(successes), F.sum("moves"))
        return [
            F.sum("moves").alias("moves"),
            probability.alias("purchase_probability"),
        ]

    pages = transitions.groupBy("pageview_url").agg(
        *build_probability_aggs(col("purchases"))
    )
    update_aggs = build_probability_aggs(
        col("purchases") + col("moves") * zero_if_null("onward")
    )
    for iteration in range(1, horizon):
        next_probabilities = pages.select("pageview_url", "purchase_probability").toDF(
            "next_url", "onward"
        )
        if iteration % _TRANSITIONS_PER_CHECKPOINT == 0:
            next_probabilities = checkpoint(next_probabilities)
        joined = transitions.join(
            prepare_lookup(next_probabilities), "next_url", "left"
        )
        pages = joined.groupBy("pageview_url").agg(*update_aggs)
    return pages
