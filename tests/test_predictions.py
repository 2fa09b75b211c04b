"""Tests that models outperform baselines on held-out data, with no leakage from after the cutoff."""

from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import Decimal
from itertools import product
from math import isfinite
from statistics import fmean

import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from tests import shops
from tests.comparison import assert_rows_equal, collect_rows, fetch_sql_rows
from tillbook import open_tables
from tillbook.frames import create_small_df
from tillbook.models import conversion_propensity, refund_risk
from tillbook.models.demand import forecast_demand
from tillbook.queries import predictions
from tillbook.queries.catalog import discover_queries
from tillbook.schema import ITEMS, ORDERS, PRODUCTS, REFUNDS, SESSIONS

CUTOFF = datetime(2024, 10, 1)


def roc_auc(labels, scores):
    ranks = pd.Series(scores).rank()
    positives = sum(labels)
    rank_sum = sum(rank for rank, label in zip(ranks, labels) if label)
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def assert_rows_scored(result, expected):
    assert sorted(row[:2] for row in result) == sorted(row[:2] for row in expected)
    assert all(0 <= score <= 1 for *_, score in result)


def assert_same_scores(first, second):
    scores = {row[0]: row[-1] for row in first}
    assert scores and scores == pytest.approx(
        {row[0]: row[-1] for row in second}, abs=1e-12
    )


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    """Write a synthetic shop with known patterns and half of its sessions in the holdout period.

    Only newsletter sessions convert, product 1 is bought with 9 and product 2 with 8, and only
    product 2 is refunded. One session has no UTM tags, no pageviews and an unseen device type.
    """
    shop, price = defaultdict(list), Decimal("10.00")
    shop[PRODUCTS] = [(key, CUTOFF, "Kite") for key in range(1, 10)]
    shop[SESSIONS] = [(-1, CUTOFF, 1, False, None, None, None, "fridge", None)]
    combinations = product(
        [datetime(2024, 7, 1), CUTOFF], ["newsletter", "banner"], [1, 2], range(20)
    )
    for key, (created_at, source, product_id, _) in enumerate(combinations, start=1):
        shop[SESSIONS].append(
            (key, created_at, key, False, source, None, None, "mobile", None)
        )
        if source == "newsletter":
            shop[ORDERS].append(
                (key, created_at, key, key, product_id, 2, 2 * price, price)
            )
            shop[ITEMS].append((key, created_at, key, product_id, True, price, price))
            shop[ITEMS].append(
                (-key, created_at, key, 10 - product_id, False, price, price)
            )
            shop[REFUNDS] += [(key, created_at, key, key, price)] * (product_id == 2)
    return shops.write_shop(tmp_path_factory.mktemp("planted"), shop, {})


@pytest.mark.parametrize(
    "query", [predictions.conversion_propensity, predictions.refund_risk]
)
def test_model_learns_synthetic_pattern(spark, planted_dir, query):
    _, labels, scores = zip(*collect_rows(query(spark, planted_dir)))
    assert roc_auc(labels, scores) == 1
    assert fmean(scores) == pytest.approx(fmean(labels), rel=0.05)


def test_co_purchased_add_ons_rank_first(spark, planted_dir):
    recommendations = get_recommendations_by_product(spark, planted_dir)
    assert (recommendations[1], recommendations[2], recommendations[9]) == (
        [9, 8, 2],
        [8, 9, 1],
        [8, 1, 2],
    )


@pytest.mark.parametrize("name", discover_queries(predictions))
def test_empty_tables_produce_no_predictions(spark, empty_dir, name):
    assert collect_rows(getattr(predictions, name)(spark, empty_dir)) == []


def test_conversion_propensity_outperforms_device_baseline(spark, large_dir):
    result = collect_rows(predictions.conversion_propensity(spark, large_dir))
    baseline = fetch_sql_rows(predictions.CONVERSION_BY_DEVICE_SQL, large_dir)
    assert_rows_scored(result, baseline)
    _, labels, scores = zip(*result)
    assert roc_auc(labels, scores) >= roc_auc(*list(zip(*baseline))[1:]) + 0.01
    assert fmean(scores) == pytest.approx(fmean(labels), rel=0.3)


def test_conversion_scores_ignore_holdout_orders_and_match_saved_model(
    spark, odd_dir, tmp_path
):
    result = collect_rows(predictions.conversion_propensity(spark, odd_dir))
    assert_rows_scored(
        result, fetch_sql_rows(predictions.CONVERSION_BY_DEVICE_SQL, odd_dir)
    )

    shop = shops.make_edge_case_shop(1)
    shop[ORDERS] = [row for row in shop[ORDERS] if row[1] < CUTOFF]
    filtered_dir = shops.write_shop(tmp_path / "blind", shop, {})
    model_path = f"{tmp_path}/model"
    predictions.conversion_propensity(spark, filtered_dir, model_path=model_path)
    tables = open_tables(spark, filtered_dir)
    model = PipelineModel.load(model_path)
    assert_same_scores(
        result, collect_rows(conversion_propensity.score(tables, model, CUTOFF.date()))
    )


def test_refund_risk_meets_auc_and_calibration_thresholds(spark, large_dir):
    result = collect_rows(predictions.refund_risk(spark, large_dir))
    assert_rows_scored(result, fetch_sql_rows(predictions.REFUND_LABELS_SQL, large_dir))
    _, labels, scores = zip(*result)
    assert roc_auc(labels, scores) >= 0.65
    assert fmean(scores) == pytest.approx(fmean(labels), rel=0.4)


def test_refund_scores_ignore_holdout_refunds_and_match_saved_model(
    spark, odd_dir, tmp_path
):
    result = collect_rows(predictions.refund_risk(spark, odd_dir))
    assert_rows_scored(result, fetch_sql_rows(predictions.REFUND_LABELS_SQL, odd_dir))

    shop = shops.make_edge_case_shop(1)
    scored_item_ids = {row[0] for row in result}
    shop[REFUNDS] = [row for row in shop[REFUNDS] if row[2] not in scored_item_ids]
    filtered_dir = shops.write_shop(tmp_path / "blind", shop, {})
    model_path = f"{tmp_path}/model"
    predictions.refund_risk(spark, filtered_dir, model_path=model_path)
    tables = open_tables(spark, filtered_dir)
    model = PipelineModel.load(model_path)
    assert_same_scores(
        result, collect_rows(refund_risk.score(tables, model, CUTOFF.date()))
    )


def test_sessions_are_scored_without_training_data(spark, sound_dir):
    result = collect_rows(
        predictions.conversion_propensity(spark, sound_dir, cut_off=date(2000, 1, 1))
    )
    assert_rows_scored(result, [(1, 1), (2, 1), (3, 0), (4, 0), (5, 1)])


def test_demand_forecast_outperforms_last_quarter_baseline(spark, large_dir):
    result = collect_rows(predictions.product_demand_forecast(spark, large_dir))
    baseline = fetch_sql_rows(predictions.FLAT_FORECAST_SQL, large_dir)
    assert sorted(row[:3] for row in result) == sorted(row[:3] for row in baseline)

    def sum_absolute_errors(rows):
        return sum(abs(forecast - actual) for *_, actual, forecast in rows)

    assert sum_absolute_errors(result) <= 0.95 * sum_absolute_errors(baseline)


def test_demand_forecast_applies_seasonality_and_does_not_underestimate_new_products(
    spark,
):
    months = [date(2023 + index // 12, index % 12 + 1, 1) for index in range(21)]
    sales_history = [(1, month, 190 if month.month == 12 else 90) for month in months]
    schema = "product_id long, month_start date, units long"
    forecast_df = forecast_demand(
        create_small_df(spark, sales_history, schema), CUTOFF.date()
    )
    assert_rows_equal(
        forecast_df.orderBy("month_start").select("forecast_units"),
        [(90,), (90,), (180,)],
    )

    units_df = create_small_df(spark, [*sales_history, (2, months[-1], 90)], schema)
    forecast_by_product = {
        row[0]: row[2]
        for row in collect_rows(forecast_demand(units_df, CUTOFF.date(), 1))
    }
    assert forecast_by_product[2] > 0.5 * forecast_by_product[1]


def test_seasonality_is_robust_to_month_without_sales(spark, large_dir):
    forecast_df = predictions.product_demand_forecast(
        spark, large_dir, first_month=date(2023, 10, 1)
    )
    monthly_totals = sorted(
        collect_rows(
            forecast_df.groupBy("month_start").sum("actual_units", "forecast_units")
        )
    )
    october, november, december = (predicted for *_, predicted in monthly_totals)
    assert october < november < december
    assert all(
        0.7 < predicted / actual < 1.3 for _, actual, predicted in monthly_totals
    )


def test_seasonality_uses_all_prior_years(spark):
    months = [date(2022 + index // 12, index % 12 + 1, 1) for index in range(33)]
    # The only December with sales is almost two years before the cutoff.
    sales_history = [
        (1, m, 190 if m.month == 12 else 90) for m in months if m != date(2023, 12, 1)
    ]
    units_df = create_small_df(
        spark, sales_history, "product_id long, month_start date, units long"
    )
    assert_rows_equal(
        forecast_demand(units_df, CUTOFF.date()).select("forecast_units"),
        zip([90, 90, 180]),
    )


def get_recommendations_by_product(spark, data_dir):
    recommendations = defaultdict(list)
    for primary, rank, add_on in sorted(
        collect_rows(predictions.add_on_recommendations(spark, data_dir))
    ):
        recommendations[primary].append(add_on)
        assert rank == len(recommendations[primary])
    return recommendations


def assert_recommendations_complete(recommendations, product_ids):
    assert set(recommendations) == product_ids
    for primary, add_ons in recommendations.items():
        assert (
            len(add_ons)
            == len(set(add_ons) & product_ids - {primary})
            == min(3, len(product_ids) - 1)
        )


def test_add_on_recommendations_outperform_popularity_baseline(spark, large_dir):
    recommendations = get_recommendations_by_product(spark, large_dir)
    assert_recommendations_complete(
        recommendations, {row[0] for row in fetch_sql_rows("FROM products", large_dir)}
    )
    cases = fetch_sql_rows(predictions.ADD_ON_CASES_SQL, large_dir)
    train_counts = Counter(
        add_on for _, _, add_on, is_holdout in cases if not is_holdout
    )
    popular_add_ons = sorted(
        train_counts, key=lambda add_on: (-train_counts[add_on], add_on)
    )
    holdout_pairs = [
        (primary, add_on) for _, primary, add_on, is_holdout in cases if is_holdout
    ]
    hits = sum(add_on in recommendations[primary] for primary, add_on in holdout_pairs)
    baseline_hits = sum(
        add_on in [p for p in popular_add_ons if p != primary][:3]
        for primary, add_on in holdout_pairs
    )
    assert hits >= 1.15 * baseline_hits


def test_small_catalog_without_sales_recommends_all_other_products(spark, tmp_path):
    data_dir = shops.write_shop(
        tmp_path, {PRODUCTS: shops.make_valid_shop()[PRODUCTS][:3]}, {}
    )
    assert_recommendations_complete(
        get_recommendations_by_product(spark, data_dir), {1, 2, 3}
    )


def test_forecasts_and_recommendations_ignore_holdout_sales(spark, odd_dir, tmp_path):
    shop = shops.make_edge_case_shop(1)
    holdout_order_ids = {row[0] for row in shop[ORDERS] if row[1] >= CUTOFF}
    shop[ITEMS] = [row for row in shop[ITEMS] if row[2] not in holdout_order_ids]
    filtered_dir = shops.write_shop(tmp_path, shop, {})

    recommendations = get_recommendations_by_product(spark, odd_dir)
    assert_recommendations_complete(recommendations, {row[0] for row in shop[PRODUCTS]})
    assert recommendations == get_recommendations_by_product(spark, filtered_dir)

    forecast = collect_rows(
        predictions.product_demand_forecast(spark, odd_dir).drop("actual_units")
    )
    assert forecast and all(isfinite(units) and units >= 0 for *_, units in forecast)
    filtered_forecast_df = predictions.product_demand_forecast(spark, filtered_dir)
    assert_rows_equal(filtered_forecast_df.drop("actual_units"), forecast)
