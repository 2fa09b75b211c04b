"""Tests for loading with quarantine. The bad records are synthetic."""

import pytest

from tests import shops
from tests.comparison import assert_rows_equal, collect_rows
from tillbook import Store, open_tables
from tillbook.plans.quarantine import load_with_quarantine, quarantine_table_name
from tillbook.schema import (
    ITEMS,
    ORDERS,
    PAGEVIEWS,
    PRODUCTS,
    REFUNDS,
    SESSIONS,
    TABLES,
)
from tillbook.sources.exports import read_exports

EXTRA_LINES = {
    # A duplicate of product 1 after casting, and an invalid row that must not displace product 2.
    PRODUCTS: "+001,2023-01-01 07:59:59.5,Alpha\n2,yesterday,Beta\n",
    # Conflicts with session 5, so rejection cascades to order 4, its items 6 and 7, and refund 4.
    SESSIONS: "5,2024-03-10 15:00:00,30,1,search,brand,,desktop,https://search.example\n",
    PAGEVIEWS: "6,2024-01-05 09:00:00,3,/a,/b\n",
}


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    exports_dir = tmp_path_factory.mktemp("exports")
    invalid_csv = {
        table: text + EXTRA_LINES.get(table, "")
        for table, text in shops.VALID_CSV.items()
    }
    files = {"faulty": invalid_csv, "sound": shops.VALID_CSV}
    return read_exports(
        spark, {n: shops.write_export(exports_dir / n, f) for n, f in files.items()}
    )


@pytest.fixture(scope="module")
def targets(tmp_path_factory):
    targets_dir = tmp_path_factory.mktemp("targets")
    return {name: f"{targets_dir}/{name}" for name in ("faulty", "sound")}


@pytest.fixture(scope="module", autouse=True)
def report(spark, raw, targets):
    return load_with_quarantine(spark, raw, targets)


def test_each_row_has_one_outcome_and_rejections_cascade(report):
    assert_rows_equal(
        report.filter("export_name = 'faulty'").drop("export_name"),
        [
            (PRODUCTS.name, 6, 1, 0, 1, 0, 4),
            (SESSIONS.name, 6, 0, 2, 0, 0, 4),
            (PAGEVIEWS.name, 6, 1, 0, 0, 0, 5),
            (ORDERS.name, 4, 0, 0, 0, 1, 3),
            (ITEMS.name, 7, 0, 0, 0, 2, 5),
            (REFUNDS.name, 4, 0, 0, 0, 1, 3),
        ],
    )


def test_valid_rows_are_loaded_as_typed_tables(spark, targets):
    rejected_ids = {SESSIONS: {5}, ORDERS: {4}, ITEMS: {6, 7}, REFUNDS: {4}}
    partial_load = open_tables(spark, targets["faulty"])
    full_load = open_tables(spark, targets["sound"])
    for table, rows in shops.make_valid_shop().items():
        assert_rows_equal(
            partial_load[table],
            [row for row in rows if row[0] not in rejected_ids.get(table, ())],
        )
        assert_rows_equal(full_load[table], rows)


def test_quarantine_preserves_raw_records(spark, targets):
    store = Store(spark, targets["faulty"])
    assert {quarantine_table_name(table) for table in TABLES} <= set(store.names)
    invalid_df = store.read(quarantine_table_name(PRODUCTS)).filter(
        "outcome = 'invalid'"
    )
    assert collect_rows(invalid_df.select(*PRODUCTS.columns)) == [
        ("2", "yesterday", "Beta")
    ]
    malformed_df = store.read(quarantine_table_name(PAGEVIEWS)).select(
        "ragged_record", "outcome"
    )
    assert collect_rows(malformed_df) == [(EXTRA_LINES[PAGEVIEWS].strip(), "invalid")]


def test_repeated_load_is_skipped(spark, raw, targets):
    assert collect_rows(load_with_quarantine(spark, raw, targets)) == []
    assert Store(spark, targets["faulty"]).version == 1
