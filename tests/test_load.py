"""Tests for the atomic CSV load. Invalid records are synthetic."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tests import shops
from tests.comparison import assert_rows_equal, collect_rows
from tillbook import open_tables
from tillbook.plans.load import Load, Status, load_csv_exports
from tillbook.schema import (
    ITEMS,
    ORDERS,
    PAGEVIEWS,
    PRODUCTS,
    REFUNDS,
    SESSIONS,
    TABLES,
)
from tillbook.sources.exports import Export
from tillbook.sources.store import Change
from tillbook.sources.tables import find_existing_tables

TIME = "2024-04-01 00:00:00"

# Each case is (table, CSV text to append, expected number of invalid rows).
INVALID_ROW_CASES = {
    "malformed_price": (ITEMS, f"8,{TIME},1,1,0,abc,1.00", 1),
    "negative_refund": (REFUNDS, f"5,{TIME},1,1,-1.00", 1),
    "zero_items": (ORDERS, f"5,{TIME},1,10,1,0,1.00,1.00", 1),
    "missing_name": (PRODUCTS, f"5,{TIME},", 1),
    "long_device": (SESSIONS, f"6,{TIME},10,0,,,,{'d' * 21},", 1),
    "short_record": (SESSIONS, f"6,{TIME},10,0,,,,mobile", 1),
    "unclosed_quote": (PAGEVIEWS, f'6,{TIME},1,"/a\n7,{TIME},1,/b\n8,{TIME},1,/c', 1),
    "line_of_spaces": (ORDERS, "   ", 1),
    "respelled_key": (PRODUCTS, f"+01,{TIME},Delta", 2),
    "orphan": (PAGEVIEWS, f"6,{TIME},99,/home", 1),
    "orphan_and_invalid": (ITEMS, f"8,{TIME},99,99,0,-1.00,1.00", 1),
}


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    root_dir = tmp_path_factory.mktemp("load")
    exports = {
        "sound": shops.VALID_CSV,
        "headers_only": dict.fromkeys(TABLES, ""),
        "missing_file": {PRODUCTS: shops.VALID_CSV[PRODUCTS]},
    }
    for name, (table, line, _) in INVALID_ROW_CASES.items():
        exports[name] = shops.VALID_CSV | {table: f"{shops.VALID_CSV[table]}{line}\n"}
    for name, files in exports.items():
        shops.write_export(root_dir / "in" / name, files)
    return root_dir


@pytest.fixture(scope="module")
def report(spark, root):
    rows = load_csv_exports(spark, f"{root}/in", f"{root}/out").collect()
    return {(row.export_name, row.table_name): row for row in rows}


@pytest.fixture
def export(tmp_path):
    return Export(
        "shop", shops.write_export(tmp_path / "in", shops.VALID_CSV), f"{tmp_path}/out"
    )


def assert_valid_shop_loaded(spark, target):
    tables = open_tables(spark, target)
    for table, rows in shops.make_valid_shop().items():
        assert tables[table].schema == table.schema
        assert_rows_equal(tables[table], rows)


def test_valid_export_loads_when_other_exports_fail(spark, root, report):
    orders_report = report["sound", ORDERS.name]
    assert (
        orders_report.status,
        orders_report.staged_rows,
        orders_report.loaded_rows,
    ) == ("loaded", 4, 4)
    assert orders_report.amount_usd == 255
    assert_valid_shop_loaded(spark, f"{root}/out/sound")


@pytest.mark.parametrize("name", INVALID_ROW_CASES)
def test_invalid_row_fails_entire_export(root, report, name):
    invalid_table, _, expected_bad_rows = INVALID_ROW_CASES[name]
    for table in TABLES:
        row = report[name, table.name]
        assert (row.status, row.loaded_rows, row.last_created_at) == ("failed", 0, None)
        assert row.bad_rows == (expected_bad_rows if table is invalid_table else 0)
    assert not (root / "out" / name).exists()


def test_missing_file_fails_but_header_only_files_load(spark, root, report):
    assert report["missing_file", PRODUCTS.name].status == "failed"
    assert report["headers_only", PRODUCTS.name].status == "loaded"
    assert collect_rows(open_tables(spark, f"{root}/out/headers_only").orders) == []


def test_staging_data_is_cleaned_up(root, report):
    assert sorted(path.name for path in (root / "out").iterdir()) == [
        "headers_only",
        "sound",
    ]
    assert not list((root / "out").rglob("*is_valid*"))


def test_load_recovers_from_interrupted_publish_and_skips_rerun(
    spark, export, monkeypatch, caplog
):
    original_adopt = Change.adopt

    def fail_on_items_table(change, name, *args):
        if name == ITEMS.name:
            raise OSError("cut off")
        original_adopt(change, name, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="cut off"):
        patch.setattr(Change, "adopt", fail_on_items_table)
        # Disable cleanup to simulate a killed process.
        patch.setattr("tillbook.sources.files.WorkFolder.remove", lambda folder: None)
        Load(spark, [export]).run()
    assert find_existing_tables(spark, export.target) == []

    assert Load(spark, [export]).run().status == {"shop": Status.LOADED}
    assert Load(spark, [export]).run().status == {"shop": Status.SKIPPED}
    assert "already holds rows" in caplog.text
    assert_valid_shop_loaded(spark, export.target)


def test_load_is_skipped_if_any_target_table_has_rows(spark, export, tmp_path):
    refunds = shops.make_valid_shop()[REFUNDS]
    shops.write_parquet(tmp_path / "out" / "products.parquet", [], PRODUCTS.schema)
    shops.write_parquet(
        tmp_path / "out" / "order_item_refunds.parquet", refunds, REFUNDS.schema
    )
    report = Load(spark, [export]).run().report().filter("loaded_rows > 0")
    assert collect_rows(report.select("table_name", "status")) == [
        (REFUNDS.name, "skipped")
    ]


def test_unreadable_file_fails_only_its_own_export(spark, export, tmp_path):
    valid_files = {
        table: text for table, text in shops.VALID_CSV.items() if table is not ORDERS
    }
    corrupt_export = Export(
        "broken",
        shops.write_export(tmp_path / "broken", valid_files),
        f"{tmp_path}/other",
    )
    (tmp_path / "broken" / ORDERS.file_name).mkdir()
    (tmp_path / "broken" / ORDERS.file_name / "part-1.csv.gz").write_text(
        "not compressed at all"
    )
    load = Load(spark, [corrupt_export, export]).run()
    assert load.status == {"broken": Status.FAILED, "shop": Status.LOADED}


def test_infrastructure_errors_propagate(spark, export, monkeypatch):
    def raise_disk_full(*_):
        spark.range(1).select(raise_error("disk full")).collect()

    monkeypatch.setattr("tillbook.plans.staging.Staging.write", raise_disk_full)
    with pytest.raises(PySparkException, match="disk full"):
        Load(spark, [export]).run()


def test_exports_cannot_share_a_target(spark):
    with pytest.raises(ValueError, match="target of its own"):
        Load(spark, [Export("a", "in/a", "out"), Export("b", "in/b", "out")])
