"""Tests for the command-line interface."""

import pytest

from tests import shops
from tests.comparison import collect_rows
from tillbook import Store
from tillbook.cli import main
from tillbook.incremental.order_facts import read_order_facts
from tillbook.incremental.session_facts import read_session_facts
from tillbook.queries.catalog import all_queries
from tillbook.schema import PAGEVIEWS, PRODUCTS

pytestmark = pytest.mark.usefixtures("spark")


def test_queries_command_lists_all_queries(capsys):
    assert main(["queries"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )


def test_query_writes_full_result_to_parquet(spark, sound_dir, tmp_path):
    assert (
        main(["query", "cross_sell_pairs", sound_dir, "--output", f"{tmp_path}/pairs"])
        == 0
    )
    assert collect_rows(spark.read.parquet(f"{tmp_path}/pairs")) == [
        ("Alpha", "Beta", 2)
    ]


def test_query_accepts_command_line_parameters(sound_dir, capsys):
    date_args = ["first_day=2024-03-01", "last_day=2024-03-31"]
    assert main(["query", "slice_by_date", sound_dir, "--set", *date_args]) == 0
    assert "80.00" in capsys.readouterr().out
    assert main(["query", "order_seasonality", sound_dir, "--set", "years=[2023]"]) == 0
    assert "80.00" not in capsys.readouterr().out


def test_score_uses_model_saved_by_train(spark, sound_dir, tmp_path):
    args = ["refund-risk", sound_dir, f"{tmp_path}/model", "2024-03-01"]
    assert main(["train", *args]) == 0
    assert main(["score", *args, "--output", f"{tmp_path}/scores"]) == 0
    assert sorted(
        row[0] for row in collect_rows(spark.read.parquet(f"{tmp_path}/scores"))
    ) == [6, 7]


def test_measures_and_sql_commands_print_results(sound_dir, capsys):
    assert (
        main(["measures", sound_dir, "--by", "calendar_year", "--user", "user_id = 10"])
        == 0
    )
    assert "125.00" in capsys.readouterr().out
    assert (
        main(["sql", sound_dir, "SELECT sum(refund_amount_usd) FROM fact_refunds"]) == 0
    )
    assert "55.00" in capsys.readouterr().out


def test_check_exit_code_reflects_data_quality_result(sound_dir, odd_dir):
    assert main(["check", sound_dir]) == 0
    assert main(["check", odd_dir]) == 1


def test_invalid_export_fails_load_but_can_be_diagnosed_and_salvaged(
    spark, tmp_path, capsys
):
    # The two invalid lines are synthetic test data.
    files = shops.VALID_CSV | {
        PRODUCTS: shops.VALID_CSV[PRODUCTS] + "5,someday,Kite\n6,cut off\n"
    }
    source = shops.write_export(tmp_path / "shop", files)
    target = f"{tmp_path}/out"
    assert main(["load", source, target]) == 1
    assert main(["diagnose", source]) == 0
    output = capsys.readouterr().out
    assert "someday" in output and "6,cut off" in output
    assert main(["salvage", source, target]) == 0
    assert Store(spark, target).read("quarantined_products").count() == 2
    assert main(["show", target, "quarantined_products"]) == 0
    assert "someday" in capsys.readouterr().out


def test_unclosed_quote_fails_run_and_salvage_recovers_subsequent_rows(spark, tmp_path):
    # The malformed line is synthetic test data.
    lines = [f"{key},2024-04-01 00:00:00,1,/a\n" for key in range(6, 27)]
    malformed_csv = shops.VALID_CSV[PAGEVIEWS] + "".join(lines).replace("/a", '"/a', 1)
    source = shops.write_export(
        tmp_path / "shop", shops.VALID_CSV | {PAGEVIEWS: malformed_csv}
    )
    target = f"{tmp_path}/out"
    assert main(["run", source, target]) == 1
    assert main(["salvage", source, target]) == 0
    assert Store(spark, target).read(PAGEVIEWS.name).count() == 5 + 20
    assert main(["reconcile", source, target]) == 1


def test_report_applies_product_filter(sound_dir, capsys):
    assert (
        main(
            [
                "report",
                "product_ranking",
                sound_dir,
                "--product",
                "product_name = 'Beta'",
            ]
        )
        == 0
    )
    output = capsys.readouterr().out
    assert "105.00" in output and "Alpha" not in output


def test_diagnose_logs_and_skips_incomplete_export(tmp_path, caplog):
    source = shops.write_export(
        tmp_path / "shop", {PRODUCTS: shops.VALID_CSV[PRODUCTS]}
    )
    assert main(["diagnose", source]) == 0
    assert "Export shop lacks website_sessions.csv" in caplog.text


def test_batches_are_merged_from_folders(spark, sound_dir, tmp_path):
    assert main(["merge-orders", sound_dir, "0", sound_dir, f"{tmp_path}/orders"]) == 0
    assert main(["merge-sessions", sound_dir, "0", f"{tmp_path}/sessions"]) == 0
    assert read_order_facts(spark, f"{tmp_path}/orders").count() == 4
    assert read_session_facts(spark, f"{tmp_path}/sessions").count() == 5
