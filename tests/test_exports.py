"""Tests for reading CSV exports. The edge-case and malformed records are synthetic."""

import csv
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tests import shops
from tests.comparison import assert_rows_equal, get_query_plan
from tests.stages import work_per_stage
from tillbook import Store
from tillbook.operators.conversion import cast_to_schema, malformed_records
from tillbook.plans.recovery import recover_csv
from tillbook.schema import EXPORT_NAME_COLUMN, PAGEVIEWS, PRODUCTS
from tillbook.sources.exports import (
    Export,
    find_exports,
    safe_folder_name,
    read_exports,
)
from tillbook.sources.records import read_records

TIME = "2024-01-01 00:00:00"


def read_products(spark, export_dir, csv_text, line_end="\r\n"):
    source = shops.write_export(export_dir, {PRODUCTS: csv_text}, line_end)
    return read_exports(spark, {"shop": source}, [PRODUCTS])[PRODUCTS]


@pytest.mark.parametrize("line_end", ["\r\n", "\n"])
def test_preserves_text_with_crlf_and_lf_line_endings(spark, tmp_path, line_end):
    csv_text = f'1,{TIME},"Top,\0""big"""\n2,{TIME}, back\\slash \n#3,{TIME},こま\n'
    raw_df = read_products(spark, tmp_path, csv_text, line_end)
    expected = [("1", 'Top,\0"big"'), ("2", " back\\slash "), ("#3", "こま")]
    assert_rows_equal(raw_df.select("product_id", "product_name"), expected)


def test_skips_only_first_line_as_header_and_ignores_its_column_names(spark, tmp_path):
    (tmp_path / "products.csv").write_text(f"a,b,c\n1,{TIME},Kite\na,b,c\n")
    raw_df = read_exports(spark, {"shop": str(tmp_path)}, [PRODUCTS])[PRODUCTS]
    assert_rows_equal(
        raw_df.select(*PRODUCTS.columns), [("1", TIME, "Kite"), ("a", "b", "c")]
    )


def test_detects_multiline_fields_when_path_has_special_characters(spark, tmp_path):
    csv_text = f'1,{TIME},"two\n2,{TIME},lines"\n3,{TIME},Kite\n'
    raw_df = read_products(spark, tmp_path / "a [b]+c 100%41", csv_text)
    expected = [("1", f"two\r\n2,{TIME},lines"), ("3", "Kite")]
    assert_rows_equal(raw_df.select("product_id", "product_name"), expected)


def test_detects_multiline_field_after_stray_quote(spark, tmp_path):
    raw_df = read_products(spark, tmp_path, f'1",{TIME},"{'""x' * 20_000}\nend"\n')
    assert_rows_equal(raw_df.select("product_name"), [('"x' * 20_000 + "\r\nend",)])


def test_file_without_multiline_fields_is_split_into_partitions(
    spark, configure, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": "16k"})
    names = ['"Kite, red"', '5" nail', '"""Top"""', '"' + '""' * 20 + '"']
    csv_text = "".join(f"{key},{TIME},{name}\n" for key, name in enumerate(names * 750))
    raw_df = read_products(spark, tmp_path, csv_text)
    assert raw_df.rdd.getNumPartitions() > 4
    assert raw_df.count() == 3000


@pytest.mark.parametrize("line_end", ["\r\n", "\n"])
@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_random_text_round_trips_across_input_splits(
    spark, configure, tmp_path, line_end, quoting
):
    configure({"spark.sql.files.maxPartitionBytes": "900"})
    rng = random.Random(1)
    tokens = ['"', ",", "\n", "\n", "\r\n", "a", " ", "\\", "\N{LINE SEPARATOR}"]
    rows = [
        ["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(3)]
        for _ in range(1500)
    ]
    rows[700][1] = "across several splits\n" * 200
    with open(tmp_path / "products.csv", "w", newline="") as file:
        writer = csv.writer(file, lineterminator=line_end, quoting=quoting)
        writer.writerows([PRODUCTS.columns, *rows])
    raw_df = read_exports(spark, {"shop": str(tmp_path)}, [PRODUCTS])[PRODUCTS]
    assert_rows_equal(
        raw_df, [(*(value or None for value in row), None, "shop") for row in rows]
    )


def test_unclosed_quote_corrupts_one_line_and_large_file_remains_splittable(
    spark, tmp_path
):
    # The stray quote on the last line is too far away to close the first.
    valid_csv = "".join(f"{key},{TIME},Kite\n" for key in range(1, 1_000_000))
    raw_df = read_products(
        spark, tmp_path, f'0,{TIME},"cut\n{valid_csv}1000000,{TIME},Nail 5"\n'
    )
    assert_rows_equal(
        raw_df.filter("ragged_record IS NOT NULL").select("product_id"), [("0",)]
    )
    rows_per_partition = Counter(
        raw_df.select(spark_partition_id()).toArrow()[0].to_pylist()
    )
    assert rows_per_partition.total() == 1_000_001
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 2


def test_joining_split_start_state_does_not_reshuffle_lines(spark, configure, tmp_path):
    configure({"spark.sql.autoBroadcastJoinThreshold": "16k"})
    records = [f'{key},{TIME},"two\nlines"' for key in range(20_000)]
    (tmp_path / "products.csv").write_text("\n".join(["id,time,name", *records]))
    records_df = read_records(spark, f"{tmp_path}/products.csv")
    assert not re.search(
        r"Exchange hashpartitioning\(file#\w+, split#", get_query_plan(records_df)
    )
    assert_rows_equal(records_df, zip(records))


@pytest.mark.parametrize(
    "quote, odd_every", [('"', 100), ("", 10_000)], ids=["quoted", "bare"]
)
def test_single_line_records_are_not_shuffled(
    spark, tmp_path, monkeypatch, quote, odd_every
):
    monkeypatch.setattr("tillbook.sources.records._LINES_PER_BLOCK", 500)
    records = [f"{quote}{key}{quote},{TIME},Kite" for key in range(20_000)]
    for key in range(0, len(records), odd_every):
        records[key] = f'{key},{TIME},"three\nshort\nlines"'
    (tmp_path / "products.csv").write_text("\n".join(["id,time,name", *records]))
    with work_per_stage(spark) as stages:
        assert_rows_equal(read_records(spark, f"{tmp_path}/products.csv"), zip(records))
    assert sum(stage.rows_from_shuffle for stage in stages) < len(records) / 5


def test_task_count_scales_with_multiline_record_volume(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tillbook.sources.records._LINES_PER_BLOCK", 500)
    monkeypatch.setattr("tillbook.sources.records._BYTES_PER_TASK", 2**17)
    records = [f'{key},{TIME},"two\nlines"' for key in range(10_000)]
    (tmp_path / "products.csv").write_text("\n".join(["id,time,name", *records]))
    with work_per_stage(spark) as stages:
        assert_rows_equal(read_records(spark, f"{tmp_path}/products.csv"), zip(records))
    assert (
        min(stage.tasks for stage in stages if stage.rows_from_shuffle >= 20_000) >= 10
    )


@pytest.mark.parametrize("lines_per_block", [1, 3, 7, 1000])
def test_preserves_edge_case_and_duplicate_records_across_block_boundaries(
    spark, tmp_path, monkeypatch, lines_per_block
):
    monkeypatch.setattr("tillbook.sources.records._LINES_PER_BLOCK", lines_per_block)
    header, valid_record = '"id","name"', '"1","Kite"'
    # A valid record between two stray quotes prevents them from being parsed as one quoted field.
    stray_quote_lines = [
        '2,"cut',
        "3,Top",
        valid_record,
        "4,Top",
        '5,Nail 5"',
        '6,"cut',
        valid_record,
        '7,Nail 5"',
    ]
    multiline_records = ['8,"a' + "\n\nb" * 10 + '\n"', '9,"a\nb","c\nd"']
    records = [
        valid_record,
        valid_record,
        header,
        *stray_quote_lines,
        ",",
        *multiline_records,
        "  ",
        '"",""',
    ] * 3
    files = {
        "a": [header, *records],
        "b": ['id,"name', *records],
        "c": [header],
        "d": [],
    }
    for name, lines in files.items():
        (tmp_path / f"{name}.csv").write_text("\n".join(lines))
    assert_rows_equal(read_records(spark, str(tmp_path)), zip(records * 2))


def test_whitespace_only_lines_are_malformed_and_empty_lines_are_skipped(
    spark, tmp_path
):
    raw_df = read_products(spark, tmp_path, f"1,{TIME},Kite\n   \n\n\t\n")
    assert_rows_equal(raw_df.select("ragged_record"), [(None,), ("   ",), ("\t",)])


@pytest.mark.parametrize("line_end, records", [("\n", 2), ("\r", 1)])
def test_malformed_header_does_not_drop_records(spark, tmp_path, line_end, records):
    lines = ['id,time,"name', f"1,{TIME},Kite", f'2,{TIME},Nail 5"']
    (tmp_path / "products.csv").write_bytes(line_end.join(lines).encode())
    assert (
        read_exports(spark, {"shop": str(tmp_path)}, [PRODUCTS])[PRODUCTS].count()
        == records
    )


def test_recover_csv_keeps_valid_records_and_quarantines_malformed_ones(
    spark, tmp_path
):
    errors_by_record = {
        f'"2","{TIME}","cut': "unclosed_quote",
        f'"3","{TIME}"': "too_few_fields",
        f'"4","{TIME}","two\nlines","x"': "too_many_fields",
        f'"5","{TIME}","cut at the end': "unclosed_quote",
    }
    lines = ["id,time,name", f'"1","{TIME}"," a\r\nb\n"', *errors_by_record]
    (tmp_path / "file.csv").write_bytes("\n".join(lines).encode())
    records_df = recover_csv(spark, f"{tmp_path}/file.csv", PRODUCTS, f"{tmp_path}/out")
    assert_rows_equal(
        records_df.select("product_id", "outcome", "product_name"),
        [
            (1, "sound", " a\r\nb\n"),
            *(
                (key, error, None)
                for key, error in enumerate(errors_by_record.values(), 2)
            ),
        ],
    )
    quarantine_df = Store(spark, f"{tmp_path}/out").read("quarantined_products")
    assert_rows_equal(
        quarantine_df.select("record", "outcome"), errors_by_record.items()
    )


def test_field_count_mismatch_marks_row_invalid(spark, tmp_path):
    long_record = f"6,{TIME},1,/home,surplus"
    short_record = f"7,{TIME},1"
    files = shops.VALID_CSV | {
        PAGEVIEWS: f"5,{TIME},1,/home\n{long_record}\n{short_record}\n"
    }
    raw_tables = read_exports(spark, {"shop": shops.write_export(tmp_path, files)})
    validated_df = cast_to_schema(raw_tables[PAGEVIEWS], PAGEVIEWS).select(
        PAGEVIEWS.key, "is_valid"
    )
    assert_rows_equal(validated_df, [(5, True), (6, False), (7, False)])
    malformed_df = malformed_records(raw_tables).select(
        EXPORT_NAME_COLUMN, "table_name", "ragged_record"
    )
    assert_rows_equal(
        malformed_df,
        [("shop", PAGEVIEWS.name, long_record), ("shop", PAGEVIEWS.name, short_record)],
    )


def test_finds_exports_in_folder_or_subfolders(spark, tmp_path):
    for name in ("west", "east", "_incoming"):
        shops.write_export(tmp_path / name, shops.VALID_CSV)
    east_dir = f"{tmp_path}/east"
    assert find_exports(spark, east_dir, "out") == [Export("east", east_dir, "out")]
    assert find_exports(spark, f"{tmp_path}/", "out") == [
        Export("east", east_dir, "out/east"),
        Export("west", f"{tmp_path}/west", "out/west"),
    ]
    with pytest.raises(FileNotFoundError):
        find_exports(spark, f"{tmp_path}/nowhere", "out")


def test_export_names_map_to_unique_safe_folder_names():
    folders = [
        safe_folder_name(name)
        for name in ("east", "East", "east ", "", "..", "a/b", "_x")
    ]
    assert folders[0] == "east"
    assert len({folder.lower() for folder in folders}) == len(folders)
    assert all(folder.isalnum() for folder in folders)
