"""Tests for the field parsers. Malformed values are synthetic."""

from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.comparison import collect_rows
from tillbook.frames import create_small_df
from tillbook.functions import parsing

VALID_INPUTS = {
    parsing.parse_id: {
        "7": 7,
        " +007 ": 7,
        "-0": 0,
        "0" * 40 + "1": 1,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
    },
    parsing.parse_quantity: {"2147483647": 2**31 - 1, "-3": -3},
    parsing.parse_amount: {
        "30": Decimal("30.00"),
        " +5. ": Decimal("5.00"),
        ".005": Decimal("0.01"),
        "-0.005": Decimal("-0.01"),
        "-0.004": Decimal("0.00"),
        "0.004" + "9" * 60: Decimal("0.00"),
        "9999999999.994": Decimal("9999999999.99"),
    },
    parsing.parse_flag: {"0": False, " 1 ": True, "tRuE": True, "FALSE": False},
    parsing.parse_time: {
        " 2024-02-29 10:00:00 ": datetime(2024, 2, 29, 10),
        "2024-03-10 02:29:59.5": datetime(2024, 3, 10, 2, 30),
        "2024-12-31 23:59:59.4999999999": datetime(2024, 12, 31, 23, 59, 59),
        "2024-12-31 23:59:59.50": datetime(2025, 1, 1),
        "0001-01-01 00:00:00": datetime.min,
        "1582-10-10 00:00:00": datetime(1582, 10, 10),
        "9999-12-31 23:59:59.4": datetime(9999, 12, 31, 23, 59, 59),
    },
    parsing.parse_text: {text: text for text in ("NULL", " ", "\\N")},
    parsing.normalize_null_tokens: {
        text: text for text in (" NULL", "NULL\t", "N", "\t", "nulls")
    },
}

INVALID_INPUTS = {
    parsing.parse_id: [
        "12.0",
        "1e2",
        "0x1F",
        "1 2",
        "１",
        "1\n",
        "\t1",
        "+",
        " ",
        str(2**63),
    ],
    parsing.parse_quantity: ["2147483648", "two"],
    parsing.parse_amount: [
        "1e2",
        "12,50",
        ".",
        "1.2.3",
        "NaN",
        "$5",
        "1\n",
        "9999999999.995",
    ],
    parsing.parse_flag: ["yes", "t", "2", "01", "10", "falſe", "true\n"],
    parsing.parse_time: [
        "2023-02-29 10:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 23:59:60",
        "2024-1-1 10:00:00",
        "2024-01-01T10:00:00",
        "2024-01-01 10:00:00Z",
        "2024-01-01 10:00:00.",
        "2024-01-01",
        "0000-01-01 00:00:00",
        "9999-12-31 23:59:59.5",
    ],
    parsing.parse_text: [],
    parsing.normalize_null_tokens: ["NULL", "Null  ", "\\N", "\\n ", "   "],
}


def parse_texts(spark, parser, texts):
    df = create_small_df(spark, [(text,) for text in texts], "text string")
    return dict(collect_rows(df.repartition(1).select("text", parser(col("text")))))


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("parser", VALID_INPUTS, ids=lambda parser: parser.__name__)
def test_parses_valid_input_and_returns_null_for_invalid_input(
    spark, configure, parser, ansi
):
    configure({"spark.sql.ansi.enabled": ansi})
    expected = VALID_INPUTS[parser] | dict.fromkeys([None, "", *INVALID_INPUTS[parser]])
    assert parse_texts(spark, parser, expected) == expected


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.decimals(-(10**9), 10**9, places=4), min_size=40, max_size=40))
def test_amounts_round_to_nearest_cent(spark, amounts):
    expected = {
        f"{value:f}": value.quantize(Decimal("0.01"), ROUND_HALF_UP)
        for value in amounts
    }
    assert parse_texts(spark, parsing.parse_amount, expected) == expected
