"""Small shop datasets for tests. All names, URLs and data defects are synthetic."""

import csv
import io
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.schema import (
    EXPORT_NAME_COLUMN,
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
from tillbook.sources.tables import Tables

Shop = dict[Table, list[tuple]]

# Passes all validation checks but includes edge cases that naive calculations get wrong:
# - session 1 has two orders, and its lowest pageview ID is not its earliest pageview
# - session 2 has all three null markers, and both bounces and converts
# - sessions 4 and 5 have no pageviews, and session 5 still converts
# - products 2 and 3 share a name and an order; product 4 has no sales
# - item 1 is refunded twice, item 5 for 0.00, and item 7 after the last order
# - item 7 is dated a day after its order, February has no orders, and users 20 and 30 tie
VALID_CSV = {
    PRODUCTS: """\
1,2023-01-01 08:00:00,Alpha
2,2023-01-01 08:00:00,Beta
3,2023-06-01 08:00:00,Beta
4,2023-06-01 08:00:00,Gamma
""",
    SESSIONS: """\
1,2023-12-30 10:00:00,10,0,search,brand,ad1,desktop,https://search.example
2,2023-12-31 23:50:00,20,0,NULL,\\N,,mobile,https://search.example
3,2024-01-05 09:00:00,10,1,NULL,NULL,NULL,desktop,NULL
4,2024-01-20 12:00:00,30,0,social,pilot,ad2,mobile,https://social.example
5,2024-03-10 15:00:00,30,1,search,brand,ad1,desktop,https://search.example
""",
    PAGEVIEWS: """\
1,2023-12-30 10:00:30,1,/home
2,2023-12-30 10:00:00,1,/cart
3,2023-12-30 10:05:00,1,/cart
4,2023-12-31 23:50:00,2,/lander
5,2024-01-05 09:00:00,3,/home
""",
    ORDERS: """\
1,2023-12-30 10:10:00,1,10,1,3,100.00,40.00
2,2023-12-30 10:20:00,1,10,2,1,25.00,10.00
3,2024-01-01 00:05:00,2,20,1,1,50.00,20.00
4,2024-03-10 15:10:00,5,30,1,2,80.00,32.00
""",
    ITEMS: """\
1,2023-12-30 10:10:00,1,1,1,50.00,20.00
2,2023-12-30 10:10:00,1,2,0,30.00,12.00
3,2023-12-30 10:10:00,1,3,0,20.00,8.00
4,2023-12-30 10:20:00,2,2,1,25.00,10.00
5,2024-01-01 00:05:00,3,1,1,50.00,20.00
6,2024-03-10 15:10:00,4,1,1,50.00,20.00
7,2024-03-11 08:00:00,4,2,0,30.00,12.00
""",
    REFUNDS: """\
1,2024-01-03 12:00:00,1,1,10.00
2,2024-01-09 12:00:00,1,1,15.00
3,2024-02-02 12:00:00,5,3,0.00
4,2024-04-02 12:00:00,7,4,30.00
""",
}

_FIELD_PARSERS = {
    FieldKind.ID: int,
    FieldKind.QUANTITY: int,
    FieldKind.TIME: datetime.fromisoformat,
    FieldKind.FLAG: lambda text: text == "1",
    FieldKind.AMOUNT: Decimal,
    FieldKind.TEXT: str,
    FieldKind.MARKETING: lambda text: None if text in ("NULL", "\\N", "") else text,
}


def records(text: str) -> list[list[str]]:
    return list(csv.reader(io.StringIO(text)))


def parse_csv_rows(table: Table, text: str) -> list[tuple]:
    """Parse well-formed CSV lines into typed rows."""
    parsers = [_FIELD_PARSERS[field.kind] for field in table.fields]
    return [
        tuple(parse(value) for parse, value in zip(parsers, row))
        for row in records(text)
    ]


def make_valid_shop() -> Shop:
    return {table: parse_csv_rows(table, text) for table, text in VALID_CSV.items()}


def with_updated_row(shop: Shop, table: Table, key: int, **updates: object) -> Shop:
    """Return a copy of ``shop`` with ``updates`` applied to the row with primary key ``key``."""
    rows = [
        (
            tuple((dict(zip(table.columns, row)) | updates).values())
            if row[0] == key
            else row
        )
        for row in shop[table]
    ]
    return shop | {table: rows}


def split_into_random_batches(shop: Shop, num_batches: int) -> list[Shop]:
    """Split rows into random batches, so child rows often arrive before their parents."""
    rng = random.Random(num_batches)
    shuffled = {table: rng.sample(rows, len(rows)) for table, rows in shop.items()}
    return [
        {table: rows[i::num_batches] for table, rows in shuffled.items()}
        for i in range(num_batches)
    ]


def _to_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    row_dicts = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, table: Table, rows: Iterable[Sequence] | str
) -> DataFrame:
    """Create a DataFrame with the schema of ``table`` from typed rows or CSV lines."""
    rows = parse_csv_rows(table, rows) if isinstance(rows, str) else rows
    return spark.createDataFrame(_to_arrow_table(rows, table.schema), table.schema)


def make_tables(spark: SparkSession, shop: Shop) -> Tables:
    return Tables(lambda table: make_df(spark, table, shop.get(table, [])))


def write_parquet(path: Path, rows: Iterable[Sequence], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)


def write_shop(folder: Path, shop: Shop, raw_tables: Shop) -> str:
    """Write the typed and raw tables to ``folder`` as Parquet and return its path."""
    for table in TABLES:
        write_parquet(
            folder / f"{table.name}.parquet", shop.get(table, []), table.schema
        )
        raw_schema = table.text_schema(EXPORT_NAME_COLUMN)
        write_parquet(
            folder / f"raw_{table.name}.parquet", raw_tables.get(table, []), raw_schema
        )
    return str(folder)


def write_export(
    folder: Path, csv_by_table: Mapping[Table, str], line_ending: str = "\r\n"
) -> str:
    """Write one CSV file per table, prepending the header row, and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    for table, lines in csv_by_table.items():
        text = ",".join(table.columns) + "\n" + lines
        (folder / table.file_name).write_bytes(text.replace("\n", line_ending).encode())
    return str(folder)


_PRODUCT_NAMES = [
    "Kite",
    "kite",
    "Kite ",
    "Café",
    "Cafe\N{COMBINING ACUTE ACCENT}",
    "",
    " ",
    '"A", b',
    "Y",
]
_UTM_TAGS = [
    None,
    None,
    "zentaseek",
    "zentaseek",
    "No UTM",
    "NULL",
    "null ",
    " NULL",
    "\\N",
    "",
    "é",
]
_DEVICES = ["desktop", "desktop", "mobile", "mobile", "Mobile", "", "  ", "\t"]
_URLS = ["/product/1", "/basket", "/delivery", "/payment", "/confirmation"]
_EDGE_CASE_URLS = [
    "/product/",
    "/Basket",
    "/basket/",
    "",
    " ",
    "bought",
    "left",
    "/search?q=\U0001f388",
]

# Period boundaries, default filter boundaries, and times skipped or repeated by DST transitions.
_EDGE_CASE_TIMESTAMPS = [
    "2022-12-31 23:59:59",
    "2023-01-01 00:00:00",
    "2023-03-12 02:30:00",
    "2023-11-05 01:30:00",
    "2023-12-31 23:59:59",
    "2024-02-29 12:00:00",
    "2024-03-10 01:59:59",
    "2024-07-31 23:59:59",
    "2024-10-01 00:00:00",
    "2024-11-15 00:00:00",
    "2024-12-15 00:00:00",
    "2025-01-15 23:59:59",
    "2027-06-30 08:00:00",
]


def make_edge_case_shop(seed: int) -> Shop:
    """Generate tables that satisfy only their type, primary key and NOT NULL constraints.

    IDs span the full 64-bit range. Foreign keys are skewed: one key in each parent table is
    referenced by about a third of the child rows.
    """
    rng = random.Random(seed)

    def make_ids(count: int) -> list[int]:
        fixed_ids = [0, -(2**63), 2**63 - 1, *range(1, count // 2)]
        return fixed_ids + [
            rng.getrandbits(64) - 2**63 for _ in range(count - len(fixed_ids))
        ]

    def random_fk(parent_keys: Sequence[int]) -> int:
        return rng.choices(
            [parent_keys[0], rng.choice(parent_keys), -7], weights=[6, 11, 1]
        )[0]

    def random_timestamp() -> datetime:
        offset = rng.choice([0, 0, 1, -1, 3600, 86400, -86400])
        return datetime.fromisoformat(rng.choice(_EDGE_CASE_TIMESTAMPS)) + timedelta(
            seconds=offset
        )

    def random_amount() -> Decimal:
        return Decimal(
            rng.choice(["10.00", "10.00", "19.99", "0.00", "-10.00", "9999999999.99"])
        )

    def random_flag() -> bool:
        return rng.random() < 0.4

    products = make_ids(14)
    sessions = make_ids(90)
    users = make_ids(30)
    orders = make_ids(70)
    items = make_ids(160)
    return {
        PRODUCTS: [
            (key, random_timestamp(), rng.choice(_PRODUCT_NAMES)) for key in products
        ],
        SESSIONS: [
            (
                key,
                random_timestamp(),
                random_fk(users),
                random_flag(),
                rng.choice(_UTM_TAGS),
            )
            + (rng.choice(["generic", "generic", None, "\\n"]), rng.choice(_UTM_TAGS))
            + (rng.choice(_DEVICES), rng.choice(_UTM_TAGS))
            for key in sessions
        ],
        PAGEVIEWS: [
            (
                key,
                random_timestamp(),
                random_fk(sessions),
                rng.choice(_URLS * 4 + _EDGE_CASE_URLS),
            )
            for key in make_ids(500)
        ],
        ORDERS: [
            (
                key,
                random_timestamp(),
                random_fk(sessions),
                random_fk(users),
                random_fk(products),
            )
            + (
                rng.choice([1, 1, 2, 0, -(2**31), 2**31 - 1]),
                random_amount(),
                random_amount(),
            )
            for key in orders
        ],
        ITEMS: [
            (
                key,
                random_timestamp(),
                random_fk(orders),
                random_fk(products),
                random_flag(),
                random_amount(),
                random_amount(),
            )
            for key in items
        ],
        REFUNDS: [
            (
                key,
                random_timestamp(),
                random_fk(items),
                random_fk(orders),
                random_amount(),
            )
            for key in make_ids(110)
        ],
    }


# Synthetic field values that are deliberately malformed or unusual.
_EDGE_CASE_FIELDS = {
    FieldKind.ID: [
        "+1",
        "001",
        " 2 ",
        "-0",
        "1.0",
        "1\t",
        "\n1",
        "１",
        "9223372036854775808",
        "99",
        " ",
    ],
    FieldKind.QUANTITY: ["0", "-1", "+2", "2147483648", "two"],
    FieldKind.TIME: [
        "2024-03-10 02:30:00.5",
        " 2024-12-31 23:59:59.4999999999 ",
        "2023-02-29 10:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01T10:00:00",
        "2024-01-01 10:00:00.",
        "0000-01-01 00:00:00",
        "0001-01-01 00:00:00",
        "2024",
    ],
    FieldKind.FLAG: [" TRUE ", "False", "yes", "2", "01"],
    FieldKind.AMOUNT: [
        "5.",
        ".005",
        "-0.004",
        "-0.005",
        "1e2",
        "12,50",
        ".",
        "9999999999.995",
        "NaN",
    ],
    FieldKind.TEXT: [
        "NULL",
        " ",
        'a "b", c',
        "\\",
        "two\nlines",
        "a\r\nb",
        "x" * 21,
        "\U0001f388" * 20,
    ],
    FieldKind.MARKETING: [
        "null  ",
        " NULL",
        "\\n",
        "   ",
        "\t",
        '"',
        "end\r",
        "y" * 101,
        " " * 101,
    ],
}


def make_edge_case_exports(seed: int) -> Shop:
    """Generate raw tables containing valid, inconsistent, corrupt and nearly empty exports."""
    rng = random.Random(seed)

    def corrupt_random_field(table: Table, row: list[str]) -> list[str | None]:
        index = rng.randrange(len(row))
        replacement = rng.choice(
            [None, "", *_EDGE_CASE_FIELDS[table.fields[index].kind]]
        )
        return [*row[:index], replacement, *row[index + 1 :]]

    raw_tables = {}
    for table, text in VALID_CSV.items():
        valid_rows = records(text)
        rekeyed_rows = [[str(100 + i), *rng.choice(valid_rows)[1:]] for i in range(60)]
        exports = {
            "sound": valid_rows,
            "": records(
                text.replace("2023-12-30 10:00:00,10", "2023-12-30 10:15:00,11")
            ),
            "Sound": [*valid_rows, rng.choice(valid_rows)],
            "a/b=[ü]*": [
                *valid_rows,
                *[valid_rows[-1]] * 3,
                table.columns,
                *(
                    corrupt_random_field(table, row)
                    for row in rekeyed_rows + rekeyed_rows[:20]
                ),
            ],
            "catalogue only": valid_rows if table is PRODUCTS else [],
        }
        raw_tables[table] = [
            (*row, name) for name, rows in exports.items() for row in rows
        ]
        rng.shuffle(raw_tables[table])
    return raw_tables
