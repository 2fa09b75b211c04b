"""Schemas for the six shop tables: columns, primary keys, foreign keys and constraints.

Readers, parsers and validators are all derived from these definitions, so this is the only place
to add a column or change a limit.
"""

from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

AMOUNT_TYPE = DecimalType(12, 2)

# Identifies the storefront export a raw row came from. Keys are only unique within an export.
EXPORT_NAME_COLUMN = "export_name"

# Holds the raw text of a CSV record with a wrong field count or an unclosed quote; otherwise null.
CORRUPT_RECORD_COLUMN = "ragged_record"


class FieldKind(Enum):
    """A field's logical type, which determines its Spark type, text format and validation rules."""

    ID = auto()
    QUANTITY = auto()
    TIME = auto()
    FLAG = auto()
    AMOUNT = auto()
    TEXT = auto()
    MARKETING = auto()


_SPARK_TYPES = {
    FieldKind.ID: LongType(),
    FieldKind.QUANTITY: IntegerType(),
    FieldKind.TIME: TimestampNTZType(),
    FieldKind.FLAG: BooleanType(),
    FieldKind.AMOUNT: AMOUNT_TYPE,
    FieldKind.TEXT: StringType(),
    FieldKind.MARKETING: StringType(),
}


@dataclass(frozen=True)
class Field:
    """A column definition. For a foreign key, ``parent`` is the name of the referenced table."""

    name: str
    kind: FieldKind
    max_length: int | None = None
    parent: str | None = None

    @property
    def spark_type(self) -> DataType:
        return _SPARK_TYPES[self.kind]

    @property
    def is_required(self) -> bool:
        return self.kind is not FieldKind.MARKETING

    @property
    def is_text(self) -> bool:
        return self.kind in (FieldKind.TEXT, FieldKind.MARKETING)


@dataclass(frozen=True)
class Table:
    """A table definition. Fields are in CSV column order, and the first is the primary key."""

    name: str
    file_name: str
    fields: tuple[Field, ...]
    control_amount: str | None = None

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    def fields_of(self, *kinds: FieldKind) -> list[Field]:
        return [field for field in self.fields if field.kind in kinds]

    @property
    def schema(self) -> StructType:
        """The typed Spark schema of the loaded table."""
        return StructType(
            [StructField(field.name, field.spark_type) for field in self.fields]
        )

    def text_schema(self, *extra_columns: str) -> StructType:
        """Return the all-string schema used before type conversion."""
        column_names = [*self.columns, *extra_columns]
        return StructType([StructField(name, StringType()) for name in column_names])


PRODUCTS = Table(
    "products",
    "products.csv",
    (
        Field("product_id", FieldKind.ID),
        Field("created_at", FieldKind.TIME),
        Field("product_name", FieldKind.TEXT, max_length=100),
    ),
)

SESSIONS = Table(
    "website_sessions",
    "website_sessions.csv",
    (
        Field("website_session_id", FieldKind.ID),
        Field("created_at", FieldKind.TIME),
        Field("user_id", FieldKind.ID),
        Field("is_repeat_session", FieldKind.FLAG),
        Field("utm_source", FieldKind.MARKETING, max_length=100),
        Field("utm_campaign", FieldKind.MARKETING, max_length=100),
        Field("utm_content", FieldKind.MARKETING, max_length=100),
        Field("device_type", FieldKind.TEXT, max_length=20),
        Field("http_referer", FieldKind.MARKETING, max_length=2048),
    ),
)

PAGEVIEWS = Table(
    "website_pageviews",
    "website_pageviews.csv",
    (
        Field("website_pageview_id", FieldKind.ID),
        Field("created_at", FieldKind.TIME),
        Field("website_session_id", FieldKind.ID, parent=SESSIONS.name),
        Field("pageview_url", FieldKind.TEXT, max_length=2048),
    ),
)

ORDERS = Table(
    "shop_orders",
    "orders.csv",
    (
        Field("order_id", FieldKind.ID),
        Field("created_at", FieldKind.TIME),
        Field("website_session_id", FieldKind.ID, parent=SESSIONS.name),
        Field("user_id", FieldKind.ID),
        Field("primary_product_id", FieldKind.ID, parent=PRODUCTS.name),
        Field("items_purchased", FieldKind.QUANTITY),
        Field("price_usd", FieldKind.AMOUNT),
        Field("cogs_usd", FieldKind.AMOUNT),
    ),
    control_amount="price_usd",
)

ITEMS = Table(
    "order_items",
    "order_items.csv",
    (
        Field("order_item_id", FieldKind.ID),
        Field("created_at", FieldKind.TIME),
        Field("order_id", FieldKind.ID, parent=ORDERS.name),
        Field("product_id", FieldKind.ID, parent=PRODUCTS.name),
        Field("is_primary_item", FieldKind.FLAG),
        Field("price_usd", FieldKind.AMOUNT),
        Field("cogs_usd", FieldKind.AMOUNT),
    ),
    control_amount="price_usd",
)

REFUNDS = Table(
    "order_item_refunds",
    "order_item_refunds.csv",
    (
        Field("order_item_refund_id", FieldKind.ID),
        Field("created_at", FieldKind.TIME),
        Field("order_item_id", FieldKind.ID, parent=ITEMS.name),
        Field("order_id", FieldKind.ID, parent=ORDERS.name),
        Field("refund_amount_usd", FieldKind.AMOUNT),
    ),
    control_amount="refund_amount_usd",
)

# Listed in dependency order: parent tables come before their child tables.
TABLES = (PRODUCTS, SESSIONS, PAGEVIEWS, ORDERS, ITEMS, REFUNDS)
TABLES_BY_NAME = {table.name: table for table in TABLES}
