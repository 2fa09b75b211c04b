"""Strict parsing of CSV strings into typed values.

Spark's casts are more lenient than the export format (``yes`` as a boolean, ``1e2`` as an amount,
``2024`` as a timestamp), so every cast is guarded by a format check. Malformed values become null,
regardless of the session's ANSI mode or time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, octet_length, rtrim, substring, trim, when

from tillbook.schema import AMOUNT_TYPE, Field, FieldKind

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_AMOUNT_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
_TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
)
_TRUE_PATTERN = r"(?i)1|true"
_FALSE_PATTERN = r"(?i)0|false"

# Exports write a missing marketing value as NULL, \N or an empty string (case-insensitive, with
# optional trailing spaces).
_NULL_TOKEN_PATTERN = r"(?i)\A(NULL|\\N)? *\z"

# Timestamps at or after this bound would round up to the year 10000.
_TIMESTAMP_UPPER_BOUND = "9999-12-31 23:59:59.5"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A *({pattern}) *\z")


def parse_id(text: Column) -> Column:
    """Parse an optional sign and ASCII digits as a bigint; ``7``, ``+7`` and ``007`` are equal."""
    return when(_matches_pattern(text, _INTEGER_PATTERN), text.try_cast("bigint"))


def parse_quantity(text: Column) -> Column:
    """Parse an optional sign and ASCII digits as a 32-bit integer."""
    return when(_matches_pattern(text, _INTEGER_PATTERN), text.try_cast("int"))


def parse_amount(text: Column) -> Column:
    """Parse a plain decimal number, rounding to cents with ties away from zero."""
    return when(
        _matches_pattern(text, _AMOUNT_PATTERN),
        text.try_cast(AMOUNT_TYPE.simpleString()),
    )


def parse_flag(text: Column) -> Column:
    """Parse ``0``, ``1``, ``true`` or ``false`` (case-insensitive) as a boolean."""
    return when(_matches_pattern(text, _FALSE_PATTERN), False).when(
        _matches_pattern(text, _TRUE_PATTERN), True
    )


def parse_time(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` local timestamp, rounding half up to the second."""
    trimmed = trim(text)
    truncated = substring(trimmed, 1, 19).try_cast("timestamp_ntz")
    tenths_digit = substring(trimmed, 21, 1)
    rounded = when(tenths_digit >= "5", truncated + expr("INTERVAL 1 SECOND"))
    return when(
        _matches_pattern(text, _TIMESTAMP_PATTERN) & (trimmed < _TIMESTAMP_UPPER_BOUND),
        rounded.otherwise(truncated),
    )


def parse_text(text: Column) -> Column:
    """Convert empty strings to null, leaving other values unchanged."""
    return when(text != "", text)


def is_null_token(text: Column) -> Column:
    """Check whether a marketing field contains a placeholder string for null."""
    could_be_token = octet_length(rtrim(text)) <= len("NULL")
    return could_be_token & text.rlike(_NULL_TOKEN_PATTERN)


def normalize_null_tokens(text: Column) -> Column:
    """Convert null tokens to null, leaving other values unchanged."""
    return when(~is_null_token(text), text)


def is_missing(text: Column) -> Column:
    """Check whether a raw field is null or empty. Spaces and the string ``NULL`` are values."""
    return text.isNull() | (text == "")


_PARSERS = {
    FieldKind.ID: parse_id,
    FieldKind.QUANTITY: parse_quantity,
    FieldKind.TIME: parse_time,
    FieldKind.FLAG: parse_flag,
    FieldKind.AMOUNT: parse_amount,
    FieldKind.TEXT: parse_text,
    FieldKind.MARKETING: normalize_null_tokens,
}


def parse_field(field: Field) -> Column:
    """Parse the raw column for ``field``, returning null for missing or malformed values."""
    return _PARSERS[field.kind](col(field.name))
