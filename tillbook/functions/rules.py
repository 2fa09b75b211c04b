"""Predicates on typed values, shared by load constraints and data quality checks."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, length, lit, trim

from tillbook.schema import Field, FieldKind


def false_if_null(condition: Column) -> Column:
    """Coalesce a null condition, such as a comparison with null, to false."""
    return coalesce(condition, lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(or_, conditions)


def is_out_of_range(field: Field, value: Column) -> Column:
    """Check for a non-positive quantity or a negative amount."""
    return value <= 0 if field.kind is FieldKind.QUANTITY else value < 0


def is_too_long(field: Field, value: Column) -> Column:
    """Check whether a string exceeds the field's maximum length in code points."""
    return length(value) > field.max_length


def is_blank(text: Column) -> Column:
    """Check whether a string is empty or only spaces. Tabs and other whitespace are not blank."""
    return trim(text) == ""
