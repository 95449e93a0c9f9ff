"""Expressions that map values to labels."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"


def or_unknown(name: str) -> Column:
    """Replace nulls in a string column with 'unknown', preserving the column name."""
    return F.coalesce(name, F.lit(UNKNOWN)).alias(name)


def first_match(
    rules: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Return the label of the first matching (condition, label) rule, or `default`."""
    return F.coalesce(
        *(F.when(condition, label) for condition, label in rules), F.lit(default)
    )
