"""Helpers for array column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot_product(left: Column, right: Column) -> Column:
    """Return the dot product of two numeric arrays of equal length."""
    products = F.zip_with(left, right, lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def evaluate_once(*columns: Column) -> Column:
    """Wrap expensive expressions in a single-row generator so downstream filters cannot inline them."""
    return F.inline(F.array(F.struct(*columns)))
