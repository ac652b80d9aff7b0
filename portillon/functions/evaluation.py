"""Helpers to control where an expression is evaluated in the query plan."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def prevent_inlining(expr: Column) -> Column:
    """Prevent the optimizer from inlining an expensive expression into downstream filters and joins.

    Catalyst inlines projected columns but not generator output, so this explodes a single-element array.
    """
    return explode(array(expr))
