"""Reusable sort orders and top-N selection."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from portillon.operators.joins import lookup
from portillon.session import estimate_max_tasks

# Means are compared at this precision so that floating-point summation order cannot affect a ranking.
COMPARISON_DECIMALS = 6

# Approximate limit on the candidate rows that one task merges in a top-N.
_MAX_MERGE_ROWS = 2_000_000

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_IDS_PER_TASK = 2**33


@dataclass(frozen=True)
class SortKey:
    """A column name or SQL expression with its sort direction and null ordering."""

    expression: str
    descending: bool = False
    nulls_first: bool = False

    def column(self) -> Column:
        """Convert the sort key to a column for ``orderBy``."""
        value = expr(self.expression)
        if self.descending:
            return (
                value.desc_nulls_first()
                if self.nulls_first
                else value.desc_nulls_last()
            )
        return value.asc_nulls_first() if self.nulls_first else value.asc_nulls_last()


Order = tuple[SortKey, ...]


def ascending(*expressions: str, nulls_first: bool = False) -> Order:
    """Build an ascending sort order. Orders are tuples, so they can be concatenated with ``+``."""
    return tuple(SortKey(expression, False, nulls_first) for expression in expressions)


def descending(*expressions: str, nulls_first: bool = False) -> Order:
    """Build a descending sort order."""
    return tuple(SortKey(expression, True, nulls_first) for expression in expressions)


def round_for_comparison(mean_expr: str) -> str:
    """Return a SQL expression that rounds a floating-point mean for sorting or classification."""
    return f"round({mean_expr}, {COMPARISON_DECIMALS})"


def sort_columns(order: Order) -> list[Column]:
    """Convert a sort order to columns for ``orderBy``."""
    return [key.column() for key in order]


def top_n(df: DataFrame, order: Order, n: int) -> DataFrame:
    """Return the top ``n`` rows without a global sort.

    Spark takes the top rows of each partition and merges them in a single task. When there are too many partitions
    for that, a tree reduction first merges the candidates in stages.
    """
    columns = sort_columns(order)
    num_tasks = estimate_max_tasks(df)
    tasks_per_merge = max(_MAX_MERGE_ROWS // max(n, 1), 2)
    while num_tasks > tasks_per_merge:
        num_tasks = math.ceil(num_tasks / tasks_per_merge)
        index_in_partition = monotonically_increasing_id() % _IDS_PER_TASK
        df = (
            df.sortWithinPartitions(*columns)
            .filter(index_in_partition < n)
            .repartition(num_tasks)
        )
    return df.orderBy(*columns).limit(n)


def top_n_with_position(df: DataFrame, order: Order, n: int) -> DataFrame:
    """Return the top ``n`` rows with a leading 1-based ``position`` column. The window runs only on those rows."""
    position = F.row_number().over(Window.orderBy(*sort_columns(order)))
    return top_n(df, order, n).select(position.alias("position"), "*")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, n: int, output_col: str
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their row number in ``output_col``.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``n`` rows per group.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*sort_columns(order))
    )
    return df.withColumn(output_col, row_number).filter(col(output_col) <= n)


def top_n_with_ties(
    df: DataFrame, keys: Sequence[str], measure: str, n: int, output_col: str
) -> DataFrame:
    """Return the top ``n`` rows of each group by ``measure``, including ties, with their rank in ``output_col``.

    Filtering on ``rank()`` would shuffle all tied rows of a group to one task. Instead, only the top values are
    ranked and then joined back to the input.
    """
    top_rows_df = top_n_per_group(
        df.select(*keys, measure), keys, descending(measure), n, output_col
    )
    top_values_df = top_rows_df.groupBy(*keys, measure).agg(
        F.min(output_col).alias(output_col)
    )
    return lookup(df, top_values_df, [*keys, measure], how="inner", nulls_match=True)
