"""Row counts for logging and job reports."""

import logging
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

log = logging.getLogger(__name__)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def row_counts(
    tables: Mapping[str, DataFrame], name_col: str, count_col: str = "row_count"
) -> DataFrame:
    """Return one row per table, with its name in ``name_col`` and its row count in ``count_col``."""
    return union_all(
        df.select(lit(name).alias(name_col), count("*").alias(count_col))
        for name, df in tables.items()
    )


def log_counts(step: str, **tables: DataFrame) -> None:
    """Log each table's row count using a single query, which runs only if INFO logging is enabled.

    A stored Parquet table is counted from its footers. ``Observation`` is avoided on purpose: in Spark 4.1 a
    session that has used one can no longer apply the MLlib classifiers that it trains.
    """
    if log.isEnabledFor(logging.INFO):
        counts = dict(row_counts(tables, "name").collect())
        log.info("%s: %s", step, ", ".join(f"{name}={counts[name]}" for name in tables))
