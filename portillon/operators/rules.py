"""Named row-level validation rules, evaluated in one pass. A row fails a rule if its condition is false or null."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_remove, count, count_if, when

Rules = Mapping[str, Column]


def _fails(condition: Column) -> Column:
    return ~condition.eqNullSafe(True)


def failed_rules(rules: Rules) -> Column:
    """Return an array of the names of the rules that a row fails, in alphabetical order."""
    failed_names = [
        when(_fails(rules[name]), name).otherwise("") for name in sorted(rules)
    ]
    return array_remove(array(*failed_names), "")


def count_failures(df: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per ``rule`` with ``rows_checked`` and ``rows_failed``, even if the input is empty."""
    failure_counts = [
        count_if(_fails(condition)).alias(name) for name, condition in rules.items()
    ]
    counts_df = df.agg(count("*").alias("rows_checked"), *failure_counts)
    return counts_df.unpivot("rows_checked", list(rules), "rule", "rows_failed").select(
        "rule", "rows_checked", "rows_failed"
    )
