"""Deduplication and upserts for versioned records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, max_by, min_by, struct


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return the record with the highest ``version_col`` for each key, preserving its null values.

    Rows with the same key and version must be exact duplicates. Uses an aggregation rather than a window, so
    partial aggregation deduplicates within each task before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in (*keys, version_col)]
    latest_values = [max_by(name, version_col).alias(name) for name in value_columns]
    return (
        df.groupBy(*keys)
        .agg(F.max(version_col).alias(version_col), *latest_values)
        .select(*df.columns)
    )


def upsert(
    target_df: DataFrame,
    changes_df: DataFrame,
    key: str,
    version_col: str,
    update_columns: Sequence[str],
) -> DataFrame:
    """Return ``target_df`` with ``changes_df`` upserted in ``version_col`` order.

    New keys are inserted with all columns; for existing keys only ``update_columns`` are overwritten. Those columns
    come from the key's latest change. The others come from the target, or from the earliest change for a new key.
    """
    value_columns = [name for name in target_df.columns if name != key]
    net_changes_df = changes_df.groupBy(key).agg(
        *[
            (max_by if name in update_columns else min_by)(name, version_col).alias(
                name
            )
            for name in value_columns
        ]
    )
    joined_df = target_df.select(key, struct(*value_columns).alias("stored")).join(
        net_changes_df.select(key, struct(*value_columns).alias("changed")), key, "full"
    )

    def merge_column(name: str) -> Column:
        preferred, fallback = (
            ("changed", "stored") if name in update_columns else ("stored", "changed")
        )
        return coalesce(preferred, fallback)[name].alias(name)

    return joined_df.select(key, *map(merge_column, value_columns))
