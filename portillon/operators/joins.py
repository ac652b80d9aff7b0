"""Many-to-one joins compatible with Spark's skew join optimization."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, first, struct


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    *,
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join the non-key columns of ``lookup_df``, which must have at most one row per key, onto ``df``.

    No broadcast is forced: Spark broadcasts ``lookup_df`` when its measured size allows, and otherwise
    shuffles both sides and splits skewed partitions. Skew handling only applies to a join that reads directly
    from two dedicated shuffles, not one that shares them with an upstream or downstream aggregation on the same keys.
    A null-safe join is partitioned differently from any aggregation, so it always gets dedicated shuffles.
    """
    if not nulls_match:
        lookup_df = lookup_df.dropna(subset=list(join_keys))
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    join_conditions = [col(key).eqNullSafe(col(key_aliases[key])) for key in join_keys]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def lookup_partitioned_by(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    partition_keys: Sequence[str],
) -> DataFrame:
    """Perform a null-safe left ``lookup``, partitioning the result by ``partition_keys``, a subset of ``join_keys``.

    Both inputs share one shuffle, which downstream windows can reuse if their keys include ``partition_keys``.
    Skewed partitions are not split, so the rows for each ``partition_keys`` value must fit in one task.
    """
    value_columns = [name for name in lookup_df.columns if name not in join_keys]
    combined_df = df.unionByName(
        lookup_df.select(*join_keys, struct(*value_columns).alias("_entry")),
        allowMissingColumns=True,
    )
    matched_entry = first("_entry", ignorenulls=True).over(
        Window.partitionBy(*join_keys)
    )
    matched_df = combined_df.repartition(*partition_keys).withColumn(
        "_found", matched_entry
    )
    return matched_df.filter(col("_entry").isNull()).select(*df.columns, "_found.*")
