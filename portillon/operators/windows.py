"""Skew-tolerant ranks, row numbers and lags over groups of any size.

Spark sorts each window partition in one task, and adaptive query execution does not split it. A split window
range-partitions the few oversized groups into consecutive blocks, evaluates the window per block, and adjusts
each block using a small summary of the preceding ones. The rows are still shuffled only once, and the
result is identical to that of a regular window regardless of the cut points.
"""

import json
from collections import Counter
from collections.abc import Sequence
from itertools import groupby
from typing import Any

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    expr,
    from_json,
    get,
    lit,
    max_by,
    pmod,
    reverse,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    translate,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
)

from portillon.functions.evaluation import prevent_inlining
from portillon.operators.ordering import Order, SortKey, top_n_per_group, sort_columns
from portillon.session import get_shuffle_parallelism
from portillon.sources.scratch import materialize

# Session config key: smaller groups are never split, since sorting them in one task is faster than summarizing them.
MIN_SPLIT_ROWS = "spark.portillon.window.minSplitRows"
_DEFAULT_MIN_SPLIT_ROWS = 100_000

# Expected number of sampled rows per task. A group is split when it has at least this many rows in the sample.
_CUTS_PER_TASK = 8

# Caps the sample size, and therefore the number of cut points and summaries, regardless of table size.
_MAX_SAMPLE = 100_000

_BLOCK = "_block"
_PART = "_part"
_CARRY = "_carry"

Position = dict[str, Any]


class SplitWindow:
    """A window over ``rows``, partitioned by ``keys``, sorted by ``order`` and split at the sorted ``cuts``.

    Created by ``split_window``. Every public method accepts ``target_df``, the same rows with extra columns, so
    several windows can be chained while each computes its summaries from the original rows. Tied rows are salted by
    the unique column ``row_id``; without one they are salted by input partition ID, which prevents predicate
    pushdown below the window.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Order,
        cuts: Sequence[Position],
        row_id: str | None = None,
    ):
        self._rows = rows
        self._keys = keys
        self._order = order
        self._cuts = cuts
        self._row_id = row_id

    def row_number(
        self, output_col: str, target_df: DataFrame | None = None
    ) -> DataFrame:
        """Add the 1-based row number within each group. The sort order must have no ties."""
        return self._counted(output_col, target_df, F.row_number(), count("*"))

    def rank(self, output_col: str, target_df: DataFrame | None = None) -> DataFrame:
        """Add the rank: 1 plus the number of strictly preceding rows in the group."""
        return self._counted(
            output_col, target_df, F.rank(), count("*"), scatter_ties=True
        )

    def dense_rank(
        self, output_col: str, target_df: DataFrame | None = None
    ) -> DataFrame:
        """Add the dense rank: 1 plus the number of strictly preceding distinct values in the group."""
        sort_value = struct(*[expr(key.expression) for key in self._order])
        return self._counted(
            output_col,
            target_df,
            F.dense_rank(),
            count_distinct(sort_value),
            scatter_ties=True,
        )

    def running_total(
        self, output_col: str, weight_col: str, target_df: DataFrame | None = None
    ) -> DataFrame:
        """Add the cumulative sum of the non-null integer column ``weight_col`` within each group, including ties."""
        return self._counted(
            output_col, target_df, F.sum(weight_col), F.sum(weight_col)
        )

    def lag(
        self,
        output_col: str,
        input_col: str,
        offset: int,
        target_df: DataFrame | None = None,
    ) -> DataFrame:
        """Add ``input_col`` lagged by ``offset`` rows within each group. The sort order must have no ties."""
        df = self._rows if target_df is None else target_df
        if not self._cuts:
            return df.withColumn(
                output_col, F.lag(input_col, offset).over(self._window())
            )

        reverse_order = tuple(
            SortKey(key.expression, not key.descending, not key.nulls_first)
            for key in self._order
        )
        block_tails_df = top_n_per_group(
            self._cut_rows(), [*self._keys, _BLOCK], reverse_order, offset, "_from_end"
        )
        preceding_values = collect_list(struct(input_col)).over(
            self._window().rowsBetween(-offset, -1)
        )
        values_before_block_df = (
            block_tails_df.withColumn(_CARRY, preceding_values)
            .groupBy(*self._keys, _BLOCK)
            .agg(reverse(max_by(_CARRY, "_from_end")).alias(_CARRY))
        )

        block_window = self._window(_BLOCK)
        per_block_df = self._with_block(df).withColumns(
            {
                output_col: F.lag(input_col, offset).over(block_window),
                "_overhang": offset - F.row_number().over(block_window),
            }
        )
        value = coalesce(output_col, get(_CARRY, "_overhang")[input_col])
        return (
            self._with_carry(per_block_df, values_before_block_df)
            .withColumn(output_col, value)
            .select(*df.columns, output_col)
        )

    def _counted(
        self,
        output_col: str,
        target_df: DataFrame | None,
        window_expr: Column,
        block_size: Column,
        scatter_ties: bool = False,
    ) -> DataFrame:
        """Evaluate a cumulative window function per block and offset it by the total size of the preceding blocks."""
        df = self._rows if target_df is None else target_df
        if not self._cuts:
            return df.withColumn(
                output_col, window_expr.over(self._window()).cast("bigint")
            )

        preceding_blocks = (
            Window.partitionBy(*self._keys)
            .orderBy(_BLOCK)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        block_sizes_df = (
            self._cut_rows().groupBy(*self._keys, _BLOCK).agg(block_size.alias("_size"))
        )
        offsets_df = block_sizes_df.withColumn(
            _CARRY, F.sum("_size").over(preceding_blocks)
        )

        # Rows equal to a cut point all have the same rank, so they can be salted across tasks.
        salt = when(col(_BLOCK) % 2 == 1, self._scattered()) if scatter_ties else lit(0)
        per_block_df = (
            self._with_block(df)
            .withColumn("_salt", salt)
            .withColumn(output_col, window_expr.over(self._window(_BLOCK, "_salt")))
        )
        value = col(output_col) + coalesce(_CARRY, lit(0))
        return (
            self._with_carry(per_block_df, offsets_df)
            .withColumn(output_col, value)
            .select(*df.columns, output_col)
        )

    def _scattered(self) -> Column:
        if self._row_id is None:
            return spark_partition_id()
        return pmod(
            xxhash64(self._row_id), get_shuffle_parallelism(self._rows.sparkSession)
        )

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self._keys, *extra_keys).orderBy(
            *sort_columns(self._order)
        )

    def _is_cut(self) -> Column:
        return _hash_group_keys(self._keys).isin(
            list({cut["group"] for cut in self._cuts})
        )

    def _cut_rows(self) -> DataFrame:
        return self._with_block(self._rows.filter(self._is_cut()))

    def _with_block(self, df: DataFrame) -> DataFrame:
        """Add a block ID that follows the sort order: odd for rows equal to a cut point, even between cut points.

        A binary search counts the cut points at or before each row. Each step is a projection that yields one
        bit of the count, which keeps the search inside generated code.
        """
        row_position = when(
            self._is_cut(), _position(self._rows, self._keys, self._order)
        )
        # Cut points are parsed with nullable fields. Match their type to avoid copying the position per comparison.
        cut_type = df.select(row_position).schema[0].dataType.toNullable()
        df = df.withColumn("_position", row_position.cast(cut_type))
        position = col("_position")
        cut_count = col(_BLOCK)
        cut_array_type = ArrayType(cut_type)

        def get_cut(cuts: Sequence[Position], index: Column) -> Column:
            return get(from_json(lit(json.dumps(cuts)), cut_array_type), index)

        df = df.withColumn(_BLOCK, lit(0))
        for bit in reversed(range(len(self._cuts).bit_length())):
            pivot = get_cut(self._cuts[2**bit - 1 :: 2 ** (bit + 1)], cut_count)
            df = df.withColumn(
                _BLOCK, 2 * cut_count + when(position >= pivot, 1).otherwise(0)
            )
        equals_cut = when(position == get_cut(self._cuts, cut_count - 1), 1).otherwise(
            0
        )
        return df.withColumn(_BLOCK, prevent_inlining(2 * cut_count - equals_cut)).drop(
            "_position"
        )

    def _with_carry(self, df: DataFrame, summaries_df: DataFrame) -> DataFrame:
        """Join each block's summary onto its rows.

        There are at most three blocks per sampled row. Materializing the summaries gives Spark their size, so it
        broadcasts them without first shuffling the rows.
        """
        join_key = struct(*self._keys, _BLOCK)
        return df.join(
            materialize(summaries_df.select(join_key.alias(_PART), _CARRY)),
            join_key == col(_PART),
            "left",
        )


def split_window(
    rows: DataFrame, keys: Sequence[str], order: Order, row_count: int | None = None
) -> SplitWindow:
    """Build a split window over ``rows`` by ``keys`` and ``order``. With no keys, the whole table is one group.

    ``rows`` is read several times (counted, sampled and, if a group is split, summarized), so it should be a scan
    or a materialized result. Pass ``row_count``, if known, to skip the count.
    """
    return split_windows(rows, [(keys, order)], row_count=row_count)[0]


def split_windows(
    rows: DataFrame,
    window_specs: Sequence[tuple[Sequence[str], Order]],
    row_id: str | None = None,
    row_count: int | None = None,
) -> list[SplitWindow]:
    """Build a split window for each (keys, order) pair, choosing all cut points from one count and one sample."""
    spark = rows.sparkSession
    row_count = rows.count() if row_count is None else row_count
    all_partitioned = all(keys for keys, _ in window_specs)
    min_split_rows = (
        int(spark.conf.get(MIN_SPLIT_ROWS, str(_DEFAULT_MIN_SPLIT_ROWS)))
        if all_partitioned
        else 0
    )
    avg_rows_per_task = row_count / min(
        get_shuffle_parallelism(spark), _MAX_SAMPLE // _CUTS_PER_TASK
    )
    target_rows_per_task = max(avg_rows_per_task, min_split_rows, _CUTS_PER_TASK)
    if row_count <= target_rows_per_task:
        return [SplitWindow(rows, keys, order, []) for keys, order in window_specs]

    positions = [
        to_json(sort_array(collect_list(_position(rows, keys, order))))
        for keys, order in window_specs
    ]
    samples = (
        rows.sample(_CUTS_PER_TASK / target_rows_per_task, seed=0)
        .select(*positions)
        .first()
    )
    return [
        SplitWindow(rows, keys, order, _cuts(json.loads(sample)), row_id)
        for (keys, order), sample in zip(window_specs, samples, strict=True)
    ]


def _cuts(sorted_sample: Sequence[Position]) -> list[Position]:
    """Return the cut points: the distinct sampled positions of the oversized groups."""
    group_counts = Counter(position["group"] for position in sorted_sample)
    return [
        position
        for position, _ in groupby(sorted_sample)
        if group_counts[position["group"]] >= _CUTS_PER_TASK
    ]


def _hash_group_keys(keys: Sequence[str]) -> Column:
    """Hash the group keys. Collisions are harmless: colliding groups just share their cut points."""
    return xxhash64(*keys) if keys else lit(0)


def _position(rows: DataFrame, keys: Sequence[str], order: Order) -> Column:
    """Build a struct whose natural ordering sorts by group hash, then by the window's sort order."""
    terms = []
    for key, field in zip(
        order, rows.selectExpr(*[key.expression for key in order]).schema, strict=True
    ):
        value = expr(key.expression)
        if not key.nulls_first:
            terms.append(value.isNull())
        terms.append(
            _invert_sort_value(value, field.dataType) if key.descending else value
        )
    return struct(
        _hash_group_keys(keys).alias("group"),
        *[term.alias(f"t{index}") for index, term in enumerate(terms)],
    )


def _invert_sort_value(value: Column, data_type: DataType) -> Column:
    """Return an expression whose ascending order matches the descending order of ``value``."""
    if isinstance(data_type, IntegralType):
        return bitwise_not(value)
    if isinstance(data_type, DateType):
        return bitwise_not(unix_date(value))
    if isinstance(data_type, FractionalType):
        return -value
    if isinstance(data_type, StringType):
        # Complement every byte, then append a sentinel so that a prefix sorts after the strings that extend it.
        return concat(
            translate(F.hex(value), "0123456789ABCDEF", "FEDCBA9876543210"), lit("G")
        )
    raise TypeError(f"a descending order cannot be split on {data_type.simpleString()}")


def value_at_day_offset(
    input_col: str, days: int, keys: Sequence[str], date_col: str
) -> Column:
    """Return the series' value exactly ``days`` calendar days later (earlier if negative), or null if missing.

    The series must have at most one row per day. This also bounds the partition size, so a regular window is safe.
    """
    offset_window = (
        Window.partitionBy(*keys).orderBy(unix_date(date_col)).rangeBetween(days, days)
    )
    return F.max(input_col).over(offset_window)
