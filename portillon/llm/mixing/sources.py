"""Distributed planning of each source's index, target and quota, for any number of sources."""

import math
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from portillon.llm.tasks import Rows, map_rows
from portillon.operators.ordering import ascending
from portillon.operators.windows import split_window
from portillon.sources.scratch import materialize

# A mapping of source name to weight, or a function from all names (sorted by code point, nulls last) to their weights.
Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]
WeightFunction = Callable[[int, str | None], float]

_SOURCE_PLAN_SCHEMA = "source string, source_number bigint, source_size bigint, target double, quota bigint, buckets bigint"


@dataclass(frozen=True)
class WeightRule:
    """Computes each source's weight from its own index and name, so the names never need to be collected."""

    weight: WeightFunction

    def __call__(self, names: Sequence[str | None]) -> list[float]:
        return [self.weight(index, name) for index, name in enumerate(names)]


def plan_sources(
    totals: DataFrame, weights: Weights, total_share: float, max_epochs: float
) -> DataFrame:
    """Build the source plan on the executors from materialized (``source``, ``source_size``, ``rows``) totals.

    The targets match those of ``compute_capped_targets``.
    """
    sources = split_window(totals, [], ascending("source")).row_number("place")
    sources = materialize(
        sources.select(
            "source", (col("place") - 1).alias("number"), "source_size", "rows"
        )
    )
    weight_fn = _resolve_weight_function(sources, weights)
    epochs = Fraction(max_epochs)
    words_per_weight = _compute_words_per_weight(
        sources,
        weight_fn,
        Fraction(total_share * totals.agg(F.sum("source_size")).first()[0]),
        epochs,
    )

    def compute_targets(rows: Iterator[tuple]) -> Rows:
        for name, index, size, row_count in rows:
            target = min(
                epochs * size, words_per_weight * Fraction(weight_fn(index, name))
            )
            yield name, index, size, float(target), round(target), math.isqrt(row_count)

    return map_rows(sources, compute_targets, _SOURCE_PLAN_SCHEMA)


def _resolve_weight_function(sources: DataFrame, weights: Weights) -> WeightFunction:
    if isinstance(weights, WeightRule):
        return weights.weight
    if not callable(weights):
        return lambda _index, name: weights.get(name, 0)
    source_weights = weights(
        [
            row.source
            for row in sources.orderBy("number").select("source").toLocalIterator()
        ]
    )
    return lambda index, _name: source_weights[index]


def _compute_words_per_weight(
    sources: DataFrame, weight_fn: WeightFunction, total: Fraction, epochs: Fraction
) -> Fraction:
    """Compute the words per unit of weight for sources below their caps, by water-filling.

    Each iteration redistributes the excess from capped sources.
    """

    def sum_partition(rate: Fraction, rows: Iterator[tuple]) -> Rows:
        source_counts = Counter(
            (size, weight_fn(index, name)) for name, index, size, _ in rows
        )
        capped_words = uncapped_weight = Fraction(0)
        for (size, weight), count in source_counts.items():
            if weight and epochs * size <= rate * Fraction(weight):
                capped_words += count * epochs * size
            else:
                uncapped_weight += count * Fraction(weight)
        yield str(capped_words), str(uncapped_weight), any(
            weight < 0 for _, weight in source_counts
        )

    rate = Fraction(0)
    while True:
        sums = map_rows(
            sources,
            partial(sum_partition, rate),
            "words string, weight string, negative boolean",
        ).collect()
        if any(row.negative for row in sums):
            raise ValueError("weights cannot be negative")
        remaining_words = total - sum(Fraction(row.words) for row in sums)
        remaining_weight = sum(Fraction(row.weight) for row in sums)
        if not remaining_weight or remaining_words / remaining_weight <= rate:
            return rate
        rate = remaining_words / remaining_weight
