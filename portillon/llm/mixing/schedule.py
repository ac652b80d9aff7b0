"""Sampling schedules that assign a source block to each output slot, using only the source sizes."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from portillon.llm.tasks import Rows, map_groups, map_rows, ship_library
from portillon.session import get_shuffle_parallelism

SLOT_SCHEMA = "shard bigint, slot bigint, source_number bigint, epoch bigint, block bigint, words bigint"

_SHARDS_PER_BATCH = 16
_FEISTEL_ROUNDS = 6


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_epochs: float
) -> list[Fraction]:
    """Allocate ``total`` by weight, capping each source at ``max_epochs`` times its size and redistributing excess."""
    targets = [Fraction(0)] * len(sizes)
    caps = [Fraction(max_epochs) * size for size in sizes]
    shares = [Fraction(weight) for weight in weights]
    remaining = Fraction(total)
    remaining_weight = sum(shares)
    for source in sorted(
        (i for i, share in enumerate(shares) if share),
        key=lambda i: caps[i] / shares[i],
    ):
        targets[source] = min(
            caps[source], remaining * shares[source] / remaining_weight
        )
        remaining = remaining - targets[source]
        remaining_weight = remaining_weight - shares[source]
    return targets


def permuted(indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``range(size)`` selected by its key.

    Uses a Feistel network over the next power of four, cycle walking until the value is in range. No lookup table is
    needed, so any task can map any index.
    """
    values = indexes.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_widths = (np.frexp(sizes)[1].astype(np.uint64) + 1) // 2
    pending = np.arange(len(values))
    while len(pending):
        half_width = half_widths[pending]
        key = keys[pending]
        mask = (np.uint64(1) << half_width) - 1
        left = values[pending] >> half_width
        right = values[pending] & mask
        for _ in range(_FEISTEL_ROUNDS):
            key = _splitmix64(key)
            left, right = right, left ^ _splitmix64(right ^ key) & mask
        values[pending] = left << half_width | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


@dataclass(frozen=True)
class SamplingSchedule:
    """Samples ``quotas`` words from sources of ``sizes`` words, in shards of about ``shard_blocks`` blocks.

    Each epoch reads a source's full blocks in a freshly shuffled order, followed by its trailing partial block. The
    last sampled block is truncated to the quota. Sources are numbered from 0 unless ``numbers`` is given.
    """

    sizes: np.ndarray
    quotas: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int
    numbers: np.ndarray | None = None

    def slots(self, spark: SparkSession) -> DataFrame:
        """Return one ``SLOT_SCHEMA`` row per sampled block.

        Shard batches are sampled in parallel, each with a proportional share of every source.
        """
        ship_library(spark)
        epochs, remainder = np.divmod(self.quotas, np.maximum(self.sizes, 1))
        draws = epochs * self._blocks(self.sizes) + self._blocks(remainder)
        n_shards = math.ceil(draws.sum() / self.shard_blocks)

        def sample_shard_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first in batch["id"].to_pylist():
                    shards = _shard_batch_range(first, n_shards)
                    starts, stops = (
                        (draws.astype(object) * i // n_shards).astype(np.int64)
                        for i in (first, shards.stop)
                    )
                    yield from self.draw_run(shards, starts, stops)

        return spark.range(0, n_shards, _SHARDS_PER_BATCH).mapInArrow(
            sample_shard_batches, SLOT_SCHEMA
        )

    def _blocks(self, word_counts: np.ndarray) -> np.ndarray:
        return -(-word_counts // self.block_words)

    def draw_run(
        self, shards: range, offsets: np.ndarray, stops: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield the slots for a batch of shards, advancing the per-source block ``offsets`` to ``stops`` in place."""
        for shard in shards:
            rng = np.random.default_rng([self.seed, shard])
            counts = _sample_bounded_multinomial(
                rng,
                math.ceil((stops - offsets).sum() / (shards.stop - shard)),
                stops - offsets,
            )
            source = np.repeat(np.arange(len(counts)), counts)
            draw_index = (
                offsets[source]
                + np.arange(len(source))
                - np.searchsorted(source, source)
            )
            slot_columns = {
                "shard": np.full(len(source), shard),
                "slot": rng.permutation(len(source)),
            }
            yield pa.record_batch(slot_columns | self._blocks_drawn(source, draw_index))
            offsets += counts

    def _blocks_drawn(
        self, source: np.ndarray, draw_index: np.ndarray
    ) -> dict[str, np.ndarray]:
        size = self.sizes[source]
        number = source if self.numbers is None else self.numbers[source]
        epoch, position = np.divmod(draw_index, self._blocks(size))
        key = _splitmix64(
            _splitmix64(_splitmix64(number.astype(np.uint64)) + self.seed)
            + epoch.astype(np.uint64)
        )
        block = position.copy()
        is_full = position < size // self.block_words
        block[is_full] = permuted(
            position[is_full], size[is_full] // self.block_words, key[is_full]
        )
        words_left = (
            np.minimum(size, self.quotas[source] - epoch * size)
            - position * self.block_words
        )
        return {
            "source_number": number,
            "epoch": epoch,
            "block": block,
            "words": words_left.clip(max=self.block_words),
        }


def build_slots_from_table(
    sources: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Sample the same blocks as ``SamplingSchedule.slots`` from a materialized source table.

    Each shard batch receives only the sources it samples from. A source's draws are evenly spaced with a per-source
    phase offset, so that small sources do not all land in the same batch.
    """
    size = "greatest(source_size, 1)"
    round_up = block_words - 1
    epoch_blocks = expr(
        f"(quota div {size}) * (({size} + {round_up}) div {block_words})"
    )
    remainder_blocks = expr(f"(quota % {size} + {round_up}) div {block_words}")
    sources = sources.select(
        "source_number",
        "source_size",
        "quota",
        (epoch_blocks + remainder_blocks).alias("draws"),
    )
    n_shards = math.ceil(sources.agg(F.sum("draws")).first()[0] / shard_blocks)

    def assign_to_batches(rows: Iterator[tuple]) -> Rows:
        for number, size, quota, draws, phase in rows:
            start = 0
            while start < draws:
                shard = ((start + 1) * n_shards - phase - 1) // draws
                shards = _shard_batch_range(shard - shard % _SHARDS_PER_BATCH, n_shards)
                stop = (draws * shards.stop + phase) // n_shards
                yield shards.start, number, size, quota, start, stop
                start = stop

    def sample_batch(key: tuple, rows: Iterator[tuple]) -> Rows:
        numbers, sizes, quotas, starts, stops = np.array(list(rows)).T
        schedule = SamplingSchedule(
            sizes, quotas, block_words, shard_blocks, seed, numbers
        )
        for batch in schedule.draw_run(
            _shard_batch_range(key[0], n_shards), starts, stops
        ):
            yield from zip(*batch.to_pydict().values(), strict=True)

    with_phase = sources.withColumn(
        "phase", pmod(xxhash64("source_number", lit(seed)), lit(max(n_shards, 1)))
    )
    allocations = map_rows(
        with_phase,
        assign_to_batches,
        "run bigint, number bigint, size bigint, quota bigint, drawn bigint, due bigint",
    )
    return map_groups(
        allocations,
        ["run"],
        sample_batch,
        SLOT_SCHEMA,
        tasks=get_shuffle_parallelism(sources.sparkSession),
    )


def _shard_batch_range(first_shard: int, n_shards: int) -> range:
    return range(first_shard, min(first_shard + _SHARDS_PER_BATCH, n_shards))


def _sample_bounded_multinomial(
    rng: np.random.Generator, n_slots: int, limits: np.ndarray
) -> np.ndarray:
    """Sample multinomial counts in proportion to each source's remaining capacity, resampling any over ``limits``."""
    counts = np.zeros_like(limits)
    while shortfall := n_slots - counts.sum():
        remaining = limits - counts
        counts += np.minimum(
            rng.multinomial(shortfall, remaining / remaining.sum()), remaining
        )
    return counts


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one step of SplitMix64 (Steele, Lea and Flood, 2014), using its published constants."""
    values = values + 0x9E3779B97F4A7C15
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
