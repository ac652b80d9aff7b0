"""Block-level mixing: split each source's word stream into blocks and join them to schedule slots by block index."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    ltrim,
    md5,
    pmod,
    rtrim,
    sequence,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from portillon.llm.corpus import ROW_KEY, WHITESPACE, row_key, word_count
from portillon.llm.mixing.schedule import (
    SamplingSchedule,
    compute_capped_targets,
    build_slots_from_table,
)
from portillon.llm.mixing.sources import Weights, plan_sources
from portillon.operators.joins import lookup
from portillon.sources.scratch import materialize

# Maximum number of sources to plan on the driver. Larger source tables stay distributed.
MOST_SOURCES = 1_000_000

_DOCUMENT_KEY = (*ROW_KEY, "source")
_POSITION_COLUMNS = ("source_number", "first_word")
_WORD_START_PATTERN = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"


@dataclass(frozen=True)
class MixedCorpus:
    """A mixed corpus represented as word offsets; only ``blocks`` and ``passages`` read the text.

    ``spans`` has one row per contiguous range of a document's words in a slot: ``shard``, ``slot``, the ``offset``
    within the slot, the document key, the ``epoch``, and the ``start`` and ``length`` within the document, in words.
    """

    documents: DataFrame
    placed: DataFrame
    spans: DataFrame

    def accounts(self) -> DataFrame:
        """Return sampling statistics for each input row.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words sampled) and ``source``.
        """
        sampled_counts = self.spans.groupBy(*_POSITION_COLUMNS).agg(
            F.sum("length").alias("taken")
        )
        return lookup(self.placed, sampled_counts, _POSITION_COLUMNS).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "source",
        )

    def blocks(self) -> DataFrame:
        """Return each sampled block's read position (``shard``, ``slot``), ``source`` and ordered span ``texts``."""
        parts = sort_array(collect_list(struct("offset", "excerpt")))
        excerpts = self._excerpts(self.spans).select(
            *_DOCUMENT_KEY, "start", "length", "excerpt"
        )
        spans = lookup(
            self.spans,
            excerpts,
            [*_DOCUMENT_KEY, "start", "length"],
            how="inner",
            nulls_match=True,
        )
        return spans.groupBy("shard", "slot", "source").agg(
            parts["excerpt"].alias("texts")
        )

    def passages(self) -> DataFrame:
        """Return the mix as documents, repeating an input row unchanged for each epoch that samples it in full.

        If an epoch samples only part of a document, each contiguous range becomes a row with that excerpt as ``text``.
        """
        window = Window.partitionBy(*_POSITION_COLUMNS, "epoch").orderBy("start")
        skipped_words = col("start") + col("length") - F.sum("length").over(window)
        merged_spans = (
            self.spans.withColumn("skipped", skipped_words)
            .groupBy(*_POSITION_COLUMNS, "epoch", "skipped", *_DOCUMENT_KEY, "size")
            .agg(F.min("start").alias("start"), F.sum("length").alias("length"))
        )
        repeated = self._excerpts(merged_spans).select(
            "row", "excerpt", explode(sequence(lit(1), "times"))
        )
        return repeated.select(
            col("row").withField("text", col("excerpt")).alias("row")
        ).select("row.*")

    def _excerpts(self, spans: DataFrame) -> DataFrame:
        """Return each distinct span with its ``excerpt``, input ``row`` and occurrence count (``times``)."""
        doc_spans = (
            spans.groupBy(*_DOCUMENT_KEY, "size", "start", "length")
            .agg(count("*").alias("times"))
            .groupBy(*_DOCUMENT_KEY, "size")
            .agg(
                collect_list(struct("start", "length", "times")).alias("spans"),
                F.min("length").alias("shortest"),
            )
        )
        keyed_docs = self.documents.select(
            *row_key(), col("source").cast("string"), struct("*").alias("row")
        )
        # Duplicates are dropped map-side, before the shuffle. The join reuses that shuffle only with one scalar key.
        key = unhex(md5(to_json(struct(*_DOCUMENT_KEY)))).alias("document")
        rows = (
            keyed_docs.select(key, "row")
            .dropDuplicates(["document"])
            .join(doc_spans.select(key, "*"), "document")
        )
        words = split(ltrim("row.text", lit(WHITESPACE)), _WORD_START_PATTERN)
        rows = rows.withColumn("words", when(col("shortest") < col("size"), words))
        return rows.select(
            *_DOCUMENT_KEY, "row", inline(transform("spans", _with_excerpt))
        )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    *,
    total_share: float = 1.0,
    max_epochs: float = 3,
    block_words: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> MixedCorpus:
    """Sample ``total_share`` of all words in (``doc_id``, ``text``, ``source``), allocated to sources by weight.

    Each source's target is capped at ``max_epochs`` times its size and is met to the nearest word. Sampling is without
    replacement within an epoch. The result is deterministic for the same rows and seed, regardless of partitioning.

    Null and empty texts have no words and are never sampled. Null is a valid source, and a source missing from a
    weight mapping has weight 0. Rows with a null or duplicate id are treated like any other row.

    The number of sources is unlimited. Above ``MOST_SOURCES``, planning runs on the executors and produces the same
    targets and sampled words. A plain weight callable needs all source names in one list; a ``WeightRule`` does not.
    """
    columns = col("source").cast("string"), word_count(col("text")).alias("size")
    doc_sizes = materialize(documents.select(*row_key(), *columns))
    totals = materialize(
        doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"), count("*").alias("rows")
        )
    )
    if totals.count() > MOST_SOURCES:
        sources = materialize(plan_sources(totals, weights, total_share, max_epochs))
        slots = build_slots_from_table(sources, block_words, shard_blocks, seed)
    else:
        source_table = _build_source_table(totals, weights, total_share, max_epochs)
        sources = materialize(documents.sparkSession.createDataFrame(source_table))
        sizes, quotas = (
            source_table[name].to_numpy() for name in ("source_size", "quota")
        )
        slots = SamplingSchedule(sizes, quotas, block_words, shard_blocks, seed).slots(
            documents.sparkSession
        )

    doc_offsets = materialize(_with_word_offsets(doc_sizes, sources))
    # Materialize the slots, or Spark would estimate their size from the small input range and broadcast them.
    return MixedCorpus(
        documents,
        doc_offsets,
        _build_spans(doc_offsets, materialize(slots), block_words),
    )


def _build_source_table(
    totals: DataFrame, weights: Weights, total_share: float, max_epochs: float
) -> pa.Table:
    source_rows = totals.collect()
    source_rows.sort(key=lambda row: (row.source is None, row.source or ""))
    names, sizes, row_counts = (
        [row[field] for row in source_rows] for field in range(3)
    )
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    if any(weight < 0 for weight in source_weights):
        raise ValueError("weights cannot be negative")
    targets = compute_capped_targets(
        sizes, source_weights, total_share * sum(sizes), max_epochs
    )
    return pa.table(
        {
            "source": pa.array(names, pa.string()),
            "source_number": pa.array(range(len(names)), pa.int64()),
            "source_size": pa.array(sizes, pa.int64()),
            "target": pa.array(map(float, targets), pa.float64()),
            "quota": pa.array(map(round, targets), pa.int64()),
            "buckets": pa.array(map(math.isqrt, row_counts), pa.int64()),
        }
    )


def _with_word_offsets(doc_sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Add ``first_word``, the offset of each non-empty document in its source's word stream.

    The offset is a two-level running sum, within and across hash buckets. A source with n rows has sqrt(n) buckets,
    so even for the largest source a window partition holds only about sqrt(n) rows.
    """
    rows = lookup(doc_sizes, sources, ["source"], how="inner", nulls_match=True)
    rows = rows.withColumn("bucket", pmod(xxhash64(*ROW_KEY), "buckets"))
    keys = ["source_number", "bucket"]
    buckets = rows.groupBy(*keys).agg(F.sum("size").alias("size"))
    buckets = buckets.select(
        *keys,
        _preceding_word_count(["source_number"], ["bucket"]).alias("bucket_start"),
    )
    first_word = col("bucket_start") + _preceding_word_count(keys, ROW_KEY)
    offsets = lookup(rows, buckets, keys, how="inner").withColumn(
        "first_word", when(col("size") > 0, first_word)
    )
    return offsets.select(
        *_DOCUMENT_KEY, *_POSITION_COLUMNS, "size", "source_size", "target"
    )


def _preceding_word_count(keys: Sequence[str], order_by: Sequence[str]) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("size").over(window) - col("size")


def _build_spans(
    doc_offsets: DataFrame, slots: DataFrame, block_words: int
) -> DataFrame:
    block_ids = expr(
        f"sequence(first_word div {block_words}, (first_word + size - 1) div {block_words})"
    )
    doc_blocks = doc_offsets.filter("size > 0").withColumn("block", explode(block_ids))
    block_start = col("block") * block_words
    first_word = col("first_word")
    span_start = greatest(first_word, block_start)
    span_end = least(first_word + col("size"), block_start + col("words"))
    spans = doc_blocks.join(slots, ["source_number", "block"]).filter(
        span_end > span_start
    )
    return spans.select(
        "shard",
        "slot",
        (span_start - block_start).alias("offset"),
        *_DOCUMENT_KEY,
        *_POSITION_COLUMNS,
        "size",
        "epoch",
        (span_start - first_word).alias("start"),
        (span_end - span_start).alias("length"),
    )


def _with_excerpt(span: Column) -> Column:
    words = F.slice(
        "words", (span["start"] + 1).cast("int"), span["length"].cast("int")
    )
    excerpt = rtrim(array_join(words, ""), lit(WHITESPACE))
    return span.withField(
        "excerpt",
        when(span["length"] == col("size"), col("row.text")).otherwise(excerpt),
    )
