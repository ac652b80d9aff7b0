"""Shared helpers for exact and approximate search: vector cleaning, bounded-size tiling and per-tile top-k merging."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    forall,
    get,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from portillon.llm.tasks import ship_library
from portillon.operators.ordering import ascending, descending, top_n_per_group

# Takes a query matrix, a row matrix, a mask of allowed (query, row) pairs and k. Returns the query indices, row
# indices and scores of each query's top k allowed rows. Ties go to the lower row index.
TileSearch = Callable[
    [np.ndarray, np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]
]

TILE_ROWS = 8192
TILE_QUERIES = 2048
_QUERIES_SCORED_AT_ONCE = 256


def clean_vectors(vectors: DataFrame) -> DataFrame:
    """Drop rows with null or non-finite values, then deduplicate by ``vec_id``, keeping the minimum ``embedding``."""
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    rows = vectors.select(col("vec_id").cast("bigint"), "embedding").filter(
        col("vec_id").isNotNull() & is_finite
    )
    return rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def as_matrix(
    embeddings: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Stack vectors as rows of a float64 matrix, zero-padded or truncated to ``width`` (default: longest vector)."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    has_value = np.arange(max(lengths.max(initial=0), width or 0)) < lengths[:, None]
    matrix = np.zeros(has_value.shape)
    matrix[has_value] = pc.list_flatten(embeddings).to_numpy()
    return matrix[:, :width]


def search_cells(
    queries: DataFrame,
    rows: DataFrame,
    search_fn: TileSearch,
    score_type: str,
    k: int,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` rows in its assigned cells as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``cell`` (low cardinality), ``vec_id`` and ``embedding``. Within a cell, queries and rows are
    hash-partitioned into blocks by id, and each (query block, row block) pair is searched as a separate tile, so a
    skewed cell produces more tasks rather than larger ones. A query never matches the row with its own id.
    """
    ship_library(rows.sparkSession)
    num_query_blocks = _cell_block_count(queries, TILE_QUERIES)
    num_row_blocks = _cell_block_count(rows, tile_rows)

    def group_by_tile(df: DataFrame, query_block: Column, row_block: Column):
        blocks = query_block.alias("query_block"), row_block.alias("row_block")
        tiles = df.filter((num_query_blocks * num_row_blocks).isNotNull()).select(
            "cell", *blocks, "vec_id", "embedding"
        )
        return tiles.groupBy("cell", "query_block", "row_block")

    def search_tile(tile_queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return _tile_top_k(tile_queries, candidates.sort_by("vec_id"), search_fn, k)

    tile_results = (
        group_by_tile(
            queries,
            _hash_to_block(num_query_blocks),
            _replicate_to_blocks(num_row_blocks),
        )
        .cogroup(
            group_by_tile(
                rows,
                _replicate_to_blocks(num_query_blocks),
                _hash_to_block(num_row_blocks),
            )
        )
        .applyInArrow(
            search_tile, f"query_id bigint, vec_id bigint, score {score_type}"
        )
    )
    ranked = top_n_per_group(
        tile_results, ["query_id"], descending("score") + ascending("vec_id"), k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _cell_block_count(df: DataFrame, block_size: int) -> Column:
    """Return a column with the block count of each row's cell, or null if that cell is absent from ``df``."""
    counts = {
        cell: math.ceil(num_rows / block_size)
        for cell, num_rows in df.groupBy("cell").count().collect()
    }
    return get(
        lit([counts.get(cell) for cell in range(max(counts, default=0) + 1)]).cast(
            "array<bigint>"
        ),
        "cell",
    )


def _hash_to_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("vec_id"), num_blocks)


def _replicate_to_blocks(num_blocks: Column) -> Column:
    return explode(sequence(lit(0), num_blocks - 1))


def _tile_top_k(
    queries: pa.Table, rows: pa.Table, search_fn: TileSearch, k: int
) -> pa.Table:
    row_ids = rows["vec_id"].to_numpy()
    row_matrix = as_matrix(rows["embedding"])
    results = []
    for batch in (
        queries.combine_chunks().to_batches(_QUERIES_SCORED_AT_ONCE)
        if len(queries) and len(rows)
        else []
    ):
        query_ids = batch["vec_id"].to_numpy()
        query_matrix = as_matrix(batch["embedding"], row_matrix.shape[1])
        query_idx, row_idx, scores = search_fn(
            query_matrix, row_matrix, query_ids[:, None] != row_ids, k
        )
        results.append(
            pa.table(
                {
                    "query_id": query_ids[query_idx],
                    "vec_id": row_ids[row_idx],
                    "score": scores,
                }
            )
        )
    return pa.concat_tables(results) if results else pa.table({})
