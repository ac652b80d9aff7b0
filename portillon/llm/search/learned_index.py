"""Approximate nearest neighbour search by inner product, using learned cells, query routing and exact reranking."""

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import exists, lit

from portillon.llm.search.router import Router
from portillon.llm.search.vectors import as_matrix, search_cells, clean_vectors
from portillon.llm.tasks import ship_library
from portillon.operators.joins import lookup
from portillon.operators.ordering import ascending, top_n
from portillon.sources.scratch import materialize

log = logging.getLogger(__name__)

SAMPLE_ROWS = 16_384
CALIBRATION_QUERIES = 256

_SAMPLE_ROWS_PER_CELL = 32
_ROUTING_BATCH_SIZE = 1024


def approximate_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    *,
    k: int = 20,
    recall: float = 0.95,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the approximate top ``k`` per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``embedding``. The index is trained on up to ``sample_rows`` vectors but contains
    every vector. The probe count is calibrated against brute-force search to reach the target ``recall``; data without
    cluster structure needs many probes. The score is the double-precision inner product of the original vectors.

    Ties go to the smaller id. A query never matches its own id, and returns all other rows if there are fewer than
    ``k``. Rows with a null id, a null or zero vector, or a null or non-finite component are dropped. Duplicate ids
    resolve to the lexicographically smallest vector, and shorter vectors are zero-padded.
    """
    index = LearnedIndex.build(vectors, sample_rows=sample_rows)
    recall_curve = index.recall_by_probes(queries, k)
    probes = min(int(np.searchsorted(recall_curve, recall)) + 1, len(recall_curve))
    log.info(
        "probing %d of %d cells; measured recall %.3f",
        probes,
        len(recall_curve),
        recall_curve[probes - 1],
    )
    return index.search(queries, k, probes)


@dataclass(frozen=True)
class LearnedIndex:
    """Vector index that assigns each vector to its most probable cell, as predicted by the router."""

    router: Router
    rows: DataFrame
    cell_sizes: np.ndarray

    @classmethod
    def build(
        cls, vectors: DataFrame, *, sample_rows: int = SAMPLE_ROWS, seed: int = 0
    ) -> Self:
        """Fit the router on a sample and index every vector. The number of cells scales with sqrt(row count)."""
        valid_vectors = materialize(_filter_nonzero_vectors(vectors))
        sample = as_matrix(
            _sample_vectors(valid_vectors, sample_rows, seed).toArrow()["embedding"]
        )
        num_cells = max(
            min(
                math.isqrt(valid_vectors.count()) // 4,
                len(sample) // _SAMPLE_ROWS_PER_CELL,
            ),
            1,
        )
        router = Router.fit(sample, num_cells, seed)
        rows = materialize(
            _route_to_cells(
                valid_vectors,
                router,
                lambda ranked_cells: np.ones(len(ranked_cells), int),
            )
        )
        cell_sizes = dict(rows.groupBy("cell").count().collect())
        return cls(
            router,
            rows,
            np.array([cell_sizes.get(cell, 0) for cell in range(num_cells)]),
        )

    def search(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        """Search each query's ``probes`` most probable cells, probing more if needed to cover ``k`` other rows."""
        cell_sizes = self.cell_sizes

        def count_probes(ranked_cells: np.ndarray) -> np.ndarray:
            return np.maximum(
                probes, (cell_sizes[ranked_cells].cumsum(axis=1) <= k).sum(axis=1) + 1
            )

        routed_queries = _route_to_cells(
            materialize(_filter_nonzero_vectors(queries)), self.router, count_probes
        )
        return search_cells(routed_queries, self.rows, _rerank, "double", k)

    def recall_by_probes(
        self, queries: DataFrame, k: int, sample_size: int = CALIBRATION_QUERIES
    ) -> np.ndarray:
        """Measure recall at 1, 2, ... probes against brute-force results for a sample of the queries."""
        sampled_queries = materialize(
            _sample_vectors(_filter_nonzero_vectors(queries), sample_size, seed=1)
        )
        single_cell_dfs = (
            df.withColumn("cell", lit(0)) for df in (sampled_queries, self.rows)
        )
        ground_truth = materialize(search_cells(*single_cell_dfs, _rerank, "double", k))
        true_neighbours = lookup(
            ground_truth, self.rows.select("vec_id", "cell"), ["vec_id"], how="inner"
        ).toArrow()
        if not len(true_neighbours):
            return np.ones(self.router.cells)
        query_table = sampled_queries.toArrow().sort_by("vec_id")
        ranked_cells = self.router.ranked_cells(
            as_matrix(query_table["embedding"], self.router.dimensions)
        )
        query_idx = np.searchsorted(
            query_table["vec_id"].to_numpy(), true_neighbours["query_id"].to_numpy()
        )
        cell_ranks = ranked_cells.argsort(axis=1)[
            query_idx, true_neighbours["cell"].to_numpy()
        ]
        return np.bincount(cell_ranks, minlength=self.router.cells).cumsum() / len(
            cell_ranks
        )


def _filter_nonzero_vectors(vectors: DataFrame) -> DataFrame:
    return clean_vectors(vectors.filter(exists("embedding", lambda x: x != 0)))


def _sample_vectors(vectors: DataFrame, sample_size: int, seed: int) -> DataFrame:
    return top_n(vectors, ascending(f"xxhash64(vec_id, {seed})", "vec_id"), sample_size)


def _route_to_cells(
    vectors: DataFrame,
    router: Router,
    cell_count_fn: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Emit one row per vector and ``cell`` for the vector's n most probable cells, where ``cell_count_fn`` gives n."""
    ship_library(vectors.sparkSession)

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROUTING_BATCH_SIZE):
                chunk = batch.slice(start, _ROUTING_BATCH_SIZE)
                ranked_cells = router.ranked_cells(
                    as_matrix(chunk["embedding"], router.dimensions)
                )
                row_idx, cell_ranks = np.nonzero(
                    np.arange(router.cells) < cell_count_fn(ranked_cells)[:, None]
                )
                yield chunk.take(row_idx).append_column(
                    "cell", pa.array(ranked_cells[row_idx, cell_ranks], pa.int32())
                )

    return vectors.mapInArrow(route_batches, vectors.withColumn("cell", lit(0)).schema)


def _rerank(queries: np.ndarray, rows: np.ndarray, allowed: np.ndarray, k: int):
    """Select candidates by matrix product, then rescore in a fixed summation order so equal vectors tie exactly."""
    approx = np.where(allowed, queries @ rows.T, -np.inf)
    kth = min(k, len(rows))
    tol = 1e-12 * np.linalg.norm(queries, axis=1) * np.linalg.norm(rows, axis=1).max()
    query_idx, row_idx = np.nonzero(
        allowed
        & (approx >= (np.partition(approx, -kth, axis=1)[:, -kth] - tol)[:, None])
    )
    scores = np.zeros(len(query_idx))
    for query_components, row_components in zip(
        queries.T.copy(), rows.T.copy(), strict=True
    ):
        scores += query_components[query_idx] * row_components[row_idx]
    sort_order = np.lexsort((row_idx, -scores, query_idx))
    top_k_idx = sort_order[
        np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
    ]
    return query_idx[top_k_idx], row_idx[top_k_idx], scores[top_k_idx]
