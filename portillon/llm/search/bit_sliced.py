"""Exact top-k search by integer inner product, using a bit-sliced index.

Based on Rinfret, O'Neil and O'Neil, "Bit-Sliced Index Arithmetic" (2001). An integer column is stored as *bit slices*:
the first array axis indexes the two's complement bits, and the last indexes 64-bit words holding one bit per row.
Each bitwise operation on a word therefore processes 64 rows.
"""

import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from portillon.llm.search.vectors import TILE_ROWS, search_cells, clean_vectors
from portillon.sources.scratch import materialize


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    *,
    k: int = 20,
    scale: float = 64.0,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the top ``k`` matches per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``embedding``. Components are quantised to ``floor(scale * x)``, and the score is
    the inner product of the quantised vectors. Ties go to the smaller id. A query never matches its own id, and returns
    all other rows if there are fewer than ``k``. Rows with a null id, a null vector, or a null or non-finite component
    are dropped. Duplicate ids resolve to the lexicographically smallest vector, and shorter vectors are zero-padded.
    An error is raised if scores could overflow 64 bits at the given ``scale``.
    """
    vectors_df, queries_df = (
        materialize(clean_vectors(df).withColumn("cell", lit(0)))
        for df in (vectors, queries)
    )
    return search_cells(
        queries_df, vectors_df, partial(_search_tile, scale), "bigint", k, tile_rows
    )


def _search_tile(
    scale: float, queries: np.ndarray, rows: np.ndarray, allowed: np.ndarray, k: int
):
    weights = np.floor(scale * queries)
    values = np.floor(scale * rows)
    # The product of the norms bounds every score. Partial sums may overflow, but two's complement wraparound cancels.
    score_bound = math.prod(
        max(np.linalg.norm(matrix, axis=1).max(), 1) for matrix in (weights, values)
    ) * (1 + 1e-9)
    if not score_bound < 2**63:
        raise OverflowError(f"scores at scale {scale} may not fit in 64 bits")
    index = to_bit_slices(values.astype(np.int64).T, int(score_bound).bit_length() + 1)
    scores = weighted_sums(index, weights.astype(np.int64))
    query_idx, row_idx = find_top_k_rows(scores, _pack_bitmaps(allowed), k)
    return query_idx, row_idx, decode_values_at(scores, query_idx, row_idx)


def to_bit_slices(columns: np.ndarray, num_bits: int) -> np.ndarray:
    """Encode integers of shape (columns, rows) as bit slices of shape (bits, columns, words)."""
    return np.stack(
        [_pack_bitmaps((columns >> bit & 1).astype(bool)) for bit in range(num_bits)]
    )


def decode_values_at(
    slices: np.ndarray, column_idx: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    """Decode the integers at the given (column, row) indices from bit slices."""
    bits = (
        slices[:, column_idx, row_idx // 64] >> (row_idx % 64).astype(np.uint64) & 1
    ).astype(np.int64)
    bits[-1] *= -1
    return (bits << np.arange(len(slices))[:, None]).sum(axis=0)


def weighted_sums(index: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute a weighted sum of the index columns for each query in ``weights``, as slices (bits, queries, words)."""
    sums = _CarrySaveAccumulator(len(index), len(weights), index.shape[-1])
    for column_idx in range(index.shape[1]):
        factors, inverse_idx = np.unique(weights[:, column_idx], return_inverse=True)
        sums.add(
            _multiply_slices(index[:, column_idx], factors).take(inverse_idx, axis=1)
        )
    return sums.resolved()


def find_top_k_rows(
    scores: np.ndarray, allowed: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, row) indices of each query's ``k`` highest allowed scores.

    Slices are scanned from the most significant bit, tracking the rows already ``selected`` for the top k and the
    remaining ``candidates``. Candidates left at the end are exactly tied and fill the remaining slots in row order.
    """
    selected = np.zeros_like(allowed)
    candidates = allowed
    for bitmap in (~scores[-1], *scores[-2::-1]):
        expanded = selected | candidates & bitmap
        within_k = _popcount(expanded) <= k
        selected = np.where(within_k, expanded, selected)
        candidates = candidates & np.where(within_k, ~bitmap, bitmap)
    is_tied = _flags(candidates)
    return np.nonzero(
        _flags(selected)
        | is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= k - _popcount(selected))
    )


class _CarrySaveAccumulator:
    """Carry-save adder for bit slices. Each addend costs five bitmap operations; carries propagate once, at the end."""

    def __init__(self, *shape: int):
        self._total, self._carry, self._both = np.zeros((3, *shape), np.uint64)

    def add(self, addend: np.ndarray) -> None:
        """Add bit slices to the running sum, overwriting ``addend`` as scratch space."""
        np.bitwise_and(self._total, addend, out=self._both)
        self._total ^= addend
        np.bitwise_and(self._total, self._carry, out=addend)
        self._total ^= self._carry
        np.bitwise_or(self._both[:-1], addend[:-1], out=self._carry[1:])

    def resolved(self, plus_one: np.ndarray | int = 0) -> np.ndarray:
        """Propagate the carries and return the sums as bit slices, using the ``plus_one`` bitmap as the carry-in."""
        result = self._total ^ self._carry
        generated_carries = self._total & self._carry
        carry = plus_one
        for bit_slice, generated_carry in zip(result, generated_carries, strict=True):
            carry_out = bit_slice & carry | generated_carry
            bit_slice ^= carry
            carry = carry_out
        return result


def _multiply_slices(column: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Multiply bit slices (bits, words) by each factor, using shift-and-add on the column or its negation."""
    negation = _CarrySaveAccumulator(*column.shape)
    negation.add(~column)
    addends = np.stack(
        [np.zeros_like(column), column, negation.resolved(plus_one=2**64 - 1)], axis=1
    )
    products = _CarrySaveAccumulator(len(column), len(factors), column.shape[-1])
    for shift in range(int(np.abs(factors).max()).bit_length()):
        products.add(
            addends.take(np.sign(factors) * (np.abs(factors) >> shift & 1), axis=1)
        )
        addends[1:], addends[0] = addends[:-1].copy(), 0
    return products.resolved()


def _pack_bitmaps(mask: np.ndarray) -> np.ndarray:
    padded = np.pad(mask, ((0, 0), (0, -mask.shape[1] % 64)))
    return np.ascontiguousarray(np.packbits(padded, axis=1, bitorder="little")).view(
        "<u8"
    )


def _flags(bitmaps: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmaps.view(np.uint8), axis=1, bitorder="little").view(bool)


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, keepdims=True, dtype=np.int64)
