import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from portillon.llm.corpus import SCHEMAS
from portillon.llm.queries import approximate_neighbours
from portillon.llm.search import vectors as tiling
from portillon.llm.search.bit_sliced import (
    exact_top_k,
    to_bit_slices,
    decode_values_at,
    weighted_sums,
)
from portillon.llm.search.learned_index import LearnedIndex, approximate_top_k
from portillon.llm.search.router import balanced_partition, build_knn_graph
from tests.helpers import assert_same_rows
from tests.llm.helpers import read_stored_rows, table


def create_embeddings_df(spark, matrix):
    return table(spark, list(enumerate(matrix.tolist())), SCHEMAS["embeddings"])


def brute_force_neighbours(matrix, query_ids, k):
    rows = []
    for query_id in query_ids:
        scores = (matrix * matrix[query_id]).sum(axis=1)
        top_k_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id].item())
            for rank, vec_id in enumerate(top_k_ids, 1)
        ]
    return rows


def recall(retrieved, ground_truth):
    return len(
        {(row[0], row[2]) for row in retrieved}
        & {(row[0], row[2]) for row in ground_truth}
    ) / len(ground_truth)


def generate_clustered_vectors(num_rows, num_clusters=12):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(num_clusters, 16))[
        np.arange(num_rows) % num_clusters
    ] + 0.3 * rng.normal(size=(num_rows, 16))
    return (
        (points / np.linalg.norm(points, axis=1, keepdims=True))
        .astype(np.float32)
        .astype(float)
    )


@settings(deadline=None, database=None)
@given(st.integers(0, 2**32), st.integers(1, 200), st.integers(1, 29))
def test_bit_sliced_arithmetic_matches_integer_arithmetic(seed, num_rows, bits):
    rng = np.random.default_rng(seed)
    columns = rng.integers(-(2**bits), 2**bits, (5, num_rows))
    weights = rng.integers(-(2**bits), 2**bits, (3, 5))
    sums = weighted_sums(to_bit_slices(columns, 2 * bits + 4), weights)
    assert (
        decode_values_at(sums, *np.indices((3, num_rows)).reshape(2, -1)).tolist()
        == (weights @ columns).ravel().tolist()
    )


def test_exact_search_resolves_ties_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(tiling, "TILE_QUERIES", 16)
    matrix = np.random.default_rng(0).integers(-3, 3, (400, 3)) / 128
    matrix[::3] = matrix[0]
    vectors_df = create_embeddings_df(spark, matrix)
    neighbours_df = exact_top_k(
        vectors_df, vectors_df.filter("vec_id % 10 = 0"), k=7, tile_rows=70
    )
    assert_same_rows(
        neighbours_df.collect(),
        brute_force_neighbours(np.floor(64 * matrix).astype(int), range(0, 400, 10), 7),
    )


def test_search_handles_edge_case_vectors(spark):
    rows = [
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (2, [2.0]),
        (2, [3.0]),
        (3, []),
        (None, [9.0]),
        (4, [-1.0, 0.5, 7.0]),
    ]
    vectors_df = table(
        spark,
        [*rows, (5, None), (6, [None]), (7, [float("nan")])],
        SCHEMAS["embeddings"],
    )
    queries_df = vectors_df.filter("vec_id IN (1, 5, 6, 7)")
    assert_same_rows(
        exact_top_k(vectors_df, queries_df, scale=2).collect(),
        [(1, 1, 2, 8), (1, 2, 3, 0), (1, 3, 4, -2)],
    )
    assert_same_rows(
        approximate_top_k(vectors_df, queries_df).collect(),
        [(1, 1, 2, 2.0), (1, 2, 4, -0.5)],
    )
    with pytest.raises(Exception, match="may not fit in 64 bits"):
        exact_top_k(vectors_df, queries_df, scale=2.0**40).collect()


def test_graph_partition_is_balanced_and_preserves_clusters():
    points = generate_clustered_vectors(1200)
    graph = build_knn_graph(points, 10)
    labels = balanced_partition(graph, points, 6, np.random.default_rng(0))
    assert np.bincount(labels).max() <= 1.05 * 200
    assert (labels[graph] != labels[:, None]).mean() < 0.15


def test_search_has_high_recall_with_few_probes_and_is_exact_with_all_probes(spark):
    matrix = generate_clustered_vectors(3000)
    matrix[1::3] = matrix[1]
    vectors_df = create_embeddings_df(spark, matrix)
    queries_df = vectors_df.filter("vec_id % 47 = 0")
    ground_truth = brute_force_neighbours(matrix, range(0, 3000, 47), 10)
    index = LearnedIndex.build(vectors_df, sample_rows=800)

    assert index.cell_sizes.sum() == 3000 and index.router.cells == 13
    actual_recall = recall(
        index.search(queries_df, 10, probes=3).collect(), ground_truth
    )
    assert actual_recall >= 0.9 and index.recall_by_probes(queries_df, 10)[
        2
    ] == pytest.approx(actual_recall)
    assert_same_rows(index.search(queries_df, 10, probes=13).collect(), ground_truth)
    assert index.search(queries_df.filter("vec_id = 0"), 2500, probes=1).count() == 2500


def test_recall_on_unclustered_embeddings(spark, medium_dir):
    matrix = np.array(
        [row["embedding"] for row in read_stored_rows(medium_dir, "embeddings")]
    )
    ground_truth = brute_force_neighbours(matrix, range(0, len(matrix), 20), 20)
    retrieved = approximate_neighbours(spark, medium_dir).collect()
    assert (
        len(retrieved) == len(ground_truth) and recall(retrieved, ground_truth) >= 0.9
    )
    assert all(
        row.score == pytest.approx(matrix[row.query_id] @ matrix[row.vec_id], abs=1e-14)
        for row in retrieved
    )
