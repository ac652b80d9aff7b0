import random
from itertools import combinations

import numpy as np
import pytest

from portillon.llm.dedup.near_duplicates import (
    _plan_cross_block_comparisons,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from portillon.llm.dedup.signatures import MinHashScheme, shingle_set
from tests.helpers import session_options
from tests.llm.helpers import TEXTS_SCHEMA, generate_text, table, split_words


def brute_force_components(rows, shingle_words):
    shingles = {}
    for doc_id, text in rows:
        words = split_words(text)
        shingles[doc_id] = {
            tuple(words[start : start + shingle_words])
            for start in range(max(len(words) - shingle_words + 1, 1))
        } - {()}
    component_ids = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        if shingles[left] and 100 * len(shingles[left] & shingles[right]) >= 80 * len(
            shingles[left] | shingles[right]
        ):
            low, high = sorted((component_ids[left], component_ids[right]))
            component_ids = {
                doc_id: low if label == high else label
                for doc_id, label in component_ids.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), label, label == doc_id)
        for doc_id, label in component_ids.items()
    )


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


@pytest.mark.parametrize(
    "code",
    [
        MinHashScheme(),
        MinHashScheme(bits=1, chunk_symbols=16, chunks=4, chunk_errors=2),
    ],
)
def test_signatures_within_radius_always_share_an_index_key(spark, code):
    """Spread mismatches evenly across chunks (the worst case); one beyond the radius must leave no shared key."""
    rng = np.random.default_rng(0)
    signatures = [np.zeros(code.symbols, np.uint16)]
    for is_within_radius in (1, 0) * 20:
        errors = np.tile(
            np.arange(code.chunk_symbols) <= code.chunk_errors, (code.chunks, 1)
        )
        errors[rng.integers(code.chunks), 0] = not is_within_radius
        signatures.append(rng.permuted(errors, axis=1).ravel().astype(np.uint16))
    rows = [
        (node, code.chunked(signature)) for node, signature in enumerate(signatures)
    ]
    keys = code.index_keys(
        spark.createDataFrame(rows, "node bigint, signature array<bigint>")
    ).collect()
    reference_keys = {row.key for row in keys if row.node == 0}
    expected_nodes = {
        node
        for node, signature in enumerate(signatures)
        if signature.sum() <= code.radius
    }
    assert {
        row.node for row in keys if row.key in reference_keys
    } == expected_nodes and len(expected_nodes) == 21


def test_signature_distance_follows_binomial_distribution_assumed_by_radius():
    scheme, distances = MinHashScheme(), []
    for trial in range(600):
        words = [f"w{trial}x{n}".encode() for n in range(103)]
        full_signature, prefix_signature = (
            scheme.signature(shingle_set(b" ".join(part), 4))
            for part in (words, words[:83])
        )
        distances.append(np.count_nonzero(full_signature != prefix_signature))
    assert np.mean(distances) == pytest.approx(192 * 0.2, abs=1)
    assert np.std(distances) == pytest.approx((192 * 0.2 * 0.8) ** 0.5, abs=0.6)
    assert scheme.miss_probability(0.8) < 1e-5


@pytest.mark.parametrize("block_bytes", [2**22, 9000])
def test_near_duplicate_groups_match_brute_force(spark, block_bytes):
    rng = random.Random(0)
    base_text = generate_text(0, 120)
    notice = generate_text(1, 30)
    texts = [apply_random_edits(base_text, rng.randrange(5), rng) for _ in range(120)]
    edit_chain = [generate_text(2, 120)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, rng))
    texts += (
        edit_chain
        + [f"{notice} {generate_text(n, n % 12)}" for n in range(40)]
        + [generate_text(n, 50) for n in range(100, 130)]
    )
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))

    expected = brute_force_components(rows, 4)
    groups_df = find_near_duplicate_groups(
        table(spark, rows, TEXTS_SCHEMA), shingle_words=4, block_bytes=block_bytes
    )
    assert sorted(map(tuple, groups_df.collect())) == expected
    assert 40 < sum(is_kept for *_, is_kept in expected) < 120


def test_grouping_uses_inclusive_threshold_and_handles_edge_case_rows(spark):
    words = [f"w{n}" for n in range(104)]
    long_text = generate_text(0, 80_000)
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:84])),
        (3, " ".join(words[21:])),
        (4, None),
        (5, ""),
        (6, " "),
    ]
    rows += [
        (7, "Two words"),
        (8, "two\nWORDS"),
        (8, "two\nWORDS"),
        (None, "two words"),
        (9, long_text),
        (10, long_text + " x"),
    ]
    rows += [
        (11, "bridge one"),
        (12, "bridge one"),
        (12, "bridge two"),
        (13, "bridge two"),
    ]
    actual = find_near_duplicate_groups(table(spark, rows, TEXTS_SCHEMA)).collect()
    assert len(actual) == len(rows)
    assert {row.doc_id: row.component_id for row in actual if not row.kept} == {
        2: 1,
        8: 7,
        10: 9,
        12: 11,
        13: 11,
        None: None,
    }
    assert [row.n_shingles for row in actual if row.doc_id in (4, 5, 6)] == [0, 0, 0]


def test_deduplication_keeps_one_row_per_group(spark):
    documents_df = table(
        spark, [(1, "a b"), (1, "a b"), (2, "A B"), (3, None), (4, None)], TEXTS_SCHEMA
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert sorted((row.doc_id, row.text) for row in deduplicated_df.collect()) == [
        (1, "a b"),
        (3, None),
        (4, None),
    ]


def test_rejects_minhash_scheme_that_would_miss_pairs(spark):
    with pytest.raises(ValueError, match="would miss pairs"):
        find_near_duplicate_groups(table(spark, [], TEXTS_SCHEMA), threshold_percent=60)


def max_output_rows(plan):
    """Return the largest output row count of any operator in an executed plan."""
    metric = plan.metrics().get("numOutputRows")
    children = plan.children()
    child_max_rows = [
        max_output_rows(children.apply(index)) for index in range(children.size())
    ]
    return max([metric.get().value() if metric.isDefined() else 0, *child_max_rows])


def test_keys_sharing_blocks_do_not_cause_join_fan_out(spark):
    members = [
        (key, node, node, 1, node % 2, node % 20, node > 0)
        for key in range(50)
        for node in range(40)
    ]
    schema = "key long, node long, component long, weight long, home long, block long, stray boolean"
    with session_options(spark, {"spark.sql.adaptive.enabled": "false"}):
        comparisons_df = _plan_cross_block_comparisons(
            spark.createDataFrame(members, schema)
        )
        actual = sorted((row.node, row.host) for row in comparisons_df.collect())
    assert actual == [
        (node, block)
        for node in range(1, 40)
        for block in range(20)
        if block != node % 20
    ]
    assert max_output_rows(comparisons_df._jdf.queryExecution().executedPlan()) <= len(
        members
    )
