from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from portillon.llm.mixing.blocks import mix_sources
from portillon.llm.mixing.schedule import (
    SamplingSchedule,
    compute_capped_targets,
    permuted,
)
from portillon.llm.queries import rotating_weights, source_mix
from tests.helpers import get_executed_plan, session_options
from tests.llm.helpers import generate_text, read_stored_rows, table, split_words

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 1000), min_size=1, max_size=9))
def test_capped_targets_match_iterative_redistribution(sizes):
    weights = np.array(rotating_weights(sizes))
    is_capped = np.zeros(len(sizes), bool)
    caps = 3 * np.array(sizes)
    for _ in sizes:
        targets = np.where(
            is_capped,
            caps,
            (sum(sizes) - caps[is_capped].sum()) * weights / weights[~is_capped].sum(),
        )
        is_capped |= targets > caps
    assert [
        float(t) for t in compute_capped_targets(sizes, weights.tolist(), sum(sizes), 3)
    ] == pytest.approx(targets)


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 64, 1000])
def test_every_key_produces_a_permutation(size):
    first, second = (
        permuted(np.arange(size), np.full(size, size), np.full(size, key, np.uint64))
        for key in (1, 2)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 64 or (first == second).mean() < 0.2


def test_shards_are_full_with_multinomial_source_counts(spark):
    sizes = np.array([40_005, 300_000, 0])
    slots = (
        SamplingSchedule(sizes, np.array([100_003, 100_000, 0]), 10, 100, seed=0)
        .slots(spark)
        .toPandas()
    )
    assert slots.groupby("source_number").words.sum().to_dict() == {
        0: 100_003,
        1: 100_000,
    }
    assert not slots.duplicated(["source_number", "epoch", "block"]).any()
    shards = slots.groupby("shard")
    assert (
        shards.size().between(98, 101).all()
        and (shards.slot.max() + 1 == shards.slot.nunique()).all()
    )
    assert 4 < shards.source_number.sum().std() < 6


def test_source_mix_meets_each_source_target(spark, medium_dir):
    documents = {
        row["doc_id"]: row for row in read_stored_rows(medium_dir, "documents")
    }
    rows = source_mix(spark, medium_dir).collect()
    sizes = Counter()
    sampled_words = Counter()
    for row in rows:
        assert (
            row.size == len(split_words(documents.pop(row.doc_id)["text"]))
            and 0 <= row.taken <= 3 * row.size
        )
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    sources = sorted(sizes)
    targets = compute_capped_targets(
        [sizes[source] for source in sources],
        rotating_weights(sources),
        sizes.total(),
        3,
    )
    assert not documents and sampled_words == dict(
        zip(sources, map(round, targets), strict=True)
    )
    assert {(row.source, row.source_size, row.target) for row in rows} == {
        (source, sizes[source], float(target))
        for source, target in zip(sources, targets, strict=True)
    }


def test_word_counts_agree_across_accounts_blocks_and_passages(spark):
    rows = [
        (n, "\n ".join(f"d{n}w{w}" for w in range(n % 23)) + " ", "bbbbbbbbaZ"[n % 10])
        for n in range(150)
    ]
    rows += [
        (200, "  tiny\tsource", None),
        (201, " ".join(f"d201w{w}" for w in range(3000)), "b"),
    ]
    documents_df = table(spark, rows, DOCUMENTS_SCHEMA)
    mix = mix_sources(documents_df, rotating_weights, block_words=8, shard_blocks=16)
    accounts, blocks, passages = (
        mix.accounts().collect(),
        mix.blocks().collect(),
        mix.passages(),
    )
    assert passages.columns == documents_df.columns
    passages = passages.collect()

    block_word_counts = Counter(
        word for block in blocks for text in block.texts for word in split_words(text)
    )
    assert block_word_counts == Counter(
        word for row in passages for word in split_words(row.text)
    )
    assert max(block_word_counts.values()) == 3
    assert +Counter({row.doc_id: row.taken for row in accounts}) == Counter(
        row.doc_id for row in passages for _ in split_words(row.text)
    )
    assert sum(len(split_words(" ".join(block.texts))) != 8 for block in blocks) <= 12
    texts = {doc_id: text for doc_id, text, _ in rows}
    assert all(row.text in texts[row.doc_id] for row in passages)
    assert [row.text for row in passages if row.doc_id == 200] == [texts[200]] * 3

    repartitioned_mix = mix_sources(
        documents_df.repartition(7), rotating_weights, block_words=8, shard_blocks=16
    )
    assert sorted(map(repr, repartitioned_mix.spans.collect())) == sorted(
        map(repr, mix.spans.collect())
    )


def test_span_join_shuffles_texts_once(spark):
    rows = [(n, generate_text(n, 20), "a") for n in range(10)]
    passages_df = mix_sources(table(spark, rows, DOCUMENTS_SCHEMA), {"a": 1}).passages()
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(passages_df)
    assert (
        "SortMergeJoin [document" in plan
        and plan.count("Exchange hashpartitioning(document") == 2
    )
    assert sorted(row[:3] for row in passages_df.collect()) == rows


def test_mixing_handles_edge_case_rows(spark):
    text = generate_text(0, 10)
    rows = [
        (1, None, "a"),
        (2, "", "empty"),
        (3, text, "a"),
        (3, text, "a"),
        (None, text, "a"),
        (4, text * 3, "other"),
    ]
    mix = mix_sources(
        table(spark, rows, DOCUMENTS_SCHEMA),
        {"a": 1, "empty": 5},
        total_share=9,
        max_epochs=2,
    )
    assert Counter((row.doc_id, row.taken) for row in mix.accounts().collect()) == {
        (1, 0): 1,
        (2, 0): 1,
        (3, 20): 2,
        (None, 20): 1,
        (4, 0): 1,
    }
    assert Counter((row.doc_id, row.text) for row in mix.passages().collect()) == {
        (3, text): 4,
        (None, text): 2,
    }


@pytest.mark.parametrize(
    ("weights", "options"),
    [
        (rotating_weights, {}),
        ({"s1": 0.1, "é": 2.5, None: 1}, {"total_share": 9, "max_epochs": 1.5}),
        (
            lambda sources: [
                1 / (len(sources) - index) for index in range(len(sources))
            ],
            {"total_share": 2.2},
        ),
    ],
)
def test_distributed_scheduling_matches_single_process(
    spark, monkeypatch, weights, options
):
    sources = [None, "", "é", "Z", *(f"s{n}" for n in range(57))]
    rows = [
        (n, generate_text(n, (n % 61) ** 2 // 30), sources[-1 - n % 61])
        for n in range(150)
    ]

    def run_mix():
        mix = mix_sources(
            table(spark, rows, DOCUMENTS_SCHEMA),
            weights,
            block_words=8,
            shard_blocks=4,
            **options,
        )
        return Counter(mix.accounts().collect()), Counter(
            mix.spans.drop("shard", "slot").collect()
        )

    single_process_result = run_mix()
    monkeypatch.setattr("portillon.llm.mixing.blocks.MOST_SOURCES", 5)
    assert run_mix() == single_process_result


def test_many_small_sources_fill_all_shards(spark, monkeypatch):
    monkeypatch.setattr("portillon.llm.mixing.blocks.MOST_SOURCES", 5)
    documents_df = table(
        spark, [(n, "one two", f"s{n}") for n in range(3000)], DOCUMENTS_SCHEMA
    )
    spans = mix_sources(
        documents_df, rotating_weights, shard_blocks=50
    ).spans.toPandas()
    shard_sizes = spans.groupby("shard").size()
    assert spans.length.sum() == 6000 and not spans.duplicated(["shard", "slot"]).any()
    assert len(shard_sizes) == 80 and shard_sizes.between(40, 60).all()
