import zlib

import numpy as np
import pytest

from portillon.llm.corpus import SCHEMAS
from portillon.llm.quality.bradley_terry import Ranker
from portillon.llm.quality.scoring import (
    drop_low_quality,
    rank_by_preferences,
    score_quality,
)
from portillon.llm.queries import quality_scores
from tests.llm.helpers import (
    TEXTS_SCHEMA,
    generate_text,
    read_stored_rows,
    table,
    write_corpus,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_spam(seed, num_words=80):
    """Generate deliberately corrupted synthetic text."""
    return generate_text(seed, num_words).upper().replace(" ", "$$ ")


def test_strengths_are_recovered_from_noisy_preferences():
    rng = np.random.default_rng(0)
    left, right = rng.uniform(-1, 1, (2, 20_000, 2))

    def true_strength(features):
        return 2 * features[:, 0] - 3 * np.abs(features[:, 1])

    left_wins = (
        rng.logistic(size=20_000) < true_strength(left) - true_strength(right)
    )[:, None]
    ranker = Ranker.fit(
        np.where(left_wins, left, right), np.where(left_wins, right, left)
    )
    assert np.std(ranker.strengths(left) - true_strength(left)) < 0.15


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    labels = {
        row["doc_id"]: row["quality"] for row in read_stored_rows(medium_dir, "labels")
    }
    scored = quality_scores(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    held_out_predictions = {
        row.doc_id: row.predicted
        for row in scored
        if row.held_out and row.doc_id in labels
    }
    assert (
        np.mean(
            [
                predicted == labels[doc_id]
                for doc_id, predicted in held_out_predictions.items()
            ]
        )
        >= 0.95
    )

    documents = [
        (row["doc_id"], row["text"], None, None, None)
        for row in read_stored_rows(medium_dir, "documents")
    ]
    flipped_labels = [
        (doc_id, quality ^ (doc_id in held_out_predictions), None)
        for doc_id, quality in labels.items()
    ]
    modified_dir = write_corpus(
        spark, tmp_path, documents=documents[::-1], labels=flipped_labels
    )
    assert sorted(quality_scores(spark, modified_dir).collect()) == sorted(scored)


def test_cutoff_is_exact_quantile_of_all_documents(spark):
    rows = [
        (n, generate_text(n, 40 + n) if n % 2 else generate_spam(n, 40 + n))
        for n in range(200)
    ]
    preference_pairs = [(n + 1, n) for n in range(0, 60, 2)] + [(None, 2), (999, 4)]
    preferences_df = table(spark, preference_pairs, "winner_id bigint, loser_id bigint")
    ranked = rank_by_preferences(
        table(spark, rows, TEXTS_SCHEMA), preferences_df, reject_share=0.35
    ).collect()
    cutoff = sorted(row.strength for row in ranked)[70]
    assert all(
        row.kept == (row.strength >= cutoff) == (row.score >= 0.5) for row in ranked
    )
    assert all(row.kept for row in ranked if row.doc_id % 2)


def test_quality_filter_scores_full_text_and_handles_edge_case_rows(spark):
    rows = [
        (n, generate_text(n, 80) if n % 4 else generate_spam(n)) for n in range(200)
    ]
    rows += [
        (300, generate_text(0, 2000) + generate_spam(0, 100_000)),
        (1, generate_spam(1)),
        (None, generate_text(7, 80)),
        rows[2],
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(200)] + [
        (3, None),
        (None, 0),
        (0, 1),
        (5, 7),
    ]
    documents_df = table(spark, rows, TEXTS_SCHEMA)
    filtered_df = drop_low_quality(
        documents_df,
        table(spark, labels, LABELS_SCHEMA),
        reject_share=52 / 204,
        training_rows=150,
    )
    assert filtered_df.columns == documents_df.columns
    assert sorted(row.text for row in filtered_df.collect()) == sorted(
        text for _, text in rows if "$" not in text
    )


@pytest.mark.parametrize("labels", [[], [(1, 0, 0)], [(1, 1, 0)]])
def test_keeps_all_documents_without_preferences(spark, labels):
    documents_df = table(spark, [(1, "a b"), (2, None), (3, "")], TEXTS_SCHEMA)
    scored = score_quality(
        documents_df, table(spark, labels, SCHEMAS["labels"])
    ).collect()
    assert [row.kept and 0.3 <= row.score < 0.31 for row in scored] == [True] * 3
