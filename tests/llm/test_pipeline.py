from collections import Counter

import corpus_pipeline
from portillon.llm.corpus import DOCUMENT_COLUMNS, SCHEMAS
from portillon.sources.scratch import materialize
from tests.llm.helpers import (
    generate_text,
    read_stored_rows,
    table,
    split_words,
    write_corpus,
)


def test_each_stage_transforms_previous_stage_output(spark, medium_dir):
    rows = [tuple(row.values()) for row in read_stored_rows(medium_dir, "documents")]
    labels = {
        row["doc_id"]: row["quality"] for row in read_stored_rows(medium_dir, "labels")
    }
    input_line_counts = Counter(
        line for row in rows for line in set(row[1].split("\n"))
    )
    long_high_quality_rows = (
        row for row in rows if labels.get(row[0]) and len(row[1]) > 2000
    )
    original = next(
        row
        for row in long_high_quality_rows
        if input_line_counts[row[1].split("\n")[1]] == 1
    )
    near_duplicate = (5000, original[1].replace(" ", "  ") + " The end.", *original[2:])
    edge_case_rows = [
        (5001, None, None, None, None),
        (5002, "", "en", "src1", 0),
        (None, generate_text(0, 90), "en", "src1", 1),
        original,
    ]

    results = []
    df = table(spark, [*rows, near_duplicate, *edge_case_rows], SCHEMAS["documents"])
    for _, stage in corpus_pipeline.STAGES:
        assert not results or tuple(df.columns) == DOCUMENT_COLUMNS
        df = materialize(stage(spark, df, medium_dir))
        results.append(df.collect())
    filtered, line_deduped, doc_deduped, mixed, pieces = results

    retained_ids = {row.doc_id for row in filtered}
    assert sum(
        (doc_id in retained_ids) == bool(quality) for doc_id, quality in labels.items()
    ) >= 0.97 * len(labels)
    deduped_line_counts = Counter(
        line
        for _, text in {row[:2] for row in line_deduped}
        for line in set(text.split("\n"))
    )
    assert (
        len(line_deduped) == len(filtered)
        and max(count for line, count in deduped_line_counts.items() if len(line) >= 20)
        < 3
    )
    deduped_id_counts = Counter(row.doc_id for row in doc_deduped)
    assert (
        5000 in retained_ids
        and 5000 not in deduped_id_counts
        and deduped_id_counts[original[0]] == 1
    )
    assert {row.doc_id for row in mixed} < set(deduped_id_counts) and max(
        Counter(row.doc_id for row in mixed).values()
    ) > 1
    words_in, words_out = (
        sum(len(split_words(row.text)) for row in result)
        for result in (doc_deduped, mixed)
    )
    assert abs(words_out - words_in) <= 20 and all(
        row.n_chars == len(row.text) for row in line_deduped + mixed
    )
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == Counter(
        row.doc_id for row in mixed
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).collect() == []
