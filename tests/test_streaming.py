"""Streaming output is the same regardless of arrival order, batching or restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from portillon.sources.atomic import IncrementalTable
from portillon.streaming.alerts import stream_critical_lines, stream_saturation_alerts
from portillon.streaming.early_warnings import (
    stream_early_warnings,
    summarize_warning_outcomes,
)
from portillon.streaming.landing import stream_raw_ingest
from portillon.streaming.load import stream_frequentation_upsert, stream_line_load
from tests.helpers import (
    add_file,
    assert_matches_sql,
    assert_same_rows,
    counts,
    read_source_rows,
    get_job_sql,
    write_sources,
)

TABLE_STREAMS = [
    stream_line_load,
    stream_saturation_alerts,
    stream_frequentation_upsert,
    stream_critical_lines,
]


@pytest.fixture
def file_by_file(settings):
    return replace(settings, stream_batch_bytes=1)


def split_shuffled_rows(source_dir, table, num_splits):
    rows = read_source_rows(source_dir, table)
    random.Random(num_splits).shuffle(rows)
    return [rows[i::num_splits] for i in range(num_splits)]


@pytest.mark.parametrize("job", [stream_raw_ingest, *TABLE_STREAMS])
def test_shuffled_batches_match_sql_across_restarts(
    spark, awkward_dir, file_by_file, tmp_path, job
):
    source_dir = str(tmp_path / "source")
    add_file(source_dir, "stations", read_source_rows(awkward_dir, "stations"))
    validations_1, validations_2, validations_3 = split_shuffled_rows(
        awkward_dir, "validations", 3
    )
    punctuality_1, punctuality_2 = split_shuffled_rows(awkward_dir, "regularite", 2)
    files_per_run = [
        [
            ("validations", validations_1),
            ("validations", validations_2),
            ("regularite", punctuality_1),
        ],
        [("validations", validations_3), ("regularite", punctuality_2)],
        [],
    ]
    for files in files_per_run:
        for table, rows in files:
            add_file(source_dir, table, rows)
        assert_matches_sql(
            job(spark, source_dir, file_by_file), get_job_sql(job), source_dir
        )
    assert (
        len(
            list(
                Path(file_by_file.warehouse_dir).glob(
                    "streams/*/_checkpoint/commits/[0-9]"
                )
            )
        )
        == 3
    )


@pytest.mark.parametrize(
    ("job", "changes_before_stop"),
    [
        *[(job, 1) for job in TABLE_STREAMS],
        (stream_frequentation_upsert, 2),
        (stream_critical_lines, 2),
    ],
)
def test_batch_replay_after_failure_is_idempotent(
    spark, settings, tmp_path, monkeypatch, job, changes_before_stop
):
    source_dir = write_sources(
        tmp_path / "source",
        validations=counts(
            ("2025-01-06", 8, 1, "A", 6000), ("2025-01-06", 9, 1, "A", 7000)
        ),
        regularite=[(1, date(2025, 1, 6), "A", 70.0, 9, 4.0)],
    )
    original_rewrite = IncrementalTable.rewrite
    rewrite_results = []

    def rewrite_then_fail(*args, **kwargs):
        rewrite_results.append(original_rewrite(*args, **kwargs))
        if len(rewrite_results) == changes_before_stop:
            raise RuntimeError("planned stop")

    monkeypatch.setattr(IncrementalTable, "rewrite", rewrite_then_fail)
    with pytest.raises(StreamingQueryException, match="planned stop"):
        job(spark, source_dir, settings)
    assert_matches_sql(job(spark, source_dir, settings), get_job_sql(job), source_dir)


def test_processing_time_trigger_picks_up_new_files(spark, settings, tmp_path):
    source_dir = write_sources(
        tmp_path / "source", validations=counts(("2025-01-06", 8, 1, "A", 10))
    )
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_line_load,
            spark,
            source_dir,
            replace(settings, stream_interval="200 milliseconds"),
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            query.processAllAvailable()
            add_file(
                source_dir,
                "validations",
                counts(("2025-01-06", 9, 1, "A", 6000), first_id=2),
            )
            while query.isActive and not any(
                progress.batchId == 1 for progress in query.recentProgress
            ):
                query.processAllAvailable()
            query.processAllAvailable()
            query.stop()
    assert_matches_sql(future.result(), get_job_sql(stream_line_load), source_dir)


def test_late_rows_extend_and_merge_episodes_across_days(spark, settings, tmp_path):
    def ingest_and_get_episodes(*hourly_counts):
        add_file(
            tmp_path,
            "validations",
            counts(*[(day, hour, 1, "A", count) for day, hour, count in hourly_counts]),
        )
        return sorted(
            row[2:]
            for row in stream_saturation_alerts(
                spark, str(tmp_path), settings
            ).collect()
        )

    saturated_hours = [
        (day, hour, 6000) for day in ("2025-01-06", "2025-01-07") for hour in range(24)
    ]
    assert ingest_and_get_episodes(*saturated_hours, ("2025-01-08", 1, 9000)) == [
        (date(2025, 1, 6), 0, 48, 6000),
        (date(2025, 1, 8), 1, 1, 9000),
    ]
    assert ingest_and_get_episodes(("2025-01-08", 0, 5001)) == [
        (date(2025, 1, 6), 0, 50, 9000)
    ]
    assert ingest_and_get_episodes(("2025-01-07", 12, 10)) == [
        (date(2025, 1, 6), 0, 50, 9000)
    ]
    assert ingest_and_get_episodes(("2025-01-05", 23, 5001)) == [
        (date(2025, 1, 5), 23, 51, 9000)
    ]


def test_upsert_replaces_superseded_count_in_mart(spark, settings, tmp_path):
    monday_rows = counts(
        ("2025-01-06", 8, 1, "A", 900),
        ("2025-01-13", 8, 1, "A", 20),
        ("2025-01-13", 9, 1, "A", 5),
    )
    source_dir = write_sources(tmp_path / "source", validations=monday_rows)
    stream_frequentation_upsert(spark, source_dir, settings)
    add_file(
        source_dir, "validations", counts(("2025-01-06", 8, 1, "A", 10), first_id=9)
    )
    assert_same_rows(
        stream_frequentation_upsert(spark, source_dir, settings).collect(),
        [("A", 1, 8, 2, None, 15.0, 20, 10, 2), ("A", 1, 9, 2, None, 5.0, 5, 5, 1)],
    )


@pytest.mark.parametrize("job", [stream_frequentation_upsert, stream_saturation_alerts])
def test_batch_of_new_dates_does_not_read_existing_dates(
    spark, settings, tmp_path, monkeypatch, job
):
    hourly_counts = [
        (str(date(2024, 11, 4) + timedelta(days=n)), 8, 1, "A", 6000 + n)
        for n in range(70)
    ]
    source_dir = write_sources(
        tmp_path / "source", validations=counts(*hourly_counts[:63])
    )
    job(spark, source_dir, settings)
    add_file(source_dir, "validations", counts(*hourly_counts[63:], first_id=100))
    original_read = IncrementalTable.read
    periods_per_read = []

    def spy_read(table, periods=None):
        periods_per_read.append(table.periods if periods is None else periods)
        return original_read(table, periods)

    monkeypatch.setattr(IncrementalTable, "read", spy_read)
    assert_matches_sql(job(spark, source_dir, settings), get_job_sql(job), source_dir)
    *batch_reads, _result_read = periods_per_read
    assert batch_reads and set().union(*batch_reads).isdisjoint(
        day for day, *_ in hourly_counts[:63]
    )


def test_early_warnings_resolve_outcomes_across_midnight_and_apply_corrections(
    spark, settings, tmp_path
):
    history = [
        ("2025-01-20", hour, station, "A", [10, 9000][station % 2])
        for hour in range(24)
        for station in range(8)
    ]
    source_dir = write_sources(tmp_path / "source", validations=counts(*history))

    def ingest_and_get_predictions(first_id, day, hour, count):
        add_file(
            source_dir,
            "validations",
            counts((day, hour, 99, "B", count), first_id=first_id),
        )
        return (
            stream_early_warnings(spark, source_dir, settings)
            .filter("heure = 23")
            .select("horizon", "alerte", "sature")
        )

    assert sorted(
        ingest_and_get_predictions(1000, "2025-01-27", 23, 9000).collect()
    ) == [(1, True, None), (2, True, None)]
    outcomes_df = ingest_and_get_predictions(1001, "2025-01-28", 1, 6000)
    assert sorted(summarize_warning_outcomes(outcomes_df).collect()) == [
        (1, 0, 0, 0),
        (2, 1, 0, 0),
    ]
    assert sorted(ingest_and_get_predictions(1002, "2025-01-27", 23, 10).collect()) == [
        (1, False, None),
        (2, False, 1),
    ]
