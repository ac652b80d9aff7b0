import logging
import os
import re
import shutil
from datetime import date, datetime
from pathlib import Path

import pytest

from portillon.plans.ingestion import counts as count_jobs
from portillon.plans.ingestion import (
    counts_sql,
    files,
    files_sql,
    stations,
    stations_sql,
    tables,
    tables_sql,
)
from portillon.plans.ingestion.conversion import source_tables_from_files
from portillon.plans.quality.integrity import source_table_counts
from portillon.plans.quality.rules import dq_quarantine
from portillon.plans.reports.shares import labelled_profiles
from portillon.sources.atomic import IncrementalTable
from portillon.sources.deliveries import PROFILE_FILES, read_delivery_files
from portillon.sources.tables import read_table, table_path
from portillon.sources.warehouse import Warehouse
from tests.helpers import (
    add_file,
    assert_matches_sql,
    assert_same_rows,
    column,
    counts,
    get_executed_plan,
    session_options,
    read_source_rows,
    write_sources,
)


def copy_with_corrupt_file(table_name, source_dir, target_dir):
    """Copy a source directory and add a deliberately corrupt Parquet file to one table."""
    shutil.copytree(source_dir, target_dir)
    Path(table_path(target_dir, table_name), "part-9.parquet").write_text(
        "not parquet at all"
    )
    return str(target_dir)


def test_raw_layer_is_overwritten_with_canonical_column_names(
    spark, awkward_dir, settings, caplog
):
    files.raw_layer_build(spark, awkward_dir, settings)
    with caplog.at_level(logging.INFO, "portillon"):
        assert_matches_sql(
            files.raw_layer_build(spark, awkward_dir, settings),
            files_sql.RAW_LAYER_BUILD,
            awkward_dir,
        )
    assert Warehouse(spark, settings).read("raw_files", "validations").columns == list(
        files.PROFILE_COLUMNS
    )
    assert re.search(
        r"'arrets', .*'rows_read': \d+, 'rows_written': \d+}, columns \['ArRId'",
        caplog.text,
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    contents = {
        "profils/big é+1.csv": [f"line;{number}" for number in range(3000)],
        "arrets/small.csv": ["a", "", "b"],
    }
    for name, lines in contents.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_text("\r\n".join(lines), encoding="utf-8")
    with session_options(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        actual = read_delivery_files(spark, str(tmp_path)).collect()
    assert_same_rows(
        actual,
        [
            (name, n, text)
            for name, lines in contents.items()
            for n, text in enumerate(lines, 1)
        ],
    )


def write_delivery(delivery_dir, contents):
    for name, lines in contents.items():
        path = delivery_dir / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(lines), encoding="utf-8-sig")
    return str(delivery_dir)


def test_conversion_handles_schema_drift_and_quarantines_repeated_headers(
    spark, tmp_path, settings
):
    renamed_header = "code_stif_trns;code_stif_res;id_station;id_zdc;nom_station;cat_jour;trnc_horr_60;pourc_validations"
    padded_header = "Date;Ligne ;Nom de la ligne; Taux de ponctualité (%)"
    contents = {
        "profils/q3.csv": [
            renamed_header,
            "100;110;1;7;Gare;JOHV;8H-9H;7,5",
            f"\ufeff{renamed_header}",
        ],
        "profils/q4.csv": [";".join(PROFILE_FILES.columns), "100;110;1;7;Gare;JOHV"],
        "arrets/a.csv": ["ArRName;ARRID;ArRTown", "Gare;1"],
        "arrets/b.csv": ["ArRId;ArRName;ArRTown", "2;Pont;Ici", "3;one;too;many"],
        "arrets/c.csv": ["ArRName", "Nulle part"],
        "ponctualite/p.csv": [
            padded_header,
            "2024-02;100;Express;91,5",
            padded_header,
            "2024-01;100;Omnibus;80",
        ],
    }
    report_df = source_tables_from_files(
        spark, "", settings, delivery_dir=write_delivery(tmp_path / "in", contents)
    )
    expected_counts = [
        ("profils", 2, 1),
        ("arrets", 2, 2),
        ("ponctualite", 2, 1),
        ("stations", 2, 0),
        ("lignes", 1, 0),
    ]
    assert_same_rows(report_df.collect(), expected_counts)

    warehouse = Warehouse(spark, settings)
    source_dir = warehouse.path("sources")
    reasons = column(warehouse.read("quarantine", "conversion"), "reason", "fichier")
    assert reasons == [
        "too_many_fields",
        "file_lacks: ArRId, ArRTown",
        "repeated_header",
        "repeated_header",
    ]
    assert read_table(spark, source_dir, "lignes").collect() == [("100", "Express")]
    assert column(read_table(spark, source_dir, "ponctualite"), "taux_ponctualite") == [
        "80",
        "91,5",
    ]
    assert column(read_table(spark, source_dir, "profils"), "libelle_arret") == [
        "Gare",
        "Gare",
    ]
    assert column(read_table(spark, source_dir, "arrets"), "arrname", "num_arret") == [
        "Gare",
        "Pont",
    ]
    expected_profiles = [
        (1, "Gare", "Express", "JOHV", 8, 7.5, "sature"),
        (1, "Gare", "Express", "JOHV", None, None, None),
    ]
    assert_same_rows(labelled_profiles(spark, source_dir).collect(), expected_profiles)
    assert (
        labelled_profiles(spark, source_dir, first=1).collect() == expected_profiles[:1]
    )
    missing_tables_df = source_table_counts(spark, source_dir).filter("NOT present")
    assert_same_rows(
        missing_tables_df.collect(),
        [("regularite", 0, False), ("validations", 0, False)],
    )


def test_station_upsert_is_idempotent_and_atomic(
    spark, awkward_dir, settings, tmp_path
):
    stations.station_upsert(spark, awkward_dir, settings)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        stations.station_upsert(
            spark,
            copy_with_corrupt_file("arrets", awkward_dir, tmp_path / "broken"),
            settings,
        )
    stored_df = Warehouse(spark, settings).table_set("network").read("stations")
    assert_matches_sql(stored_df, stations_sql.STATION_UPSERT, awkward_dir)
    assert_matches_sql(
        stations.station_upsert(spark, awkward_dir, settings),
        stations_sql.STATION_UPSERT,
        awkward_dir,
    )


def test_station_upsert_merges_successive_batches(spark, settings, tmp_path):
    first_dir = write_sources(
        tmp_path / "first",
        arrets=[(1, "1", "A", "town 1", "1", "true", "0, 0"), (2, "2", *"CDEFG")],
    )
    second_dir = write_sources(
        tmp_path / "second", arrets=[(1, "01", "B", "", "2", "false", "1, 1")]
    )
    stations.station_upsert(spark, first_dir, settings)
    merged_df = stations.station_upsert(spark, second_dir, settings)
    assert_same_rows(
        merged_df.collect(), [(1, "B", None, "2", "true", "0, 0"), (2, *"CDEFG")]
    )


def test_failed_warehouse_load_leaves_tables_unchanged(
    spark, small_dir, awkward_dir, settings, tmp_path
):
    row_counts = {
        row.table_name: row.rows_loaded
        for row in tables.warehouse_load(spark, small_dir, settings).collect()
    }
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        tables.warehouse_load(
            spark,
            copy_with_corrupt_file("ponctualite", awkward_dir, tmp_path / "broken"),
            settings,
        )
    clean_tables = Warehouse(spark, settings).table_set("clean")
    assert {
        name: clean_tables.read(name).count() for name in clean_tables.names()
    } == row_counts
    assert_matches_sql(
        tables.warehouse_load(spark, small_dir, settings),
        tables_sql.WAREHOUSE_LOAD,
        small_dir,
    )


def test_daily_partitions_are_overwritten_and_support_pruning(
    spark, settings, tmp_path
):
    old_dir = write_sources(
        tmp_path / "old", validations=counts(("2024-05-01", 8, 1, "A", 1))
    )
    new_rows = counts(("2025-01-06", 8, 1, "A", 2), ("2025-01-07", 8, 1, "A", 3))
    new_dir = write_sources(tmp_path / "new", validations=new_rows)
    with session_options(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        count_jobs.validations_daily_folders(spark, old_dir, settings)
        assert column(
            count_jobs.validations_daily_folders(spark, new_dir, settings), "day"
        ) == [6, 7]
    day_df = (
        Warehouse(spark, settings)
        .read("archive", "validations")
        .filter("year = 2025 AND month = 1 AND day = 7")
    )
    assert column(day_df, "nb_validations") == [3]
    assert "PartitionFilters: [isnotnull(year" in get_executed_plan(day_df)


def test_incremental_merge_resumes_after_interruption(
    spark, awkward_dir, settings, monkeypatch
):
    merge_calls = []
    original_merge = IncrementalTable.merge

    def fail_on_third_merge(table, changes, combine, progress):
        merge_calls.append(min(progress))
        if len(merge_calls) == 3:
            raise InterruptedError
        original_merge(table, changes, combine, progress)

    monkeypatch.setattr(IncrementalTable, "merge", fail_on_third_merge)
    with pytest.raises(InterruptedError):
        count_jobs.daily_incremental_merge(
            spark, awkward_dir, settings, days_per_delivery=12
        )
    result_df = count_jobs.daily_incremental_merge(
        spark, awkward_dir, settings, days_per_delivery=100
    )
    assert_matches_sql(result_df, counts_sql.DAILY_INCREMENTAL_MERGE, awkward_dir)
    count_jobs.daily_incremental_merge(spark, awkward_dir, settings)
    assert len(merge_calls) == 4 and merge_calls[3] == merge_calls[2]


def test_incremental_merge_ingests_appended_rows_and_ignores_older_versions(
    spark, settings, tmp_path
):
    source = write_sources(
        tmp_path, validations=counts(("2025-01-06", 8, 1, "A", 10), first_id=5)
    )
    count_jobs.daily_incremental_merge(spark, source, settings)
    late_stale_row = (4, date(2025, 1, 6), 8, 1, "A", 99, datetime(2025, 3, 1))
    add_file(
        source,
        "validations",
        [late_stale_row, *counts(("2025-01-06", 9, 1, "A", 20), first_id=6)],
    )
    assert column(
        count_jobs.daily_incremental_merge(spark, source, settings), "nb_validations"
    ) == [10, 20]


def test_incremental_merge_ingests_new_batch_with_same_date_and_row_count(
    spark, settings, tmp_path
):
    for batch_id in (1, 2):
        batch_rows = counts(
            ("2025-01-06", 8, batch_id, "A", 10 * batch_id), first_id=batch_id
        )
        source = write_sources(tmp_path / str(batch_id), validations=batch_rows)
        merged_df = count_jobs.daily_incremental_merge(spark, source, settings)
    assert column(merged_df, "nb_validations") == [10, 20]


def test_incremental_merge_skips_processed_files(spark, settings, tmp_path):
    source = write_sources(tmp_path, validations=counts(("2025-01-06", 8, 1, "A", 10)))
    count_jobs.daily_incremental_merge(spark, source, settings)
    (merged_file,) = Path(table_path(source, "validations")).iterdir()
    original_stat = merged_file.stat()
    # Corrupt the file so that rereading it would fail, keeping its size and modification time unchanged.
    merged_file.write_bytes(bytes(original_stat.st_size))
    os.utime(merged_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    add_file(source, "validations", counts(("2025-01-06", 9, 1, "A", 20), first_id=2))
    assert column(
        count_jobs.daily_incremental_merge(spark, source, settings), "nb_validations"
    ) == [10, 20]


def test_valid_and_quarantined_rows_reconcile_with_input(spark, awkward_dir, settings):
    quarantined_ids = column(dq_quarantine(spark, awkward_dir, settings), "id_releve")
    valid_df = spark.read.parquet(
        Warehouse(spark, settings).path("quality", "validations", "table=good")
    )
    assert sorted(quarantined_ids + column(valid_df, "id_releve")) == sorted(
        row[0] for row in read_source_rows(awkward_dir, "validations")
    )
