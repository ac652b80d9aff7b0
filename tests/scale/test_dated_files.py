import re

import pytest

from portillon.operators.windows import MIN_SPLIT_ROWS
from portillon.plans.ingestion import dated
from portillon.plans.ingestion.dated import load_dated_files
from portillon.sources.sizing import ROWS_PER_TASK_KEY
from portillon.sources.tables import read_table
from tests.helpers import column, session_options
from tests.scale.helpers import get_write_plan, get_hash_shuffles


def write_counts_delivery(folder, files):
    """Write a delivery containing the given validation count files and no punctuality files."""
    for source in ("validations", "regularite"):
        (folder / source).mkdir(parents=True)
    for name, lines in files.items():
        (folder / "validations" / name).write_text(
            "\n".join(["date;heure;id_station;ligne;nb_validations", *lines])
        )
    return str(folder)


def test_line_numbering_partition_count_scales_with_input_size(
    spark, settings, tmp_path, writes
):
    # Synthetic test data.
    files = {
        "validations": [
            "date;heure;id_station;ligne;nb_validations",
            *[f"2025-01-06;8;1;A;{n}" for n in range(200)],
        ],
        "regularite": ["date;ligne;taux_ponctualite;nb_retards;delai_moyen_minutes"],
    }
    for name, lines in files.items():
        (tmp_path / "delivery" / name).mkdir(parents=True)
        (tmp_path / "delivery" / name / "a.csv").write_text("\n".join(lines))
    with session_options(spark, {ROWS_PER_TASK_KEY: "10"}):
        load_dated_files(spark, str(tmp_path / "delivery"), settings)
    assert {
        num_partitions
        for _, num_partitions in get_hash_shuffles(
            get_write_plan(writes, "validations/copy-0")
        )
    } == {21}
    loaded_df = read_table(spark, f"{settings.warehouse_dir}/sources", "validations")
    assert column(loaded_df, "id_releve", "nb_validations") == list(range(1, 201))


def test_typed_rows_are_scanned_once_each_for_sizing_loading_and_quarantine(
    spark, settings, tmp_path, writes, fetches
):
    # Synthetic test data.
    folder = write_counts_delivery(
        tmp_path / "delivery", {"a.csv": [f"2025-01-06;8;1;A;{n}" for n in range(200)]}
    )
    load_dated_files(spark, folder, settings)
    (typed_rows_path,) = [
        path for path, plan in writes.items() if "no_value: nb_validations" in plan
    ]
    scratch_path = re.search(r"portillon-\w+/rows", typed_rows_path)[0]
    assert (
        len([plan for plan in [*writes.values(), *fetches] if scratch_path in plan])
        == 3
    )


@pytest.mark.parametrize(
    "min_split_rows", ["100000", "1"], ids=["few stretches", "many stretches"]
)
def test_ids_follow_file_and_line_order_despite_invalid_and_duplicate_lines(
    spark, settings, tmp_path, monkeypatch, min_split_rows
):
    monkeypatch.setattr(dated, "STRETCH_LINES", 4)
    # Synthetic test data with deliberately invalid lines.
    invalid_lines = [
        "",
        "2025-01-06;8;1;;1",
        ";8;1;A;1",
        "2025-01-06;8;1;A;ND",
        "2025-01-06;8;1;A;1;1",
    ] * 2
    valid_lines = [f"2025-01-06;8;1;A;{n // 2}" for n in range(120)]
    files = {
        "9.csv": [*invalid_lines, *valid_lines[70:]],
        "10.csv": [*valid_lines[:31], *invalid_lines, *valid_lines[31:70], ""],
        "11.csv": invalid_lines,
        "12.csv": [],
    }
    with session_options(spark, {MIN_SPLIT_ROWS: min_split_rows}):
        load_dated_files(
            spark, write_counts_delivery(tmp_path / "delivery", files), settings
        )
    sources_dir = f"{settings.warehouse_dir}/sources"
    loaded_df = read_table(spark, sources_dir, "validations").select(
        "id_releve", "nb_validations"
    )
    assert sorted(loaded_df.collect()) == [(n + 1, n // 2) for n in range(120)]
    assert read_table(spark, sources_dir, "regularite").isEmpty()
