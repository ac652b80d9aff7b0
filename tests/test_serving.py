import json
from dataclasses import replace
from pathlib import Path

import pytest
from portillon.plans.serving import pages
from tests.helpers import add_file, column, get_executed_plan, write_sources


def test_profile_pagination_with_and_without_line_filter(spark, awkward_dir):
    def get_distinct_lines(line):
        return set(
            column(
                pages.page_profiles_by_line(spark, awkward_dir, line, 1, 10_000),
                "ligne",
            )
        )

    assert get_distinct_lines("o'k") == {"o'k"}
    assert get_distinct_lines(None) > {"o'k", "400", "400 "}


def test_indexed_page_is_fetched_without_shuffle(
    spark, awkward_dir, settings, monkeypatch
):
    monkeypatch.setattr(pages, "PAGES_PER_VOLUME", 10)
    pages.mart_page_index(spark, awkward_dir, settings, page_size=100)
    for page_number in (10, 11):
        page_df = pages.indexed_page(spark, settings, page_number)
        assert column(page_df, "position") == list(
            range(100 * page_number - 99, 100 * page_number + 1)
        )
    plan = get_executed_plan(page_df)
    assert "EqualTo(page,11)" in plan and "Exchange" not in plan
    assert pages.indexed_page(spark, settings, 5000).isEmpty()


def test_pagination_reflects_new_source_files(spark, settings, tmp_path):
    source = write_sources(tmp_path / "source", stations=[(2, *"bbbbb")])
    assert column(
        pages.page_stations(spark, source, settings=settings), "id_station"
    ) == [2]
    add_file(source, "stations", [(1, *"aaaaa")])
    assert column(
        pages.page_stations(spark, source, settings=settings), "id_station", "position"
    ) == [1, 2]
