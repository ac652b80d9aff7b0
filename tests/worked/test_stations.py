"""Tests for station ID, name and coordinate jobs, with hand-computed results. The invalid values are synthetic."""

from datetime import date

from tests.helpers import assert_same_rows, counts
from tests.worked.rows import fields, make_station_rows, make_profile_rows


def make_station_delivery(*rows):
    """Build raw station rows from (id, name, town), with row numbers starting at 1."""
    return [
        (row_number, *row, None, None, None) for row_number, row in enumerate(rows, 1)
    ]


def make_station_profiles(*station_ids, zone=None):
    return make_profile_rows(
        *[("A", station, "JOHV", "8H-9H", 1.0) for station in station_ids], zone=zone
    )


def test_duplicate_station_ids_compares_ids_numerically_and_treats_empty_strings_as_null(
    run,
):
    duplicate_rows = [("7", "Gare", ""), (" 007 ", "Gare", None)]
    revised_rows = [("8", "Pont", "X"), ("8", "pont", "X"), ("8", "Pont", "X")]
    excluded_rows = [("9", "Seul", "X"), ("-1", "Nul", "X"), ("-1", "Nul", "X")]
    actual = run(
        "duplicate_station_ids",
        arrets=make_station_delivery(*duplicate_rows, *revised_rows, *excluded_rows),
    )
    assert_same_rows(actual, [(7, 2, 1, 1, 2), (8, 3, 2, 3, 5)])


def test_orphan_stations_checks_both_tables_and_excludes_null_ids(run):
    loads = [
        ("2025-01-06", 1, 9),
        ("2025-01-06", 2, 5),
        ("2025-01-07", 2, -2),
        ("2025-01-06", None, 9),
    ]
    validations = counts(
        *[(day, 8, station, "A", load) for day, station, load in loads]
    )
    actual = run(
        "orphan_stations",
        validations=validations,
        profils=make_station_profiles(2, 3, 3, None),
        stations=make_station_rows({1: "x"}),
    )
    assert_same_rows(
        actual,
        [(2, 2, 1, 3, date(2025, 1, 6), date(2025, 1, 7)), (3, 0, 2, 0, None, None)],
    )


def test_station_complexes_links_transitively_by_zone_and_entry_but_not_by_name(run):
    profiles = (
        make_station_profiles(4, 3, zone=10)
        + make_station_profiles(2, 1, zone=2)
        + make_station_profiles(5, 6)
    )
    name_entries = [(1, "Gare", [3, 2, 2]), (2, "Gare", [5])]
    validations = counts(
        *[
            ("2025-01-06", 8, station, "A", load)
            for station, load in ((1, 10), (4, -3), (7, None))
        ]
    )
    assert_same_rows(
        run(
            "station_complexes",
            profils=profiles,
            noms_stations=name_entries,
            validations=validations,
        ),
        [
            (1, 1, 4, 7),
            (2, 1, 4, 7),
            (3, 1, 4, 7),
            (4, 1, 4, 7),
            (5, 5, 1, 0),
            (6, 6, 1, 0),
            (7, 7, 1, 0),
        ],
    )


def test_station_coordinates_are_both_null_when_either_is_invalid(run):
    valid_cases = {
        " 48.5 ,2.25": (48.5, 2.25),
        "-90, 180": (-90.0, 180.0),
        "0, 0": (0.0, 0.0),
    }
    cases = valid_cases | dict.fromkeys(
        ["90.1, 2", "48, -181", "48,5, 2", "1e1, 2", "48.", None], (None, None)
    )
    stations = [
        (station_id, "x", None, None, None, text)
        for station_id, text in enumerate(cases)
    ]
    expected = [
        (station_id, "x", *coordinates)
        for station_id, coordinates in enumerate(cases.values())
    ]
    assert_same_rows(run("station_coordinates", stations=stations), expected)


def test_station_delete_nullify_preserves_all_rows_and_ignores_new_stations(run):
    actual = run(
        "station_delete_nullify",
        validations=counts(
            *[("2025-01-06", 8, station, "A", 5) for station in (1, 2, 3, None)]
        ),
        stations=make_station_rows({1: "Stays", 2: "Goes"}),
        arrets=make_station_delivery(
            (" 01", "x", "X"), ("1", "x", "X"), ("2.0", "x", "X"), ("3", "New", "X")
        ),
    )
    assert_same_rows(
        fields(actual, "id_releve", "id_station", "detached"),
        [(1, 1, False), (2, None, True), (3, None, True), (4, None, False)],
    )


def test_station_display_names_prefers_latest_manual_override(run):
    name_entries = [(1, "Old", [1, 3]), (2, "New", [1, 1])]
    actual = run(
        "station_display_names",
        noms_stations=name_entries,
        stations=make_station_rows({1: "Gare", 2: "Pont"}),
    )
    assert_same_rows(
        fields(actual, "id_station", "station_nom"),
        [(1, "New"), (2, "Pont"), (3, "Old")],
    )
