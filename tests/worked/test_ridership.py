"""Tests for reports and paginated views of hourly ridership counts, with hand-computed results."""

from datetime import date

from tests.helpers import assert_same_rows, counts
from tests.worked.rows import fields, make_station_rows, make_punctuality_rows

MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)


def make_8am_counts(*rows):
    """Build validation rows for the 08:00 hour from (day, station, line, count)."""
    return counts(*[(str(day), 8, *rest) for day, *rest in rows])


def test_busiest_stations_by_hour_keeps_ties_at_rank_three(run):
    loads = [(1, 10), (1, 8), (2, 8), (3, 7), (4, 7), (5, 6), (6, None), (None, 99)]
    validations = make_8am_counts(
        *[(MONDAY, station, "A", load) for station, load in loads]
    )
    expected = [
        (1, "Gare", 9.0, 1),
        (2, None, 8.0, 2),
        (3, None, 7.0, 3),
        (4, None, 7.0, 3),
    ]
    actual = run(
        "busiest_stations_by_hour",
        validations=validations,
        stations=make_station_rows({1: "Gare"}),
    )
    assert_same_rows(actual, [("A", 8, *row) for row in expected])


def test_daygroup_difference_prioritizes_holidays_over_weekends_and_avoids_division_by_zero(
    run,
):
    line_a = {"2025-01-06": 100, "2024-12-19": 300, "2025-01-04": 50, "2024-12-21": 300}
    line_b = [(MONDAY, 1, "B", 0), ("2025-01-05", 1, "B", 5)]
    validations = make_8am_counts(
        *[(day, 1, "A", load) for day, load in line_a.items()], *line_b
    )
    assert_same_rows(
        run("daygroup_difference", validations=validations),
        [("A", 200.0, 50.0, 300.0, -75.0, 50.0), ("B", 0.0, 5.0, None, None, None)],
    )


def test_first_10_observations_orders_by_event_time_before_arrival_order(run):
    hourly_counts = [
        ("2025-01-06", hour, 1, "A", 5)
        for hour in (11, 10, 9, 8, 7, 6, 5, 4, 3, 2, 1, 1)
    ]
    actual = run(
        "first_10_observations",
        validations=counts(*hourly_counts, ("2025-01-06", 23, None, "A", 5)),
    )
    expected = [*enumerate((11, 12, 10, 9, 8, 7, 6, 5, 4, 3), 1), (1, 13)]
    assert_same_rows(fields(actual, "row_num_temps", "id_releve"), expected)


def test_holiday_calendar_handles_easter_based_holidays_and_leap_years(run):
    validations = make_8am_counts(
        ("2024-12-30", 1, "A", 5),
        ("2024-12-30", 1, "A", -2),
        ("2024-12-31", 1, "A", None),
    )
    days = date(2024, 4, 1), date(2024, 5, 9), date(2024, 5, 20), date(2025, 1, 1), None
    assert_same_rows(
        run(
            "holiday_calendar",
            validations=validations,
            regularite=make_punctuality_rows(*[(day, "A", 90.0) for day in days]),
        ),
        [
            (date(2024, 4, 1), 2, 1, 0, 1, None),
            (date(2024, 5, 9), 5, 0, 0, 1, None),
            (date(2024, 5, 20), 2, 0, 0, 1, None),
            (date(2024, 12, 30), 2, 1, 1, 0, 3),
            (date(2024, 12, 31), 3, 1, 0, 0, None),
            (date(2025, 1, 1), 4, 0, 1, 1, None),
        ],
    )


def test_holiday_effect_weights_daily_totals_equally(run):
    non_holiday_rows = [
        (MONDAY, 1, "A", 10),
        (MONDAY, 1, "A", 20),
        (MONDAY, None, "A", 10),
        ("2025-01-13", 1, "A", None),
    ]
    actual = run(
        "holiday_effect",
        validations=make_8am_counts(*non_holiday_rows, ("2025-02-02", 1, "A", 7)),
    )
    assert_same_rows(actual, [(0, "Lundi", 1, 2, 20.0), (1, "Dimanche", 7, 1, 7.0)])


def test_hourly_totals_classifies_boundary_values_as_normal(run):
    loads = [(1, 999), (1, 1001), (2, 5000), (3, 5001), (4, None), (None, -1)]
    assert_same_rows(
        run(
            "hourly_totals",
            validations=make_8am_counts(
                *[(MONDAY, station, "A", load) for station, load in loads]
            ),
        ),
        [
            (8, 1, "A", 2000, 1000.0, 1001, "normal"),
            (8, 2, "A", 5000, 5000.0, 5000, "normal"),
            (8, 3, "A", 5001, 5001.0, 5001, "sature"),
            (8, 4, "A", None, None, None, None),
            (8, None, "A", -1, -1.0, -1, "faible"),
        ],
    )


def test_line_saturation_rate_rounds_half_even_and_returns_top_fifteen(run):
    loads = [
        ("A", 5001),
        *[("A", None)] * 15,
        *[("B", 5001)] * 3,
        *[("B", 1)] * 13,
        (None, 9999),
    ]
    loads += [(line, 5000) for line in "onmlkjihgfedcba"]
    actual = run(
        "line_saturation_rate",
        validations=make_8am_counts(*[(MONDAY, 1, *row) for row in loads]),
    )
    unsaturated_rows = [
        (position, line, 1, 0, 0.0) for position, line in enumerate("abcdefghijklm", 3)
    ]
    assert_same_rows(
        actual, [(1, "B", 16, 3, 18.8), (2, "A", 16, 1, 6.2), *unsaturated_rows]
    )


def test_line_scorecard_weights_days_by_row_count(run):
    line_a = [(MONDAY, 1, "A", 5001), (MONDAY, 1, "A", 6000), (TUESDAY, 2, "A", 5000)]
    punctuality_rows = make_punctuality_rows(
        (MONDAY, "A", 10.0),
        (MONDAY, "A", 90.0),
        (TUESDAY, "A", 60.0),
        (MONDAY, None, 1.0),
    )
    actual = run(
        "line_scorecard",
        validations=make_8am_counts(*line_a, (MONDAY, None, None, 9999)),
        regularite=punctuality_rows,
    )
    assert_same_rows(actual, [("A", 80.0, 2, 1), (None, None, 0, 0)])


def test_monthly_load_avoids_join_fanout_with_multiple_punctuality_reports(run):
    validations = make_8am_counts(
        (MONDAY, 1, "A", 5001), (TUESDAY, 1, "A", 5000), ("2025-02-01", 1, "A", None)
    )
    reports = [("2025-01", "90,5"), ("2025-01", "91.5"), ("2025-02", "n/a")]
    monthly_rows = [(month, "A", None, rate, None) for month, rate in reports]
    assert_same_rows(
        run(
            "monthly_load_and_punctuality",
            validations=validations,
            ponctualite=monthly_rows,
        ),
        [
            (date(2025, 1, 1), "A", 2, 1, 10001, 91.0),
            (date(2025, 2, 1), "A", 1, 0, None, None),
        ],
    )


def test_peak_by_line_hour_includes_superseded_counts_and_out_of_range_hours(run):
    monday_rows = [
        ("2025-01-06", 8, 1, "A", 99),
        ("2025-01-06", 8, 1, "A", 5),
        ("2025-01-13", 8, 2, "A", 50),
    ]
    actual = run(
        "peak_by_line_hour",
        validations=counts(*monday_rows, ("2025-01-07", 25, 1, None, None)),
    )
    assert_same_rows(actual, [("A", 8, "Lundi", 99), (None, 25, "Mardi", None)])


def test_saturation_label_distribution_classifies_null_count_as_normal(run):
    validations = make_8am_counts(
        *[(MONDAY, 1, "A", load) for load in (5000, 5001, None, -1)]
    )
    assert_same_rows(
        run("saturation_label_distribution", validations=validations),
        [(0, 3, 75.0), (1, 1, 25.0)],
    )


def test_silver_calendar_check_counts_distinct_days_and_total_rows(run):
    validations = make_8am_counts(
        *[(day, 1, "A", 1) for day in (MONDAY, MONDAY, "2025-01-13", "2025-02-03")]
    )
    assert_same_rows(
        run("silver_calendar_check", validations=validations),
        [(2, "Lundi", 0, 2, 3), (2, "Lundi", 1, 1, 1)],
    )


def test_station_priorities_ranks_by_low_punctuality_days_before_excess_load(run):
    saturated_rows = [
        (MONDAY, 1, "A", 5001),
        (TUESDAY, 2, "A", 9000),
        (MONDAY, 3, "B", 9000),
    ]
    corrected_rows = [(MONDAY, 4, "A", 9999), (MONDAY, 4, "A", 10)]
    punctuality_rows = make_punctuality_rows((MONDAY, "A", 94.9), (TUESDAY, "A", 95.0))
    actual = run(
        "station_priorities",
        validations=make_8am_counts(*saturated_rows, *corrected_rows),
        regularite=punctuality_rows,
    )
    assert_same_rows(
        fields(
            actual, "id_station", "validations_en_exces", "rang_reseau", "rang_ligne"
        ),
        [(1, 1, 1, 1), (2, 4000, 2, 2), (3, 4000, 2, 1)],
    )


def test_page_frequentation_sorts_line_codes_lexicographically_with_nulls_last(run):
    validations = make_8am_counts(
        *[(MONDAY, 1, line, 1) for line in (None, "95", "102", "400 ", "400")]
    )
    actual = run(
        "page_frequentation", {"page": 2, "page_size": 3}, validations=validations
    )
    assert_same_rows(
        fields(actual, "position", "ligne", "total", "total_pages"),
        [(4, "95", 5, 2), (5, None, 5, 2)],
    )


def test_page_evolution_returns_latest_date_first(run):
    validations = make_8am_counts(
        (MONDAY, 1, "A", 1),
        (TUESDAY, 1, "B", 2),
        (TUESDAY, 2, "A", 3),
        (TUESDAY, 2, "A", 4),
    )
    actual = run("page_evolution", {"page_size": 2}, validations=validations)
    assert_same_rows(
        fields(
            actual, "position", "date_jour", "ligne", "nb_validations_cumul", "total"
        ),
        [(1, TUESDAY, "A", 7, 3), (2, TUESDAY, "B", 2, 3)],
    )


def test_page_regularite_sorts_by_latest_date_then_lowest_punctuality(run):
    daily_rates = [(MONDAY, "A", 10.0), (TUESDAY, "A", 90.0), (TUESDAY, "B", 80.0)]
    validations = make_8am_counts(*[(day, 1, line, 1) for day, line, _ in daily_rates])
    actual = run(
        "page_regularite",
        validations=validations,
        regularite=make_punctuality_rows(*daily_rates),
    )
    assert_same_rows(
        fields(actual, "position", "date_jour", "ligne"),
        [(1, TUESDAY, "B"), (2, TUESDAY, "A"), (3, MONDAY, "A")],
    )
