"""Small test cases with expected results computed by hand, independently of each job's reference SQL."""

from datetime import date

from portillon.jobs import discover_jobs
from tests.helpers import assert_same_rows, counts, write_sources
from tests.worked.rows import make_punctuality_rows

JOBS = discover_jobs()
MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)
NEXT_MONDAY = date(2025, 1, 13)


def result(spark, source_dir, job_name, **tables):
    return JOBS[job_name](spark, write_sources(source_dir, **tables)).collect()


def test_problem_lines_keeps_ties_and_compares_peaks_across_dates(spark, tmp_path):
    monday_rows = [(1, "A", 9), (2, "A", 7), (3, "A", 7), (4, "A", 6)]
    monday_rows += [(1, "B", None), (None, "C", 1), (1, "D", 1), (1, "E", 1)]
    validations = counts(
        *[("2025-01-06", 8, *row) for row in monday_rows], ("2025-01-07", 8, 5, "A", 8)
    )
    punctuality_rows = make_punctuality_rows(
        *[
            (MONDAY, line, rate)
            for line, rate in zip("ABCDE", (1.0, 2.0, 3.0, 3.0, 4.0), strict=True)
        ]
    )
    assert_same_rows(
        result(
            spark,
            tmp_path,
            "problem_lines",
            validations=validations,
            regularite=punctuality_rows,
        ),
        [
            (MONDAY, "A", 1.0, 1, 3),
            (MONDAY, "B", 2.0, 2, 0),
            (MONDAY, "C", 3.0, 3, 0),
            (MONDAY, "D", 3.0, 3, 1),
        ],
    )


def test_dq_rule_counts_treats_nulls_as_failures_and_compares_strings_exactly(
    spark, tmp_path
):
    actual = result(
        spark,
        tmp_path,
        "dq_rule_counts",
        validations=counts(
            ("2025-01-06", 23, 1, "A", 0), ("2025-01-06", 24, None, "A ", -1)
        ),
        profils=[
            ("A", "1", 1, 1, "x", "JOHV", "23H-0H", 0.0),
            (None, "1", 1, 1, "x", "johv", "8h-9h", None),
        ],
        regularite=make_punctuality_rows(
            *[(MONDAY, "A", rate) for rate in (0.0, 100.0, 100.1, None)]
        ),
        lignes=[("A", "Line A")],
        jours_types=[("JOHV", "Working day")],
    )
    shared_rules = ("measure_not_negative", "line_known", "hour_valid")
    expected = [
        (table, rule, 2, 1)
        for table in ("validations", "profils")
        for rule in shared_rules
    ]
    expected += [
        ("validations", "station_present", 2, 1),
        ("profils", "station_present", 2, 0),
    ]
    expected += [
        ("profils", "day_type_known", 2, 1),
        ("regularite", "punctuality_in_range", 4, 2),
    ]
    assert_same_rows(actual, expected)


def test_variation_alerts_requires_positive_baseline_and_change_over_twenty_percent(
    spark, tmp_path
):
    weekly_counts = {
        "A": (100, 120),
        "B": (100, 121),
        "C": (100, 80),
        "D": (100, 79),
        "E": (0, 50),
        "F": (-5, 50),
    }
    days = ("2025-01-06", "2025-01-13")
    validations = counts(
        *[
            (days[week], 8, 1, line, totals[week])
            for line, totals in weekly_counts.items()
            for week in (0, 1)
        ]
    )
    assert_same_rows(
        result(
            spark,
            tmp_path,
            "variation_alerts",
            validations=validations,
            regularite=make_punctuality_rows((NEXT_MONDAY, "D", 60.0)),
        ),
        [
            (NEXT_MONDAY, "B", 121, 100, 21.0, "hausse", None),
            (NEXT_MONDAY, "D", 79, 100, -21.0, "baisse", 60.0),
        ],
    )


def test_day_over_day_uses_calendar_offsets_and_latest_records(spark, tmp_path):
    hourly_counts = [
        ("2025-01-06", 8, 99),
        ("2025-01-06", 8, 12),
        ("2025-01-06", 9, -2),
        ("2025-01-06", 24, 7),
    ]
    hourly_counts += [("2025-01-07", 8, 15), ("2025-02-05", 8, 3)]
    validations = counts(
        *[(day, hour, 1, "A", count) for day, hour, count in hourly_counts]
    )
    assert_same_rows(
        result(spark, tmp_path, "day_over_day", validations=validations),
        [
            ("A", 1, MONDAY, 10, None, 15, 3, 0.0),
            ("A", 1, TUESDAY, 15, 10, None, None, 50.0),
            ("A", 1, date(2025, 2, 5), 3, None, None, None, 0.0),
        ],
    )


def test_source_file_check_requires_exact_column_names_in_header(spark, tmp_path):
    lines = [("historique/a", 1, "\ufeffreseau_ferre;x;annee")]
    lines += [("historique/a", 2, ""), ("historique/a", 3, "u;;2020")]
    lines += [
        ("historique/b", 1, "annee;reseau_ferre "),
        ("historique/c", 2, "annee"),
        ("other/d", 1, "annee"),
    ]
    expected = [("a", "annee", True, True, 1), ("a", "reseau_ferre", True, True, 1)]
    expected += [("b", "annee", True, False, 0), ("b", "reseau_ferre", False, False, 0)]
    expected += [
        ("c", "annee", False, False, 1),
        ("c", "reseau_ferre", False, False, 1),
    ]
    actual = result(spark, tmp_path, "source_file_check", fichiers_csv=lines)
    assert_same_rows(
        actual, [(f"historique/{name}", *rest) for name, *rest in expected]
    )


def test_crowding_punctuality_link_requires_variance_in_load_and_rate(spark, tmp_path):
    loads = {"2025-01-06": 5000, "2025-01-07": 7000, "2025-01-13": 1}
    validations = counts(
        *[(day, 8, 1, line, load) for day, load in loads.items() for line in "AB"]
    )
    line_a = [
        (MONDAY, "A", 90.0),
        (TUESDAY, "A", 80.0),
        (NEXT_MONDAY, "A", 50.0),
        (NEXT_MONDAY, "A", 101.0),
    ]
    punctuality_rows = make_punctuality_rows(
        *line_a, (MONDAY, "B", 70.1), (NEXT_MONDAY, "B", 70.1)
    )
    assert_same_rows(
        result(
            spark,
            tmp_path,
            "crowding_punctuality_link",
            validations=validations,
            regularite=punctuality_rows,
        ),
        [("A", 2, 1, 80.0, 90.0, -1.0, -5.0), ("B", 2, 0, None, 70.1, None, None)],
    )


def test_punctuality_detail_ranks_and_classifies_before_rounding(spark, tmp_path):
    monthly_rows = [
        ("2024-01", "A", "a", "94.96", "1"),
        ("2024-01", "B", "b", "95", "1"),
    ]
    rows = JOBS["punctuality_detail"](
        spark, write_sources(tmp_path, ponctualite=monthly_rows), decimals=1
    ).collect()
    assert sorted((row.taux_ponctualite, row.rang_regularite) for row in rows) == [
        (95.0, 1),
        (95.0, 2),
    ]
    assert len({row.statut for row in rows}) == 2
