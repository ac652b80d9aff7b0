"""Test reports against worked examples, and approximate aggregates against exact results."""

from bisect import bisect_left, bisect_right

import pytest

from portillon.plans.medallion.silver import silver_build
from portillon.plans.quality.coverage import missing_hours
from portillon.plans.reports import estimates, ridership, shares, trends
from portillon.plans.reports.punctuality import lines_below_target
from tests.helpers import (
    assert_same_rows,
    column,
    counts,
    connect_duckdb,
    write_sources,
)


def test_week_over_week_uses_date_offset_in_report_and_row_offset_in_silver(
    spark, tmp_path
):
    weekly_counts = [("2025-01-01", 1200), ("2025-01-08", 1350), ("2025-01-15", 1280)]
    source = write_sources(
        tmp_path,
        validations=counts(*[(day, 8, 1, "A", count) for day, count in weekly_counts]),
    )
    report_df = trends.week_over_week(spark, source)
    assert column(report_df, "evolution_pct", "date_jour") == pytest.approx(
        [0, 12.5, -5.185], abs=1e-3
    )
    assert column(report_df, "tendance", "date_jour") == [
        "Stable",
        "Augmentation",
        "Baisse légère",
    ]
    assert column(silver_build(spark, source), "evolution_pct") == [0, 0, 0]


def test_moving_average_over_consecutive_hours(spark, tmp_path):
    hourly_counts = [
        ("2025-01-01", hour, 1, "A", count)
        for hour, count in enumerate([1200, 1400, 1500, 1300], 7)
    ]
    report_df = trends.moving_avg_3h(
        spark, write_sources(tmp_path, validations=counts(*hourly_counts))
    )
    assert column(report_df, "freq_moving_avg_3h", "heure") == pytest.approx(
        [1200, 1300, 1366.67, 1400], abs=0.01
    )


def test_detects_gaps_within_day_and_across_months(spark, tmp_path):
    reported_hours = [
        ("2025-01-31", 20),
        ("2025-01-31", 23),
        ("2025-02-01", 0),
        ("2025-03-01", 0),
    ]
    source = write_sources(
        tmp_path,
        validations=counts(*[(day, hour, 1, "A", 0) for day, hour in reported_hours]),
    )
    assert column(missing_hours(spark, source), "missing_hours", "first_date") == [
        2,
        28 * 24 - 1,
    ]


def test_punctuality_target_is_configurable(spark, awkward_dir):
    assert (
        max(
            column(
                lines_below_target(spark, awkward_dir, punctuality_target=91.3),
                "taux_ponctualite",
            )
        )
        == 80
    )


def test_reports_can_be_filtered_by_line(spark, tmp_path):
    source = write_sources(
        tmp_path,
        validations=counts(
            ("2025-01-06", 8, 1, "A", 10), ("2025-01-06", 8, 1, "B", 30)
        ),
        profils=[
            (line, "1", 1, 1, "Gare", "JOHV", "8H-9H", share)
            for line, share in [("A", 2.0), ("B", 8.0)]
        ],
    )
    assert_same_rows(
        ridership.weekday_profile(spark, source, "B").collect(), [(1, "Lundi", 1, 30.0)]
    )
    assert_same_rows(
        shares.hourly_profile(spark, source, "B").collect(),
        [("8H-9H", 1, 8.0, 100.0, 8, "pointe_matin")],
    )
    assert column(
        shares.evolution_detail(spark, source, "A"), "frequentation_cumulee"
    ) == [200]


@pytest.fixture(scope="module")
def crowd():
    """Return enough rows for one day to exceed the capacity of the distinct-count sketch and percentile summary."""
    return counts(
        *[
            ("2025-01-06", 8, 7919 * station, "A", station * 37 % 9000)
            for station in range(60_000)
        ]
    )


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory, crowd):
    return write_sources(tmp_path_factory.mktemp("crowded"), validations=crowd)


@pytest.mark.parametrize(
    "source", ["crowded_dir", "awkward_dir", "small_dir", "empty_dir"]
)
def test_station_estimates_are_close_to_exact_counts(spark, request, source):
    source = request.getfixturevalue(source)
    exact_counts = connect_duckdb(source).sql(
        """
        SELECT date_jour, count(*), count(DISTINCT id_station),
               count(DISTINCT id_station) FILTER (nb_validations > 5000)
        FROM validations WHERE date_jour IS NOT NULL AND id_station IS NOT NULL
        GROUP BY ROLLUP (date_jour) HAVING count(*) > 0 ORDER BY date_jour NULLS FIRST"""
    )
    approx_counts = (
        estimates.approx_active_stations(spark, source).orderBy("date_jour").collect()
    )
    for actual, expected in zip(approx_counts, exact_counts.fetchall(), strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=0)


def test_station_estimates_ignore_duplicates_and_row_order(
    spark, crowded_dir, crowd, tmp_path
):
    duplicate_rows = [(-row[0], *row[1:]) for row in reversed(crowd)]
    expected, actual = (
        estimates.approx_active_stations(spark, source)
        .drop("nb_observations")
        .collect()
        for source in (
            crowded_dir,
            write_sources(tmp_path, validations=duplicate_rows + crowd),
        )
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "source", ["crowded_dir", "awkward_dir", "small_dir", "empty_dir"]
)
def test_percentiles_are_within_rank_error_bounds(spark, request, source):
    source = request.getfixturevalue(source)
    groups = connect_duckdb(source).sql(
        """
        SELECT (ligne, heure), list(nb_validations ORDER BY nb_validations) FROM validations
        WHERE ligne IS NOT NULL AND heure BETWEEN 0 AND 23 AND nb_validations >= 0 GROUP BY ALL"""
    )
    remaining_groups = dict(groups.fetchall())
    for row in estimates.approx_load_percentiles(spark, source).collect():
        values = remaining_groups.pop((row.ligne, row.heure))
        assert row.nb_observations == len(values) and row.p50 <= row.p90 <= row.p99
        for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert estimate in values
            assert bisect_right(values, estimate) >= (quantile - 0.01) * len(values) - 1
            assert bisect_left(values, estimate) <= (quantile + 0.01) * len(values) + 1
    assert not remaining_groups
