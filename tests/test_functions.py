from datetime import date
from fractions import Fraction

import pytest
from dateutil.easter import easter
from pyspark.sql.functions import col, dayofweek

from portillon.functions import dates, levels, measures, parsing


def apply_column_function(spark, function, data_type, values):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return {
        row[0]: row[1] for row in df.select("value", function(col("value"))).collect()
    }


def with_comma(text):
    return parsing.parse_number(text, decimal_comma=True)


def day_name(day):
    return dates.weekday_name(dayofweek(day))


def per_hundred(share):
    return measures.estimate_ridership(share, 100)


@pytest.mark.parametrize(
    ("function", "kind", "expected"),
    [
        (
            parsing.parse_identifier,
            "string",
            {" 007 ": 7, "9" * 18: 10**18 - 1, "9" * 19: None, "-1": None, "": None},
        ),
        (
            parsing.parse_number,
            "string",
            {" -1.50 ": -1.5, "92,5": None, "1e3": None, "5.": None, "7\n": None},
        ),
        (
            with_comma,
            "string",
            {"92,5": 92.5, "92.5": 92.5, "1,2,3": None, "91.4 %": None, None: None},
        ),
        (
            parsing.parse_month,
            "string",
            {"2020-03": date(2020, 3, 1), "2020-13": None, "2020-03-15": None},
        ),
        (
            parsing.parse_slot_hour,
            "string",
            {"10H-11H": 10, "08H": 8, "0H": 0, "24H": None, "123H": None, "8h": None},
        ),
        (
            parsing.parse_position,
            "string",
            {"-90, 180": (-90, 180), "90.5, 0": None, "1,2,3": None, "1": None},
        ),
        (
            day_name,
            "date",
            {date(2025, 1, 1): "Mercredi", date(2025, 1, 5): "Dimanche", None: None},
        ),
        (
            dates.is_school_holiday,
            "date",
            {date(2025, 7, 15): True, date(2025, 3, 10): False},
        ),
        (
            dates.is_school_holiday,
            "date",
            {date(2025, 12, 20): True, date(2025, 12, 19): False},
        ),
        (
            dates.is_turn_of_year,
            "date",
            {date(2024, 12, 30): True, date(2024, 12, 31): False},
        ),
        (
            dates.is_turn_of_year,
            "date",
            {date(2025, 12, 30): False, date(2025, 12, 31): True},
        ),
        (
            levels.count_band,
            "int",
            {999: "faible", 1000: "normal", 5000: "normal", 5001: "sature", None: None},
        ),
        (
            levels.share_band,
            "double",
            {2.99: "faible", 3.0: "normal", 7.0: "normal", 7.1: "sature"},
        ),
        (
            levels.punctuality_status,
            "double",
            {95.0: "excellent", 80.0: "a_surveiller", 79.9: "critique", None: None},
        ),
        (
            levels.delay_band,
            "double",
            {1.0: "bon", 3.0: "attention", 3.1: "critique", None: None},
        ),
        (
            levels.trend,
            "double",
            {
                -10.1: "Forte baisse",
                -10.0: "Baisse légère",
                0.0: "Stable",
                0.1: "Augmentation",
            },
        ),
        (
            levels.day_period,
            "int",
            {6: "creuse", 9: "pointe_matin", 17: "pointe_soir", 20: "creuse"},
        ),
        (per_hundred, "double", {0.125: 12, 0.375: 38, -0.125: -12, 1e300: None}),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_boundary_values(spark, function, kind, expected):
    assert apply_column_function(spark, function, kind, expected) == expected


def test_easter_sunday_matches_dateutil(spark):
    years = range(1583, 4100)
    assert apply_column_function(spark, dates.easter_sunday, "int", years) == {
        year: easter(year) for year in years
    }


def test_identifies_all_public_holidays_in_year(spark):
    days = [
        date.fromordinal(date(2025, 1, 1).toordinal() + offset) for offset in range(365)
    ]
    holidays = sorted(
        day
        for day, is_holiday in apply_column_function(
            spark, dates.is_public_holiday, "date", days
        ).items()
        if is_holiday
    )
    assert [f"{day:%m-%d}" for day in holidays] == (
        "01-01 04-21 05-01 05-08 05-29 06-09 07-14 08-15 11-01 11-11 12-25".split()
    )


def test_percentage_to_tenth_matches_exact_rounding(spark):
    pairs = [(part, 2000) for part in range(200)] + [
        (10**12 + 1, 2 * 10**15),
        (10**12, 2 * 10**15),
        (2, 3),
    ]
    df = spark.createDataFrame(pairs, "part bigint, whole bigint")
    for part, whole, actual in df.select(
        "*", measures.percentage_to_tenth(col("part"), col("whole"))
    ).collect():
        assert actual == float(round(Fraction(100 * part, whole), 1))
