"""Calendar features. Dates and hours are local wall-clock values, so nothing here depends on a time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    date_from_unix_date,
    datediff,
    dayofmonth,
    dayofyear,
    floor,
    get,
    lit,
    make_date,
    make_dt_interval,
    next_day,
    pmod,
    trunc,
    unix_date,
    when,
)

# French day names in the order of Spark's dayofweek, where 1 is Sunday.
WEEKDAY_NAMES = (
    "Dimanche",
    "Lundi",
    "Mardi",
    "Mercredi",
    "Jeudi",
    "Vendredi",
    "Samedi",
)

# School holidays cover these months in full, plus December from CHRISTMAS_BREAK_START onward.
SCHOOL_HOLIDAY_MONTHS = (2, 4, 7, 8)
CHRISTMAS_BREAK_START = 20

# French public holidays: fixed (month, day) dates, and offsets in days from Easter Sunday.
FIXED_HOLIDAYS = ((1, 1), (5, 1), (5, 8), (7, 14), (8, 15), (11, 1), (11, 11), (12, 25))
EASTER_HOLIDAY_OFFSETS = (1, 39, 50)

# Day-of-year values that the saturation mart flags as public holidays.
TURN_OF_YEAR_DAYS = (1, 365)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def weekday_name(weekday: Column) -> Column:
    """Return the French name for a weekday number (1 = Sunday)."""
    return get(lit(list(WEEKDAY_NAMES)), weekday - 1)


def week_start(day: Column) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day, "week")


def is_weekend(day: Column) -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return F.weekday(day) >= 5


def is_school_holiday(day: Column) -> Column:
    """Return whether the date falls in the school holidays."""
    month = F.month(day)
    return month.isin(*SCHOOL_HOLIDAY_MONTHS) | (
        (month == 12) & (dayofmonth(day) >= CHRISTMAS_BREAK_START)
    )


def is_turn_of_year(day: Column) -> Column:
    """Check for day 1 or 365, the marts' rough proxy for public holidays. In leap years, day 365 is 30 December."""
    return dayofyear(day).isin(*TURN_OF_YEAR_DAYS)


def easter_sunday(year: Column) -> Column:
    """Compute Gregorian Easter (the Sunday after the paschal full moon) with the Gauss-Lichtenberg algorithm."""
    century = floor(year / 100)
    metonic_year = pmod(year, 19)
    lunar_shift = 15 + floor((3 * century + 3) / 4) - floor((8 * century + 13) / 25)
    days_after_equinox = pmod(19 * metonic_year + lunar_shift, 30)
    correction = floor((days_after_equinox + floor(metonic_year / 11)) / 29)
    equinox = make_date(year, lit(3), lit(21))
    return next_day(
        date_add(equinox, (days_after_equinox - correction).cast("int")), "Sunday"
    )


def is_public_holiday(day: Column) -> Column:
    """Return whether the date is one of the eleven French public holidays."""
    days_since_easter = datediff(day, easter_sunday(F.year(day)))
    is_fixed = (F.month(day) * 100 + dayofmonth(day)).isin(
        [month * 100 + dom for month, dom in FIXED_HOLIDAYS]
    )
    return is_fixed | days_since_easter.isin(*EASTER_HOLIDAY_OFFSETS)


def to_epoch_hour(day: Column, hour: Column) -> Column:
    """Return hours since 1970-01-01 00:00, so consecutive hours differ by one even across midnight."""
    return unix_date(day).cast("bigint") * 24 + hour


def date_from_epoch_hour(epoch_hour: Column) -> Column:
    """Extract the date from a ``to_epoch_hour`` value."""
    return date_from_unix_date(floor(epoch_hour / 24).cast("int"))


def hour_from_epoch_hour(epoch_hour: Column) -> Column:
    """Extract the hour of day from a ``to_epoch_hour`` value."""
    return pmod(epoch_hour, 24).cast("int")


def hour_start(day: Column, hour: Column) -> Column:
    """Return the start of the hour as a ``timestamp_ntz``. Hours above 23 roll over into the following days."""
    return day.cast("timestamp_ntz") + make_dt_interval(hours=hour)
