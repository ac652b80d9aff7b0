"""Strict parsers for string columns. Malformed values become null and never fail a job.

A plain cast is too permissive (``1e3``, ``NaN``, ``+4``, tabs), so each parser validates the format first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    get,
    lit,
    nullif,
    regexp_extract,
    replace,
    size,
    split,
    struct,
    when,
)

# The 24 hour slots of the profile files, from "0H-1H" to "23H-0H".
HOUR_SLOTS = tuple(f"{hour}H-{(hour + 1) % 24}H" for hour in range(24))

_IDENTIFIER_PATTERN = r"\A *[0-9]{1,18} *\z"
_NUMBER_PATTERN = r"\A *-?[0-9]+(\.[0-9]+)? *\z"
_MONTH_PATTERN = r"\A[0-9]{4}-(0[1-9]|1[0-2])\z"
_DATE_PATTERN = r"\A *[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"
_INTEGER_PATTERN = r"\A *-?[0-9]+ *\z"
_MEASUREMENT_PATTERN = r"\A *-?[0-9]+([.,][0-9]+)?([eE][-+]?[0-9]+)? *\z"
_SLOT_START_PATTERN = r"\A([01]?[0-9]|2[0-3])H"


def empty_as_null(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return nullif(text, lit(""))


def parse_identifier(text: Column) -> Column:
    """Parse up to 18 digits as a bigint, ignoring surrounding spaces and leading zeros."""
    return when(text.rlike(_IDENTIFIER_PATTERN), text.try_cast("bigint"))


def parse_number(text: Column, *, decimal_comma: bool = False) -> Column:
    """Parse a plain decimal number as a double. With ``decimal_comma``, also accept the French format ``92,5``."""
    if decimal_comma:
        text = replace(text, lit(","), lit("."))
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def parse_month(text: Column) -> Column:
    """Parse a strict ``yyyy-MM`` string as the first day of that month."""
    return when(text.rlike(_MONTH_PATTERN), text.try_cast("date"))


def parse_day(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` string as a date."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse a possibly negative integer as ``data_type``, returning null on overflow."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_measurement(text: Column) -> Column:
    """Parse a finite double, accepting a decimal point or comma and an optional exponent."""
    value = replace(text, lit(","), lit(".")).try_cast("double")
    return when(text.rlike(_MEASUREMENT_PATTERN) & (F.abs(value) < float("inf")), value)


def parse_slot_hour(slot: Column) -> Column:
    """Extract the start hour (0-23) from a slot such as ``10H-11H`` or ``10H``."""
    return empty_as_null(regexp_extract(slot, _SLOT_START_PATTERN, 1)).try_cast("int")


def parse_position(text: Column) -> Column:
    """Parse ``latitude, longitude`` as a struct of two doubles, or null if either is malformed or out of range."""
    parts = split(text, ",")
    latitude, longitude = (parse_number(get(parts, index)) for index in (0, 1))
    is_valid = (
        (size(parts) == 2) & latitude.between(-90, 90) & longitude.between(-180, 180)
    )
    return when(
        is_valid, struct(latitude.alias("latitude"), longitude.alias("longitude"))
    )
