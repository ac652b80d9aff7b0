"""Standard cleaning rules for the source tables, shared by all jobs.

Profiles and monthly punctuality each have a strict variant, which drops incomplete rows, and a lenient one,
which keeps every row and fills missing values. Codes are never trimmed or case-folded: ``400`` and ``400 `` differ.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from portillon.functions.parsing import (
    empty_as_null,
    parse_identifier,
    parse_month,
    parse_number,
)
from portillon.operators.versions import get_latest_records
from portillon.sources.sizing import can_partition_by

SLOT_KEY = ("date_jour", "heure", "id_station", "ligne")
SERIES_KEY = ("ligne", "id_station")
SERIES_DAY_KEY = (*SERIES_KEY, "date_jour")
LINE_DAY_KEY = ("date_jour", "ligne")

# Maps each station attribute to its source column in a station delivery.
STATION_COLUMN_MAPPING = {
    "nom_station": "arrname",
    "ville": "arrtown",
    "zone_tarifaire": "arrfarezone",
    "accessibilite": "arraccessibility",
    "localisation": "arrgeopoint",
}


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null, using a predicate that can be pushed down to the Parquet scan."""
    return reduce(and_, map(isnotnull, columns))


def filter_by_line(df: DataFrame, ligne: str | None) -> DataFrame:
    """Filter to one line, or return all rows if no line is given."""
    return df if ligne is None else df.filter(col("ligne") == lit(ligne).cast("string"))


def is_complete_count() -> Column:
    """Check that a validations row has no nulls in its slot key or count."""
    return all_not_null(*SLOT_KEY, "nb_validations")


def is_valid_hour() -> Column:
    """Check that a validations row has an hour between 0 and 23."""
    return col("heure").between(0, 23)


def get_slot_versions(validations: DataFrame) -> DataFrame:
    """Return all valid versions of each slot. A slot is one hour at one station on one line."""
    return validations.filter(is_complete_count() & is_valid_hour()).select(
        *SLOT_KEY, "id_releve", "nb_validations"
    )


def current_slots(validations: DataFrame) -> DataFrame:
    """Return the latest valid record for each slot."""
    return get_latest_records(get_slot_versions(validations), SLOT_KEY, "id_releve")


def get_current_slots_by_series(validations: DataFrame) -> DataFrame:
    """Return ``current_slots``, partitioned by series for downstream shuffle reuse unless a series is too large."""
    versions_df = get_slot_versions(validations)
    return current_slots(
        versions_df.repartition(*SERIES_KEY)
        if can_partition_by(versions_df, SERIES_KEY)
        else versions_df
    )


def get_current_punctuality(punctuality_df: DataFrame) -> DataFrame:
    """Return the latest record for each day and line, even if its rate is null."""
    return get_latest_records(
        punctuality_df.filter(all_not_null(*LINE_DAY_KEY)), LINE_DAY_KEY, "id_mesure"
    ).drop("id_mesure")


def get_complete_profiles(profiles_df: DataFrame) -> DataFrame:
    """Return the profile rows with no null or empty values, using canonical column names."""
    renamed_df = profiles_df.selectExpr(
        "code_stif_trns AS ligne",
        "code_stif_arret AS id_station",
        "libelle_arret AS nom_station",
        "trnc_horr_60 AS heure",
        "cat_jour AS type_jour",
        "pourcentage_validations AS pct_validations",
    )
    non_empty_checks = [
        col(name) != "" for name in ("ligne", "nom_station", "heure", "type_jour")
    ]
    return renamed_df.filter(
        reduce(and_, non_empty_checks, all_not_null("id_station", "pct_validations"))
    )


def fill_profile_nulls(profiles_df: DataFrame) -> DataFrame:
    """Return all profile rows, replacing nulls with an empty string or 0."""
    return profiles_df.selectExpr(
        "coalesce(code_stif_trns, '') AS ligne",
        "coalesce(code_stif_arret, 0) AS id_station",
        "coalesce(libelle_arret, '') AS nom_station",
        "coalesce(trnc_horr_60, '') AS heure",
        "coalesce(cat_jour, '') AS jour_type",
        "coalesce(pourcentage_validations, 0) AS pourcentage_validations",
    )


def parse_complete_months(monthly_df: DataFrame) -> DataFrame:
    """Parse monthly punctuality, keeping only rows where all five values are valid. Decimal commas are rejected."""
    return monthly_df.select(
        parse_month(col("mois")).alias("date_mois"),
        *[empty_as_null(col(name)).alias(name) for name in ("ligne", "nom_ligne")],
        *[
            parse_number(col(name)).alias(name)
            for name in ("taux_ponctualite", "ratio_voyageurs_retard")
        ],
    ).dropna()


def parse_months_with_defaults(monthly_df: DataFrame) -> DataFrame:
    """Parse all monthly punctuality rows, leaving the month as a string and defaulting unparseable rates to 0."""
    return monthly_df.select(
        *[
            coalesce(name, lit("")).alias(name)
            for name in ("mois", "ligne", "nom_ligne")
        ],
        coalesce(parse_number(col("taux_ponctualite")), lit(0.0)).alias(
            "taux_ponctualite"
        ),
    )


def parse_monthly_rates(monthly_df: DataFrame) -> DataFrame:
    """Parse monthly punctuality, dropping rows with an unparseable month or rate. Decimal commas are accepted."""
    parsed_columns = {
        "date_mois": parse_month(col("mois")),
        "taux_ponctualite": parse_number(col("taux_ponctualite"), decimal_comma=True),
    }
    return monthly_df.withColumns(parsed_columns).dropna(subset=list(parsed_columns))


def parse_station_delivery(delivery_df: DataFrame) -> DataFrame:
    """Map a station delivery to ``num_arret`` plus the station table schema, dropping rows with an unparseable ID."""
    return delivery_df.select(
        "num_arret",
        parse_identifier(col("arrid")).alias("id_station"),
        *[
            empty_as_null(col(source_col)).alias(name)
            for name, source_col in STATION_COLUMN_MAPPING.items()
        ],
    ).filter(all_not_null("id_station"))
