"""Load the station, profile and monthly punctuality sources into typed tables, rejecting invalid rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from portillon.operators.accounting import log_counts, row_counts
from portillon.plans.cleaning import (
    parse_complete_months,
    get_complete_profiles,
    parse_station_delivery,
)
from portillon.plans.ingestion.stations import merge_delivery
from portillon.settings import TRIAL_RUN, Settings
from portillon.sources.tables import SCHEMAS, empty_table, read_table
from portillon.sources.warehouse import Warehouse

PROFILE_SCHEMAS = {
    "validations": (
        "ligne string, id_station bigint, nom_station string, heure string, type_jour string, pct_validations double"
    ),
    "regularite": (
        "date_mois date, ligne string, nom_ligne string, taux_ponctualite double, ratio_voyageurs_retard double"
    ),
}


def punctuality_load(
    spark: SparkSession, source_dir: str, settings: Settings = TRIAL_RUN
) -> DataFrame:
    """Overwrite the typed monthly punctuality table with the rows whose five fields are all present and parseable."""
    ponctualite = read_table(spark, source_dir, "ponctualite")
    loaded = (
        Warehouse(spark, settings)
        .table_set("loaded")
        .replace("punctuality", parse_complete_months(ponctualite))
    )
    log_counts("monthly punctuality", read=ponctualite, kept=loaded)
    return loaded


def warehouse_load(
    spark: SparkSession, source_dir: str, settings: Settings = TRIAL_RUN
) -> DataFrame:
    """Atomically overwrite the clean station, profile and punctuality tables and return a row count reconciliation.

    Stations are loaded first and deduplicated by id. Profile rows must reference a loaded station to be accepted.
    """
    arrets = read_table(spark, source_dir, "arrets")
    profils = read_table(spark, source_dir, "profils")
    ponctualite = read_table(spark, source_dir, "ponctualite")
    tables = Warehouse(spark, settings).table_set("clean")
    tables.create_missing({"stations": SCHEMAS["stations"], **PROFILE_SCHEMAS})
    with tables.transaction() as stage:
        stations = stage(
            "stations", merge_delivery(empty_table(spark, "stations"), arrets)
        )
        profiles = get_complete_profiles(profils)
        matched_profiles = profiles.join(stations, "id_station", "semi").select(
            *profiles.columns
        )
        loaded = {
            "stations": stations,
            "validations": stage("validations", matched_profiles),
            "regularite": stage("regularite", parse_complete_months(ponctualite)),
        }

    sources = {"stations": arrets, "validations": profils, "regularite": ponctualite}
    accepted = loaded | {"stations": parse_station_delivery(arrets)}
    return (
        row_counts(sources, "table_name", "rows_read")
        .join(row_counts(accepted, "table_name", "rows_accepted"), "table_name")
        .join(row_counts(loaded, "table_name", "rows_loaded"), "table_name")
        .withColumn("rows_rejected", col("rows_read") - col("rows_accepted"))
        .select("table_name", "rows_read", "rows_rejected", "rows_loaded")
    )
