"""Convert delivered text files into all source tables except hourly counts and daily punctuality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from portillon.functions.parsing import parse_identifier, parse_month, parse_number
from portillon.operators.accounting import row_counts, union_all
from portillon.operators.ordering import ascending
from portillon.operators.windows import split_window
from portillon.plans.cleaning import all_not_null
from portillon.plans.ingestion.files import LINEAGE_COLUMNS
from portillon.plans.ingestion.stations import merge_delivery
from portillon.session import run_concurrently
from portillon.settings import TRIAL_RUN, Settings
from portillon.sources.deliveries import (
    PROFILE_FILES,
    PUNCTUALITY_FILES,
    STATION_FILES,
    parse_and_validate_lines,
    read_delivery_lines,
    source_name,
)
from portillon.sources.scratch import materialize
from portillon.sources.sinks import overwrite
from portillon.sources.tables import empty_table, table_path
from portillon.sources.warehouse import Warehouse

# Manually maintained display name lookups. While they are empty, reports fall back on other names or codes.
MANUAL_LOOKUP_TABLES = ("jours_types", "noms_stations")


def _cast_profiles(df: DataFrame) -> DataFrame:
    """Cast the numeric profile columns and restore the source header names. Invalid numbers become null."""
    numeric_columns = {
        "id_station": parse_identifier(col("id_station")),
        "id_zone": parse_identifier(col("id_zone")),
        "pct_validations": parse_number(col("pct_validations"), decimal_comma=True),
    }
    return (
        df.drop(*LINEAGE_COLUMNS)
        .withColumns(numeric_columns)
        .toDF(*PROFILE_FILES.columns)
    )


def _combine_station_files(df: DataFrame) -> DataFrame:
    """Combine all station files into one delivery, numbering rows by file name and line number."""
    numbered = split_window(
        materialize(df), [], ascending(*LINEAGE_COLUMNS)
    ).row_number("num_arret")
    attributes = [
        col(canonical).alias(name.lower())
        for name, canonical in STATION_FILES.columns.items()
    ]
    return numbered.select("num_arret", *attributes)


def _get_latest_line_names(ponctualite: DataFrame) -> DataFrame:
    """Return each transit line's name from its latest month."""
    latest = F.max(struct(parse_month(col("mois")), "nom_ligne"))
    named_lines = ponctualite.filter(all_not_null("ligne", "nom_ligne"))
    return named_lines.groupBy("ligne").agg(latest["nom_ligne"].alias("libelle"))


def source_tables_from_files(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = TRIAL_RUN,
    delivery_dir: str | None = None,
) -> DataFrame:
    """Convert delivered files into source tables and return loaded and rejected row counts per table.

    Tables are written to the warehouse's ``sources`` directory, which is then a valid ``source_dir``. Lines are read
    from ``fichiers_csv`` or, if ``delivery_dir`` is set, from the text files in its subdirectories. Padded headers
    and known header aliases are supported. Repeated headers, lines with extra fields and entire files missing a
    required column are written to ``quarantine/conversion`` with a rejection reason.
    """
    warehouse = Warehouse(spark, settings)
    target_dir = warehouse.path("sources")

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return overwrite(df, table_path(target_dir, name))

    lines = read_delivery_lines(spark, source_dir, delivery_dir)
    if delivery_dir:
        lines = write_table("fichiers_csv", lines)
    layouts = (PROFILE_FILES, STATION_FILES, PUNCTUALITY_FILES)
    validated_dfs = run_concurrently(
        spark, lambda layout: parse_and_validate_lines(lines, layout), layouts
    )
    rejected = union_all(
        df.filter("reason IS NOT NULL").select(*LINEAGE_COLUMNS, "reason", "texte")
        for df in validated_dfs
    )
    rejected = overwrite(rejected, warehouse.path("quarantine", "conversion"))
    profiles, stations, punctuality = (
        df.filter("reason IS NULL").drop("reason", "texte") for df in validated_dfs
    )

    tables = {
        "profils": write_table("profils", _cast_profiles(profiles)),
        "arrets": write_table("arrets", _combine_station_files(stations)),
        "ponctualite": write_table("ponctualite", punctuality.drop(*LINEAGE_COLUMNS)),
    }
    tables["stations"] = write_table(
        "stations", merge_delivery(empty_table(spark, "stations"), tables["arrets"])
    )
    tables["lignes"] = write_table(
        "lignes", _get_latest_line_names(tables["ponctualite"])
    )
    for name in MANUAL_LOOKUP_TABLES:
        empty_table(spark, name).write.parquet(
            table_path(target_dir, name), mode="ignore"
        )
    rejected_counts = rejected.groupBy(source_name().alias("table_name")).agg(
        count("*").alias("rows_rejected")
    )
    return (
        row_counts(tables, "table_name")
        .join(rejected_counts, "table_name", "left")
        .fillna(0)
    )
