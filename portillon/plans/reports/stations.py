"""Station-level reports: display names, coordinates, profile statistics and station complexes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count_if, struct

from portillon.functions.levels import BUSY_SHARE_THRESHOLD, SATURATED_SHARE_THRESHOLD
from portillon.functions.measures import total
from portillon.functions.parsing import parse_position
from portillon.operators.components import connected_components
from portillon.operators.joins import lookup
from portillon.operators.ordering import (
    ascending,
    round_for_comparison,
    descending,
    top_n_with_position,
)
from portillon.plans.cleaning import (
    all_not_null,
    get_complete_profiles,
    fill_profile_nulls,
)
from portillon.plans.labels import resolve_display_names, with_station_label
from portillon.sources.scratch import materialize
from portillon.sources.tables import read_table

SHARE_COLUMN = "pourcentage_validations"


def _read_station_name_tables(spark: SparkSession, source_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, source_dir, name) for name in ("noms_stations", "stations")
    ]


def station_display_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each station's display name and whether it comes from the curated list or the station table."""
    return resolve_display_names(*_read_station_name_tables(spark, source_dir))


def station_coordinates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each station's latitude and longitude; both are null if its location string is invalid."""
    stations = read_table(spark, source_dir, "stations").withColumn(
        "position", parse_position(col("localisation"))
    )
    return stations.select("id_station", "nom_station", "position.*")


def station_slot_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate validation shares by station and hour slot across day types, counting those above 5 percent."""
    group_keys = ("code_stif_trns", "code_stif_arret", "libelle_arret", "trnc_horr_60")
    return (
        read_table(spark, source_dir, "profils")
        .filter(all_not_null(*group_keys))
        .groupBy(*group_keys)
        .agg(
            avg(SHARE_COLUMN).alias("pct_avg"),
            F.max(SHARE_COLUMN).alias("pct_max"),
            F.min(SHARE_COLUMN).alias("pct_min"),
            count_if(col(SHARE_COLUMN) > BUSY_SHARE_THRESHOLD).alias("nb_saturations"),
        )
    )


def stats_stations(spark: SparkSession, source_dir: str, count: int = 50) -> DataFrame:
    """Return the top ``count`` stations in the station table by mean share, using only complete profile rows."""
    profile_stats = (
        get_complete_profiles(read_table(spark, source_dir, "profils"))
        .groupBy("id_station")
        .agg(
            F.count("*").alias("nb_records"),
            avg("pct_validations").alias("avg_pct"),
            F.max("pct_validations").alias("max_pct"),
        )
    )
    matched_stations = (
        read_table(spark, source_dir, "stations")
        .select("id_station", "nom_station")
        .join(profile_stats, "id_station")
    )
    return top_n_with_position(
        matched_stations,
        descending(round_for_comparison("avg_pct")) + ascending("id_station"),
        count,
    )


def top_stations(spark: SparkSession, source_dir: str, count: int = 10) -> DataFrame:
    """Return the top ``count`` stations by mean share across all profile rows, with their display names."""
    profiles = fill_profile_nulls(read_table(spark, source_dir, "profils"))
    mean_shares = profiles.groupBy("id_station").agg(avg(SHARE_COLUMN).alias("pct_avg"))
    top_df = top_n_with_position(
        mean_shares,
        descending(round_for_comparison("pct_avg")) + ascending("id_station"),
        count,
    )
    labelled_df = with_station_label(
        top_df, *_read_station_name_tables(spark, source_dir)
    )
    return labelled_df.select("position", "id_station", "station_nom", "pct_avg")


def saturated_station_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize shares above 7 percent by station: count, mean, maximum, and first line and day type in sort order."""
    stations = (
        fill_profile_nulls(read_table(spark, source_dir, "profils"))
        .filter(col(SHARE_COLUMN) > SATURATED_SHARE_THRESHOLD)
        .groupBy("id_station")
        .agg(
            F.min(struct("ligne", "heure", "jour_type")).alias("first"),
            avg(SHARE_COLUMN).alias("pct_avg"),
            F.max(SHARE_COLUMN).alias("pct_max"),
            F.count("*").alias("occurrences"),
        )
    )
    return with_station_label(
        stations, *_read_station_name_tables(spark, source_dir)
    ).select(
        "id_station",
        "station_nom",
        "first.ligne",
        "first.jour_type",
        "pct_avg",
        "pct_max",
        "occurrences",
    )


def station_complexes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group stations into complexes and return each station with its complex's lowest id, size and ridership.

    Stations are linked if they share an interchange zone or an entry in the curated name list. A complex is
    a connected component of the resulting graph.
    """
    zone_links = read_table(spark, source_dir, "profils").selectExpr(
        "code_stif_arret AS node", "'zone' AS kind", "id_zdc AS link"
    )
    name_links = read_table(spark, source_dir, "noms_stations").selectExpr(
        "explode(ids_station) AS node", "'name' AS kind", "num_entree AS link"
    )
    memberships = materialize(zone_links.unionByName(name_links).distinct())
    components = connected_components(memberships).withColumnRenamed(
        "node", "id_station"
    )

    stations = materialize(
        read_table(spark, source_dir, "validations")
        .select("id_station", "nb_validations")
        .unionByName(
            memberships.selectExpr("node AS id_station"), allowMissingColumns=True
        )
        .filter(all_not_null("id_station"))
        .groupBy("id_station")
        .agg(total("nb_validations").alias("ridership"))
        .join(components, "id_station", "left")
        .select(
            "id_station",
            coalesce("component", "id_station").alias("id_complexe"),
            "ridership",
        )
    )
    complexes = stations.groupBy("id_complexe").agg(
        F.count("*").alias("nb_stations"),
        F.sum("ridership").alias("nb_validations_complexe"),
    )
    return lookup(stations.drop("ridership"), complexes, ["id_complexe"])
