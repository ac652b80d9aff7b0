"""Apply upserts and deletes from station file deliveries to the station table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from portillon.operators.versions import upsert
from portillon.plans.cleaning import parse_station_delivery
from portillon.settings import TRIAL_RUN, Settings
from portillon.sources.atomic import TableSet
from portillon.sources.tables import read_table
from portillon.sources.warehouse import Warehouse

# Columns a delivery may update on an existing station. Accessibility and location keep their original values.
UPDATABLE_COLUMNS = ("nom_station", "ville", "zone_tarifaire")


def merge_delivery(stations: DataFrame, arrets: DataFrame) -> DataFrame:
    """Return the station table with a delivery's rows upserted in order."""
    return upsert(
        stations,
        parse_station_delivery(arrets),
        "id_station",
        "num_arret",
        UPDATABLE_COLUMNS,
    )


def _read_current_stations(
    spark: SparkSession, source_dir: str, network: TableSet
) -> DataFrame:
    """Read the warehouse station table, falling back to the source table if it does not exist yet."""
    return (
        network.read("stations")
        if "stations" in network.names()
        else read_table(spark, source_dir, "stations")
    )


def station_upsert(
    spark: SparkSession, source_dir: str, settings: Settings = TRIAL_RUN
) -> DataFrame:
    """Upsert a delivery into the station table: insert new ids and update the name, town and zone of existing ones.

    The upsert is idempotent, and a failure leaves the table unchanged.
    """
    network = Warehouse(spark, settings).table_set("network")
    merged = merge_delivery(
        _read_current_stations(spark, source_dir, network),
        read_table(spark, source_dir, "arrets"),
    )
    return network.replace("stations", merged)


def station_delete_nullify(
    spark: SparkSession, source_dir: str, settings: Settings = TRIAL_RUN
) -> DataFrame:
    """Delete stations missing from the delivery and null the foreign key in their validations (ON DELETE SET NULL).

    Both tables are committed atomically to preserve referential integrity on ``id_station``. Returns the
    validations, with ``detached`` true where the id was set to null.
    """
    network = Warehouse(spark, settings).table_set("network")
    delivered_ids = (
        parse_station_delivery(read_table(spark, source_dir, "arrets"))
        .select("id_station")
        .distinct()
    )
    with network.transaction() as stage:
        remaining = stage(
            "stations",
            _read_current_stations(spark, source_dir, network).join(
                delivered_ids, "id_station", "semi"
            ),
        )
        joined = read_table(spark, source_dir, "validations").join(
            remaining.selectExpr("id_station AS remaining_id"),
            col("id_station") == col("remaining_id"),
            "left",
        )
        updated = joined.selectExpr(
            *(
                "id_releve",
                "date_jour",
                "heure",
                "remaining_id AS id_station",
                "ligne",
                "nb_validations",
            ),
            "id_station IS NOT NULL AND remaining_id IS NULL AS detached",
        )
        return stage("validations", updated)
