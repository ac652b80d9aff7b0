"""Row count, key uniqueness and referential integrity checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, struct

from portillon.functions.measures import total
from portillon.operators.accounting import row_counts
from portillon.plans.cleaning import (
    STATION_COLUMN_MAPPING,
    all_not_null,
    parse_station_delivery,
)
from portillon.sources.files import Location
from portillon.sources.tables import (
    SCHEMAS,
    empty_table,
    resolve_current_path,
    read_table,
)


def source_table_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a ``present`` flag and row count for each source table, to verify that a delivery is complete."""
    existing_names = [
        name
        for name in SCHEMAS
        if Location(spark, resolve_current_path(spark, source_dir, name)).exists()
    ]
    tables = {name: empty_table(spark, name) for name in SCHEMAS}
    tables |= {name: read_table(spark, source_dir, name) for name in existing_names}
    return row_counts(tables, "table_name").withColumn(
        "present", col("table_name").isin(existing_names)
    )


def orphan_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return station ids in validations or profiles but not in the station table, with the affected traffic."""
    validations = read_table(spark, source_dir, "validations").selectExpr(
        "id_station", "date_jour", "nb_validations", "false AS from_profile"
    )
    profiles = read_table(spark, source_dir, "profils").selectExpr(
        "code_stif_arret AS id_station", "true AS from_profile"
    )
    usage = (
        validations.unionByName(profiles, allowMissingColumns=True)
        .filter(all_not_null("id_station"))
        .groupBy("id_station")
        .agg(
            count_if(~col("from_profile")).alias("validation_rows"),
            count_if("from_profile").alias("profile_rows"),
            total("nb_validations").alias("nb_validations_total"),
            F.min("date_jour").alias("first_date"),
            F.max("date_jour").alias("last_date"),
        )
    )
    return usage.join(read_table(spark, source_dir, "stations"), "id_station", "anti")


def duplicate_station_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return duplicate ids in a station delivery. ``versions`` is 1 when the duplicates have identical attributes."""
    return (
        parse_station_delivery(read_table(spark, source_dir, "arrets"))
        .groupBy("id_station")
        .agg(
            count("*").alias("row_count"),
            count_distinct(struct(*STATION_COLUMN_MAPPING)).alias("versions"),
            F.min("num_arret").alias("first_num_arret"),
            F.max("num_arret").alias("last_num_arret"),
        )
        .filter("row_count > 1")
    )
