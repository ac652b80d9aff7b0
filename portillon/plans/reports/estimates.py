"""Low-cost approximate aggregations using fixed-size, mergeable sketches, for when exact figures are not needed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from portillon.functions.levels import SATURATED_COUNT_THRESHOLD
from portillon.plans.cleaning import all_not_null, is_valid_hour
from portillon.sources.tables import read_table

# Sketches of 2**14 values are exact up to that many stations, and have a standard error of 0.8% beyond.
SKETCH_SIZE_LOG2 = 14

# The relative rank error of each percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def approx_active_stations(
    spark: SparkSession,
    source_dir: str,
    saturation_threshold: int = SATURATED_COUNT_THRESHOLD,
) -> DataFrame:
    """Estimate the distinct counts of reporting and saturated stations, per day and overall (null date).

    Fixed-size sketches are shuffled instead of station ids, and the overall row merges the daily
    sketches. Theta sketches depend only on the set of ids, not on duplicates or row order.
    """
    station_id = col("id_station")
    sketch_inputs = {
        "nb_stations": station_id,
        "nb_stations_saturees": when(
            col("nb_validations") > saturation_threshold, station_id
        ),
    }
    sketches = [
        theta_sketch_agg(ids, SKETCH_SIZE_LOG2).alias(name)
        for name, ids in sketch_inputs.items()
    ]
    estimates = [
        theta_sketch_estimate(theta_union_agg(name, SKETCH_SIZE_LOG2)).alias(name)
        for name in sketch_inputs
    ]
    return (
        read_table(spark, source_dir, "validations")
        .filter(all_not_null("date_jour", "id_station"))
        .groupBy("date_jour")
        .agg(count("*").alias("nb_observations"), *sketches)
        .rollup("date_jour")
        .agg(F.sum("nb_observations").alias("nb_observations"), *estimates)
    )


def approx_load_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 validation counts per line and hour, for tuning the saturation threshold."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(
        "nb_validations", list(quantiles.values()), PERCENTILE_ACCURACY
    )
    return (
        read_table(spark, source_dir, "validations")
        .filter(all_not_null("ligne") & is_valid_hour() & (col("nb_validations") >= 0))
        .groupBy("ligne", "heure")
        .agg(
            count("*").alias("nb_observations"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )
