"""The correlation between crowding and punctuality on each line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from portillon.functions.levels import SATURATED_COUNT_THRESHOLD
from portillon.plans.cleaning import (
    LINE_DAY_KEY,
    get_current_punctuality,
    current_slots,
)
from portillon.sources.tables import read_table


def crowding_punctuality_link(
    spark: SparkSession,
    source_dir: str,
    saturation_threshold: int = SATURATED_COUNT_THRESHOLD,
) -> DataFrame:
    """Compare each line's punctuality on days with and without a saturated hour, and correlate it with daily load.

    Only days with a current rate between 0 and 100 are included. ``pente`` is the least-squares slope in percentage
    points per 1,000 validations. Both ``pente`` and ``correlation`` are null if the load or the rate is constant.
    """
    rate = col("taux_ponctualite")
    is_saturated = col("peak") > saturation_threshold
    rates = get_current_punctuality(read_table(spark, source_dir, "regularite")).filter(
        rate.between(0, 100)
    )
    daily_line_stats = (
        current_slots(read_table(spark, source_dir, "validations"))
        .groupBy(*LINE_DAY_KEY)
        .agg(
            F.sum("nb_validations").alias("load"), F.max("nb_validations").alias("peak")
        )
        .join(rates, list(LINE_DAY_KEY))
    )
    covariance = when(
        (F.min("load") < F.max("load")) & (F.min(rate) < F.max(rate)),
        covar_pop("load", rate),
    )
    return daily_line_stats.groupBy("ligne").agg(
        count("*").alias("nb_jours"),
        count_if(is_saturated).alias("nb_jours_satures"),
        avg(when(is_saturated, rate)).alias("taux_jours_satures"),
        avg(when(~is_saturated, rate)).alias("taux_autres_jours"),
        try_divide(covariance, stddev_pop("load") * stddev_pop(rate)).alias(
            "correlation"
        ),
        try_divide(1000 * covariance, var_pop("load")).alias("pente"),
    )
