"""Ridership reports by station, line and time period. Source rows are not deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, dayofweek, weekday, when

from portillon.functions.dates import (
    flag,
    is_public_holiday,
    is_school_holiday,
    is_turn_of_year,
    is_weekend,
    weekday_name,
)
from portillon.functions.levels import SATURATED_COUNT_THRESHOLD, count_band
from portillon.functions.measures import relative_change
from portillon.operators.ordering import top_n_per_group, top_n_with_ties
from portillon.plans.cleaning import (
    LINE_DAY_KEY,
    SERIES_KEY,
    all_not_null,
    filter_by_line,
)
from portillon.plans.labels import with_station_name
from portillon.plans.medallion.silver import TIME_ORDER, with_calendar
from portillon.sources.tables import read_table


def hourly_totals(
    spark: SparkSession,
    source_dir: str,
    saturation_threshold: int = SATURATED_COUNT_THRESHOLD,
) -> DataFrame:
    """Return total, mean and maximum validations per hour of day, station and line, with the mean's load band."""
    return (
        read_table(spark, source_dir, "validations")
        .groupBy("heure", "id_station", "ligne")
        .agg(
            F.sum("nb_validations").alias("freq_total"),
            avg("nb_validations").alias("freq_moyenne"),
            F.max("nb_validations").alias("freq_max"),
        )
        .withColumn("niveau", count_band(col("freq_moyenne"), saturation_threshold))
    )


def peak_by_line_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the maximum validation count per line, hour of day and day of week."""
    return (
        read_table(spark, source_dir, "validations")
        .groupBy("ligne", "heure", dayofweek("date_jour").alias("jour_semaine"))
        .agg(F.max("nb_validations").alias("nb_validations_max"))
        .select(
            "ligne",
            "heure",
            weekday_name(col("jour_semaine")).alias("jour_nom"),
            "nb_validations_max",
        )
    )


def busiest_stations_by_hour(
    spark: SparkSession, source_dir: str, count: int = 3
) -> DataFrame:
    """Return the top ``count`` stations by mean validation count per line and hour of day, including ties."""
    keys = ("ligne", "heure", "id_station")
    station_means = (
        read_table(spark, source_dir, "validations")
        .filter(all_not_null(*keys, "nb_validations"))
        .groupBy(*keys)
        .agg(avg("nb_validations").alias("nb_validations_avg"))
    )
    top_stations = top_n_with_ties(
        station_means, ["ligne", "heure"], "nb_validations_avg", count, "rang"
    )
    labelled = with_station_name(
        top_stations, read_table(spark, source_dir, "stations")
    )
    return labelled.select(*keys, "nom_station", "nb_validations_avg", "rang")


def first_10_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ten earliest rows per line and station."""
    validations = read_table(spark, source_dir, "validations").select(
        "id_releve", *SERIES_KEY, "date_jour", "heure", "nb_validations"
    )
    return top_n_per_group(validations, SERIES_KEY, TIME_ORDER, 10, "row_num_temps")


def _aggregate_daily_totals(validations: DataFrame, *keys: str) -> DataFrame:
    """Sum daily validations by ``keys``, then add calendar columns and the ISO day of week (Monday = 1)."""
    daily_totals = (
        validations.filter(all_not_null("date_jour", "nb_validations"))
        .groupBy(*keys)
        .agg(F.sum("nb_validations").alias("daily_total"))
    )
    return with_calendar(daily_totals).withColumn(
        "jour_ordre", weekday("date_jour") + 1
    )


def holiday_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return mean daily station ridership by day of week and school holiday flag."""
    return (
        _aggregate_daily_totals(
            read_table(spark, source_dir, "validations"), "date_jour", *SERIES_KEY
        )
        .groupBy("est_vacances", "jour_nom", "jour_ordre")
        .agg(
            F.count("*").alias("nb_jours_station"),
            avg("daily_total").alias("nb_validations_cumul_avg"),
        )
    )


def weekday_profile(
    spark: SparkSession, source_dir: str, ligne: str | None = None
) -> DataFrame:
    """Return mean daily line ridership by day of week (Monday first), optionally filtered to one line."""
    return (
        _aggregate_daily_totals(
            filter_by_line(read_table(spark, source_dir, "validations"), ligne),
            *LINE_DAY_KEY,
        )
        .groupBy("jour_ordre", "jour_nom")
        .agg(
            F.count("*").alias("nb_jours_ligne"),
            avg("daily_total").alias("frequentation_avg"),
        )
        .orderBy("jour_ordre")
    )


def daygroup_difference(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each line's mean validation count on weekends and school holidays with its regular weekday mean."""
    day = col("date_jour")
    holiday = is_school_holiday(day)
    weekend = is_weekend(day)
    group_conditions = {
        "semaine": ~holiday & ~weekend,
        "weekend": ~holiday & weekend,
        "vacances": holiday,
    }
    means = [
        avg(when(condition, col("nb_validations"))).alias(f"moyenne_{name}")
        for name, condition in group_conditions.items()
    ]
    pct_differences = {
        f"ecart_{name}_pct": relative_change(
            col(f"moyenne_{name}"), col("moyenne_semaine")
        )
        for name in ("weekend", "vacances")
    }
    validations = read_table(spark, source_dir, "validations").filter(
        all_not_null(*LINE_DAY_KEY, "nb_validations")
    )
    return validations.groupBy("ligne").agg(*means).withColumns(pct_differences)


def holiday_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every observed date with its school and public holiday flags and total ridership.

    ``jour_ferie`` uses the full list of public holidays; ``jour_ferie_simple`` is the data marts' approximation.
    """
    validations = read_table(spark, source_dir, "validations").select(
        "date_jour", "nb_validations"
    )
    punctuality_dates = read_table(spark, source_dir, "regularite").select("date_jour")
    daily_totals = (
        validations.unionByName(punctuality_dates, allowMissingColumns=True)
        .filter(all_not_null("date_jour"))
        .groupBy("date_jour")
        .agg(F.sum("nb_validations").alias("nb_validations_total"))
    )
    day = col("date_jour")
    return with_calendar(daily_totals).select(
        day,
        "jour_semaine",
        "est_vacances",
        flag(is_turn_of_year(day)).alias("jour_ferie_simple"),
        flag(is_public_holiday(day)).alias("jour_ferie"),
        "nb_validations_total",
    )
