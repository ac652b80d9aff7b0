"""Completeness checks for the hourly time series and the silver table enrichment."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    lag,
    length,
    lit,
    sequence,
    when,
    zeroifnull,
)

from portillon.functions.dates import (
    to_epoch_hour,
    date_from_epoch_hour,
    hour_from_epoch_hour,
)
from portillon.plans.cleaning import SERIES_KEY, get_slot_versions
from portillon.plans.labels import with_station_name
from portillon.plans.medallion.silver import (
    EVOLUTION,
    LOAD_RANK,
    SILVER_TABLE,
    with_calendar,
    with_window_columns,
)
from portillon.settings import TRIAL_RUN, Settings
from portillon.sources.tables import read_table
from portillon.sources.warehouse import Warehouse


def silver_checks(
    spark: SparkSession, source_dir: str, settings: Settings = TRIAL_RUN
) -> DataFrame:
    """Report station matches, calendar coverage, maximum rank and non-null ``evolution_pct`` counts per line and hour.

    Reads the stored silver table if a warehouse is configured; a trial run builds the required rows from the sources.
    """
    if settings.warehouse_dir:
        silver = Warehouse(spark, settings).read_silver(SILVER_TABLE)
    else:
        df = with_window_columns(
            read_table(spark, source_dir, "validations"), EVOLUTION, LOAD_RANK
        )
        silver = with_calendar(
            with_station_name(df, read_table(spark, source_dir, "stations"))
        )
    # Count weekdays with a bitmask, since a second distinct count would double the shuffled rows.
    weekday_count = expr("bit_count(bit_or(shiftleft(1, jour_semaine)))")
    return silver.groupBy("ligne", "heure").agg(
        count("*").alias("row_count"),
        count_distinct("id_station").alias("stations"),
        count("nom_station").alias("rows_named"),
        zeroifnull(weekday_count).alias("weekdays"),
        F.sum("est_vacances").alias("holiday_rows"),
        F.max("rank_station_par_ligne").alias("max_rank"),
        count("evolution_pct").alias("rows_with_evolution"),
    )


def silver_calendar_check(
    spark: SparkSession, source_dir: str, settings: Settings = TRIAL_RUN
) -> DataFrame:
    """Count distinct dates and rows in the silver table by weekday, day name and holiday flag."""
    if settings.warehouse_dir:
        silver = Warehouse(spark, settings).read_silver(SILVER_TABLE)
    else:
        silver = with_calendar(read_table(spark, source_dir, "validations"))
    return silver.groupBy("jour_semaine", "jour_nom", "est_vacances").agg(
        count_distinct("date_jour").alias("days"), count("*").alias("row_count")
    )


def missing_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each range of missing hours between the first and last reported hour per station and line.

    To avoid building a grid of expected hours, each series is aggregated to one row per day with a bitmask of
    reported hours. A gap is detected at each hour where reporting resumes.
    """
    daily_masks = (
        get_slot_versions(read_table(spark, source_dir, "validations"))
        .groupBy(*SERIES_KEY, to_epoch_hour(col("date_jour"), lit(0)).alias("midnight"))
        .agg(
            expr("bit_or(shiftleft(1, heure))").alias("reported"),
            F.max("heure").alias("last_reported"),
        )
    )
    midnight = col("midnight")
    report_before_today = lag(midnight + col("last_reported")).over(
        Window.partitionBy(*SERIES_KEY).orderBy(midnight)
    )
    run_starts = (
        daily_masks.withColumn("report_before_today", report_before_today)
        .withColumn("heure", explode(sequence(lit(0), lit(23))))
        .filter("bit_get(reported & ~shiftleft(reported, 1), heure) = 1")
    )
    prior_hours_mask = expr("reported & (shiftleft(1, heure) - 1)")
    highest_bit = length(F.bin(prior_hours_mask)) - 1
    previous_report = when(prior_hours_mask > 0, midnight + highest_bit).otherwise(
        col("report_before_today")
    )
    gaps = run_starts.select(
        *SERIES_KEY,
        (previous_report + 1).alias("first"),
        expr("midnight + heure - 1 AS last"),
    )
    gap_start, gap_end = col("first"), col("last")
    return gaps.filter(gap_start <= gap_end).select(
        *SERIES_KEY,
        date_from_epoch_hour(gap_start).alias("first_date"),
        hour_from_epoch_hour(gap_start).alias("first_heure"),
        date_from_epoch_hour(gap_end).alias("last_date"),
        hour_from_epoch_hour(gap_end).alias("last_heure"),
        (gap_end - gap_start + 1).alias("missing_hours"),
    )
