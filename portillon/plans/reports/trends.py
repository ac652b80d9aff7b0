"""Ridership time series reports.

Each report first reduces the counts to one row per series and hour or day. Window partition size is therefore
bounded by the date range, regardless of how many input rows a station or line has.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from portillon.functions.dates import to_epoch_hour
from portillon.functions.levels import VARIATION_ALERT_THRESHOLD, trend
from portillon.functions.measures import relative_change_or_zero, relative_change
from portillon.operators.windows import value_at_day_offset
from portillon.plans.cleaning import (
    LINE_DAY_KEY,
    SERIES_KEY,
    SLOT_KEY,
    all_not_null,
    current_slots,
    is_valid_hour,
)
from portillon.plans.medallion.silver import with_punctuality
from portillon.sources.tables import read_table


def week_over_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each current hourly count with the same hour exactly seven days earlier and label the trend."""
    previous_week_count = value_at_day_offset(
        "nb_validations", -7, ["id_station", "heure", "ligne"], "date_jour"
    )
    return (
        current_slots(read_table(spark, source_dir, "validations"))
        .select(
            *SLOT_KEY,
            "nb_validations",
            previous_week_count.alias("nb_validations_semaine_precedente")
        )
        .withColumn(
            "evolution_pct",
            relative_change_or_zero(
                col("nb_validations"), col("nb_validations_semaine_precedente")
            ),
        )
        .withColumn("tendance", trend(col("evolution_pct")))
    )


def _aggregate_daily_ridership(
    spark: SparkSession, source_dir: str, *group_keys: str
) -> DataFrame:
    slots = current_slots(read_table(spark, source_dir, "validations"))
    return slots.groupBy(*group_keys).agg(
        F.sum("nb_validations").alias("frequentation")
    )


def day_over_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily ridership by line and station, with the values for the previous day, next day and 30 days later."""
    day_offsets = {
        "frequentation_jour_precedent": -1,
        "frequentation_jour_suivant": 1,
        "frequentation_dans_30_jours": 30,
    }
    return (
        _aggregate_daily_ridership(spark, source_dir, *SERIES_KEY, "date_jour")
        .withColumns(
            {
                name: value_at_day_offset(
                    "frequentation", offset, SERIES_KEY, "date_jour"
                )
                for name, offset in day_offsets.items()
            }
        )
        .withColumn(
            "variation_pourcentage",
            relative_change_or_zero(
                col("frequentation"), col("frequentation_jour_precedent")
            ),
        )
    )


def moving_avg_3h(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each station's moving average count across all lines, over the current and two preceding hours."""
    hourly_totals = (
        read_table(spark, source_dir, "validations")
        .filter(
            all_not_null("date_jour", "id_station", "nb_validations") & is_valid_hour()
        )
        .groupBy("id_station", "date_jour", "heure")
        .agg(count("*").alias("counts"), F.sum("nb_validations").alias("validations"))
    )
    epoch_hour = to_epoch_hour(col("date_jour"), col("heure"))
    window = Window.partitionBy("id_station").orderBy(epoch_hour).rangeBetween(-2, 0)
    rolling_totals = hourly_totals.withColumns(
        {name: F.sum(name).over(window) for name in ("counts", "validations")}
    )
    return rolling_totals.selectExpr(
        "id_station",
        "date_jour",
        "heure",
        "counts AS nb_observations",
        "validations / counts AS freq_moving_avg_3h",
    )


def variation_alerts(
    spark: SparkSession, source_dir: str, alert_pct: float = VARIATION_ALERT_THRESHOLD
) -> DataFrame:
    """Return the days on which a line's ridership changed by more than ``alert_pct`` percent week over week.

    Each alert includes the day's punctuality, to help distinguish an incident or strike from a special event.
    """
    current = col("frequentation")
    previous = col("frequentation_semaine_precedente")
    alerts = (
        _aggregate_daily_ridership(spark, source_dir, *LINE_DAY_KEY)
        .withColumn(
            "frequentation_semaine_precedente",
            value_at_day_offset("frequentation", -7, ["ligne"], "date_jour"),
        )
        .filter(
            (previous > 0) & (100 * F.abs(current - previous) > alert_pct * previous)
        )
        .withColumn("variation_pct", relative_change(current, previous))
        .withColumn("alerte", when(current > previous, "hausse").otherwise("baisse"))
    )
    enriched_alerts = with_punctuality(
        alerts, read_table(spark, source_dir, "regularite")
    )
    return enriched_alerts.select(*alerts.columns, "taux_ponctualite")
