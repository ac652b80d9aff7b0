"""The four gold marts.

Each mart can be built from the stored silver table, which is cheapest when all four are built, or directly
from the sources, in which case it computes only the windows and joins it needs and joins after aggregating.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from portillon.functions.dates import flag, is_turn_of_year, weekday_name
from portillon.operators.joins import lookup
from portillon.operators.ordering import Order, ascending, descending
from portillon.operators.windows import split_window
from portillon.plans.cleaning import LINE_DAY_KEY, SERIES_KEY, get_current_punctuality
from portillon.plans.labels import with_station_name
from portillon.plans.medallion.silver import (
    EVOLUTION,
    LOAD_RANK,
    get_punctuality_for_validation_days,
    with_calendar,
    with_window_columns,
)
from portillon.settings import Settings
from portillon.sources.scratch import materialize
from portillon.sources.tables import read_table

LOAD_GROUP_KEYS = (*SERIES_KEY, "heure", "jour_semaine")


class Mart(ABC):
    """Base class for gold marts, with a ``name``, ``columns`` and a deterministic ``serving_order`` for pagination."""

    name: str
    columns: tuple[str, ...]
    serving_order: Order
    stamped_with_load_time = True

    def __init__(self, settings: Settings):
        self.settings = settings

    @abstractmethod
    def from_silver(self, silver: DataFrame) -> DataFrame:
        """Build the mart from the silver table."""

    @abstractmethod
    def from_sources(self, spark: SparkSession, source_dir: str) -> DataFrame:
        """Build the same rows as ``from_silver`` directly from the source tables."""

    def logged_parts(self, df: DataFrame) -> dict[str, DataFrame]:
        """Return the subsets whose row counts are logged when the mart is written."""
        return {"rows": df}


class LoadMart(Mart):
    """Average, maximum and minimum validation count per line, station, hour and weekday."""

    name = "dm_frequentation"
    columns = (
        *("ligne", "id_station", "nom_station", "heure", "jour_semaine", "jour_nom"),
        *(
            "nb_validations_avg",
            "nb_validations_max",
            "nb_validations_min",
            "nb_observations",
        ),
    )
    serving_order = ascending(*LOAD_GROUP_KEYS)
    stamped_with_load_time = False

    def from_silver(self, silver: DataFrame) -> DataFrame:
        # Each group appears once per daily partition, so partial aggregation would widen rows without reducing them.
        counts = silver.select(*LOAD_GROUP_KEYS, "nom_station", "nb_validations").hint(
            "rebalance", *SERIES_KEY
        )
        return self.summarise(counts, "nom_station").select(*self.columns)

    def from_sources(self, spark: SparkSession, source_dir: str) -> DataFrame:
        aggregated = self.summarise(
            with_calendar(read_table(spark, source_dir, "validations"))
        )
        return with_station_name(
            aggregated, read_table(spark, source_dir, "stations")
        ).select(*self.columns)

    @staticmethod
    def summarise(counts: DataFrame, *station_attributes: str) -> DataFrame:
        """Aggregate hourly counts into the mart's measures. The input must include ``jour_semaine``."""
        aggregated = counts.groupBy(*LOAD_GROUP_KEYS, *station_attributes).agg(
            avg("nb_validations").alias("nb_validations_avg"),
            F.max("nb_validations").alias("nb_validations_max"),
            F.min("nb_validations").alias("nb_validations_min"),
            count("*").alias("nb_observations"),
        )
        return aggregated.withColumn("jour_nom", weekday_name(col("jour_semaine")))


class PunctualityMart(Mart):
    """Daily punctuality of each line in service, ranked worst first within each day.

    The mart is defined over hourly counts, so ``nb_retards_total`` weights the day's late trains by the line's
    number of hourly records. The ``dm_regularite_exact`` report gives the unweighted figure.
    """

    name = "dm_regularite"
    columns = (
        *LINE_DAY_KEY,
        "taux_ponctualite_avg",
        "nb_retards_total",
        "delai_moyen",
        "rang_regularite",
    )
    serving_order = descending("date_jour") + ascending("rang_regularite", "ligne")

    def from_silver(self, silver: DataFrame) -> DataFrame:
        return self._ranked(
            silver.groupBy(
                *LINE_DAY_KEY, "taux_ponctualite", "nb_retards", "delai_moyen_minutes"
            ).count()
        )

    def from_sources(self, spark: SparkSession, source_dir: str) -> DataFrame:
        daily_row_counts = (
            read_table(spark, source_dir, "validations").groupBy(*LINE_DAY_KEY).count()
        )
        punctuality = get_current_punctuality(
            read_table(spark, source_dir, "regularite")
        )
        return self._ranked(daily_row_counts.join(punctuality, list(LINE_DAY_KEY)))

    def _ranked(self, daily_line_stats: DataFrame) -> DataFrame:
        # All rows for a line and day share one rate. Averaging it would add floating-point error and break rank ties.
        rates = daily_line_stats.filter("taux_ponctualite IS NOT NULL").selectExpr(
            *LINE_DAY_KEY,
            "taux_ponctualite AS taux_ponctualite_avg",
            "nb_retards * count AS nb_retards_total",
            "delai_moyen_minutes AS delai_moyen",
        )
        day_window = split_window(
            materialize(rates), ["date_jour"], ascending("taux_ponctualite_avg")
        )
        return day_window.rank("rang_regularite")


class EvolutionMart(Mart):
    """Daily ridership per line and station, with the average week-over-week change in hourly counts."""

    name = "dm_evolution"
    columns = (
        *(
            "date_jour",
            "jour_semaine",
            "jour_nom",
            "est_vacances",
            "ligne",
            "id_station",
            "nom_station",
        ),
        *("nb_validations_cumul", "evolution_vs_semaine_precedente_pct"),
    )
    serving_order = descending("date_jour") + ascending(*SERIES_KEY)

    def from_silver(self, silver: DataFrame) -> DataFrame:
        return self._daily(silver, "nom_station").select(*self.columns)

    def from_sources(self, spark: SparkSession, source_dir: str) -> DataFrame:
        daily_totals = self._daily(
            with_window_columns(read_table(spark, source_dir, "validations"), EVOLUTION)
        )
        return with_station_name(
            daily_totals, read_table(spark, source_dir, "stations")
        ).select(*self.columns)

    @staticmethod
    def _daily(counts: DataFrame, *station_attributes: str) -> DataFrame:
        daily_totals = counts.groupBy(
            "date_jour", *SERIES_KEY, *station_attributes
        ).agg(
            F.sum("nb_validations").alias("nb_validations_cumul"),
            avg("evolution_pct").alias("evolution_vs_semaine_precedente_pct"),
        )
        return with_calendar(daily_totals)


class SaturationMart(Mart):
    """ML features and the saturation label for each hourly count."""

    name = "dm_saturation_ml"
    columns = (
        *(
            "id_releve",
            "date_jour",
            "heure",
            "ligne",
            "id_station",
            "nom_station",
            "nb_validations",
        ),
        *("taux_ponctualite", "jour_semaine", "jour_nom", "is_vacances", "jour_ferie"),
        *("rank_station_par_ligne", "est_saturation"),
    )
    serving_order = descending("date_jour", "heure", "est_saturation") + ascending(
        "id_releve"
    )

    def from_silver(self, silver: DataFrame) -> DataFrame:
        calendar_flags = {
            "is_vacances": col("est_vacances"),
            "jour_ferie": flag(is_turn_of_year(col("date_jour"))),
        }
        return self.with_label(silver).withColumns(calendar_flags).select(*self.columns)

    def from_sources(self, spark: SparkSession, source_dir: str) -> DataFrame:
        validations = read_table(spark, source_dir, "validations")
        punctuality = get_punctuality_for_validation_days(
            validations, read_table(spark, source_dir, "regularite")
        )
        df = lookup(
            with_window_columns(validations, LOAD_RANK), punctuality, LINE_DAY_KEY
        )
        return self.from_silver(
            with_calendar(
                with_station_name(df, read_table(spark, source_dir, "stations"))
            )
        )

    def with_label(self, counts: DataFrame) -> DataFrame:
        """Add ``est_saturation``, treating a null count as not saturated."""
        return counts.withColumn(
            "est_saturation",
            flag(col("nb_validations") > self.settings.saturation_threshold),
        )

    def logged_parts(self, df: DataFrame) -> dict[str, DataFrame]:
        return {
            "normal": df.filter("est_saturation = 0"),
            "saturated": df.filter("est_saturation = 1"),
        }


MARTS = (LoadMart, PunctualityMart, EvolutionMart, SaturationMart)
