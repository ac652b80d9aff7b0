"""Reports on how often, and on which lines, hourly validation counts exceed the saturation threshold."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    count_if,
    expr,
    trunc,
    when,
    zeroifnull,
)

from portillon.functions.dates import flag
from portillon.functions.levels import (
    PUNCTUALITY_TARGET,
    SATURATED_COUNT_THRESHOLD,
    day_period,
)
from portillon.functions.measures import percentage, percentage_to_tenth, total
from portillon.operators.joins import lookup
from portillon.operators.ordering import (
    ascending,
    descending,
    top_n_with_ties,
    top_n_with_position,
)
from portillon.operators.windows import split_windows
from portillon.plans.cleaning import (
    LINE_DAY_KEY,
    SERIES_KEY,
    all_not_null,
    get_current_punctuality,
    current_slots,
    parse_monthly_rates,
)
from portillon.plans.labels import with_station_name
from portillon.plans.medallion.silver import with_punctuality
from portillon.sources.scratch import materialize
from portillon.sources.tables import read_table


def _saturation_counts(saturation_threshold: int) -> list[Column]:
    return [
        F.count("*").alias("nb_observations"),
        count_if(col("nb_validations") > saturation_threshold).alias("nb_saturations"),
    ]


def saturation_label_distribution(
    spark: SparkSession,
    source_dir: str,
    saturation_threshold: int = SATURATED_COUNT_THRESHOLD,
) -> DataFrame:
    """Return the row count and percentage per saturation label, i.e. the class balance for model training."""
    label = flag(col("nb_validations") > saturation_threshold).alias("est_saturation")
    label_counts = (
        read_table(spark, source_dir, "validations")
        .groupBy(label)
        .agg(F.count("*").alias("nb_observations"))
    )
    total_count = label_counts.select(F.sum("nb_observations")).scalar()
    return label_counts.withColumn(
        "pct_observations", percentage(col("nb_observations"), total_count)
    )


def hourly_saturation_rate(
    spark: SparkSession,
    source_dir: str,
    saturation_threshold: int = SATURATED_COUNT_THRESHOLD,
) -> DataFrame:
    """Return the network's mean validation count and saturation rate per hour of day, with rush hours labelled."""
    observation_count, saturation_count = _saturation_counts(saturation_threshold)
    return (
        read_table(spark, source_dir, "validations")
        .filter(all_not_null("heure"))
        .groupBy("heure")
        .agg(
            observation_count,
            avg("nb_validations").alias("nb_validations_avg"),
            saturation_count,
        )
        .withColumn(
            "saturation_pct", percentage(col("nb_saturations"), col("nb_observations"))
        )
        .withColumn("periode", day_period(col("heure")))
    )


def line_saturation_rate(
    spark: SparkSession,
    source_dir: str,
    saturation_threshold: int = SATURATED_COUNT_THRESHOLD,
    count: int = 15,
) -> DataFrame:
    """Return the top ``count`` lines by percentage of saturated hours."""
    line_rates = (
        read_table(spark, source_dir, "validations")
        .filter(all_not_null("ligne"))
        .groupBy("ligne")
        .agg(*_saturation_counts(saturation_threshold))
        .withColumn(
            "saturation_pct",
            percentage_to_tenth(col("nb_saturations"), col("nb_observations")),
        )
    )
    return top_n_with_position(
        line_rates, descending("saturation_pct") + ascending("ligne"), count
    )


def _get_line_days_with_punctuality(
    validations: DataFrame, punctuality: DataFrame
) -> DataFrame:
    """Count validation rows per line and day as ``count``, then inner join the current non-null punctuality rates."""
    rates = get_current_punctuality(punctuality).filter(
        all_not_null("taux_ponctualite")
    )
    return validations.groupBy(*LINE_DAY_KEY).count().join(rates, list(LINE_DAY_KEY))


def line_scorecard(
    spark: SparkSession,
    source_dir: str,
    saturation_threshold: int = SATURATED_COUNT_THRESHOLD,
) -> DataFrame:
    """Return each line's mean punctuality, weighted by daily row count, and its number of stations ever saturated."""
    validations = read_table(spark, source_dir, "validations")
    punctuality = (
        _get_line_days_with_punctuality(
            validations, read_table(spark, source_dir, "regularite")
        )
        .groupBy("ligne")
        .agg(
            expr("sum(taux_ponctualite * count) / sum(count)").alias(
                "regularite_ligne_moyenne"
            )
        )
    )
    station_counts = (
        validations.groupBy(*SERIES_KEY)
        .agg(F.max("nb_validations").alias("peak"))
        .groupBy("ligne")
        .agg(
            F.count("id_station").alias("nb_stations"),
            F.count(when(col("peak") > saturation_threshold, col("id_station"))).alias(
                "nb_stations_saturees"
            ),
        )
    )
    return punctuality.join(station_counts, "ligne", "right")


def problem_lines(spark: SparkSession, source_dir: str, count: int = 3) -> DataFrame:
    """Return each day's ``count`` least punctual lines, with the number of their stations that had a peak that day.

    A peak is one of the top ``count`` validation counts for the line and hour of day across all dates. Both
    rankings include ties.
    """
    validations = read_table(spark, source_dir, "validations")
    line_days = _get_line_days_with_punctuality(
        validations, read_table(spark, source_dir, "regularite")
    )
    scored_line_days = line_days.withColumn("lateness", -col("taux_ponctualite"))
    worst_lines = materialize(
        top_n_with_ties(
            scored_line_days, ["date_jour"], "lateness", count, "rang_regularite"
        )
    )

    # Few lines are ever among the least punctual, so semi join first to rank only their validation counts.
    worst_line_validations = lookup(
        validations.filter(all_not_null("nb_validations")),
        worst_lines.select("ligne"),
        ["ligne"],
        how="semi",
    )
    peaks = top_n_with_ties(
        worst_line_validations, ["ligne", "heure"], "nb_validations", count, "peak_rank"
    )
    peak_station_counts = peaks.groupBy(*LINE_DAY_KEY).agg(
        count_distinct("id_station").alias("stations")
    )
    return worst_lines.join(peak_station_counts, list(LINE_DAY_KEY), "left").select(
        *LINE_DAY_KEY,
        "taux_ponctualite",
        "rang_regularite",
        zeroifnull("stations").alias("nb_stations_saturees")
    )


def station_priorities(
    spark: SparkSession,
    source_dir: str,
    saturation_threshold: int = SATURATED_COUNT_THRESHOLD,
    punctuality_target: float = PUNCTUALITY_TARGET,
) -> DataFrame:
    """Rank each line's saturated stations by priority, both network-wide and within the line.

    Crowding has the most impact when trains are late, so stations are ranked by their saturated hours on days when
    the line missed its punctuality target, then by ``validations_en_exces``, the validations above the threshold.
    Only the current version of each hourly record is used.
    """
    saturated_days = (
        current_slots(read_table(spark, source_dir, "validations"))
        .filter(col("nb_validations") > saturation_threshold)
        .groupBy(*SERIES_KEY, "date_jour")
        .agg(
            F.count("*").alias("hours"),
            F.sum(col("nb_validations") - saturation_threshold).alias("excess"),
        )
    )
    below_target_hours = when(
        col("taux_ponctualite") < punctuality_target, col("hours")
    )
    station_stats = materialize(
        with_punctuality(saturated_days, read_table(spark, source_dir, "regularite"))
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("nb_jours_satures"),
            F.sum("hours").alias("nb_heures_saturees"),
            total(below_target_hours).alias("nb_heures_saturees_en_retard"),
            F.sum("excess").alias("validations_en_exces"),
        )
    )
    priority_order = descending("nb_heures_saturees_en_retard", "validations_en_exces")
    network_window, line_window = split_windows(
        station_stats, [([], priority_order), (["ligne"], priority_order)]
    )
    ranked = line_window.rank("rang_ligne", network_window.rank("rang_reseau"))
    return with_station_name(ranked, read_table(spark, source_dir, "stations"))


def monthly_load_and_punctuality(
    spark: SparkSession,
    source_dir: str,
    saturation_threshold: int = SATURATED_COUNT_THRESHOLD,
) -> DataFrame:
    """Aggregate ridership and saturation per line and month, then left join the published punctuality rate."""
    monthly_load = (
        read_table(spark, source_dir, "validations")
        .filter(all_not_null(*LINE_DAY_KEY))
        .groupBy(trunc("date_jour", "month").alias("date_mois"), "ligne")
        .agg(
            *_saturation_counts(saturation_threshold),
            F.sum("nb_validations").alias("nb_validations_total")
        )
    )
    monthly_rates = (
        parse_monthly_rates(read_table(spark, source_dir, "ponctualite"))
        .groupBy("date_mois", "ligne")
        .agg(avg("taux_ponctualite").alias("taux_ponctualite"))
    )
    return monthly_load.join(monthly_rates, ["date_mois", "ligne"], "left")
