"""Daily and monthly line punctuality reports. Rates are reported as published, without range validation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from portillon.functions.levels import (
    PUNCTUALITY_TARGET,
    delay_band,
    punctuality_status,
)
from portillon.functions.parsing import parse_month, parse_number
from portillon.operators.ordering import ascending, round_for_comparison, descending
from portillon.operators.windows import split_window
from portillon.plans.cleaning import (
    LINE_DAY_KEY,
    all_not_null,
    get_current_punctuality,
    parse_monthly_rates,
)
from portillon.plans.labels import with_line_label
from portillon.sources.deliveries import (
    PUNCTUALITY_FILES,
    find_column_containing,
    fits_header,
    filter_source_lines,
    parse_lines,
)
from portillon.sources.scratch import materialize
from portillon.sources.tables import read_table


def dm_regularite_exact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily punctuality from ``regularite`` with exact delay counts, dense rank (worst first) and delay band."""
    daily_rates = get_current_punctuality(
        read_table(spark, source_dir, "regularite")
    ).filter(all_not_null("taux_ponctualite"))
    day_window = split_window(
        materialize(daily_rates), ["date_jour"], ascending("taux_ponctualite")
    )
    ranked = day_window.dense_rank("rang_regularite")
    return ranked.withColumn("niveau_retard", delay_band(col("delai_moyen_minutes")))


def lines_below_target(
    spark: SparkSession, source_dir: str, punctuality_target: float = PUNCTUALITY_TARGET
) -> DataFrame:
    """Return the days on which a line in service missed the punctuality target, with the affected ridership."""
    rate = col("taux_ponctualite")
    below_target = (
        get_current_punctuality(read_table(spark, source_dir, "regularite"))
        .filter(rate < punctuality_target)
        .select(
            *LINE_DAY_KEY,
            rate,
            "nb_retards",
            punctuality_status(rate, punctuality_target).alias("statut"),
        )
    )
    ridership = (
        read_table(spark, source_dir, "validations")
        .groupBy(*LINE_DAY_KEY)
        .agg(F.sum("nb_validations").alias("nb_validations_total"))
    )
    return below_target.join(ridership, list(LINE_DAY_KEY))


def punctuality_history_union(spark: SparkSession, source_dir: str) -> DataFrame:
    """Union monthly and daily punctuality, tagged by ``grain``. Columns missing from a source are null."""
    measures = ("taux_ponctualite", "ratio_voyageurs_retard")
    monthly = read_table(spark, source_dir, "ponctualite").select(
        lit("mois").alias("grain"),
        parse_month(col("mois")).alias("date_debut"),
        "ligne",
        "nom_ligne",
        *[parse_number(col(name), decimal_comma=True).alias(name) for name in measures],
    )
    daily = read_table(spark, source_dir, "regularite").selectExpr(
        "'jour' AS grain",
        "date_jour AS date_debut",
        "ligne",
        "taux_ponctualite",
        "nb_retards",
        "delai_moyen_minutes",
    )
    return monthly.unionByName(daily, allowMissingColumns=True).filter("ligne != ''")


def punctuality_file_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the punctuality CSV files and rank the rows within each month, highest rate first.

    Handles padded header names, extra text in the rate column's name, and decimal commas.
    """
    csv_lines = filter_source_lines(
        read_table(spark, source_dir, "fichiers_csv"), PUNCTUALITY_FILES
    )
    positions = PUNCTUALITY_FILES.positions() | {
        "taux_ponctualite": find_column_containing("Taux de ponctualité")
    }
    rate = parse_number(col("taux_ponctualite"), decimal_comma=True).alias(
        "taux_ponctualite"
    )
    parsed = (
        parse_lines(csv_lines, positions, trim_header=True)
        .filter(fits_header())
        .select("fichier", "num_ligne", "mois", "ligne", "nom_ligne", rate)
    )
    ranked = split_window(
        materialize(parsed), ["mois"], descending("taux_ponctualite")
    ).rank("rang_regularite")
    rank_or_null = when(
        all_not_null("mois", "taux_ponctualite"), col("rang_regularite")
    )
    return ranked.withColumn("rang_regularite", rank_or_null)


def _read_line_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the monthly rows that have a non-empty line code and a parseable month and rate."""
    return parse_monthly_rates(
        read_table(spark, source_dir, "ponctualite").filter("ligne != ''")
    )


def _mean_rate() -> Column:
    return avg("taux_ponctualite").alias("taux_ponctualite_avg")


def _mean_rate_status(target: float) -> Column:
    return punctuality_status(
        expr(round_for_comparison("taux_ponctualite_avg")), target
    ).alias("statut")


def punctuality_overview(
    spark: SparkSession, source_dir: str, punctuality_target: float = PUNCTUALITY_TARGET
) -> DataFrame:
    """Return a single row with the network's mean monthly punctuality and its status."""
    network_stats = _read_line_reports(spark, source_dir).agg(
        count("*").alias("nb_observations"),
        count_distinct("ligne").alias("nb_lignes"),
        count_distinct("mois").alias("nb_periodes"),
        _mean_rate(),
    )
    return network_stats.select("*", _mean_rate_status(punctuality_target))


def line_punctuality(
    spark: SparkSession, source_dir: str, punctuality_target: float = PUNCTUALITY_TARGET
) -> DataFrame:
    """Return each line's mean punctuality, status and worst month, breaking ties by earliest month."""
    worst_month = F.min(
        struct(
            col("taux_ponctualite").alias("pire_taux"), col("mois").alias("pire_mois")
        )
    )
    line_stats = (
        _read_line_reports(spark, source_dir)
        .groupBy("ligne")
        .agg(_mean_rate(), worst_month.alias("worst"))
    )
    return with_line_label(line_stats, read_table(spark, source_dir, "lignes")).select(
        "ligne",
        "ligne_nom",
        "taux_ponctualite_avg",
        _mean_rate_status(punctuality_target),
        "worst.*",
    )


def line_name_punctuality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return mean punctuality per line and line name, with the first and last month the name was used."""
    return (
        _read_line_reports(spark, source_dir)
        .filter(all_not_null("nom_ligne"))
        .groupBy("ligne", "nom_ligne")
        .agg(
            _mean_rate(),
            F.min("date_mois").alias("premier_mois"),
            F.max("date_mois").alias("dernier_mois"),
        )
    )


def punctuality_trend(
    spark: SparkSession, source_dir: str, punctuality_target: float = PUNCTUALITY_TARGET
) -> DataFrame:
    """Return the network's mean punctuality per month, with the number of line reports in each status."""
    status = punctuality_status(col("taux_ponctualite"), punctuality_target)
    status_counts = [
        count_if(status == name).alias(f"nb_{name}")
        for name in ("excellent", "a_surveiller", "critique")
    ]
    return (
        _read_line_reports(spark, source_dir)
        .groupBy("date_mois")
        .agg(_mean_rate(), *status_counts)
    )


def punctuality_detail(
    spark: SparkSession,
    source_dir: str,
    punctuality_target: float = PUNCTUALITY_TARGET,
    decimals: int | None = None,
) -> DataFrame:
    """Return every parseable monthly report with its line label, dense rank (worst first) and status.

    ``decimals`` rounds the rate half to even for display; rank and status use the unrounded rate.
    """
    reports = _read_line_reports(spark, source_dir).select(
        "date_mois", "ligne", "nom_ligne", "taux_ponctualite"
    )
    ranked = split_window(
        reports, ["date_mois"], ascending("taux_ponctualite")
    ).dense_rank("rang_regularite")
    status = punctuality_status(col("taux_ponctualite"), punctuality_target)
    labelled = with_line_label(
        ranked, read_table(spark, source_dir, "lignes")
    ).withColumn("statut", status)
    return (
        labelled
        if decimals is None
        else labelled.withColumn(
            "taux_ponctualite", bround("taux_ponctualite", decimals)
        )
    )
