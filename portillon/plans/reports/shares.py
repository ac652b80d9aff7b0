"""Reports on the day-type profiles, by line, hour slot and day type.

Unless stated otherwise, each report reads every profile row and fills nulls with an empty string or 0.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    count_if,
    desc,
    rint,
    when,
    zeroifnull,
)

from portillon.functions.levels import SATURATED_SHARE_THRESHOLD, day_period, share_band
from portillon.functions.measures import percentage, total
from portillon.functions.parsing import parse_slot_hour
from portillon.operators.ordering import (
    ascending,
    round_for_comparison,
    descending,
    top_n,
    top_n_with_position,
)
from portillon.plans.cleaning import (
    all_not_null,
    get_complete_profiles,
    fill_profile_nulls,
    filter_by_line,
)
from portillon.plans.labels import (
    with_day_type_label,
    with_line_label,
    with_station_label,
)
from portillon.plans.profiles.dashboard import serving_evolution
from portillon.sources.scratch import materialize
from portillon.sources.tables import read_table

SHARE_COLUMN = "pourcentage_validations"


def _read_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return fill_profile_nulls(read_table(spark, source_dir, "profils"))


def _is_saturated() -> Column:
    return col(SHARE_COLUMN) > SATURATED_SHARE_THRESHOLD


def _with_line_and_day_labels(
    spark: SparkSession, source_dir: str, df: DataFrame
) -> DataFrame:
    df = with_line_label(df, read_table(spark, source_dir, "lignes"))
    return with_day_type_label(df, read_table(spark, source_dir, "jours_types"))


def profile_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a single row of KPIs: station, line and hour slot counts, rows per load band, and saturation rate."""
    band = share_band(col(SHARE_COLUMN))
    kpis = _read_profiles(spark, source_dir).agg(
        count_distinct("id_station").alias("nb_stations"),
        count_distinct("ligne").alias("nb_lignes"),
        count_distinct("heure").alias("nb_creneaux"),
        F.count("*").alias("nb_observations"),
        *[
            count_if(band == name).alias(f"nb_{name}")
            for name in ("faible", "normal", "sature")
        ],
    )
    return kpis.withColumn(
        "saturation_pct",
        zeroifnull(percentage(col("nb_sature"), col("nb_observations"))),
    )


def line_choices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the options for a line filter: the distinct lines in the profiles with their labels, sorted by code."""
    line_codes = _read_profiles(spark, source_dir).select("ligne").distinct()
    return with_line_label(line_codes, read_table(spark, source_dir, "lignes")).orderBy(
        "ligne"
    )


def stats_lignes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each line's row count, mean/max/min share and saturated row count, using complete rows only."""
    return (
        get_complete_profiles(read_table(spark, source_dir, "profils"))
        .groupBy("ligne")
        .agg(
            F.count("*").alias("nb_validations_records"),
            avg("pct_validations").alias("avg_pct_validations"),
            F.max("pct_validations").alias("max_pct_validations"),
            F.min("pct_validations").alias("min_pct_validations"),
            count_if(col("pct_validations") > SATURATED_SHARE_THRESHOLD).alias(
                "nb_saturations"
            ),
        )
    )


def top_lines(spark: SparkSession, source_dir: str, count: int = 10) -> DataFrame:
    """Return the top ``count`` lines by mean share."""
    line_means = (
        _read_profiles(spark, source_dir)
        .groupBy("ligne")
        .agg(avg(SHARE_COLUMN).alias("pct_avg"))
    )
    ranked = top_n_with_position(
        line_means,
        descending(round_for_comparison("pct_avg")) + ascending("ligne"),
        count,
    )
    labelled = with_line_label(ranked, read_table(spark, source_dir, "lignes"))
    return labelled.select("position", "ligne", "ligne_nom", "pct_avg")


def saturations_by_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count saturated hour slots per line, omitting lines that have none."""
    saturated = _read_profiles(spark, source_dir).filter(_is_saturated())
    saturation_counts = saturated.groupBy("ligne").agg(
        F.count("*").alias("nb_saturations")
    )
    return with_line_label(saturation_counts, read_table(spark, source_dir, "lignes"))


def hourly_profile(
    spark: SparkSession, source_dir: str, ligne: str | None = None
) -> DataFrame:
    """Return the mean share and saturation rate per hour slot, optionally filtered to one line."""
    slot_stats = (
        filter_by_line(_read_profiles(spark, source_dir), ligne)
        .groupBy(col("heure").alias("creneau"))
        .agg(
            F.count("*").alias("nb_observations"),
            avg(SHARE_COLUMN).alias("pct_avg"),
            percentage(count_if(_is_saturated()), F.count("*")).alias("saturation_pct"),
        )
    )
    hour = parse_slot_hour(col("creneau"))
    return slot_stats.withColumns(
        {"heure": hour, "periode": when(hour.isNotNull(), day_period(hour))}
    )


def line_daytype_detail(
    spark: SparkSession, source_dir: str, count: int = 30
) -> DataFrame:
    """Return the top ``count`` (line, day type) pairs by mean share, with maximum share and station count."""
    line_day_type_stats = (
        _read_profiles(spark, source_dir)
        .groupBy("ligne", "jour_type")
        .agg(
            avg(SHARE_COLUMN).alias("pct_avg"),
            F.max(SHARE_COLUMN).alias("pct_max"),
            count_distinct("id_station").alias("nb_stations"),
        )
    )
    ranked = top_n_with_position(
        line_day_type_stats,
        descending(round_for_comparison("pct_avg")) + ascending("ligne", "jour_type"),
        count,
    )
    return _with_line_and_day_labels(spark, source_dir, ranked).select(
        "position",
        "ligne",
        "jour_type",
        "ligne_nom",
        "jour_nom",
        "pct_avg",
        "pct_max",
        "nb_stations",
    )


def daytype_line_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum the shares per day type and line. Complete profiles total about 100 per station.

    Rows with a null day type or line are dropped, and other nulls in the input are not filled.
    """
    return (
        read_table(spark, source_dir, "profils")
        .filter(all_not_null("cat_jour", "code_stif_trns"))
        .groupBy("cat_jour", "code_stif_trns")
        .agg(
            total(SHARE_COLUMN).alias("pct_total"),
            count_distinct("code_stif_arret").alias("nb_stations"),
        )
    )


def saturation_peaks(
    spark: SparkSession, source_dir: str, count: int = 100
) -> DataFrame:
    """Return the top ``count`` saturated profile rows by share."""
    order = descending(SHARE_COLUMN) + ascending(
        "ligne", "id_station", "heure", "jour_type"
    )
    peaks = top_n_with_position(
        _read_profiles(spark, source_dir).filter(_is_saturated()), order, count
    )
    return _with_line_and_day_labels(spark, source_dir, peaks).select(
        "position",
        "ligne",
        "ligne_nom",
        "id_station",
        "heure",
        "jour_type",
        "jour_nom",
        SHARE_COLUMN,
    )


def _limit_for_display(df: DataFrame, first: int | None) -> DataFrame:
    return df if first is None else top_n(df, ascending(*df.columns), first)


def saturation_detail(
    spark: SparkSession, source_dir: str, first: int | None = None
) -> DataFrame:
    """Return profile rows with line and day type labels, the share rounded to two decimals, and a saturation flag.

    If set, ``first`` limits the result to that many rows, ordered by all columns.
    """
    labelled = _with_line_and_day_labels(
        spark, source_dir, _read_profiles(spark, source_dir)
    ).select(
        "id_station",
        "ligne_nom",
        "heure",
        "jour_nom",
        (rint(col(SHARE_COLUMN) * 100) / 100).alias(SHARE_COLUMN),
        when(_is_saturated(), "Oui").otherwise("Non").alias("sature"),
    )
    return _limit_for_display(labelled, first)


def labelled_profiles(
    spark: SparkSession, source_dir: str, first: int | None = None
) -> DataFrame:
    """Return profile rows with display labels, the numeric hour and the load band. Input nulls are not filled.

    If set, ``first`` limits the result to that many rows, ordered by all columns.
    """
    profiles = read_table(spark, source_dir, "profils").select(
        col("code_stif_arret").alias("id_station"),
        col("code_stif_trns").alias("ligne"),
        col("cat_jour").alias("jour_type"),
        parse_slot_hour(col("trnc_horr_60")).alias("heure"),
        SHARE_COLUMN,
    )
    station_lookups = [
        read_table(spark, source_dir, table) for table in ("noms_stations", "stations")
    ]
    labelled = with_station_label(
        _with_line_and_day_labels(spark, source_dir, profiles), *station_lookups
    ).select(
        "id_station",
        "station_nom",
        "ligne_nom",
        "jour_nom",
        "heure",
        SHARE_COLUMN,
        share_band(col(SHARE_COLUMN)).alias("niveau"),
    )
    return _limit_for_display(labelled, first)


def daytype_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return derived ridership per day type, with the grand total, line count and mean rows per line."""
    day_type_stats = materialize(
        serving_evolution(spark, source_dir)
        .groupBy("jour_type")
        .agg(
            F.sum("frequentation_cumulee").alias("frequentation_cumulee"),
            F.count("*").alias("nb_lignes"),
            avg("nb_stations").alias("nb_stations_avg"),
        )
    )
    grand_total = (
        day_type_stats.select(F.sum("frequentation_cumulee"))
        .scalar()
        .alias("frequentation_totale")
    )
    return with_day_type_label(
        day_type_stats, read_table(spark, source_dir, "jours_types")
    ).select(
        "jour_type",
        "jour_nom",
        "frequentation_cumulee",
        grand_total,
        "nb_lignes",
        "nb_stations_avg",
    )


def evolution_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a single row of derived ridership KPIs: total, day type count, mean rows per line and mean variation."""
    return serving_evolution(spark, source_dir).agg(
        total("frequentation_cumulee").alias("frequentation_totale"),
        count_distinct("jour_type").alias("nb_jours_types"),
        avg("nb_stations").alias("nb_stations_avg"),
        avg("variation_semaine_precedente").alias("variation_avg"),
    )


def evolution_detail(
    spark: SparkSession, source_dir: str, ligne: str | None = None
) -> DataFrame:
    """Return derived ridership per day type and line with labels, sorted by day label, then descending ridership."""
    return (
        _with_line_and_day_labels(
            spark,
            source_dir,
            filter_by_line(serving_evolution(spark, source_dir), ligne),
        )
        .select(
            "jour_type",
            "jour_nom",
            "ligne",
            "ligne_nom",
            "frequentation_cumulee",
            "nb_stations",
        )
        .orderBy("jour_nom", desc("frequentation_cumulee"), "ligne")
    )
