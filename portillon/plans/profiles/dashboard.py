"""The four dashboard marts, built directly from the sources without rejecting any rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from portillon.functions.dates import flag
from portillon.functions.levels import DOMINANT_SHARE_THRESHOLD
from portillon.functions.measures import estimate_ridership, total
from portillon.operators.accounting import union_all
from portillon.operators.ordering import ascending, descending
from portillon.operators.windows import split_window
from portillon.plans.cleaning import parse_months_with_defaults, fill_profile_nulls
from portillon.session import run_concurrently
from portillon.settings import TRIAL_RUN, Settings
from portillon.sources.atomic import TableSet
from portillon.sources.tables import read_table
from portillon.sources.warehouse import Warehouse

VALIDATIONS_PER_PERCENT = 100

# The dashboard marts do not join profiles to punctuality data; every profile row gets this rate.
ASSUMED_PUNCTUALITY = 100.0


def ridership() -> Column:
    """Return the estimated validation count for a profile row."""
    return estimate_ridership(col("pourcentage_validations"), VALIDATIONS_PER_PERCENT)


def get_dashboard_marts(spark: SparkSession, settings: Settings) -> TableSet:
    """Return the stored marts. ``names()`` lists them, and ``read(name)`` raises on an unknown name."""
    return Warehouse(spark, settings).table_set("dashboard")


def serving_frequentation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each profile row with its estimated ridership and its dense rank by validation share within the line."""
    df = fill_profile_nulls(read_table(spark, source_dir, "profils")).select(
        "id_station",
        "ligne",
        "heure",
        "jour_type",
        "pourcentage_validations",
        ridership().alias("nb_validations"),
    )
    return split_window(
        df, ["ligne"], descending("pourcentage_validations")
    ).dense_rank("rang_frequentation")


def serving_regularite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each monthly punctuality row with its dense rank within the month, worst first."""
    df = parse_months_with_defaults(read_table(spark, source_dir, "ponctualite"))
    return split_window(df, ["mois"], ascending("taux_ponctualite")).dense_rank(
        "rang_regularite"
    )


def serving_evolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum estimated ridership per day type and line. ``nb_stations`` counts profile rows, not distinct stations."""
    day_type = col("jour_type")
    weekday = (
        when(day_type == "SAMEDI", "Saturday")
        .when(day_type == "DIMANCHE", "Sunday")
        .otherwise("Monday")
    )
    return (
        fill_profile_nulls(read_table(spark, source_dir, "profils"))
        .groupBy("jour_type", "ligne")
        .agg(
            F.sum(ridership()).alias("frequentation_cumulee"),
            count("*").alias("nb_stations"),
        )
        .withColumns(
            {"jour_semaine": weekday, "variation_semaine_precedente": lit(0.0)}
        )
    )


def _with_saturation_label(ranked_profiles: DataFrame) -> DataFrame:
    label = flag(col("pourcentage_validations") >= DOMINANT_SHARE_THRESHOLD)
    return ranked_profiles.withColumns(
        {"taux_ponctualite": lit(ASSUMED_PUNCTUALITY), "est_saturation": label}
    )


def serving_saturation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ranked profile rows, labelling an hour as saturated if it has at least half of daily validations."""
    return _with_saturation_label(serving_frequentation(spark, source_dir))


def serving_marts_build(
    spark: SparkSession, source_dir: str, settings: Settings = TRIAL_RUN
) -> DataFrame:
    """Atomically replace the four dashboard marts and return their row counts, saturated row counts and columns."""
    marts = get_dashboard_marts(spark, settings)
    builders = (serving_frequentation, serving_regularite, serving_evolution)
    with marts.transaction() as stage:
        ranked_profiles, *_ = run_concurrently(
            spark,
            lambda build: stage(build.__name__, build(spark, source_dir)),
            builders,
        )
        stage("serving_saturation", _with_saturation_label(ranked_profiles))
    return union_all(_summarize_mart(name, marts.read(name)) for name in marts.names())


def _summarize_mart(name: str, df: DataFrame) -> DataFrame:
    saturated_count = (
        total("est_saturation")
        if "est_saturation" in df.columns
        else lit(None).cast("bigint")
    )
    return df.select(
        lit(name).alias("mart"),
        count("*").alias("row_count"),
        saturated_count.alias("saturated_rows"),
        lit(df.columns).alias("column_names"),
    )
