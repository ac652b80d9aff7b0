"""Week-ahead saturation probabilities, precomputed for lookup by a prediction service."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import avg, col, datediff, explode, floor, lit, sequence

from portillon.models.features import UNKNOWN_FEATURE, log_load, with_day_features
from portillon.models.training import fit_merged, forest, is_trained, score
from portillon.plans.cleaning import SERIES_KEY, SLOT_KEY, current_slots
from portillon.settings import TRIAL_RUN, Settings
from portillon.sources.scratch import materialize
from portillon.sources.sinks import overwrite
from portillon.sources.sizing import sized_by_validations
from portillon.sources.tables import read_table
from portillon.sources.warehouse import Warehouse

FORECAST_TABLE = ("models", "week_ahead", "probabilities")

STATION_HOUR_KEY = (*SERIES_KEY, "heure")
FEATURES = (
    *("heure", "jour_semaine", "est_vacances", "rest_day"),
    *(
        "usual_load",
        "usual_load_on_like_days",
        "usual_saturation_on_like_days",
        "holiday_part_of_like_days",
    ),
)


def _prior_weeks_window(*keys: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy("week")
        .rangeBetween(Window.unboundedPreceding, -1)
    )


def build_week_ahead_examples(
    validations: DataFrame, start_date: date, saturation_threshold: int
) -> DataFrame:
    """Build examples for historical and forecast slots, with baseline features computed from prior weeks only.

    ``week`` is 0 for the forecast week and negative before it, so training and forecast features are computed
    the same way. ``label`` is null where no count has been received.
    """
    slot_date = col("date_jour")
    end_date = start_date + timedelta(days=6)
    history_df = current_slots(validations.filter(slot_date < start_date))
    actuals_df = current_slots(
        validations.filter(slot_date.between(start_date, end_date))
    )
    forecast_slots_df = (
        history_df.select(*STATION_HOUR_KEY)
        .distinct()
        .withColumn("date_jour", explode(sequence(lit(start_date), lit(end_date))))
        .join(actuals_df, list(SLOT_KEY), "left")
    )
    validation_count = col("nb_validations")
    slots_df = with_day_features(history_df.unionByName(forecast_slots_df)).withColumns(
        {
            "week": floor(datediff(slot_date, lit(start_date)) / 7),
            "load": log_load(validation_count),
            "label": (validation_count > saturation_threshold).cast("int"),
        }
    )
    baseline_sources = {
        "usual_load_on_like_days": "load",
        "usual_saturation_on_like_days": "label",
        "holiday_part_of_like_days": "est_vacances",
    }
    features_df = slots_df.withColumn(
        "usual_load", avg("load").over(_prior_weeks_window(*STATION_HOUR_KEY))
    ).withColumns(
        {
            name: avg(column).over(_prior_weeks_window(*STATION_HOUR_KEY, "rest_day"))
            for name, column in baseline_sources.items()
        }
    )
    return features_df.select(
        *dict.fromkeys((*SLOT_KEY, *FEATURES, "week", "label"))
    ).fillna(UNKNOWN_FEATURE, list(FEATURES))


@sized_by_validations
def week_ahead_saturation_forecast(
    spark: SparkSession, source_dir: str, settings: Settings = TRIAL_RUN
) -> DataFrame:
    """Write the saturation probability of every known line, station and hour for each day of the forecast week.

    The forecast uses only data from before that week. ``est_saturation`` holds the actual outcome, where available.
    The table is sorted by line, station and hour so that lookups can skip data using Parquet statistics. If there
    is no history, the forecast is empty and the existing table is left unchanged.
    """
    validations = read_table(spark, source_dir, "validations")
    examples_df = materialize(
        build_week_ahead_examples(
            validations, settings.forecast_from, settings.saturation_threshold
        )
    )
    [model] = fit_merged([forest(FEATURES)], examples_df.filter("week < 0"), SLOT_KEY)
    forecast_df = score(
        model, examples_df.filter("week = 0").orderBy(*STATION_HOUR_KEY)
    ).select(
        *STATION_HOUR_KEY,
        "date_jour",
        "probabilite",
        col("label").alias("est_saturation")
    )
    return (
        overwrite(forecast_df, Warehouse(spark, settings).path(*FORECAST_TABLE))
        if is_trained(model)
        else forecast_df
    )


def get_forecast(
    spark: SparkSession, settings: Settings, ligne: str, id_station: int, heure: int
) -> DataFrame:
    """Return the stored probabilities for one line, station and hour, with one row per day of the forecast week."""
    matches_key = (
        (col("ligne") == ligne)
        & (col("id_station") == id_station)
        & (col("heure") == heure)
    )
    return (
        Warehouse(spark, settings)
        .read(*FORECAST_TABLE)
        .filter(matches_key)
        .select("date_jour", "probabilite")
    )
