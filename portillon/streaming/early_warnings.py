"""Predict saturation one and two hours ahead and evaluate the warnings against actual outcomes."""

import logging
from collections.abc import Collection
from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lead,
    lit,
    map_from_arrays,
    when,
)

from portillon.functions.dates import to_epoch_hour
from portillon.models.features import log_load, with_day_features
from portillon.models.training import fit_merged, forest, is_trained, save, score
from portillon.plans.cleaning import (
    SERIES_KEY,
    SLOT_KEY,
    current_slots,
    get_current_slots_by_series,
    get_slot_versions,
)
from portillon.plans.ingestion.counts import get_slot_table
from portillon.settings import TRIAL_RUN, Settings
from portillon.sources.atomic import IncrementalTable, Journal
from portillon.sources.scratch import materialize
from portillon.sources.sinks import overwrite
from portillon.sources.sizing import sized_by_validations
from portillon.sources.tables import read_table, stream_table
from portillon.sources.warehouse import Warehouse
from portillon.streaming.runner import Progress, run_idempotent_stream

log = logging.getLogger(__name__)

HORIZONS = (1, 2)
FEATURES = ("horizon", "target_hour", "rest_day", "load")
PREDICTION_SCHEMA = (
    "date_jour date, heure int, id_station bigint, ligne string, horizon int, probabilite double, alerte boolean, "
    "sature int"
)


@sized_by_validations
def stream_early_warnings(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = TRIAL_RUN,
    warn_from: float = 0.5,
) -> DataFrame:
    """Maintain one prediction per incoming slot and horizon, backfilling ``sature`` once the actual count arrives.

    The first run trains and saves a model on the days before ``held_out_from``; the remaining days are streamed.
    Each micro-batch overwrites the predictions for its own days and for the preceding days, whose last hours it
    labels. Predictions depend only on the current slots, so corrections replace them and replays are idempotent.
    """
    output_dir = Warehouse(spark, settings).path("streams", "early_warnings")
    model = _load_or_train_model(spark, source_dir, settings, output_dir)
    slot_table = get_slot_table(spark, f"{output_dir}/slots")
    predictions = IncrementalTable(
        spark, f"{output_dir}/predictions", PREDICTION_SCHEMA, col("date_jour")
    )

    def process_batch(batch_df: DataFrame, progress: Progress) -> None:
        days = _include_adjacent_days(
            slot_table.merge(batch_df, current_slots), -1
        ) & set(slot_table.periods)
        examples_df = _build_examples(
            slot_table.read(_include_adjacent_days(days, 1)),
            settings.saturation_threshold,
        )
        scored_df = score(
            model, examples_df.filter(col("date_jour").cast("string").isin(*days))
        )
        outcome_cols = (col("probabilite") >= warn_from).alias("alerte"), col(
            "label"
        ).alias("sature")
        predictions.rewrite(
            days,
            scored_df.select(*SLOT_KEY, "horizon", "probabilite", *outcome_cols),
            progress,
            all_filled=True,
        )

    stream_df = get_slot_versions(
        stream_table(spark, source_dir, "validations", settings.stream_batch_bytes)
    )
    run_idempotent_stream(
        predictions,
        stream_df.filter(col("date_jour") >= settings.held_out_from),
        process_batch,
        output_dir,
        settings,
    )
    log.info(
        "warnings: %s",
        overwrite(
            summarize_warning_outcomes(predictions.read()), f"{output_dir}/outcomes"
        ).collect(),
    )
    return predictions.read()


def summarize_warning_outcomes(predictions_df: DataFrame) -> DataFrame:
    """Count true positives, false positives and false negatives for each horizon."""
    return predictions_df.groupBy("horizon").agg(
        expr("count_if(alerte AND sature = 1) AS right_warnings"),
        expr("count_if(alerte AND sature = 0) AS false_warnings"),
        expr("count_if(NOT alerte AND sature = 1) AS missed_warnings"),
    )


def _build_examples(slots_df: DataFrame, saturation_threshold: int) -> DataFrame:
    """Build one example per slot and horizon, using only that slot's features.

    ``label`` is null while the target slot is missing.
    """
    epoch_hour = to_epoch_hour(col("date_jour"), col("heure"))
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("date_jour", "heure")
    leads = [
        (
            lead(epoch_hour, offset).over(series_window) - epoch_hour,
            lead("nb_validations", offset).over(series_window),
        )
        for offset in range(1, max(HORIZONS) + 1)
    ]
    future_counts = array(
        *[
            coalesce(*[when(gap == horizon, count) for gap, count in leads])
            for horizon in HORIZONS
        ]
    )
    features_df = with_day_features(slots_df).withColumn(
        "later", map_from_arrays(lit(list(HORIZONS)), future_counts)
    )
    return features_df.select(
        "*", explode("later").alias("horizon", "later_count")
    ).select(
        *SLOT_KEY,
        "horizon",
        (col("heure") + col("horizon")).alias("target_hour"),
        "rest_day",
        log_load(col("nb_validations")).alias("load"),
        (col("later_count") > saturation_threshold).cast("int").alias("label"),
    )


def _load_or_train_model(
    spark: SparkSession, source_dir: str, settings: Settings, output_dir: str
) -> PipelineModel:
    """Load the stream's model, training and saving it first if needed.

    A journal entry commits the save, so a model left incomplete by an interrupted run is never loaded.
    """
    journal = Journal(spark, f"{output_dir}/_model")
    if not journal.read():
        history_df = read_table(spark, source_dir, "validations").filter(
            col("date_jour") < settings.held_out_from
        )
        train_df = _build_examples(
            get_current_slots_by_series(history_df), settings.saturation_threshold
        ).dropna(subset="label")
        [model] = fit_merged(
            [forest(FEATURES)], materialize(train_df), (*SLOT_KEY, "horizon")
        )
        if not is_trained(model):
            return model
        save(model, f"{output_dir}/model")
        journal.write({"trained_before": str(settings.held_out_from)})
    return PipelineModel.load(f"{output_dir}/model")


def _include_adjacent_days(days: Collection[str], offset_days: int) -> set[str]:
    return {
        *days,
        *(str(date.fromisoformat(day) + timedelta(days=offset_days)) for day in days),
    }
