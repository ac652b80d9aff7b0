"""Model selection among tree ensembles for the saturation label, using cross-validation grouped by day.

The label is derived from a row's own count, so using the count or its rank as a feature would leak the target.
A station's baseline load is a valid feature, provided it excludes both the row's fold and the test fold. Features
therefore differ between folds, which MLlib's ``CrossValidator`` does not support.
"""

from itertools import product
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, pmod, try_divide, unix_date

from portillon.functions.dates import flag
from portillon.models.features import UNKNOWN_FEATURE, log_load, with_day_features
from portillon.models.training import (
    SEED,
    Stages,
    fit_merged,
    is_trained,
    quality,
    save,
    score,
)
from portillon.operators.joins import lookup
from portillon.plans.cleaning import (
    SERIES_KEY,
    get_current_punctuality,
    is_complete_count,
)
from portillon.session import run_concurrently
from portillon.settings import TRIAL_RUN, Settings
from portillon.sources.scratch import materialize
from portillon.sources.sinks import overwrite
from portillon.sources.sizing import sized_by_validations
from portillon.sources.tables import read_table
from portillon.sources.warehouse import Warehouse

FOLDS = range(3)

# Rows that share this key have identical features and are aggregated into one weighted training row (a cell).
CELL_KEY = (*SERIES_KEY, "heure", "rest_day", "est_vacances", "fold", "label")

# Each baseline feature is the mean load grouped by these columns.
BASELINE_FEATURE_KEYS = {
    "usual_load": (*SERIES_KEY, "heure"),
    "usual_load_on_like_days": (*SERIES_KEY, "heure", "rest_day"),
}

FEATURES = (
    "heure",
    "rest_day",
    "est_vacances",
    "line_punctuality",
    *BASELINE_FEATURE_KEYS,
)


class Candidate(NamedTuple):
    """One configuration in the hyperparameter grid."""

    family: str
    max_depth: int

    def stages(self) -> Stages:
        """Build the pipeline stages to fit on weighted cells."""
        common_params = {
            "maxDepth": self.max_depth,
            "weightCol": "weight",
            "seed": SEED,
        }
        if self.family == "random_forest":
            classifier = RandomForestClassifier(numTrees=12, **common_params)
        else:
            classifier = GBTClassifier(maxIter=6, stepSize=0.3, **common_params)
        return [
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            classifier,
        ]


CANDIDATES = tuple(
    Candidate(*params) for params in product(("random_forest", "boosted_trees"), (3, 6))
)


class FoldResult(NamedTuple):
    """A candidate's evaluation metrics on one test fold."""

    test_rows: int
    test_positives: int
    auc: float | None


def build_weighted_cells(
    validations: DataFrame, punctuality_df: DataFrame, saturation_threshold: int
) -> DataFrame:
    """Aggregate complete counts into weighted cells, with per-fold totals for each baseline feature."""
    validation_count = col("nb_validations")
    cells_df = (
        with_day_features(validations.filter(is_complete_count()))
        .withColumn("fold", pmod(unix_date("date_jour"), len(FOLDS)))
        .withColumn("label", flag(validation_count > saturation_threshold))
        .groupBy(*CELL_KEY)
        .agg(
            count("*").alias("weight"), F.sum(log_load(validation_count)).alias("load")
        )
    )
    fold_totals = {
        f"{feature}_{measure}_{fold}": F.sum(
            col(measure) * flag(col("fold") == fold)
        ).over(Window.partitionBy(*keys))
        for (feature, keys), measure, fold in product(
            BASELINE_FEATURE_KEYS.items(), ("load", "weight"), FOLDS
        )
    }
    line_punctuality_df = (
        get_current_punctuality(punctuality_df)
        .groupBy("ligne")
        .agg(avg("taux_ponctualite").alias("line_punctuality"))
    )
    return lookup(
        cells_df.withColumns(fold_totals), materialize(line_punctuality_df), ["ligne"]
    )


def with_baseline_features(cells_df: DataFrame, tested_fold: int | None) -> DataFrame:
    """Add out-of-fold baseline features, excluding both each cell's own fold and the test fold."""

    def sum_out_of_fold(prefix: str) -> Column:
        return sum(
            col(f"{prefix}_{fold}") * flag(col("fold") != fold)
            for fold in FOLDS
            if fold != tested_fold
        )

    baselines = {
        feature: try_divide(
            sum_out_of_fold(f"{feature}_load"), sum_out_of_fold(f"{feature}_weight")
        )
        for feature in BASELINE_FEATURE_KEYS
    }
    output_columns = dict.fromkeys((*CELL_KEY, *FEATURES, "weight"))
    return (
        cells_df.withColumns(baselines)
        .select(*output_columns)
        .fillna(UNKNOWN_FEATURE, list(FEATURES))
    )


def _evaluate_fold(cells_df: DataFrame, fold: int) -> dict[Candidate, FoldResult]:
    features_df = with_baseline_features(cells_df, fold)
    is_test = col("fold") == fold
    models = fit_merged(
        [candidate.stages() for candidate in CANDIDATES],
        features_df.filter(~is_test),
        CELL_KEY,
    )
    results = run_concurrently(
        cells_df.sparkSession,
        lambda model: quality(
            score(model, features_df.filter(is_test)), ["fold"]
        ).first(),
        models,
    )
    return {
        candidate: (
            FoldResult(result.examples, result.positives, result.auc)
            if result
            else FoldResult(0, 0, None)
        )
        for candidate, result in zip(CANDIDATES, results, strict=True)
    }


@sized_by_validations
def saturation_model_selection(
    spark: SparkSession, source_dir: str, settings: Settings = TRIAL_RUN
) -> DataFrame:
    """Cross-validate random forests and boosted trees of two depths; retrain the best on all rows and save it.

    Returns each candidate's ROC AUC on each of three day-based folds, with the best candidate flagged as ``chosen``.
    The cells are saved alongside the model because its baseline features are computed from them. Nothing is
    saved if there are no complete counts.
    """
    model_dir = Warehouse(spark, settings).path("models", "selection")
    source_dfs = [
        read_table(spark, source_dir, name) for name in ("validations", "regularite")
    ]
    cells_df = materialize(
        build_weighted_cells(*source_dfs, settings.saturation_threshold)
    )

    results_by_fold = run_concurrently(
        spark, lambda fold: _evaluate_fold(cells_df, fold), FOLDS
    )
    results = {
        (candidate, fold): results_by_fold[fold][candidate]
        for candidate, fold in product(CANDIDATES, FOLDS)
    }
    # A fold has an AUC for all candidates or for none, so the highest sum is also the highest mean.
    best_candidate = max(
        CANDIDATES,
        key=lambda candidate: sum(results[candidate, fold].auc or 0 for fold in FOLDS),
    )
    report_df = spark.createDataFrame(
        [
            (*candidate, fold, *result, candidate == best_candidate)
            for (candidate, fold), result in results.items()
        ],
        "family string, max_depth int, fold int, test_rows bigint, test_positives bigint, auc double, chosen boolean",
    )

    [model] = fit_merged(
        [best_candidate.stages()], with_baseline_features(cells_df, None), CELL_KEY
    )
    if not is_trained(model):
        return report_df
    overwrite(cells_df, f"{model_dir}/cells")
    save(model, f"{model_dir}/model")
    return overwrite(report_df, f"{model_dir}/quality")
