"""Models over the day-type profiles: saturation prediction for unseen stations, and station clustering."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    concat_ws,
    count,
    pmod,
    when,
)

from portillon.functions.dates import flag
from portillon.functions.levels import PUNCTUALITY_TARGET, SATURATED_SHARE_THRESHOLD
from portillon.functions.parsing import HOUR_SLOTS
from portillon.models.training import fit, save_and_evaluate
from portillon.operators.joins import lookup
from portillon.operators.ordering import ascending, top_n_with_position
from portillon.plans.cleaning import all_not_null, parse_monthly_rates
from portillon.session import run_concurrently
from portillon.settings import TRIAL_RUN, Settings
from portillon.sources.scratch import materialize
from portillon.sources.sinks import overwrite
from portillon.sources.tables import read_table
from portillon.sources.warehouse import Warehouse

# Stations whose code is divisible by this value are held out as the test set.
HOLDOUT_MODULUS = 5

# The day type of an ordinary working day.
WORKING_DAY = "JOHV"

KMEANS_NUM_RUNS = 4

_CATEGORICAL_COLUMNS = ("code_stif_trns", "cat_jour", "trnc_horr_60")


def profile_saturation_model(
    spark: SparkSession, source_dir: str, settings: Settings = TRIAL_RUN
) -> DataFrame:
    """Predict which hour slots exceed 7 percent of daily validations at held-out stations.

    Trains a logistic regression on line, hour slot, day type and line punctuality. Feature hashing keeps the
    model size fixed and lets it score unseen codes. Saves the model and its evaluation metrics, and returns the
    rows of the held-out stations with their label and predicted probability.
    """
    model_dir = Warehouse(spark, settings).path("models", "profile_saturation")
    labeled_df = (
        read_table(spark, source_dir, "profils")
        .filter(
            all_not_null(
                *_CATEGORICAL_COLUMNS, "code_stif_arret", "pourcentage_validations"
            )
        )
        .withColumn(
            "label", flag(col("pourcentage_validations") > SATURATED_SHARE_THRESHOLD)
        )
    )
    is_holdout = pmod("code_stif_arret", HOLDOUT_MODULUS) == 0
    line_punctuality_df = materialize(
        parse_monthly_rates(read_table(spark, source_dir, "ponctualite"))
        .filter(col("taux_ponctualite").between(0, 100))
        .groupBy(col("ligne").alias("code_stif_trns"))
        .agg(
            ((avg("taux_ponctualite") - PUNCTUALITY_TARGET) / 100).alias(
                "punctuality_margin"
            )
        )
    )

    def with_features(df: DataFrame) -> DataFrame:
        features_df = lookup(df, line_punctuality_df, ["code_stif_trns"]).fillna(
            0.0, ["punctuality_margin"]
        )
        return features_df.withColumn(
            "slot_of_day_type", concat_ws(" ", "cat_jour", "trnc_horr_60")
        )

    feature_columns = [*_CATEGORICAL_COLUMNS, "slot_of_day_type", "punctuality_margin"]
    stages = [
        FeatureHasher(
            inputCols=feature_columns, outputCol="features", numFeatures=2**14
        ),
        LogisticRegression(
            weightCol="weight", regParam=1e-4, standardization=False, maxIter=30
        ),
    ]
    train_df = (
        labeled_df.filter(~is_holdout)
        .groupBy(*_CATEGORICAL_COLUMNS, "label")
        .agg(count("*").alias("weight"))
    )
    model = fit(
        stages, materialize(with_features(train_df)), [*_CATEGORICAL_COLUMNS, "label"]
    )
    output_columns = ("code_stif_trns", "code_stif_arret", "cat_jour", "trnc_horr_60")
    predictions_df = save_and_evaluate(
        model, with_features(labeled_df.filter(is_holdout)), output_columns, model_dir
    )
    return predictions_df.withColumnRenamed("label", "est_saturation")


def build_working_day_distributions(profiles_df: DataFrame) -> DataFrame:
    """Return each station's ``shape``: its 24 hourly working-day shares across all lines, normalized to sum to 1."""
    share = col("pourcentage_validations")
    slot = col("trnc_horr_60")
    hourly_shares = [
        F.sum(when(slot == name, share).otherwise(0)) / F.sum(share)
        for name in HOUR_SLOTS
    ]
    return (
        profiles_df.filter(
            (col("cat_jour") == WORKING_DAY) & (share > 0) & slot.isin(*HOUR_SLOTS)
        )
        .filter(all_not_null("code_stif_arret"))
        .groupBy(col("code_stif_arret").alias("id_station"))
        .agg(array(*hourly_shares).alias("shape"))
    )


def _with_cluster(distributions_df: DataFrame, num_clusters: int) -> DataFrame:
    """Add ``cluster`` from the best of several k-means runs, since a single run can waste a cluster on an outlier."""
    distinct_df = materialize(distributions_df.groupBy("shape").count())
    if distinct_df.count() <= num_clusters:
        assignments_df = top_n_with_position(
            distinct_df, ascending("shape"), num_clusters
        ).selectExpr("shape", "position - 1 AS cluster")
        return distributions_df.join(broadcast(assignments_df), "shape")
    features = array_to_vector(col("shape"))

    def fit_kmeans(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_clusters,
            seed=seed,
            weightCol="count",
            predictionCol="cluster",
            maxIter=100,
        )
        return kmeans.fit(distinct_df.withColumn("features", features))

    models = run_concurrently(
        distributions_df.sparkSession, fit_kmeans, range(KMEANS_NUM_RUNS)
    )
    best_model = min(
        models,
        key=lambda model: (
            model.summary.clusterSizes.count(0),
            model.summary.trainingCost,
        ),
    )
    return best_model.transform(distributions_df.withColumn("features", features)).drop(
        "features"
    )


def station_profile_clusters(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = TRIAL_RUN,
    num_clusters: int = 4,
) -> DataFrame:
    """Cluster stations by their hourly working-day distribution, for example into morning and evening peaks.

    Returns each station's cluster and its Euclidean distance from the centroid. Saves the centroids, one row
    per cluster.
    """
    stations_df = _with_cluster(
        materialize(
            build_working_day_distributions(read_table(spark, source_dir, "profils"))
        ),
        num_clusters,
    )
    centroid = array(*[avg(col("shape")[hour]) for hour in range(len(HOUR_SLOTS))])
    centroids_df = overwrite(
        stations_df.groupBy("cluster").agg(
            count("*").alias("nb_stations"), centroid.alias("mean_shape")
        ),
        Warehouse(spark, settings).path("models", "station_types"),
    )
    distance = "sqrt(aggregate(zip_with(shape, mean_shape, (a, b) -> pow(a - b, 2)), 0D, (sum, term) -> sum + term))"
    return stations_df.join(broadcast(centroids_df), "cluster").selectExpr(
        "id_station", "cluster", f"{distance} AS distance"
    )
