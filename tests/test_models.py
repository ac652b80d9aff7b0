"""Evaluate the models on held-out rows, against labels and metrics computed without Spark."""

from dataclasses import replace
from datetime import date
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Observation
from pyspark.sql import functions as F

from portillon import Settings
from portillon.functions.parsing import HOUR_SLOTS
from portillon.models import profiles, selection, week_ahead
from portillon.plans.cleaning_sql import CURRENT_SLOTS, HOUR_START
from portillon.session import run_concurrently
from portillon.sources.tables import read_table
from portillon.sources.warehouse import Warehouse
from portillon.streaming.early_warnings import stream_early_warnings
from tests.helpers import (
    assert_same_rows,
    counts,
    connect_duckdb,
    read_source_rows,
    write_sources,
)

NEXT_HOUR_EXAMPLES_SQL = f"""
    WITH slots AS (SELECT *, {HOUR_START} AS opens FROM {CURRENT_SLOTS})
    SELECT a.date_jour, a.heure, a.id_station, a.ligne, (b.nb_validations > 5000)::INT AS label,
           (a.nb_validations > 5000)::INT AS saturated_now
    FROM slots a JOIN slots b
      ON a.id_station = b.id_station AND a.ligne = b.ligne AND a.opens + INTERVAL 1 HOUR = b.opens
    WHERE a.date_jour >= DATE '2025-01-27'"""

EARLY_WARNING_EXAMPLES_SQL = f"""
    WITH slots AS (SELECT *, {HOUR_START} AS opens FROM {CURRENT_SLOTS} WHERE date_jour >= DATE '2025-01-27')
    SELECT a.date_jour, a.heure, a.id_station, a.ligne, horizon, (b.nb_validations > 5000)::INT AS label,
           (a.nb_validations > 5000)::INT AS saturated_now
    FROM (SELECT *, unnest([1, 2]) AS horizon FROM slots) a LEFT JOIN slots b
      ON a.id_station = b.id_station AND a.ligne = b.ligne AND a.opens + to_hours(horizon) = b.opens"""

FORECAST_ROWS_SQL = f"""
    SELECT ligne, id_station, heure, date_jour, (nb_validations > 5000)::INT
    FROM (SELECT DISTINCT ligne, id_station, heure, DATE '2025-02-03' + unnest([0, 1, 2, 3, 4, 5, 6]) AS date_jour
          FROM {CURRENT_SLOTS} s WHERE s.date_jour < DATE '2025-02-03')
    LEFT JOIN {CURRENT_SLOTS} USING (date_jour, heure, id_station, ligne)"""

PROFILE_EXAMPLES_SQL = """
    SELECT * FROM (SELECT code_stif_trns, code_stif_arret, cat_jour, trnc_horr_60,
                          (pourcentage_validations > 7)::INT AS label FROM profils)
    WHERE COLUMNS(*) IS NOT NULL"""

FOLD_SIZES_SQL = """
    SELECT ((date_jour - DATE '1970-01-01') % 3 + 3) % 3, count(*), count(*) FILTER (nb_validations > 5000)
    FROM (SELECT date_jour, heure, id_station, ligne, nb_validations FROM validations)
    WHERE COLUMNS(*) IS NOT NULL GROUP BY 1"""


def roc_auc(labels, probabilities):
    ranks = pd.Series(probabilities).rank().to_numpy()
    is_positive = np.asarray(labels) == 1
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def mean_squared_error(labels, probabilities):
    return np.mean((np.asarray(labels) - probabilities) ** 2)


def copy_with_modified_counts(source_dir, target_dir, should_modify):
    """Copy the hourly counts and daily punctuality, replacing counts where `should_modify(day, hour)` is true."""
    validations = [
        (
            (*row[:5], row[0] * 131 % 9973, row[6])
            if None not in row and should_modify(row[1], row[2])
            else row
        )
        for row in read_source_rows(source_dir, "validations")
    ]
    return write_sources(
        target_dir,
        validations=validations,
        regularite=read_source_rows(source_dir, "regularite"),
    )


@pytest.fixture(scope="module", autouse=True)
def session_that_has_observed(spark):
    """Use an Observation first: afterwards, a model that references the session cannot be serialized for tasks."""
    spark.range(1).observe(Observation(), F.count("*")).collect()


def test_week_ahead_forecast_outperforms_base_rate_and_supports_lookup(
    spark, medium_dir, settings
):
    forecast_df = week_ahead.week_ahead_saturation_forecast(spark, medium_dir, settings)
    connection = connect_duckdb(medium_dir)
    assert_same_rows(
        forecast_df.drop("probabilite").collect(),
        connection.sql(FORECAST_ROWS_SQL).fetchall(),
    )

    labelled_pdf = forecast_df.dropna().toPandas()
    [(base_rate,)] = connection.sql(
        f"SELECT avg((nb_validations > 5000)::INT) FROM {CURRENT_SLOTS} WHERE date_jour < DATE '2025-02-03'"
    ).fetchall()
    labels = labelled_pdf.est_saturation
    assert roc_auc(labels, labelled_pdf.probabilite) >= 0.9
    assert mean_squared_error(
        labels, labelled_pdf.probabilite
    ) <= 0.8 * mean_squared_error(labels, base_rate)
    assert (
        week_ahead.get_forecast(spark, settings, *forecast_df.first()[:3]).count() == 7
    )


def test_week_ahead_forecast_has_no_leakage_from_forecast_week(
    spark, small_dir, tmp_path
):
    modified_dir = copy_with_modified_counts(
        small_dir, tmp_path, lambda day, _: day >= Settings().forecast_from
    )
    forecasts = run_concurrently(
        spark,
        partial(week_ahead.week_ahead_saturation_forecast, spark),
        [small_dir, modified_dir],
    )
    expected, actual = (df.drop("est_saturation").collect() for df in forecasts)
    assert_same_rows(actual, expected)


def test_model_selection_chooses_highest_mean_auc(spark, small_dir, settings):
    report_df = selection.saturation_model_selection(spark, small_dir, settings)
    fold_sizes = connect_duckdb(small_dir).sql(FOLD_SIZES_SQL).fetchall()
    assert_same_rows(
        report_df.select("fold", "test_rows", "test_positives").collect(),
        fold_sizes * 4,
    )

    candidates_pdf = (
        report_df.toPandas().groupby(["family", "max_depth"])[["auc", "chosen"]].mean()
    )
    assert sorted(candidates_pdf.chosen) == [0, 0, 0, 1]
    assert (
        candidates_pdf.auc[candidates_pdf.chosen.idxmax()]
        == candidates_pdf.auc.max()
        >= 0.85
    )
    saved_model = PipelineModel.load(
        Warehouse(spark, settings).path("models", "selection", "model")
    )
    assert saved_model.stages[-1].getMaxDepth() == candidates_pdf.chosen.idxmax()[1]


def test_baseline_features_exclude_own_fold_and_test_fold(spark, tmp_path):
    loads = {"2025-01-07": 10, "2025-01-08": 100, "2025-01-09": 1000}
    source = write_sources(
        tmp_path,
        validations=counts(*[(day, 8, 1, "A", count) for day, count in loads.items()]),
    )
    load_by_fold = {
        (date.fromisoformat(day) - date(1970, 1, 1)).days % 3: np.log1p(count)
        for day, count in loads.items()
    }
    cells_df = selection.build_weighted_cells(
        *[read_table(spark, source, name) for name in ("validations", "regularite")],
        5000,
    )
    baselines = dict(
        selection.with_baseline_features(cells_df, tested_fold=0)
        .select("fold", "usual_load")
        .collect()
    )
    assert baselines == pytest.approx(
        {
            0: (load_by_fold[1] + load_by_fold[2]) / 2,
            1: load_by_fold[2],
            2: load_by_fold[1],
        }
    )


def test_early_warnings_outperform_persistence_baseline_at_both_horizons(
    spark, medium_dir
):
    predictions_df = stream_early_warnings(spark, medium_dir)
    examples = connect_duckdb(medium_dir).sql(EARLY_WARNING_EXAMPLES_SQL)
    assert_same_rows(
        predictions_df.drop("probabilite", "alerte").collect(),
        [row[:6] for row in examples.fetchall()],
    )
    scored_pdf = predictions_df.dropna().toPandas()
    labels_pdf = examples.df().dropna()
    assert (scored_pdf.alerte == (scored_pdf.probabilite >= 0.5)).all()
    for horizon in (1, 2):
        scored = scored_pdf[scored_pdf.horizon == horizon]
        reference = labels_pdf[labels_pdf.horizon == horizon]
        assert roc_auc(scored.sature, scored.probabilite) >= 0.9
        assert mean_squared_error(
            scored.sature, scored.probabilite
        ) < mean_squared_error(reference.label, reference.saturated_now)


def brute_force_shapes(source_dir):
    rows = (
        connect_duckdb(source_dir)
        .sql("FROM profils WHERE cat_jour = 'JOHV' AND pourcentage_validations > 0")
        .fetchall()
    )
    shapes = {}
    for _, _, station, _, _, _, slot, share in rows:
        if station is not None and slot in HOUR_SLOTS:
            shapes.setdefault(station, np.zeros(24))[HOUR_SLOTS.index(slot)] += share
    return {station: shape / shape.sum() for station, shape in shapes.items()}


@pytest.mark.parametrize("source", ["small_dir", "medium_dir", "awkward_dir"])
def test_station_clusters_are_compact_and_converged(spark, request, settings, source):
    source = request.getfixturevalue(source)
    rows = sorted(profiles.station_profile_clusters(spark, source, settings).collect())
    shape_by_station = brute_force_shapes(source)
    assert [row.id_station for row in rows] == sorted(shape_by_station)

    shapes = np.array([shape_by_station[row.id_station] for row in rows])
    clusters = np.array([row.cluster for row in rows])
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [shapes[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(shapes[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), clusters]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances, abs=1e-9)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.99
    assert (assigned_distances**2).sum() <= 0.8 * (
        (shapes - shapes.mean(axis=0)) ** 2
    ).sum()
    stored_rows = sorted(
        Warehouse(spark, settings).read("models", "station_types").collect()
    )
    assert np.allclose([row.mean_shape for row in stored_rows], centroids)


@pytest.mark.parametrize(
    ("evening_shares", "clusters"),
    [([], 0), ([1.0] * 5, 1), ([1.0] * 40 + [1.000001, 1.000002, 90.0], 4)],
    ids=["no station", "one shape", "four shapes, three nearly equal"],
)
def test_cluster_count_matches_distinct_profile_count(
    spark, tmp_path, evening_shares, clusters
):
    rows = [
        ("A", "1", station, 1, "Gare", "JOHV", slot, share)
        for station, evening_share in enumerate(evening_shares)
        for slot, share in [("8H-9H", 10.0), ("18H-19H", evening_share)]
    ]
    assignments = profiles.station_profile_clusters(
        spark, write_sources(tmp_path, profils=rows)
    ).collect()
    assert (
        len(assignments) == len(evening_shares)
        and len({row.cluster for row in assignments}) == clusters
    )
