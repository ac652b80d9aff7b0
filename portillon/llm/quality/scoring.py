"""Quality scoring: rank the documents of a corpus by learned strength and threshold the ranking at a quantile."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, floor, shiftright, struct

from portillon.llm.corpus import ROW_KEY, row_key, utf8
from portillon.llm.quality.bradley_terry import Ranker, fit_platt_scaling
from portillon.llm.quality.features import FEATURES, extract_text_features
from portillon.llm.tasks import Rows, map_rows
from portillon.operators.joins import lookup
from portillon.operators.ordering import ascending, top_n
from portillon.sources.scratch import materialize

TRAINING_ROWS = 16_000
PAIRS_PER_ROW = 3

# Strengths are quantised to this resolution for comparison. Quantile search starts from bins of 2**bits such units.
_STRENGTH_RESOLUTION = 1e-6
_HISTOGRAM_BIN_BITS = 14


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    *,
    reject_share: float | None = None,
    pass_mark: float = 0.3,
    training_rows: int = TRAINING_ROWS,
) -> DataFrame:
    """Score each (``doc_id``, ``text``) row, returning its ``ROW_KEY``, ``strength``, ``score`` and ``kept``.

    Up to ``training_rows`` documents with a label (``doc_id``, ``quality`` 0 or 1) are sampled by hash, and the ranker
    is trained on random positive/negative pairs from that sample. Every document is then scored from its full text
    alone, and ``kept`` is false below the ``reject_share`` quantile. ``reject_share`` defaults to the estimated
    fraction of low-quality documents in the corpus, so a clean corpus loses almost nothing. ``score`` increases with
    strength from 0 to 1 and crosses ``pass_mark`` at the quantile.

    Documents tied with the quantile are kept. Null text is scored as empty text, and duplicate rows get the same
    score. Null labels and ids are excluded from training, and duplicate labels resolve to the minimum. Unless both
    classes are present in the labels, all documents tie just above ``pass_mark``.
    """
    features_df = _featurize_documents(documents)
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    sample = _collect_sample(
        lookup(features_df, valid_labels, ["doc_id"], how="inner"),
        ROW_KEY,
        training_rows,
    )
    features = _to_feature_matrix(sample["features"])
    is_positive = sample["quality"].to_numpy() == 1

    ranker = Ranker.fit(*_sample_pairs(features[is_positive], features[~is_positive]))
    slope, intercept = fit_platt_scaling(ranker.strengths(features), is_positive)
    strengths = _ranked(features_df, ranker)
    if reject_share is None:
        low_quality_prob = 1 / (
            1 + exp(slope * _STRENGTH_RESOLUTION * col("units") + intercept)
        )
        reject_share = strengths.agg(avg(low_quality_prob)).first()[0] or 0.0
    return _apply_quality_threshold(
        strengths, reject_share, pass_mark, max(slope, 0.01)
    )


def rank_by_preferences(
    documents: DataFrame,
    preferences: DataFrame,
    *,
    reject_share: float,
    training_pairs: int = PAIRS_PER_ROW * TRAINING_ROWS,
) -> DataFrame:
    """Score like ``score_quality``, but train on up to ``training_pairs`` preferences (``winner_id``, ``loser_id``).

    ``score`` is the probability of being preferred to a document at the quantile. Pairs with unknown ids are ignored.
    """
    features_df = _featurize_documents(documents)
    pairs = preferences.select("winner_id", "loser_id")
    features_by_id = features_df.groupBy("doc_id").agg(F.min("features"))
    for side in ("winner", "loser"):
        pairs = lookup(
            pairs, features_by_id.toDF(f"{side}_id", side), [f"{side}_id"], how="inner"
        )
    sample = _collect_sample(pairs, ("winner_id", "loser_id"), training_pairs)
    ranker = Ranker.fit(
        _to_feature_matrix(sample["winner"]), _to_feature_matrix(sample["loser"])
    )
    return _apply_quality_threshold(
        _ranked(features_df, ranker), reject_share, pass_mark=0.5, slope=1.0
    )


def drop_low_quality(documents: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Filter out the rows that ``score_quality`` rejects, preserving all input columns."""
    rejected = (
        score_quality(documents, labels, **options)
        .filter("NOT kept")
        .select(struct(*ROW_KEY).alias("key"))
    )
    keyed_rows = documents.select(
        struct(*row_key()).alias("key"), struct("*").alias("row")
    )
    return keyed_rows.join(rejected, "key", "left_anti").select("row.*")


def _extract_feature_rows(rows: Rows) -> Rows:
    return (
        (doc_id, text_hash, extract_text_features(text))
        for doc_id, text_hash, text in rows
    )


def _featurize_documents(documents: DataFrame) -> DataFrame:
    schema = "doc_id bigint, text_hash bigint, features array<float>"
    return materialize(
        map_rows(
            documents.select(*row_key(), utf8("text")), _extract_feature_rows, schema
        )
    )


def _collect_sample(
    rows: DataFrame, keys: tuple[str, ...], sample_size: int
) -> pa.Table:
    return top_n(
        rows, ascending(f"xxhash64({', '.join(keys)})", *keys), sample_size
    ).toArrow()


def _to_feature_matrix(features: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(features).to_numpy().astype(float).reshape(-1, len(FEATURES))


def _sample_pairs(
    positives: np.ndarray, negatives: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    num_pairs = (
        PAIRS_PER_ROW * (len(positives) + len(negatives))
        if len(positives) and len(negatives)
        else 0
    )
    rng = np.random.default_rng(0)
    return rng.choice(positives, num_pairs), rng.choice(negatives, num_pairs)


def _ranked(features_df: DataFrame, ranker: Ranker) -> DataFrame:
    return materialize(
        features_df.select(
            *ROW_KEY,
            floor(ranker.strength(col("features")) / _STRENGTH_RESOLUTION).alias(
                "units"
            ),
        )
    )


def _apply_quality_threshold(
    strengths: DataFrame, reject_share: float, pass_mark: float, slope: float
) -> DataFrame:
    if not 0 <= reject_share <= 1:
        raise ValueError("reject_share must be from 0 to 1")
    margin = col("units") - _exact_quantile(strengths, reject_share)
    log_odds = slope * _STRENGTH_RESOLUTION * (margin + 0.5) + math.log(
        pass_mark / (1 - pass_mark)
    )
    return strengths.select(
        *ROW_KEY,
        (col("units") * _STRENGTH_RESOLUTION).alias("strength"),
        (1 / (1 + exp(-log_odds))).alias("score"),
        (margin >= 0).alias("kept"),
    )


def _exact_quantile(strengths: DataFrame, quantile: float) -> int:
    """Compute an exact quantile of ``units`` from two bounded-size histograms, first coarse and then fine."""

    def find_bin(rows: DataFrame, shift: int, rank: int) -> tuple[int, int]:
        for bin_id, count in sorted(
            rows.groupBy(shiftright("units", shift)).count().collect()
        ):
            if rank < count:
                return bin_id, rank
            rank -= count
        return 0, 0

    num_rows = strengths.count()
    coarse_bin, rank_in_bin = find_bin(
        strengths, _HISTOGRAM_BIN_BITS, min(round(quantile * num_rows), num_rows - 1)
    )
    return find_bin(
        strengths.filter(shiftright("units", _HISTOGRAM_BIN_BITS) == coarse_bin),
        0,
        rank_in_bin,
    )[0]
