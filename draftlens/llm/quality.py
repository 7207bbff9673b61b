"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

The CRF labels each line good or bad from its own features and those of adjacent lines. The
forward-backward marginals, weighted by line length, give the fraction of a text that is good.
Logistic regression maps that fraction to the probability that the whole text is labelled good.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.llm import ragged
from draftlens.llm.crf import CrfModel, Forest, fit_crf, fit_logistic_regression
from draftlens.llm.frames import (
    collect_within_budget,
    sample_distinct,
    with_text_columns,
)
from draftlens.llm.line_features import (
    FEATURE_COUNT,
    line_features,
    split_lines,
    add_neighbour_features,
)

MIN_QUALITY_SCORE = 0.3
_CURVE_PENALTY = 0.01


@dataclass(frozen=True)
class QualityModel:
    """A CRF over ``lines`` and the calibration ``curve`` that maps a text's ``good_share`` to its score."""

    lines: CrfModel
    curve: CrfModel


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_lines: int = 200_000,
) -> QualityModel:
    """Fit the model on a sample of at most ``max_documents`` whole texts and ``max_lines`` lines.

    ``labels`` provides a ``quality`` of 0 or 1 per ``doc_id``. Lines inherit their document's label, but a
    line in a bad document is relabelled good if a baseline classifier predicts it good and another line bad.

    Null ids and null labels are ignored. Duplicate labels are resolved by majority vote, with ties
    counting as good. Without labels, the model scores every non-blank text 0.5.
    """
    majority_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg((F.avg("quality") >= 0.5).alias("is_good"))
    )
    sampled_labels = F.broadcast(sample_distinct(majority_labels, max_documents))
    sample = _collect_sample_features(
        docs.select("doc_id", "text").join(sampled_labels, "doc_id"), max_lines
    )
    line_lengths, line_counts = ragged.from_list_array(sample["lengths"])
    features = ragged.from_list_array(sample["features"])[0].reshape(-1, FEATURE_COUNT)
    is_good = np.asarray(sample["is_good"], bool)
    doc_idx = ragged.row_indices(line_counts)

    predicted_good = (
        fit_logistic_regression(features, is_good[doc_idx]).independent(features) >= 0.5
    )
    has_bad_line = np.bincount(doc_idx, ~predicted_good, len(line_counts)) > 0
    line_labels = is_good[doc_idx] | (predicted_good & has_bad_line[doc_idx])
    chains = Forest.chains(line_counts)
    features = add_neighbour_features(features, line_counts)
    line_model = fit_crf(chains, features, line_labels)
    good_shares = _good_shares(
        line_model.marginals(chains, features), line_lengths, line_counts
    )
    return QualityModel(
        line_model,
        fit_logistic_regression(good_shares[:, None], is_good, _CURVE_PENALTY),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``line_scores`` (one per non-blank line), ``good_share`` and ``score`` columns.

    Scores depend only on the full ``text``, so identical texts score the same. Null or blank texts score 0.
    All rows are preserved and empty input produces empty output. Existing columns with the output names
    are replaced.
    """

    def score_slice(texts: pa.Array) -> list:
        lines, line_counts = split_lines(texts)
        features = add_neighbour_features(
            line_features(lines, line_counts), line_counts
        )
        marginals = model.lines.marginals(Forest.chains(line_counts), features)
        good_shares = _good_shares(
            marginals, np.asarray(pc.utf8_length(lines)), line_counts
        )
        scores = np.where(
            line_counts > 0, model.curve.independent(good_shares[:, None]), 0.0
        )
        return [ragged.to_list_array(marginals, line_counts), good_shares, scores]

    schema = "line_scores array<double>, good_share double, score double"
    return with_text_columns(docs, ["text"], score_slice, schema)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with their original columns."""
    scored = score_quality(docs.select("text", F.struct("*").alias("doc")), model)
    return scored.filter(F.col("score") >= min_score).select("doc.*")


def _collect_sample_features(labelled_docs: DataFrame, max_lines: int) -> pa.Table:
    """Collect line ``features`` and ``lengths`` for one text per sampled id, within the ``max_lines`` budget."""

    def extract_features(texts: pa.Array) -> list[pa.Array]:
        lines, line_counts = split_lines(texts)
        features = ragged.to_list_array(
            line_features(lines, line_counts).ravel(), line_counts * FEATURE_COUNT
        )
        return [
            features,
            ragged.to_list_array(pc.utf8_length(lines).cast(pa.int32()), line_counts),
        ]

    unique_docs = labelled_docs.groupBy("doc_id", "is_good").agg(
        F.min("text").alias("text")
    )
    features_df = with_text_columns(
        unique_docs,
        ["text"],
        extract_features,
        "features array<float>, lengths array<int>",
    )
    features_df = features_df.drop("text").filter(F.size("lengths") > 0)
    return collect_within_budget(features_df, F.size("lengths"), max_lines)


def _good_shares(
    marginals: np.ndarray, line_lengths: np.ndarray, line_counts: np.ndarray
) -> np.ndarray:
    doc_idx = ragged.row_indices(line_counts)
    good_chars, total_chars = (
        np.bincount(doc_idx, weights, len(line_counts))
        for weights in (marginals * line_lengths, line_lengths)
    )
    return good_chars / np.maximum(total_chars, 1)
