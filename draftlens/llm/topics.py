"""Coarse topic clustering for an unlabelled corpus, using spherical k-means on hashed word counts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.llm import ragged
from draftlens.llm.clusters import fit_centroids, sum_by_group, pack, unpack
from draftlens.llm.frames import valid_text, with_text_columns
from draftlens.llm.words import hash_words, split_words
from draftlens.sources.scratch import materialize

_HASH_BUCKETS = 256
_MEDIAN_STEPS = 10
_SLICE_BYTES = 1 << 20
# Weighted frequencies are scaled by this and rounded to integers so that sums are order-independent.
_WEIGHT_SCALE = 1 << 20


@dataclass(frozen=True)
class TopicModel:
    """Topic centroids (``centres``), expressed as residuals from per-language baselines.

    ``typical`` holds the baseline term frequencies for each of the ``languages``. Without them,
    texts would simply cluster by language. Its last row is the corpus-wide baseline, used as a
    fallback for languages not seen in training.
    """

    languages: list[str]
    typical: np.ndarray
    centres: np.ndarray


def train_topics(docs: DataFrame, topics: int = 8) -> TopicModel:
    """Fit ``topics`` clusters of roughly equal size on the distinct ``text`` and ``lang`` pairs.

    Texts are scanned once. Their word counts are materialized, and each iteration aggregates all of them.
    """
    texts = docs.select(valid_text("text"), valid_text("lang")).fillna({"lang": ""})
    with_counts = with_text_columns(
        texts,
        ["text"],
        lambda texts: [pack(_word_counts(texts), "<u4")],
        "counts binary",
    )
    corpus = materialize(
        with_counts.withColumn("text", F.xxhash64("text")).distinct().drop("text")
    )
    languages = sorted(row.lang for row in corpus.select("lang").distinct().collect())
    if not languages:
        return TopicModel(
            [], np.zeros((1, _HASH_BUCKETS)), np.zeros((1, _HASH_BUCKETS))
        )
    baselines = _weighted_means(corpus, languages)
    for _ in range(_MEDIAN_STEPS):
        baselines = _weighted_means(corpus, languages, baselines)

    def compute_residuals(batch: pa.RecordBatch) -> np.ndarray:
        frequencies = _term_frequencies(unpack(batch["counts"], "<u4"))
        return _pearson_residuals(
            frequencies, baselines[_language_indices(batch["lang"], languages)]
        )

    return TopicModel(
        languages,
        baselines,
        fit_centroids(corpus, compute_residuals, _HASH_BUCKETS, topics),
    )


def with_topics(docs: DataFrame, model: TopicModel) -> DataFrame:
    """Add or replace ``topic`` and ``n_tokens`` (word count). Texts with no words get a null topic."""

    def classify(texts: pa.Array, languages: pa.Array) -> list:
        counts = _word_counts(texts)
        n_words = counts.sum(axis=1)
        language_idx = _language_indices(languages, model.languages)
        residuals = _pearson_residuals(
            _term_frequencies(counts), model.typical[language_idx]
        )
        topic = np.einsum("ds,ts->dt", residuals, model.centres).argmax(axis=1)
        return [pa.array(topic, pa.int32(), mask=n_words == 0), n_words]

    return with_text_columns(
        docs, ["text", "lang"], classify, "topic int, n_tokens long", _SLICE_BYTES
    )


def _weighted_means(
    corpus: DataFrame, languages: list[str], medians: np.ndarray | None = None
) -> np.ndarray:
    """Compute mean term frequencies per language, followed by a row for the whole corpus.

    If ``medians`` is given, texts are weighted by inverse distance from it. This is one step of
    Weiszfeld's algorithm for the geometric median, used because outlier texts would skew a plain mean.
    """

    def apply_weights(frequencies: np.ndarray, group: np.ndarray | int) -> np.ndarray:
        weights = np.full((len(frequencies), 1), float(_WEIGHT_SCALE))
        if medians is not None:
            distances = np.linalg.norm(
                _pearson_residuals(frequencies, medians[group]), axis=1, keepdims=True
            )
            weights /= np.maximum(distances, 1e-6)
        return np.rint(np.hstack((weights, weights * frequencies)))

    def compute_contributions(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        frequencies = _term_frequencies(unpack(batch["counts"], "<u4"))
        language_idx = _language_indices(batch["lang"], languages)
        corpus_idx = len(languages)
        groups = np.append(language_idx, np.full(len(batch), corpus_idx))
        return groups, np.vstack(
            (
                apply_weights(frequencies, language_idx),
                apply_weights(frequencies, corpus_idx),
            )
        )

    _, sums = sum_by_group(
        corpus, compute_contributions, len(languages) + 1, 1 + _HASH_BUCKETS
    )
    return sums[:, 1:] / sums[:, :1]


def _language_indices(languages: pa.Array, known_languages: list[str]) -> np.ndarray:
    """Return the index of each language in ``known_languages``, or -1 if it is not found."""
    return np.asarray(
        pc.index_in(languages, pa.array(known_languages, languages.type)).fill_null(-1)
    )


def _pearson_residuals(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Compute Pearson residuals, so that noise in a language's most frequent words does not dominate."""
    return (observed - expected) / np.sqrt(expected + _HASH_BUCKETS**-2)


def _term_frequencies(counts: np.ndarray) -> np.ndarray:
    """Return the fraction of each text's words in each hash bucket."""
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _word_counts(texts: pa.Array) -> np.ndarray:
    """Count each text's words per hash bucket."""
    words, n_words = split_words(pc.ascii_lower(texts))
    bucket = (hash_words(words)[0] % _HASH_BUCKETS).astype(np.int64)
    counts = np.bincount(
        ragged.row_indices(n_words) * _HASH_BUCKETS + bucket,
        minlength=len(texts) * _HASH_BUCKETS,
    )
    return counts.reshape(-1, _HASH_BUCKETS)
