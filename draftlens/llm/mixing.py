"""Sample a corpus to match target token distributions on several margins at once.

Spark aggregates token counts per *cell*, a combination of margin values such as source, language and
topic. Iterative proportional fitting, or raking (Deming and Stephan, 1940), then fits a sampling rate
per cell by rescaling each margin towards its targets until convergence. Documents are sampled at
their cell's rate, so the texts are never shuffled.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.llm.frames import column, columns_except, valid_text
from draftlens.operators.joins import create_lookup_table, lookup_join
from draftlens.sources.scratch import checkpoint

_TOLERANCE = 1e-9
_MAX_ITERATIONS = 2_000
_MAX_WEIGHT = 1e12
_RANDOM_BITS = 53


@dataclass(frozen=True)
class TemperedTarget:
    """Target shares proportional to the observed shares raised to ``exponent``: 1 keeps them, 0 is uniform."""

    exponent: float


Target = TemperedTarget | Mapping[object, float]


def sample_mixture(
    docs: DataFrame,
    targets: Mapping[str, Target],
    token_share: float,
    seed: int = 0,
    max_cells: int = 1_000_000,
) -> DataFrame:
    """Add a calibrated sampling ``probability`` and a ``sampled`` flag to each document.

    ``targets`` maps each margin column to per-value weights or a ``TemperedTarget``. In expectation,
    the sample contains ``token_share`` of the total ``n_tokens``, allocated by these weights. Sampling
    is without replacement, so a value with too few tokens is fully included and its shortfall is
    redistributed. Conflicting targets log a warning and are met as closely as raking allows.
    Margins should be categorical: more than ``max_cells`` combinations raise ``ValueError``.

    Null is treated as its own category, and values without a weight are never sampled. Null or negative
    token counts are treated as 0. Sampling hashes ``seed``, ``doc_id`` and ``text``, so it is
    deterministic across retries and duplicate rows get the same draw. All rows are returned regardless
    of length, and empty input gives empty output. Existing columns with the output names are replaced.
    """
    if not targets or not 0 <= token_share <= 1:
        raise ValueError("Give at least one margin, and a token share from 0 to 1.")
    keys = [f"margin_{index}" for index in range(len(targets))]
    row_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", valid_text("text")), 64 - _RANDOM_BITS
    )
    rows = docs.select(
        *(column(name).alias(key) for name, key in zip(targets, keys)),
        F.greatest(F.col("n_tokens").cast("long"), F.lit(0)).alias("tokens"),
        (row_hash / 2**_RANDOM_BITS).alias("draw"),
        F.struct(*columns_except(docs, ["probability", "sampled"])).alias("doc"),
    )
    cells = checkpoint(rows.groupBy(*keys).agg(F.sum("tokens").alias("tokens")))
    if cells.count() > max_cells:
        raise ValueError(
            f"The margins {list(targets)} have more than {max_cells} combinations."
        )
    cell_table = cells.toArrow().sort_by([(key, "ascending") for key in keys])
    rates = pa.array(
        _compute_sampling_rates(cell_table, list(targets.values()), token_share)
    )
    rate_lookup = create_lookup_table(
        docs.sparkSession, cell_table.select(keys).append_column("probability", rates)
    )
    return lookup_join(rows, rate_lookup, keys, "left").select(
        "doc.*", "probability", (F.col("draw") < F.col("probability")).alias("sampled")
    )


def rake(
    tokens: np.ndarray,
    margins: Sequence[np.ndarray],
    target_totals: Sequence[np.ndarray],
) -> np.ndarray:
    """Fit a sampling rate per cell so that the sampled ``tokens`` sum to ``target_totals`` on each margin.

    Each margin holds the category index of every cell. A cell's weight is the product of one factor
    per margin, and its rate is that weight capped at 1.
    """
    weights = np.full(
        len(tokens), target_totals[0].sum() / tokens.sum() if tokens.any() else 1.0
    )
    for _ in range(_MAX_ITERATIONS):
        max_error = 0.0
        for margin, target in zip(margins, target_totals):
            totals = np.bincount(margin, tokens * np.minimum(weights, 1), len(target))
            max_error = max(max_error, np.abs(totals - target).sum())
            factors = np.divide(
                target, totals, out=np.ones(len(target)), where=totals > 0
            )
            weights = np.minimum(weights * factors[margin], _MAX_WEIGHT)
        if max_error <= _TOLERANCE * tokens.sum():
            break
    else:
        logging.getLogger(__name__).warning(
            "The targets conflict; a margin is off by %.0f tokens.", max_error
        )
    return np.minimum(weights, 1)


def _compute_sampling_rates(
    cells: pa.Table, targets: Sequence[Target], token_share: float
) -> np.ndarray:
    encoded = [
        values.combine_chunks().dictionary_encode("encode")
        for values in cells.columns[: len(targets)]
    ]
    margins = [np.asarray(values.indices) for values in encoded]
    tokens = np.asarray(cells["tokens"], float)
    weights = [
        _target_weights(
            target, values.dictionary.to_pylist(), np.bincount(margin, tokens)
        )
        for target, values, margin in zip(targets, encoded, margins)
    ]
    is_eligible = np.all(
        [weight[margin] > 0 for weight, margin in zip(weights, margins)], axis=0
    )
    budget = token_share * tokens.sum()
    available = tokens * is_eligible
    quotas = [
        _allocate_budget(budget, weight, np.bincount(margin, available))
        for weight, margin in zip(weights, margins)
    ]
    return rake(available, margins, quotas) * is_eligible


def _target_weights(target: Target, values: list, tokens: np.ndarray) -> np.ndarray:
    if isinstance(target, TemperedTarget):
        return np.maximum(tokens, 1.0) ** target.exponent
    if not all(0 <= weight < np.inf for weight in target.values()):
        raise ValueError("Target weights must be finite and not negative.")
    return np.array([target.get(value, 0) for value in values], float)


def _allocate_budget(
    budget: float, weights: np.ndarray, available: np.ndarray
) -> np.ndarray:
    """Allocate the budget by weight, capping each category at ``available`` and redistributing the excess."""
    is_active = weights > 0
    while is_active.any():
        allocation = (
            (budget - available[~is_active].sum()) * weights / weights[is_active].sum()
        )
        if not (is_capped := is_active & (allocation > available)).any():
            return np.where(is_active, allocation, available)
        is_active &= ~is_capped
    return available.astype(float)
