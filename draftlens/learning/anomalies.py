"""Multivariate anomaly detection for games whose features are individually valid but jointly implausible."""

from collections.abc import Callable
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftlens.functions.arrays import evaluate_once, dot_product
from draftlens.functions.numbers import is_finite
from draftlens.operators.distinct import FINGERPRINT_COLUMNS, fingerprint
from draftlens.operators.joins import broadcast_if_small, lookup_join
from draftlens.operators.rows import team_rows
from draftlens.schema import BLUE, RED, SIDES
from draftlens.sources.scratch import materialize

# Game-level features: totals over both sides, and margins (winner minus loser).
_TOTAL_FEATURES = {
    "kills": "teamkills",
    "dragons": "dragons",
    "barons": "barons",
    "damage": "damagetochampions",
    "vision": "visionscore",
    "gold_at15": "goldat15",
}
_MARGIN_FEATURES = {
    "kill_margin": "teamkills",
    "tower_margin": "towers",
    "gold_margin15": "goldat15",
}
FEATURES = ("minutes", *_TOTAL_FEATURES, *_MARGIN_FEATURES)

_GROUP_KEY = ["league", "patch"]
# Prior weight, in games, for shrinking each league and patch mean toward the global median.
_PRIOR_GAMES = 20
# Keeps the correlation matrix invertible when there are few games.
_RIDGE = 1e-3


def detect_anomalous_games(
    staging: DataFrame, false_alarm_rate: float = 1e-4
) -> DataFrame:
    """Return games that have inconsistent records or are outliers within their league and patch.

    Every game with an id and a team row is scored. ``reason`` is ``conflicting_reports`` (rows for
    one side disagree), ``no_winner``, ``two_winners`` or ``same_team``, and otherwise ``distance``.
    A game without exactly one winner has no margins, and one missing a side has only its duration.

    ``distance`` is the Mahalanobis distance over the game's non-null features. It accounts for
    correlation, so a 20-minute game with the vision score of a 40-minute one is an outlier. A game
    is flagged above ``limit``, which normally distributed features exceed at ``false_alarm_rate``.
    ``figure`` names the feature least consistent with the others, with its observed ``value`` and
    its ``expected`` value given the others.
    """
    residuals = _with_residuals(materialize(_aggregate_game_features(staging)))
    std, correlation = _estimate_std_and_correlation(residuals.filter("is_ordinary"))

    # Each missing-value pattern has its own precision matrix; there are at most 2^10.
    patterns = [row.pattern for row in residuals.select("pattern").distinct().collect()]
    precisions = staging.sparkSession.createDataFrame(
        [
            (pattern, _precision_matrix(std, correlation, pattern).tolist())
            for pattern in patterns
        ],
        "pattern int, precision array<array<double>>",
    )
    # Dividing a weighted residual by its diagonal precision gives the residual conditional on the other features.
    weighted_residuals = F.transform(
        "precision", lambda row: dot_product(row, F.col("residual"))
    )

    def score_feature(weighted_residual: Column, index: Column) -> Column:
        value = F.array(*FEATURES)[index]
        conditional_residual = F.try_divide(
            weighted_residual, F.col("precision")[index][index]
        )
        return F.struct(
            (weighted_residual * conditional_residual).alias("misfit"),
            F.lit(list(FEATURES))[index].alias("figure"),
            value.alias("value"),
            (value - conditional_residual).alias("expected"),
        )

    return (
        residuals.join(F.broadcast(precisions), "pattern")
        .select("*", evaluate_once(weighted_residuals.alias("pull")))
        .withColumn(
            "distance", F.sqrt(F.abs(dot_product(F.col("pull"), F.col("residual"))))
        )
        .withColumn(
            "limit", _distance_threshold(F.bit_count("pattern"), false_alarm_rate)
        )
        .filter(
            (F.col("distance") > F.col("limit")) | F.col("contradiction").isNotNull()
        )
        .withColumn("reason", F.coalesce("contradiction", F.lit("distance")))
        .withColumn("worst", F.array_max(F.transform("pull", score_feature)))
        .select("gameid", *_GROUP_KEY, "reason", "distance", "limit", "worst.*")
        .drop("misfit")
    )


def _aggregate_game_features(staging: DataFrame) -> DataFrame:
    """Build one row per game in a single aggregation, taking the maximum where a side's rows conflict."""

    def side_value(
        side: str, column: str, agg_func: Callable[[Column], Column] = F.max
    ) -> Column:
        return agg_func(F.when(F.col("side") == side, F.col(column)))

    def sum_sides(column: str, red_sign: int = 1) -> Column:
        return side_value(BLUE, column).cast("double") + red_sign * side_value(
            RED, column
        ).cast("double")

    def has_results(blue_result: int, red_result: int) -> Column:
        return (side_value(BLUE, "result") == blue_result) & (
            side_value(RED, "result") == red_result
        )

    winner_sign = F.when(has_results(1, 0), 1).when(has_results(0, 1), -1)
    conflicts = [
        side_value(side, col) != side_value(side, col, F.min)
        for side in SIDES
        for col in FINGERPRINT_COLUMNS
    ]
    contradiction = (
        F.when(F.greatest(*conflicts), "conflicting_reports")
        .when(has_results(0, 0), "no_winner")
        .when(has_results(1, 1), "two_winners")
        .when(
            side_value(BLUE, "teamname")
            == F.nullif(side_value(RED, "teamname"), F.lit("")),
            "same_team",
        )
    )
    teams = (
        team_rows(staging)
        .filter(F.col("gameid").isNotNull())
        .select("*", *fingerprint())
    )
    games = teams.groupBy("gameid").agg(
        *(
            F.coalesce(side_value(BLUE, name), F.max(name)).alias(name)
            for name in _GROUP_KEY
        ),
        contradiction.alias("contradiction"),
        (F.coalesce(side_value(BLUE, "gamelength"), F.max("gamelength")) / 60).alias(
            "minutes"
        ),
        *(sum_sides(column).alias(name) for name, column in _TOTAL_FEATURES.items()),
        *(
            (sum_sides(column, -1) * winner_sign).alias(name)
            for name, column in _MARGIN_FEATURES.items()
        ),
    )
    return games.withColumns(
        {name: F.when(is_finite(name), F.col(name)) for name in FEATURES}
    )


def _with_residuals(games: DataFrame) -> DataFrame:
    """Add each feature's ``residual`` from its group mean and a ``pattern`` bitmask of non-null features.

    ``is_ordinary`` is false for games with an extreme value. They are scored but excluded from
    fitting, because they would inflate the variance and mask other outliers.
    """
    quantiles = games.agg(
        *(F.percentile_approx(name, [0.05, 0.5, 0.95], 1000) for name in FEATURES)
    ).first()
    outlier_flags, means = [], []
    for name, (p05, median, p95) in zip(
        FEATURES, (values or (0, 0, 0) for values in quantiles)
    ):
        outlier_flags.append(F.abs(F.col(name) - median) > 3 * (p95 - p05))
        means.append(
            (F.zeroifnull(F.sum(name)) + _PRIOR_GAMES * median)
            / (F.count(name) + _PRIOR_GAMES)
        )
    games = games.withColumn("is_ordinary", ~F.greatest(*outlier_flags, F.lit(False)))
    masked_games = games.withColumns(
        {name: F.when(F.col("is_ordinary"), F.col(name)) for name in FEATURES}
    )
    group_means = broadcast_if_small(
        masked_games.groupBy(*_GROUP_KEY).agg(F.array(*means).alias("usual"))
    )
    residual = [
        F.zeroifnull(F.col(name) - F.col("usual")[i]) for i, name in enumerate(FEATURES)
    ]
    pattern = sum(
        F.isnotnull(name).cast("int") * (1 << i) for i, name in enumerate(FEATURES)
    )
    return lookup_join(games, group_means, _GROUP_KEY).withColumns(
        {"residual": F.array(*residual), "pattern": pattern}
    )


def _estimate_std_and_correlation(
    residuals: DataFrame,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the standard deviations and correlation matrix of the residuals."""
    lower_triangle = np.tril_indices(len(FEATURES))
    products = [
        F.expr(f"zeroifnull(sum(residual[{i}] * residual[{j}]))")
        for i, j in zip(*lower_triangle)
    ]
    sums, counts = residuals.agg(
        F.array(*products), F.array(*map(F.count, FEATURES))
    ).first()
    scatter = np.zeros((len(FEATURES), len(FEATURES)))
    scatter[lower_triangle] = scatter.T[lower_triangle] = sums
    norms = np.sqrt(scatter.diagonal())
    divisor = np.where(norms > 0, norms, 1)
    return norms / np.sqrt(np.maximum(counts, 1)), scatter / np.outer(divisor, divisor)


def _precision_matrix(
    std: np.ndarray, correlation: np.ndarray, pattern: int
) -> np.ndarray:
    """Return the inverse covariance of the non-constant features in ``pattern``, with zeros elsewhere."""
    indices = [i for i in range(len(FEATURES)) if pattern >> i & 1 and std[i] > 1e-9]
    block = np.ix_(indices, indices)
    precision = np.zeros_like(correlation)
    inverse = np.linalg.inv(correlation[block] + _RIDGE * np.eye(len(indices)))
    precision[block] = inverse / np.outer(std[indices], std[indices])
    return precision


def _distance_threshold(num_features: Column, alpha: float) -> Column:
    """Return the square root of the ``1 - alpha`` chi-squared quantile (Wilson-Hilferty approximation)."""
    variance = F.try_divide(F.lit(2 / 9), num_features)
    return F.sqrt(
        num_features
        * (1 - variance + NormalDist().inv_cdf(1 - alpha) * F.sqrt(variance)) ** 3
    )
