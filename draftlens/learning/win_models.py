"""Logistic win probability models based on early-game and draft features."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftlens.functions.match import has_outcome, is_filled, is_win
from draftlens.functions.numbers import is_finite, logistic
from draftlens.operators.distinct import deduplicate_matches
from draftlens.operators.duels import decided_games
from draftlens.operators.joins import broadcast_if_small, lookup_join
from draftlens.operators.rows import team_rows
from draftlens.schema import BLUE, LINEUP_SIZE, PICK_COLUMNS, RED
from draftlens.sources.scratch import materialize

EARLY_FLAGS = ("firstblood", "firstdragon", "firstherald")
OBJECTIVE_FLAGS = (*EARLY_FLAGS, "firstbaron")
# Scale of each early-game feature, chosen so that one unit is a clear lead.
_LEAD_SCALES = {"golddiffat10": 1000, "golddiffat15": 1000, "csdiffat15": 30}
# Scaled leads beyond this are data errors and are clipped so they do not dominate the fit.
_MAX_LEAD = 25
# Pseudocount added to both wins and losses, since a single champion has little effect on the odds.
_PRIOR_WINS = 40


def _fit_logistic(
    df: DataFrame, features: Sequence[Column], sample_weight: Column, tolerance: float
) -> tuple[list[float], int]:
    """Fit MAP logistic regression coefficients for ``result`` under a standard normal prior.

    Each row counts as ``sample_weight`` examples, and the total weight is also returned. MLlib drops
    constant features, such as a penalized intercept. To avoid this, half of each row's weight goes to
    a copy with negated features and a flipped label, which leaves the likelihood unchanged.
    """
    total_weight = df.agg(F.sum(sample_weight)).first()[0]
    if not total_weight:
        return [0.0] * len(features), 0
    sign = F.col("sign")
    examples = df.withColumn("sign", F.explode(F.lit([1.0, -1.0]))).select(
        array_to_vector(F.array(*(sign * feature for feature in features))).alias(
            "features"
        ),
        (is_win() == (sign > 0)).cast("int").alias("label"),
        (sample_weight / 2).alias("weight"),
    )
    regression = LogisticRegression(
        weightCol="weight",
        fitIntercept=False,
        standardization=False,
        regParam=1 / total_weight,
        tol=tolerance,
    )
    return (
        regression.setMaxIter(500).fit(examples).coefficients.toArray().tolist(),
        total_weight,
    )


def objective_win_weights(staging: DataFrame) -> DataFrame:
    """Estimate each first objective's win odds ratio, controlling for the other features.

    ``gold_lead`` is per thousand gold at 15 minutes. Only Blue rows are used, so each game counts
    once. All six coefficients have a standard normal prior.
    """
    features = {
        "intercept": F.lit(1.0),
        "gold_lead": F.col("golddiffat15") / 1000,
        **{name: F.col(name) for name in OBJECTIVE_FLAGS},
    }
    has_valid_flags = F.expr(
        " AND ".join(f"{name} IN (0, 1)" for name in OBJECTIVE_FLAGS)
    )
    example_counts = materialize(
        team_rows(staging)
        .filter(
            (F.col("side") == BLUE)
            & has_outcome()
            & is_finite("golddiffat15")
            & has_valid_flags
        )
        .groupBy("result", "golddiffat15", *OBJECTIVE_FLAGS)
        .count()
    )
    weights, training_rows = _fit_logistic(
        example_counts, list(features.values()), F.col("count"), 1e-9
    )
    rows = [
        (name, odds_ratio, training_rows)
        for name, odds_ratio in zip(features, np.exp(weights).tolist())
    ]
    schema = "term string, odds_ratio double, training_rows long"
    return staging.sparkSession.createDataFrame(rows, schema)


def early_win_probability(staging: DataFrame) -> DataFrame:
    """Predict each playoff side's win probability at 15 minutes, training only on the regular season.

    Every feature is an advantage over the opponent, so missing values are imputed as zero.
    """

    def encode_advantage(col_name: str, positive: object, negative: object) -> Column:
        return (
            F.when(F.col(col_name) == positive, 1)
            .when(F.col(col_name) == negative, -1)
            .otherwise(0)
        )

    features = [
        encode_advantage("side", BLUE, RED),
        *(
            F.when(is_finite(name), F.col(name) / scale).otherwise(0)
            for name, scale in _LEAD_SCALES.items()
        ),
        *(encode_advantage(name, 1, 0) for name in EARLY_FLAGS),
    ]
    clipped_features = [
        F.greatest(F.least(feature, F.lit(_MAX_LEAD)), F.lit(-_MAX_LEAD))
        for feature in features
    ]
    valid_rows = team_rows(staging).filter(has_outcome() & is_finite("golddiffat15"))
    sides = materialize(
        deduplicate_matches(
            valid_rows,
            "gameid",
            "side",
            "result",
            "playoffs",
            *_LEAD_SCALES,
            *EARLY_FLAGS,
        )
    )
    # Use a looser tolerance: probabilities converge well before the weights, and each iteration scans the data.
    weights, _ = _fit_logistic(
        sides.filter("playoffs = 0"), clipped_features, F.lit(1), 1e-6
    )
    probability = logistic(
        sum(weight * feature for weight, feature in zip(weights, features))
    )
    return sides.filter("playoffs = 1").select(
        "gameid", "side", "golddiffat15", "result", probability.alias("win_probability")
    )


def draft_win_probability(staging: DataFrame) -> DataFrame:
    """Predict Blue's win probability in each playoff game from the ten picks, training on the regular season.

    The log odds are a side advantage plus Blue's champion weights minus Red's. Picks are nearly
    independent, so a single pass is enough: each weight is the log odds of the champion's win-loss
    record with additive smoothing. Champions unseen in training have a weight of zero.
    """
    pick_cols = [f"{side}.{pick}" for side in ("blue", "red") for pick in PICK_COLUMNS]
    games = materialize(
        decided_games(staging, "playoffs", *PICK_COLUMNS)
        .filter(F.least(*map(is_filled, pick_cols)))
        .select(
            "gameid", "blue.playoffs", "blue.result", F.array(*pick_cols).alias("picks")
        )
    )
    # Model the side advantage as a sixth Blue pick with a null name.
    factors = games.select(
        "*",
        F.posexplode(F.array_prepend("picks", F.lit(None).cast("string"))).alias(
            "slot", "factor"
        ),
    ).withColumn("for_blue", F.col("slot") <= LINEUP_SIZE)
    won = is_win() == F.col("for_blue")
    odds = (F.count_if(won) + _PRIOR_WINS) / (F.count_if(~won) + _PRIOR_WINS)
    weights = (
        factors.filter("playoffs = 0").groupBy("factor").agg(F.log(odds).alias("worth"))
    )
    # Sum as decimals so that floating-point rounding cannot make the result depend on pick order.
    signed_weight = F.zeroifnull("worth") * F.when(F.col("for_blue"), 1).otherwise(-1)
    log_odds = F.sum(signed_weight.cast("decimal(8,6)"))
    return (
        lookup_join(
            factors.filter("playoffs = 1"),
            broadcast_if_small(weights),
            ["factor"],
            "left",
        )
        .groupBy("gameid", F.col("result").alias("blue_result"))
        .agg(logistic(log_odds).alias("blue_win_probability"))
    )
