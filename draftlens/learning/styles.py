"""Cluster players into play styles using k-means on their performance metrics."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftlens.functions.numbers import is_finite
from draftlens.operators.distinct import deduplicate_matches
from draftlens.operators.rows import named_player_rows
from draftlens.sources.scratch import materialize

STYLE_FEATURES = {
    "avg_dpm": "dpm",
    "avg_damage_share": "damageshare",
    "avg_vspm": "vspm",
    "avg_cspm": "cspm",
}
_SEED = 7


def _assign_clusters(df: DataFrame, k: int, output_col: str) -> DataFrame:
    """Fit k-means and replace the ``features`` column with a cluster id in ``output_col``."""
    if df.isEmpty():
        return df.withColumn(output_col, F.lit(0)).drop("features")
    # The block solver fails when there are fewer than k distinct points.
    model = KMeans(
        k=k, seed=_SEED, maxIter=100, tol=1e-3, solver="row", predictionCol=output_col
    ).fit(df)
    return model.transform(df).drop("features")


def player_style_clusters(
    staging: DataFrame, num_clusters: int = 5, min_games: int = 3
) -> DataFrame:
    """Return each player's mean damage, vision and creep score metrics, and their ``style`` cluster.

    The means are standardized across players so that all features have equal weight.
    """
    all_finite = F.least(
        *(F.coalesce(is_finite(name), F.lit(False)) for name in STYLE_FEATURES.values())
    )
    means = (
        deduplicate_matches(
            named_player_rows(staging).filter(all_finite),
            "playername",
            *STYLE_FEATURES.values(),
        )
        .groupBy("playername")
        .agg(
            F.count("*").alias("games"),
            *(F.avg(column).alias(name) for name, column in STYLE_FEATURES.items()),
        )
        .filter(F.col("games") >= min_games)
    )
    players = materialize(means)
    moments = players.agg(
        *(
            F.array(F.avg(name), F.stddev_pop(name)).alias(name)
            for name in STYLE_FEATURES
        )
    ).first()

    def standardize(name: str) -> Column:
        mean, std = moments[name]
        return (F.col(name) - mean) / std if std and math.isfinite(std) else F.lit(0.0)

    features = array_to_vector(F.array(*map(standardize, STYLE_FEATURES)))
    return _assign_clusters(
        players.withColumn("features", features), num_clusters, "style"
    )
