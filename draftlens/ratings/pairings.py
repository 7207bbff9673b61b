"""Head-to-head aggregates that form the matchup graph used by the team ratings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_head_to_head(games: DataFrame, *keys: Column | str) -> DataFrame:
    """Count decided ``games`` and ``a_wins``, grouped by ``keys`` and team pair (``a`` < ``b``)."""
    pair_keys = F.least("winner", "loser").alias("a"), F.greatest(
        "winner", "loser"
    ).alias("b")
    return games.groupBy(*keys, *pair_keys).agg(
        F.count("*").alias("games"),
        F.count_if(F.col("winner") < F.col("loser")).alias("a_wins"),
    )


def team_records(pairs: DataFrame) -> DataFrame:
    """Return total ``games`` and ``wins`` for each ``teamname``."""
    stacked_wins = F.stack(
        F.lit(2), "a", "a_wins", "b", F.col("games") - F.col("a_wins")
    )
    return (
        pairs.select("games", stacked_wins.alias("teamname", "wins"))
        .groupBy("teamname")
        .agg(F.sum("games").alias("games"), F.sum("wins").alias("wins"))
    )


def compute_win_residuals(
    pairs: DataFrame, ratings: DataFrame, few_teams: bool
) -> DataFrame:
    """Return ``games`` and ``excess`` (actual minus expected wins) for each ``teamname`` in each pair.

    ``ratings`` holds ``teamname`` and ``log_odds``; missing teams default to 0. The expected win
    rate is the logistic function of the rating difference. Set ``few_teams`` to broadcast the
    ratings after verifying that one row per team fits in a broadcast.
    """
    lookup = F.broadcast(ratings) if few_teams else ratings
    for join_key in ("a", "b"):
        pairs = pairs.join(
            lookup.selectExpr(
                f"teamname AS {join_key}", f"log_odds AS {join_key}_rating"
            ),
            join_key,
            "left",
        )
    residual = (
        "(a_wins - games / (1 + exp(zeroifnull(b_rating) - zeroifnull(a_rating))))"
    )
    return pairs.selectExpr(
        "games", f"stack(2, a, {residual}, b, -{residual}) AS (teamname, excess)"
    )
