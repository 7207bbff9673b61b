"""Elo ratings, updated once a week."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.operators.duels import dated_games
from draftlens.operators.joins import fits_broadcast
from draftlens.operators.rows import union_all
from draftlens.ratings.pairings import (
    aggregate_head_to_head,
    compute_win_residuals,
    team_records,
)
from draftlens.sources.scratch import truncate_lineage, materialize

# A 400-point rating difference corresponds to 10:1 odds.
_POINTS_PER_LOG_ODDS = 400 / math.log(10)


def team_elo_ratings(
    staging: DataFrame, initial_rating: float = 1500, k_factor: float = 32
) -> DataFrame:
    """Compute each team's Elo rating after every week in which it played. Weeks start on Monday.

    All games in a week are scored against the ratings at the start of that week, so only the weeks
    run sequentially. Each is one distributed step that reads only its own partition of the games.
    """
    week_start = F.trunc("day", "week").alias("week_start")
    pairs = materialize(
        aggregate_head_to_head(dated_games(staging), week_start), ["week_start"]
    )
    weeks = sorted(
        row.week_start for row in pairs.select("week_start").distinct().collect()
    )
    teams = team_records(pairs)
    can_broadcast = fits_broadcast(teams)

    ratings = teams.limit(0).select("teamname", "games", F.lit(0.0).alias("log_odds"))
    history = [ratings.withColumn("week_start", F.lit(None).cast("date"))]
    log_odds_delta = (F.col("excess") * (k_factor / _POINTS_PER_LOG_ODDS)).alias(
        "log_odds"
    )
    sums = [F.sum(name).alias(name) for name in ("games", "log_odds")]
    for step, week in enumerate(weeks):
        residuals = compute_win_residuals(
            pairs.filter(F.col("week_start") == week), ratings, can_broadcast
        )
        contributions = union_all(
            [
                residuals.select("teamname", "games", log_odds_delta),
                ratings.drop("games"),
            ]
        )
        ratings = truncate_lineage(contributions.groupBy("teamname").agg(*sums), step)
        history.append(ratings.withColumn("week_start", F.lit(week)))
    rating = initial_rating + F.col("log_odds") * _POINTS_PER_LOG_ODDS
    return (
        union_all(history)
        .filter(F.col("games") > 0)
        .select("teamname", "week_start", "games", rating.alias("rating"))
    )
