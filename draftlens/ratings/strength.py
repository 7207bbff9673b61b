"""Bradley-Terry strengths: opponent-adjusted team ratings on a common scale."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.operators.duels import decided_games
from draftlens.operators.joins import fits_broadcast
from draftlens.operators.minimize import minimize
from draftlens.ratings.pairings import (
    aggregate_head_to_head,
    compute_win_residuals,
    team_records,
)
from draftlens.sources.scratch import checkpoint


def team_strength_ratings(staging: DataFrame, tolerance: float = 9e-4) -> DataFrame:
    """Compute each team's record and ``strength``. The ratio of two strengths gives the win odds.

    Log strengths are MAP estimates over all decided games under a standard normal prior, which keeps
    unbeaten teams' estimates finite and centres disconnected components. The objective's Hessian is
    the identity plus a graph Laplacian, so the error in each log strength is bounded by the largest
    absolute gradient component, which is below ``tolerance`` on return.
    """
    pairs = checkpoint(aggregate_head_to_head(decided_games(staging)))
    teams = checkpoint(team_records(pairs))
    can_broadcast = fits_broadcast(teams)

    def compute_gradient_terms(estimates: DataFrame) -> DataFrame:
        ratings = estimates.withColumnRenamed("value", "log_odds")
        likelihood_terms = compute_win_residuals(
            pairs, ratings, can_broadcast
        ).selectExpr("teamname", "-excess")
        return ratings.union(likelihood_terms)

    # Each game adds at most 1/4 to its teams' curvature, and the prior adds 1.
    variables = teams.select("teamname", (1 + F.col("games") / 4).alias("curvature"))
    solution = minimize(variables, "teamname", compute_gradient_terms, tolerance)
    return teams.join(solution, "teamname").select(
        *teams.columns, F.exp("value").alias("strength")
    )
