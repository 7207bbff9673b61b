"""Rate and arithmetic column expressions. Division by zero or null returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Z-score for a two-sided 95% confidence interval.
Z_SCORE_95 = 1.96


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator``. Multiplying first preserves exact halves for rounding."""
    return F.try_divide(F.try_multiply(numerator, F.lit(100.0)), denominator)


def rounded_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the percentage rounded half up to one decimal place, matching the dashboard."""
    return F.round(percent(numerator, denominator), 1)


def mean_percent(flag: Column | str) -> Column:
    """Aggregate a 0/1 column to its mean as a percentage, ignoring nulls."""
    return percent(F.sum(flag), F.count(flag))


def percent_where(condition: Column) -> Column:
    """Aggregate to the percentage of all rows that satisfy ``condition``."""
    return percent(F.count_if(condition), F.count("*"))


def wilson_bound(wins_col: str, games_col: str, z_score: float) -> Column:
    """Return a Wilson score bound on a win rate, in percent. A negative ``z_score`` gives the lower bound."""
    wins = F.col(wins_col).cast("double")
    games = F.col(games_col)
    z_squared = z_score**2
    adjusted_std = F.sqrt(F.try_divide(wins * (games - wins), games) + z_squared / 4)
    return percent(wins + z_squared / 2 + z_score * adjusted_std, games + z_squared)


def hypergeometric_moments(
    size_a: Column, size_b: Column, total: Column
) -> tuple[Column, Column]:
    """Return the mean and variance of the overlap of two subsets drawn independently from ``total`` items."""
    mean = size_a / total * size_b
    return mean, mean * (1 - size_a / total) * (1 - size_b / total)


def standardized_excess(count_col: str, mean_col: str, variance_col: str) -> Column:
    """Return the z-score of a count, given its expected mean and variance.

    Uses a square-root transform so that a single rare event does not appear significant.
    """
    return (
        2
        * (F.sqrt(count_col) - F.sqrt(mean_col))
        * F.sqrt(F.try_divide(mean_col, variance_col))
    )


def logistic(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def game_minutes(seconds_col: str) -> Column:
    """Convert a duration from seconds to minutes, rounded to one decimal place."""
    return F.round(F.col(seconds_col) / 60.0, 1)


def is_finite(col_name: str) -> Column:
    """Check whether a value is finite. Spark orders NaN above infinity, so NaN also fails the check."""
    return F.abs(col_name) < float("inf")
