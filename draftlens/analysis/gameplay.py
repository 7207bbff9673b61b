"""Game outcome analyses: early gold, objectives, lane matchups and map side."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from draftlens.functions.dates import game_day
from draftlens.functions.lookups import league_region
from draftlens.functions.match import has_outcome, is_filled, is_win
from draftlens.functions.numbers import Z_SCORE_95, is_finite, percent, wilson_bound
from draftlens.operators.distinct import deduplicate_matches
from draftlens.operators.duels import unpivot_sides, pair_opposing_rows
from draftlens.operators.rows import player_rows, team_rows
from draftlens.schema import BLUE, RED, ROLES, SIDES

FIRST_OBJECTIVES = ("blood", "dragon", "herald", "baron")
COUNTED_OBJECTIVES = ("dragons", "barons", "heralds", "void_grubs", "towers")


def is_ahead(gold_diff: Column) -> Column:
    """Check whether the gold difference is positive, excluding NaN, which Spark treats as greater than zero."""
    return (gold_diff > 0) & ~F.isnan(gold_diff)


def _win_rate_aggregates(condition: Column | None = None) -> list[Column]:
    """Build the ``games``, ``wins`` and ``winrate_pct`` aggregates, optionally filtered by ``condition``."""
    games = F.count("*") if condition is None else F.count_if(condition)
    wins = F.count_if(is_win() if condition is None else condition & is_win())
    return [
        games.alias("games"),
        wins.alias("wins"),
        percent(wins, games).alias("winrate_pct"),
    ]


def gold_diff_by_position(staging: DataFrame) -> DataFrame:
    """Compute each position's average 15-minute gold difference in wins and losses, and win rate when ahead."""
    gold_diff = F.col("golddiffat15")
    ahead_games, _, ahead_winrate = _win_rate_aggregates(is_ahead(gold_diff))
    return (
        player_rows(staging)
        .filter(gold_diff.isNotNull() & has_outcome())
        .groupBy("position")
        .agg(
            F.count("*").alias("player_games"),
            F.avg(F.when(is_win(), gold_diff)).alias("avg_diff_wins"),
            F.avg(F.when(~is_win(), gold_diff)).alias("avg_diff_losses"),
            ahead_games.alias("ahead_games"),
            ahead_winrate.alias("ahead_winrate_pct"),
        )
    )


def first_objective_winrate(staging: DataFrame) -> DataFrame:
    """Compute the win rate of the side that took each objective first. Always returns one row per objective."""
    objective_stats = [
        F.struct(
            F.lit(name).alias("objective"),
            *_win_rate_aggregates(F.col(f"first{name}") == 1),
        )
        for name in FIRST_OBJECTIVES
    ]
    teams_with_outcome = team_rows(staging).filter(has_outcome())
    return teams_with_outcome.agg(F.array(*objective_stats).alias("records")).select(
        F.inline("records")
    )


def early_game_by_league(staging: DataFrame) -> DataFrame:
    """Compute each league's average gold lead at 15 minutes and win rate when ahead.

    Only the leading side is included, because averaging over both sides would cancel to zero.
    """
    games, wins, winrate = _win_rate_aggregates()
    return (
        team_rows(staging)
        .filter(is_ahead(F.col("golddiffat15")) & has_outcome())
        .groupBy("league")
        .agg(
            games.alias("ahead_games"),
            F.avg("golddiffat15").alias("avg_lead"),
            wins,
            winrate.alias("ahead_winrate_pct"),
        )
    )


def gold_lead_win_curve(staging: DataFrame, bin_width: int = 500) -> DataFrame:
    """Compute win rate by side and 15-minute gold lead bin, plus the cumulative rate for that bin and above."""
    bin_start = F.try_multiply(
        F.floor(F.col("golddiffat15") / bin_width), F.lit(bin_width)
    )
    cumulative_window = Window.partitionBy("side").orderBy(F.desc("lead_from"))
    cumulative_winrate = percent(
        F.sum("wins").over(cumulative_window), F.sum("games").over(cumulative_window)
    )
    return (
        team_rows(staging)
        .filter(F.col("side").isin(*SIDES) & has_outcome() & is_finite("golddiffat15"))
        .groupBy("side", bin_start.alias("lead_from"))
        .agg(*_win_rate_aggregates())
        .withColumn("at_least_winrate_pct", cumulative_winrate)
    )


def objective_count_winrate(staging: DataFrame) -> DataFrame:
    """Compute win rate by patch, objective and the number of times a side took it (``taken``)."""
    return (
        team_rows(staging)
        .filter(has_outcome())
        .unpivot(["patch", "result"], list(COUNTED_OBJECTIVES), "objective", "taken")
        .filter(F.col("taken").isNotNull())
        .groupBy("patch", "objective", "taken")
        .agg(*_win_rate_aggregates())
    )


def side_advantage(staging: DataFrame) -> DataFrame:
    """Compute Blue's win rate per patch, its 95% Wilson interval, and the favoured side if significant.

    Rows are deduplicated first so that duplicates do not inflate the sample size.
    """
    lower, upper = (
        wilson_bound("wins", "games", sign * Z_SCORE_95) for sign in (-1, 1)
    )
    favoured_side = F.when(lower > 50, BLUE).when(upper < 50, RED)
    blue_teams = team_rows(staging).filter((F.col("side") == BLUE) & has_outcome())
    return (
        deduplicate_matches(blue_teams, "patch", "result")
        .groupBy("patch")
        .agg(*_win_rate_aggregates())
        .withColumns(
            {"low_pct": lower, "high_pct": upper, "favoured_side": favoured_side}
        )
    )


def lane_matchups(staging: DataFrame, min_games: int = 3) -> DataFrame:
    """Compute win rate and average 15-minute gold difference by position, champion and lane opponent."""
    laners = staging.filter(
        F.col("position").isin(*ROLES) & F.col("gameid").isNotNull()
    )
    matchups = pair_opposing_rows(
        laners, ["gameid", "position"], ["champion", "result", "golddiffat15"]
    )
    return (
        unpivot_sides(
            matchups.filter(is_filled("blue.champion") & is_filled("red.champion"))
        )
        .select("position", "own.*", F.col("other.champion").alias("opponent"))
        .groupBy("position", "champion", "opponent")
        .agg(*_win_rate_aggregates(), F.avg("golddiffat15").alias("avg_gold_diff15"))
        .filter(F.col("games") >= min_games)
    )


def region_month_summary(staging: DataFrame) -> DataFrame:
    """Compute average game length, average team kills and Blue win rate per region and month.

    A game's date is the earliest date in its team rows. Joining the game dimension to get it would
    duplicate the facts of games with multiple versions, so rows are instead pre-aggregated to at
    most one row per game and region.
    """
    avg_metrics = {
        "avg_minutes": F.col("gamelength") / 60,
        "avg_team_kills": F.col("teamkills"),
        "blue_winrate_pct": F.when(F.col("side") == BLUE, F.col("result") * 100.0),
    }
    games = (
        team_rows(staging)
        .filter(F.col("gameid").isNotNull())
        .groupBy("gameid", league_region("league").alias("region"))
        .agg(
            F.min(game_day()).alias("day"),
            *(F.sum(value).alias(f"{name}_sum") for name, value in avg_metrics.items()),
            *(F.count(value).alias(f"{name}_n") for name, value in avg_metrics.items()),
        )
        .withColumn("day", F.min("day").over(Window.partitionBy("gameid")))
    )
    year = F.year("day").cast("long")
    month = F.month("day").cast("long")
    return (
        games.filter(F.col("day").isNotNull())
        .groupBy("region", year.alias("year"), month.alias("month"))
        .agg(
            F.count("*").alias("games"),
            *(
                F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_n")).alias(name)
                for name in avg_metrics
            ),
        )
    )
