"""Player performance and team history analyses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from draftlens.functions.dates import game_day
from draftlens.functions.match import is_filled, is_win
from draftlens.functions.numbers import percent
from draftlens.model.facts import fact_player_game
from draftlens.operators.distinct import deduplicate_matches
from draftlens.operators.joins import lookup_join
from draftlens.operators.ranking import first_per_group
from draftlens.operators.rows import named_player_rows, team_rows
from draftlens.operators.sequences import rank_descending
from draftlens.schema import STAGE_KEYS
from draftlens.sources.scratch import checkpoint

_AVG_METRICS = {
    "avg_dpm": "dpm",
    "avg_cspm": "cspm",
    "avg_vspm": "vspm",
    "avg_gold_diff15": "golddiffat15",
}


def kill_participation(staging: DataFrame) -> DataFrame:
    """Compute each player's kill participation per game as a percentage of team kills.

    Team kills come from the side's team row. If there are multiple rows, the maximum is used.
    """
    join_keys = ["gameid", "side"]
    team_kills = (
        team_rows(staging)
        .filter(F.col("gameid").isNotNull() & F.col("side").isNotNull())
        .groupBy(*join_keys)
        .agg(F.max("teamkills").alias("team_kills"))
    )
    players = fact_player_game(staging).select(
        *join_keys, "position", "playername", "champion", "kp_raw"
    )
    return lookup_join(players, team_kills, join_keys, "left").withColumn(
        "kp_pct", percent("kp_raw", "team_kills")
    )


def player_leaderboard(staging: DataFrame, min_games: int = 3) -> DataFrame:
    """Compute player averages and rank players by ``kda`` within each league, split and position.

    ``kda`` is (kills + assists) / deaths, with zero deaths treated as one.
    """
    group_keys = [*STAGE_KEYS, "position"]
    kda_cols = ["kills", "deaths", "assists"]
    games = deduplicate_matches(
        named_player_rows(staging).dropna(subset=kda_cols),
        *group_keys,
        "playername",
        "champion",
        "result",
        *kda_cols,
        *_AVG_METRICS.values(),
    )
    kda = F.sum(F.col("kills").cast("long") + F.col("assists")) / F.greatest(
        F.sum("deaths"), F.lit(1)
    )
    # Partial counts are similar, so keeping them adjacent reduces shuffle size. avg interleaves them with the sums.
    partial_aggs = {f"sum_{column}": F.sum(column) for column in _AVG_METRICS.values()}
    partial_aggs |= {
        f"count_{column}": F.count(column) for column in _AVG_METRICS.values()
    }
    means = {
        name: F.try_divide(f"sum_{column}", f"count_{column}")
        for name, column in _AVG_METRICS.items()
    }
    player_stats = games.groupBy(*group_keys, "playername").agg(
        F.count("*").alias("games"),
        F.count_if(is_win()).alias("wins"),
        F.count_distinct(F.when(is_filled("champion"), F.col("champion"))).alias(
            "champions"
        ),
        kda.alias("kda"),
        *(expr.alias(name) for name, expr in partial_aggs.items()),
    )
    # Checkpoint because ranking scans its input twice, first to determine the range boundaries.
    eligible = checkpoint(
        player_stats.filter(F.col("games") >= min_games)
        .withColumns(means)
        .drop(*partial_aggs)
    )
    return rank_descending(eligible, group_keys, ["kda"], "playername", "kda_rank")


def player_stints(staging: DataFrame) -> DataFrame:
    """Return each player's continuous stints with a team, with start and end dates.

    Stints are computed at daily grain. A player who appears for two teams on one day is assigned to
    the one with more games, which limits each player's window partition to one row per day.
    """
    appearances = (
        named_player_rows(staging)
        .withColumn("day", game_day())
        .filter(
            is_filled("teamname")
            & F.col("day").isNotNull()
            & F.col("gameid").isNotNull()
        )
        .groupBy("playername", "day", "teamname")
        .agg(F.count_distinct("gameid").alias("games"))
    )
    daily_teams = first_per_group(
        appearances, ["playername", "day"], [F.desc("games"), "teamname"]
    )
    player_window = Window.partitionBy("playername").orderBy("day")
    return (
        daily_teams.withColumn(
            "moved",
            ~F.lag("teamname").over(player_window).eqNullSafe(F.col("teamname")),
        )
        .withColumn("stint", F.count_if("moved").over(player_window).cast("int"))
        .groupBy("playername", "stint", "teamname")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.sum("games").alias("games"),
        )
    )
