"""Season-level team analysis: standings, series results, recent form and targeted bans.

All queries use decided games only, which excludes duplicate, inconsistent and incomplete games.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from draftlens.functions.match import is_win
from draftlens.functions.numbers import percent
from draftlens.operators.draft import bans
from draftlens.operators.duels import dated_games, decided_games, unpivot_sides
from draftlens.operators.joins import lookup_join
from draftlens.operators.sequences import number_runs, preceding_sum, rank_descending
from draftlens.schema import BAN_COLUMNS, PICK_COLUMNS, STAGE_KEYS
from draftlens.sources.scratch import materialize


def team_standings(staging: DataFrame) -> DataFrame:
    """Compute the regular-season standings for each league and split.

    Ties on wins are broken by ``tiebreak_wins``, the head-to-head wins among the tied teams.
    """
    head_to_head = materialize(
        decided_games(staging, *STAGE_KEYS, "playoffs")
        .filter(F.col("blue.playoffs") == 0)
        .groupBy(
            *(F.col("blue")[name].alias(name) for name in STAGE_KEYS), "winner", "loser"
        )
        .agg(F.count("*").alias("games"))
    )
    sides = F.stack(F.lit(2), "winner", F.lit(True), "loser", F.lit(False)).alias(
        "teamname", "won"
    )
    wins = F.sum(F.when(F.col("won"), F.col("games")).otherwise(0))
    team_keys = [*STAGE_KEYS, "teamname"]
    team_records = (
        head_to_head.select("*", sides)
        .groupBy(*team_keys)
        .agg(F.sum("games").alias("games"), wins.alias("wins"))
        .withColumn("losses", F.col("games") - F.col("wins"))
    )
    for role in ("winner", "loser"):
        win_totals = team_records.select(*team_keys, "wins").toDF(
            *STAGE_KEYS, role, f"{role}_wins"
        )
        head_to_head = lookup_join(head_to_head, win_totals, [*STAGE_KEYS, role])
    tiebreaks = (
        head_to_head.filter(F.col("winner_wins") == F.col("loser_wins"))
        .groupBy(*STAGE_KEYS, F.col("winner").alias("teamname"))
        .agg(F.sum("games").alias("tiebreak_wins"))
    )
    standings = lookup_join(team_records, tiebreaks, team_keys, "left").fillna(
        {"tiebreak_wins": 0}
    )
    return rank_descending(
        standings, STAGE_KEYS, ["wins", "tiebreak_wins"], "teamname", "place"
    )


def series_results(staging: DataFrame) -> DataFrame:
    """Group games into best-of series and return the score and winner of each.

    A game continues a series if it is on the same day as the two teams' previous game and has a
    higher game number.
    """

    def is_same_series(previous: Column, current: Column) -> Column:
        return (current["day"] == previous["day"]) & (
            current["game"] > previous["game"]
        )

    games = dated_games(staging, "game").select(
        F.least("winner", "loser").alias("team1"),
        F.greatest("winner", "loser").alias("team2"),
        (F.col("winner") < F.col("loser")).alias("team1_won"),
        "started",
        "gameid",
        "day",
        "blue.game",
    )
    team_columns = ["team1", "team2"]
    numbered = number_runs(
        games,
        team_columns,
        ["started", "gameid"],
        F.struct("day", "game"),
        is_same_series,
    )
    series = numbered.groupBy(
        *team_columns, "run_start", F.col("day").alias("date")
    ).agg(
        F.min_by("gameid", "seq").alias("first_gameid"),
        F.count("*").alias("games"),
        F.count_if("team1_won").alias("team1_wins"),
        F.count_if(~F.col("team1_won")).alias("team2_wins"),
    )
    margin = F.col("team1_wins") - F.col("team2_wins")
    winner = F.when(margin > 0, F.col("team1")).when(margin < 0, F.col("team2"))
    return series.select(
        "first_gameid",
        "date",
        *team_columns,
        "games",
        "team1_wins",
        "team2_wins",
        winner.alias("winner"),
    )


def team_form(staging: DataFrame, lookback_games: int = 10) -> DataFrame:
    """Compute the wins in the previous ``lookback_games`` games and the streak per team and game.

    ``streak`` includes the current game and is negative for a losing streak.
    """
    games = unpivot_sides(dated_games(staging)).select(
        "own.teamname", "gameid", "own.result", "started"
    )
    numbered = number_runs(games, ["teamname"], ["started", "gameid"], F.col("result"))
    run_length = F.col("seq") - F.col("run_start") + 1
    return preceding_sum(
        numbered, ["teamname"], "result", lookback_games, "prior_wins"
    ).select(
        "teamname",
        "gameid",
        "result",
        F.col("seq").cast("int").alias("game_no"),
        F.col("prior_wins").cast("int"),
        F.when(is_win(), run_length).otherwise(-run_length).cast("int").alias("streak"),
    )


def targeted_bans(staging: DataFrame, lookback_days: int = 14) -> DataFrame:
    """Count each team's bans of champions the opponent picked in the previous ``lookback_days`` days.

    Picks are pre-aggregated to one champion set per team and day, bounded by the roster size, before
    the lookback window is applied. Each side then needs one lookup instead of a range join.
    """
    sides = materialize(
        unpivot_sides(dated_games(staging, *PICK_COLUMNS, *BAN_COLUMNS))
        .select(
            "own.*",
            F.col("other.teamname").alias("opponent"),
            F.unix_date("day").alias("day"),
        )
        .drop("date", "result")
    )
    lookback_window = (
        Window.partitionBy("opponent").orderBy("day").rangeBetween(-lookback_days, -1)
    )
    recent_picks = F.array_distinct(
        F.flatten(F.collect_list("picked").over(lookback_window))
    )
    opponent_picks = (
        sides.select(
            "teamname", "day", F.explode(F.array(*PICK_COLUMNS)).alias("champion")
        )
        .groupBy(F.col("teamname").alias("opponent"), "day")
        .agg(F.collect_set("champion").alias("picked"))
        .select("opponent", "day", recent_picks.alias("picked_lately"))
    )
    is_targeted = F.array_contains("picked_lately", F.col("champion"))
    return (
        bans(lookup_join(sides, opponent_picks, ["opponent", "day"]))
        .groupBy("teamname")
        .agg(F.count("*").alias("bans"), F.count_if(is_targeted).alias("targeted_bans"))
        .withColumn("targeted_pct", percent("targeted_bans", "bans"))
    )
