"""Pair the Blue and Red rows of a game or lane into a single row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftlens.functions.dates import game_day
from draftlens.functions.match import is_filled
from draftlens.operators.distinct import FINGERPRINT_COLUMNS, fingerprint
from draftlens.operators.rows import team_rows
from draftlens.schema import BLUE, RED, SIDES


def pair_opposing_rows(
    matches: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Pivot ``columns`` into ``blue`` and ``red`` structs for each key.

    Only keys with exactly two distinct rows, one per side, are kept. A side has one distinct row if
    its minimum and maximum fingerprints are equal, so this takes a single aggregation with a
    fixed-size buffer, however many rows share a key.
    """
    side = F.col("side")
    projected_df = matches.select(
        *keys, side, F.struct(*columns).alias("row"), *fingerprint()
    )

    def has_one_distinct_row(side_name: str) -> Column:
        high, low = (
            F.when(side == side_name, F.col(name)) for name in FINGERPRINT_COLUMNS
        )
        return (F.min(high) == F.max(high)) & (F.min(low) == F.max(low))

    all_sides_valid = F.count_if(side.isin(*SIDES)) == F.count("*")
    paired_df = projected_df.groupBy(*keys).agg(
        F.first(F.when(side == BLUE, F.col("row")), ignorenulls=True).alias("blue"),
        F.first(F.when(side == RED, F.col("row")), ignorenulls=True).alias("red"),
        (
            has_one_distinct_row(BLUE) & has_one_distinct_row(RED) & all_sides_valid
        ).alias("is_duel"),
    )
    return paired_df.filter("is_duel").drop("is_duel")


def unpivot_sides(paired_df: DataFrame) -> DataFrame:
    """Unpivot each pair into one row per side, with that side as ``own`` and its opponent as ``other``."""
    stacked_sides = F.stack(F.lit(2), "blue", "red", "red", "blue").alias(
        "own", "other"
    )
    return paired_df.select("*", stacked_sides).drop("blue", "red")


def decided_games(staging: DataFrame, *columns: str) -> DataFrame:
    """Return games between two different named teams with exactly one winner.

    ``blue`` and ``red`` hold each side's ``teamname``, ``result`` and any additional ``columns``.
    """
    teams = team_rows(staging).filter(F.col("gameid").isNotNull())
    games = pair_opposing_rows(teams, ["gameid"], ["teamname", "result", *columns])
    blue, red = F.col("blue"), F.col("red")
    blue_won = (blue.result == 1) & (red.result == 0)
    red_won = (blue.result == 0) & (red.result == 1)
    has_team_names = is_filled("blue.teamname") & is_filled("red.teamname")
    return games.filter(
        (blue_won | red_won) & has_team_names & (blue.teamname != red.teamname)
    ).withColumns(
        {
            "winner": F.when(blue_won, blue.teamname).otherwise(red.teamname),
            "loser": F.when(blue_won, red.teamname).otherwise(blue.teamname),
        }
    )


def dated_games(staging: DataFrame, *columns: str) -> DataFrame:
    """Return decided games with a parseable Blue date, adding ``started`` (raw) and ``day`` (parsed)."""
    return (
        decided_games(staging, "date", *columns)
        .withColumns({"started": F.col("blue.date"), "day": game_day("blue.date")})
        .filter(F.col("day").isNotNull())
    )
