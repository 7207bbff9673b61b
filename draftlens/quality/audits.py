"""Row-level audits that identify the games causing a check to fail.

All audits use map-side aggregation, so a game ID duplicated millions of times in a faulty export
does not cause shuffle skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from draftlens.functions.match import (
    ROWS_PER_GAME,
    is_filled,
    is_player_row,
    is_team_row,
    seat,
)
from draftlens.model.dimensions import game_attributes
from draftlens.operators.distinct import deduplicate_matches, fingerprint
from draftlens.schema import LINEUP_SIZE, PICK_COLUMNS, SIDES

_SIDE_KEYS = ("gameid", "side")
_POSITION_KEYS = ("gameid", "side", "position")
# Maps each player measure to the team row column that should hold its sum.
_TEAM_TOTALS = {"kills": "teamkills", "deaths": "teamdeaths"}


def _drop_nulls(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def misshapen_games(staging: DataFrame) -> DataFrame:
    """Find games without exactly ten player rows, two consistent team rows and all twelve side/position pairs."""
    game_version = F.when(is_team_row(), F.struct(*game_attributes()))
    position_bit = F.call_function("shiftleft", F.lit(1), seat())
    counts_per_game = (
        _drop_nulls(staging, ("gameid",))
        .groupBy("gameid")
        .agg(
            F.count_if(is_player_row()).alias("player_rows"),
            F.count_if(is_team_row()).alias("team_rows"),
            F.count_distinct(game_version).alias("game_rows"),
            F.coalesce(F.bit_count(F.bit_or(position_bit)), F.lit(0))
            .cast("long")
            .alias("seats"),
        )
    )
    return counts_per_game.filter(
        (F.col("player_rows") != len(SIDES) * LINEUP_SIZE)
        | (F.col("team_rows") != len(SIDES))
        | (F.col("game_rows") != 1)
        | (F.col("seats") != ROWS_PER_GAME)
    )


def repeated_row_keys(staging: DataFrame) -> DataFrame:
    """Find duplicate (gameid, side, position) keys. One version means exact duplicates; more mean a conflict."""
    return (
        _drop_nulls(staging, _POSITION_KEYS)
        .groupBy(*_POSITION_KEYS, *fingerprint())
        .count()
        .groupBy(*_POSITION_KEYS)
        .agg(F.sum("count").alias("copies"), F.count("*").alias("versions"))
        .filter(F.col("copies") > 1)
    )


def draft_lineup_mismatches(staging: DataFrame) -> DataFrame:
    """Find champions that a side drafted but did not play, or played but did not draft.

    Sides with no recorded picks or no played champions cannot be compared and are excluded.
    """
    row_champions = F.when(is_team_row(), F.array(*PICK_COLUMNS)).otherwise(
        F.array("champion")
    )
    champions = (
        _drop_nulls(staging, _POSITION_KEYS)
        .select(*_POSITION_KEYS, F.explode(row_champions).alias("champion"))
        .filter(is_filled("champion"))
        .groupBy(*_SIDE_KEYS, "champion")
        .agg(
            F.bool_or(is_team_row()).alias("drafted"),
            F.bool_or(~is_team_row()).alias("played"),
        )
    )
    side_window = Window.partitionBy(*_SIDE_KEYS)
    mismatch_type = F.when(F.col("drafted"), "not_played").otherwise("not_drafted")
    return (
        champions.withColumn(
            "comparable",
            F.max("drafted").over(side_window) & F.max("played").over(side_window),
        )
        .filter(F.col("comparable") & (F.col("drafted") != F.col("played")))
        .select(*_SIDE_KEYS, "champion", mismatch_type.alias("problem"))
    )


def team_total_mismatches(staging: DataFrame) -> DataFrame:
    """Find sides whose team kills or deaths differ from the sum over their five players.

    Only sides with one distinct team row and five distinct player rows can be reconciled, and only
    for measures that are non-null in all six rows.
    """

    def build_comparison(measure: str) -> Column:
        player_value = F.when(~is_team_row(), F.col(measure))
        return F.struct(
            F.lit(measure).alias("measure"),
            F.sum(F.when(is_team_row(), F.col(_TEAM_TOTALS[measure]))).alias(
                "team_value"
            ),
            F.when(F.count(player_value) == LINEUP_SIZE, F.sum(player_value)).alias(
                "players_sum"
            ),
        )

    deduplicated = deduplicate_matches(
        _drop_nulls(staging, _POSITION_KEYS),
        *_POSITION_KEYS,
        *_TEAM_TOTALS,
        *_TEAM_TOTALS.values(),
    )
    is_complete_side = (F.count_if(is_team_row()) == 1) & (
        F.count_if(~is_team_row()) == LINEUP_SIZE
    )
    return (
        deduplicated.groupBy(*_SIDE_KEYS)
        .agg(
            is_complete_side.alias("whole"),
            F.array(*map(build_comparison, _TEAM_TOTALS)).alias("comparisons"),
        )
        .filter("whole")
        .select(*_SIDE_KEYS, F.inline("comparisons"))
        .filter(F.col("team_value") != F.col("players_sum"))
    )
