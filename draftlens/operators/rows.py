"""Row filters shared by every job. All are pushed down to the scan."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.functions.match import is_complete, is_filled, is_player_row, is_team_row


def complete_rows(matches: DataFrame) -> DataFrame:
    """Return the complete rows that make up staging. Completeness is checked per row, not per game."""
    return matches.filter(is_complete())


def team_rows(staging: DataFrame) -> DataFrame:
    """Return the team summary rows, which hold the draft and objective data."""
    return staging.filter(is_team_row())


def player_rows(staging: DataFrame, required: str = "playername") -> DataFrame:
    """Return the player rows whose ``required`` column is not null."""
    return staging.filter(is_player_row(required))


def named_player_rows(staging: DataFrame) -> DataFrame:
    """Return the player rows with a non-empty ``playername``."""
    return player_rows(staging).filter(is_filled("playername"))


def filter_by_selection(
    rows: DataFrame, **selections: Sequence[str] | None
) -> DataFrame:
    """Keep rows that match the selected values for each column. Empty selections are ignored."""
    for name, values in selections.items():
        if values:
            rows = rows.filter(F.col(name).isin(*values))
    return rows


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
