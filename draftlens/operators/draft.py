"""Unpivot and aggregate the ten draft columns of team rows.

Each row expands by a fixed factor within the scan stage, and only partial counts are shuffled.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftlens.functions.match import is_win, lineup
from draftlens.schema import BAN_COLUMNS, LINEUP_SIZE, PICK_COLUMNS


def unpivot_slots(teams: DataFrame, slot_columns: Sequence[str]) -> DataFrame:
    """Unpivot non-empty slot columns into rows of ``slot`` (1-based) and ``champion``."""
    explode_sql = f"posexplode(array({', '.join(slot_columns)})) AS (slot, champion)"
    return (
        teams.drop("champion")
        .selectExpr("*", explode_sql)
        .filter("champion != ''")
        .withColumn("slot", F.col("slot") + 1)
    )


def picks(teams: DataFrame) -> DataFrame:
    """Return one row per pick."""
    return unpivot_slots(teams, PICK_COLUMNS)


def bans(teams: DataFrame) -> DataFrame:
    """Return one row per ban."""
    return unpivot_slots(teams, BAN_COLUMNS)


def draft_actions(teams: DataFrame) -> DataFrame:
    """Return one row per pick or ban, with an ``is_pick`` flag."""
    slot = F.col("slot")
    return unpivot_slots(teams, PICK_COLUMNS + BAN_COLUMNS).withColumns(
        {"is_pick": slot <= LINEUP_SIZE, "slot": (slot - 1) % LINEUP_SIZE + 1}
    )


def pick_counts(teams: DataFrame, *keys: str) -> DataFrame:
    """Count ``picks`` and ``wins`` per key and picked champion."""
    return (
        picks(teams)
        .groupBy(*keys, "champion")
        .agg(F.count("*").alias("picks"), F.count_if(is_win()).alias("wins"))
    )


def draft_counts(teams: DataFrame, *keys: str) -> DataFrame:
    """Count ``picks``, ``bans`` and ``wins`` per key and picked or banned champion."""
    is_pick = F.col("is_pick")
    return (
        draft_actions(teams)
        .groupBy(*keys, "champion")
        .agg(
            F.count_if(is_pick).alias("picks"),
            F.count_if(~is_pick).alias("bans"),
            F.count_if(is_pick & is_win()).alias("wins"),
        )
    )


def sum_draft_counts(counts: DataFrame, *keys: str) -> DataFrame:
    """Roll up finer-grained ``picks``, ``bans`` and ``wins`` by key and champion."""
    sum_exprs = [F.sum(name).alias(name) for name in ("picks", "bans", "wins")]
    return counts.groupBy(*keys, "champion").agg(*sum_exprs)


def appearances() -> Column:
    """Return a champion's picks plus bans. Presence is this count per hundred games."""
    return F.col("picks") + F.col("bans")


def game_counts(teams: DataFrame, *keys: str) -> DataFrame:
    """Count ``total_games`` per key, with or without draft data. Exact, as it is a rate denominator."""
    return teams.groupBy(*keys).agg(F.count_distinct("gameid").alias("total_games"))


def lineups(teams: DataFrame) -> DataFrame:
    """Return team rows with at least one pick, adding their sorted distinct picks as ``lineup``."""
    return teams.filter(F.greatest(*PICK_COLUMNS) != "").withColumn("lineup", lineup())


def member_columns(size: int) -> list[str]:
    """Return the column names ``champ1`` to ``champ<size>``."""
    return [f"champ{index}" for index in range(1, size + 1)]


def explode_lineup_combinations(df: DataFrame, size: int) -> DataFrame:
    """Explode each ``lineup`` into one row per combination of ``size`` champions (at most ten)."""
    columns = member_columns(size)
    index_combinations = list(combinations(range(LINEUP_SIZE), size))
    stack_args = ", ".join(
        f"get(lineup, {index})" for indices in index_combinations for index in indices
    )
    exploded_df = df.selectExpr(
        "*", f"stack({len(index_combinations)}, {stack_args}) AS ({', '.join(columns)})"
    )
    return exploded_df.filter(F.col(columns[-1]).isNotNull())
