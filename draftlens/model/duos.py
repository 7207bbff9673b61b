"""Synergy statistics for pairs of champions on the same team."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from draftlens.functions.numbers import percent, rounded_percent
from draftlens.operators.draft import explode_lineup_combinations, picks
from draftlens.operators.joins import broadcast_if_small, lookup_join
from draftlens.operators.rows import team_rows
from draftlens.schema import PICK_COLUMNS, STAGE_KEYS

DUO_COLUMNS = ("champ1", "champ2")
# Minimum sample size for a combination's win rate to be meaningful.
MIN_GAMES = 3

_SIDE_KEYS = ["gameid", "side"]


def fact_synergies_duo(staging: DataFrame, min_games: int = MIN_GAMES) -> DataFrame:
    """Compute game count, win rate and pick rate for each teammate pair, per league and split."""
    return build_synergy_table(
        count_teammate_pairs(team_rows(staging)), DUO_COLUMNS, min_games
    )


def build_synergy_table(
    partial_counts: DataFrame, champion_cols: Sequence[str], min_games: int
) -> DataFrame:
    """Sum ``games`` and ``wins`` per stage and combination, filter by ``min_games`` and add rates.

    The denominator of ``pick_rate_pct`` includes only combinations that reach ``min_games``.
    """
    stage_games = F.sum("games").over(Window.partitionBy(*STAGE_KEYS))
    return (
        partial_counts.groupBy(*STAGE_KEYS, *champion_cols)
        .agg(F.sum("games").alias("games"), F.sum("wins").alias("wins"))
        .filter(F.col("games") >= min_games)
        .withColumn("winrate_pct", rounded_percent("wins", "games"))
        .withColumn("pick_rate_pct", percent("games", stage_games))
    )


def count_teammate_pairs(teams: DataFrame) -> DataFrame:
    """Return partial ``games`` and ``wins`` counts for each pair of champions picked on the same side.

    Nearly every side has a single row, so its pairs are generated within the row, without a shuffle.
    For sides with multiple rows, picks are paired across all of those rows. These few duplicates
    are detected using only the key columns.
    """
    sides = teams.filter(
        F.col("gameid").isNotNull() & F.col("side").isNotNull()
    ).select(*_SIDE_KEYS, *STAGE_KEYS, "result", *PICK_COLUMNS)
    duplicate_keys = broadcast_if_small(
        sides.groupBy(*_SIDE_KEYS).count().filter(F.col("count") > 1)
    )
    unique, duplicates = (
        lookup_join(sides, duplicate_keys, _SIDE_KEYS, how)
        for how in ("left_anti", "left_semi")
    )
    return _count_pairs_within_rows(unique).union(_count_pairs_across_rows(duplicates))


def _count_pairs_within_rows(sides: DataFrame) -> DataFrame:
    # Do not deduplicate the lineup: a champion listed twice must be paired twice.
    lineup = F.sort_array(F.array_remove(F.array(*PICK_COLUMNS), ""))
    return (
        explode_lineup_combinations(sides.withColumn("lineup", lineup), 2)
        .filter("champ1 < champ2")
        .selectExpr(*STAGE_KEYS, *DUO_COLUMNS, "1L AS games", "bigint(result) AS wins")
    )


def _count_pairs_across_rows(sides: DataFrame) -> DataFrame:
    """Count pairs by multiplying per-champion counts, avoiding a self-join.

    Each side yields at most one row per stage and duo, regardless of its row count. Stage and
    result come from the first champion's row.
    """
    pick_counts = (
        picks(sides)
        .groupBy(*_SIDE_KEYS, *STAGE_KEYS, F.col("champion").alias("champ1"))
        .agg(F.count("*").alias("picks"), F.sum("result").alias("won"))
    )
    side_window = Window.partitionBy(*_SIDE_KEYS)
    picks_across_stages = F.sum("picks").over(
        side_window.orderBy("champ1").rangeBetween(0, 0)
    )
    partners = F.collect_set(
        F.struct(F.col("champ1").alias("champ2"), "partner_picks")
    ).over(side_window)
    return (
        pick_counts.withColumn("partner_picks", picks_across_stages)
        .select(*pick_counts.columns, partners.alias("partners"))
        .select("*", F.inline("partners"))
        .filter("champ1 < champ2")
        .selectExpr(
            *STAGE_KEYS,
            *DUO_COLUMNS,
            "picks * partner_picks AS games",
            "won * partner_picks AS wins"
        )
    )
