"""Champion pick, ban and win statistics by league, split and patch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.functions.numbers import rounded_percent
from draftlens.model.dimensions import get_primary_roles
from draftlens.operators.draft import appearances, draft_actions, game_counts
from draftlens.operators.rows import team_rows
from draftlens.schema import SLICE_KEYS


def fact_champion_stats(staging: DataFrame) -> DataFrame:
    """Build pick, win and ban counts and rates, with one row per slice and picked champion.

    Pick rate, ban rate and presence are relative to the slice's game count. ``total_games`` is
    repeated on every row of a slice, so it must not be summed.
    """
    return with_primary_role(
        compute_slice_rates(team_rows(staging)), get_primary_roles(staging)
    )


def compute_slice_rates(teams: DataFrame) -> DataFrame:
    """Compute champion statistics without roles. Each slice depends only on its own team rows.

    Picks with a null league, split or patch match no slice. They keep their win rate, but have
    zero bans and nulls for the game total and per-game rates.
    """
    is_pick = F.col("is_pick")
    counts = (
        draft_actions(teams)
        .groupBy(*SLICE_KEYS, "champion")
        .agg(
            F.count_if(is_pick).alias("picks"),
            F.sum(F.when(is_pick, F.col("result"))).alias("wins"),
            F.count_if(~is_pick).alias("bans"),
        )
        .filter(F.col("picks") > 0)
    )
    in_known_slice = F.col("total_games").isNotNull()
    return (
        counts.join(game_counts(teams, *SLICE_KEYS), list(SLICE_KEYS), "left")
        .withColumn("bans", F.when(in_known_slice, F.col("bans")).otherwise(0))
        .select(
            *counts.columns,
            rounded_percent("picks", "total_games").alias("pick_rate_pct"),
            rounded_percent("bans", "total_games").alias("ban_rate_pct"),
            rounded_percent(appearances(), "total_games").alias("presence_pct"),
            rounded_percent("wins", "picks").alias("winrate_pct"),
            "total_games",
        )
    )


def with_primary_role(rates: DataFrame, roles: DataFrame) -> DataFrame:
    """Add ``primary_role`` after the ``champion`` column. It is null for champions never played."""
    key_cols = [*SLICE_KEYS, "champion"]
    metric_cols = [name for name in rates.columns if name not in key_cols]
    return rates.join(roles, "champion", "left").select(
        *key_cols, "primary_role", *metric_cols
    )
