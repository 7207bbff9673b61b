"""Champion meta analyses: picks, bans and win rates.

Presence is picks plus bans per 100 games. Game totals always come from the team rows, never
from a sum over champions. A pick with a null result counts as a pick but not as a win.
"""

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from draftlens.functions.lookups import role_order
from draftlens.functions.match import has_outcome, is_filled, is_win
from draftlens.functions.numbers import Z_SCORE_95, percent, wilson_bound
from draftlens.model.champion_stats import compute_slice_rates
from draftlens.model.dimensions import get_primary_roles
from draftlens.operators.distinct import (
    deduplicate_matches,
    count_games_in_overlapping_groups,
)
from draftlens.operators.draft import (
    appearances,
    draft_counts,
    game_counts,
    pick_counts,
    sum_draft_counts,
)
from draftlens.operators.joins import lookup_join
from draftlens.operators.ranking import top_k, top_k_per_group
from draftlens.operators.rows import player_rows, team_rows
from draftlens.schema import PICK_COLUMNS, ROLES, SIDES, SLICE_KEYS

# Maps each slice column to the flag that marks it as rolled up.
ROLLUP_FLAG_COLUMNS = {
    "league": "all_leagues",
    "split": "all_splits",
    "patch": "all_patches",
}
ROLLUP_KEY = (*ROLLUP_FLAG_COLUMNS.values(), *SLICE_KEYS)


def with_rates(counts: DataFrame) -> DataFrame:
    """Add unrounded ``presence_pct`` and ``winrate_pct`` to draft counts that include ``total_games``."""
    presence = percent(appearances(), "total_games")
    return counts.withColumns(
        {"presence_pct": presence, "winrate_pct": percent("wins", "picks")}
    )


def in_every_rollup(rows: DataFrame) -> DataFrame:
    """Expand each row into all eight grouping sets of league, split and patch."""
    flags = [
        F.lit(flag)
        for combination in product([False, True], repeat=len(SLICE_KEYS))
        for flag in combination
    ]
    grouping_sets = F.stack(F.lit(2 ** len(SLICE_KEYS)), *flags).alias(
        *ROLLUP_FLAG_COLUMNS.values()
    )
    masked_keys = {
        name: F.when(~F.col(flag), F.col(name))
        for name, flag in ROLLUP_FLAG_COLUMNS.items()
    }
    return rows.select("*", grouping_sets).withColumns(masked_keys)


def meta_overview(staging: DataFrame) -> DataFrame:
    """Compute picks, bans, presence and win rate per champion, including those that were only banned."""
    teams = team_rows(staging)
    return with_rates(
        draft_counts(teams).withColumn("total_games", game_counts(teams).scalar())
    )


def meta_cube(staging: DataFrame) -> DataFrame:
    """Compute champion presence for every grouping set of league, split and patch.

    Rollups use the finest-grained counts rather than raw rows. A game that spans two finer groups
    counts once in the coarser one. The flags distinguish rolled-up columns from actual nulls.
    """
    teams = team_rows(staging)
    counts = sum_draft_counts(
        in_every_rollup(draft_counts(teams, *SLICE_KEYS)), *ROLLUP_KEY
    )
    games = count_games_in_overlapping_groups(
        teams, SLICE_KEYS, in_every_rollup, ROLLUP_KEY
    )
    cube = lookup_join(counts, games, ROLLUP_KEY, "left").fillna({"total_games": 0})
    return with_rates(cube).drop("winrate_pct")


def top_champions_by_winrate(
    staging: DataFrame, k: int = 10, min_picks: int = 10
) -> DataFrame:
    """Return the top ``k`` champions by win rate among those with at least ``min_picks`` picks."""
    winrates = (
        pick_counts(team_rows(staging))
        .filter(F.col("picks") >= min_picks)
        .withColumn("winrate_pct", percent("wins", "picks"))
    )
    return top_k(winrates, [F.desc("winrate_pct"), "champion"], k)


def top_champions_by_games(staging: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` champions by pick count."""
    return top_k(pick_counts(team_rows(staging)), [F.desc("picks"), "champion"], k)


def champions_per_patch(staging: DataFrame) -> DataFrame:
    """Count the distinct champions picked, banned, or either on each patch."""
    teams = team_rows(staging)
    champion_counts = (
        draft_counts(teams, "patch")
        .groupBy("patch")
        .agg(
            F.count_if(F.col("picks") > 0).alias("picked_champions"),
            F.count_if(F.col("bans") > 0).alias("banned_champions"),
            F.count("*").alias("present_champions"),
        )
    )
    patch_games = game_counts(teams, "patch").withColumnRenamed("total_games", "games")
    return lookup_join(patch_games, champion_counts, ["patch"], "left").fillna(0)


def role_explorer(staging: DataFrame) -> DataFrame:
    """Compute each picked champion's pick rate and win rate, ranked by picks within its primary role."""
    teams = team_rows(staging)
    rank_window = Window.partitionBy("primary_role").orderBy(F.desc("picks"))
    return (
        pick_counts(teams)
        .join(get_primary_roles(staging), "champion", "left")
        .select(
            "primary_role",
            role_order("primary_role").alias("role_order"),
            "champion",
            "picks",
            "wins",
            percent("picks", game_counts(teams).scalar()).alias("pick_rate_pct"),
            percent("wins", "picks").alias("winrate_pct"),
            F.rank().over(rank_window).alias("role_rank"),
        )
    )


def champion_tier_list(staging: DataFrame) -> DataFrame:
    """Rank champions within each patch and role by the Wilson lower bound of their win rate.

    Raw win rate would rank a champion with a single winning pick first. ``proven_winrate_pct`` is the
    lower bound of the 95% confidence interval, which penalizes small samples. Duplicate rows count once.
    """
    teams = deduplicate_matches(
        team_rows(staging).filter(has_outcome()), "patch", "result", *PICK_COLUMNS
    )
    roles = get_primary_roles(
        deduplicate_matches(player_rows(staging, "champion"), "champion", "position")
    )
    counts = pick_counts(teams, "patch")
    lower_bound = F.round(wilson_bound("wins", "picks", -Z_SCORE_95), 2)
    rank_window = Window.partitionBy("patch", "primary_role").orderBy(
        F.desc("proven_winrate_pct")
    )
    return (
        counts.join(roles, "champion", "left")
        .select(
            "patch",
            "primary_role",
            "champion",
            "picks",
            "wins",
            lower_bound.alias("proven_winrate_pct"),
        )
        .withColumn("place", F.rank().over(rank_window))
    )


def flex_picks(staging: DataFrame) -> DataFrame:
    """Compute game share and win rate for champions played outside their primary role.

    The champion dimension stores only one role per champion, so it omits these secondary roles.
    """
    champion_window = Window.partitionBy("champion")
    primary_role = F.first("position").over(
        champion_window.orderBy(F.desc("games"), "position")
    )
    return (
        player_rows(staging, required="champion")
        .filter(is_filled("champion"))
        .groupBy("champion", "position")
        .agg(F.count("*").alias("games"), F.count_if(is_win()).alias("wins"))
        .select(
            "champion",
            primary_role.alias("primary_role"),
            "position",
            "games",
            percent("games", F.sum("games").over(champion_window)).alias("share_pct"),
            percent("wins", "games").alias("winrate_pct"),
        )
        .filter(
            (F.col("position") != F.col("primary_role"))
            & F.col("position").isin(*ROLES)
        )
    )


def champion_pick_share(staging: DataFrame) -> DataFrame:
    """Compute each champion's share of picks per slice. Shares sum to 100 within a slice."""
    return (
        pick_counts(team_rows(staging), *SLICE_KEYS)
        .drop("wins")
        .withColumn("slice_picks", F.sum("picks").over(Window.partitionBy(*SLICE_KEYS)))
        .withColumn("pick_share_pct", percent("picks", "slice_picks"))
    )


def slice_presence_leaders(staging: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` champions by presence for each slice with a known league, split and patch."""
    rates = compute_slice_rates(team_rows(staging)).filter(
        F.col("presence_pct").isNotNull()
    )
    leaders = top_k_per_group(
        rates, SLICE_KEYS, [F.desc("presence_pct"), "champion"], k
    )
    return leaders.select(
        *SLICE_KEYS, "place", "champion", "picks", "bans", "presence_pct", "winrate_pct"
    )


def draft_slot_value(staging: DataFrame) -> DataFrame:
    """Compute each champion's picks, bans and win rate by side and draft slot.

    ``slot_share_pct`` is the percentage of the champion's picks on that side made in that slot.
    """
    teams = team_rows(staging).filter(F.col("side").isin(*SIDES))
    side_picks = F.sum("picks").over(Window.partitionBy("side", "champion"))
    return draft_counts(teams, "side", "slot").withColumns(
        {
            "winrate_pct": percent("wins", "picks"),
            "slot_share_pct": percent("picks", side_picks),
        }
    )
