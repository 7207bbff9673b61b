"""Query entry points that run each analysis directly on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from draftlens.analysis import (
    estimates,
    gameplay,
    meta,
    players,
    selections,
    synergy,
    teams,
    trends,
)
from draftlens.model.duos import fact_synergies_duo
from draftlens.sources.tables import read_selections, read_staging


def meta_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the season overview: picks, bans, presence and win rate per champion."""
    return meta.meta_overview(read_staging(spark, data_dir))


def meta_overview_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the champion overview for each saved dashboard selection."""
    saved_selections = read_selections(spark, data_dir)
    return selections.meta_overview_by_filter(
        read_staging(spark, data_dir), saved_selections
    )


def meta_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return champion presence for every grouping set of league, split and patch."""
    return meta.meta_cube(read_staging(spark, data_dir))


def top_champions_by_winrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten champions by win rate among those with at least ten picks."""
    return meta.top_champions_by_winrate(read_staging(spark, data_dir))


def top_champions_by_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten champions by pick count."""
    return meta.top_champions_by_games(read_staging(spark, data_dir))


def champions_per_patch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct champions drafted on each patch."""
    return meta.champions_per_patch(read_staging(spark, data_dir))


def role_explorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pick rate and win rate of the champions in each role."""
    return meta.role_explorer(read_staging(spark, data_dir))


def champion_tier_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank champions per patch and role by the win rate's Wilson lower bound, which penalizes small samples."""
    return meta.champion_tier_list(read_staging(spark, data_dir))


def flex_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the champions that are also played outside their primary role."""
    return meta.flex_picks(read_staging(spark, data_dir))


def champion_pick_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each champion's share of picks per league, split and patch."""
    return meta.champion_pick_share(read_staging(spark, data_dir))


def slice_presence_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five champions by presence in each league, split and patch."""
    return meta.slice_presence_leaders(read_staging(spark, data_dir))


def draft_slot_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each champion's picks, bans and win rate by side and draft slot."""
    return meta.draft_slot_value(read_staging(spark, data_dir))


def meta_by_patch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each champion's presence and win rate by patch."""
    return trends.meta_by_patch(read_staging(spark, data_dir))


def patch_meta_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patch's shift in pick distribution and the champions that rose and fell the most."""
    return trends.patch_meta_shift(read_staging(spark, data_dir))


def patch_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates played and the adoption lag for each league and patch."""
    return trends.patch_calendar(read_staging(spark, data_dir))


def rolling_champion_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return champion presence over a rolling 14-day window."""
    return trends.rolling_champion_presence(read_staging(spark, data_dir))


def league_meta_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairwise similarity of leagues' picks on each patch."""
    return trends.league_meta_similarity(read_staging(spark, data_dir))


def top_duos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten champion duos by win rate."""
    return synergy.top_duos(fact_synergies_duo(read_staging(spark, data_dir)))


def best_duo_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duo with the highest win rate for each saved dashboard selection."""
    saved_selections = read_selections(spark, data_dir)
    return selections.best_duo_by_filter(
        read_staging(spark, data_dir), saved_selections
    )


def synergies_trio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the game count and win rate of each champion trio per league and split."""
    return synergy.synergies_trio(read_staging(spark, data_dir))


def duo_synergy_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lift in pick rate and win rate when two champions play together rather than apart."""
    return synergy.duo_synergy_lift(read_staging(spark, data_dir))


def frequent_champion_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of two to five champions for each patch."""
    return synergy.frequent_champion_sets(read_staging(spark, data_dir))


def approx_frequent_trios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trios that appear in at least 0.2% of the season's lineups."""
    return synergy.frequent_trios(read_staging(spark, data_dir))


def gold_diff_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each position's average 15-minute gold difference in wins and losses, and win rate when ahead."""
    return gameplay.gold_diff_by_position(read_staging(spark, data_dir))


def first_objective_winrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the win rate of the side that takes first blood, dragon, herald or baron."""
    return gameplay.first_objective_winrate(read_staging(spark, data_dir))


def early_game_by_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league's average gold lead at 15 minutes and win rate when ahead."""
    return gameplay.early_game_by_league(read_staging(spark, data_dir))


def gold_lead_win_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return win rate by gold lead at 15 minutes, in bins of 500 gold."""
    return gameplay.gold_lead_win_curve(read_staging(spark, data_dir))


def objective_count_winrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return win rate per patch by the number of dragons, barons, heralds, grubs or towers taken."""
    return gameplay.objective_count_winrate(read_staging(spark, data_dir))


def side_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Blue's win rate per patch and flag statistically significant side advantages."""
    return gameplay.side_advantage(read_staging(spark, data_dir))


def lane_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return head-to-head champion statistics for each position."""
    return gameplay.lane_matchups(read_staging(spark, data_dir))


def region_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize game length, kills and side advantage per region and month."""
    return gameplay.region_month_summary(read_staging(spark, data_dir))


def kill_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's kill participation per game."""
    return players.kill_participation(read_staging(spark, data_dir))


def player_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank players by KDA within each league, split and position."""
    return players.player_leaderboard(read_staging(spark, data_dir))


def player_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's team history as numbered stints with start and end dates."""
    return players.player_stints(read_staging(spark, data_dir))


def team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regular season standings, with head-to-head tiebreaks."""
    return teams.team_standings(read_staging(spark, data_dir))


def series_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score and winner of every best-of series."""
    return teams.series_results(read_staging(spark, data_dir))


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's recent form and streak as of each game."""
    return teams.team_form(read_staging(spark, data_dir))


def targeted_bans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each team's bans that target its opponent's recent picks."""
    return teams.targeted_bans(read_staging(spark, data_dir))


def approx_draft_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct games and lineups, per patch and overall."""
    return estimates.draft_diversity(read_staging(spark, data_dir))


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and 28-day active player counts per league."""
    return estimates.active_players(read_staging(spark, data_dir))


def approx_player_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of damage, creep score, vision and early gold per patch and position."""
    return estimates.player_percentiles(read_staging(spark, data_dir))
