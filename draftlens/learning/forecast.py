"""Forecast champion draft presence on each league's latest patch."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from draftlens.functions.dates import is_numbered_patch, patch_sort_key
from draftlens.functions.numbers import percent
from draftlens.operators.draft import draft_actions, game_counts
from draftlens.operators.rows import team_rows
from draftlens.sources.scratch import materialize

# Prior weight, in games, for shrinking a patch's presence rate toward the season rate.
_PRIOR_GAMES = 50
# Pseudocount added to observed and expected appearances to shrink the league factor toward 1.
_PRIOR_APPEARANCES = 20


def next_patch_presence_forecast(staging: DataFrame) -> DataFrame:
    """Forecast presence on each league's latest patch, alongside the previous and actual values.

    A single league's previous patch is a small sample, so the forecast is the champion's presence on
    that patch across all leagues, multiplied by a league factor: the ratio of its observed appearances
    to those expected from the cross-league rates. Each league's latest patch is held out of all forecasts.
    """
    has_keys = F.col("league").isNotNull() & F.col("gameid").isNotNull()
    teams = team_rows(staging).filter(has_keys & is_numbered_patch())
    recency_window = Window.partitionBy("league").orderBy(patch_sort_key().desc())
    age = F.col("age")
    periods = materialize(
        game_counts(teams, "league", "patch").withColumn(
            "age", F.row_number().over(recency_window) - 1
        )
    )
    presence = materialize(
        draft_actions(teams)
        .groupBy("league", "patch", "champion")
        .agg(F.count("*").alias("seen"))
        .join(periods, ["league", "patch"])
        .withColumn("presence", percent("seen", "total_games"))
    )
    past_periods = periods.filter(age > 0)
    past_presence = presence.filter(age > 0)

    group_keys = ["league", "champion"]
    season_counts = past_presence.groupBy("champion").agg(
        F.sum("seen").alias("season_seen")
    )
    patch_counts = past_presence.groupBy("patch", "champion").agg(
        F.sum("seen").alias("patch_seen")
    )
    patch_games = F.sum("total_games").over(Window.partitionBy("patch"))
    season_rate = F.col("season_seen") / past_periods.agg(F.sum("total_games")).scalar()
    patch_rate = (F.zeroifnull("patch_seen") + _PRIOR_GAMES * season_rate) / (
        F.col("patch_games") + _PRIOR_GAMES
    )
    targets = (
        presence.groupBy(*group_keys)
        .agg(
            F.max(F.when(age == 1, F.col("presence"))).alias("previous_pct"),
            F.max(F.when(age == 0, F.col("presence")).otherwise(0)).alias("actual_pct"),
            F.sum(F.when(age > 0, F.col("seen"))).alias("league_seen"),
        )
        .filter(F.col("previous_pct").isNotNull())
    )
    expected_count = F.sum(F.col("rate") * F.col("total_games"))
    league_factor = (F.col("league_seen") + _PRIOR_APPEARANCES) / (
        expected_count + _PRIOR_APPEARANCES
    )
    return (
        targets.join(past_periods.withColumn("patch_games", patch_games), "league")
        .join(season_counts, "champion")
        .join(patch_counts, ["patch", "champion"], "left")
        .withColumn("rate", patch_rate)
        .groupBy(*targets.columns)
        .agg(
            (100 * F.max(F.when(age == 1, F.col("rate"))) * league_factor).alias(
                "forecast_pct"
            )
        )
        .join(periods.filter(age == 0), "league")
        .select(*group_keys, "patch", "previous_pct", "actual_pct", "forecast_pct")
    )
