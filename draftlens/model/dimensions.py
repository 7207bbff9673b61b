"""Dimension tables for games, leagues, dates and champions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftlens.functions.dates import calendar_attributes, game_day
from draftlens.functions.lookups import league_region, role_order
from draftlens.functions.numbers import game_minutes
from draftlens.operators.ranking import first_per_group
from draftlens.operators.rows import player_rows, team_rows


def game_attributes() -> list[Column | str]:
    """Return the game-level columns of a team row. Their values should match for both sides."""
    return [
        "league",
        "year",
        "split",
        "playoffs",
        game_day().alias("date"),
        F.col("game").alias("game_num"),
        "patch",
        F.col("gamelength").alias("gamelength_sec"),
    ]


def dim_game(staging: DataFrame) -> DataFrame:
    """Build the game dimension with each game's competition, date, patch and duration.

    A game with conflicting team rows keeps one row per version, which the cardinality checks detect.
    """
    games = team_rows(staging).select("gameid", *game_attributes()).distinct()
    return games.withColumn("gamelength_min", game_minutes("gamelength_sec"))


def distinct_league_dates(staging: DataFrame) -> DataFrame:
    """Return distinct league, date and patch rows, a compact source for the league and date dimensions."""
    return staging.select(
        "league", F.substring("date", 1, 10).alias("date"), "patch"
    ).distinct()


def dim_league(staging: DataFrame) -> DataFrame:
    """Build the league dimension: each distinct league, including null, with its region."""
    return (
        staging.select("league")
        .distinct()
        .withColumn("region", league_region("league"))
    )


def dim_date(staging: DataFrame) -> DataFrame:
    """Build the date dimension: calendar attributes and the minimum patch label for each game date.

    Unparseable dates collapse into a single all-null row.
    """
    dated_rows = staging.filter(F.col("date").isNotNull())
    date_patches = dated_rows.select(
        F.substring("date", 1, 10).alias("day_text"), "patch"
    ).distinct()
    dates = first_per_group(
        date_patches.withColumn("date", game_day("day_text")),
        ["date"],
        [F.asc_nulls_last("patch")],
    )
    patch = F.when(F.col("date").isNotNull(), F.col("patch"))
    return dates.select("date", *calendar_attributes("date"), patch.alias("patch"))


def role_counts(staging: DataFrame, *keys: str) -> DataFrame:
    """Count how often each champion was ``played`` in each position, grouped by ``keys``."""
    return (
        player_rows(staging, required="champion")
        .groupBy(*keys, "champion", "position")
        .agg(F.count("*").alias("played"))
    )


def primary_roles(counts: DataFrame) -> DataFrame:
    """Select each champion's most played position as ``primary_role``, breaking ties lexicographically."""
    top_positions = first_per_group(
        counts, ["champion"], [F.desc("played"), "position"]
    )
    return top_positions.select("champion", F.col("position").alias("primary_role"))


def get_primary_roles(staging: DataFrame) -> DataFrame:
    """Return ``champion`` and ``primary_role`` for every champion played at least once."""
    return primary_roles(role_counts(staging))


def dim_champion(staging: DataFrame) -> DataFrame:
    """Build the champion dimension with primary roles, excluding champions seen only in picks or bans."""
    return build_champion_dimension(get_primary_roles(staging))


def build_champion_dimension(roles: DataFrame) -> DataFrame:
    """Build the champion dimension from the output of ``get_primary_roles``."""
    return roles.select(
        F.col("champion").alias("champion_name"),
        "primary_role",
        role_order("primary_role").alias("role_order"),
    )
