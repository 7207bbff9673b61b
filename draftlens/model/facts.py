"""Base fact tables. Each filters and projects staging, with no shuffle or deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.functions.numbers import game_minutes
from draftlens.operators.draft import bans, picks
from draftlens.operators.rows import player_rows, team_rows
from draftlens.schema import SLICE_KEYS

# Maps source export column names to the names used by the dashboard.
COLUMN_RENAMES = {
    "gamelength": "gamelength_sec",
    "teamkills": "team_kills",
    "teamdeaths": "team_deaths",
    "firstblood": "first_blood",
    "firstdragon": "first_dragon",
    "firstherald": "first_herald",
    "firstbaron": "first_baron",
    "damagetochampions": "damage_total",
    "damageshare": "damage_share",
    "visionscore": "vision_score",
    "goldat10": "gold_at10",
    "golddiffat10": "gold_diff10",
    "goldat15": "gold_at15",
    "xpat15": "xp_at15",
    "csat15": "cs_at15",
    "golddiffat15": "gold_diff15",
    "csdiffat15": "cs_diff15",
}

# Columns of the two per-game fact tables, in the order the dashboard expects.
PLAYER_FACT_COLUMNS = """
    gameid league split patch playoffs side position playername teamname champion
    result kills deaths assists kp_raw dpm damage_share vspm cspm damage_total
    gold_at15 xp_at15 cs_at15 gold_diff15 cs_diff15 gold_at10 gold_diff10
""".split()
TEAM_FACT_COLUMNS = """
    gameid league split patch playoffs side teamname result team_kills team_deaths
    first_dragon dragons first_baron barons first_herald heralds void_grubs towers first_blood
    vision_score gold_at15 gold_diff15 gamelength_sec gamelength_min
""".split()


def fact_player_game(staging: DataFrame) -> DataFrame:
    """Return each player's result, combat stats and early-game snapshots per game.

    ``kp_raw`` is the raw kill participation: kills plus assists.
    """
    return (
        player_rows(staging)
        .withColumn("kp_raw", F.try_add("kills", "assists"))
        .withColumnsRenamed(COLUMN_RENAMES)
        .select(*PLAYER_FACT_COLUMNS)
    )


def fact_team_game(staging: DataFrame, *extra: str) -> DataFrame:
    """Return the result, kills, objectives, vision, early gold and duration per game and side.

    Any ``extra`` staging columns are appended to the output.
    """
    return (
        team_rows(staging)
        .withColumn("gamelength_min", game_minutes("gamelength"))
        .withColumnsRenamed(COLUMN_RENAMES)
        .select(*TEAM_FACT_COLUMNS, *extra)
    )


def fact_draft_pick(staging: DataFrame) -> DataFrame:
    """Return one row per pick, with the side's result. Empty slots leave gaps in ``pick_order``."""
    return picks(team_rows(staging)).select(
        "gameid",
        *SLICE_KEYS,
        "side",
        "teamname",
        "result",
        F.col("slot").alias("pick_order"),
        "champion"
    )


def fact_draft_ban(staging: DataFrame) -> DataFrame:
    """Return one row per ban, ignoring the duplicate bans on player rows."""
    return bans(team_rows(staging)).select(
        "gameid",
        *SLICE_KEYS,
        "side",
        "teamname",
        F.col("slot").alias("ban_order"),
        "champion"
    )
