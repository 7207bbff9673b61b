"""Referential integrity: fact table foreign keys with no matching dimension row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.model.star import Model
from draftlens.operators.rows import union_all

# Fact table -> (foreign key column, referenced dimension, dimension key).
FOREIGN_KEYS = {
    "fact_draft_pick": ("champion", "dim_champion", "champion_name"),
    "fact_draft_ban": ("champion", "dim_champion", "champion_name"),
    "fact_player_game": ("gameid", "dim_game", "gameid"),
}


def find_orphan_keys(model: Model, fact_table: str) -> DataFrame:
    """Return each ``missing_key`` in a fact table with its ``fact_rows`` count. Null keys never match.

    Both sides are reduced to one row per key before the anti join, so hot keys do not cause skew.
    """
    foreign_key, dimension, dimension_key = FOREIGN_KEYS[fact_table]
    facts_by_key = model[fact_table].groupBy(F.col(foreign_key).alias("missing_key"))
    valid_keys = (
        model[dimension].select(F.col(dimension_key).alias("missing_key")).distinct()
    )
    return facts_by_key.agg(F.count("*").alias("fact_rows")).join(
        valid_keys, "missing_key", "left_anti"
    )


def orphan_keys(model: Model) -> DataFrame:
    """Return the orphaned values of all foreign keys, labelled by ``fact_table``."""
    return union_all(
        find_orphan_keys(model, name).select(F.lit(name).alias("fact_table"), "*")
        for name in FOREIGN_KEYS
    )
