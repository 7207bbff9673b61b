"""Deduplication and distinct counts that minimize shuffle size."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from draftlens.schema import MATCH_COLUMNS

FINGERPRINT_COLUMNS = ("fingerprint_high", "fingerprint_low")


def fingerprint() -> list[Column]:
    """Return the two halves of a 128-bit hash of all 53 columns of a match row.

    Shuffling the hash instead of the columns a job does not need reduces a row from about 700 bytes
    to 16. Spark's hash skips nulls, so a null bitmask is hashed along with the values.
    """
    columns_sql = ", ".join(f"`{name}`" for name in MATCH_COLUMNS)
    null_mask = " | ".join(
        f"IF(`{name}` IS NULL, {1 << bit}L, 0L)"
        for bit, name in enumerate(MATCH_COLUMNS)
    )
    return [
        F.expr(f"xxhash64('{name}', {null_mask}, {columns_sql})").alias(name)
        for name in FINGERPRINT_COLUMNS
    ]


def deduplicate_matches(matches: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate match rows on *all* match columns and return only ``columns``."""
    return (
        matches.select(*columns, *fingerprint()).distinct().drop(*FINGERPRINT_COLUMNS)
    )


def count_games_in_overlapping_groups(
    teams: DataFrame,
    cell_keys: Sequence[str],
    assign_groups: Callable[[DataFrame], DataFrame],
    group_keys: Sequence[str],
) -> DataFrame:
    """Return the exact ``total_games`` per group, where groups are overlapping unions of cells.

    A cell is one combination of ``cell_keys`` values. ``assign_groups`` replicates a row for each
    group its cell belongs to, such as saved selections, roll-ups or trailing windows. Nearly all
    games fall in a single cell and are pre-aggregated before replication. Only games that span
    cells keep their id, so they count once per group. As a result, shuffle size does not grow with
    the number of groups.
    """
    game_cells = (
        teams.filter(F.col("gameid").isNotNull())
        .select("gameid", *cell_keys)
        .distinct()
    )
    spans_multiple_cells = F.count("*").over(Window.partitionBy("gameid")) > 1
    cell_counts = (
        game_cells.withColumn(
            "straddler", F.when(spans_multiple_cells, F.col("gameid"))
        )
        .groupBy(*cell_keys, "straddler")
        .agg(F.count("*").alias("games"))
    )
    distinct_game_count = F.when(F.col("straddler").isNull(), F.sum("games")).otherwise(
        1
    )
    return (
        assign_groups(cell_counts)
        .groupBy(*group_keys, "straddler")
        .agg(distinct_game_count.alias("games"))
        .groupBy(*group_keys)
        .agg(F.sum("games").alias("total_games"))
    )
