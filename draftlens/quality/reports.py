"""Summary reports for sanity-checking a build."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftlens.functions.match import is_filled, is_team_row
from draftlens.functions.numbers import rounded_percent
from draftlens.model.star import Model
from draftlens.operators.draft import game_counts
from draftlens.operators.ranking import top_k
from draftlens.operators.rows import union_all
from draftlens.schema import BAN_COLUMNS, PICK_COLUMNS


def top_champions_by_presence(stats: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` champions by unweighted mean presence over slices where they were picked."""
    # Integer tenths sum exactly, so summation order cannot affect the final rounding.
    presence_tenths = F.round(F.col("presence_pct") * 10).cast("long")
    champions = stats.groupBy("champion").agg(
        F.sum("picks").alias("picks"),
        F.sum("bans").alias("bans"),
        (F.round(F.avg(presence_tenths)) / 10).alias("avg_presence"),
        rounded_percent(F.sum("wins"), F.sum("picks")).alias("winrate"),
    )
    return top_k(champions, [F.desc_nulls_last("avg_presence"), "champion"], k)


def top_leagues_by_games(games: DataFrame, k: int = 8) -> DataFrame:
    """Return the top ``k`` leagues by row count in the game dimension."""
    leagues = games.groupBy("league").agg(F.count("*").alias("games"))
    return top_k(leagues, [F.desc("games"), F.asc_nulls_last("league")], k)


def game_total_audit(stats: DataFrame, teams: DataFrame) -> DataFrame:
    """Compare the sum of ``total_games`` with the distinct game count to show how much it overcounts."""
    totals = stats.agg(F.sum("total_games").alias("summed_total_games"))
    return totals.withColumn("distinct_games", game_counts(teams).scalar())


def profile_column_completeness(model: Model) -> DataFrame:
    """Return the ordinal position, data type, row count and null count of each column in each table."""
    return union_all(
        _profile_table_completeness(name, df) for name, df in model.items()
    )


def _profile_table_completeness(table_name: str, df: DataFrame) -> DataFrame:
    column_names, data_types = (F.lit(list(values)) for values in zip(*df.dtypes))
    counts = df.agg(
        F.count("*").alias("row_count"),
        F.array(*map(F.count, df.columns)).alias("filled"),
    )
    index = F.col("index")
    return counts.select(
        "row_count", F.posexplode("filled").alias("index", "values")
    ).select(
        F.lit(table_name).alias("table_name"),
        column_names[index].alias("column_name"),
        (index + 1).alias("ordinal"),
        data_types[index].alias("data_type"),
        "row_count",
        (F.col("row_count") - F.col("values")).alias("null_count"),
    )


def reconcile(tables: Model) -> DataFrame:
    """Reconcile ``staging`` row and draft slot counts with the four base fact tables, per league.

    Staged rows are team rows, player rows, rows with no position or rows with no player name, and
    each team row has five pick and five ban slots, filled or empty. Each count is computed from its
    own table, so mismatched totals indicate a stale or broken build.
    """

    def count_empty_slots(slots: Sequence[str]) -> Column:
        return F.when(
            is_team_row(), sum((~is_filled(slot)).cast("int") for slot in slots)
        )

    metrics = {
        "staged_rows": ("staging", F.lit(1)),
        "team_rows": ("fact_team_game", F.lit(1)),
        "player_rows": ("fact_player_game", F.lit(1)),
        "no_position": ("staging", F.isnull("position")),
        "no_playername": ("staging", ~is_team_row() & F.isnull("playername")),
        "picks": ("fact_draft_pick", F.lit(1)),
        "empty_picks": ("staging", count_empty_slots(PICK_COLUMNS)),
        "bans": ("fact_draft_ban", F.lit(1)),
        "empty_bans": ("staging", count_empty_slots(BAN_COLUMNS)),
    }
    columns_by_table = defaultdict(list)
    for name, (table, expr) in metrics.items():
        columns_by_table[table].append(expr.cast("int").alias(name))
    combined = union_all(
        tables[table].select("league", *columns)
        for table, columns in columns_by_table.items()
    )
    return combined.groupBy("league").agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in metrics)
    )
