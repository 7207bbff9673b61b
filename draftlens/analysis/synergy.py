"""Co-pick analysis for champion duos, trios and larger sets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftlens.functions.match import is_win
from draftlens.functions.numbers import percent
from draftlens.model.duos import DUO_COLUMNS, MIN_GAMES, build_synergy_table
from draftlens.operators.draft import (
    explode_lineup_combinations,
    lineups,
    member_columns,
)
from draftlens.operators.joins import broadcast_if_small
from draftlens.operators.ranking import top_k
from draftlens.operators.rows import team_rows, union_all
from draftlens.schema import LINEUP_SIZE

TRIO_COLUMNS = tuple(member_columns(3))


def aggregate_duos(duos: DataFrame, *keys: str) -> DataFrame:
    """Aggregate the duo fact table by ``keys`` and pair, and compute the pooled ``winrate_pct``."""
    return (
        duos.groupBy(*keys, *DUO_COLUMNS)
        .agg(
            F.sum("games").alias("games"),
            F.coalesce(F.sum("wins"), F.lit(0)).alias("wins"),
        )
        .withColumn("winrate_pct", percent("wins", "games"))
    )


def duo_sort_order() -> list[Column | str]:
    """Return the duo sort order: win rate and game count descending, then champion names."""
    return [F.desc("winrate_pct"), F.desc("games"), *DUO_COLUMNS]


def top_duos(duos: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` duos by win rate across all leagues and splits."""
    return top_k(aggregate_duos(duos), duo_sort_order(), k)


def synergies_trio(staging: DataFrame, min_games: int = MIN_GAMES) -> DataFrame:
    """Compute the duo fact table's metrics for every three-champion combination in a lineup."""
    trios = explode_lineup_combinations(lineups(team_rows(staging)), 3)
    occurrences = trios.withColumns({"games": F.lit(1), "wins": F.col("result")})
    return build_synergy_table(occurrences, TRIO_COLUMNS, min_games)


def _count_sets(subsets: DataFrame, size: int, *keys: str) -> DataFrame:
    return subsets.groupBy(*keys, *member_columns(size)).agg(
        F.count("*").alias("games"), F.count_if(is_win()).alias("wins")
    )


def count_champion_sets(lineups_df: DataFrame, size: int, *keys: str) -> DataFrame:
    """Count ``games`` and ``wins`` for each set of ``size`` champions, grouped by ``keys``."""
    return _count_sets(explode_lineup_combinations(lineups_df, size), size, *keys)


def duo_synergy_lift(staging: DataFrame, min_games: int = MIN_GAMES) -> DataFrame:
    """Compare each duo's win rates together and apart to separate synergy from individual strength.

    ``pick_lift`` is the ratio of observed co-picks to the number expected if picks were independent.
    """
    lineups_df = lineups(team_rows(staging))
    champion_counts = count_champion_sets(lineups_df, 1)
    duos = count_champion_sets(lineups_df, 2).filter(F.col("games") >= min_games)
    for member in DUO_COLUMNS:
        duos = duos.join(
            champion_counts.toDF(member, f"{member}_games", f"{member}_wins"), member
        )

    def winrate_without_partner(member: str) -> Column:
        wins, games = (
            F.col(f"{member}_{name}") - F.col(name) for name in ("wins", "games")
        )
        return percent(wins, games).alias(f"{member}_apart_pct")

    lift_numerator = (
        F.col("games").cast("double") * lineups_df.groupBy().count().scalar()
    )
    lift_denominator = F.col("champ1_games").cast("double") * F.col("champ2_games")
    return duos.select(
        *DUO_COLUMNS,
        "games",
        (lift_numerator / lift_denominator).alias("pick_lift"),
        percent("wins", "games").alias("winrate_pct"),
        *map(winrate_without_partner, DUO_COLUMNS),
    )


def frequent_trios(staging: DataFrame, support_denominator: int = 500) -> DataFrame:
    """Return the trios that appear in at least ``1 / support_denominator`` of the season's lineups.

    Counts are exact. An approximate sketch would not help, because the size of each task's partial
    aggregate is bounded by the champion roster, not by the row count.
    """
    lineups_df = lineups(team_rows(staging))
    return (
        count_champion_sets(lineups_df, 3)
        .select(
            *TRIO_COLUMNS,
            "games",
            lineups_df.groupBy().count().scalar().alias("lineups"),
        )
        .filter(F.col("games") * support_denominator >= F.col("lineups"))
    )


def frequent_champion_sets(
    staging: DataFrame, min_games: int = MIN_GAMES, support_denominator: int = 1000
) -> DataFrame:
    """Return the frequent sets of two to five champions for each patch.

    A set is frequent if it appears in at least ``min_games`` lineups and in at least
    ``1 / support_denominator`` of the patch's lineups.

    Sets of four and five are nearly all unique, so counting them all would shuffle several rows per
    lineup. Apriori-style pruning keeps only candidates whose first and last trios are frequent.
    """
    lineups_df = lineups(team_rows(staging).filter(F.col("patch").isNotNull()))
    lineups_per_patch = lineups_df.groupBy("patch").agg(F.count("*").alias("lineups"))

    def filter_frequent(counts: DataFrame) -> DataFrame:
        games = F.col("games")
        has_min_support = (games >= min_games) & (
            games * support_denominator >= F.col("lineups")
        )
        return counts.join(lineups_per_patch, "patch").filter(has_min_support)

    trios = broadcast_if_small(
        filter_frequent(count_champion_sets(lineups_df, 3, "patch"))
    )

    def count_pruned_sets(size: int) -> DataFrame:
        candidates = explode_lineup_combinations(lineups_df, size)
        members = member_columns(size)
        for trio in (members[:3], members[-3:]):
            frequent_keys = trios.select("patch", *TRIO_COLUMNS).toDF("patch", *trio)
            candidates = candidates.join(frequent_keys, ["patch", *trio], "left_semi")
        return _count_sets(candidates, size, "patch")

    other_counts = [
        count_champion_sets(lineups_df, 2, "patch"),
        *map(count_pruned_sets, range(4, LINEUP_SIZE + 1)),
    ]
    champions = F.array_compact(F.array(*member_columns(LINEUP_SIZE)))
    return union_all([trios, filter_frequent(union_all(other_counts))]).select(
        "patch",
        champions.alias("champions"),
        F.size(champions).alias("set_size"),
        "games",
        "wins",
        percent("games", "lineups").alias("support_pct"),
    )
