"""Player similarity and champion recommendations based on champion pools."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.functions.match import is_filled
from draftlens.operators.distinct import deduplicate_matches
from draftlens.operators.joins import lookup_join
from draftlens.operators.neighbours import nearest_neighbours
from draftlens.operators.rows import named_player_rows
from draftlens.sources.scratch import materialize


def build_champion_pools(staging: DataFrame) -> DataFrame:
    """Return each player's sorted ``champions`` and the number of ``games`` played on each.

    Rows are counted before ``collect_list``, so array size is bounded by the number of champions.
    """
    player_picks = named_player_rows(staging).filter(is_filled("champion"))
    pool = F.sort_array(F.collect_list(F.struct("champion", "count")))
    return (
        deduplicate_matches(player_picks, "playername", "champion")
        .groupBy("playername", "champion")
        .count()
        .groupBy("playername")
        .agg(pool["champion"].alias("champions"), pool["count"].alias("games"))
    )


def similar_champion_pools(
    staging: DataFrame, num_neighbours: int = 3, min_games: int = 5
) -> DataFrame:
    """Find each player's nearest neighbours by cosine similarity of per-champion game counts."""
    total_games = F.aggregate("games", F.lit(0.0), lambda acc, games: acc + games)
    squared_norm = F.aggregate("games", F.lit(0.0), lambda acc, games: acc + games**2)
    vectors = (
        build_champion_pools(staging)
        .filter(total_games >= min_games)
        .withColumn("length", F.sqrt(squared_norm))
        .select(
            "playername",
            "champions",
            F.transform("games", lambda n: n / F.col("length")),
        )
        .toDF("id", "terms", "weights")
    )
    return nearest_neighbours(vectors, num_neighbours).withColumnRenamed(
        "id", "playername"
    )


def champion_recommendations(staging: DataFrame, suggestions: int = 5) -> DataFrame:
    """Return ranked recommendations of unplayed champions per player, based on regular-season games.

    Players are grouped by signature (most played) champion. Candidates are ranked by popularity within
    the group, then backfilled by global popularity. Rankings are computed once per signature, so each
    player needs only a single lookup.
    """
    signature = F.element_at(
        "champions", F.array_position("games", F.array_max("games")).cast("int")
    )
    regular_season = staging.filter(F.col("playoffs") == 0)
    pools = materialize(
        build_champion_pools(regular_season).withColumn("signature", signature)
    )
    pool_entries = pools.select("signature", F.explode("champions").alias("champion"))
    sorted_by_popularity = F.sort_array(
        F.collect_list(F.struct(-F.col("count"), "champion"))
    )
    ranking = sorted_by_popularity["champion"].alias("ranking")
    signature_rankings = (
        pool_entries.groupBy("signature", "champion")
        .count()
        .groupBy("signature")
        .agg(ranking)
    )
    global_ranking = pool_entries.groupBy("champion").count().agg(ranking)
    candidate_limit = F.size("champions") + suggestions
    candidates = [
        F.slice(ranked, 1, candidate_limit)
        for ranked in ("ranking", global_ranking.scalar())
    ]
    unplayed = F.array_except(F.concat(*candidates), "champions")
    return (
        lookup_join(pools, signature_rankings, ["signature"])
        .withColumn("offers", F.slice(unplayed, 1, suggestions))
        .select("playername", F.posexplode("offers").alias("place", "champion"))
        .withColumn("place", F.col("place") + 1)
    )
