"""Approximate aggregations using mergeable sketches, which avoid shuffling raw rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from draftlens.functions.dates import game_day
from draftlens.functions.match import lineup
from draftlens.functions.numbers import is_finite
from draftlens.operators.rows import (
    named_player_rows,
    player_rows,
    team_rows,
    union_all,
)
from draftlens.schema import LINEUP_SIZE

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000

PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
BENCHMARK_METRICS = ("dpm", "cspm", "vspm", "golddiffat15")


def _distinct_sketch(value: Column, condition: Column) -> Column:
    # Hash first to support arrays, as well as empty strings, which the sketch would otherwise skip.
    return F.hll_sketch_agg(F.when(condition, F.xxhash64(value)), _HLL_LG_CONFIG_K)


def draft_diversity(staging: DataFrame) -> DataFrame:
    """Estimate the number of distinct games and complete lineups per patch and for the whole season."""
    game_id = F.col("gameid")
    lineup_col = F.col("lineup")
    patch_sketches = (
        team_rows(staging)
        .withColumn("lineup", lineup())
        .groupBy("patch")
        .agg(
            F.lit(False).alias("all_patches"),
            F.count("*").alias("team_rows"),
            _distinct_sketch(game_id, game_id.isNotNull()).alias("games"),
            _distinct_sketch(lineup_col, F.size(lineup_col) == LINEUP_SIZE).alias(
                "lineups"
            ),
        )
    )
    sketch_cols = ("games", "lineups")
    season_sketches = patch_sketches.agg(
        F.lit(True).alias("all_patches"),
        F.coalesce(F.sum("team_rows"), F.lit(0)).alias("team_rows"),
        *(F.hll_union_agg(name).alias(name) for name in sketch_cols),
    )
    estimates = [F.hll_sketch_estimate(name).alias(name) for name in sketch_cols]
    return union_all([patch_sketches, season_sketches]).select(
        "all_patches", "patch", "team_rows", *estimates
    )


def active_players(staging: DataFrame) -> DataFrame:
    """Estimate distinct active players per league, daily and over a trailing 28-day window."""
    daily_sketches = (
        named_player_rows(staging)
        .groupBy("league", game_day().alias("date"))
        .agg(F.hll_sketch_agg("playername", _HLL_LG_CONFIG_K).alias("players"))
        .filter(F.col("date").isNotNull())
    )
    window_28d = (
        Window.partitionBy("league").orderBy(F.unix_date("date")).rangeBetween(-27, 0)
    )
    return daily_sketches.select(
        "league",
        "date",
        F.hll_sketch_estimate("players").alias("players_today"),
        F.hll_sketch_estimate(F.hll_union_agg("players").over(window_28d)).alias(
            "players_28d"
        ),
    )


def player_percentiles(staging: DataFrame) -> DataFrame:
    """Compute approximate percentiles of each benchmark metric's finite values per patch and position."""

    def summarize_metric(metric: str) -> Column:
        value = F.when(is_finite(metric), F.col(metric))
        percentiles = F.percentile_approx(
            value, list(PERCENTILES.values()), _PERCENTILE_ACCURACY
        )
        return F.struct(
            F.lit(metric).alias("metric"),
            F.count(value).alias("value_count"),
            percentiles.alias("levels"),
        )

    return (
        player_rows(staging)
        .groupBy("patch", "position")
        .agg(F.array(*map(summarize_metric, BENCHMARK_METRICS)).alias("summaries"))
        .select("patch", "position", F.inline("summaries"))
        .filter(F.col("value_count") > 0)
        .withColumns(
            {name: F.col("levels")[index] for index, name in enumerate(PERCENTILES)}
        )
        .drop("levels")
    )
