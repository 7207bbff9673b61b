"""Meta trends across patches, days and leagues.

Each job first aggregates to per-champion counts, then runs its windows and self-joins on those
aggregates. Their size depends on the roster and the date range, not on the number of games.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from draftlens.analysis.meta import with_rates
from draftlens.functions.dates import game_day, is_numbered_patch, patch_sort_key
from draftlens.operators.distinct import count_games_in_overlapping_groups
from draftlens.operators.draft import (
    draft_counts,
    game_counts,
    pick_counts,
    sum_draft_counts,
)
from draftlens.operators.rows import team_rows, union_all


def meta_by_patch(staging: DataFrame) -> DataFrame:
    """Compute each champion's presence and win rate per patch, with changes since it last appeared."""
    teams = team_rows(staging).filter(is_numbered_patch())
    rates = with_rates(
        draft_counts(teams, "patch").join(game_counts(teams, "patch"), "patch")
    )
    champion_window = Window.partitionBy("champion").orderBy(patch_sort_key())
    return rates.drop("wins", "total_games").withColumns(
        {
            "previous_patch": F.lag("patch").over(champion_window),
            "presence_change": F.col("presence_pct")
            - F.lag("presence_pct").over(champion_window),
            "winrate_change": F.col("winrate_pct")
            - F.lag("winrate_pct").over(champion_window),
        }
    )


def patch_meta_shift(staging: DataFrame) -> DataFrame:
    """Measure the change in pick shares between consecutive patches on a scale of 0 to 100.

    ``shift_pct`` is the total variation distance. Shares are compared as exact decimals over a
    common denominator, so equal changes tie exactly. Ties are broken by champion name, ascending.
    """
    counts = pick_counts(team_rows(staging).filter(is_numbered_patch()), "patch").drop(
        "wins"
    )
    # An unpartitioned window is safe: one row per numbered patch, and the pattern allows at most 111,000.
    patch_window = Window.orderBy(patch_sort_key())
    patch_pairs = (
        counts.groupBy("patch")
        .agg(F.sum("picks").alias("total"))
        .withColumn("previous_patch", F.lag("patch").over(patch_window))
        .withColumn("previous_total", F.lag("total").over(patch_window))
        .filter(F.col("previous_patch").isNotNull())
    )
    previous_counts = counts.toDF("previous_patch", "champion", "previous_picks")
    current_picks, previous_picks = (
        F.sum(name).cast("decimal(18,0)") for name in ("picks", "previous_picks")
    )
    scaled_share_change = current_picks * F.col(
        "previous_total"
    ) - previous_picks * F.col("total")
    changes = (
        union_all(
            [
                patch_pairs.join(counts, "patch"),
                patch_pairs.join(previous_counts, "previous_patch"),
            ]
        )
        .fillna(0)
        .groupBy(*patch_pairs.columns, "champion")
        .agg(scaled_share_change.alias("gain"), (previous_picks == 0).alias("is_new"))
    )
    l1_distance = (
        F.sum(F.abs("gain")).cast("double") / F.col("total") / F.col("previous_total")
    )
    return (
        changes.groupBy(*patch_pairs.columns)
        .agg(
            (50 * l1_distance).alias("shift_pct"),
            F.min_by("champion", F.struct(-F.col("gain"), "champion")).alias(
                "top_riser"
            ),
            F.min_by("champion", F.struct("gain", "champion")).alias("top_faller"),
            F.count_if("is_new").alias("new_champions"),
        )
        .drop("total", "previous_total")
    )


def patch_calendar(staging: DataFrame) -> DataFrame:
    """Return each league's date range per patch and its lag in days behind the earliest league.

    Leagues adopt patches on different days, which the date dimension cannot represent because it
    stores a single patch per day.
    """
    patch_start_day = F.min("first_day").over(Window.partitionBy("patch"))
    return (
        team_rows(staging)
        .withColumn("day", game_day())
        .dropna(subset=["league", "patch", "day"])
        .groupBy("league", "patch")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count_distinct("gameid").alias("games"),
        )
        .withColumn("days_behind", F.datediff("first_day", patch_start_day))
    )


def rolling_champion_presence(staging: DataFrame, window_days: int = 14) -> DataFrame:
    """Compute champion presence over the ``window_days`` calendar days ending on each game day."""
    teams = (
        team_rows(staging)
        .withColumn("day", game_day())
        .filter(F.col("day").isNotNull() & F.col("gameid").isNotNull())
    )

    def explode_windows(daily: DataFrame) -> DataFrame:
        with_offsets = daily.withColumn(
            "age", F.explode(F.lit(list(range(window_days))))
        )
        return with_offsets.withColumn("date", F.date_add("day", "age"))

    counts = sum_draft_counts(explode_windows(draft_counts(teams, "day")), "date")
    games = count_games_in_overlapping_groups(teams, ["day"], explode_windows, ["date"])
    game_dates = teams.select(F.col("day").alias("date")).distinct()
    return with_rates(counts.join(games.join(game_dates, "date"), "date")).select(
        "date",
        "champion",
        "picks",
        "bans",
        F.col("total_games").alias("games"),
        "presence_pct",
    )


def league_meta_similarity(staging: DataFrame) -> DataFrame:
    """Compute the cosine similarity of pick counts for each pair of leagues on the same patch."""
    teams = team_rows(staging).filter(
        F.col("league").isNotNull() & F.col("patch").isNotNull()
    )
    counts = pick_counts(teams, "patch", "league").select(
        "patch", "champion", "league", F.col("picks").cast("double").alias("picks")
    )
    squared_norms = counts.groupBy("patch", "league").agg(
        F.sum(F.col("picks") ** 2).alias("square")
    )
    pair_keys = ["patch", "league1", "league2"]
    dot_products = (
        _join_league_pairs(counts, ["patch", "champion"], "picks")
        .groupBy(*pair_keys)
        .agg(
            F.count("*").alias("shared"),
            F.sum(F.col("picks1") * F.col("picks2")).alias("dot"),
        )
    )
    cosine = F.col("dot") / F.sqrt(F.col("square1") * F.col("square2"))
    return (
        _join_league_pairs(squared_norms, ["patch"], "square")
        .join(dot_products, pair_keys, "left")
        .fillna(0)
        .select(
            *pair_keys,
            F.col("shared").alias("shared_champions"),
            cosine.alias("similarity"),
        )
    )


def _join_league_pairs(df: DataFrame, join_keys: list[str], metric: str) -> DataFrame:
    left, right = (
        df.withColumnsRenamed(
            {"league": f"league{suffix}", metric: f"{metric}{suffix}"}
        )
        for suffix in (1, 2)
    )
    return left.join(right, join_keys).filter(F.col("league1") < F.col("league2"))
