"""Data completeness profiles of the export, by league and by column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.functions.match import is_complete, is_filled, is_player_row, is_team_row
from draftlens.functions.numbers import mean_percent, percent
from draftlens.operators.rows import union_all
from draftlens.quality.checks import (
    BLUE_WINRATE_RANGE,
    MAX_NULL_PCT,
    PICK_COVERAGE_RANGE,
)
from draftlens.schema import (
    BLUE,
    LINEUP_SIZE,
    NUMERIC_COLUMNS,
    PICK_COLUMNS,
    SIDES,
    TEXT_COLUMNS,
)

_SCORECARD_RANGES = {
    "pick_coverage_pct": PICK_COVERAGE_RANGE,
    "blue_winrate_pct": BLUE_WINRATE_RANGE,
    "null_dpm_pct": (0, MAX_NULL_PCT["dpm"]),
}


def league_quality_scorecard(matches: DataFrame) -> DataFrame:
    """Compute row counts, quality metrics and warning counts per league from the unfiltered export.

    Model-wide checks can pass despite bad data in a small league, so this applies three of them to
    each league. An undefined rate counts as a warning.
    """
    is_team = is_complete() & is_team_row()
    is_player = is_complete() & is_player_row()
    filled_picks = sum(is_filled(name).cast("int") for name in PICK_COLUMNS)
    pick_count = F.sum(F.when(is_team, filled_picks).otherwise(0))
    game_count = F.count_distinct(F.when(is_team, F.col("gameid")))
    league_metrics = matches.groupBy("league").agg(
        F.count("*").alias("input_rows"),
        F.count_if(is_complete()).alias("complete_rows"),
        game_count.alias("games"),
        percent(pick_count, game_count * len(SIDES) * LINEUP_SIZE).alias(
            "pick_coverage_pct"
        ),
        mean_percent(F.when(is_team & (F.col("side") == BLUE), F.col("result"))).alias(
            "blue_winrate_pct"
        ),
        percent(F.count_if(is_player & F.isnull("dpm")), F.count_if(is_player)).alias(
            "null_dpm_pct"
        ),
    )
    warning_flags = [
        F.when(F.col(name).between(low, high), 0).otherwise(1)
        for name, (low, high) in _SCORECARD_RANGES.items()
    ]
    return league_metrics.withColumn("warnings", sum(warning_flags))


def staging_column_profile(staging: DataFrame) -> DataFrame:
    """Profile each column's missing values, exact distinct count and range for team and player rows.

    Text and numeric columns are scanned separately to preserve their types; each column is still
    read once.
    """
    value, frequency = F.col("value"), F.col("count")
    common_aggs = [
        F.sum(frequency).alias("row_count"),
        F.sum(F.when(value.isNull(), frequency).otherwise(0)).alias("null_count"),
    ]
    distinct_count = F.count(value).alias("distinct_count")
    text_groups = _value_counts(staging, TEXT_COLUMNS).groupBy(
        "row_kind", "column_name"
    )
    numeric_groups = _value_counts(staging, NUMERIC_COLUMNS).groupBy(
        "row_kind", "column_name"
    )
    empty_count = F.sum(F.when(value == "", frequency).otherwise(0))
    range_aggs = [F.min(value).alias("min_value"), F.max(value).alias("max_value")]
    return union_all(
        [
            text_groups.agg(
                *common_aggs, empty_count.alias("empty_count"), distinct_count
            ),
            numeric_groups.agg(
                *common_aggs,
                F.lit(0).cast("long").alias("empty_count"),
                distinct_count,
                *range_aggs
            ),
        ]
    )


def _value_counts(staging: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        staging.filter(F.col("position").isNotNull())
        .select(
            is_team_row().alias("of_team"),
            F.posexplode(F.array(*columns)).alias("index", "value"),
        )
        .groupBy("of_team", "index", "value")
        .count()
        .withColumn("row_kind", F.when(F.col("of_team"), "team").otherwise("player"))
        .withColumn("column_name", F.lit(list(columns))[F.col("index")])
    )
