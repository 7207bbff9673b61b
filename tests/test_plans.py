"""Properties of the physical plans that keep the jobs fast on large, skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from draftlens.analysis.players import kill_participation, player_leaderboard
from draftlens.feed.revisions import get_latest_messages, get_latest_revisions
from draftlens.model import queries as model
from draftlens.operators import joins
from draftlens.plans.warehouse import store_model
from draftlens.ratings.pairings import compute_win_residuals, team_records
from draftlens.sources.csv_export import read_csv_matches
from draftlens.sources.line_archive import restore_download
from draftlens.sources.scratch import checkpoint, materialize
from draftlens.sources.tables import read_feed, read_staging
from tests.compare import physical_plan
from tests.event_log import capture_events, count_rows_read, capture_task_metrics


@pytest.mark.parametrize(
    "fact",
    [
        model.fact_player_game,
        model.fact_team_game,
        model.fact_draft_pick,
        model.fact_draft_ban,
    ],
)
def test_base_facts_use_single_scan_with_filter_pushdown(spark, season, fact):
    plan = physical_plan(fact(spark, season))
    assert "Exchange" not in plan
    assert plan.count("EqualTo(datacompleteness,complete)") == 1


def test_champion_stats_read_only_draft_columns(spark, season):
    plan = physical_plan(model.fact_champion_stats(spark, season))
    columns_read = {
        name
        for schema in re.findall("ReadSchema: (.*)", plan)
        for name in re.findall(r"(\w+):", schema)
    }
    assert {name for name in columns_read if not name.startswith(("pick", "ban"))} == {
        *("gameid", "league", "split", "patch"),
        *("datacompleteness", "position", "champion", "result"),
    }


def test_csv_read_avoids_shuffles_and_python_udfs(spark, season):
    plan = physical_plan(read_csv_matches(spark, restore_download(spark, season)))
    assert not re.search(r"\bExchange|Python|Arrow", plan)


def test_model_build_reads_at_most_six_times_staging_row_count(spark, season, tmp_path):
    staging_df = materialize(read_staging(spark, season))
    assert (
        count_rows_read(spark, lambda: store_model(staging_df, str(tmp_path)))
        <= 6 * staging_df.count()
    )


def test_duplicate_side_detection_does_not_shuffle_pick_columns(
    spark, season, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    events = capture_events(
        spark, lambda: model.fact_synergies_duo(spark, season).collect()
    )
    plans = "".join(event.get("physicalPlanDescription", "") for event in events)
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plans)
    assert shuffle_inputs and not any("pick1" in columns for columns in shuffle_inputs)


def test_leaderboard_does_not_reread_shuffle_records(spark, season):
    tasks = capture_task_metrics(
        spark, lambda: player_leaderboard(read_staging(spark, season)).collect()
    )
    records_written = sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )
    assert (
        sum(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        <= records_written
    )


@pytest.fixture
def with_hot_key(configure):
    """Lower the AQE skew thresholds and return a helper that gives about a third of the rows one hot key."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.files.minPartitionNum": "8",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )

    def inject_skew(df, column):
        skewed_key = F.when(F.hash(column) % 3 == 0, "hot").otherwise(F.col(column))
        return materialize(df.withColumn(column, skewed_key).repartition(8))

    return inject_skew


def assert_skew_join_applied(df):
    df.collect()
    assert "skew=true" in physical_plan(df)


def test_skew_join_splits_hot_game_partition(spark, season, with_hot_key):
    assert_skew_join_applied(
        kill_participation(with_hot_key(read_staging(spark, season), "gameid"))
    )


@pytest.mark.parametrize("end", ["a", "b"])
def test_skew_join_splits_hot_team_partition(spark, with_hot_key, end):
    games_df = spark.range(20_000).selectExpr(
        "'a' || id AS a", "'b' || id AS b", "1L AS games", "1L AS a_wins"
    )
    pairs_df = with_hot_key(games_df, end)
    ratings_df = checkpoint(team_records(pairs_df).withColumn("log_odds", F.lit(0.0)))
    assert_skew_join_applied(
        compute_win_residuals(pairs_df, ratings_df, few_teams=False)
        .groupBy("teamname")
        .sum("excess")
    )


def test_only_latest_messages_are_shuffled_when_revisions_are_broadcast(spark, season):
    feed_df = read_feed(spark, season)
    plan = physical_plan(
        get_latest_messages(
            feed_df, joins.broadcast_if_small(get_latest_revisions(feed_df))
        )
    )
    assert plan.index("- Exchange") < plan.index("BroadcastHashJoin")


def test_lookup_over_size_limit_is_not_broadcast(spark, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 2000)
    for row_count, name, is_broadcast in [
        (10, "x", True),
        (100, "x", False),
        (10, "x" * 1000, False),
    ]:
        lookup_df = spark.range(row_count).withColumn("name", F.lit(name))
        joined_df = spark.range(100).join(joins.broadcast_if_small(lookup_df), "id")
        assert ("Broadcast" in physical_plan(joined_df)) == is_broadcast
