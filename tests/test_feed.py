"""Feed merges produce the same tables regardless of batching, replays or interruptions."""

import re

import pytest
from draftlens.feed.champion_stats import ChampionStatsTable
from draftlens.feed.game_table import staging_table
from draftlens.feed.revisions import export_changes
from draftlens.model.queries import fact_champion_stats
from draftlens.operators import joins
from draftlens.operators.rows import complete_rows
from draftlens.schema import FEED_SCHEMA, SLICE_KEYS
from draftlens.sources import stored_table
from draftlens.sources.files import write_marker
from draftlens.sources.tables import read_feed, read_matches
from tests.builders import make_df, game, messages, player_row
from tests.compare import assert_matches_sql, assert_same_rows
from tests.event_log import capture_events, count_rows_read, capture_task_metrics


@pytest.fixture
def stopped(monkeypatch):
    """Return a helper that runs an update and interrupts it halfway through writing its state file."""

    def write_partial_marker(spark, location, text):
        write_marker(spark, location, text[: len(text) // 2])
        raise InterruptedError

    def run_interrupted(update, *args):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(stored_table, "write_marker", write_partial_marker)
            update(*args)

    return run_interrupted


def test_merge_handles_overlapping_batches_and_interruption(
    spark, awkward, tmp_path, stopped
):
    table = staging_table(spark, str(tmp_path))
    feed_df = read_feed(spark, awkward)
    table.create(read_matches(spark, awkward))
    table.merge(feed_df.filter("revision > 1 AND message_id % 2 = 0"))
    row_count = table.read().count()
    stopped(table.merge, feed_df)
    assert table.read().count() == row_count
    table.merge(feed_df.filter("revision <= 1 OR message_id % 2 = 1"))
    assert_matches_sql(table.read(), "upsert_games", awkward)
    table.merge(feed_df)
    assert_matches_sql(table.read(), "upsert_games", awkward)


def test_merge_rewrites_only_affected_month_partitions(spark, tmp_path):
    table = staging_table(spark, str(tmp_path))
    dates = {"stays": "2026-01-05", "moves": "2026-02-05", "goes": "2026-03-05"}
    matches_df = make_df(
        spark, [row for gameid, day in dates.items() for row in game(gameid, date=day)]
    )
    table.create(matches_df)
    january_files = set(tmp_path.glob("data/month=202601/*/*"))

    moved = messages(game("moves", date="2026-04-05"), 1, 0)
    withdrawn = messages(game("goes", datacompleteness="ignore", date=None), 3, 100)
    table.merge(make_df(spark, moved + withdrawn, FEED_SCHEMA))
    table.merge(make_df(spark, messages(game("goes"), 2, 200), FEED_SCHEMA))
    games = table.read().groupBy("gameid", "revision", "date").count().collect()
    assert sorted(games) == [
        ("moves", 1, "2026-04-05", 12),
        ("stays", 0, "2026-01-05", 12),
    ]
    assert january_files and january_files == set(
        tmp_path.glob("data/month=202601/*/*")
    )

    table.create(matches_df)
    assert table.read().groupBy("revision").count().collect() == [(0, 36)]


def test_partitioned_writes_do_not_sort(spark, awkward, tmp_path):
    table = staging_table(spark, str(tmp_path))
    original_conf = spark.conf.getAll
    events = capture_events(spark, lambda: table.create(read_matches(spark, awkward)))
    events += capture_events(spark, lambda: table.merge(read_feed(spark, awkward)))
    plans = "".join(event.get("physicalPlanDescription", "") for event in events)
    assert "WriteFiles" in plans and not re.search(r"\bSort\b", plans)
    assert spark.conf.getAll == original_conf


def test_task_can_write_more_partitions_than_max_open_files(spark, tmp_path):
    rows = [
        player_row(date=f"{1990 + year}-03-01")
        for year in range(stored_table.MAX_OPEN_FILES + 3)
    ] * 2
    table = staging_table(spark, str(tmp_path))
    table.create(make_df(spark, rows).coalesce(1))
    assert_same_rows(
        table.read().drop("revision").collect(), make_df(spark, rows).collect()
    )


def test_merge_does_not_shuffle_full_rows_of_unique_messages(spark, season, tmp_path):
    table = staging_table(spark, str(tmp_path))
    feed_df = read_feed(spark, season)
    table.create(make_df(spark, []))
    tasks = capture_task_metrics(spark, lambda: table.merge(feed_df))
    assert (
        sum(task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks)
        < 80 * feed_df.count()
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_merge_deduplicates_only_identical_messages(
    spark, tmp_path, configure, monkeypatch, broadcast_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    deliveries = [
        (1, "resent"),
        (1, "resent"),
        (2, "twin"),
        (3, "twin"),
        (4, "clash"),
        (4, None),
    ]
    deliveries += [(None, "no id"), (None, "no id"), (None, "")]
    feed_rows = [
        player_row(message_id=msg_id, revision=2, playername=name)
        for msg_id, name in deliveries
    ]
    feed_rows += [
        player_row(message_id=2, revision=1),
        player_row(message_id=3, revision=3, gameid=None),
    ]
    table = staging_table(spark, str(tmp_path))
    table.create(
        make_df(spark, [player_row(), *[player_row(gameid=None, date=None)] * 2])
    )
    table.merge(make_df(spark, feed_rows, FEED_SCHEMA))
    expected = [("g1", name, 2) for name in ("resent", "twin", "twin", "clash", None)]
    actual = table.read().select("gameid", "playername", "revision").collect()
    assert_same_rows(actual, expected + [(None, "p", 0)] * 2)


def test_update_refreshes_roles_in_all_slices_and_drops_empty_slices(spark, tmp_path):
    matches_df = make_df(spark, game("old", league="LEC"))
    table = ChampionStatsTable(spark, str(tmp_path))
    table.create(matches_df)
    first_revision = messages(game("new", blue="BACDE", patch="16.02"), 1, 0)
    second_revision = messages(game("new", blue="BACDE", patch="16.03"), 2, 100)
    table.update(make_df(spark, first_revision, FEED_SCHEMA))
    table.update(make_df(spark, second_revision, FEED_SCHEMA))
    roles_df = (
        table.read().filter("champion = 'A'").select("league", "patch", "primary_role")
    )
    assert sorted(roles_df.collect()) == [
        ("LCK", "16.03", "jng"),
        ("LEC", "16.01", "jng"),
    ]


def test_single_game_update_reads_few_rows_and_rewrites_one_partition(
    spark, season, tmp_path
):
    matches_df = read_matches(spark, season)
    table = ChampionStatsTable(spark, str(tmp_path))
    table.create(matches_df)
    original = complete_rows(matches_df).dropna(subset=["gameid", *SLICE_KEYS]).first()
    corrected = game(original.gameid, **{name: original[name] for name in SLICE_KEYS})
    files_before = set(tmp_path.glob("*/data/*/*/*.parquet"))
    rows_read = count_rows_read(
        spark,
        lambda: table.update(make_df(spark, messages(corrected, 1, 0), FEED_SCHEMA)),
    )
    assert (
        rows_read
        < count_rows_read(spark, lambda: fact_champion_stats(spark, season).collect())
        / 5
    )
    assert (
        len(
            {
                path.parts[-3]
                for path in files_before ^ set(tmp_path.glob("*/data/*/*/*.parquet"))
            }
        )
        == 1
    )
    assert table.read().filter("champion = 'A'").select(
        "picks", "primary_role"
    ).collect() == [(1, "top")]


def test_change_preview(spark):
    match_rows = [*game("same"), *game("deduplicated") * 2, *game("withdrawn")]
    feed_rows = [*game("same"), *game("deduplicated"), *game("new")]
    feed_rows += game("withdrawn", datacompleteness="ignore") + game(
        "never", datacompleteness="partial"
    )
    changes_df = export_changes(
        make_df(spark, match_rows),
        make_df(spark, messages(feed_rows, 1, 0) * 2, FEED_SCHEMA),
    )
    assert {row.gameid: row[2:] for row in changes_df.collect()} == {
        "same": ("unchanged", 0, 0),
        "never": ("unchanged", 0, 0),
        "deduplicated": ("changed", 0, 12),
        "withdrawn": ("removed", 0, 12),
        "new": ("added", 12, 0),
    }
