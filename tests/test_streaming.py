"""Streaming jobs match batch results despite out-of-order data, restarts and replayed batches."""

import random
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from draftlens.feed.game_table import team_fact_table
from draftlens.schema import FEED_SCHEMA
from draftlens.sources.stored_table import LOG_LENGTH
from draftlens.streaming import queries
from draftlens.streaming.champion_meta import LiveChampionMeta
from draftlens.streaming.events import DraftLog, Scorelines
from draftlens.streaming.ingest import (
    DownloadLoader,
    GameTableUpdater,
    read_download_stream,
    summarize_load,
)
from draftlens.streaming.job import read_feed_stream
from draftlens.streaming.monitors import GameCompleteness
from tests.builders import (
    csv_lines,
    make_df,
    game,
    messages,
    team_row,
    write_data_folder,
    write_parquet,
)
from tests.compare import assert_matches_sql
from tests.event_log import count_rows_read, capture_task_metrics

STREAMING_JOBS = [
    queries.stream_draft_facts,
    queries.stream_team_game_upsert,
    queries.stream_champion_meta,
    queries.stream_game_assembly,
    queries.stream_side_pairing,
    queries.stream_quality_alerts,
]


def delete_last_commit(output):
    """Delete the latest checkpoint commit to simulate a crash between writing and committing a batch."""
    commits_dir = next(Path(output).rglob("commits"))
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)


def test_each_download_is_loaded_exactly_once(spark, season, tmp_path):
    lines = (
        pq.read_table(f"{season}/export_lines.parquet")
        .to_pandas()
        .sort_values("line_no")
    )
    input_dir = tmp_path / "inbox"
    output = str(tmp_path / "out")
    input_dir.mkdir()
    for index, (name, file_lines) in enumerate(
        reversed(list(lines.groupby("file_name")))
    ):
        (input_dir / name).write_text("\n".join(file_lines["line_text"]) + "\n")
        if index == 1:
            DownloadLoader(
                read_download_stream(spark, str(input_dir)), output
            ).catch_up()
            delete_last_commit(output)
    source = read_download_stream(spark, str(input_dir), max_files=1)
    staging_df = DownloadLoader(source, output).catch_up()
    assert_matches_sql(summarize_load(staging_df), "stream_export_files", season)


def test_resumed_load_ingests_newly_archived_files(spark, tmp_path):
    files, output = {}, str(tmp_path / "out")
    for name, staged_rows in (
        ("first.csv", 12),
        ("second.csv", 24),
        ("second.csv", 24),
    ):
        files[name] = csv_lines(game(name))
        summary_df = queries.stream_export_files(
            spark, write_data_folder(tmp_path, files=files), output
        )
        assert [row.staged_rows for row in summary_df.collect()] == [staged_rows]


def live_team_fact(source, output):
    table = team_fact_table(source.sparkSession, f"{output}/table")
    table.create(
        make_df(
            source.sparkSession, [row for i in range(200) for row in game(f"old{i}")]
        )
    )
    return GameTableUpdater(source, output, table)


@pytest.mark.parametrize(
    ("make_job", "figure", "total"),
    [
        (live_team_fact, "result", 300),
        (LiveChampionMeta, "picks", 1000),
        (GameCompleteness, "messages", 1200),
    ],
)
def test_rows_read_per_batch_do_not_grow_with_history(
    spark, tmp_path, make_job, figure, total
):
    (tmp_path / "feed").mkdir()
    job = make_job(read_feed_stream(spark, f"{tmp_path}/feed"), f"{tmp_path}/out")
    query = job.start("20 milliseconds", state_partitions=2)

    def send_batch(batch_id):
        rows = [row for i in range(5) for row in game(f"{batch_id} {i}")]
        write_parquet(tmp_path / "next", messages(rows, 1, 100 * batch_id), FEED_SCHEMA)
        (tmp_path / "next").rename(tmp_path / f"feed/{batch_id}")
        query.processAllAvailable()

    try:
        rows_read = [
            count_rows_read(spark, partial(send_batch, batch_id))
            for batch_id in range(20)
        ]
        assert all(
            state.numShufflePartitions == 2
            for state in query.lastProgress.stateOperators
        )
    finally:
        query.stop()
    del rows_read[LOG_LENGTH - 1]
    assert max(rows_read) <= rows_read[1]
    assert job.result().groupBy().sum(figure).first()[0] == total


def test_hot_game_pairing_is_distributed_across_tasks(spark, tmp_path):
    feed_rows = messages([team_row()] * 400 + [team_row(side="Red", result=0)], 1, 0)
    write_parquet(tmp_path / "feed/0.parquet", feed_rows, FEED_SCHEMA)
    job = Scorelines(read_feed_stream(spark, f"{tmp_path}/feed"), f"{tmp_path}/out")
    records_written = [
        task["Output Metrics"]["Records Written"]
        for task in capture_task_metrics(spark, job.catch_up)
    ]
    assert sum(records_written) == 400 and max(records_written) <= 240


def test_retried_messages_are_deduplicated_before_shuffle(spark, tmp_path):
    write_parquet(
        tmp_path / "feed/0.parquet",
        messages([team_row("A")], 1, 0) * 25_000,
        FEED_SCHEMA,
    )
    job = DraftLog(read_feed_stream(spark, f"{tmp_path}/feed"), f"{tmp_path}/out")
    assert job.result().isEmpty()
    query = job.start()
    query.awaitTermination()
    assert [row.champion for row in job.result().collect()] == ["A"]
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 10
    )


def test_running_job_retracts_withdrawn_game(spark, tmp_path):
    original_conf = spark.conf.getAll
    (tmp_path / "feed").mkdir()
    job = LiveChampionMeta(
        read_feed_stream(spark, f"{tmp_path}/feed"), f"{tmp_path}/out"
    )
    query = job.start("100 milliseconds")

    def send_and_get_picks(file_name, feed_rows):
        write_parquet(tmp_path / file_name, feed_rows, FEED_SCHEMA)
        (tmp_path / file_name).rename(tmp_path / "feed" / file_name)
        query.processAllAvailable()
        return "".join(
            sorted(row.champion * row.picks for row in job.result().collect())
        )

    try:
        assert job.result().isEmpty()
        assert send_and_get_picks("first", messages(game("g1"), 1, 0)) == "ABCDEFGHIJ"
        assert (
            send_and_get_picks(
                "third", messages(game("g1", datacompleteness="ignore"), 3, 20)
            )
            == ""
        )
        assert send_and_get_picks("second", messages(game("g1"), 2, 40)) == ""
    finally:
        query.stop()
    assert spark.conf.getAll == original_conf
