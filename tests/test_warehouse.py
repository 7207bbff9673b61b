"""Tests for building, exporting and refreshing the stored model through the library API and the CLI."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from draftlens.analysis.selections import create_ad_hoc_selection
from draftlens.cli import main
from draftlens.model.star import TABLES, TableSpec
from draftlens.plans import queries, warehouse
from draftlens.quality.checks import failure_counts
from draftlens.sources.model_store import UnfinishedBuildError
from draftlens.sources.tables import read_staging
from tests.builders import csv_lines, game, player_row, team_row, write_data_folder
from tests.compare import assert_same_rows, connect
from tests.event_log import capture_events


def write_source_data(folder, game_ids, **overrides):
    folder.mkdir()
    rows = [row for game_id in game_ids for row in game(game_id, **overrides)]
    (folder / "export.csv").write_text("\n".join([*csv_lines(rows), "cut short"]))
    return str(folder)


def test_refresh_rescans_only_foreign_key_tables_after_export(
    spark, awkward, tmp_path, configure
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    events = capture_events(
        spark,
        lambda: warehouse.refresh_model(read_staging(spark, awkward), str(tmp_path)),
    )
    sql_start_events = [
        event for event in events if event["Event"].endswith("SQLExecutionStart")
    ]
    plans = "".join(event["physicalPlanDescription"] for event in sql_start_events)
    scanned_paths = re.findall(
        rf"Location: .*{re.escape(str(tmp_path))}/(\w+/\w+)", plans
    )
    foreign_key_tables = [
        "fact_draft_pick",
        "dim_champion",
        "fact_player_game",
        "dim_game",
    ]
    assert sorted(scanned_paths) == sorted(
        f"model/{name}" for name in [*TABLES, *foreign_key_tables]
    )


@pytest.mark.parametrize("folder", ["awkward", "empty"])
def test_refresh_metrics_match_stored_model(
    spark, request, tmp_path, monkeypatch, folder
):
    captured_checks, output_dir = [], str(tmp_path)

    def failure_counts_spy(checks_df):
        captured_checks.extend(checks_df.collect())
        return failure_counts(checks_df)

    monkeypatch.setattr(warehouse, "failure_counts", failure_counts_spy)
    summary_df = warehouse.refresh_model(
        read_staging(spark, request.getfixturevalue(folder)), output_dir
    )
    checks_df = warehouse.validate_model(spark, output_dir).checks
    assert_same_rows(captured_checks, checks_df.collect())
    row_counts = {
        name: pq.read_table(f"{output_dir}/export/{name}").num_rows for name in TABLES
    }
    assert (
        dict(summary_df.collect())
        == row_counts | failure_counts(checks_df).first().asDict()
    )


def test_interrupted_rebuild_is_rejected_until_rerun(spark, tmp_path, monkeypatch):
    output_dir = str(tmp_path / "out")
    old_source = write_source_data(
        tmp_path / "old", ["old1", "old2", "old3", "old4"], league="LEC"
    )
    new_source = write_source_data(tmp_path / "new", ["new1", "new2", "new3"])
    warehouse.build_star_schema(spark, old_source, output_dir)

    def interrupt_build(_staging):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setitem(TABLES, "fact_team_game", TableSpec(interrupt_build))
        warehouse.build_star_schema(spark, new_source, output_dir)
    with pytest.raises(UnfinishedBuildError):
        warehouse.validate_model(spark, output_dir)

    row_counts = {
        row[0]: row[1:]
        for row in warehouse.build_star_schema(spark, new_source, output_dir).collect()
    }
    expected = dict(zip(TABLES, [3, 1, 1, 10, 30, 6, 30, 0, 10, 20]))
    assert row_counts == {"staging": (36, None)} | {
        name: (n, n) for name, n in expected.items()
    }
    for folder in ("model", "export"):
        for name in set(TABLES) - {"dim_date", "dim_champion"}:
            leagues = pq.read_table(f"{output_dir}/{folder}/{name}", columns=["league"])
            assert set(leagues["league"].to_pylist()) <= {"LCK"}


@pytest.mark.usefixtures("spark")
def test_cli_end_to_end(tmp_path, awkward, capsys):
    source_dir = write_source_data(tmp_path / "csv", ["g1", "g2"])
    output_dir = tmp_path / "out"
    assert main(["validate", str(output_dir)]) == 2

    assert main(["build", source_dir, str(output_dir)]) == 0
    mtimes_before = {path: path.stat().st_mtime_ns for path in output_dir.rglob("*")}
    assert main(["validate", str(output_dir)]) == 1
    assert "6 errors, 1 warnings" in capsys.readouterr().out
    assert mtimes_before == {
        path: path.stat().st_mtime_ns for path in output_dir.rglob("*")
    }

    assert (
        main(["sql", str(output_dir), "SELECT 1000 + count(*) FROM fact_draft_pick"])
        == 0
    )
    assert main(["quarantine", source_dir, str(output_dir)]) == 0
    assert main(["list"]) == 0
    stdout = capsys.readouterr().out
    assert all(text in stdout for text in ("1020", "bad_fields", "team_elo_ratings"))

    assert (
        main(
            ["query", "first_objective_winrate", awkward, "--save", f"{tmp_path}/saved"]
        )
        == 0
    )
    assert pq.read_table(tmp_path / "saved").num_rows == 4


@pytest.mark.usefixtures("spark")
def test_cli_supports_sql_on_staging_and_ad_hoc_filters(tmp_path, capsys):
    output_dir = str(tmp_path / "out")
    assert (
        main(["build", write_source_data(tmp_path / "csv", ["g1", "g2"]), output_dir])
        == 0
    )
    assert (
        main(
            [
                "sql",
                output_dir,
                "SELECT 1000 + count(DISTINCT gameid, position, side) FROM staging",
            ]
        )
        == 0
    )
    assert "1024" in capsys.readouterr().out

    assert (
        main(
            [
                "dashboard",
                output_dir,
                "--league",
                "LCK",
                "--role",
                "mid",
                "--save",
                f"{tmp_path}/mid",
            ]
        )
        == 0
    )
    panels = pq.read_table(tmp_path / "mid").to_pandas()
    assert set(panels.query("panel == 'meta_overview'")["item"]) == {"C", "H"}

    games = [
        *game("a"),
        *game("b", league="LEC"),
        *game("c", league="LPL"),
        *game("d", patch="16.02"),
    ]
    cli_args = [
        "--league",
        "LCK",
        "--league",
        "LEC",
        "--patch",
        "16.01",
        "--save",
        f"{tmp_path}/games",
    ]
    assert (
        main(
            [
                "query",
                "dim_game",
                write_data_folder(tmp_path / "data", games),
                *cli_args,
            ]
        )
        == 0
    )
    assert sorted(pq.read_table(tmp_path / "games")["gameid"].to_pylist()) == ["a", "b"]


def test_ad_hoc_selection_panels_match_equivalent_saved_selection(spark, tmp_path):
    filters = {"leagues": ["LCK", "LCK"], "primary_roles": ["top"]}
    games = [
        row for i in range(12) for row in game(f"g{i}", league="LCK" if i else "LEC")
    ]
    folder = write_data_folder(
        tmp_path, games, selections=[{"filter_id": 0, **filters}]
    )
    saved_rows = queries.refresh_dashboard(spark, folder, folder).collect()
    ad_hoc_df = warehouse.refresh_dashboard(
        spark, f"{folder}/export", create_ad_hoc_selection(spark, **filters)
    )
    assert_same_rows(ad_hoc_df.collect(), saved_rows)
    metrics = {row[1:5]: row.value for row in saved_rows}
    assert (
        metrics["meta_overview", "A", None, "picks"]
        == metrics["top_duos", "A", "B", "games"]
        == 11
    )
    assert metrics["top_champions_by_winrate", "F", None, "place"] == 2
    assert metrics["champions_per_patch", "16.01", None, "picked_champions"] == 10


def test_reconciliation_accounts_for_every_row_and_slot(spark, tmp_path):
    rows = [
        *game("g1", bans=("K", ["", " "])),
        player_row(position=None),
        player_row(playername=None),
    ]
    rows += [
        team_row("AB", league=None),
        player_row(datacompleteness="partial", league="LEC"),
    ]
    actual = queries.reconcile_staging(
        spark, write_data_folder(tmp_path, rows)
    ).collect()
    assert set(actual) == {
        ("LCK", 14, 2, 10, 1, 1, 10, 0, 2, 8),
        (None, 1, 1, 0, 0, 0, 2, 3, 0, 5),
    }
    assert len(spark.table("staging").columns) == 53
