"""Tests that each integrity check passes on a valid model and fails on the defect it targets."""

import pytest
from pyspark.sql import functions as F

from draftlens.model.star import build_model
from draftlens.quality.checks import DEFAULT_CHECKS, ERROR, MIN_ROWS, Check, run_checks
from draftlens.quality.reports import game_total_audit, top_champions_by_presence
from tests.builders import make_df, game, team_row


@pytest.fixture(scope="module")
def model(spark):
    """Build a model from ten well-formed games, of which Blue wins five."""
    rows = [
        row for index in range(10) for row in game(f"g{index}", blue_wins=index < 5)
    ]
    return {
        name: spark.createDataFrame(df.toArrow(), df.schema)
        for name, df in build_model(make_df(spark, rows)).items()
    }


def failed(model, checks=DEFAULT_CHECKS):
    return {
        row.check_name for row in run_checks(model, checks).collect() if not row.passed
    }


def test_small_valid_model_fails_only_row_count_checks(model):
    assert failed(model) == set(MIN_ROWS)


def test_custom_checks_have_inclusive_bounds(model):
    checks = [
        Check("long enough", ERROR, "dim_game", "min(gamelength_sec)", low=1800),
        Check("too long", ERROR, "dim_game", "max(gamelength_sec)", high=1799),
        Check(
            "kills per game",
            ERROR,
            "fact_player_game",
            "sum(kills)",
            20,
            20,
            per="games",
        ),
    ]
    assert failed(model, checks) == {"too long"}


FIRST_SIDE = "gameid = 'g0' AND side = 'Blue'"
DEFECTS = [
    ("fact_player_game", None, FIRST_SIDE, {"player_cardinality"}),
    ("fact_team_game", None, "side = 'Red'", {"team_cardinality"}),
    ("fact_draft_pick", None, FIRST_SIDE, set()),
    ("fact_draft_pick", None, "gameid = 'g0'", {"pick_coverage"}),
    ("fact_player_game", ("dpm", None), FIRST_SIDE, set()),
    ("fact_player_game", ("dpm", None), "gameid = 'g0'", {"null_dpm"}),
    ("fact_player_game", ("result", None), FIRST_SIDE, {"null_result"}),
    ("fact_player_game", ("gameid", None), FIRST_SIDE, {"null_gameid", "game_orphans"}),
    ("fact_player_game", ("result", 1), "side = 'Red'", {"global_winrate"}),
    ("fact_team_game", ("result", 0), FIRST_SIDE, {"blue_winrate"}),
    (
        "fact_draft_pick",
        ("champion", ""),
        FIRST_SIDE,
        {"blank_champion", "pick_orphans"},
    ),
    (
        "fact_champion_stats",
        ("presence_pct", 200.1),
        "champion = 'A'",
        {"max_presence"},
    ),
]


@pytest.mark.parametrize(("table", "change", "where", "expected"), DEFECTS)
def test_defect_fails_only_expected_checks(model, table, change, where, expected):
    """Apply ``change`` to the rows matching ``where``, or delete them if ``change`` is None."""
    if change is None:
        corrupted_df = model[table].filter(~F.expr(where))
    else:
        column, value = change
        corrupted_df = model[table].withColumn(
            column, F.when(F.expr(where), value).otherwise(F.col(column))
        )
    assert failed({**model, table: corrupted_df}) - set(MIN_ROWS) == expected


def test_summing_game_totals_counts_each_game_once_per_champion(model):
    audit_df = game_total_audit(model["fact_champion_stats"], model["fact_team_game"])
    assert audit_df.collect() == [(100, 10)]


def test_mean_presence_weights_slices_equally(spark):
    rows = [
        team_row("A" if index == 0 else "", gameid=f"g{index}") for index in range(10)
    ]
    stats_df = build_model(make_df(spark, [*rows, team_row("A", league="LEC")]))[
        "fact_champion_stats"
    ]
    assert top_champions_by_presence(stats_df).collect() == [
        (1, "A", 2, 0, 55.0, 100.0)
    ]
