"""Edge case tests for the analyses, using inputs small enough to verify by hand."""

from datetime import date

import pytest

from draftlens.analysis import (
    gameplay,
    meta,
    players,
    selections,
    synergy,
    teams,
    trends,
)
from draftlens.schema import SELECTION_SCHEMA
from tests.builders import make_df, game, player_row, team_row


def test_rollup_counts_game_with_two_patches_once(spark):
    rows = [
        team_row("A", patch="16.01"),
        team_row("A", patch="16.02"),
        team_row(gameid="g2", patch=None),
    ]
    cube_df = meta.meta_cube(make_df(spark, rows)).filter("all_leagues AND all_splits")
    assert {row.patch: (row.picks, row.total_games) for row in cube_df.collect()} == {
        "16.01": (1, 1),
        "16.02": (1, 1),
        None: (2, 2),
    }


def test_empty_filter_list_matches_all_and_null_matches_nothing(spark):
    saved_filters = [
        {"filter_id": 1, "leagues": [], "primary_roles": ["top"]},
        {"filter_id": 2, "splits": [None]},
        {
            "filter_id": 3,
            "leagues": ["LCK", "LCK"],
            "splits": ["Spring", None],
            "primary_roles": ["sup"],
        },
    ]
    staging_df = make_df(spark, game("g1") + game("g2", split=None))
    overview_df = selections.meta_overview_by_filter(
        staging_df, make_df(spark, saved_filters, SELECTION_SCHEMA)
    )
    actual = overview_df.select(
        "filter_id", "champion", "picks", "total_games"
    ).collect()
    assert sorted(actual) == [
        (1, "A", 2, 2),
        (1, "F", 2, 2),
        (3, "E", 1, 1),
        (3, "J", 1, 1),
    ]


def test_tier_list_ranks_large_winning_sample_above_single_win(spark):
    rows = [team_row("A")] + [
        team_row("B", gameid=f"g{n}", result=int(n < 60)) for n in range(100)
    ]
    tiers_df = meta.champion_tier_list(make_df(spark, rows)).select(
        "place", "champion", "proven_winrate_pct"
    )
    assert sorted(tiers_df.collect()) == [(1, "B", 50.2), (2, "A", 20.65)]


def test_patch_shift_orders_versions_and_breaks_exact_ties_by_name(spark):
    # A and B both gain exactly 0.1, although 0.3 - 0.2 is less than 0.1 - 0 in floating point.
    drafts_by_patch = {
        "9.24": ["AACCC", "CCCCC"],
        "10.01": ["AAABC", "CCCCC"],
        "10.1": ["Z"],
    }
    rows = [
        team_row(picks, patch=patch)
        for patch, drafts in drafts_by_patch.items()
        for picks in drafts
    ]
    shifts = trends.patch_meta_shift(make_df(spark, rows)).collect()
    assert shifts == [("10.01", "9.24", pytest.approx(20), "A", "C", 1)]


def test_rolling_presence_uses_14_day_window(spark):
    pick_dates = {"A": "2026-03-01", "B": "2026-03-14", "C": "2026-03-15"}
    rows = [
        team_row(champion, gameid=champion, date=day)
        for champion, day in pick_dates.items()
    ]
    actual = trends.rolling_champion_presence(make_df(spark, rows)).collect()
    assert sorted(f"{row.date.day:02}{row.champion}" for row in actual) == [
        "01A",
        "14A",
        "14B",
        "15B",
        "15C",
    ]


def test_synergy_lift_for_duo_that_only_wins_together(spark):
    rows = [team_row("AB")] * 3 + [
        team_row("A", result=0),
        team_row("C"),
        team_row("C"),
        team_row(),
    ]
    assert synergy.duo_synergy_lift(make_df(spark, rows)).collect() == [
        ("A", "B", 3, 1.5, 100, 0, None)
    ]


def test_gold_lead_buckets_start_at_multiples_of_500(spark):
    result_by_lead = {-1.0: 0, 0.0: 1, 499.0: 0, 500.0: 1, float("nan"): 1}
    rows = [
        team_row(golddiffat15=lead, result=result)
        for lead, result in result_by_lead.items()
    ]
    curve_df = gameplay.gold_lead_win_curve(make_df(spark, rows)).drop("side", "wins")
    assert sorted(curve_df.collect()) == [
        (-500, 1, 0, 50),
        (0, 2, 50, 200 / 3),
        (500, 1, 100, 100),
    ]


def test_head_to_head_breaks_ties_in_standings(spark):
    rows = [
        row
        for index, matchup in enumerate(["AB", "BC", "DE"])
        for row in game(f"g{index}", teams=matchup)
    ]
    standings_df = teams.team_standings(
        make_df(spark, rows + game("final", teams="CA", playoffs=1))
    )
    assert dict(standings_df.select("teamname", "place").collect()) == {
        "A": 1,
        "B": 2,
        "D": 2,
        "C": 4,
        "E": 4,
    }


def test_series_ends_on_date_change_or_non_increasing_game_number(spark):
    games = [
        ("01 10", 1, "XY"),
        ("01 11", 3, "YX"),
        ("01 12", 3, "YX"),
        ("02 00", 4, "XY"),
    ]
    rows = [
        row
        for day_hour, game_number, matchup in games
        for row in game(
            day_hour, teams=matchup, game=game_number, date=f"2026-03-{day_hour}:00"
        )
    ]
    series_df = teams.series_results(make_df(spark, rows)).select(
        "first_gameid", "games", "winner"
    )
    assert sorted(series_df.collect()) == [
        ("01 10", 2, None),
        ("01 12", 1, "Y"),
        ("02 00", 1, "X"),
    ]


def test_ban_counts_as_targeted_1_to_14_days_after_pick(spark):
    rows = game("picked", blue="ZBCDE", date="2026-03-01")
    for team, day in {
        "same day": 1,
        "next day": 2,
        "last day": 15,
        "too late": 16,
    }.items():
        rows += game(team, teams=["X", team], bans=("", "ZQ"), date=f"2026-03-{day:02}")
    targeted_pct_df = teams.targeted_bans(make_df(spark, rows)).select(
        "teamname", "targeted_pct"
    )
    assert dict(targeted_pct_df.collect()) == {
        "same day": 0,
        "next day": 50,
        "last day": 50,
        "too late": 0,
    }


def test_returning_to_team_starts_new_stint(spark):
    rows = [
        player_row(gameid=f"g{day}", teamname=team, date=f"2026-03-0{day}")
        for day, team in enumerate("XXYX", start=1)
    ]
    stints_df = players.player_stints(make_df(spark, rows * 2)).select(
        "stint", "teamname", "last_day", "games"
    )
    assert sorted(stints_df.collect()) == [
        (1, "X", date(2026, 3, 2), 2),
        (2, "Y", date(2026, 3, 3), 1),
        (3, "X", date(2026, 3, 4), 1),
    ]
