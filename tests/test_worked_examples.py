"""Tests with hand-computed results for ties, nulls and limits that a query and its SQL might both miss."""

from datetime import UTC, date, timedelta

import pytest

from draftlens.catalog import discover_queries
from draftlens.schema import ROLES
from tests.builders import (
    FEED_START,
    csv_lines,
    game,
    messages,
    player_row,
    team_row,
    write_data_folder,
)
from tests.compare import assert_same_rows

NAN = float("nan")


@pytest.fixture
def ask(spark, tmp_path_factory):
    """Return a function that runs a named query on match rows and other tables and collects the result."""

    def run_query(query_name, matches=(), **tables):
        data_dir = write_data_folder(
            tmp_path_factory.mktemp(query_name), matches, **tables
        )
        return discover_queries()[query_name](spark, data_dir).collect()

    return run_query


def make_team_rows(picks, wins, losses=0, **overrides):
    """Build one team row per win and loss, each with a distinct game ID."""
    results = [1] * wins + [0] * losses
    return [
        team_row(picks, gameid=f"{picks}{overrides}{i}", result=r, **overrides)
        for i, r in enumerate(results)
    ]


def test_top_leagues_count_game_versions_and_sort_nulls_last(ask):
    rows = [
        team_row(league="Z"),
        team_row(league="Z", gamelength=1),
        team_row(league="Z", gameid=None),
    ]
    rows += [team_row(league=league) for league in [None, *"GFEDCBA", "A", "A"]]
    expected = [
        (1, "Z", 3),
        *((rank, league, 1) for rank, league in enumerate("ABCDEFG", start=2)),
    ]
    assert_same_rows(ask("top_leagues_by_games", rows), expected)


def test_orphan_keys_are_reported_and_counted_in_validation(ask):
    rows = [team_row("AB", "Ba")] * 2 + [
        player_row(),
        player_row(gameid="g2"),
        player_row(gameid=None),
    ]
    expected = [
        ("fact_draft_pick", "B", 2),
        ("fact_draft_ban", "B", 2),
        ("fact_draft_ban", "a", 2),
    ]
    expected += [("fact_player_game", "g2", 1), ("fact_player_game", None, 1)]
    assert_same_rows(ask("orphan_keys", rows), expected)
    observed = {row.check_name: row.observed for row in ask("validate_model", rows)}
    assert observed["pick_orphans"] == observed["game_orphans"] == 2


def test_detects_malformed_games(ask):
    duplicate_position = [player_row(gameid="seat", position="jng"), *game("seat")[1:]]
    length_conflict = [
        *game("length")[:-1],
        team_row(gameid="length", side="Red", gamelength=1),
    ]
    rows = (
        game("fine")
        + game("twice") * 2
        + duplicate_position
        + length_conflict
        + [player_row(), *game(None)[:3]]
    )
    expected = [
        ("twice", 20, 4, 1, 12),
        ("seat", 10, 2, 1, 11),
        ("length", 10, 2, 2, 12),
        ("g1", 1, 0, 0, 1),
    ]
    assert_same_rows(ask("misshapen_games", rows), expected)


def test_duplicate_key_report_distinguishes_null_from_empty_string(ask):
    rows = [player_row(teamname=name) for name in (None, None, "")] + [team_row()] * 2
    rows += [player_row(side=None)] * 2 + [player_row(side="Red")]
    expected = [("g1", "Blue", "top", 3, 2), ("g1", "Blue", "team", 2, 1)]
    assert_same_rows(ask("repeated_row_keys", rows), expected)


def test_draft_and_lineup_are_compared_only_when_both_are_present(ask):
    rows = [
        team_row("ABB"),
        player_row(),
        player_row(champion="b"),
        player_row(champion=""),
    ]
    rows += [team_row("C", side="Red"), team_row(gameid="g2"), player_row(gameid="g2")]
    expected = [("g1", "Blue", "B", "not_played"), ("g1", "Blue", "b", "not_drafted")]
    assert_same_rows(ask("draft_lineup_mismatches", rows), expected)


def test_team_totals_are_compared_only_for_five_distinct_players_without_nulls(ask):
    players = [
        player_row(position=role, deaths=None if role == "sup" else 9) for role in ROLES
    ]
    incomplete_team = [
        {**row, "side": "Red"} for row in [*players[1:], team_row(teamkills=99)]
    ]
    rows = [
        *players,
        players[0],
        team_row(teamkills=11),
        *incomplete_team,
        *game("fine"),
    ]
    assert_same_rows(
        ask("team_total_mismatches", rows), [("g1", "Blue", "kills", 11, 10)]
    )


def test_league_quality_scorecard(ask):
    rows = [
        *game("g1"),
        *game("g2", blue_wins=False),
        team_row(league=None, datacompleteness="partial"),
    ]
    rows += [
        team_row("ABCD", league="LEC"),
        player_row(league="LEC"),
        player_row(league="LEC", dpm=None),
    ]
    expected = [
        ("LCK", 24, 24, 2, 100.0, 50.0, 0.0, 0),
        ("LEC", 3, 3, 1, 40.0, 100.0, 50.0, 3),
    ]
    assert_same_rows(
        ask("league_quality_scorecard", rows),
        [*expected, (None, 1, 0, 0, None, None, None, 3)],
    )


def test_column_profile(ask):
    rows = [
        player_row(champion=name, kills=kills)
        for name, kills in (("", -1), (None, 4), ("a", 4))
    ]
    profile = {
        row[:2]: row[2:]
        for row in ask("staging_column_profile", [*rows, player_row(position=None)])
    }
    assert len(profile) == 53
    assert profile["player", "champion"] == (3, 1, 1, 2, None, None)
    assert profile["player", "kills"] == (3, 0, 0, 2, -1, 4)
    assert profile["player", "towers"] == (3, 3, 0, 0, None, None)


def test_top_win_rates_require_ten_picks_and_count_null_results_as_non_wins(ask):
    rows = (
        make_team_rows("BA", 6, 4)
        + make_team_rows("C", 9)
        + make_team_rows("D", 7)
        + [team_row("D", result=None)] * 7
    )
    expected = [(1, "A", 10, 6, 60.0), (2, "B", 10, 6, 60.0), (3, "D", 14, 7, 50.0)]
    assert_same_rows(ask("top_champions_by_winrate", rows), expected)


def test_most_picked_limits_to_ten_and_breaks_ties_by_code_point(ask):
    rows = [team_row("aABCD"), team_row("EFGHI"), team_row("zz", result=0)]
    expected = [
        (1, "z", 2, 0),
        *((rank, name, 1, 1) for rank, name in enumerate("ABCDEFGHI", start=2)),
    ]
    assert_same_rows(ask("top_champions_by_games", rows), expected)


def test_counts_distinct_champions_per_patch(ask):
    rows = [team_row("AB", "BC", patch="10.1")] * 2 + [team_row(patch="10.10")]
    rows += [team_row("A", patch=None, gameid=None)]
    expected = [("10.1", 1, 2, 2, 3), ("10.10", 1, 0, 0, 0), (None, 0, 1, 0, 1)]
    assert_same_rows(ask("champions_per_patch", rows), expected)


def test_role_explorer(ask):
    rows = [player_row(champion=name, position="mid") for name in "ABC"] + [
        player_row(champion="A")
    ]
    rows += make_team_rows("AB", 1, 1) + make_team_rows("CD", 1) + make_team_rows("", 1)
    expected = [("mid", 3, name, 2, 1, 50.0, 50.0, 1) for name in "AB"]
    expected += [
        ("mid", 3, "C", 1, 1, 25.0, 100.0, 3),
        (None, 99, "D", 1, 1, 25.0, 100.0, 1),
    ]
    assert_same_rows(ask("role_explorer", rows), expected)


def test_meta_by_patch_orders_patches_numerically_and_allows_gaps(ask):
    rows = (
        make_team_rows("A", 1, 1, patch="9.24")
        + make_team_rows("", 1, patch="10.01")
        + make_team_rows("A", 1, patch="10.1")
    )
    rows += (
        make_team_rows("A", 1, patch="10.02")
        + make_team_rows("", 3, patch="10.02")
        + [team_row("", "A", patch="10.10")]
    )
    expected = [
        ("9.24", "A", 2, 0, 100.0, 50.0, None, None, None),
        ("10.02", "A", 1, 0, 25.0, 100.0, "9.24", -75.0, 50.0),
        ("10.10", "A", 0, 1, 100.0, None, "10.02", 75.0, None),
    ]
    assert_same_rows(ask("meta_by_patch", rows), expected)


DUO_TEAM_ROWS = (
    make_team_rows("AB", 3)
    + make_team_rows("AB", 0, 2, league="LEC")
    + make_team_rows("CD", 4)
    + make_team_rows("EF", 1, 3, league="LEC")
)


def test_top_duos_exclude_groups_below_min_games_and_break_ties_by_game_count(ask):
    expected = [
        (1, "C", "D", 4, 4, 100.0),
        (2, "A", "B", 3, 3, 100.0),
        (3, "E", "F", 4, 1, 25.0),
    ]
    assert_same_rows(ask("top_duos", DUO_TEAM_ROWS), expected)


def test_best_duo_by_filter(ask):
    filters = [
        {"patches": ["0"]},
        {"primary_roles": ["top"]},
        {"leagues": ["LEC"] * 2},
        {"splits": [None]},
    ]
    selections = [
        {"filter_id": filter_id, **criteria}
        for filter_id, criteria in enumerate(filters)
    ]
    expected = [
        (0, "C", "D", 4, 4, 100.0),
        (1, "A", "B", 3, 3, 100.0),
        (2, "E", "F", 4, 1, 25.0),
    ]
    actual = ask(
        "best_duo_by_filter",
        [*DUO_TEAM_ROWS, player_row(champion="B")],
        selections=selections,
    )
    assert_same_rows(actual, [*expected, (3, *[None] * 5)])


def test_gold_diff_by_position_counts_neither_zero_nor_nan_as_ahead(ask):
    cases = [(300.0, 1), (0.0, 1), (50.0, 0), (None, 1), (900.0, None)]
    rows = [
        player_row(golddiffat15=gold_diff, result=result) for gold_diff, result in cases
    ]
    actual = ask(
        "gold_diff_by_position", [*rows, player_row(position="sup", golddiffat15=NAN)]
    )
    assert_same_rows(
        actual, [("top", 3, 150.0, 50.0, 2, 50.0), ("sup", 1, NAN, None, 0, None)]
    )


def test_early_game_by_league(ask):
    cases = [(300.0, 1), (100.0, 0), (0.0, 1), (-400.0, 0), (NAN, 1), (900.0, 2)]
    rows = [
        team_row(league=None, golddiffat15=gold_diff, result=result)
        for gold_diff, result in cases
    ]
    assert_same_rows(
        ask("early_game_by_league", [*rows, team_row()]), [(None, 2, 200.0, 1, 50.0)]
    )


def test_first_objective_winrate(ask):
    rows = [
        team_row(firstblood=1, firstdragon=1, firstbaron=2),
        team_row(firstblood=1, result=0),
    ]
    expected = [
        ("blood", 2, 1, 50.0),
        ("dragon", 1, 1, 100.0),
        ("herald", 0, 0, None),
        ("baron", 0, 0, None),
    ]
    assert_same_rows(
        ask("first_objective_winrate", [*rows, team_row(firstherald=1, result=None)]),
        expected,
    )


def test_kill_participation(ask):
    rows = [team_row(teamkills=kills) for kills in (2, 4, None)] + [
        player_row(teamkills=50)
    ]
    rows += [
        team_row(side="Red", teamkills=0),
        player_row(side="Red"),
        player_row(assists=None),
    ]
    rows += [team_row(gameid=None), player_row(gameid=None)]
    expected = [(5, 4, 125.0), (5, 0, None), (None, 4, None), (5, None, None)]
    assert_same_rows([row[-3:] for row in ask("kill_participation", rows)], expected)


def test_trio_share_denominator_excludes_trios_below_min_games(ask):
    rows = (
        make_team_rows("CBAA", 1, 15)
        + [team_row("DEF", result=None)] * 4
        + make_team_rows("GHI", 2)
    )
    expected = [(*"ABC", 16, 1, 6.3, 80.0), (*"DEF", 4, None, None, 20.0)]
    assert_same_rows([row[2:] for row in ask("synergies_trio", rows)], expected)


def test_pick_shares_sum_to_100_with_null_grouping_key(ask):
    actual = ask(
        "champion_pick_share",
        [team_row("AAB", split=None), team_row(["A", ""], split=None)],
    )
    expected = [
        ("LCK", None, "16.01", "A", 3, 4, 75.0),
        ("LCK", None, "16.01", "B", 1, 4, 25.0),
    ]
    assert_same_rows(actual, expected)


def test_frequent_itemsets_require_min_support_and_include_subsets(ask):
    rows = (
        make_team_rows("CAB", 1, 3)
        + make_team_rows("DE", 3)
        + make_team_rows("Z", 3993)
        + make_team_rows("", 50)
        + make_team_rows("XY", 9, patch=None)
    )
    expected = [
        ("16.01", [*itemset], len(itemset), 4, 1, 0.1)
        for itemset in ("AB", "AC", "BC", "ABC")
    ]
    assert_same_rows(ask("frequent_champion_sets", rows), expected)


def test_lane_matchups_count_both_directions_and_exclude_ambiguous_pairs(ask):
    rows = [
        row for i in range(5) for row in game(f"g{i}", "A", "B", blue_wins=i > 0)
    ] * 2
    actual = ask("lane_matchups", [*rows, player_row(gameid="g4", champion="C")])
    assert_same_rows(
        actual,
        [("top", "A", "B", 4, 3, 75.0, None), ("top", "B", "A", 4, 1, 25.0, None)],
    )


def test_leaderboard_ranks_ties_equally_and_treats_zero_deaths_as_one(ask):
    deaths = {"ghost": 0, "one": 1, "other": 1, "last": 5}
    rows = [
        player_row(playername=name, deaths=deaths[name], game=n)
        for name in deaths
        for n in (1, 2, 3)
    ]
    actual = ask("player_leaderboard", rows + [player_row(playername="repeated")] * 3)
    expected = [
        ("ghost", 15.0, 1),
        ("one", 5.0, 2),
        ("other", 5.0, 2),
        ("last", 1.0, 4),
    ]
    assert_same_rows(
        [(row.playername, row.kda, row.kda_rank) for row in actual], expected
    )


def test_leaderboard_groups_null_keys_skips_missing_values_deduplicates_and_avoids_overflow(
    ask,
):
    overrides = {
        "gameid": None,
        "league": None,
        "kills": 2**31 - 1,
        "assists": 1,
        "deaths": 1,
    }
    games = [("A", 100.0, 3.0), ("", 200.0, None), (None, None, None)]
    rows = [
        player_row(champion=champion, dpm=dpm, vspm=vspm, **overrides)
        for champion, dpm, vspm in games
    ]
    actual = ask(
        "player_leaderboard", [*rows, *rows, player_row(league=None, assists=None)]
    )
    assert_same_rows(
        actual,
        [(None, "Spring", "top", "p", 3, 3, 1, 2.0**31, 150.0, None, 3.0, None, 1)],
    )


def test_out_of_order_revision_has_empty_validity_interval(ask):
    feed = messages(game("g1"), 1, 0) * 2 + messages(
        game("g1", blue_wins=False), 2, 20, minute=9
    )
    feed += messages(game("g1", datacompleteness="ignore"), 3, 40, minute=5)

    def minute_offset(timestamp):
        return timestamp and (timestamp.astimezone(UTC) - FEED_START) // timedelta(
            minutes=1
        )

    history = sorted(ask("game_revision_history", feed=feed))
    assert [
        (
            *row[1:5],
            minute_offset(row.valid_from),
            minute_offset(row.valid_to),
            row.is_current,
        )
        for row in history
    ] == [
        (1, 12, "16.01", "X", 0, 5, False),
        (2, 12, "16.01", "Y", 9, 9, False),
        (3, 0, None, None, 5, None, True),
    ]


def test_flex_picks_exclude_primary_role_and_unknown_positions(ask):
    rows = [
        player_row(position=position) for position in ("mid", "mid", "top", "coach")
    ]
    assert_same_rows(
        ask("flex_picks", [*rows, player_row(result=0)]),
        [("A", "mid", "top", 2, 40.0, 50.0)],
    )


def test_patch_calendar(ask):
    rows = game("g1") + game("g2", date="2026-03-09") + game("g3", date="TBD")
    rows += game("g4", league="LEC", date="2026-03-04") + game(
        "g5", league=None, date="2026-01-01"
    )
    expected = [("LCK", "16.01", date(2026, 3, 1), date(2026, 3, 9), 2, 0)]
    expected += [("LEC", "16.01", date(2026, 3, 4), date(2026, 3, 4), 1, 3)]
    assert_same_rows(ask("patch_calendar", rows), expected)


def test_side_advantage_deduplicates_games(ask):
    rows = (
        game("g1") * 4
        + make_team_rows("", 4, patch="16.02")
        + make_team_rows("", 0, 4, patch="16.03")
    )
    actual = {
        row.patch: (row.games, row.favoured_side) for row in ask("side_advantage", rows)
    }
    assert actual == {"16.01": (1, None), "16.02": (4, "Blue"), "16.03": (4, "Red")}


def test_tier_list_deduplicates_wins_before_ranking(ask):
    actual = ask(
        "champion_tier_list", make_team_rows("A", 1) * 5 + make_team_rows("B", 60, 40)
    )
    assert_same_rows(
        [row[2:] for row in actual], [("B", 100, 60, 50.2, 1), ("A", 1, 1, 20.65, 2)]
    )


def test_refresh_fully_overwrites_previous_model(ask):
    old_rows = [row for i in range(4) for row in game(f"old{i}", blue_wins=i < 2)]
    counts = ask(
        "refresh_model",
        old_rows,
        files={"new.csv": csv_lines(game("new", bans=("K", "")))},
    )
    assert {row.item: row[1:] for row in counts} == {
        "dim_game": (4, 1),
        "dim_league": (1, 1),
        "dim_date": (1, 1),
        "dim_champion": (10, 10),
        "fact_player_game": (40, 10),
        "fact_team_game": (8, 2),
        "fact_draft_pick": (40, 10),
        "fact_draft_ban": (0, 1),
        "fact_champion_stats": (10, 10),
        "fact_synergies_duo": (20, 0),
        "errors": (6, 6),
        "warnings": (0, 1),
    }
