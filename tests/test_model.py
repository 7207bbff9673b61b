"""Tests for fact and dimension tables, using inputs small enough to verify by hand."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from draftlens.functions.numbers import rounded_percent
from draftlens.model.champion_stats import fact_champion_stats
from draftlens.model.dimensions import dim_champion, dim_date, dim_game, dim_league
from draftlens.model.duos import fact_synergies_duo
from draftlens.model.facts import fact_draft_ban, fact_player_game, fact_team_game
from draftlens.operators.rows import complete_rows, filter_by_selection
from tests.builders import make_df, game, player_row, team_row


def make_three_games(**overrides):
    return [
        *game("g1", bans=("Z", ""), **overrides),
        *game("g2", bans=("Z", ""), **overrides),
        *game("g3", red="FGHIK", blue_wins=False, bans=("ZJ", ""), **overrides),
    ]


def test_champion_stats_count_per_game_and_omit_ban_only_champions(spark):
    stats = {
        row.champion: row[4:]
        for row in fact_champion_stats(make_df(spark, make_three_games())).collect()
    }
    assert sorted(stats) == list("ABCDEFGHIJK")
    assert stats["A"] == ("top", 3, 2, 0, 100.0, 0.0, 100.0, 66.7, 3)
    assert stats["G"] == ("jng", 3, 1, 0, 100.0, 0.0, 100.0, 33.3, 3)
    assert stats["J"] == ("sup", 2, 0, 1, 66.7, 33.3, 100.0, 0.0, 3)
    assert stats["K"] == ("sup", 1, 1, 0, 33.3, 0.0, 33.3, 100.0, 3)


def test_null_split_gives_null_rates_except_win_rate(spark):
    stats_df = fact_champion_stats(make_df(spark, make_three_games(split=None)))
    assert stats_df.filter("champion = 'J'").first()[5:] == (
        2,
        0,
        0,
        None,
        None,
        None,
        0.0,
        None,
    )


def test_null_result_counts_as_pick_but_not_win(spark):
    rows = [team_row("A", gameid="g1"), team_row("AB", gameid="g2", result=None)]
    stats_df = fact_champion_stats(make_df(spark, rows)).orderBy("champion")
    actual = stats_df.select("primary_role", "picks", "wins", "winrate_pct").collect()
    assert actual == [(None, 2, 1, 50.0), (None, 1, None, None)]


def test_duo_pick_rate_is_computed_over_pairs_meeting_min_games(spark):
    duos = fact_synergies_duo(make_df(spark, make_three_games())).collect()
    assert sorted(row.winrate_pct for row in duos) == [33.3] * 6 + [66.7] * 10
    assert {(row.games, row.pick_rate_pct) for row in duos} == {(3, 6.25)}


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([team_row("AB")] * 2, [("LCK", "A", "B", 4, 4)]),
        ([team_row("ABA")], [("LCK", "A", "B", 2, 2)]),
        (
            [team_row("A", league="LEC", result=0), team_row("B")],
            [("LEC", "A", "B", 1, 0)],
        ),
        ([team_row("AB", gameid=None), team_row("AB", side=None)], []),
    ],
    ids=["repeated row", "listed twice", "across rows", "no key"],
)
def test_duos_pair_all_picks_of_a_side(spark, rows, expected):
    duos_df = fact_synergies_duo(make_df(spark, rows), min_games=1)
    assert (
        duos_df.select("league", "champ1", "champ2", "games", "wins").collect()
        == expected
    )


def test_duos_multiply_duplicate_counts_instead_of_enumerating_pairs(spark):
    duplicates_df = make_df(spark, [team_row("AB")]).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(100_000)))
    )
    assert [row.games for row in fact_synergies_duo(duplicates_df).collect()] == [
        100_000**2
    ]


def test_rates_are_rounded_half_up_from_their_exact_value(spark):
    fractions_df = spark.range(1, 2001).select(
        F.col("id").alias("whole"), F.explode(F.sequence(F.lit(0), "id")).alias("part")
    )
    expected = F.expr("((2000 * part + whole) div (2 * whole)) / 10")
    assert (
        fractions_df.filter(rounded_percent("part", "whole") != expected).count() == 0
    )


def test_dim_game_keeps_both_rows_when_sides_conflict(spark):
    rows = [
        team_row(gamelength=1803),
        team_row(gamelength=1803),
        team_row(side="Red", gamelength=60),
    ]
    assert sorted(
        row.gamelength_min for row in dim_game(make_df(spark, rows)).collect()
    ) == [1.0, 30.1]


def test_region_lookup_uses_exact_league_name(spark):
    expected = {
        "LCK CL": "Korea",
        "lck": "Other",
        "Worlds 2026": "International",
        None: "Other",
    }
    leagues_df = dim_league(
        make_df(spark, [team_row(league=league) for league in expected])
    )
    assert dict(leagues_df.collect()) == expected


def test_dim_date_derives_calendar_attributes(spark):
    rows = [
        team_row(date=text) for text in ("2027-01-01", "2026", "", "2026-02-30", None)
    ]
    rows += [team_row(date="2026-03-01T09:00", patch="16.02"), player_row()]
    assert dim_date(make_df(spark, rows)).orderBy("date").collect() == [
        (None,) * 8,
        (date(2026, 3, 1), 2026, 3, "March", 9, 0, "Sunday", "16.01"),
        (date(2027, 1, 1), 2027, 1, "January", 53, 5, "Friday", "16.01"),
    ]


def test_primary_role_is_most_played_with_alphabetical_tiebreak(spark):
    picks = [
        ("A", "top"),
        ("A", "mid"),
        ("B", "bot"),
        ("B", "sup"),
        ("B", "sup"),
        ("", "coach"),
    ]
    rows = [
        player_row(champion=champion, position=position) for champion, position in picks
    ]
    champions = dim_champion(make_df(spark, [*rows, team_row("Z")])).collect()
    assert sorted(champions) == [("", "coach", 99), ("A", "mid", 3), ("B", "sup", 5)]


def test_bans_skip_empty_slots_without_renumbering_or_trimming(spark):
    rows = [team_row(bans=["A", None, "A", "", " "]), player_row(ban1="B")]
    bans = (
        fact_draft_ban(make_df(spark, rows)).select("ban_order", "champion").collect()
    )
    assert sorted(bans) == [(1, "A"), (3, "A"), (5, " ")]


def test_facts_require_position_and_exact_completeness_value(spark):
    rows = [
        player_row(position=None),
        player_row(datacompleteness="Complete"),
        player_row(kills=None),
    ]
    staging_df = complete_rows(make_df(spark, rows))
    assert [row.kp_raw for row in fact_player_game(staging_df).collect()] == [None]
    assert fact_team_game(staging_df).isEmpty()


def test_slice_filter_ignores_empty_selections(spark):
    df = make_df(
        spark, [team_row(league=league) for league in ("LCK", "LEC", "LPL", None)]
    )
    filtered_df = filter_by_selection(df, league=["LCK", "LEC"], split=[], patch=None)
    assert sorted(row.league for row in filtered_df.collect()) == ["LCK", "LEC"]
