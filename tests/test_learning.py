"""Tests for ML models: holdout accuracy, data leakage and recovery of synthetic patterns."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from draftlens.learning import (
    anomalies,
    archetypes,
    forecast,
    queries,
    scouting,
    styles,
    substitutes,
    win_models,
)
from draftlens.sources.tables import read_staging
from draftlens.sqltext import load_sql
from tests.builders import make_df, game, player_row, team_row
from tests.compare import sql_to_pandas


def compute_auc(labels, scores):
    wins = labels.sum()
    return (
        (scores.rank()[labels == 1].sum() - wins * (wins + 1) / 2)
        / wins
        / (len(labels) - wins)
    )


def load_champion_games(data_dir):
    return sql_to_pandas(
        data_dir,
        f"""SELECT playername, champion, playoffs FROM (SELECT DISTINCT * FROM ({load_sql("player_rows")}))
            WHERE playername <> '' AND champion <> ''""",
    )


def test_draft_predicts_playoff_wins(spark, large_season):
    predictions = queries.draft_win_probability(spark, large_season).toPandas()
    assert predictions.gameid.is_unique
    assert compute_auc(predictions.blue_result, predictions.blue_win_probability) > 0.62


def test_pick_order_does_not_matter_and_unseen_champions_are_neutral(spark):
    rows = [row for i in range(20) for row in game(f"g{i}")]
    rows += game("a", playoffs=1) + game("b", "EDCBA", "JIHGF", playoffs=1)
    rows += game("c", "KLMNO", "PQRST", playoffs=1)
    a, b, c = (
        row[2]
        for row in sorted(
            win_models.draft_win_probability(make_df(spark, rows)).collect()
        )
    )
    assert a == b > c > 0.5


FLIPPED_PLAYOFF_RESULTS = {"result": "IF(playoffs = 1, 1 - result, result)"}
HOLDOUT_CASES = [
    (win_models.early_win_probability, FLIPPED_PLAYOFF_RESULTS, "result"),
    (win_models.draft_win_probability, FLIPPED_PLAYOFF_RESULTS, "blue_result"),
    (
        scouting.champion_recommendations,
        {"champion": "IF(playoffs = 1, 'Z', champion)"},
        "",
    ),
    (
        forecast.next_patch_presence_forecast,
        {"pick1": "IF(patch = '10.10', ban1, pick1)"},
        "actual_pct",
    ),
]


@pytest.mark.parametrize(("job", "tampering", "label"), HOLDOUT_CASES)
def test_held_out_rows_do_not_influence_predictions(
    spark, season, job, tampering, label
):
    staging_df = read_staging(spark, season)
    perturbed_df = staging_df.withColumns(
        {name: F.expr(expr) for name, expr in tampering.items()}
    )
    before, after = (job(df).drop(label) for df in (staging_df, perturbed_df))
    pd.testing.assert_frame_equal(
        before.orderBy(*before.columns).toPandas(),
        after.orderBy(*after.columns).toPandas(),
        rtol=1e-9,
    )


def test_player_style_clusters_are_compact_and_converged(spark, season):
    players = queries.player_style_clusters(spark, season).toPandas()
    features = players[list(styles.STYLE_FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(players["style"]).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4] and players.games.min() >= 3
    assert (distances.argmin(axis=1) == players["style"]).mean() >= 0.98
    assert distances.min(axis=1).sum() <= 0.25 * (scaled**2).to_numpy().sum()


def test_style_clustering_handles_single_player(spark):
    rows = [
        player_row(gameid=f"g{n}", damageshare=0.2, vspm=1.0, cspm=8.0)
        for n in range(3)
    ]
    actual = styles.player_style_clusters(make_df(spark, rows * 2)).collect()
    assert [(row.playername, row.games, row.style) for row in actual] == [("p", 3, 0)]


@pytest.mark.parametrize("folder", ["large_season", "awkward"])
def test_similar_pools_approximate_brute_force_search(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    games = load_champion_games(data_dir)
    pools = pd.crosstab(games.playername, games.champion)
    pools = pools[pools.sum(axis=1) >= 5]
    unit_vectors = pools.to_numpy() / np.linalg.norm(pools, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, -1)

    actual = queries.similar_champion_pools(spark, data_dir).toPandas()
    player_idx, peer_idx = (
        pools.index.get_indexer(actual[name]) for name in ("playername", "peer")
    )
    assert len(actual) == len(set(zip(player_idx, peer_idx))) == 3 * len(pools)
    np.testing.assert_allclose(actual.similarity, cosines[player_idx, peer_idx])
    expected = -np.sort(-cosines)[player_idx, actual.place - 1]
    assert (actual.similarity >= expected - 0.02).mean() >= 0.95


def test_recommendations_beat_popularity_baseline_in_playoffs(spark, season):
    games = load_champion_games(season)
    train_pools, test_pools = (
        games[games.playoffs == stage].groupby("playername").champion.agg(set)
        for stage in (0, 1)
    )
    popularity = (
        train_pools.explode()
        .value_counts()
        .sort_index()
        .sort_values(ascending=False, kind="stable")
    )
    baseline = train_pools.map(
        lambda pool: [name for name in popularity.index if name not in pool][:5]
    )
    recommendations = queries.champion_recommendations(spark, season).toPandas()
    recommended_pools = recommendations.groupby("playername").champion.agg(set)

    def count_hits(suggested):
        return sum(
            len(test_pools.get(player, set()) & set(names))
            for player, names in suggested.items()
        )

    assert all(
        len(recommended_pools[player] - pool) == 5
        for player, pool in train_pools.items()
    )
    assert count_hits(recommended_pools) >= 3 * count_hits(baseline) >= 90


def test_recommendations_are_limited_to_unplayed_champions(spark):
    pools = {"few": "A", "other": "CC", "all": "ABBC"}
    rows = [
        player_row(playername=player, champion=champion, game=i)
        for player, pool in pools.items()
        for i, champion in enumerate(pool)
    ]
    recommendations = sorted(
        scouting.champion_recommendations(make_df(spark, rows)).collect()
    )
    assert recommendations == [
        ("few", 1, "C"),
        ("few", 2, "B"),
        ("other", 1, "A"),
        ("other", 2, "B"),
    ]


def test_forecast_beats_previous_patch_baseline(spark, season):
    predictions = queries.next_patch_presence_forecast(spark, season).toPandas()
    errors = (
        predictions[["forecast_pct", "previous_pct"]]
        .sub(predictions.actual_pct, axis=0)
        .pow(2)
        .sum()
    )
    assert (predictions.forecast_pct >= 0).all()
    assert errors.forecast_pct < 0.8 * errors.previous_pct


def test_forecast_holds_out_the_numerically_latest_patch(spark):
    rows = [
        team_row("AB", gameid="g1", patch="9.24"),
        team_row("A", "A", gameid="g2", patch="9.24"),
        team_row("BC", gameid="g3", patch="10.01"),
        team_row("A", gameid="g4", patch="10.1"),
        team_row("A", gameid="g5", league="LEC"),
    ]
    result_df = forecast.next_patch_presence_forecast(make_df(spark, rows)).drop(
        "forecast_pct"
    )
    assert sorted(result_df.collect()) == [
        ("LCK", "A", "10.01", 150, 0),
        ("LCK", "B", "10.01", 50, 100),
    ]


def test_archetypes_recover_injected_cores(spark):
    rng = random.Random(4)
    core_specs = [
        ("ABC", "16.01", 30, 1),
        ("XYZ", "16.01", 10, 0),
        ("XYZ", "16.02", 20, 0),
    ]
    rows = [
        team_row(
            [*core, *rng.sample("GHIJKLMNOP", 2)],
            patch=patch,
            result=result,
            gameid=f"g{i}",
        )
        for core, patch, count, result in core_specs
        for i in range(count)
    ]
    actual = archetypes.draft_archetypes(
        make_df(spark, [*rows, team_row("AB")]), archetypes=2
    ).collect()
    assert sorted(
        ("".join(r.core_champions), r.patch, r.share_pct, r.winrate_pct) for r in actual
    ) == [
        ("ABC", "16.01", 75, 100),
        ("XYZ", "16.01", 25, 0),
        ("XYZ", "16.02", 100, 0),
    ]


def test_duplicated_game_does_not_form_archetype(spark):
    actual = archetypes.draft_archetypes(make_df(spark, game("g1") * 50)).collect()
    assert [(row.core_champions, row.cohesion, row.lineups) for row in actual] == [
        ([], 0, 2)
    ]


def sample_skewed_lineup(rng):
    """Sample one of ten champions for each role, with geometrically decreasing weights."""
    return [
        f"{role}{rng.choices(range(10), [0.6**n for n in range(10)])[0]}"
        for role in "abcde"
    ]


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize(
    "cores", [[], [["a3", "b4", "c2"], ["a3", "d0", "e6"], ["c2", "d5", "e3"]]]
)
def test_archetypes_recover_overlapping_cores_despite_skewed_popularity(
    spark, seed, cores
):
    rng, rows = random.Random(seed), []
    for i in range(3000):
        injected_core = rng.choice([*cores, [], [], [], []])
        lineup = {
            champion[0]: champion
            for champion in sample_skewed_lineup(rng) + injected_core
        }
        rows.append(team_row(lineup.values(), gameid=f"g{i}"))
    actual = archetypes.draft_archetypes(make_df(spark, rows)).collect()
    assert sorted(row.core_champions for row in actual) == [[], *cores]
    # Each core is injected into 1/7 of the lineups; by chance, its pairs would co-occur about half as often.
    assert all(
        0.35 < row.cohesion < 0.65 if row.archetype else row.cohesion == 0
        for row in actual
    )


def test_random_bans_yield_almost_no_substitutes(spark):
    rng, rows = random.Random(5), []
    for i in range(600):
        bans = [[f"{role}{rng.randrange(10)}" for role in "abcde"] for _ in range(2)]
        rows += game(
            f"g{i}", sample_skewed_lineup(rng), sample_skewed_lineup(rng), bans=bans
        )
    assert substitutes.champion_substitutes(make_df(spark, rows)).count() <= 1


def test_extreme_gold_lead_is_not_clipped_when_scoring(spark):
    rows = [
        team_row(gameid=f"g{n}", result=n % 2, golddiffat15=100.0 * (n % 2 - 0.5))
        for n in range(4)
    ]
    rows += [team_row(playoffs=1, golddiffat15=lead) for lead in (30_000.0, 40_000.0)]
    large, larger = sorted(
        win_models.early_win_probability(make_df(spark, rows)).collect()
    )
    assert 0.5 < large.win_probability < larger.win_probability


def test_inconsistent_games_are_flagged_with_reason(spark):
    rows = [row for i in range(40) for row in game(f"g{i}", gamelength=1700 + 5 * i)]
    rows += (
        game("lost", result=0)
        + game("won", result=1)
        + game("mirror", teams="XX")
        + game("twice") * 2
    )
    rows += game("revised") + game("revised", towers=3) + game("unknown", result=None)
    rows += [
        team_row(gameid="half", gamelength=9000),
        *game("open", result=None, gamelength=9000),
    ]
    assert dict(
        anomalies.detect_anomalous_games(make_df(spark, rows))
        .select("gameid", "reason")
        .collect()
    ) == {
        "lost": "no_winner",
        "won": "two_winners",
        "mirror": "same_team",
        "revised": "conflicting_reports",
        "half": "distance",
        "open": "distance",
    }


def test_injected_substitute_ranks_first(spark):
    rng = random.Random(6)
    rows = []
    for i in range(120):
        is_banned = i % 2
        top_pick = rng.choice("SSSU" if is_banned else "AAAU")
        rows += game(f"g{i}", top_pick + "BCDE", bans=("", "A" * is_banned))
    actual = (
        substitutes.champion_substitutes(make_df(spark, rows))
        .filter("champion = 'A'")
        .collect()
    )
    best = min(actual, key=lambda row: row.place)
    assert (best.substitute, best.primary_role, best.teammate_lift) == ("S", "top", 0)


def test_multivariate_outlier_is_flagged(spark):
    rng = random.Random(8)

    def make_game(gameid, minutes, vision_minutes, **overrides):
        vision = (
            None if vision_minutes is None else 8 * vision_minutes + rng.gauss(0, 3)
        )
        return game(
            gameid, gamelength=round(60 * minutes), visionscore=vision, **overrides
        )

    rows = (
        make_game("misfit", 25, 38)
        + make_game("no vision", 40, None)
        + make_game("wild", 30, 1e9)
    )
    for i in range(400):
        minutes = rng.uniform(22, 42)
        rows += make_game(f"g{i}", minutes, minutes)
    outlier, extreme = sorted(
        anomalies.detect_anomalous_games(make_df(spark, rows)).collect()
    )
    assert (outlier.gameid, extreme.gameid, extreme.figure) == (
        "misfit",
        "wild",
        "vision",
    )
    assert outlier.expected == pytest.approx(
        {"minutes": 38, "vision": 400}[outlier.figure], rel=0.05
    )


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (queries.early_win_probability, "win_probability"),
        (queries.draft_win_probability, "blue_win_probability"),
        (queries.player_style_clusters, "style"),
        (queries.champion_recommendations, "place"),
        (queries.draft_archetypes, "share_pct"),
        (queries.next_patch_presence_forecast, "forecast_pct"),
        (queries.champion_substitutes, "banned_lift"),
        (queries.unusual_games, "distance"),
    ],
)
def test_dirty_rows_give_finite_results(spark, awkward, query, column):
    assert np.isfinite(query(spark, awkward).toPandas()[column].astype(float)).all()
