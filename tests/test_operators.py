"""Compare distributed operators with brute-force results, using settings that force large-data code paths."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from draftlens.operators import minimize as minimize_module
from draftlens.operators.components import connected_components
from draftlens.operators.distinct import deduplicate_matches
from draftlens.operators.duels import decided_games
from draftlens.operators.minimize import minimize
from draftlens.operators.neighbours import nearest_neighbours
from draftlens.operators.pagerank import pagerank
from draftlens.operators.sequences import number_runs, preceding_sum, rank_descending
from draftlens.schema import MATCH_COLUMNS, TEXT_COLUMNS
from tests.builders import make_df, game, team_row
from tests.compare import assert_same_rows


@pytest.fixture
def events(spark, configure):
    """Return skewed events whose hot key has a long run of equal values, to be split across many partitions."""
    configure(
        {
            "spark.sql.shuffle.partitions": "37",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["hot"] * 8 + ["cold", None]),
            time,
            1 if 80 < time < 190 else rng.randrange(2),
        )
        for time in range(300)
    ]
    return spark.createDataFrame(
        [*rows, ("lone", 0, 0)], "key string, time int, value int"
    )


def test_runs_and_preceding_sums_span_partitions(events):
    numbered_df = number_runs(events, ["key"], ["time"], F.col("value"))
    actual = preceding_sum(
        numbered_df, ["key"], "value", 10, "before", block_rows=16
    ).collect()
    expected, history_by_key, run_starts = [], {}, {}
    for key, time, value in events.orderBy("time").collect():
        history = history_by_key.setdefault(key, [])
        if history[-1:] != [value]:
            run_starts[key] = len(history) + 1
        expected.append(
            (key, time, value, len(history) + 1, run_starts[key], sum(history[-10:]))
        )
        history.append(value)
    assert_same_rows(actual, expected)


def test_rank_preserves_ties_across_partitions(events):
    window_rank = F.rank().over(Window.partitionBy("key").orderBy(F.desc("value")))
    ranked_df = rank_descending(events, ["key"], ["value"], "time", "place")
    assert_same_rows(
        ranked_df.collect(), events.withColumn("place", window_rank).collect()
    )


def test_deduplication_keeps_rows_that_differ_in_any_column(spark):
    null_row = dict.fromkeys(MATCH_COLUMNS)
    rows = [null_row] + [
        {**null_row, name: value}
        for name in MATCH_COLUMNS
        for value in (["", "x"] if name in TEXT_COLUMNS else [0, 1])
    ]
    negative_zero_row = {**null_row, "dpm": -0.0}
    assert deduplicate_matches(
        make_df(spark, [*rows, *rows, negative_zero_row]), "gameid"
    ).count() == len(rows)


def test_decided_games_excludes_ambiguous_games(spark):
    rows = [
        *game("repeated") * 3,
        *game("conflict"),
        team_row("ABCDE", gameid="conflict", teamname="X", towers=1),
        *game("third side"),
        team_row(gameid="third side", side=None),
        *game("half")[:6],
        *game("both lost", result=0),
        *game("mirror", teams="XX"),
        *game("unnamed", teams=["X", ""]),
        *game(None),
    ]
    games_df = decided_games(make_df(spark, rows)).select("gameid", "winner", "loser")
    assert games_df.collect() == [("repeated", "X", "Y")]


def test_connected_components_on_long_chain_and_star(spark):
    chain = [(f"c{n}", f"c{n + 1}") for n in range(400)]
    star = [("h", f"h{n}") for n in range(400)]
    edges_df = spark.createDataFrame(
        [*chain, *star, ("p", "p1"), ("p1", "p")], "a string, b string"
    )
    labels = connected_components(edges_df).collect()
    assert len(labels) == 804
    assert len({row.component for row in labels}) == 3
    assert all(row.node[0] == row.component[0] for row in labels)


def test_pagerank_matches_exact_solution_for_each_graph(spark):
    rng = random.Random(5)
    dense = [
        ("dense", f"n{a}", f"n{b}", rng.randint(1, 9))
        for a in range(12)
        for b in range(a)
    ]
    star = [("star", "hub", "x", 1), ("star", "hub", "y", 1)]
    edges_df = spark.createDataFrame(
        dense + star, "graph string, a string, b string, weight long"
    )
    ranks = {row.node: row.rank for row in pagerank(edges_df).collect()}
    weights = np.zeros((12, 12))
    weights[np.tril_indices(12, -1)] = [edge[3] for edge in dense]
    weights += weights.T
    expected = np.linalg.solve(
        np.eye(12) - 0.85 * weights / weights.sum(0), np.full(12, 0.15 / 12)
    )
    assert [ranks[f"n{node}"] for node in range(12)] == pytest.approx(
        expected, rel=1e-5
    )
    assert ranks["hub"] == pytest.approx(0.9 / 1.85)


def test_minimize_backtracks_and_restarts(spark, monkeypatch):
    monkeypatch.setattr(minimize_module, "_HISTORY", 4)
    # The curvature is underestimated, so the initial steps overshoot.
    params_df = spark.range(1, 4).withColumn("curvature", F.lit(1.0))

    def compute_gradient(point_df):
        return point_df.select("id", (F.col("id") + 3) * (F.col("value") - F.col("id")))

    solution = dict(minimize(params_df, "id", compute_gradient, 1e-4).collect())
    assert solution == pytest.approx({1: 1, 2: 2, 3: 3}, abs=1e-4)


def make_unit_vectors(spark, matrix):
    matrix = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    rows = [
        (
            str(index),
            [f"t{term:02}" for term in np.flatnonzero(row)],
            row[row > 0].tolist(),
        )
        for index, row in enumerate(matrix)
    ]
    return (
        spark.createDataFrame(
            rows, "id string, terms array<string>, weights array<double>"
        ),
        matrix,
    )


def test_nearest_neighbours_on_unclustered_data_with_many_duplicates(spark):
    noise = np.random.default_rng(1).exponential(size=(400, 30))
    vectors_df, matrix = make_unit_vectors(
        spark, np.vstack([noise, np.tile(noise[0], (200, 1))])
    )
    cosines = matrix @ matrix.T
    np.fill_diagonal(cosines, -1)
    expected = -np.sort(-cosines)
    actual = nearest_neighbours(vectors_df, 3, tile_rows=32).collect()
    assert len({(row.id, row.peer) for row in actual}) == len(actual) == 3 * len(matrix)
    assert all(
        row.similarity == pytest.approx(cosines[int(row.id), int(row.peer)])
        for row in actual
    )
    assert (
        np.mean(
            [
                row.similarity > expected[int(row.id), row.place - 1] - 1e-9
                for row in actual
            ]
        )
        > 0.9
    )


@pytest.mark.parametrize("size", [1, 3, 5])
def test_nearest_neighbours_on_few_orthogonal_vectors(spark, size):
    vectors_df, _ = make_unit_vectors(spark, np.eye(size))
    actual = nearest_neighbours(vectors_df, 3).collect()
    assert [row.similarity for row in actual] == [0] * size * min(3, size - 1)
