"""Tests that sketch-based estimates match the exact results within their error bounds."""

import numpy as np
import pytest

from draftlens.analysis import queries
from draftlens.analysis.estimates import BENCHMARK_METRICS, PERCENTILES
from draftlens.sqltext import load_sql
from tests.compare import connect


@pytest.fixture(params=["large_season", "awkward"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_key(rows, n_key_columns):
    values_by_key = {tuple(row[:n_key_columns]): row[n_key_columns:] for row in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key


def query_exact_results(data_dir, statement, n_key_columns):
    with connect(data_dir) as connection:
        return index_by_key(connection.sql(statement).fetchall(), n_key_columns)


def assert_counts_are_close(estimated, exact):
    assert estimated.keys() == exact.keys()
    for key, counts in exact.items():
        assert estimated[key] == pytest.approx(counts, rel=0.05, abs=2)


def test_approx_active_players_within_tolerance(spark, data_dir):
    statement = f"""
        WITH seen AS (
            SELECT DISTINCT league, playername, ({load_sql("game_day")}) AS day
            FROM ({load_sql("player_rows")}) WHERE playername <> ''
        )
        SELECT d.league, d.day, count(*) FILTER (s.day = d.day), count(DISTINCT playername)
        FROM (SELECT DISTINCT league, day FROM seen) d
        JOIN seen s ON s.league IS NOT DISTINCT FROM d.league AND s.day BETWEEN d.day - 27 AND d.day
        GROUP BY ALL
    """
    estimated = index_by_key(
        queries.approx_active_players(spark, data_dir).collect(), 2
    )
    assert_counts_are_close(estimated, query_exact_results(data_dir, statement, 2))


def test_approx_player_percentiles_within_rank_error(spark, data_dir):
    statement = f"""
        SELECT patch, position, metric, count(*), list(value ORDER BY value)
        FROM ({load_sql("player_rows")}) UNPIVOT (value FOR metric IN ({", ".join(BENCHMARK_METRICS)}))
        WHERE isfinite(value)
        GROUP BY ALL
    """
    groups = query_exact_results(data_dir, statement, 4)
    estimated = index_by_key(
        queries.approx_player_percentiles(spark, data_dir).collect(), 4
    )
    assert estimated.keys() == groups.keys()
    for key, (values,) in groups.items():
        for quantile, estimate in zip(
            PERCENTILES.values(), estimated[key], strict=True
        ):
            lower_rank, upper_rank = (
                np.searchsorted(values, estimate, side) for side in ("left", "right")
            )
            assert lower_rank < upper_rank
            assert lower_rank - 1 <= (quantile + 0.005) * len(values)
            assert upper_rank + 1 >= (quantile - 0.005) * len(values)
