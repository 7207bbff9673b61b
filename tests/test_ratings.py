"""Compare iterative ratings with single-machine reference solutions."""

import numpy as np
import pandas as pd
import pytest

from draftlens.operators import joins
from draftlens.ratings.elo import team_elo_ratings
from tests.builders import make_df, game


@pytest.fixture(params=["season", "awkward"])
def data_dir(request, monkeypatch, configure):
    """Return a data directory, disabling broadcast joins for `awkward` to cover the many-teams code path."""
    if request.param == "awkward":
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    return request.getfixturevalue(request.param)


def test_games_in_same_week_use_start_of_week_ratings(spark):
    rows = [*game("monday", date="2026-03-02"), *game("sunday", date="2026-03-08")]
    ratings_df = team_elo_ratings(make_df(spark, rows)).select("teamname", "rating")
    assert dict(ratings_df.collect()) == pytest.approx({"X": 1532, "Y": 1468})
