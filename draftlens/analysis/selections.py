"""Compute dashboard results for all saved selections at once.

A selection filters on lists of leagues, splits, patches and roles. A null or empty list disables that
filter, and a null value matches nothing. Selections are joined to the data only after aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.analysis.meta import (
    ROLLUP_FLAG_COLUMNS,
    ROLLUP_KEY,
    in_every_rollup,
    with_rates,
)
from draftlens.analysis.synergy import duo_sort_order, aggregate_duos
from draftlens.model.dimensions import get_primary_roles
from draftlens.model.duos import fact_synergies_duo
from draftlens.operators.distinct import count_games_in_overlapping_groups
from draftlens.operators.draft import draft_counts, sum_draft_counts
from draftlens.operators.ranking import first_per_group
from draftlens.operators.rows import team_rows
from draftlens.schema import SELECTION_SCHEMA, SLICE_KEYS

_FILTER_COLUMNS = {"league": "leagues", "split": "splits", "patch": "patches"}


def create_ad_hoc_selection(
    spark: SparkSession,
    leagues: Sequence[str] = (),
    splits: Sequence[str] = (),
    patches: Sequence[str] = (),
    primary_roles: Sequence[str] = (),
) -> DataFrame:
    """Create a single-row DataFrame for an unsaved selection, with ``filter_id`` 0."""
    filter_values = map(list, (leagues, splits, patches, primary_roles))
    return spark.createDataFrame([(0, *filter_values)], SELECTION_SCHEMA)


def _is_unfiltered(filter_col: str) -> Column:
    return F.coalesce(F.array_size(filter_col), F.lit(0)) == 0


def matches_role_filter(role_col: str = "primary_role") -> Column:
    """Check whether ``role_col`` passes the selection's role filter in a row from ``match_selections``."""
    return _is_unfiltered("primary_roles") | F.array_contains(
        "primary_roles", F.col(role_col)
    )


def match_selections(df: DataFrame, selections: DataFrame) -> DataFrame:
    """Join each row to the selections that match its slice, adding ``filter_id`` and ``primary_roles``.

    Each selection is expanded into cube cells, with unfiltered dimensions rolled up. This turns the
    matching into an equi-join, so each row is paired only with the selections it matches.
    """
    cells = selections
    for name, filter_col in _FILTER_COLUMNS.items():
        values = F.when(_is_unfiltered(filter_col), F.array(F.lit(None))).otherwise(
            F.array_distinct(F.array_compact(filter_col))
        )
        cells = cells.select(
            "*",
            _is_unfiltered(filter_col).alias(ROLLUP_FLAG_COLUMNS[name]),
            F.explode(values).alias(name),
        )
    cells = cells.select(
        "filter_id", "primary_roles", F.struct(*ROLLUP_KEY).alias("cell")
    )
    expanded = in_every_rollup(df).withColumn("cell", F.struct(*ROLLUP_KEY))
    return expanded.join(cells, "cell").drop("cell", *ROLLUP_KEY)


def meta_overview_by_filter(staging: DataFrame, selections: DataFrame) -> DataFrame:
    """Compute the champion overview per selection. Role filters apply to champions, not game totals."""
    teams = team_rows(staging)
    slice_counts = draft_counts(teams, *SLICE_KEYS).join(
        get_primary_roles(staging), "champion", "left"
    )
    matched = match_selections(slice_counts, selections).filter(matches_role_filter())
    games = count_games_in_overlapping_groups(
        teams, SLICE_KEYS, lambda df: match_selections(df, selections), ["filter_id"]
    )
    counts = sum_draft_counts(matched, "filter_id").join(games, "filter_id", "left")
    return with_rates(counts.fillna({"total_games": 0}))


def best_duo_by_filter(staging: DataFrame, selections: DataFrame) -> DataFrame:
    """Return the duo with the highest win rate for each selection, or nulls if no duo matches."""
    duos = aggregate_duos_by_selection(
        fact_synergies_duo(staging), get_primary_roles(staging), selections
    )
    best_duos = first_per_group(duos, ["filter_id"], duo_sort_order())
    return selections.select("filter_id").join(best_duos, "filter_id", "left")


def aggregate_duos_by_selection(
    duos: DataFrame, roles: DataFrame, selections: DataFrame
) -> DataFrame:
    """Aggregate the matching duo fact rows by selection and champion pair.

    A duo passes the role filter if either champion does. Duos have no patch, so patch filters are ignored.
    """
    duos_with_roles = (
        duos.join(roles.toDF("champ1", "role1"), "champ1", "left")
        .join(roles.toDF("champ2", "role2"), "champ2", "left")
        .withColumn("patch", F.lit(None).cast("string"))
    )
    any_patch_selections = selections.withColumn(
        "patches", F.lit(None).cast("array<string>")
    )
    matched = match_selections(duos_with_roles, any_patch_selections).filter(
        matches_role_filter("role1") | matches_role_filter("role2")
    )
    return aggregate_duos(matched, "filter_id")
