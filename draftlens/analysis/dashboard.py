"""Build all dashboard panels for multiple selections at once from the star schema.

Facts are pre-aggregated by slice, so only the aggregates are replicated for each matching selection.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftlens.analysis.gameplay import FIRST_OBJECTIVES, is_ahead
from draftlens.analysis.meta import with_rates
from draftlens.analysis.selections import (
    matches_role_filter,
    match_selections,
    aggregate_duos_by_selection,
)
from draftlens.analysis.synergy import duo_sort_order
from draftlens.functions.dates import is_numbered_patch
from draftlens.functions.match import has_outcome, is_win
from draftlens.functions.numbers import percent
from draftlens.model.star import Model
from draftlens.operators.distinct import count_games_in_overlapping_groups
from draftlens.operators.draft import sum_draft_counts
from draftlens.operators.joins import lookup_join
from draftlens.operators.ranking import top_k_per_group
from draftlens.operators.rows import union_all
from draftlens.schema import SLICE_KEYS
from draftlens.sources.scratch import checkpoint


def build_dashboard_panels(
    model: Model, selections: DataFrame, k: int = 10, min_picks: int = 10
) -> DataFrame:
    """Return one ``value`` per ``filter_id``, ``panel``, ``item``, ``item2`` and ``measure``.

    Each panel matches the analysis of the same name applied to the selected rows. Role filters apply
    to champions and duos before ranking, but do not affect game totals.
    """
    roles = model["dim_champion"].select(
        F.col("champion_name").alias("champion"), "primary_role"
    )
    duos = aggregate_duos_by_selection(model["fact_synergies_duo"], roles, selections)
    top_duos = top_k_per_group(duos, ["filter_id"], duo_sort_order(), k)
    return union_all(
        [
            *_build_champion_panels(model, roles, selections, k, min_picks),
            _unpivot_panel(
                "top_duos",
                top_duos,
                ["champ1", "champ2"],
                "place",
                "games",
                "winrate_pct",
            ),
            _build_position_panel(model["fact_player_game"], selections),
            _build_objective_panel(model["fact_team_game"], selections),
            _build_league_panel(model["fact_team_game"], selections),
        ]
    )


def _unpivot_panel(
    name: str, df: DataFrame, item_cols: list[str], *measures: str
) -> DataFrame:
    item2 = F.col(item_cols[1]) if item_cols[1:] else F.lit(None).cast("string")
    id_cols = [
        "filter_id",
        F.lit(name).alias("panel"),
        F.col(item_cols[0]).alias("item"),
        item2.alias("item2"),
    ]
    value_cols = [F.col(measure).cast("double").alias(measure) for measure in measures]
    return df.unpivot(id_cols, value_cols, "measure", "value")


def _sum_by_selection(
    df: DataFrame, selections: DataFrame, item_col: str, **exprs: Column
) -> DataFrame:
    """Sum each expression by selection and ``item_col``, which is renamed to ``item``."""
    per_slice = df.groupBy(*SLICE_KEYS, F.col(item_col).alias("item")).agg(
        *(F.sum(expr.cast("double")).alias(name) for name, expr in exprs.items())
    )
    grouped = match_selections(per_slice, selections).groupBy("filter_id", "item")
    return grouped.agg(*(F.sum(name).alias(name) for name in exprs))


def _build_champion_panels(
    model: Model, roles: DataFrame, selections: DataFrame, k: int, min_picks: int
) -> list[DataFrame]:
    def join_selections(df: DataFrame) -> DataFrame:
        matched = match_selections(
            df.withColumn("own_patch", F.col("patch")), selections
        )
        return matched.withColumnRenamed("own_patch", "patch")

    def count_games_by(*keys: str) -> DataFrame:
        return checkpoint(
            count_games_in_overlapping_groups(
                model["fact_team_game"], SLICE_KEYS, join_selections, keys
            )
        )

    def get_top_champions(df: DataFrame, measure: str) -> DataFrame:
        return top_k_per_group(df, ["filter_id"], [F.desc(measure), "champion"], k)

    actions = union_all([model["fact_draft_pick"], model["fact_draft_ban"]])
    per_slice = actions.groupBy(*SLICE_KEYS, "champion").agg(
        F.count("pick_order").alias("picks"),
        F.count("ban_order").alias("bans"),
        F.count_if(is_win()).alias("wins"),
    )
    matched = join_selections(per_slice.join(roles, "champion", "left")).withColumn(
        "has_role", matches_role_filter()
    )
    counts = checkpoint(
        sum_draft_counts(matched, "filter_id", "patch", "primary_role", "has_role")
    )
    patch_games = count_games_by("filter_id", "patch")

    season_counts = sum_draft_counts(
        counts.filter("has_role"), "filter_id", "primary_role"
    )
    overview = checkpoint(
        with_rates(season_counts.join(count_games_by("filter_id"), "filter_id", "left"))
    )
    picked = overview.filter(F.col("picks") > 0).withColumn(
        "pick_rate_pct", percent("picks", "total_games")
    )
    top_by_winrate = get_top_champions(
        picked.filter(F.col("picks") >= min_picks), "winrate_pct"
    )
    numbered_patch_counts = counts.filter(F.col("has_role") & is_numbered_patch())
    trend = with_rates(
        numbered_patch_counts.join(patch_games, ["filter_id", "patch"], "left")
    )
    played_patches = join_selections(
        model["fact_team_game"].select(*SLICE_KEYS).distinct()
    ).select("filter_id", "patch")
    champion_counts = (
        union_all([played_patches, counts])
        .groupBy("filter_id", "patch")
        .agg(F.count_if(F.col("picks") > 0).alias("picked_champions"))
    )
    return [
        _unpivot_panel(
            "meta_overview",
            overview,
            ["champion"],
            "picks",
            "bans",
            "presence_pct",
            "winrate_pct",
        ),
        _unpivot_panel(
            "top_champions_by_winrate",
            top_by_winrate,
            ["champion"],
            "place",
            "winrate_pct",
        ),
        _unpivot_panel(
            "top_champions_by_games",
            get_top_champions(picked, "picks"),
            ["champion"],
            "place",
            "picks",
        ),
        _unpivot_panel(
            "champions_per_patch", champion_counts, ["patch"], "picked_champions"
        ),
        _unpivot_panel(
            "role_explorer",
            picked,
            ["champion", "primary_role"],
            "pick_rate_pct",
            "winrate_pct",
        ),
        _unpivot_panel(
            "meta_by_patch", trend, ["champion", "patch"], "presence_pct", "winrate_pct"
        ),
    ]


def _build_position_panel(players: DataFrame, selections: DataFrame) -> DataFrame:
    gold_diff = F.col("gold_diff15")
    sums = _sum_by_selection(
        players.filter(gold_diff.isNotNull() & has_outcome()),
        selections,
        "position",
        wins=is_win(),
        losses=~is_win(),
        lead_in_wins=F.when(is_win(), gold_diff),
        lead_in_losses=F.when(~is_win(), gold_diff),
        ahead=is_ahead(gold_diff),
        wins_ahead=is_ahead(gold_diff) & is_win(),
    )
    measures = {
        "avg_diff_wins": F.try_divide("lead_in_wins", "wins"),
        "avg_diff_losses": F.try_divide("lead_in_losses", "losses"),
        "ahead_winrate_pct": percent("wins_ahead", "ahead"),
    }
    return _unpivot_panel(
        "gold_diff_by_position", sums.withColumns(measures), ["item"], *measures
    )


def _build_objective_panel(teams: DataFrame, selections: DataFrame) -> DataFrame:
    first_objectives = F.array(
        *(F.when(F.col(f"first_{name}") == 1, name) for name in FIRST_OBJECTIVES)
    )
    exploded = teams.filter(has_outcome()).withColumn(
        "objective", F.explode(first_objectives)
    )
    sums = _sum_by_selection(
        exploded, selections, "objective", games=F.lit(1), wins=is_win()
    )
    all_keys = selections.select(
        "filter_id", F.explode(F.lit(list(FIRST_OBJECTIVES))).alias("item")
    )
    measures = {"games": F.zeroifnull("games"), "winrate_pct": percent("wins", "games")}
    objective_stats = lookup_join(
        all_keys, sums, ["filter_id", "item"], "left"
    ).withColumns(measures)
    return _unpivot_panel(
        "first_objective_winrate", objective_stats, ["item"], *measures
    )


def _build_league_panel(teams: DataFrame, selections: DataFrame) -> DataFrame:
    gold_diff = F.col("gold_diff15")
    teams_ahead = teams.filter(is_ahead(gold_diff) & has_outcome())
    sums = _sum_by_selection(
        teams_ahead, selections, "league", games=F.lit(1), wins=is_win(), lead=gold_diff
    )
    measures = {
        "avg_lead": F.try_divide("lead", "games"),
        "ahead_winrate_pct": percent("wins", "games"),
    }
    return _unpivot_panel(
        "early_game_by_league", sums.withColumns(measures), ["item"], *measures
    )
