"""Identify the substitutes that teams pick when a champion is banned."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftlens.functions.match import champion_set
from draftlens.functions.numbers import hypergeometric_moments, standardized_excess
from draftlens.model.dimensions import get_primary_roles
from draftlens.operators.duels import decided_games, unpivot_sides
from draftlens.operators.joins import lookup_join
from draftlens.operators.ranking import top_k_per_group
from draftlens.schema import BAN_COLUMNS, PICK_COLUMNS
from draftlens.sources.scratch import materialize

_PAIR_KEY = ["champion", "substitute"]
# A champion's draft status for a side: banned by either side, picked by the opponent, or its own pick.
_SITUATIONS = ("banned", "taken", "teammate")


def champion_substitutes(
    staging: DataFrame, max_substitutes: int = 3, min_z_score: float = 3.5
) -> DataFrame:
    """Rank each champion's statistically significant substitutes within the same primary role.

    ``extra_picks`` is the number of picks after a ban minus the number expected from per-patch rates,
    and ``excess`` is the corresponding z-score. Pairs below ``min_z_score`` are dropped. Each
    ``*_lift`` is the ratio of observed to expected picks of the substitute when the champion is
    banned, picked by the opponent, or picked by the same team.

    The ranking score starts from the ban z-score and adds the opponent-pick z-score. The latter may
    reflect counter picks, so it is capped to at most double the score. Pairs are then penalized by
    their teammate lift, since champions picked together are less likely to be substitutes.
    """
    situation_cols = {
        "banned": [
            f"{side}.{slot}" for side in ("own", "other") for slot in BAN_COLUMNS
        ],
        "taken": [f"other.{slot}" for slot in PICK_COLUMNS],
        "teammate": [f"own.{slot}" for slot in PICK_COLUMNS],
    }
    sides = materialize(
        unpivot_sides(decided_games(staging, "patch", *PICK_COLUMNS, *BAN_COLUMNS))
        .select(
            "own.patch",
            *(champion_set(*situation_cols[name]).alias(name) for name in _SITUATIONS),
        )
        .filter(F.size("teammate") > 0)
    )
    situations = (
        sides.withColumn("lineup", F.col("teammate"))
        .unpivot(["patch", "lineup"], list(_SITUATIONS), "situation", "champions")
        .withColumn("champion", F.explode("champions"))
    )
    roles = get_primary_roles(staging)
    # Fan-out is bounded at 20 champions times 5 picks per side.
    observed = materialize(
        _count_situations(
            situations.withColumn("substitute", F.explode("lineup")), *_PAIR_KEY
        )
        .join(roles, "champion")
        .join(roles.toDF("substitute", "primary_role"), ["substitute", "primary_role"])
    )
    ban_z_score = _standardized_excess("banned")
    lifts = {
        f"{name}_lift": F.try_divide(name, f"{name}_by_chance") for name in _SITUATIONS
    }
    metrics = {
        "extra_picks": F.col("banned") - F.col("banned_by_chance"),
        "excess": ban_z_score,
        **lifts,
    }
    exclusivity = 1 - F.zeroifnull("teammate_lift")
    score = (
        ban_z_score
        + F.least(F.greatest(_standardized_excess("taken"), F.lit(0)), ban_z_score)
    ) * exclusivity
    candidates = (
        _with_expected_counts(
            observed, _count_situations(situations, "patch", "champion"), sides
        )
        .withColumns(metrics)
        .filter((ban_z_score >= min_z_score) & (exclusivity > 0))
    )
    ranked = top_k_per_group(
        candidates, ["champion"], [score.desc(), "substitute"], max_substitutes
    )
    return ranked.select("champion", "place", "substitute", "primary_role", *metrics)


def _standardized_excess(situation: str) -> Column:
    return standardized_excess(
        situation, f"{situation}_by_chance", f"{situation}_variance"
    )


def _count_situations(situations: DataFrame, *keys: str) -> DataFrame:
    counts = [
        F.count_if(F.col("situation") == name).alias(name) for name in _SITUATIONS
    ]
    return situations.groupBy(*keys).agg(*counts)


def _with_expected_counts(
    observed: DataFrame, per_patch: DataFrame, sides: DataFrame
) -> DataFrame:
    """Add the mean and variance of each pair's counts, assuming independence within each patch."""
    situation_counts = per_patch.select(
        "patch", "champion", F.struct(*_SITUATIONS).alias("occasions")
    )
    picks = lookup_join(per_patch, sides.groupBy("patch").count(), ["patch"]).select(
        "patch",
        F.col("champion").alias("substitute"),
        F.col("teammate").alias("picks"),
        "count",
    )
    agg_exprs = []
    for name in _SITUATIONS:
        mean, variance = hypergeometric_moments(
            F.col("occasions")[name], F.col("picks"), F.col("count")
        )
        agg_exprs += [
            F.sum(mean).alias(f"{name}_by_chance"),
            F.sum(variance).alias(f"{name}_variance"),
        ]
    joined = lookup_join(
        observed.join(situation_counts, "champion"), picks, ["patch", "substitute"]
    )
    return joined.groupBy(*observed.columns).agg(*agg_exprs)
