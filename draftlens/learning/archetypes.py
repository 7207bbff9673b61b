"""Lineup archetypes: sets of champions that co-occur more often than their pick rates predict."""

from itertools import combinations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from draftlens.functions.match import is_win
from draftlens.functions.numbers import (
    hypergeometric_moments,
    percent,
    standardized_excess,
)
from draftlens.operators.distinct import deduplicate_matches
from draftlens.operators.draft import explode_lineup_combinations, lineups
from draftlens.operators.joins import lookup_join
from draftlens.operators.rows import team_rows
from draftlens.schema import LINEUP_SIZE, PICK_COLUMNS
from draftlens.sources.scratch import materialize

_PairAffinities = dict[frozenset[str], Row]


def draft_archetypes(
    staging: DataFrame,
    archetypes: int = 8,
    min_z_score: float = 4.5,
    max_pairs: int = 10_000,
) -> DataFrame:
    """Find up to ``archetypes`` five-champion lineup archetypes, with their share and win rate per patch.

    A champion pair is *significant* if its co-occurrence count is at least ``min_z_score`` standard
    deviations above the count expected from per-patch pick rates. It is *tight* if it occurs more than
    twice as often as expected, or in most lineups of the rarer champion. Sets of ``core_champions`` are
    built from the top ``max_pairs`` pairs, so that every pair in a core is significant and every member
    is in a tight pair. Two cores may share one champion. Each lineup is assigned to the core it overlaps
    most, with a minimum overlap of two. The result is deterministic, and input rows are deduplicated.

    ``cohesion`` is the fraction of co-occurrences within a core not explained by chance. Archetype 0 has
    an empty core and zero cohesion. It holds all unmatched lineups and is the only one if no core is found.
    """
    teams = deduplicate_matches(team_rows(staging), "patch", "result", *PICK_COLUMNS)
    drafts = materialize(
        lineups(teams).filter(F.size("lineup") == LINEUP_SIZE).drop(*PICK_COLUMNS)
    )
    significant_pairs = _compute_pair_cooccurrence(drafts).filter(
        F.col("excess") >= min_z_score
    )
    top_pairs = significant_pairs.orderBy(
        F.round("excess", 6).desc(), "champ1", "champ2"
    ).limit(max_pairs)
    affinities = {
        frozenset((row.champ1, row.champ2)): row for row in top_pairs.collect()
    }
    cores = _find_archetype_cores(affinities, archetypes)

    # The leading 1 assigns a lineup to archetype 0 unless it shares at least two champions with a core.
    overlaps = F.array(
        F.lit(1), *(F.size(F.array_intersect("lineup", F.lit(core))) for core in cores)
    )
    archetype = F.array_position(overlaps, F.array_max(overlaps)).cast("int") - 1
    archetype_lookup = staging.sparkSession.createDataFrame(
        [
            (archetype_id, core, _cohesion(core, affinities))
            for archetype_id, core in enumerate([[], *cores])
        ],
        "archetype int, core_champions array<string>, cohesion double",
    )
    return (
        drafts.groupBy("patch", archetype.alias("archetype"))
        .agg(F.count("*").alias("lineups"), F.count_if(is_win()).alias("wins"))
        .join(F.broadcast(archetype_lookup), "archetype")
        .select(
            "patch",
            *archetype_lookup.columns,
            "lineups",
            "wins",
            percent(
                "lineups", F.sum("lineups").over(Window.partitionBy("patch"))
            ).alias("share_pct"),
            percent("wins", "lineups").alias("winrate_pct"),
        )
    )


def _compute_pair_cooccurrence(drafts: DataFrame) -> DataFrame:
    """Compute each pair's observed (``together``) and expected (``by_chance``) count and z-score (``excess``)."""
    picks = (
        drafts.withColumn("champion", F.explode("lineup"))
        .groupBy("patch", "champion")
        .count()
    )
    pair_counts = (
        explode_lineup_combinations(drafts, 2)
        .groupBy("champ1", "champ2")
        .agg(F.count("*").alias("together"))
    )
    per_patch = pair_counts.join(picks.toDF("patch", "champ1", "picks1"), "champ1")
    per_patch = lookup_join(
        per_patch, picks.toDF("patch", "champ2", "picks2"), ["patch", "champ2"]
    )
    mean, variance = hypergeometric_moments(
        F.col("picks1"), F.col("picks2"), F.col("count")
    )
    # Check effect size too: popular champions become weakly associated just by filling lineups with no core.
    is_tight = F.col("together") > F.least(
        2 * F.sum(mean), F.sum("picks1") / 2, F.sum("picks2") / 2
    )
    return (
        lookup_join(per_patch, drafts.groupBy("patch").count(), ["patch"])
        .groupBy(*pair_counts.columns)
        .agg(
            F.sum(mean).alias("by_chance"),
            F.sum(variance).alias("variance"),
            is_tight.alias("is_tight"),
        )
        .withColumn("excess", standardized_excess("together", "by_chance", "variance"))
    )


def _find_archetype_cores(
    affinities: _PairAffinities, max_cores: int
) -> list[list[str]]:
    """Greedily grow tight pairs into cores, strongest first, skipping any that share two champions with a core."""
    cores: list[list[str]] = []

    def is_new_core(champions: set[str]) -> bool:
        return all(len(champions.intersection(core)) < 2 for core in cores)

    for pair, stats in affinities.items():
        if stats.is_tight and len(cores) < max_cores and is_new_core(core := set(pair)):
            while len(core) < LINEUP_SIZE and (
                candidate := _find_best_addition(core, affinities)
            ):
                core.add(candidate)
            if is_new_core(core):
                cores.append(sorted(core))
    return cores


def _find_best_addition(core: set[str], affinities: _PairAffinities) -> str | None:
    candidates = (
        new
        for pair, stats in affinities.items()
        if stats.is_tight and pair & core
        for new in pair - core
    )
    return next(
        (
            new
            for new in candidates
            if all(frozenset((new, member)) in affinities for member in core)
        ),
        None,
    )


def _cohesion(core: list[str], affinities: _PairAffinities) -> float:
    pair_stats = [affinities[frozenset(pair)] for pair in combinations(core, 2)]
    return (
        1
        - sum(row.by_chance for row in pair_stats)
        / sum(row.together for row in pair_stats)
        if core
        else 0.0
    )
