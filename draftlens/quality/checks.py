"""Integrity checks that a model should pass before the dashboard reads it.

Each check tests one table aggregate against its bounds. Each table is scanned once for all its
checks, and all checks run as a single Spark query, so a failed check never blocks the others.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftlens.model.star import ROW_COUNT, TableMetrics, Model
from draftlens.operators.rows import union_all
from draftlens.quality.orphans import find_orphan_keys

ERROR, WARNING = "error", "warning"

# Minimum expected row counts for a full season.
MIN_ROWS = {
    "dim_game": 1_000,
    "dim_league": 10,
    "dim_champion": 50,
    "fact_player_game": 10_000,
    "fact_champion_stats": 1_000,
    "fact_synergies_duo": 500,
}
# Maximum allowed null percentage per column in player rows.
MAX_NULL_PCT = {"gameid": 0, "result": 1, "dpm": 5}
# Accepted percentage ranges for pick coverage (recorded / expected) and Blue side win rate.
PICK_COVERAGE_RANGE = (95, 105)
BLUE_WINRATE_RANGE = (45, 65)


@dataclass(frozen=True)
class Check:
    """Inclusive bounds on a table's SQL ``aggregate`` divided by ``per``.

    The table is a model table, ``pick_orphans`` or ``game_orphans``. The bounds and ``per`` are
    numbers or SQL expressions that may reference ``games``, the row count of the game dimension.
    """

    name: str
    severity: str
    table: str
    aggregate: str
    low: float | str | None = None
    high: float | str | None = None
    per: float | str = 1


def _winrate(result_expr: str) -> str:
    return f"round(try_divide(100D * sum({result_expr}), count({result_expr})), 1)"


def _percent_where(condition: str) -> str:
    return f"try_divide(100D * count_if({condition}), count(*))"


_ORPHANED_ROWS = "zeroifnull(sum(fact_rows))"
_BLUE_WINRATE = _winrate("IF(side = 'Blue', result, NULL)")
_BLANK_CHAMPION_PCT = _percent_where("coalesce(champion, '') = ''")

DEFAULT_CHECKS = (
    *(
        Check(table, ERROR, table, ROW_COUNT, low=min_rows)
        for table, min_rows in MIN_ROWS.items()
    ),
    Check(
        "player_cardinality",
        ERROR,
        "fact_player_game",
        ROW_COUNT,
        "10 * games",
        "10 * games",
    ),
    Check(
        "team_cardinality", ERROR, "fact_team_game", ROW_COUNT, "2 * games", "2 * games"
    ),
    Check("global_winrate", ERROR, "fact_player_game", _winrate("result"), 40, 60),
    Check("max_presence", ERROR, "fact_champion_stats", "max(presence_pct)", high=200),
    Check(
        "pick_coverage",
        WARNING,
        "fact_draft_pick",
        f"100 * {ROW_COUNT}",
        *PICK_COVERAGE_RANGE,
        "10 * games",
    ),
    *(
        Check(
            f"null_{column}",
            WARNING,
            "fact_player_game",
            _percent_where(f"{column} IS NULL"),
            high=limit,
        )
        for column, limit in MAX_NULL_PCT.items()
    ),
    Check("blank_champion", WARNING, "fact_draft_pick", _BLANK_CHAMPION_PCT, high=1),
    Check("pick_orphans", WARNING, "pick_orphans", _ORPHANED_ROWS, high=0),
    Check("game_orphans", WARNING, "game_orphans", _ORPHANED_ROWS, high=0),
    Check(
        "blue_winrate", WARNING, "fact_team_game", _BLUE_WINRATE, *BLUE_WINRATE_RANGE
    ),
)


def run_checks(
    model: Model,
    checks: Sequence[Check] = DEFAULT_CHECKS,
    known: TableMetrics | None = None,
) -> DataFrame:
    """Return one row per check with its ``observed`` value, bounds and ``passed`` flag.

    An undefined metric, such as a rate over zero rows, is null and fails its check. Tables are
    scanned only for aggregates that are not precomputed in ``known``.
    """
    tables = {
        **model,
        "pick_orphans": find_orphan_keys(model, "fact_draft_pick"),
        "game_orphans": find_orphan_keys(model, "fact_player_game"),
    }
    required_metrics = {"games": ("dim_game", ROW_COUNT)}
    required_metrics |= {
        f"value_{index}": (check.table, check.aggregate)
        for index, check in enumerate(checks)
    }
    precomputed, aggregates = [], defaultdict(list)
    for alias, (table, aggregate) in required_metrics.items():
        if known and (table, aggregate) in known:
            precomputed.append(
                F.lit(known[table, aggregate]).cast("double").alias(alias)
            )
        else:
            aggregates[table].append(f"{aggregate} AS {alias}")
    aggregated = [
        tables[name].selectExpr(*columns) for name, columns in aggregates.items()
    ]
    one_row = model["dim_game"].sparkSession.range(1, numPartitions=1)
    table_metrics = union_all(
        [*aggregated, one_row.select(*precomputed)] if precomputed else aggregated
    )
    metrics = table_metrics.selectExpr(
        *(f"max({name}) AS {name}" for name in table_metrics.columns)
    )

    results = [
        _build_check_result(check, f"value_{index}")
        for index, check in enumerate(checks)
    ]
    observed = F.col("observed")
    in_bounds = observed.between(
        F.coalesce("low", observed), F.coalesce("high", observed)
    )
    return metrics.select(F.inline(F.array(*results))).withColumn(
        "passed", F.coalesce(in_bounds, F.lit(False))
    )


def _build_check_result(check: Check, metric_column: str) -> Column:
    field_exprs = {
        "observed": f"try_divide({metric_column}, {check.per})",
        "low": check.low,
        "high": check.high,
    }
    return F.struct(
        F.lit(check.name).alias("check_name"),
        F.lit(check.severity).alias("severity"),
        *(
            F.expr(f"double({'NULL' if sql is None else sql}) AS {name}")
            for name, sql in field_exprs.items()
        ),
    )


def failure_counts(results: DataFrame) -> DataFrame:
    """Count failed checks by severity, returning one row with ``errors`` and ``warnings``."""
    return results.filter(~F.col("passed")).agg(
        F.count_if(F.col("severity") == ERROR).alias("errors"),
        F.count_if(F.col("severity") == WARNING).alias("warnings"),
    )
