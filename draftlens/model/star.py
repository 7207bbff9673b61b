"""The star schema: build definitions and sort orders for its ten tables."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cache
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftlens.model import dimensions, facts
from draftlens.model.champion_stats import compute_slice_rates, with_primary_role
from draftlens.model.duos import fact_synergies_duo
from draftlens.operators.rows import team_rows, union_all
from draftlens.schema import SLICE_KEYS, STAGE_KEYS
from draftlens.sources.scratch import checkpoint, materialize

Model = Mapping[str, DataFrame]
# Precomputed metrics, keyed by table name and SQL aggregate.
TableMetrics = Mapping[tuple[str, str], float | None]
ROW_COUNT = "count(*)"

# Staging columns that the model reads only from player rows.
_PLAYER_COLUMNS = """
    playername champion kills deaths assists damagetochampions dpm damageshare vspm cspm
    goldat10 golddiffat10 xpat15 csat15 csdiffat15
""".split()


class _LazyTable:
    """Thread-safe wrapper that computes a table once, on first access."""

    def __init__(self, compute: Callable[[], DataFrame]):
        self._compute, self._lock = cache(compute), Lock()

    def __call__(self) -> DataFrame:
        with self._lock:
            return self._compute()


class Extracts:
    """Staging and three small shared extracts, so the ten tables need only four staging scans."""

    def __init__(self, staging: DataFrame):
        self.staging = staging
        self.teams = _LazyTable(
            lambda: materialize(team_rows(staging).drop(*_PLAYER_COLUMNS))
        )
        self.calendar = _LazyTable(
            lambda: checkpoint(dimensions.distinct_league_dates(staging))
        )
        self.roles = _LazyTable(
            lambda: checkpoint(dimensions.get_primary_roles(staging))
        )


@dataclass(frozen=True)
class TableSpec:
    """A model table's build function and export sort order."""

    build: Callable[[Extracts], DataFrame]
    ascending: tuple[str, ...] = ()
    then_descending: tuple[str, ...] = ()

    def row_order(self) -> list[Column]:
        """Return the sort keys with nulls last, or an empty list for an unsorted table."""
        return [
            *map(F.asc_nulls_last, self.ascending),
            *map(F.desc_nulls_last, self.then_descending),
        ]


def _build_champion_stats(source: Extracts) -> DataFrame:
    return with_primary_role(compute_slice_rates(source.teams()), source.roles())


TABLES = {
    "dim_game": TableSpec(lambda source: dimensions.dim_game(source.teams())),
    "dim_league": TableSpec(
        lambda source: dimensions.dim_league(source.calendar()), ("league",)
    ),
    "dim_date": TableSpec(
        lambda source: dimensions.dim_date(source.calendar()), ("date",)
    ),
    "dim_champion": TableSpec(
        lambda source: dimensions.build_champion_dimension(source.roles()),
        ("champion_name",),
    ),
    "fact_player_game": TableSpec(
        lambda source: facts.fact_player_game(source.staging)
    ),
    "fact_team_game": TableSpec(lambda source: facts.fact_team_game(source.teams())),
    "fact_draft_pick": TableSpec(lambda source: facts.fact_draft_pick(source.teams())),
    "fact_draft_ban": TableSpec(lambda source: facts.fact_draft_ban(source.teams())),
    "fact_champion_stats": TableSpec(
        _build_champion_stats, SLICE_KEYS, ("presence_pct",)
    ),
    "fact_synergies_duo": TableSpec(
        lambda source: fact_synergies_duo(source.teams()), STAGE_KEYS, ("games",)
    ),
}


class _LazyModel(Mapping[str, DataFrame]):
    def __init__(self, staging: DataFrame):
        extracts = Extracts(staging)
        self._table = cache(lambda name: TABLES[name].build(extracts))

    def __getitem__(self, name: str) -> DataFrame:
        return self._table(name)

    def __iter__(self) -> Iterator[str]:
        return iter(TABLES)

    def __len__(self) -> int:
        return len(TABLES)


def build_model(staging: DataFrame) -> Model:
    """Return the ten tables. Each is planned, and its extracts materialized, on first access."""
    return _LazyModel(staging)


def register_views(model: Model) -> None:
    """Register each table as a temporary view for use in ``spark.sql``."""
    for name, df in model.items():
        df.createOrReplaceTempView(name)


def table_row_counts(model: Model, metrics: TableMetrics | None = None) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for every table, including empty ones.

    Tables whose row count is already in ``metrics`` are not scanned.
    """
    metrics = metrics or {}
    known_counts = {
        name: F.lit(metrics[name, ROW_COUNT]).cast("long")
        for name in model
        if (name, ROW_COUNT) in metrics
    }
    dfs_to_count = [
        df.limit(0) if name in known_counts else df for name, df in model.items()
    ]
    tagged_df = union_all(
        df.select(F.lit(tag).alias("tag")) for tag, df in enumerate(dfs_to_count)
    )
    count_exprs = [
        F.count_if(F.col("tag") == tag).alias(name) for tag, name in enumerate(model)
    ]
    return (
        tagged_df.agg(*count_exprs)
        .withColumns(known_counts)
        .unpivot([], list(model), "table_name", "row_count")
    )
