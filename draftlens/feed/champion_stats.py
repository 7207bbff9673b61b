"""Persisted champion statistics, updated from the feed by recomputing only the affected slices."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.feed.game_table import GameTable
from draftlens.functions.match import is_team_row
from draftlens.model.champion_stats import compute_slice_rates, with_primary_role
from draftlens.model.dimensions import primary_roles, role_counts
from draftlens.operators.rows import team_rows
from draftlens.schema import BAN_COLUMNS, PICK_COLUMNS, SLICE_KEYS
from draftlens.sources.stored_table import StoredTable

_PARTITION_COLUMN = "slice_group"


class ChampionStatsTable:
    """Champion statistics initialized from an export and incrementally updated from the feed.

    Slices are hashed into ``slice_groups`` partitions; this number must not change after creation.
    Each partition stores the game columns needed for aggregation, the rates and the role counts.
    An update needs neither the export nor earlier messages, and rewrites only affected partitions.
    """

    def __init__(self, spark: SparkSession, location: str, slice_groups: int = 32):
        self._slice_groups = slice_groups
        self._drafts = GameTable(
            spark,
            f"{location}/drafts",
            _select_stats_columns,
            _PARTITION_COLUMN,
            self._group,
        )
        self._rates = StoredTable(spark, f"{location}/rates", _PARTITION_COLUMN)
        self._roles = StoredTable(spark, f"{location}/roles", _PARTITION_COLUMN)

    def create(self, matches: DataFrame) -> None:
        """Create the table from a full export, replacing any existing data."""
        self._rates.abandon()
        self._drafts.create(matches)
        self._roles.create(self._count_roles(self._drafts.read()))
        self._rates.create(self._count_rates(self._drafts.read()))

    def update(self, feed: DataFrame) -> None:
        """Apply feed messages, regardless of batching or order. An interrupted update must be rerun."""
        affected_partitions = self._drafts.merge(feed)
        drafts = self._drafts.read(affected_partitions)
        self._roles.replace(self._count_roles(drafts), affected_partitions)
        self._rates.replace(self._count_rates(drafts), affected_partitions)

    def read(self) -> DataFrame:
        """Return the current statistics. Primary roles depend on all slices, so they are joined on read."""
        role_totals = (
            self._roles.read()
            .groupBy("champion", "position")
            .agg(F.sum("played").alias("played"))
        )
        return with_primary_role(
            self._rates.read().drop(_PARTITION_COLUMN), primary_roles(role_totals)
        )

    def _group(self) -> Column:
        return F.pmod(F.hash(*SLICE_KEYS), F.lit(self._slice_groups))

    def _count_rates(self, drafts: DataFrame) -> DataFrame:
        rates = compute_slice_rates(team_rows(drafts))
        return rates.withColumn(_PARTITION_COLUMN, self._group()).hint(
            "rebalance", _PARTITION_COLUMN
        )

    def _count_roles(self, drafts: DataFrame) -> DataFrame:
        return role_counts(
            drafts.withColumn(_PARTITION_COLUMN, self._group()), _PARTITION_COLUMN
        )


def _select_stats_columns(staging: DataFrame, *extra: str) -> DataFrame:
    team_column_names = ("result", *PICK_COLUMNS, *BAN_COLUMNS)
    team_columns = [
        F.when(is_team_row(), F.col(name)).alias(name) for name in team_column_names
    ]
    df = staging.select(
        "gameid", *SLICE_KEYS, "position", "champion", *team_columns, *extra
    )
    return df.hint("rebalance", _PARTITION_COLUMN)
