"""Build, export and validate the model in one output directory::

    <output>/staging         typed, complete rows from the latest download
    <output>/model/<table>   the ten model tables
    <output>/export/<table>  the same tables in their defined sort order, for the dashboard

Each build is a full overwrite, so it is idempotent and safe to rerun after an interruption.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from draftlens.analysis.dashboard import build_dashboard_panels
from draftlens.model.star import (
    ROW_COUNT,
    TABLES,
    TableMetrics,
    Model,
    build_model,
    register_views,
    table_row_counts,
)
from draftlens.operators.rows import complete_rows
from draftlens.quality.checks import DEFAULT_CHECKS, Check, failure_counts, run_checks
from draftlens.quality.reports import top_champions_by_presence, top_leagues_by_games
from draftlens.sources.csv_export import read_csv_matches
from draftlens.sources.files import exists
from draftlens.sources.model_store import read_tables, write_tables
from draftlens.sources.scratch import materialize, overwrite_table


@dataclass(frozen=True)
class ValidationReport:
    """Check results and two rankings for manual review."""

    checks: DataFrame
    top_champions: DataFrame
    top_leagues: DataFrame


def load_staging(
    spark: SparkSession, csv_location: str, output: str, delimiter: str = ","
) -> DataFrame:
    """Overwrite the staging table with the parseable, complete rows of a CSV download."""
    matches = read_csv_matches(spark, csv_location, delimiter)
    return overwrite_table(complete_rows(matches), f"{output}/staging")


def store_model(staging: DataFrame, output: str) -> Model:
    """Build the ten model tables from staging and overwrite the stored versions."""
    model = build_model(staging)
    return write_tables(
        staging.sparkSession, TABLES, lambda name: model[name], f"{output}/model"
    )


def load_model(spark: SparkSession, output: str) -> Model:
    """Read the stored model tables."""
    return read_tables(spark, TABLES, f"{output}/model")


def store_warehouse(staging: DataFrame, output: str) -> None:
    """Overwrite the staging table and rebuild the stored model from it."""
    store_model(overwrite_table(staging, f"{output}/staging"), output)


def open_warehouse(spark: SparkSession, output: str) -> Model:
    """Read the model tables, plus staging if it exists, and register them as SQL views."""
    tables = dict(load_model(spark, output))
    if exists(spark, f"{output}/staging"):
        tables["staging"] = spark.read.parquet(f"{output}/staging")
    register_views(tables)
    return tables


def refresh_dashboard(
    spark: SparkSession, export_location: str, selections: DataFrame
) -> DataFrame:
    """Compute dashboard panels for saved or ad hoc selections using only the exported model."""
    return build_dashboard_panels(
        read_tables(spark, TABLES, export_location), selections
    )


def export_model(spark: SparkSession, model: Model, output: str) -> Model:
    """Overwrite the Parquet export and return the tables read back from it.

    Tables with a defined sort order are sorted within partitions to avoid a shuffle.
    """

    def sort_table(name: str) -> DataFrame:
        sort_keys = TABLES[name].row_order()
        return (
            model[name].sortWithinPartitions(*sort_keys) if sort_keys else model[name]
        )

    return write_tables(spark, TABLES, sort_table, f"{output}/export")


def build_star_schema(
    spark: SparkSession, csv_location: str, output: str, delimiter: str = ","
) -> DataFrame:
    """Run the full build from a CSV download; return stored and exported row counts per table."""
    staging = load_staging(spark, csv_location, output, delimiter)
    model = store_model(staging, output)
    export_counts = table_row_counts(export_model(spark, model, output))
    return table_row_counts({"staging": staging, **model}).join(
        export_counts.withColumnRenamed("row_count", "exported_rows"),
        "table_name",
        "left",
    )


def validate_model(
    spark: SparkSession,
    output: str,
    checks: Sequence[Check] = DEFAULT_CHECKS,
    known: TableMetrics | None = None,
) -> ValidationReport:
    """Validate the stored model, reusing any precomputed metrics in ``known``. Nothing is written."""
    model = load_model(spark, output)
    return ValidationReport(
        checks=run_checks(model, checks, known),
        top_champions=top_champions_by_presence(model["fact_champion_stats"]),
        top_leagues=top_leagues_by_games(model["dim_game"]),
    )


def refresh_model(staging: DataFrame, output: str) -> DataFrame:
    """Rebuild, export and validate the model. Failed checks do not roll back the build.

    Returns a ``count`` per ``item``: exported rows for each table, and failed checks as ``errors``
    and ``warnings``. The summary is materialized, so later refreshes do not change it.
    """
    spark = staging.sparkSession
    exported, metrics = _export_and_measure(spark, store_model(staging, output), output)
    failures = failure_counts(validate_model(spark, output, known=metrics).checks)
    row_counts = table_row_counts(exported, metrics).toDF("item", "count")
    return materialize(
        row_counts.union(failures.unpivot([], failures.columns, "item", "count"))
    )


def _export_and_measure(
    spark: SparkSession, stored: Model, output: str
) -> tuple[Model, TableMetrics]:
    """Export the stored model, collecting row counts and check metrics in the same pass.

    The export has no shuffle, so the write tasks collect the metrics and retries are not double-counted.
    """
    observations = {name: Observation() for name in stored}

    def observe_table(name: str) -> DataFrame:
        aggregates = {
            ROW_COUNT,
            *(check.aggregate for check in DEFAULT_CHECKS if check.table == name),
        }
        return stored[name].observe(
            observations[name], *(F.expr(sql).alias(sql) for sql in sorted(aggregates))
        )

    exported = export_model(
        spark, {name: observe_table(name) for name in stored}, output
    )
    return exported, {
        (name, sql): value
        for name in observations
        for sql, value in observations[name].get.items()
    }
