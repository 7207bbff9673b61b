"""Batch job entry points for a data directory. ``output`` defaults to a scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from draftlens.model.star import build_model
from draftlens.plans import warehouse
from draftlens.quality.reports import profile_column_completeness, reconcile
from draftlens.sources.csv_export import rejected_lines
from draftlens.sources.line_archive import parse_archive, restore_download
from draftlens.sources.model_store import write_tables
from draftlens.sources.scratch import create_scratch_folder, overwrite_table
from draftlens.sources.tables import read_line_archive, read_selections, read_staging


def load_staging(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the archived CSV download into the staging table and return that table."""
    output = output or create_scratch_folder(spark)
    return warehouse.load_staging(spark, restore_download(spark, data_dir), output)


def rejected_csv_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write rejected CSV lines to a quarantine table and return that table."""
    output = output or create_scratch_folder(spark)
    rejected = rejected_lines(parse_archive(read_line_archive(spark, data_dir)))
    return overwrite_table(rejected, f"{output}/quarantine")


def build_star_schema(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build, store and export the model from the archived CSV download; return table row counts."""
    output = output or create_scratch_folder(spark)
    return warehouse.build_star_schema(spark, restore_download(spark, data_dir), output)


def validate_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the model, write two rankings to ``reports`` and return the results of its 18 checks."""
    output = output or create_scratch_folder(spark)
    warehouse.store_model(read_staging(spark, data_dir), output)
    validation = warehouse.validate_model(spark, output)
    rankings = {
        "top_champions": validation.top_champions,
        "top_leagues": validation.top_leagues,
    }
    write_tables(spark, rankings, lambda name: rankings[name], f"{output}/reports")
    return validation.checks


def export_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the model to Parquet and return each exported column's data type and completeness."""
    output = output or create_scratch_folder(spark)
    model = build_model(read_staging(spark, data_dir))
    return profile_column_completeness(warehouse.export_model(spark, model, output))


def refresh_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the model from the match export, rebuild it from the CSV download and compare counts."""
    output = output or create_scratch_folder(spark)
    before = warehouse.refresh_model(read_staging(spark, data_dir), output)
    after = warehouse.refresh_model(load_staging(spark, data_dir, output), output)
    return before.toDF("item", "count_before").join(
        after.toDF("item", "count_after"), "item"
    )


def reconcile_staging(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store staging and the model, then reconcile their row and draft slot counts per league."""
    output = output or create_scratch_folder(spark)
    warehouse.store_warehouse(read_staging(spark, data_dir), output)
    return reconcile(warehouse.open_warehouse(spark, output))


def refresh_dashboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the model and use the export to compute all panels for each saved selection."""
    output = output or create_scratch_folder(spark)
    warehouse.export_model(spark, build_model(read_staging(spark, data_dir)), output)
    return warehouse.refresh_dashboard(
        spark, f"{output}/export", read_selections(spark, data_dir)
    )
