"""Command-line interface to build, validate and query the model, and to run named queries."""

import argparse
import sys
from collections.abc import Sequence
from inspect import getdoc, signature

from pyspark.sql import DataFrame

from draftlens.analysis.selections import create_ad_hoc_selection
from draftlens.catalog import discover_queries
from draftlens.plans import warehouse
from draftlens.quality.checks import failure_counts
from draftlens.quality.reports import game_total_audit
from draftlens.schema import SLICE_KEYS
from draftlens.session import build_session
from draftlens.sources.csv_export import read_csv_rejects
from draftlens.sources.model_store import UnfinishedBuildError
from draftlens.sources.scratch import materialize, overwrite_table
from draftlens.sources.tables import create_filtered_data_dir


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code.

    The code is 1 if a check with severity ``error`` failed, or 2 if there is no completed build.
    """
    arguments = _parser().parse_args(argv)
    try:
        return arguments.command(arguments) or 0
    except UnfinishedBuildError as error:
        print(error, file=sys.stderr)
        return 2


def _build(arguments: argparse.Namespace) -> None:
    """Build the model from a CSV download and export it."""
    spark = build_session()
    table_sizes = warehouse.build_star_schema(
        spark, arguments.csv, arguments.output, arguments.delimiter
    )
    table_sizes.orderBy("table_name").show(truncate=False)
    model = warehouse.load_model(spark, arguments.output)
    game_total_audit(model["fact_champion_stats"], model["fact_team_game"]).show()


def _validate(arguments: argparse.Namespace) -> int:
    """Run data quality checks on the stored model."""
    validation = warehouse.validate_model(build_session(), arguments.output)
    checks = materialize(validation.checks)
    checks.orderBy("passed", "severity", "check_name").show(
        checks.count(), truncate=False
    )
    validation.top_champions.show(truncate=False)
    validation.top_leagues.show(truncate=False)
    failures = failure_counts(checks).first()
    print(f"{failures.errors} errors, {failures.warnings} warnings")
    return int(failures.errors > 0)


def _refresh(arguments: argparse.Namespace) -> int:
    """Build, export and validate the model."""
    _build(arguments)
    return _validate(arguments)


def _quarantine(arguments: argparse.Namespace) -> None:
    """Write the CSV lines that a build rejects to the quarantine table."""
    rejects = read_csv_rejects(build_session(), arguments.csv, arguments.delimiter)
    overwrite_table(rejects, f"{arguments.output}/quarantine").groupBy(
        "reason"
    ).count().orderBy("reason").show()


def _sql(arguments: argparse.Namespace) -> None:
    """Run Spark SQL against staging and the stored model tables."""
    spark = build_session()
    warehouse.open_warehouse(spark, arguments.output)
    _write_or_show(spark.sql(arguments.statement), arguments)


def _dashboard(arguments: argparse.Namespace) -> None:
    """Compute dashboard panels from the export, optionally filtered by league, split, patch and role."""
    spark = build_session()
    selection = create_ad_hoc_selection(
        spark, arguments.league, arguments.split, arguments.patch, arguments.role
    )
    _write_or_show(
        warehouse.refresh_dashboard(spark, f"{arguments.output}/export", selection),
        arguments,
    )


def _query(arguments: argparse.Namespace) -> None:
    """Run a named query on a data directory."""
    query = discover_queries()[arguments.name]
    if arguments.output and "output" not in signature(query).parameters:
        sys.exit(f"{arguments.name} keeps no tables; use --save to store its result.")
    options = {"output": arguments.output} if arguments.output else {}
    spark = build_session()
    filters = {name: getattr(arguments, name) for name in SLICE_KEYS}
    data_dir = create_filtered_data_dir(spark, arguments.data_dir, **filters)
    _write_or_show(query(spark, data_dir, **options), arguments)


def _list(_arguments: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in discover_queries().items():
        print(f"{name:30} {getdoc(query).splitlines()[0]}")


def _write_or_show(df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.save:
        df.write.parquet(arguments.save)
    else:
        df.show(arguments.rows, truncate=40)


def _parser() -> argparse.ArgumentParser:
    csv_args = argparse.ArgumentParser(add_help=False)
    csv_args.add_argument("csv", help="a CSV file, or a folder of them")
    csv_args.add_argument(
        "--delimiter", default=",", help="the character between fields"
    )
    model_args = argparse.ArgumentParser(add_help=False)
    model_args.add_argument("output", help="the folder of the model and its export")
    sql_args = argparse.ArgumentParser(add_help=False)
    sql_args.add_argument("statement")
    query_args = argparse.ArgumentParser(add_help=False)
    query_args.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see 'list'"
    )
    query_args.add_argument("data_dir", help="the folder of the input tables")
    query_args.add_argument("--output", help="where a job that keeps tables puts them")
    slice_args = argparse.ArgumentParser(add_help=False)
    for name in SLICE_KEYS:
        slice_args.add_argument(
            f"--{name}",
            action="append",
            default=[],
            help=f"a {name} to keep; repeatable",
        )
    role_args = argparse.ArgumentParser(add_help=False)
    role_args.add_argument(
        "--role", action="append", default=[], help="a primary role to show; repeatable"
    )
    result_args = argparse.ArgumentParser(add_help=False)
    result_args.add_argument(
        "--save", help="write the result to this new Parquet location"
    )
    result_args.add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )

    parser = argparse.ArgumentParser(prog="draftlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for name, command, parents in [
        ("build", _build, [csv_args, model_args]),
        ("validate", _validate, [model_args]),
        ("refresh", _refresh, [csv_args, model_args]),
        ("quarantine", _quarantine, [csv_args, model_args]),
        ("sql", _sql, [model_args, sql_args, result_args]),
        ("dashboard", _dashboard, [model_args, slice_args, role_args, result_args]),
        ("query", _query, [query_args, slice_args, result_args]),
        ("list", _list, []),
    ]:
        subparser = subparsers.add_parser(name, parents=parents, help=getdoc(command))
        subparser.set_defaults(command=command)
    return parser
