"""Apply one operator to the tables of a data folder and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from draftlens.catalog import get_module_queries
from draftlens.llm import queries
from draftlens.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named query."""
    available_queries = get_module_queries(queries)
    parser = argparse.ArgumentParser(prog="draftlens.llm", description=__doc__)
    parser.add_argument("name", choices=available_queries)
    parser.add_argument("data_dir", help="the folder of the input tables")
    parser.add_argument("output", help="a new Parquet location")
    args = parser.parse_args(argv)
    available_queries[args.name](build_session(), args.data_dir).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
