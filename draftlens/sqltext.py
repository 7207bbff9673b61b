"""Load the reference SQL that defines each query's expected result.

Each package has one ``sql/<name>.sql`` file per query that can be expressed in SQL. The statements
target DuckDB and favor simplicity over scalability, and the tests validate the Spark jobs against
them. A statement can include another by using ``{{name}}`` in place of a table reference.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _find_sql_files()


def load_sql(name: str) -> str:
    """Load the named statement and expand its includes, so that it references only the input tables."""
    template = _find_sql_files()[name].read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda include: f"(\n{load_sql(include[1])})", template)
