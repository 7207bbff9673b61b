"""Row-level predicates and expressions for the match export."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from draftlens.schema import PICK_COLUMNS, ROLES, SIDES, TEAM

_POSITIONS = (*ROLES, TEAM)
ROWS_PER_GAME = len(SIDES) * len(_POSITIONS)


def is_complete() -> Column:
    """Check whether the source marked the row as complete."""
    return F.col("datacompleteness") == "complete"


def is_team_row() -> Column:
    """Check whether the row is a team-level summary."""
    return F.col("position") == TEAM


def is_player_row(required_column: str = "playername") -> Column:
    """Check for a player row with a non-null ``required_column``. Null positions never match."""
    return (F.col("position") != TEAM) & F.col(required_column).isNotNull()


def is_filled(name: str) -> Column:
    """Check whether a string column is neither null nor empty. Whitespace is not trimmed."""
    return F.col(name).isNotNull() & (F.col(name) != "")


def is_win() -> Column:
    """Check whether the row's side won."""
    return F.col("result") == 1


def has_outcome() -> Column:
    """Check whether the row records a win or a loss."""
    return F.col("result").isin(0, 1)


def champion_set(*draft_columns: str) -> Column:
    """Return the distinct champions in ``draft_columns``, sorted in ascending order."""
    return F.sort_array(
        F.array_except(F.array(*draft_columns), F.array(F.lit(""), F.lit(None)))
    )


def lineup() -> Column:
    """Return the distinct champions picked in a team row, sorted in ascending order."""
    return champion_set(*PICK_COLUMNS)


def seat() -> Column:
    """Return the row's index within its game (0 to 11), or null for an unknown side or position."""
    return _index_in("side", SIDES) * len(_POSITIONS) + _index_in(
        "position", _POSITIONS
    )


def _index_in(name: str, values: tuple[str, ...]) -> Column:
    return F.coalesce(
        *[F.when(F.col(name) == value, index) for index, value in enumerate(values)]
    )
