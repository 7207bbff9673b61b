"""Input table schemas and game domain constants.

A game has two sides of five players. The export holds one row per player and one summary row per
side, whose position is ``team``. Before the game each side bans five champions and picks five.
"""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BLUE, RED = SIDES = ("Blue", "Red")
ROLES = ("top", "jng", "mid", "bot", "sup")
TEAM = "team"

LINEUP_SIZE = 5
PICK_COLUMNS = tuple(f"pick{slot}" for slot in range(1, LINEUP_SIZE + 1))
BAN_COLUMNS = tuple(f"ban{slot}" for slot in range(1, LINEUP_SIZE + 1))

# A stage is one split of a league's season; a slice is the subset of a stage played on one patch.
STAGE_KEYS = ("league", "split")
SLICE_KEYS = ("league", "split", "patch")


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


MATCH_SCHEMA = StructType(
    _fields(StringType(), "gameid", "datacompleteness", "league")
    + _fields(IntegerType(), "year")
    + _fields(StringType(), "split")
    + _fields(IntegerType(), "playoffs")
    + _fields(StringType(), "date")
    + _fields(IntegerType(), "game")
    + _fields(
        StringType(), "patch", "side", "position", "playername", "teamname", "champion"
    )
    + _fields(StringType(), *BAN_COLUMNS, *PICK_COLUMNS)
    + _fields(IntegerType(), "gamelength", "result", "kills", "deaths", "assists")
    + _fields(
        IntegerType(), "teamkills", "teamdeaths", "firstblood", "firstdragon", "dragons"
    )
    + _fields(
        IntegerType(), "firstherald", "heralds", "void_grubs", "firstbaron", "barons"
    )
    + _fields(IntegerType(), "towers")
    + _fields(
        DoubleType(), "damagetochampions", "dpm", "damageshare", "visionscore", "vspm"
    )
    + _fields(
        DoubleType(), "cspm", "goldat10", "golddiffat10", "goldat15", "xpat15", "csat15"
    )
    + _fields(DoubleType(), "golddiffat15", "csdiffat15")
)

MATCH_COLUMNS = tuple(MATCH_SCHEMA.names)
TEXT_COLUMNS = tuple(
    field.name for field in MATCH_SCHEMA if field.dataType == StringType()
)
NUMERIC_COLUMNS = tuple(name for name in MATCH_COLUMNS if name not in TEXT_COLUMNS)

FEED_SCHEMA = StructType(
    _fields(LongType(), "message_id")
    + _fields(IntegerType(), "revision")
    + _fields(TimestampType(), "sent_at")
    + MATCH_SCHEMA.fields
)

LINE_SCHEMA = StructType(
    _fields(StringType(), "file_name")
    + _fields(LongType(), "line_no")
    + _fields(StringType(), "line_text")
)

SELECTION_SCHEMA = StructType(
    _fields(LongType(), "filter_id")
    + _fields(ArrayType(StringType()), "leagues", "splits", "patches", "primary_roles")
)
