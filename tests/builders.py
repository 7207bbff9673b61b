"""Builders for small test inputs. All names, corrupted values and corrupted lines are synthetic."""

import csv
import io
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from draftlens.schema import (
    BAN_COLUMNS,
    FEED_SCHEMA,
    LINE_SCHEMA,
    MATCH_COLUMNS,
    MATCH_SCHEMA,
    NUMERIC_COLUMNS,
    PICK_COLUMNS,
    ROLES,
    SELECTION_SCHEMA,
)

FEED_START = datetime(2026, 8, 17, tzinfo=UTC)
DEFAULT_VALUES = {
    "gameid": "g1",
    "datacompleteness": "complete",
    "league": "LCK",
    "year": 2026,
    "split": "Spring",
    "playoffs": 0,
    "date": "2026-03-01 17:00:00",
    "game": 1,
    "patch": "16.01",
    "side": "Blue",
    "gamelength": 1800,
    "result": 1,
}


def player_row(**overrides):
    stats = {"kills": 2, "deaths": 2, "assists": 3, "dpm": 500.0}
    player_info = {"position": "top", "playername": "p", "champion": "A"}
    return {
        **dict.fromkeys(MATCH_COLUMNS),
        **DEFAULT_VALUES,
        **player_info,
        **stats,
        **overrides,
    }


def team_row(picks="", bans="", **overrides):
    draft = {**dict(zip(PICK_COLUMNS, picks)), **dict(zip(BAN_COLUMNS, bans))}
    totals = {"position": "team", "teamkills": 10, "teamdeaths": 10}
    return {
        **dict.fromkeys(MATCH_COLUMNS),
        **DEFAULT_VALUES,
        **totals,
        **draft,
        **overrides,
    }


def game(
    gameid,
    blue="ABCDE",
    red="FGHIJ",
    teams="XY",
    blue_wins=True,
    bans=("", ""),
    **overrides,
):
    """Build the twelve rows of a well-formed game. Champions and teams may be given as letters."""
    rows = []
    for side, picks, team, team_bans in zip(("Blue", "Red"), (blue, red), teams, bans):
        result = int(blue_wins == (side == "Blue"))
        common_fields = {
            "gameid": gameid,
            "side": side,
            "teamname": team,
            "result": result,
            **overrides,
        }
        for role, champion in zip(ROLES, picks):
            rows.append(
                player_row(
                    position=role,
                    playername=team + role,
                    champion=champion,
                    **common_fields,
                )
            )
        rows.append(team_row(picks, team_bans, **common_fields))
    return rows


def messages(rows, revision, first_id, minute=0):
    """Convert rows to feed messages for a single revision."""
    sent_at = FEED_START + timedelta(minutes=minute)
    return [
        {
            "message_id": first_id + index,
            "revision": revision,
            "sent_at": sent_at,
            **row,
        }
        for index, row in enumerate(rows)
    ]


def arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark, rows, schema=MATCH_SCHEMA):
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def write_parquet(path, rows, schema):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(rows, schema), path)


def write_data_folder(folder, matches=(), feed=(), files=None, selections=()):
    lines = [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for file_name, file_lines in (files or {}).items()
        for line_no, text in enumerate(file_lines, start=1)
        if text is not None
    ]
    write_parquet(folder / "match_rows.parquet", matches, MATCH_SCHEMA)
    write_parquet(folder / "match_feed.parquet", feed, FEED_SCHEMA)
    write_parquet(folder / "export_lines.parquet", lines, LINE_SCHEMA)
    write_parquet(folder / "dashboard_filters.parquet", selections, SELECTION_SCHEMA)
    return str(folder)


def csv_lines(rows, columns=MATCH_COLUMNS, delimiter=","):
    """Serialize rows to a list of CSV lines, starting with the header."""
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, columns, delimiter=delimiter, extrasaction="ignore")
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue().split("\r\n")[:-1]


_CHAMPIONS = [*"ABCDEFGHIJKL", "Øna", "霧", "Ａ", "🦊", 'Say "hi", you']
_EDGE_CASE_VALUES = {
    "gameid": ["", "hot", "hot", "hot"],
    "datacompleteness": ["Complete", "partial", "ignore"],
    "league": ["", "lck", "LEC"],
    "split": ["", "Summer"],
    "patch": ["10.1", "09.24", "10.10 ", "1000.01"],
    "date": [
        "",
        "TBD",
        "2026",
        "2026-02-30 18:00:00",
        "2026-3-1",
        "2026-03-05T01:00",
        "2026-03-09",
    ],
    "side": ["blue", "Blue", "Red"],
    "position": ["Team", "", "team", "mid"],
    "playername": ["", " "],
    "teamname": ["", "T0"],
    "champion": ["", "Unpicked"],
    "result": [0, 1, 2, -1],
    "kills": [2**31 - 1, -3],
    "teamkills": [0],
    "firstblood": [2],
    "gamelength": [0, 1803, -3],
    "golddiffat15": [0.0, -0.0, -1.0, 500.0, float("inf"), float("nan")],
    "dpm": [float("nan"), float("inf")],
    **dict.fromkeys(PICK_COLUMNS + BAN_COLUMNS, ["", " ", "A", "Unplayed"]),
}


def _random_game(rng, gameid):
    champions = rng.sample(_CHAMPIONS, 16)
    start = datetime(2026, 2, 20) + timedelta(
        days=rng.choice([0, 1, 9, 13, 14, 15, 28, 45])
    )
    rows = game(
        gameid,
        champions[:5],
        champions[5:10],
        teams=rng.sample(rng.choice([["T0", "T1", "T2", "T3"], ["Ü1", "Ü2"]]), 2),
        blue_wins=rng.random() < 0.55,
        bans=(champions[10:13], champions[13:]),
        league=rng.choice(["LCK", "LCK", "LEC", "Worlds 2026", None]),
        split=rng.choice(["Spring", "Spring", None]),
        patch=rng.choice(["9.24", "10.01", "10.10", None]),
        playoffs=rng.choice([0, 0, 0, 1]),
        game=rng.choice([1, 2, 3, None]),
        date=str(start + timedelta(hours=rng.randrange(3))),
    )
    corruption_rate = rng.choice([0, 0, 0, 0.01, 0.15])
    for row in rows:
        row.update(
            {
                name: rng.randrange(4)
                for name in NUMERIC_COLUMNS
                if name not in DEFAULT_VALUES
            }
        )
        row["golddiffat15"] = float(rng.randrange(-1500, 1500, 250))
        for name in MATCH_COLUMNS:
            if rng.random() < corruption_rate:
                row[name] = rng.choice([None, *_EDGE_CASE_VALUES.get(name, [])])
    return [
        row for row in rows for _ in range(rng.choices([0, 1, 2, 3], [1, 40, 3, 1])[0])
    ]


def make_edge_case_tables(seed):
    """Generate input tables with many nulls, duplicates, key collisions, ties and malformed values."""
    rng = random.Random(seed)
    gameids = [f"g{i}" for i in range(110)] + ["hot"] * 12 + ["g1", "g2", None, None]
    matches = [row for gameid in gameids for row in _random_game(rng, gameid)]
    matches += [
        team_row(gameid="undrafted", patch="11.01"),
        team_row("AB", gameid=None, patch="11.02"),
    ]

    feed = []
    for gameid in [f"g{i}" for i in range(95, 125)] + ["hot", "hot", None]:
        for revision in rng.sample([0, 1, 2, 3], rng.choice([1, 1, 2, 3])):
            rows = _random_game(rng, gameid)
            if rng.random() < 0.15:
                rows = [{**row, "datacompleteness": "ignore"} for row in rows]
            feed += messages(
                rows, revision, len(feed), minute=rng.randrange(0, 2000, 10)
            )
    feed += messages([row for row in matches if row["gameid"] == "g7"], 1, len(feed))
    for message in feed:
        message["sent_at"] += timedelta(
            seconds=rng.choice([0, 0, 0, 600, 600.001, 7200])
        )
    feed += rng.sample(feed, 60)
    rng.shuffle(feed)

    export_rows = [row for i in range(30) for row in _random_game(rng, f"d{i}")]
    lines = csv_lines(export_rows[:200])
    lines += [
        lines[0],
        "",
        lines[3][:40],
        lines[4] + ",surplus",
        '"' + lines[5],
        lines[6],
    ]
    lines += [lines[7] + "\r", '"quoted" ' + lines[8]]
    files = {
        "first.csv": lines,
        "reordered.csv": csv_lines(
            export_rows[200:], ["notes", *sorted(MATCH_COLUMNS)]
        ),
        "lacks a column.csv": csv_lines(export_rows[:3], MATCH_COLUMNS[:-1]),
        "no/header.csv": [None, *lines[:3]],
        "only header.csv": lines[:1],
        "_error.csv": ["<html>", "<p>Try again later.</p>"],
    }
    filter_options = {
        "leagues": ["LCK", "LEC", "lck", "Nowhere", None],
        "splits": ["Spring", "Spring", "", None],
        "patches": ["10.10", "10.01", "10.1", "11.02", None],
        "primary_roles": [*ROLES, None],
    }
    selections = [
        {"filter_id": filter_id}
        | {
            name: rng.choice([None, [], rng.choices(values, k=rng.randint(1, 3))])
            for name, values in filter_options.items()
        }
        for filter_id in range(30)
    ]
    return {"matches": matches, "feed": feed, "files": files, "selections": selections}
