"""Tests for reading CSV downloads. All corrupted lines are synthetic."""

import csv
import gzip
import io
import random
import zlib

import pytest
from pyspark.sql import functions as F

from draftlens.functions.csv_text import parse_csv_fields
from draftlens.plans import queries
from draftlens.schema import MATCH_COLUMNS
from draftlens.sources.csv_export import read_csv_matches, read_csv_rejects
from draftlens.sources.line_archive import parse_archive, restore_csv_files
from draftlens.sources.tables import read_line_archive
from tests.builders import csv_lines, make_df, game, player_row, write_data_folder
from tests.compare import assert_same_rows
from tests.event_log import count_rows_read


def parse_fields(spark, lines, delimiter=","):
    lines_df = spark.createDataFrame([(line,) for line in lines], "line string")
    return [
        row[0]
        for row in lines_df.select(parse_csv_fields(F.col("line"), delimiter)).collect()
    ]


@pytest.mark.parametrize("delimiter", [",", "|", "\t"])
def test_csv_fields_round_trip(spark, delimiter):
    rng = random.Random(0)
    records = [
        [
            "".join(rng.choices('a é🦊,|\t"\\', k=rng.randrange(4)))
            for _ in range(rng.randint(1, 5))
        ]
        for _ in range(500)
    ]
    records.append(['"' * 20_000, "x," * 20_000])
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=delimiter).writerows(records)
    assert (
        parse_fields(spark, buffer.getvalue().split("\r\n")[:-1], delimiter) == records
    )


def test_lines_with_unbalanced_quotes_parse_to_null(spark):
    assert parse_fields(spark, ['a,"b', '"a"",b', '"a"b",c', 'a,5" tall']) == [None] * 4
    for name in ('the "A" team', '"A" Team', '"A, B" and "C"'):
        assert parse_fields(spark, [f"{name},b"]) == [[name, "b"]]


def test_every_data_line_is_staged_rejected_or_incomplete(spark, tmp_path):
    rows = [
        player_row(teamname="X", csdiffat15=7),
        player_row(datacompleteness="partial"),
    ]
    header, complete, partial = csv_lines(rows)
    lines = [
        complete + "\r",
        complete.replace("X", '"A" Team'),
        partial + "\r",
        complete + "x\r",
        "\r",
    ]
    data_dir = write_data_folder(tmp_path, files={"a.csv": [header + "\r", *lines]})
    staging_df = queries.load_staging(spark, data_dir).select("teamname", "csdiffat15")
    assert sorted(staging_df.collect()) == [('"A" Team', 7), ("X", 7)]
    assert sorted(queries.rejected_csv_lines(spark, data_dir).collect()) == [
        ("a.csv", 5, "bad_number", complete + "x\r"),
        ("a.csv", 6, "bad_fields", "\r"),
    ]


def test_empty_files_produce_no_rows(spark, tmp_path):
    (tmp_path / "a.csv").touch()
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b""))
    assert read_csv_matches(spark, str(tmp_path)).isEmpty()


def test_input_is_scanned_once(spark, tmp_path):
    text = "\n".join(csv_lines([player_row()] * 500))
    (tmp_path / "a 100%.csv").write_text(text)
    (tmp_path / "b.csv.deflate").write_bytes(zlib.compress(text.encode()))
    loaded = []
    assert (
        count_rows_read(
            spark,
            lambda: loaded.extend(read_csv_matches(spark, str(tmp_path)).collect()),
        )
        < 1010
    )
    assert len(loaded) == 1000


def test_numbers_must_be_decimal_and_in_range(spark, tmp_path):
    expected_ints = {
        "3.0": 3,
        "2.5": 2,
        "3.5": 4,
        "-0.4": 0,
        "+7": 7,
        "1e2": 100,
        "2147483647": 2**31 - 1,
    }
    invalid_numbers = [
        "n/a",
        "1,5",
        " 3",
        "3 ",
        "3d",
        "0x1",
        "NaN",
        "Infinity",
        "1e999",
        "٣",
        "-",
        ".",
    ]
    rows = [
        player_row(playername=text, kills=text)
        for text in [*expected_ints, "2147483648", *invalid_numbers]
    ]
    rows += [player_row(dpm=text) for text in invalid_numbers]
    (tmp_path / "a.csv").write_text("\n".join(csv_lines(rows)))
    assert (
        dict(
            read_csv_matches(spark, str(tmp_path))
            .select("playername", "kills")
            .collect()
        )
        == expected_ints
    )
    reasons = [row.reason for row in read_csv_rejects(spark, str(tmp_path)).collect()]
    assert reasons == ["bad_number"] * (2 * len(invalid_numbers) + 1)


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    rows = game("g1", teams=['The "A"; Team', "Y"], patch="16.10")
    reordered_csv = csv_lines(rows, ["url", *sorted(MATCH_COLUMNS)], ";")
    (tmp_path / "windows.csv").write_bytes(
        "\r\n".join(reordered_csv).encode("utf-8-sig")
    )
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress("\n".join(csv_lines(rows, delimiter=";")).encode())
    )
    (tmp_path / "failed.csv").write_text("\n".join(["<html>", *reordered_csv]))
    (tmp_path / "empty.csv").touch()
    matches_df = read_csv_matches(spark, str(tmp_path), ";")
    assert_same_rows(matches_df.collect(), make_df(spark, rows * 2).collect())


def test_preserves_header_and_line_numbers_across_partitions(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "4096"})
    lines = csv_lines(player_row(kills=index) for index in range(600))
    malformed_lines = {
        2: "",
        150: lines[0],
        333: lines[9][:30],
        601: lines[9] + ",surplus",
    }
    lines = [
        malformed_lines.get(line_no, line)
        for line_no, line in enumerate(lines, start=1)
    ]
    (tmp_path / "long.csv").write_text("\n".join(lines) + "\n")
    rejects_df = read_csv_rejects(spark, str(tmp_path / "long.csv"))
    matches_df = read_csv_matches(spark, str(tmp_path / "long.csv"))
    # Input splits also change between passes when the cluster loses or gains executors.
    configure({"spark.sql.files.maxPartitionBytes": "3000"})
    assert matches_df.select(F.spark_partition_id()).distinct().count() > 10
    assert dict(rejects_df.select("line_no", "line_text").collect()) == malformed_lines
    assert sorted(row.kills + 2 for row in matches_df.collect()) == sorted(
        {*range(2, 602)} - {*malformed_lines}
    )


def test_restoring_to_part_files_preserves_rows(spark, awkward, tmp_path):
    archive_df = read_line_archive(spark, awkward)
    restore_csv_files(archive_df, str(tmp_path / "csv"), lines_per_part=40)
    assert len(list(tmp_path.glob("csv/*/part-*"))) > 10
    restored_rows = read_csv_matches(spark, str(tmp_path / "csv")).collect()
    assert len(restored_rows) > 300
    expected_df = (
        parse_archive(archive_df).filter("reason IS NULL").select(*MATCH_COLUMNS)
    )
    assert_same_rows(restored_rows, expected_df.collect())
