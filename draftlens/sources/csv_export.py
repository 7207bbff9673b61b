"""Read CSV downloads of the match export.

Downloads differ in column order and extra columns, and contain malformed lines and whole error pages.
Spark's CSV source maps columns by position using a single header for all files, and which lines it
treats as malformed depends on the selected columns. The files are therefore scanned as splittable
text, and each line's fields are mapped by name using its own file's header. The text is read once,
and no data line is shuffled or leaves the JVM.
"""

import sys
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from draftlens.functions.arrays import evaluate_once
from draftlens.functions.csv_text import parse_csv_fields, parse_decimals
from draftlens.operators.joins import create_lookup_table, lookup_join
from draftlens.schema import MATCH_COLUMNS, MATCH_SCHEMA
from draftlens.sources.scratch import materialize

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_COLUMNS_BY_TYPE = {
    dtype: [
        field.name for field in MATCH_SCHEMA if field.dataType.simpleString() == dtype
    ]
    for dtype in ("string", "int", "double")
}
_RANGES = {
    "int": (-(2**31), 2**31 - 1),
    "double": (-sys.float_info.max, sys.float_info.max),
}
_HEADER_SCHEMA = pa.schema({"file_name": pa.string(), "header": pa.string()})


def read_csv_matches(
    spark: SparkSession, location: str | Sequence[str], delimiter: str = ","
) -> DataFrame:
    """Read valid lines into the 53 typed match columns, from CSV files or recursively from a folder."""
    parsed = parse_lines(
        _read_lines(spark, location), _read_headers(spark, location), delimiter
    )
    return parsed.filter(F.col("reason").isNull()).select(*MATCH_COLUMNS)


def read_csv_rejects(
    spark: SparkSession, location: str, delimiter: str = ","
) -> DataFrame:
    """Return the lines that ``read_csv_matches`` rejects, with their file, line number and reason."""
    lines = _read_lines(spark, location).withColumn(
        "row_id", F.monotonically_increasing_id()
    )
    parsed = parse_lines(lines, _read_headers(spark, location), delimiter)
    block_key = ["file_name", "block_start"]
    # Row IDs are not stable across executions, so capture rejects and count lines in the same pass.
    reject_record = F.when(
        F.col("reason").isNotNull(), F.struct("row_id", "reason", "line_text")
    )
    line_counts = materialize(
        parsed.groupBy(*block_key, reject_record.alias("reject")).agg(
            F.count("*").alias("lines"), F.min("row_id").alias("first_id")
        )
    )
    cumulative_window = Window.partitionBy("file_name").orderBy("block_start")
    block_offsets = (
        line_counts.groupBy(*block_key)
        .agg(F.sum("lines").alias("lines"), F.min("first_id").alias("first_id"))
        .withColumn(
            "lines_before", F.sum("lines").over(cumulative_window) - F.col("lines")
        )
    )
    line_no = F.col("lines_before") + F.col("row_id") - F.col("first_id") + 1
    rejects = lookup_join(
        line_counts.select(*block_key, "reject.*"), block_offsets, block_key
    )
    return rejected_lines(rejects.withColumn("line_no", line_no))


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Filter parsed lines to rejects, excluding valid headers. Requires a ``line_no`` column."""
    reason = F.col("reason")
    is_rejected = (reason == "bad_header") | (
        reason.isNotNull() & (F.col("line_no") != 1)
    )
    return parsed.filter(is_rejected).select(
        "file_name", "line_no", "reason", "line_text"
    )


def parse_lines(lines: DataFrame, headers: DataFrame, delimiter: str) -> DataFrame:
    """Parse lines using each file's ``header``, adding a reject ``reason`` and the 53 typed columns.

    ``reason`` is null for a valid line. Otherwise it is the first that applies of ``bad_header``
    (missing column), ``bad_fields`` (unclosed quote or wrong field count) and ``bad_number``.
    Trailing carriage returns are treated as part of the line ending. If ``headers`` has a broadcast
    hint, no line is shuffled.
    """
    layout, line = F.col("layout"), F.col("line_text")
    text = F.when(line.endswith("\r"), F.rtrim(line, F.lit("\r"))).otherwise(line)
    field_count_matches = F.array_size("fields").eqNullSafe(layout["width"])
    structure_error = F.when(layout.isNull(), "bad_header").when(
        ~field_count_matches, "bad_fields"
    )

    def extract_fields(dtype: str) -> Column:
        raw_values = F.transform(layout[dtype], lambda index: F.get("fields", index))
        return F.transform(raw_values, lambda value: F.when(value != "", value)).alias(
            dtype
        )

    # Convert fields one array at a time. With an expression per column, the generated method is too
    # large for the JVM to compile, and runs slower.
    ints = F.transform(parse_decimals(F.col("int")), F.rint).alias("int")
    doubles = parse_decimals(F.col("double")).alias("double")
    parsed = (
        lines.join(_parse_header_layouts(headers, delimiter), "file_name", "left")
        .select("*", evaluate_once(parse_csv_fields(text, delimiter).alias("fields")))
        .select(
            *lines.columns,
            structure_error.alias("bad_shape"),
            evaluate_once(*map(extract_fields, _COLUMNS_BY_TYPE)),
        )
        .select(*lines.columns, "bad_shape", "string", evaluate_once(ints, doubles))
    )
    invalid_number_flags = [
        F.isnull(dtype) | (F.array_min(dtype) < low) | (F.array_max(dtype) > high)
        for dtype, (low, high) in _RANGES.items()
    ]
    reason = F.coalesce(
        "bad_shape", F.when(F.greatest(*invalid_number_flags), "bad_number")
    )
    cast_exprs = {
        name: f"get(try_cast(`{dtype}` AS array<{dtype}>), {index}) AS `{name}`"
        for dtype, columns in _COLUMNS_BY_TYPE.items()
        for index, name in enumerate(columns)
    }
    return parsed.withColumn("reason", reason).selectExpr(
        *lines.columns, "reason", *(cast_exprs[name] for name in MATCH_COLUMNS)
    )


def _read_lines(spark: SparkSession, location: str | Sequence[str]) -> DataFrame:
    """Read each line with its file path and the start offset of its input split."""
    return spark.read.text(location, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line_text"),
    )


def _read_headers(spark: SparkSession, location: str | Sequence[str]) -> DataFrame:
    """Return each file's candidate ``header``, if any, reading only one line per file.

    Each file is read by its own task, which a limit stops after the first line. The limit would also
    discard those lines, so an ``Observation`` collects them before it is applied.
    """
    session = _create_task_per_file_session(spark)
    # Spark reports no observed metrics for an empty plan, so always include a null row.
    lines = _read_lines(session, location).union(session.sql("SELECT NULL, NULL, NULL"))
    is_first = F.monotonically_increasing_id() == F.shiftleft(
        F.spark_partition_id().cast("long"), 33
    )
    is_header = F.col("is_first") & F.col("line_text").contains("datacompleteness")
    headers = F.collect_set(F.when(is_header, F.array("file_name", "line_text")))
    observation = Observation()
    observed = lines.withColumn("is_first", is_first).observe(
        observation, headers.alias("headers")
    )
    observed.limit(1).write.format("noop").mode("append").save()
    header_records = [
        dict(zip(_HEADER_SCHEMA.names, header)) for header in observation.get["headers"]
    ]
    return create_lookup_table(
        spark, pa.Table.from_pylist(header_records, _HEADER_SCHEMA)
    )


def _create_task_per_file_session(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    session.conf.set("spark.sql.files.maxPartitionBytes", "1t")
    session.conf.set("spark.sql.files.openCostInBytes", "1t")
    session.conf.unset("spark.sql.files.maxPartitionNum")
    return session


def _parse_header_layouts(headers: DataFrame, delimiter: str) -> DataFrame:
    """Return the field count (``width``) and column indices by type for each file with all 53 columns."""

    def find_indices(columns: list[str]) -> Column:
        required_names = F.split(F.lit(",".join(columns)), ",")
        return F.transform(
            required_names,
            lambda name: (F.array_position("names", name) - 1).cast("int"),
        )

    indices = {
        dtype: find_indices(columns) for dtype, columns in _COLUMNS_BY_TYPE.items()
    }
    layout = F.struct(
        F.size("names").alias("width"),
        *(indices[dtype].alias(dtype) for dtype in indices),
    )
    names = parse_csv_fields(
        F.ltrim(F.rtrim("header", F.lit("\r")), F.lit(_BYTE_ORDER_MARK)), delimiter
    )
    return (
        headers.select("file_name", evaluate_once(names.alias("names")))
        .filter(F.array_min(F.concat(*indices.values())) >= 0)
        .select("file_name", layout.alias("layout"))
    )
