"""DataFrame helpers shared by the operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from draftlens.llm.words import SLICE_BYTES, iter_text_slices
from draftlens.sources.scratch import checkpoint

# Oversample to allow for sampling variance and duplicate rows.
_OVERSAMPLING = 2


def column(name: str) -> Column:
    """Reference a column by its literal name, quoting it so that dots are not parsed as field access."""
    return F.col("`" + name.replace("`", "``") + "`")


def valid_text(name: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 with U+FFFD so that Python can decode it."""
    return F.make_valid_utf8(column(name).cast("string")).alias(name)


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return all columns except ``names``. Matching is case-insensitive, as in Spark."""
    excluded = {name.lower() for name in names}
    return [column(name) for name in df.columns if name.lower() not in excluded]


def with_text_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    compute: Callable[..., Sequence],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF, replacing any with the same names.

    ``compute`` takes slices of the text columns ``input_cols``, with nulls replaced by empty strings,
    and returns one array per new column. A slice holds about ``slice_bytes`` of the first input.
    Columns not in ``input_cols`` stay in the JVM.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(output_schema)

    def compute_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_text_slices(batch.field(0), slice_bytes):
                results = compute(
                    *(texts.fill_null("") for texts in batch[row_slice].flatten())
                )
                arrays = [
                    pa.array(result, field.type)
                    for result, field in zip(results, arrow_type)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=list(arrow_type))

    input_struct = F.struct(*map(valid_text, input_cols))
    output_struct = F.arrow_udf(compute_in_slices, output_schema)(input_struct)
    # Wrap the UDF in a generator so that filter pushdown on a new column cannot evaluate it twice.
    return df.select(
        *columns_except(df, output_schema.names), F.inline(F.array(output_struct))
    )


def sample_distinct(df: DataFrame, sample_size: int) -> DataFrame:
    """Return a deterministic, hash-based sample of at most ``sample_size`` distinct rows.

    Rows are prefiltered during the scan to a small multiple of the sample size, limiting the shuffle.
    """
    row_hash = F.xxhash64(*map(column, df.columns))
    modulus = max(df.count() // (_OVERSAMPLING * sample_size), 1)
    return (
        df.filter(F.pmod(row_hash, F.lit(modulus)) == 0)
        .distinct()
        .orderBy(row_hash)
        .limit(sample_size)
    )


def collect_within_budget(sample: DataFrame, cost: Column, budget: int) -> pa.Table:
    """Collect rows in hash order while their cumulative ``cost`` stays within ``budget``.

    Rows that exceed the budget on their own are skipped. ``sample`` must have a bounded row count.
    """
    row_hash = F.xxhash64(*map(column, sample.columns))
    candidates = checkpoint(
        sample.select(
            F.struct("*").alias("row"), row_hash.alias("lot"), cost.alias("cost")
        )
    )
    candidates = candidates.filter(F.col("cost") <= budget)
    cumulative_costs = candidates.select(
        "lot", F.sum("cost").over(Window.orderBy("lot")).alias("spent")
    )
    cutoff_hash = (
        cumulative_costs.filter(F.col("spent") <= budget).agg(F.max("lot")).first()[0]
    )
    collected = (
        candidates.filter(F.col("lot") <= F.lit(cutoff_hash))
        .toArrow()
        .sort_by("lot")["row"]
    )
    return pa.table(collected.flatten(), sample.columns)


def choose_group_count(df: DataFrame, total_size: int, target_group_size: int) -> int:
    """Return a group count for ``target_group_size``, rounded up so all tasks get equally many groups."""
    num_partitions = _get_shuffle_partitions(df)
    return (
        max(-(-total_size // (target_group_size * num_partitions)), 1) * num_partitions
    )


def group_round_robin(df: DataFrame, group_col: str) -> GroupedData:
    """Group by an int ID column, assigning groups to partitions round-robin, as hashing few keys causes skew."""
    return df.repartitionById(_get_shuffle_partitions(df), group_col).groupBy(group_col)


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
