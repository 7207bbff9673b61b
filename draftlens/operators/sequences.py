"""Ordered window calculations over groups of any size.

A standard window sends a whole group to one task. These operators split large groups into
consecutive ranges, process them in parallel, and pass only a small summary from each to the next.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from draftlens.operators.joins import lookup_join
from draftlens.sources.scratch import materialize

RunPredicate = Callable[[Column, Column], Column]


def number_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    is_same_run: RunPredicate = Column.eqNullSafe,
) -> DataFrame:
    """Add a 1-based row number per group (``seq``) and the first ``seq`` of each run (``run_start``).

    A row continues the previous row's run if ``is_same_run(previous value, current value)`` is true;
    otherwise it starts a new run. ``order_by`` must have no ties within a group.
    """
    local_window = Window.partitionBy("_piece", *keys).orderBy(*order_by)
    starts_run = (F.col("_seq") > 1) & _is_run_boundary(
        is_same_run, F.lag("_value").over(local_window), F.col("_value")
    )
    # Range boundaries are resampled on every execution, so materialize to keep partitions stable.
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by)
        .withColumns({"_piece": F.spark_partition_id(), "_value": value})
        .withColumn("_seq", F.row_number().over(local_window).cast("long"))
        .withColumn("_start", F.when(starts_run, F.col("_seq")))
        .withColumn(
            "_start",
            F.max("_start").over(
                local_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
    )
    # Only a range partition's first group can have earlier rows, so each has at most one offset row.
    partition_offsets = F.broadcast(
        _compute_partition_offsets(partitioned_df, keys, is_same_run)
    )
    offset = F.coalesce("_offset", F.lit(0))
    return lookup_join(
        partitioned_df, partition_offsets, ["_piece", *keys], "left"
    ).select(
        *df.columns,
        (offset + F.col("_seq")).alias("seq"),
        F.coalesce(offset + F.col("_start"), "_first_start", F.lit(1)).alias(
            "run_start"
        ),
    )


def _is_run_boundary(
    is_same_run: RunPredicate, previous: Column, current: Column
) -> Column:
    return ~F.coalesce(is_same_run(previous, current), F.lit(False))


def _compute_partition_offsets(
    partitioned_df: DataFrame, keys: Sequence[str], is_same_run: RunPredicate
) -> DataFrame:
    """Return the row offset and initial run start for each of a group's partitions after the first."""
    group_window = Window.partitionBy(*keys).orderBy("_piece")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    offset = F.col("_offset")
    starts_run = (offset == 0) | _is_run_boundary(
        is_same_run, F.lag("_last").over(group_window), F.col("_first")
    )
    last_run_start = F.coalesce(offset + F.col("_start"), "_opening")
    return (
        partitioned_df.groupBy("_piece", *keys)
        .agg(
            F.count("*").alias("_rows"),
            F.min_by("_value", "_seq").alias("_first"),
            F.max_by("_value", "_seq").alias("_last"),
            F.max("_start").alias("_start"),
        )
        .withColumn(
            "_offset", F.coalesce(F.sum("_rows").over(preceding_window), F.lit(0))
        )
        .withColumn("_opening", F.when(starts_run, offset + 1))
        .withColumn(
            "_first_start",
            F.coalesce("_opening", F.max(last_run_start).over(preceding_window)),
        )
        .filter(offset > 0)
        .select("_piece", *keys, "_offset", "_first_start")
    )


def rank_descending(
    df: DataFrame,
    keys: Sequence[str],
    score_columns: Sequence[str],
    id_column: str,
    output_column: str,
) -> DataFrame:
    """Add ``output_column``: the rank within each group by descending ``score_columns``.

    Tied rows share a rank and leave a gap, as in SQL ``RANK``. ``id_column`` uniquely identifies
    rows within a group, so even a large set of ties is spread across tasks.
    """
    order_by = [*map(F.desc, score_columns), id_column]
    numbered_df = number_runs(df, keys, order_by, F.struct(*score_columns))
    return numbered_df.select(
        *df.columns, F.col("run_start").cast("int").alias(output_column)
    )


def preceding_sum(
    numbered_df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    window_size: int,
    output_column: str,
    block_rows: int = 1000,
) -> DataFrame:
    """Add ``output_column``: the sum of ``value_column`` over the preceding ``window_size`` rows.

    Groups are ordered by ``seq`` and split into blocks. The last ``window_size`` rows of each block
    are replicated into the next.
    """
    seq = F.col("seq")
    block_size = max(block_rows, window_size)
    source_block = F.floor(seq / block_size)
    preceding_window = (
        Window.partitionBy(*keys, "_block").orderBy(seq).rowsBetween(-window_size, -1)
    )
    return (
        numbered_df.withColumn(
            "_block",
            F.explode(
                F.sequence(source_block, F.floor((seq + window_size) / block_size))
            ),
        )
        .withColumn(
            output_column,
            F.coalesce(F.sum(value_column).over(preceding_window), F.lit(0)),
        )
        .filter(F.col("_block") == source_block)
        .drop("_block")
    )
