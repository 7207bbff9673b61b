"""Convert chat logs to training texts, keeping only the longest snapshot of each conversation.

Services often log the whole history again with every reply, so a log holds many conversations that
are a prefix of another. A rolling hash after each turn finds them without pairwise comparison:
a conversation is a prefix if its final hash matches an intermediate hash of another conversation.

Turns are bucketed into *parts*, each covering a bounded range of turn numbers, so that even a very
long conversation is distributed across tasks.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from draftlens.sources.scratch import checkpoint

TURNS_PER_PART = 1024
_PART_KEY = ["conv_id", "part"]
_HASH_COLUMNS = ("high", "low")
_MAX_TURN = (1 << 63) - 1
_SPANS_TYPE = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters around a turn's role and content, and the roles included in the training loss."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)


def format_conversations(
    log_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the ``maximal_conversations`` of a log of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row per conversation and zero-based ``part``, with ``n_turns``, the rendered ``text``
    and ``loss_spans``. Spans are zero-based, half-open code point ranges covering the content and
    end-of-turn delimiter of each turn by a trained role. ``has_delimiter`` flags parts in which a turn
    contains a template delimiter. A conversation has one row unless it exceeds ``turns_per_part``
    turns, in which case concatenating its parts in order gives the full text.

    Rows with a null ``conv_id`` are dropped and the rest are deduplicated. A null role becomes
    ``unknown``, a null text becomes empty, and long texts are not truncated. Null turn numbers sort
    last, and ties are broken by content hash. Other columns are ignored, and an empty log returns no rows.
    """
    turns = _prepare_turns(log_df, turns_per_part)
    prefixes = _compute_prefix_hashes(turns)
    maximal_parts = prefixes.filter("ends_part").join(
        _drop_prefix_conversations(prefixes), "conv_id", "left_semi"
    )
    parts = _collect_sorted_turns(turns, "role", "text").join(
        maximal_parts.select(*_PART_KEY, "earlier_turns", "is_whole"), _PART_KEY
    )
    parts = parts.withColumn("part", F.floor(F.col("earlier_turns") / turns_per_part))
    is_single_part = F.col("is_whole") & (F.col("earlier_turns") == 0)
    # Gaps in turn numbers can split even a short conversation. Only multi-part ones are reshuffled.
    sorted_turns = F.sort_array(F.flatten(F.collect_list("turns"))).alias("turns")
    regrouped_parts = (
        parts.filter(~is_single_part).groupBy(*_PART_KEY).agg(sorted_turns)
    )
    single_parts = parts.filter(is_single_part).select(*regrouped_parts.columns)
    return single_parts.union(regrouped_parts).select(
        *_PART_KEY, *_render_columns(template)
    )


def maximal_conversations(
    log_df: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return the ``conv_id`` of each conversation that is not a strict prefix of another.

    Identical conversations are deduplicated to the smallest ``conv_id``. Roles and texts are compared
    in turn order; the turn numbers themselves do not matter.
    """
    return _drop_prefix_conversations(
        _compute_prefix_hashes(_prepare_turns(log_df, turns_per_part))
    )


def _prepare_turns(log_df: DataFrame, turns_per_part: int) -> DataFrame:
    turns = log_df.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_TURN)).alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("unknown")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    digest = F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    return turns.withColumns(
        {"part": F.floor(F.col("turn") / turns_per_part), "digest": digest}
    )


def _collect_sorted_turns(turns: DataFrame, *extra_cols: str) -> DataFrame:
    """Collect the distinct turns of each part into a sorted ``turns`` array."""
    turn = F.struct("turn", "digest", *extra_cols)
    return turns.groupBy(*_PART_KEY).agg(
        F.sort_array(F.collect_set(turn)).alias("turns")
    )


def _compute_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Compute a 128-bit hash of the conversation prefix ending at each turn.

    The hash is a running XOR of per-turn hashes of position and content. Each part therefore needs
    only the count and combined hash of earlier turns, computed by a window over one row per part.
    """
    parts = checkpoint(_collect_sorted_turns(turns))
    conv_window = Window.partitionBy("conv_id").orderBy("part")
    preceding_window = conv_window.rowsBetween(Window.unboundedPreceding, -1)
    part_offsets = parts.select(*_PART_KEY, F.size("turns").alias("size")).select(
        "*",
        F.coalesce(F.sum("size").over(preceding_window), F.lit(0)).alias(
            "earlier_turns"
        ),
        F.lead("part").over(conv_window).isNull().alias("is_last_part"),
    )
    position = F.col("earlier_turns") + F.col("index")
    turn_hashes = {
        name: F.xxhash64(F.lit(name), position, "digest") for name in _HASH_COLUMNS
    }
    running_window = (
        Window.partitionBy(*_PART_KEY)
        .orderBy("index")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_hashes = checkpoint(
        parts.join(part_offsets, _PART_KEY)
        .select("*", F.posexplode("turns.digest").alias("index", "digest"))
        .select(
            *_PART_KEY,
            "earlier_turns",
            "is_last_part",
            (F.col("index") == F.col("size") - 1).alias("ends_part"),
            *(
                F.bit_xor(turn_hash).over(running_window).alias(name)
                for name, turn_hash in turn_hashes.items()
            ),
        )
    )
    carry_cols = [
        F.zeroifnull(F.bit_xor(name).over(preceding_window)).alias(f"{name}_carry")
        for name in _HASH_COLUMNS
    ]
    carry_hashes = local_hashes.filter("ends_part").select(*_PART_KEY, *carry_cols)
    return checkpoint(
        local_hashes.join(carry_hashes, _PART_KEY).select(
            *_PART_KEY,
            "earlier_turns",
            "ends_part",
            (F.col("ends_part") & F.col("is_last_part")).alias("is_whole"),
            *(
                F.col(name).bitwiseXOR(F.col(f"{name}_carry")).alias(name)
                for name in _HASH_COLUMNS
            ),
        )
    )


def _drop_prefix_conversations(prefixes: DataFrame) -> DataFrame:
    final_hashes = (
        prefixes.filter("is_whole")
        .groupBy(*_HASH_COLUMNS)
        .agg(F.min("conv_id").alias("conv_id"))
    )
    intermediate_hashes = (
        prefixes.filter(~F.col("is_whole")).select(*_HASH_COLUMNS).distinct()
    )
    return final_hashes.join(
        intermediate_hashes, list(_HASH_COLUMNS), "left_anti"
    ).select("conv_id")


def _render_columns(template: ChatTemplate) -> list[Column]:
    def render_header(turn: Column) -> Column:
        return F.concat(
            F.lit(template.before_role), turn["role"], F.lit(template.after_role)
        )

    def render_body(turn: Column) -> Column:
        return F.concat(turn["text"], F.lit(template.end_of_turn))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + F.length(render_header(turn))
        end = start + F.length(render_body(turn))
        with_span = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["role"].isin(*template.trained_roles), with_span).otherwise(
            acc["spans"]
        )
        return F.struct(
            (end + len(template.after_turn)).alias("length"), spans.alias("spans")
        )

    def contains_delimiter(turn: Column) -> Column:
        delimiters = F.array(
            *(
                F.lit(text)
                for text in (template.before_role, template.end_of_turn)
                if text
            )
        )
        role_and_text = F.concat(turn["role"], turn["text"])
        return F.exists(delimiters, lambda delimiter: role_and_text.contains(delimiter))

    initial_state = F.struct(F.lit(0), F.array()).cast(
        f"struct<length: int, spans: {_SPANS_TYPE}>"
    )
    texts = F.transform(
        "turns",
        lambda turn: F.concat(
            render_header(turn), render_body(turn), F.lit(template.after_turn)
        ),
    )
    return [
        F.size("turns").alias("n_turns"),
        F.array_join(texts, "").alias("text"),
        F.aggregate("turns", initial_state, accumulate_spans)["spans"].alias(
            "loss_spans"
        ),
        F.exists("turns", contains_delimiter).alias("has_delimiter"),
    ]
