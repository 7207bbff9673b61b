"""SentencePiece encoding backed by a lookup table of distinct chunks, plus decoding.

SentencePiece replaces each space with a marker and prepends one to the text. If no piece contains a
marker after a non-marker character, no piece can span a word boundary. A text can then be split into
*chunks* (leading markers plus a word) whose token ids are independent of context.

Spark counts the chunks in the corpus and tokenizes each repeated chunk once. The lookup table is
broadcast to avoid shuffling the texts: each task looks up its distinct chunks, tokenizes those too
rare to be in the table, and reassembles the token ids in order.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from draftlens.llm import ragged
from draftlens.llm.frames import valid_text, with_text_columns
from draftlens.llm.words import text_bytes, iter_text_slices
from draftlens.sources.scratch import materialize

MARKER = "▁"
MAX_TABLE_CHUNK_BYTES = 32
_SLICE_BYTES = 3 << 20
_SEGMENT_BATCH_SIZE = 1 << 18


def encode(
    docs: DataFrame,
    model_file: str | Path,
    add_bos: bool = False,
    add_eos: bool = True,
    round_trip: bool = False,
    table_size: int = 500_000,
) -> DataFrame:
    """Add the token ``ids`` of each ``text``, exactly as the sentencepiece library encodes it.

    ``round_trip`` also adds ``decoded``, the library's decoding of those ids. The broadcast lookup table
    holds at most ``table_size`` chunks of up to ``MAX_TABLE_CHUNK_BYTES`` each; its size only affects
    performance. Raises ``ValueError`` if the model's pieces can span chunks.

    All rows are preserved, including duplicates, and empty input produces empty output. A null text
    is treated as empty and gets only the requested BOS and EOS ids. Long texts are not truncated.
    Existing columns with the output names are replaced.
    """
    model_proto = Path(model_file).read_bytes()
    sc = docs.sparkSession.sparkContext
    broadcast_state = sc.broadcast(
        (
            model_proto,
            build_chunk_table(docs, model_file, table_size).toArrow().combine_chunks(),
        )
    )

    def encode_slice(texts: pa.Array) -> list[pa.Array]:
        model_proto, chunk_table = broadcast_state.value
        processor = SentencePieceProcessor(model_proto=model_proto)
        ids, sizes = _encode_texts(processor, chunk_table, texts)
        if add_eos:
            ids = np.insert(ids, ragged.offsets(sizes)[1:], processor.eos_id())
            sizes = sizes + 1
        if add_bos:
            ids = np.insert(ids, ragged.offsets(sizes)[:-1], processor.bos_id())
            sizes = sizes + 1
        encoded = ragged.to_list_array(ids, sizes)
        return [encoded, _decode(processor, encoded)] if round_trip else [encoded]

    schema = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    return with_text_columns(docs, ["text"], encode_slice, schema, _SLICE_BYTES)


def decode(encoded: DataFrame, model_file: str | Path) -> DataFrame:
    """Add or replace ``decoded``, the text for each row's ``ids``. Null arrays and ids yield no text."""
    model_proto = Path(model_file).read_bytes()

    @F.arrow_udf("string")
    def decode_batch(ids: pa.Array) -> pa.Array:
        return _decode(SentencePieceProcessor(model_proto=model_proto), ids)

    return encoded.withColumn("decoded", decode_batch(F.array_compact("ids")))


def build_chunk_table(
    docs: DataFrame, model_file: str | Path, max_chunks: int
) -> DataFrame:
    """Build a ``chunk`` to ``ids`` lookup table of up to ``max_chunks`` of the most frequent repeated chunks."""
    model_proto = Path(model_file).read_bytes()
    _require_independent_chunks(SentencePieceProcessor(model_proto=model_proto))
    chunk_tiers = materialize(
        docs.select(valid_text("text"))
        .mapInArrow(_count_chunks, "chunk string, uses long")
        .filter(F.octet_length("chunk") <= MAX_TABLE_CHUNK_BYTES)
        .groupBy("chunk")
        .agg(F.sum("uses").alias("uses"))
        .filter(F.col("uses") > 1)
        .select("chunk", F.floor(8 * F.log2("uses")).alias("tier"))
    )
    # Find the cutoff from a histogram of at most 512 frequency tiers to avoid sorting the chunks.
    histogram = sorted(chunk_tiers.groupBy("tier").count().collect(), reverse=True)
    cumulative_counts = np.cumsum([n_chunks for _, n_chunks in histogram])
    selected_tiers = [
        tier
        for (tier, _), total in zip(histogram, cumulative_counts)
        if total <= max_chunks
    ]
    return with_text_columns(
        chunk_tiers.filter(F.col("tier").isin(selected_tiers)).select("chunk"),
        ["chunk"],
        lambda chunks: [
            _segment(SentencePieceProcessor(model_proto=model_proto), chunks)
        ],
        "ids array<int>",
    )


def _require_independent_chunks(processor: SentencePieceProcessor) -> None:
    pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
    if multiword_pieces := [
        piece for piece in pieces if MARKER in piece.lstrip(MARKER)
    ]:
        raise ValueError(f"The piece {multiword_pieces[0]!r} spans two words.")
    probe = (
        "  " + "".join(map(chr, [*range(1, 0xD800), *range(0xE000, 0x10000)])) + "  "
    )
    if processor.normalize(probe) != MARKER + probe.replace(" ", MARKER):
        raise ValueError(
            "The model must mark the start of a text and otherwise leave it as it is."
        )


def _split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened chunks, with markers represented as spaces, and the chunk count per text."""
    normalized = pc.replace_substring(texts.cast(pa.string()), MARKER, " ")
    prefixed = pc.if_else(
        pc.equal(normalized, ""), "", pc.binary_join_element_wise("", normalized, " ")
    )
    data, sizes = text_bytes(prefixed)
    text_offsets = ragged.offsets(sizes)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(data)
    )
    return chunks, np.diff(np.searchsorted(chunk_offsets, text_offsets))


def _count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_text_slices(batch[0], _SLICE_BYTES):
            chunks, _ = _split_chunks(batch[0][row_slice].fill_null(""))
            yield pa.record_batch(chunks.value_counts().flatten(), ["chunk", "uses"])


def _segment(processor: SentencePieceProcessor, chunks: pa.Array) -> pa.Array:
    """Return the token ids of each chunk. The library prepends the first marker unless the text is empty."""
    marker_only_ids = [processor.piece_to_id(MARKER)]
    id_batches = [pa.array([], pa.list_(pa.int32()))]
    for row_slice in iter_text_slices(chunks, _SEGMENT_BATCH_SIZE):
        encoded = processor.encode(
            [chunk[1:] for chunk in np.asarray(chunks[row_slice])], num_threads=1
        )
        id_batches.append(
            pa.array([ids or marker_only_ids for ids in encoded], id_batches[0].type)
        )
    return pa.concat_arrays(id_batches)


def _encode_texts(
    processor: SentencePieceProcessor, chunk_table: pa.Table, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids and the token count per text."""
    chunks, chunks_per_text = _split_chunks(texts)
    dict_encoded = chunks.dictionary_encode()
    match_idx = np.asarray(
        pc.index_in(chunk_table["chunk"], value_set=dict_encoded.dictionary).fill_null(
            -1
        )
    )
    cached_idx = match_idx[match_idx >= 0]
    uncached_idx = np.setdiff1d(
        np.arange(len(dict_encoded.dictionary)), cached_idx, assume_unique=True
    )
    uncached_ids = _segment(processor, dict_encoded.dictionary.take(uncached_idx))
    cached_ids = chunk_table["ids"].filter(match_idx >= 0).cast(uncached_ids.type)
    chunk_to_entry = np.argsort(np.concatenate((cached_idx, uncached_idx)))
    entries = pa.concat_arrays([*cached_ids.chunks, uncached_ids])
    ids, ids_per_chunk = ragged.from_list_array(
        entries.take(chunk_to_entry[np.asarray(dict_encoded.indices)])
    )
    return ids, np.diff(ragged.offsets(ids_per_chunk)[ragged.offsets(chunks_per_text)])


def _decode(processor: SentencePieceProcessor, encoded: pa.Array) -> pa.Array:
    ids, sizes = ragged.from_list_array(encoded)
    rows = np.split(ids, ragged.offsets(sizes)[1:])[:-1]
    return pa.array(
        [processor.decode(row.tolist()) if len(row) else "" for row in rows],
        pa.string(),
    )
