"""Tests that encoding with the chunk table matches SentencePiece's encoding of the full text."""

import hashlib
import random

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from draftlens.llm import pieces, queries
from draftlens.llm.recipe import resolve_piece_model_path
from tests.compare import physical_plan
from tests.llm.corpora import (
    DOCS_SCHEMA,
    make_docs_df,
    make_prose,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(resolve_piece_model_path()))


def make_edge_case_texts():
    rng = random.Random(1)
    fragments = [*"   ▁\n\t\x00aﬁ霧🦊", "  ", " " * 17, "\r\n", "the", "<s>", "12"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(1500)]
    return [None, "", " ", "▁", "x" * 20_000, " " * 999, make_prose(150_000, 1), *texts]


@pytest.mark.parametrize("table_size", [0, 40, 500_000])
def test_token_ids_and_decoded_text_match_sentencepiece(spark, library, table_size):
    docs_df = make_docs_df(spark, make_edge_case_texts())
    rows = pieces.encode(
        docs_df, resolve_piece_model_path(), round_trip=True, table_size=table_size
    ).collect()
    assert len(rows) == len(make_edge_case_texts())
    for row in rows:
        assert row.ids == library.encode(row.text or "", add_eos=True), row.text
        assert row.decoded == library.decode(row.ids)


def test_chunk_table_stores_repeated_chunks_once_and_prefers_most_frequent(
    spark, library
):
    docs_df = make_docs_df(spark, ["the cat the  dog", "the cat", "rare  dog the"])
    chunk_table = dict(
        pieces.build_chunk_table(docs_df, resolve_piece_model_path(), 10).collect()
    )
    assert chunk_table == {
        chunk: library.encode(chunk[1:]) for chunk in (" the", " cat", "  dog")
    }
    assert [
        row.chunk
        for row in pieces.build_chunk_table(
            docs_df, resolve_piece_model_path(), 2
        ).collect()
    ] == [" the"]


def test_encode_handles_duplicate_rows_null_ids_and_clashing_columns(spark, library):
    docs_df = with_clashing_columns(
        spark.createDataFrame([(None, "a b")] * 2, DOCS_SCHEMA), "IDS", "chunk", "uses"
    )
    encoded_df = pieces.encode(
        docs_df, resolve_piece_model_path(), add_bos=True, add_eos=False
    )
    assert "Exchange" not in physical_plan(encoded_df)
    assert encoded_df.columns == ["doc_id", "text", "chunk", "uses", "a.b c", "ids"]
    assert [row.ids for row in encoded_df.collect()] == [
        library.encode("a b", add_bos=True)
    ] * 2


def test_decode_handles_unicode_null_and_empty_input(spark, library):
    id_lists = [library.encode("Grüße, 霧!"), None, [], [None, *library.encode("hi")]]
    encoded_df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")
    decoded_df = pieces.decode(encoded_df, resolve_piece_model_path())
    assert [row.decoded for row in decoded_df.collect()] == ["Grüße, 霧!", "", "", "hi"]


def test_rejects_model_with_multiword_piece(spark, tmp_path):
    # Add a piece by appending a serialized protobuf entry to the model file.
    piece = "of▁the".encode()
    entry = bytes([0x0A, len(piece) + 2, 0x0A, len(piece)]) + piece
    (tmp_path / "phrases.model").write_bytes(
        resolve_piece_model_path().read_bytes() + entry
    )
    with pytest.raises(ValueError, match="spans two words"):
        pieces.encode(make_docs_df(spark, ["of the"]), tmp_path / "phrases.model")


def test_round_trip_digests_match_sentencepiece_on_full_table(spark, season, library):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for row in pq.read_table(f"{season}/documents.parquet").to_pylist():
        ids = library.encode(row["text"] or "", add_eos=True)
        digests = sha256_hex(" ".join(map(str, ids))), sha256_hex(library.decode(ids))
        expected.append((row["doc_id"], len(ids), *digests))
    assert sorted(queries.piece_round_trip(spark, season).collect()) == sorted(expected)
