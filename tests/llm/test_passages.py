"""Tests that repeated passage removal matches a brute-force comparison of all windows."""

import random
import re

import pytest
from pyspark.sql import functions as F

from draftlens.llm.passages import DifferenceCover, remove_repeated_passages
from tests.compare import physical_plan
from tests.llm.corpora import (
    DOCS_SCHEMA,
    make_docs_df,
    sort_rows,
    with_clashing_columns,
    make_words,
)

WORD = re.compile(r"[^\x20\x09-\x0d]+")


def deduplicate_by_brute_force(texts, window):
    seen = set()
    for text in texts:
        words = WORD.findall(text or "")
        windows = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed = {
            start + offset
            for start, ngram in enumerate(windows)
            if ngram in seen
            for offset in range(window)
        }
        seen.update(windows)
        yield [word for position, word in enumerate(words) if position not in removed]


def assert_matches_brute_force(spark, texts, window=50, **options):
    rows = sorted(
        remove_repeated_passages(
            make_docs_df(spark, texts), window, **options
        ).collect()
    )
    assert [WORD.findall(row.text or "") for row in rows] == list(
        deduplicate_by_brute_force(texts, window)
    )
    for row, text in zip(rows, texts):
        assert row.n_words == len(WORD.findall(text or ""))
        assert row.n_words - row.n_removed == len(WORD.findall(row.text or ""))
        assert row.n_removed or row.text == text
    return rows


def test_detects_window_length_passage_at_every_alignment_pair(spark):
    texts = []
    for first_offset in range(31):
        for length in (49, 50):
            passage = make_words(length, seed=f"{first_offset} {length}")
            for offset in (first_offset, *range(31)):
                texts.append(
                    " ".join(
                        make_words(offset, len(texts))
                        + passage
                        + make_words(offset % 3, -len(texts) - 0.5)
                    )
                )
    assert (
        sum(row.n_removed for row in assert_matches_brute_force(spark, texts))
        == 31 * 31 * 50
    )


@pytest.mark.parametrize(
    ("window", "cover"), [(50, DifferenceCover()), (9, DifferenceCover(7, (1, 2, 4)))]
)
def test_spliced_texts_match_brute_force(spark, window, cover):
    rng = random.Random(window)
    word_lists = [make_words(200, seed, vocabulary=4) for seed in range(3)]
    for seed in range(250):
        spliced = []
        for source in rng.choices(word_lists, k=3):
            start = rng.randrange(len(source))
            spliced += source[start : start + rng.randrange(2 * window)] + make_words(
                rng.randint(1, 3), seed
            )
        word_lists.append(spliced)
    separators = [" ", " ", "\n", "\t\x0b", "  \r\n\x0c"]
    texts = [
        "".join(rng.choice(separators) + word for word in words) for words in word_lists
    ]
    assert_matches_brute_force(spark, texts, window, cover=cover)


def test_handles_null_blank_periodic_and_long_texts(spark):
    long_doc_words = make_words(400_000, 1)
    texts = [
        None,
        "",
        " \n",
        "ha " * 300,
        "ha " * 50,
        "Ha " * 50,
        "ha\xa0" * 60,
        " ".join(long_doc_words),
    ]
    assert_matches_brute_force(
        spark, [*texts, " ".join(["é", *long_doc_words[-50:], "霧"])]
    )


def test_preserves_whitespace_in_remaining_text(spark):
    passage = " ".join(make_words(50, 1))
    rows = assert_matches_brute_force(
        spark, [passage, f" One\ntwo\n{passage} three\n\nfour {passage}\n"]
    )
    assert (rows[1].text, rows[1].removed_spans) == (
        " One\ntwo\nthree\n\nfour",
        [(2, 52), (54, 104)],
    )


def test_handles_duplicate_ids_null_ids_and_clashing_columns(spark):
    text_a = " ".join(make_words(60, 1))
    text_b = " ".join(make_words(70, 2))
    rows = [
        (None, text_a),
        (-5, text_a),
        (-5, text_a),
        (-5, "x " + text_a),
        (7, text_a),
        (7, text_a),
        (7, text_b),
        (None, None),
    ]
    docs_df = with_clashing_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA),
        "doc",
        "positions",
        "others",
        "N_WORDS",
    )
    deduplicated_df = remove_repeated_passages(docs_df)
    expected = [
        (None, 60, 60),
        (-5, 60, 0),
        (-5, 60, 0),
        (-5, 61, 0),
        (7, 60, 60),
        (7, 60, 60),
        (7, 70, 0),
    ]
    actual = deduplicated_df.select("doc_id", "n_words", "n_removed").collect()
    assert sort_rows(actual) == sort_rows([*expected, (None, 0, 0)])
    assert deduplicated_df.select(
        "doc", "positions", "others", "`a.b c`"
    ).distinct().collect() == [("extra",) * 4]


@pytest.mark.parametrize("shared_id", [None, 7])
def test_distinguishes_texts_with_same_id_despite_hash_collision(spark, shared_id):
    duplicate_text, unique_text = (
        " ".join(f"w{seed}_{position}" for position in range(1, 61))
        for seed in (126370, 169015)
    )
    docs_df = spark.createDataFrame(
        [(1, duplicate_text), (shared_id, duplicate_text), (shared_id, unique_text)],
        DOCS_SCHEMA,
    )
    assert docs_df.selectExpr("hash(text)").distinct().count() == 1
    actual = remove_repeated_passages(docs_df).select("doc_id", "text").collect()
    assert sort_rows(actual) == sort_rows(
        [(1, duplicate_text), (shared_id, ""), (shared_id, unique_text)]
    )


@pytest.mark.parametrize("doc_id", ["doc_id", "doc_id DIV 2"])
def test_text_column_is_shuffled_once(spark, season, configure, doc_id):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs_df = spark.read.parquet(f"{season}/documents.parquet")
    deduplicated_df = remove_repeated_passages(
        docs_df.withColumn("doc_id", F.expr(doc_id))
    )
    deduplicated_df.collect()
    assert re.search(
        r"ReusedExchange .*\nOutput .*text", physical_plan(deduplicated_df)
    )


def test_rejects_invalid_difference_cover():
    with pytest.raises(ValueError, match="no difference cover"):
        DifferenceCover(7, (0, 1, 2))
