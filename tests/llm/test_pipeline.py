"""Tests for the pipeline stages in sequence, and for each query against its reference SQL and empty tables."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from draftlens.catalog import get_module_queries
from draftlens.llm import queries, recipe
from draftlens.llm.__main__ import main
from draftlens.llm.recipe import resolve_piece_model_path, read_table
from draftlens.operators import joins
from draftlens.sources.scratch import materialize
from draftlens.sqltext import has_sql
from tests.compare import assert_matches_sql, physical_plan
from tests.llm.corpora import sort_rows, make_prose, with_clashing_columns
from tests.test_resilience import simulate_executor_loss

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUERIES = get_module_queries(queries)


@pytest.fixture(scope="module")
def empty_corpus(spark, season, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in ("documents", "labels", "pages", "embeddings", "conversations"):
        read_table(spark, season, name).limit(0).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql(name)])
def test_query_matches_sql_after_executor_loss(spark, season, name):
    result_df = QUERIES[name](spark, season)
    assert not re.search(
        "Cartesian|NestedLoop|BatchEvalPython", physical_plan(result_df)
    )
    result_df.collect()
    simulate_executor_loss(spark)
    assert_matches_sql(result_df, name, season)


@pytest.fixture
def forbid_broadcasts(configure, monkeypatch):
    """Return a function that disables broadcast joins, simulating lookup tables too large to broadcast."""

    def disable_broadcasts():
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)

    return disable_broadcasts


@pytest.mark.parametrize(
    "query", [queries.archived_pages, queries.nearest_sign_codes, corpus_pipeline.run]
)
def test_results_are_unchanged_without_broadcast_joins(
    spark, season, forbid_broadcasts, query
):
    expected = sort_rows(query(spark, season).collect())
    forbid_broadcasts()
    assert expected and sort_rows(query(spark, season).collect()) == expected


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_invalid_utf8_bytes_are_treated_as_replacement_characters(spark, season, stage):
    # These texts are synthetic and deliberately corrupted.
    texts = [
        f"{make_prose(60, seed)} caf\ufffd caf\ufffd {make_prose(80, 0)}"
        for seed in (1, 1, 2, 3, 4, 5)
    ]
    rows = [
        (-index, text, "en", "web", len(text)) for index, text in enumerate(texts, 1)
    ]
    valid_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    corrupted_df = valid_df.withColumn(
        "text", F.replace("text", F.lit("\ufffd"), F.lit(b"\xff").cast("string"))
    )
    assert not corrupted_df.filter(F.is_valid_utf8("text")).count()
    expected = sort_rows(stage(spark, valid_df, season).collect())
    assert (
        expected and sort_rows(stage(spark, corrupted_df, season).collect()) == expected
    )


@pytest.mark.parametrize("query", [*QUERIES.values(), corpus_pipeline.run])
def test_empty_tables_give_empty_results(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_stages_handle_injected_duplicates_and_edge_cases(spark, season):
    # All injected texts are synthetic, including the low-quality ones.
    original = make_prose(300, 1)
    unique_text = make_prose(200, 2)
    long_text = "\n".join(make_prose(50, n) for n in range(10, 3_000))
    repeated_passage = " ".join(original.split()[:80])
    injected_texts = {
        -9: original,
        -8: original.upper().replace(" ", "!! "),
        -7: original + " One more.",
        -6: f"{unique_text}\n{repeated_passage}",
        -5: long_text,
        -4: None,
        -3: "",
        None: make_prose(100, 3),
    }
    rows = [
        (doc_id, text, None, None, None) for doc_id, text in injected_texts.items()
    ] * 2
    docs_df = read_table(spark, season, "documents").unionByName(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    )
    docs_df = with_clashing_columns(
        docs_df, "score", "doc", "row", "n_removed", "topic", "sampled", "n_tokens"
    )
    expected_dtypes = docs_df.dtypes
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, season))
        assert docs_df.dtypes == expected_dtypes
        rows_by_stage[name] = docs_df.collect()
        assert {value for row in rows_by_stage[name] for value in row[5:]} == {"extra"}

    def get_injected_ids(stage_name):
        return sorted(
            (
                row.doc_id
                for row in rows_by_stage[stage_name]
                if row.doc_id in injected_texts
            ),
            key=str,
        )

    assert get_injected_ids("quality") == sorted([-5, -6, -7, -9, None] * 2, key=str)
    assert (
        get_injected_ids("near_duplicates")
        == get_injected_ids("repeated_passages")
        == [-5, -6, -9, None]
    )
    deduplicated = {
        row.doc_id: (row.text, row.n_chars)
        for row in rows_by_stage["repeated_passages"]
    }
    assert (deduplicated[-9], deduplicated[-6], deduplicated[-5]) == (
        (original, None),
        (unique_text, len(unique_text)),
        (long_text, None),
    )
    assert set(rows_by_stage["mixture"]) < set(rows_by_stage["repeated_passages"])

    tokenizer = SentencePieceProcessor(model_file=str(resolve_piece_model_path()))
    tokenized_rows = corpus_pipeline.tokenize(spark, docs_df, season).collect()
    assert {row.doc_id: tokenizer.decode(row.ids) for row in tokenized_rows} == dict(
        row[:2] for row in rows_by_stage["mixture"]
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:]])
def test_downstream_stages_accept_unfiltered_rows(spark, season, stage):
    docs_df = spark.createDataFrame(
        [(None,) * 5, (1, "", None, "a", 0), (2, None, "en", None, 7)], DOCUMENTS_SCHEMA
    )
    assert stage(spark, docs_df, season).count() == 3


def test_mixture_fits_topic_model_on_all_documents(spark, season):
    # These texts and the rare language names are synthetic.
    langs = ["en"] * 9_000 + [f"rare{n}" for n in range(20)]
    rows = [
        (n, f"{make_prose(10, n % 50)} {n}", lang, "web", None)
        for n, lang in enumerate(langs)
    ]
    with patch.object(
        recipe, "with_topics", wraps=recipe.with_topics
    ) as with_topics_spy:
        sampled_df = corpus_pipeline.sample_mixture(
            spark, spark.createDataFrame(rows, DOCUMENTS_SCHEMA), season
        )
    _, model = with_topics_spy.call_args.args
    assert model.languages == sorted(set(langs))
    assert sampled_df.count() == pytest.approx(len(rows) / 2, rel=0.05)


def test_cli_writes_query_result(spark, season, tmp_path):
    main(["archived_pages", season, f"{tmp_path}/result"])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"), "archived_pages", season
    )
