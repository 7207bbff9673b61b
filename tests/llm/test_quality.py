"""Tests for the quality classifier on held-out documents and single lines. Low-quality texts are synthetic."""

import zlib

import pytest
from pyspark.sql import functions as F

from draftlens.llm import queries, recipe
from draftlens.llm.quality import drop_low_quality, score_quality, train_quality_model
from tests.compare import physical_plan
from tests.llm.corpora import (
    DOCS_SCHEMA,
    make_docs_df,
    make_prose,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def make_low_quality_text(word_count, seed):
    return make_prose(word_count, seed).replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def model(spark, season):
    return recipe.fit_quality_model(
        recipe.read_table(spark, season, "documents"), season
    )


def test_accuracy_on_held_out_documents(spark, large_season):
    scored = queries.document_quality(spark, large_season).toPandas()
    assert list(scored.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored.doc_id
    ]
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.3)).all()
    )
    holdout = scored[scored.held_out].merge(
        recipe.read_table(spark, large_season, "labels").toPandas()
    )
    assert (holdout.predicted == holdout.quality).groupby(
        holdout.quality
    ).mean().min() > 0.97


def test_scores_are_independent_of_held_out_labels_language_and_source(
    spark, season, tmp_path
):
    docs_df, labels_df = (
        recipe.read_table(spark, season, name) for name in ("documents", "labels")
    )
    flipped_label = F.when(recipe.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    masked_df = docs_df.withColumns({"lang": F.lit("xx"), "source": F.lit("elsewhere")})
    masked_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    before, after = (
        queries.document_quality(spark, data_dir).collect()
        for data_dir in (season, str(tmp_path))
    )
    assert sorted(before) == sorted(after)


def test_lines_are_scored_individually_and_weighted_by_length(spark, model):
    lines = [
        make_prose(200, 1),
        make_prose(150, 2),
        make_low_quality_text(30, 3),
        make_low_quality_text(30, 4),
        make_prose(200, 5),
    ]
    row = score_quality(make_docs_df(spark, ["\n\n".join(lines)]), model).first()
    assert [score > 0.5 for score in row.line_scores] == [
        True,
        True,
        False,
        False,
        True,
    ]
    weighted_sum = sum(score * len(line) for score, line in zip(row.line_scores, lines))
    assert row.good_share == pytest.approx(weighted_sum / sum(map(len, lines)))


def test_handles_blank_duplicate_and_long_texts_with_clashing_columns(spark, model):
    good_text = "\n".join(make_prose(40, seed) for seed in range(2_000))
    text_with_bad_suffix = (
        good_text
        + "\n"
        + "\n".join(make_low_quality_text(40, seed) for seed in range(6_000))
    )
    rows = [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (None, good_text),
        (None, good_text),
        (5, text_with_bad_suffix),
    ]
    docs_df = with_clashing_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA), "score", "doc"
    )
    scores = [row.score for row in score_quality(docs_df, model).collect()]
    assert scores[:3] == [0, 0, 0] and scores[3] == scores[4] > 0.9 and scores[5] < 0.1
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.collect() == docs_df.collect()[3:5]
    assert physical_plan(filtered_df).count(") ArrowEvalPython") == 1


def test_training_handles_null_duplicate_and_missing_labels(spark):
    docs_df = make_docs_df(
        spark,
        [
            None,
            *(
                make_low_quality_text(60, seed) if seed % 2 else make_prose(60, seed)
                for seed in range(1, 41)
            ),
        ],
    )
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(45)] * 2 + [
        (1, 1),
        (None, 1),
        (2, None),
    ]
    model = train_quality_model(
        docs_df.union(docs_df),
        spark.createDataFrame(labels, LABELS_SCHEMA),
        max_lines=30,
    )
    assert sorted(
        row.doc_id for row in drop_low_quality(docs_df, model).collect()
    ) == list(range(2, 41, 2))
    untrained_model = train_quality_model(
        docs_df, spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert {row.score for row in score_quality(docs_df, untrained_model).collect()} == {
        0,
        0.5,
    }
