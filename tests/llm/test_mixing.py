"""Test that raked sampling satisfies all marginal targets simultaneously."""

import random

import numpy as np
import pytest
import xxhash

from draftlens.llm import queries
from draftlens.llm.centroids import unit_rows
from draftlens.llm.mixing import TemperedTarget, sample_mixture, rake
from draftlens.llm.topics import train_topics, with_topics
from tests.compare import physical_plan
from tests.llm.corpora import sort_rows, with_clashing_columns

TAGGED_DOCS_SCHEMA = (
    "doc_id long, text string, source string, lang string, n_tokens long"
)


def token_shares(mixture_pdf, margin, weight_col):
    tokens = (
        (mixture_pdf.n_tokens * mixture_pdf[weight_col])
        .groupby(mixture_pdf[margin])
        .sum()
    )
    return (tokens / tokens.sum()).to_dict()


def test_raking_preserves_odds_ratio():
    tokens = np.array([400.0, 100, 200, 300])
    margins = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    a, b, c, d = tokens * rake(
        tokens, margins, [np.array([60.0, 40]), np.array([30.0, 70])]
    )
    assert (a + b, a + c, a + b + c + d, a * d / (b * c)) == pytest.approx(
        (60, 30, 100, 6), rel=1e-6
    )


def test_meets_targets_with_correlated_margins_and_source_skew(spark):
    rng = random.Random(1)
    english_share = {"web": 0.85, "books": 0.4, "code": 0.4}
    sources = rng.choices(list(english_share), [7, 2, 1], k=30_000)
    rows = [
        (
            doc_id,
            "",
            source,
            "en" if rng.random() < english_share[source] else "de",
            rng.randrange(200),
        )
        for doc_id, source in enumerate(sources)
    ]
    targets = {
        "source": {"web": 0.4, "books": 0.35, "code": 0.25},
        "lang": {"en": 0.5, "de": 0.5},
    }
    mixture_df = sample_mixture(
        spark.createDataFrame(rows, TAGGED_DOCS_SCHEMA), targets, 0.3
    )
    assert ") Exchange" not in physical_plan(mixture_df)
    mixture_pdf = mixture_df.toPandas()
    assert np.average(
        mixture_pdf.probability, weights=mixture_pdf.n_tokens
    ) == pytest.approx(0.3)
    for margin, target in targets.items():
        assert token_shares(mixture_pdf, margin, "probability") == pytest.approx(target)
        assert token_shares(mixture_pdf, margin, "sampled") == pytest.approx(
            target, abs=0.02
        )
    rerun_df = sample_mixture(
        spark.createDataFrame(rows, TAGGED_DOCS_SCHEMA).repartition(3), targets, 0.3
    ).filter("sampled")
    assert {row.doc_id for row in rerun_df.collect()} == set(
        mixture_pdf.doc_id[mixture_pdf.sampled]
    )


def test_handles_rare_excluded_and_null_values_and_clashing_columns(spark):
    rows = [
        (1, "x" * 10**6, "big", None, 800),
        (2, None, "scarce", None, 10),
        (3, "", "unwanted", "en", 90),
    ]
    rows += [(None, "y", None, "en", 50)] * 2 + [
        (4, "z", "big", None, None),
        (5, "z", "big", None, -7),
    ]
    docs_df = spark.createDataFrame(rows, TAGGED_DOCS_SCHEMA)
    docs_df = with_clashing_columns(docs_df, "probability", "draw", "doc", "margin_0")
    actual = sample_mixture(
        docs_df, {"source": {"big": 2, "scarce": 1, None: 1, "absent": 5}}, 0.25
    ).collect()
    expected = [
        (1, 0.2),
        (2, 1.0),
        (3, 0.0),
        (None, 0.8),
        (None, 0.8),
        (4, 0.2),
        (5, 0.2),
    ]
    assert sort_rows(
        (row.doc_id, round(row.probability, 6)) for row in actual
    ) == sort_rows(expected)
    assert {(row.draw, row.doc, row.margin_0) for row in actual} == {("extra",) * 3}


def test_warns_on_conflicting_targets_and_raises_on_too_many_cells(spark, caplog):
    docs_df = spark.createDataFrame(
        [(1, "", "a", "en", 100), (2, "", "b", "de", 100)], TAGGED_DOCS_SCHEMA
    )
    assert (
        sample_mixture(
            docs_df, {"source": {"a": 3, "b": 1}, "lang": {"en": 1, "de": 3}}, 0.5
        ).count()
        == 2
    )
    assert "conflict" in caplog.text
    with pytest.raises(ValueError, match="combinations"):
        sample_mixture(docs_df, {"source": TemperedTarget(1)}, 0.5, max_cells=1)


def test_mixture_sample_meets_tempered_targets(spark, large_season):
    mixture_pdf = (
        queries.mixture_sample(spark, large_season).toPandas().assign(everything=1)
    )
    assert np.average(
        mixture_pdf.probability, weights=mixture_pdf.n_tokens
    ) == pytest.approx(0.5)
    for margin in ("source", "lang", "topic"):
        sqrt_shares = {
            value: share**0.5
            for value, share in token_shares(mixture_pdf, margin, "everything").items()
        }
        expected = {
            value: sqrt_share / sum(sqrt_shares.values())
            for value, sqrt_share in sqrt_shares.items()
        }
        assert token_shares(mixture_pdf, margin, "probability") == pytest.approx(
            expected
        )


def test_topics_cluster_by_subject_not_language(spark):
    rng = random.Random(2)
    stop_words = {"en": ["the", "of", "and"], "de": ["der", "und", "von"]}
    subjects = [["goal", "match", "team", "ball"], ["atom", "laser", "ion", "quark"]]
    rows = [
        (
            subject,
            " ".join(
                rng.choices(stop_words[lang], k=60)
                + rng.choices(subjects[subject], k=20)
            ),
            lang,
        )
        for lang in stop_words
        for subject in (0, 1)
        for _ in range(40)
    ]
    docs_df = spark.createDataFrame(
        [*rows, (2, None, None)], "subject int, text string, lang string"
    )
    actual_df = (
        with_topics(docs_df, train_topics(docs_df, topics=2))
        .select("subject", "topic", "n_tokens")
        .distinct()
    )
    assert sorted(actual_df.collect()) in (
        [(0, topic, 80), (1, 1 - topic, 80), (2, None, 0)] for topic in (0, 1)
    )


def test_topic_training_uses_each_distinct_text_once_regardless_of_order(spark):
    # The texts and rare language names are synthetic.
    rng = random.Random(3)
    subjects = [[f"{stem}{n}" for n in range(12)] for stem in ("goal", "atom", "stew")]
    texts = [" ".join(rng.choices(subjects[i % 3], k=30)) for i in range(9_030)]
    langs = np.array(["en"] * 9_000 + [f"rare{n}" for n in range(10) for _ in subjects])
    docs_df = spark.createDataFrame(
        list(zip(texts, langs.tolist())), "text string, lang string"
    )
    model = train_topics(docs_df, topics=3)
    assert model.languages == sorted(set(langs))

    def compute_term_freqs(text):
        hashes = (xxhash.xxh3_128_digest(word.encode())[0] for word in text.split())
        return np.bincount(list(hashes), minlength=256) / 30

    def compute_residuals(term_freqs, baseline):
        return (term_freqs - baseline) / np.sqrt(baseline + 256**-2)

    def spatial_median(term_freqs):
        median = term_freqs.mean(axis=0)
        for _ in range(10):
            median = np.average(
                term_freqs,
                0,
                1 / np.linalg.norm(compute_residuals(term_freqs, median), axis=1),
            )
        return median

    term_freqs = np.array([compute_term_freqs(text) for text in texts])
    baselines = np.array(
        [spatial_median(term_freqs[langs == lang]) for lang in model.languages]
    )
    assert model.typical == pytest.approx(
        np.vstack((baselines, spatial_median(term_freqs))), abs=1e-5
    )
    unit_vectors = unit_rows(
        compute_residuals(
            term_freqs, baselines[np.searchsorted(model.languages, langs)]
        )
    )
    centroids = unit_rows(
        np.array([unit_vectors[subject::3].sum(axis=0) for subject in range(3)])
    )
    assert model.centres[(centroids @ model.centres.T).argmax(axis=1)] == pytest.approx(
        centroids, abs=1e-4
    )

    retrained = train_topics(docs_df.union(docs_df.limit(500)).repartition(5), topics=3)
    assert np.array_equal(retrained.typical, model.typical) and np.array_equal(
        retrained.centres, model.centres
    )
