"""Test near-duplicate grouping against a brute-force reference, and check the sketch's properties."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from draftlens.llm import near_duplicates, setsketch
from draftlens.llm.components import find_connected_components
from draftlens.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpora import (
    DOCS_SCHEMA,
    make_docs_df,
    sort_rows,
    with_clashing_columns,
    make_words,
)


def groups_by_brute_force(texts):
    shingles = []
    for text in texts:
        words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        shingles.append(
            {
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, bool(words)))
            }
        )
    labels = list(range(len(texts)))
    for a, b in combinations(labels, 2):
        overlap = len(shingles[a] & shingles[b])
        if (
            overlap
            and 100 * overlap >= 75 * (len(shingles[a]) + len(shingles[b]) - overlap)
            and labels[a] != labels[b]
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def make_near_duplicate_texts():
    """Generate clusters straddling the similarity threshold, a long chain, and texts sharing boilerplate."""
    rng = random.Random(3)
    word_lists = []
    for cluster_id, size in enumerate([2, 2, 3, 10, 150]):
        for _ in range(size):
            words = make_words(120, cluster_id)
            for position in rng.sample(range(120), rng.randint(1, 4)):
                words[position] = f"edit{rng.random()}"
            word_lists.append(words)
    word_lists += [
        make_words(900, "chain")[start : start + 100] for start in range(0, 800, 12)
    ]
    word_lists += [
        make_words(60, "stock") + make_words(rng.randint(5, 40), f"own {seed}")
        for seed in range(120)
    ]
    rng.shuffle(word_lists)
    return [" ".join(words) for words in word_lists]


@pytest.mark.parametrize("tile_bytes", [near_duplicates.TILE_BYTES, 35_000])
def test_groups_match_brute_force_regardless_of_tile_size(
    spark, monkeypatch, tile_bytes
):
    monkeypatch.setattr(near_duplicates, "_LIKELIEST_PARTNERS", 2)
    texts = make_near_duplicate_texts()
    actual_df = near_duplicate_groups(make_docs_df(spark, texts), tile_bytes=tile_bytes)
    assert sorted(actual_df.collect()) == groups_by_brute_force(texts)


def test_handles_threshold_boundary_casing_and_short_blank_and_long_texts(spark):
    base = make_words(104, 1)
    other = make_words(104, 2)
    long_doc = make_words(300_000, 3)
    texts = [None, "", " \n", "", "one two", "ONE\ttwo ", "two one", "É", "é"]
    texts += ["ha " * 5, "ha " * 99, "ha " * 4]
    texts += map(
        " ".join,
        (
            base,
            base[:79],
            other,
            other[:78],
            long_doc,
            long_doc[:230_000],
            long_doc[:9_000],
        ),
    )
    expected = groups_by_brute_force(texts)
    assert [row[2] for row in expected[12:]] == [12, 12, 14, 15, 16, 16, 18]
    assert (
        sorted(near_duplicate_groups(make_docs_df(spark, texts)).collect()) == expected
    )


@pytest.mark.parametrize(
    ("own_words", "bare_templates", "groups"), [(30, 0, 600), (12, 0, 600), (12, 1, 1)]
)
def test_work_is_linear_for_docs_sharing_a_template(
    spark, monkeypatch, own_words, bare_templates, groups
):
    tile_row_counts = []

    def spy_hub_tiles(members, tile_bytes, original_fn=near_duplicates._hub_tiles):
        tile_row_counts.append(original_fn(members, tile_bytes).count())
        return original_fn(members, tile_bytes)

    monkeypatch.setattr(near_duplicates, "_hub_tiles", spy_hub_tiles)
    monkeypatch.setattr(near_duplicates, "_LIKELIEST_PARTNERS", 2)
    suffixes = [make_words(own_words, seed) for seed in range(600)] + [
        []
    ] * bare_templates
    docs_df = make_docs_df(
        spark, [" ".join(make_words(60, "stock") + suffix) for suffix in suffixes]
    )
    assert (
        near_duplicate_groups(docs_df, tile_bytes=35_000).filter("kept").count()
        == groups
    )
    assert sum(tile_row_counts) <= 2 * len(suffixes) * bare_templates


def test_tile_size_is_bounded_for_long_texts_with_few_distinct_shingles(
    spark, monkeypatch
):
    tile_sizes = []

    def spy_links(tiles, texts, rule, original_fn=near_duplicates._links):
        tile_sizes.extend(row[1] for row in tiles.groupBy("tile").count().collect())
        return original_fn(tiles, texts, rule)

    monkeypatch.setattr(near_duplicates, "_links", spy_links)
    texts = [
        " ".join(make_words(30, "refrain") * 500 + [f"end{i}"]) for i in range(100)
    ]
    assert near_duplicate_groups(make_docs_df(spark, texts)).filter("kept").count() == 1
    assert max(tile_sizes) < 40


def test_handles_duplicate_and_null_ids_and_clashing_columns(spark):
    rows = [
        (None, "a"),
        (4, "a"),
        (4, "a"),
        (9, "A"),
        (9, "b"),
        (None, "c"),
        (None, "c"),
        (2, None),
    ]
    docs_df = with_clashing_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA), "row", "doc", "kept", "node", "leads"
    )
    expected = [
        (None, 4),
        (4, 4),
        (4, 4),
        (9, 4),
        (9, 9),
        (None, None),
        (None, None),
        (2, 2),
    ]
    actual_df = near_duplicate_groups(docs_df).select("doc_id", "component_id")
    assert sort_rows(actual_df.collect()) == sort_rows(expected)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected_deduped = [(4, "a"), (9, "b"), (None, "c"), (2, None)]
    assert sort_rows(row[:2] for row in deduped_df.collect()) == sort_rows(
        expected_deduped
    )


def test_finds_connected_components_spanning_multiple_tasks(spark):
    shuffled_nodes = random.Random(1).sample(range(1000, 1300), 300)
    edges = [
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((node, node + 1) for node in range(300)),
    ]
    edges += [(2500, leaf) for leaf in range(2000, 2400)]
    roots = dict(
        find_connected_components(
            spark.createDataFrame(edges, "a long, b long"), 100
        ).collect()
    )
    assert roots == {
        node: node // 1000 * 1000 for edge in edges for node in edge if node % 1000
    }


def sketch_sets(*sets, registers=128):
    return setsketch.compute_sketches(
        np.concatenate(sets), np.array([len(elements) for elements in sets]), registers
    )


def test_merged_sketches_equal_the_sketch_of_the_union():
    elements = np.random.default_rng(1).integers(1 << 63, size=5000).astype(np.uint64)
    for split_index in (0, 1, 40, 2500):
        left, right, union = sketch_sets(
            elements[:split_index], elements[split_index // 2 :], elements
        )
        assert (setsketch.merge(left, right) == union).all()


@pytest.mark.parametrize(
    ("left_only", "common", "right_only"),
    [(1, 3, 0), (50, 300, 50), (0, 30, 270), (9, 0, 9)],
)
def test_register_matches_are_independent_and_jaccard_estimate_beats_match_rate(
    left_only, common, right_only
):
    union_size = left_only + common + right_only
    unions = (
        np.random.default_rng(2)
        .integers(1 << 63, size=(600, union_size))
        .astype(np.uint64)
    )
    left = sketch_sets(*unions[:, : left_only + common])
    right = sketch_sets(*unions[:, left_only:])
    jaccard = common / union_size
    match_rates = (left == right).mean(axis=1)
    assert match_rates.mean() == pytest.approx(jaccard, abs=0.006)
    assert match_rates.std() == pytest.approx(
        (jaccard * (1 - jaccard) / 128) ** 0.5, abs=0.004
    )
    set_sizes = np.full(600, left_only + common), np.full(600, common + right_only)
    estimates = setsketch.estimate_jaccard(left, right, *set_sizes)
    assert estimates.mean() == pytest.approx(jaccard, abs=0.006)
    assert estimates.std() <= 1.02 * match_rates.std()
