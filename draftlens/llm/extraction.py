"""Extract the main text of web pages using a conditional random field (CRF) on each DOM tree.

Every node is labelled as content or boilerplate. Its features give a unary score, a pairwise potential
links it to its parent, and sum-product message passing computes exact marginals. As a result, a short
line inside the article is kept, while a long comment inside boilerplate is dropped.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.llm import ragged
from draftlens.llm.crf import CrfModel, Forest, fit_crf
from draftlens.llm.frames import (
    collect_within_budget,
    sample_distinct,
    with_text_columns,
)
from draftlens.llm.layouts import typeset
from draftlens.llm.page_features import PageForest
from draftlens.sources.scratch import checkpoint

_SLICE_BYTES = 1 << 19
_SYNTHETIC_PAGE_PARAGRAPHS = 12


def extract_main_text(pages: DataFrame, model: CrfModel) -> DataFrame:
    """Add a ``text`` column with the ``html`` blocks whose content probability exceeds 0.5, one per line.

    Pages are parsed in full, regardless of length or nesting depth. Null pages and pages without
    content produce an empty string. All rows are preserved, including duplicates, and empty input
    returns no rows. An existing ``text`` column is replaced.
    """

    def extract_slice(html: pa.Array) -> list[list[str]]:
        trees = PageForest(html.to_pylist())
        return [trees.joined(model.marginals(trees.forest, trees.features()) > 0.5)]

    return with_text_columns(
        pages, ["html"], extract_slice, "text string", _SLICE_BYTES
    )


def train_extractor(
    labelled_pages: DataFrame, max_pages: int = 2_000, max_nodes: int = 150_000
) -> CrfModel:
    """Fit the CRF on at most ``max_pages`` complete pages with at most ``max_nodes`` nodes in total.

    A labelled page has ``html`` and its main ``text``, one line per block. Pages are deduplicated,
    and nulls are treated as empty strings. A model trained on no pages extracts nothing.
    """

    def featurize(html: pa.Array, main_texts: pa.Array) -> list[pa.Array]:
        trees = PageForest(html.to_pylist())
        features = trees.features()
        parent_offsets = np.arange(len(features)) - trees.forest.parent
        node_arrays = (
            parent_offsets,
            trees.forest.depth,
            trees.labels(main_texts.to_pylist()),
        )
        flat_features = ragged.to_list_array(
            features.ravel(), trees.sizes * features.shape[1]
        )
        return [
            *(
                ragged.to_list_array(pa.array(values), trees.sizes)
                for values in node_arrays
            ),
            flat_features,
        ]

    schema = "steps_up array<long>, depth array<long>, labels array<boolean>, features array<float>"
    pages = sample_distinct(labelled_pages.select("html", "text"), max_pages)
    featurized_pages = with_text_columns(
        pages, ["html", "text"], featurize, schema, _SLICE_BYTES
    )
    sample = collect_within_budget(
        featurized_pages.drop("html", "text"), F.size("labels"), max_nodes
    )
    parent_offsets, depth, labels, features = (
        ragged.from_list_array(column)[0] for column in sample.columns
    )
    num_features = PageForest([""]).features().shape[1]
    return fit_crf(
        Forest(np.arange(len(depth)) - parent_offsets, depth),
        features.reshape(-1, num_features),
        labels,
    )


def build_weakly_labelled_pages(
    pages: DataFrame, sample_size: int = 300, filler_pages: int = 600
) -> DataFrame:
    """Build weakly labelled training pages (``html`` and ``text``) from an unlabelled crawl.

    Samples up to ``sample_size`` pages and labels those with an article or main element using its
    content. The leading paragraphs of each such article are also rendered in a synthetic layout.
    Another ``filler_pages`` synthetic pages use placeholder text, so that a model can be trained even
    on a crawl with no semantic markup.
    """

    def extract_declared_content(html: pa.Array) -> list[list[str]]:
        trees = PageForest(html.to_pylist())
        return [trees.joined(trees.declared_content())]

    def render_synthetic_pages(
        texts: pa.Array, seeds: pa.Array
    ) -> list[tuple[str, ...]]:
        leading_paragraphs = (
            text.splitlines()[:_SYNTHETIC_PAGE_PARAGRAPHS] for text in texts.to_pylist()
        )
        return list(zip(*map(typeset, leading_paragraphs, map(int, seeds.to_pylist()))))

    sample = sample_distinct(pages.select(F.col("html").cast("string")), sample_size)
    labelled_pages = checkpoint(
        with_text_columns(
            sample, ["html"], extract_declared_content, "text string"
        ).filter(F.col("text") != "")
    )
    filler = pages.sparkSession.range(filler_pages).select(F.lit(""), "id")
    articles = labelled_pages.select("text", F.xxhash64("html").alias("seed")).union(
        filler
    )
    synthetic_pages = with_text_columns(
        articles, ["text", "seed"], render_synthetic_pages, "html string, text string"
    )
    return checkpoint(labelled_pages.unionByName(synthetic_pages.drop("seed")))
