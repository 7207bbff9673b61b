"""Parse a batch of pages into one DOM forest and compute per-node features for main content extraction."""

from collections.abc import Sequence
from itertools import chain, compress

import numpy as np

from draftlens.llm import ragged
from draftlens.llm.crf import Forest
from draftlens.llm.dom import Hint, NodeKind, Node, parse_page

_SENTENCE_ENDS = tuple('.!?。！？"”')


class PageForest:
    """The DOM nodes of a batch of pages. Arrays have one entry per node, in page order."""

    def __init__(self, pages: Sequence[str]) -> None:
        parsed = [parse_page(html) for html in pages]
        self.sizes = np.array([len(nodes) for nodes, _ in parsed], np.int64)
        self.texts = [texts for _, texts in parsed]
        fields = np.fromiter(
            chain.from_iterable(chain.from_iterable(nodes for nodes, _ in parsed)),
            np.int64,
        )
        parent, depth, self._kind, self._hint, chars, link_chars = fields.reshape(
            -1, len(Node._fields)
        ).T
        self._root = np.repeat(ragged.offsets(self.sizes)[:-1], self.sizes)
        self.forest = Forest(self._root + parent, depth)
        self.is_text = self._kind == NodeKind.TEXT
        self._chars, self._links = self.forest.subtree_sums(
            chars
        ), self.forest.subtree_sums(link_chars)
        self._in_furniture = self.forest.inherited(self._furniture())
        self._prose = np.where(self._in_furniture, 0, chars - link_chars)
        self._in_article = self.forest.inherited(self._declarations())

    def joined(self, is_content: np.ndarray) -> list[str]:
        """Join the text of each page's selected nodes, one line per block."""
        text_mask = iter(is_content[self.is_text].tolist())
        return ["\n".join(compress(texts, text_mask)) for texts in self.texts]

    def labels(self, main_texts: Sequence[str]) -> np.ndarray:
        """Flag nodes whose subtree contains a text block matching a line of the page's main text."""
        line_sets = (set(main_text.split("\n")) for main_text in main_texts)
        is_content = np.zeros(len(self.is_text), bool)
        is_content[self.is_text] = [
            text in lines
            for lines, texts in zip(line_sets, self.texts)
            for text in texts
        ]
        return self._holds(is_content)

    def declared_content(self) -> np.ndarray:
        """Flag nodes that the page's semantic markup places inside an article and outside any boilerplate."""
        return self._in_article & ~self._in_furniture

    def features(self) -> np.ndarray:
        """Return a feature row per node. Text and element nodes use separate columns to learn separate weights."""
        parent = self.forest.parent
        container = self._containers()
        prose_chars = self.forest.subtree_sums(self._prose)
        prose_share = prose_chars / np.maximum(prose_chars[self._root], 1)
        link_density = self._links / np.maximum(self._chars, 1)
        kind = np.where(self.is_text, self._kind[parent], self._kind)
        features = np.column_stack(
            [
                *(kind == element_kind for element_kind in range(NodeKind.TEXT)),
                self._chars == 0,
                np.log1p(self._chars) / 4,
                link_density,
                link_density[container],
                np.sqrt(prose_share),
                np.sqrt(prose_share[container]),
                self.forest.inherited(self._hint == Hint.CONTENT),
                *self._placement(container, prose_share),
                *self._wording(),
            ]
        ).astype(np.float32)
        # Zero all other features inside boilerplate, or a long comment could be classified as content.
        features = np.column_stack(
            (features * ~self._in_furniture[:, None], self._in_furniture)
        )
        return np.hstack(
            (features * self.is_text[:, None], features * ~self.is_text[:, None])
        )

    def _holds(self, mask: np.ndarray) -> np.ndarray:
        return self.forest.subtree_sums(mask) > 0

    def _inside(self, mask: np.ndarray) -> np.ndarray:
        return self.forest.inherited(mask)[self.forest.parent]

    def _furniture(self) -> np.ndarray:
        """Flag boilerplate elements, except those that wrap the whole article, such as a page-wide form.

        A nested article is treated as a comment, and a header outside any content as the site header.
        """
        is_article = self._kind == NodeKind.ARTICLE
        in_content = self._inside(
            is_article | (self._kind == NodeKind.MAIN) | (self._hint == Hint.CONTENT)
        )
        is_boilerplate = (
            (self._kind == NodeKind.ASIDE)
            | (self._hint == Hint.FURNITURE)
            | (
                ((self._kind == NodeKind.HEADER) | (self._hint == Hint.HEADER))
                & ~in_content
            )
            | (is_article & self._inside(is_article))
        )
        non_link_chars = self._chars - self._links
        return is_boilerplate & ~(
            self._holds(self._kind == NodeKind.HEADLINE)
            & (2 * non_link_chars > non_link_chars[self._root])
        )

    def _declarations(self) -> np.ndarray:
        """Flag articles with a headline or over 25% of the page's prose, falling back to the main element."""
        prose_chars = self.forest.subtree_sums(self._prose)
        is_candidate = self._holds(self._kind == NodeKind.HEADLINE) | (
            4 * prose_chars > prose_chars[self._root]
        )
        is_article = (
            (self._kind == NodeKind.ARTICLE) & is_candidate & ~self._in_furniture
        )
        return is_article | (
            (self._kind == NodeKind.MAIN) & ~self._holds(is_article)[self._root]
        )

    def _containers(self) -> np.ndarray:
        """Return each node's nearest ancestor that is not a paragraph, heading, list or text-only item."""
        parent = self.forest.parent
        has_child_elements = np.bincount(parent, ~self.is_text, len(parent)) > 0
        is_skipped = (self._kind >= NodeKind.HEADLINE) & (self._kind <= NodeKind.LIST)
        is_skipped |= (self._kind == NodeKind.ITEM) & ~has_child_elements
        # Also skip divs with a single child, since they are only wrappers.
        is_skipped |= (self._kind == NodeKind.DIVISION) & (
            np.bincount(parent, minlength=len(parent)) == 1
        )
        container = parent.copy()
        for nodes in self.forest.levels:
            container[nodes] = np.where(
                is_skipped[parent[nodes]], container[parent[nodes]], parent[nodes]
            )
        return container

    def _placement(
        self, container: np.ndarray, prose_share: np.ndarray
    ) -> list[np.ndarray]:
        """Compute position features relative to the article, the container with the most prose and the headline."""
        node_idx = np.arange(len(container))
        contains_article = self._holds(self._in_article & (self._prose > 0))
        container_chars = np.bincount(container, self._prose, len(node_idx))
        max_chars = np.zeros(len(node_idx))
        np.maximum.at(max_chars, self._root, container_chars)
        is_largest = (container_chars > 0) & (container_chars == max_chars[self._root])
        is_headline = (self._kind == NodeKind.HEADLINE) & (prose_share > 0)
        cumulative_headlines = (
            np.cumsum(is_headline) - np.cumsum(is_headline)[self._root]
        )
        contains_headline = self._holds(is_headline)
        return [
            self._in_article,
            contains_article,
            contains_article[self._root] & ~contains_article & ~self._in_article,
            self._holds(is_largest),
            self.forest.inherited(is_largest),
            is_largest[container],
            contains_headline,
            contains_headline[container],
            contains_headline[self._root]
            & ~contains_headline
            & (cumulative_headlines == 0),
        ]

    def _wording(self) -> list[np.ndarray]:
        """Compute the fractions of each node's text in sentence-ending blocks and in copyright blocks."""
        blocks = list(chain.from_iterable(self.texts))
        flags = np.zeros((2, len(self.is_text)))
        flags[0, self.is_text] = [text.endswith(_SENTENCE_ENDS) for text in blocks]
        flags[1, self.is_text] = ["©" in text for text in blocks]
        return [
            self.forest.subtree_sums(row * self._chars) / np.maximum(self._chars, 1)
            for row in flags
        ]
