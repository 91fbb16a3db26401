"""Feature extraction for the tree model: one feature row per DOM node in a batch of pages."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from countscape.llm import dom
from countscape.llm.dom import NodeHint, NodeKind
from countscape.llm.tree_model import Evidence, Forest


class PageBatch:
    """Columnar representation of the DOM nodes of one or more pages."""

    def __init__(self, pages: Sequence[str]):
        trees = [dom.parse(html) for html in pages]
        sizes = [len(tree) for tree in trees]
        *int_columns, self.texts = zip(*(node for tree in trees for node in tree))
        parents, depths, self.kinds, self._hints, n_link_chars = np.array(
            int_columns, np.int64
        )
        self.page_of = np.repeat(np.arange(len(trees)), sizes)
        self._roots = np.flatnonzero(depths == 0)
        self.forest = Forest(parents + self._roots[self.page_of], depths)

        self._is_text = self.kinds == NodeKind.TEXT
        self.n_chars = np.fromiter(map(len, self.texts), np.int64)
        self._size = self.forest.subtree_sums(self.n_chars)
        self._plain = self.forest.subtree_sums(self.n_chars - n_link_chars)
        self._share = self._plain / np.maximum(self._of_page(self._plain), 1)
        self._in_main = self.forest.within(self._has(NodeHint.MAIN))
        self._furniture = self._find_furniture()
        self._in_furniture = self.forest.within(self._furniture)

    def marked_as_main(self) -> np.ndarray:
        """Return a mask of the nodes marked up as main content, excluding boilerplate."""
        return self._in_main & ~self._in_furniture

    def evidence(self) -> Evidence:
        """Build node features from markup, text, and position relative to the likely article."""
        features = np.array([*self._markup(), *self._shape(), *self._place()], float).T
        # Text nodes and elements get separate weights for the same features.
        is_text = self._is_text[:, None]
        return Evidence(
            self.forest,
            np.hstack([features * is_text, features * ~is_text]),
            self.kinds,
        )

    def _markup(self) -> list[np.ndarray]:
        block_kinds = np.where(
            self._is_text, self.kinds[self.forest.parents], self.kinds
        )
        in_content = (
            self.forest.within(self._has(NodeHint.CONTENT)) & ~self._in_furniture
        )
        return [
            *(block_kinds == kind for kind in range(NodeKind.PAGE, NodeKind.QUOTE + 1)),
            self._furniture,
            self._in_furniture,
            *self._inside_and_outside(self.marked_as_main()),
            *self._inside_and_outside(in_content),
        ]

    def _shape(self) -> list[np.ndarray]:
        length = np.log1p(np.minimum(self._size, 1000)) / 7
        link_density = 1 - self._plain / np.maximum(self._size, 1)
        is_sentence = np.fromiter(
            (text.endswith((".", "!", "?")) for text in self.texts), bool
        )
        return [length, link_density, self._share, is_sentence]

    def _place(self) -> list[np.ndarray]:
        """Compute positional features relative to the likely article container.

        That container usually holds the most prose, a headline, and the text following it.
        """
        container = self._containers()
        within = self.forest.within

        def container_sums(values: np.ndarray) -> np.ndarray:
            return np.bincount(container, values, len(container))

        prose_chars = self._plain * self._is_text * ~self._in_furniture
        has_most_prose = (container_sums(prose_chars) > 0) & (
            container_sums(prose_chars)
            == self._page_maximum(container_sums(prose_chars))
        )
        is_headline = (self.kinds[self.forest.parents] == NodeKind.HEADLINE) & (
            prose_chars > 0
        )
        has_headline = container_sums(is_headline) > 0
        n_headlines = is_headline.cumsum()
        prose_nodes = np.flatnonzero(prose_chars)
        is_lead = np.zeros(len(prose_chars), bool)
        is_lead[prose_nodes[1:]] = is_headline[prose_nodes[:-1]] & (
            np.diff(self.page_of[prose_nodes]) == 0
        )
        has_headline_and_lead = (
            has_headline
            & (self.forest.subtree_sums(is_lead) > 0)
            & (self.kinds != NodeKind.PAGE)
        )
        return [
            *(
                mask[container]
                for mask in (has_most_prose, has_headline, container_sums(is_lead) > 0)
            ),
            *self._inside_and_outside(within(has_most_prose)),
            *self._inside_and_outside(within(has_headline_and_lead)),
            *self._inside_and_outside(within(has_headline_and_lead) & self._in_main),
            *self._inside_and_outside(n_headlines > self._of_page(n_headlines)),
            np.log1p(np.minimum(container_sums(prose_chars > 0), 10))[container],
            (
                container_sums(self.n_chars - self._plain * self._is_text)
                > container_sums(prose_chars)
            )[container],
        ]

    def _inside_and_outside(
        self, in_region: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (inside, outside) masks for a region. Both are false on pages without it."""
        return in_region, self._page_maximum(in_region) & ~in_region

    def _find_furniture(self) -> np.ndarray:
        """Return a mask of boilerplate elements, excluding wrappers around the page's article.

        A class such as `sidebar-layout` or a page-wide form must not exclude the article.
        """
        is_boilerplate = (
            self._has(NodeHint.FURNITURE) | self._has(NodeHint.HEADER) & ~self._in_main
        )
        has_headline = self.forest.subtree_sums(self.kinds == NodeKind.HEADLINE) > 0
        is_wrapper = has_headline & (self._share > 0.5) & ~self._has(NodeHint.HEADER)
        return is_boilerplate & ~is_wrapper

    def _containers(self) -> np.ndarray:
        """Return the index of each node's nearest container, which may be the node itself."""
        parents = self.forest.parents
        nearest = np.arange(len(self.kinds))
        has_paragraphs = (
            np.bincount(parents, self.kinds == NodeKind.PARAGRAPH, len(nearest)) > 0
        )
        is_container = (self.kinds == NodeKind.BOX) | (
            self.kinds == NodeKind.ITEM
        ) & has_paragraphs
        for level in self.forest.levels:
            nearest[level] = np.where(
                is_container[level], level, nearest[parents[level]]
            )
        return nearest

    def _has(self, hint: NodeHint) -> np.ndarray:
        return self._hints & int(hint) > 0

    def _of_page(self, values: np.ndarray) -> np.ndarray:
        return values[self._roots][self.page_of]

    def _page_maximum(self, values: np.ndarray) -> np.ndarray:
        return np.maximum.reduceat(values, self._roots)[self.page_of]
