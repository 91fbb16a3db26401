"""Main text extraction from web pages, using a tree-structured model over each page's DOM.

Each node is classified as content or boilerplate, and tends to share its parent's label. A one-word
paragraph is therefore kept with its article, and a long comment is dropped with its section. A
*labelled* page has `html` and `main_text` columns, with text blocks separated by blank lines.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from countscape.llm import corpus
from countscape.llm.dom import NodeKind
from countscape.llm.page_features import PageBatch
from countscape.llm.tree_model import TreeModel

MAX_TRAINING_PAGES = 1000
BLOCK_SEPARATOR = "\n\n"


def extract_main_text(
    pages: DataFrame, model: TreeModel, threshold: float = 0.5
) -> DataFrame:
    """Return page_id, url and the main `text` extracted from the full `html` of each input row.

    The text consists of the blocks whose marginal content probability exceeds `threshold`, in page
    order, with character references decoded and whitespace collapsed. It is empty for null or empty
    html. No shuffle is needed, and duplicate rows and null ids or urls get no special handling.
    """

    def extract_batch(html_pages: list[bytes]) -> list[str]:
        batch = PageBatch(list(map(corpus.decoded, html_pages)))
        return _join_blocks(batch, model.infer(batch.evidence()).on > threshold)

    text = corpus.map_texts(extract_batch, "string", corpus.to_utf8_bytes("html"))
    return pages.select("page_id", "url", text.alias("text"))


def fit_page_model(
    labelled: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> TreeModel:
    """Train the model on a deterministic sample of at most `max_pages` labelled pages.

    A text node is labelled as content if it matches a block of `main_text`, and an element if most
    of its text is content. Rows with nulls are ignored. With no training pages, the model
    classifies all text as boilerplate.
    """
    valid_pages = labelled.select("html", "main_text").dropna()
    rows = corpus.bounded_sample(valid_pages, "html", max_pages).collect() or [("", "")]
    batch = PageBatch([html for html, _ in rows])
    blocks = [
        {" ".join(block.split()) for block in text.split(BLOCK_SEPARATOR)}
        for _, text in rows
    ]
    is_content = np.array(
        [text in blocks[page] for page, text in zip(batch.page_of, batch.texts)]
    )
    labels = (
        batch.forest.subtree_sums(np.where(is_content, batch.n_chars, -batch.n_chars))
        > 0
    )
    return TreeModel.fit(batch.evidence(), labels, len(NodeKind))


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Derive weak labels from `article` or `main` elements, dropping pages with no such text.

    A model trained on these pages generalizes from their structure to pages without such markup.
    """

    def label_batch(html_pages: list[bytes]) -> list[str]:
        batch = PageBatch(list(map(corpus.decoded, html_pages)))
        return _join_blocks(batch, batch.marked_as_main())

    text = corpus.map_texts(label_batch, "string", corpus.to_utf8_bytes("html"))
    return pages.select("html", text.alias("main_text")).filter(col("main_text") != "")


def _join_blocks(batch: PageBatch, is_content: np.ndarray) -> list[str]:
    blocks = [[] for _ in range(batch.page_of[-1] + 1)]
    for node in np.flatnonzero(is_content & (batch.kinds == NodeKind.TEXT)).tolist():
        blocks[batch.page_of[node]].append(batch.texts[node])
    return list(map(BLOCK_SEPARATOR.join, blocks))
