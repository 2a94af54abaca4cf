"""Train the main text extractor and apply it to a DataFrame in one pass, without a shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdgauge.errors import SettingsError
from crowdgauge.llm.arrays import split_texts_by_bytes
from crowdgauge.llm.copies import text_or_empty
from crowdgauge.llm.html.boosting import BoostedTrees, fit_trees
from crowdgauge.llm.html.features import NodeBatch
from crowdgauge.llm.html.layouts import generate_labeled_pages

_DEFAULT_TRAINING_PAGES = 2_000
_PAGE_BATCH_SIZE = 100


def select_content_nodes(logits: Sequence[float], parents: Sequence[int]) -> list[bool]:
    """Return the most likely selection mask in which every selected node's parent is selected.

    `logits` are the log-odds that a node contains main text. Parents precede their children, and a
    root is its own parent. A bottom-up pass adds each child's positive gain to its parent. A
    top-down pass then selects a node if its gain is positive and its parent is selected. As a
    result, high-scoring paragraphs can outweigh an ambiguous wrapper, while a plausible paragraph
    inside a low-scoring sidebar is dropped.
    """
    gains = list(logits)
    for node in reversed(range(len(gains))):
        if parents[node] != node and gains[node] > 0:
            gains[parents[node]] += gains[node]
    selected: list[bool] = []
    for node, parent in enumerate(parents):
        selected.append(gains[node] > 0 and (parent == node or selected[parent]))
    return selected


def fit_extractor(pages: Sequence[str]) -> BoostedTrees:
    """Fit on pages where `data-main="1"` labels main text and `"0"` labels nested exclusions."""
    starts = range(0, len(pages), _PAGE_BATCH_SIZE)
    batches = (NodeBatch(pages[start : start + _PAGE_BATCH_SIZE]) for start in starts)
    features, labels = map(
        np.hstack, zip(*((batch.features(), batch.labels()) for batch in batches))
    )
    return fit_trees(features, labels)


def train_extractor(
    labeled_pages: DataFrame, max_pages: int = 2_000, html_col: str = "html"
) -> BoostedTrees:
    """Run `fit_extractor` on up to `max_pages` labeled pages, sampled deterministically by hash."""
    pages = (
        labeled_pages.select(html_col)
        .dropna()
        .orderBy(F.xxhash64(html_col))
        .take(max_pages)
    )
    if not pages:
        raise SettingsError("there are no marked pages to learn from")
    return fit_extractor([html for (html,) in pages])


@cache
def default_extractor() -> BoostedTrees:
    """Fit and cache a model on synthetic pages in common layouts. The first call takes seconds."""
    return fit_extractor(generate_labeled_pages(_DEFAULT_TRAINING_PAGES))


def extract_texts(pages: Sequence[str], model: BoostedTrees) -> list[str]:
    """Return the main text of each page."""
    batch = NodeBatch(pages)
    blocks = [[] for _ in pages]
    selected = select_content_nodes(
        model.logits(batch.features()).tolist(), batch.parent.tolist()
    )
    for node, page_index, is_selected in zip(
        batch.nodes, batch.page.tolist(), selected
    ):
        if is_selected and node.text:
            blocks[page_index].append(node.text)
    return ["\n\n".join(texts) for texts in blocks]


def extract_main_text(
    html_col: str = "html", model: BoostedTrees | None = None
) -> Column:
    """Extract a page's article text, without menus, sidebars, notices, ads, forms or comments.

    Character references are decoded, whitespace and `<br>` within a block collapse to one space,
    and blocks are joined in document order with a blank line. The headline is the first block.

    The result depends only on the page, so ids, duplicate rows and other columns have no effect.
    Null, empty and article-less pages yield an empty string. Malformed markup is parsed on a
    best-effort basis, and there is no limit on page length or nesting depth.
    """
    model = model or default_extractor()

    def extract(pages: pa.Array) -> pa.Array:
        texts = []
        for batch_slice in split_texts_by_bytes(pages, 1 << 19):
            decoded = [
                page.decode(errors="replace") for page in pages[batch_slice].to_pylist()
            ]
            texts += extract_texts(decoded, model)
        return pa.array(texts, pa.string())

    return F.arrow_udf(extract, "string")(text_or_empty(html_col).cast("binary"))
