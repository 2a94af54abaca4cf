"""Test main-text extraction on pages held out from model training. All pages are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crowdgauge.llm.html.boosting import fit_trees
from crowdgauge.llm.html.dom import parse
from crowdgauge.llm.html.extraction import (
    select_content_nodes,
    default_extractor,
    extract_texts,
    extract_main_text,
    train_extractor,
)
from crowdgauge.llm.html.layouts import generate_labeled_pages
from crowdgauge.llm.queries import page_texts
from tests.llm.pages import ARTICLE, BODY, LAYOUTS
from tests.llm.support import with_clashing_columns
from tests.support import assert_rows_equal, collect_sorted_rows, table

HTML_FRAGMENTS = [*"<>/\"'=&! -", "<p>", "<h1>", "<td", "</div>", "<a>", "<!--", "x"]


def extract_text_blocks(page):
    return [node.text for node in parse(page)[0] if node.text]


def test_parses_blocks_character_references_and_malformed_markup():
    page = """<head><script>if (a < b) x = "</p><p>no";</SCRIPT ><style>p {}</style></head>
        <p title="a > b">One <b>t</b>wo<br>three&nbsp;&amp;lt;\n &#x41; 1 < 2<p>Four<!-- <p>no -->
        <ul><li>Five<li>Six</ul></span></div>Seven<svg><text>no</text></svg><p>Eight<a href="""
    assert extract_text_blocks(page) == [
        "One two three &lt; A 1 < 2",
        "Four",
        "Five",
        "Six",
        "Seven",
        "Eight",
    ]


def test_skips_hidden_inline_text_without_splitting_block():
    page = """<html style="visibility:hidden"><p>One <span hidden>no <span>no</span> no</span>two
        <img hidden src=x>three <i title="hidden">four</i><p>Five<a STYLE="Display: none">no
        <p>Six <span hidden />seven"""
    assert extract_text_blocks(page) == ["One two three four", "Five", "Six seven"]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_arbitrary_markup(fragments):
    page = "".join(fragments)
    assert set(extract_texts([page], default_extractor())[0].split("\n\n")) <= {
        "",
        *extract_text_blocks(page),
    }


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(1).random((4, 6_000), np.float32)
    labels = (features[0] > 0.3) ^ (features[2] > 0.6)
    model = fit_trees(features[:, :5_000], labels[:5_000], n_trees=60, depth=3)
    assert ((model.logits(features[:, 5_000:]) > 0) == labels[5_000:]).mean() > 0.95


def test_node_selection_is_optimal_under_parent_constraint():
    rng = np.random.default_rng(2)
    for _ in range(100):
        logits, parents = rng.normal(size=8), [
            rng.integers(max(n, 1)) for n in range(8)
        ]
        masks = map(np.array, product([False, True], repeat=8))
        valid_masks = [mask for mask in masks if (mask <= mask[parents]).all()]
        assert select_content_nodes(logits, parents) == list(
            max(valid_masks, key=logits.dot)
        )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_hand_written_layouts(layout):
    assert extract_texts([LAYOUTS[layout]], default_extractor()) == [ARTICLE]


def test_held_out_precision_and_recall_with_labels_removed():
    pages = generate_labeled_pages(300, seed=1)
    unlabeled_pages = [re.sub(r' data-main="\d"', "", page) for page in pages]
    n_correct = n_extracted = n_expected = 0
    for page, text in zip(pages, extract_texts(unlabeled_pages, default_extractor())):
        main_blocks = {node.text for node in parse(page)[0] if node.is_main}
        n_correct += sum(map(len, main_blocks & set(text.split("\n\n"))))
        n_extracted = n_extracted + len(text.replace("\n", ""))
        n_expected = n_expected + sum(map(len, main_blocks))
    assert n_correct / n_extracted > 0.98 and n_correct / n_expected > 0.98


def test_extracts_article_element_from_sample_pages(spark, medium_dir):
    expected = []
    for page_id, url, page in collect_sorted_rows(
        spark.read.parquet(f"{medium_dir}/pages.parquet")
    ):
        parts = re.split(
            "</?(?:p|h1)>", page[page.index("<article>") : page.index("</article>")]
        )
        parts = (
            " ".join(html.unescape(re.sub("<.*?>", "", part)).split()) for part in parts
        )
        text = "\n\n".join(filter(None, parts))
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(page_texts(spark, medium_dir), expected)


def test_edge_case_rows_and_empty_table():
    long_page = "<nav><a href=/>Home</a></nav><article>" + f"<p>{BODY[0]}" * 20_000
    cases = [
        (None, ""),
        ("", ""),
        ("<div></div>", ""),
        (long_page, "\n\n".join([BODY[0]] * 20_000)),
    ]
    cases += [(LAYOUTS["semantic"], ARTICLE)] * 2
    pages = with_clashing_columns(table("html string", *cases))
    assert_rows_equal(pages.select("html", extract_main_text()), cases)
    assert table("html string").select(extract_main_text()).collect() == []


def test_trains_extractor_on_labeled_pages():
    labeled_pages = table(
        "html string",
        (None,),
        *((page,) for page in generate_labeled_pages(200, seed=3)),
    )
    model = train_extractor(labeled_pages, max_pages=150)
    assert BODY[0] in extract_texts([LAYOUTS["semantic"]], model)[0]
