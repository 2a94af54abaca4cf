"""Test contamination detection against a full edit-distance matrix. Benchmark items are synthetic."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crowdgauge.llm import decontamination, qgrams
from crowdgauge.llm.decontamination import (
    LeakRule,
    drop_contaminated,
    flag_contaminated,
)
from tests.llm.support import documents, random_text, with_clashing_columns
from tests.support import assert_rows_equal, collect_sorted_rows, table

BENCHMARK_SCHEMA = "item_id bigint, text string"


def min_substring_edit_distance(passage, text):
    """Return the minimum edit distance between the passage and any substring of the text."""
    chars = np.array(list(text), str)
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in passage:
        next_costs = np.r_[
            costs[0] + 1, np.minimum(costs[1:] + 1, costs[:-1] + (chars != char))
        ]
        costs = np.minimum.accumulate(next_costs - offsets) + offsets
    return costs.min()


def add_typos(rng, text, n_edits):
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "z", "z" + text[pos]]) + text[pos + 1 :]
    return text


@settings(max_examples=60, deadline=None)
@given(
    st.integers(0, 10**6), st.sampled_from([4, 8]), st.sampled_from(["ab", "abcdefgh"])
)
def test_qgram_filter_has_no_false_negatives(seed, q, alphabet):
    rng = Random(seed)

    def random_string(min_length, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    items = [random_string(20, 64) for _ in range(4)]
    texts = [
        random_string(0, 30)
        + add_typos(rng, rng.choice(items), rng.randrange(9))
        + random_string(0, 3)
        for _ in range(12)
    ]
    texts += ["", items[0][:15], items[0][15:]]
    index = qgrams.index_passages(items, 0.1, q)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(qgrams, "_HITS_AT_ONCE", 300)
        matches = qgrams.find_passages(index, texts)
    actual = dict(zip(zip(matches.row, matches.passage), matches.edits))
    assert len(actual) == len(matches.row)
    assert actual == {
        (row, n): edits
        for row, text in enumerate(texts)
        for n, item in enumerate(items)
        if (edits := min_substring_edit_distance(item, text))
        <= min(len(item) // 10, len(item) // q - 1)
    }


def test_matches_are_independent_of_preceding_texts():
    rng = Random(3)
    item = random_text(rng, 60)
    index = qgrams.index_passages(*qgrams.split_passages([item], 64, 16, 20), 0.1, 8)
    for _ in range(20):
        text = add_typos(rng, item, 25)
        baseline, *shifted = (
            qgrams.find_passages(index, ["y" * n, text]) for n in range(8)
        )
        assert len(baseline.row) and all(
            np.array_equal(baseline, matches) for matches in shifted
        )


@pytest.mark.parametrize("rule", [LeakRule(), LeakRule(index_chars=400)])
def test_drops_contaminated_rows_and_keeps_clean_and_edge_case_rows(rule):
    rng = Random(1)
    items = [random_text(rng, 50) for _ in range(3)]
    edge_case_items = [(0, items[0]), (7, None), (8, ""), (None, "yes")]
    benchmark = table(BENCHMARK_SCHEMA, *enumerate(items), *edge_case_items)
    contaminated = [
        (1, f"{random_text(rng, 200_000)} {items[0]}"),
        (2, items[1].replace(" ", ",\n ").title()),
        (3, add_typos(rng, items[2], 15)),
        (4, f"{random_text(rng, 9)} {items[1][101:190]} {random_text(rng, 9)}"),
        *[(5, f"😀 {items[0]} {items[2][:100]}")] * 2,
        (None, items[2]),
    ]
    clean = [
        (4, "yes"),
        (6, None),
        (7, ""),
        (None, random_text(rng, 300)),
        (8, items[0][:40]),
    ]
    docs = with_clashing_columns(documents(contaminated + clean))
    flags = flag_contaminated(docs, with_clashing_columns(benchmark), rule)
    expected = [(n, True) for n, _ in contaminated] + [(n, False) for n, _ in clean]
    assert_rows_equal(flags.select("doc_id", "contaminated"), expected)
    assert (
        collect_sorted_rows(flags.filter("doc_id = 5"))
        == [(5, True, 2, 0, 1.0, 0, 2, 2 + len(items[0]))] * 2
    )
    decontaminated = drop_contaminated(docs, benchmark, rule)
    assert decontaminated.columns == docs.columns
    assert_rows_equal(decontaminated.select("doc_id", "text"), clean)


def test_oversized_item_is_sharded_across_indexes_and_fully_matched(
    monkeypatch, scattered
):
    rng, index_sizes = Random(2), []
    item = " ".join(random_text(rng, 1)[:2] + "x" for _ in range(256))

    def index_passages_spy(passages, *args):
        index_sizes.append(len(passages))
        return qgrams.index_passages(passages, *args)

    monkeypatch.setattr(decontamination, "index_passages", index_passages_spy)
    docs = documents(
        [(1, item), (1, item), (2, item[384:480] + "x"), (3, random_text(rng, 99))]
    )
    flags = flag_contaminated(
        docs, table(BENCHMARK_SCHEMA, (5, item)), LeakRule(index_chars=400)
    )
    # The 1,023-character item splits into 61 passages. Document 2 contains the 25th to the 27th.
    assert index_sizes == [25, 25, 11]
    expected = [(1, 1, 1.0), (1, 1, 1.0), (2, 1, 3 / 61), (3, 0, None)]
    assert_rows_equal(flags.select("doc_id", "n_items", "coverage"), expected)


def test_short_cjk_items_match_even_below_qgram_length():
    items = ["世界上最高的山峰叫什么名字？", "日本の首都は何？", "𠮷𠮟𠀋𡈽𡌛"]
    contaminated = [(n, f"问题{item}请回答") for n, item in enumerate(items)]
    docs = documents([*contaminated, (3, "日本の首都は東京"), (4, items[1])])
    flags = flag_contaminated(docs, table(BENCHMARK_SCHEMA, *enumerate(items)))
    expected = [
        (0, 0, 2, 15),
        (1, 1, 2, 9),
        (2, 2, 2, 7),
        (3, None, None, None),
        (4, 1, 0, 7),
    ]
    assert_rows_equal(flags.select("doc_id", "item_id", "start", "stop"), expected)


def test_short_math_and_questions_match_verbatim_and_skipped_items_are_logged(caplog):
    items = [
        "What is 17 * 23?",
        "2+2=4",
        "Who wrote Zorb?",
        "yes",
        "3.14",
        "none of the above",
    ]
    contaminated = ["So WHAT is 17*23? 391", "In 2.2.4, 2 + 2 = 4.", "who wrote\nZorb?"]
    clean = [
        "What is 17 + 23?",
        "version 2.2.4",
        "12+2=4 2+2=45",
        "yes, 3.14, none of the above",
    ]
    docs = documents(enumerate(contaminated + clean))
    flags = flag_contaminated(docs, table(BENCHMARK_SCHEMA, *enumerate(items))).filter(
        "contaminated"
    )
    expected = [(0, 0, 3, 17), (1, 1, 10, 19), (2, 2, 0, 15)]
    assert_rows_equal(flags.select("doc_id", "item_id", "start", "stop"), expected)
    assert "benchmark items too short to be searched for: 3" in caplog.messages


def test_empty_tables():
    item = (1, "a question that is long enough to count")
    assert flag_contaminated(documents([]), table(BENCHMARK_SCHEMA, item)).count() == 0
    for benchmark in (table(BENCHMARK_SCHEMA), table(BENCHMARK_SCHEMA, (1, "no"))):
        assert drop_contaminated(documents([item]), benchmark).count() == 1
