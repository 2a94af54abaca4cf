"""Test repeated substring removal against a brute-force sliding-window count."""

from collections import Counter
from itertools import groupby
from random import Random

import pytest

from crowdgauge import SettingsError
from crowdgauge.llm.repeats import remove_repeats
from tests.llm.support import documents, random_text, with_clashing_columns
from tests.support import assert_rows_equal, collect_sorted_rows


def brute_force_repeat_removal(rows, width):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + width] for text in texts for i in range(len(text) - width + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removal_mask, span_end = [], 0
        for i in range(len(text)):
            if window_counts[text[i : i + width]] > 1:
                span_end = i + width
            removal_mask.append(i < span_end)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        spans = [{"start": run[0], "stop": run[-1] + 1} for run in runs]
        yield doc_id, len(text), spans, bytes(
            b for b, is_removed in zip(text, removal_mask) if not is_removed
        )


def test_span_boundaries_are_exact_near_length_threshold():
    rng = Random(1)
    rows = []
    for length in (398, 399, 400, 401, 463, 464, 900):
        passage = "".join(rng.choices("abcdefgh ", k=length))
        rows += [
            f"{random_text(rng, 90)}<{passage}>{random_text(rng, 5)}",
            f"({passage})",
            passage,
        ]
    passage = random_text(rng, 300)
    rows += [
        passage[:500] + "#",
        "#" + passage[450:1000],
        passage[990:1500],
        "%" + passage,
    ]
    rows = list(enumerate(rows))
    assert_rows_equal(
        remove_repeats(documents(rows)), brute_force_repeat_removal(rows, 400)
    )


@pytest.mark.parametrize("width", [5, 23])
def test_matches_brute_force_on_small_alphabet_texts(scattered, width):
    rng = Random(width)
    alphabet = "abcdefgh" if width == 5 else "aaab"
    rows = [
        (n, "".join(rng.choices(alphabet, k=rng.randrange(150)))) for n in range(60)
    ]
    assert_rows_equal(
        remove_repeats(documents(rows), width), brute_force_repeat_removal(rows, width)
    )


def test_removes_frequent_passage_and_self_overlapping_repeats(scattered):
    rng = Random(2)
    passage = random_text(rng, 100)
    texts = [random_text(rng, 20) + passage[rng.randrange(260) :] for _ in range(120)]
    texts += [
        "a" * 400,
        "b" * 401,
        "xy" * 201,
        "z" + "né" * 500,
        2 * random_text(rng, 80),
    ]
    rows = list(enumerate(texts))
    assert_rows_equal(
        remove_repeats(documents(rows)), brute_force_repeat_removal(rows, 400)
    )


def test_handles_edge_case_rows():
    rng = Random(3)
    duplicate_text = random_text(rng, 90)
    long_text = random_text(rng, 60_000)
    split_text = random_text(rng, 100)
    rows = [
        (1, None),
        (2, ""),
        (3, duplicate_text),
        (3, duplicate_text),
        (None, long_text),
        (4, long_text[5_000:5_600]),
    ]
    rows += [
        (4, "short"),
        (5, "short"),
        (6, split_text[:300]),
        (7, split_text[300:]),
        (8, split_text),
    ]
    rows.append((9, "on and on " * 15_000 + "until the end"))
    result_df = remove_repeats(with_clashing_columns(documents(rows)))
    assert_rows_equal(result_df, brute_force_repeat_removal(rows, 400))


def test_matches_brute_force_on_sample_documents(small):
    rows = collect_sorted_rows(small["documents"], "doc_id", "text")
    assert_rows_equal(
        remove_repeats(small["documents"]), brute_force_repeat_removal(rows, 400)
    )


def test_handles_empty_input_and_rejects_invalid_threshold():
    assert remove_repeats(documents([])).count() == 0
    with pytest.raises(SettingsError):
        remove_repeats(documents([]), 4)
