"""Test line deduplication against an in-memory reference that tracks first occurrences."""

import math
from random import Random

from crowdgauge.llm.line_dedup import (
    _flag_later_occurrences,
    dedup_lines,
    build_keep_bitmaps,
)
from tests.llm.support import documents, random_text, with_clashing_columns
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    collect_sorted_rows,
    table,
)


def brute_force_line_dedup(rows):
    def normalize(line):
        return line.encode().strip(b" \t\n\v\f\r").lower().decode()

    first_doc_ids = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= 10:
                first_doc_ids[normalize(line)] = min(
                    doc_id, first_doc_ids.get(normalize(line), math.inf)
                )
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if first_doc_ids.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


def test_normalization_min_length_and_duplicates_within_first_document():
    docs = documents(
        [
            (7, " TEN LETTER\r\nnine char\nÉten letters\nten letter\n\xa0ten letter"),
            (3, "ten letter\nnine char\nten letter\néten letters\n"),
            (9, "\vTen Letter\f"),
            (10, "😀" * 9 + "\n" + "😀" * 10),
            (11, "😀" * 9 + "\n" + "😀" * 10),
        ]
    )
    assert_rows_equal(
        dedup_lines(docs),
        [
            (7, 5, 2, "nine char\nÉten letters\n\xa0ten letter"),
            (3, 5, 0, "ten letter\nnine char\nten letter\néten letters\n"),
            (9, 1, 1, ""),
            (10, 2, 0, "😀" * 9 + "\n" + "😀" * 10),
            (11, 2, 1, "😀" * 9),
        ],
    )


def test_skewed_lines_and_edge_case_rows(scattered):
    rng = Random(1)
    line_pool = ["a line in most documents"] * 200 + [
        random_text(rng, 3) for _ in range(400)
    ]
    sizes = [*range(1, 70), 128, 129, 30_000]
    ids = rng.sample(range(-50, 10**10), len(sizes))
    rows = [
        (n, "\n".join(rng.choices(line_pool, k=size))) for n, size in zip(ids, sizes)
    ]
    rows += [(-99, None), (-98, ""), (-97, "\n"), rows[5], (rows[6][0], line_pool[0])]
    rows += [
        (None, f"{line_pool[0]}\nonly without an id"),
        (None, "only without an id"),
    ]
    assert_rows_equal(
        dedup_lines(with_clashing_columns(documents(rows))),
        brute_force_line_dedup(rows),
    )


def test_sparse_bitmap_stores_only_words_with_dropped_lines():
    lines = [f"line number {n}" for n in range(300)]
    bitmaps = build_keep_bitmaps(documents([(1, lines[130]), (2, "\n".join(lines))]))
    assert collect_sorted_rows(bitmaps, "row_key.id", "keep") == [(2, [(2, ~0b100)])]


def test_flagging_duplicates_uses_range_shuffle_and_single_sort():
    lines = table(
        "high long, row_key struct<id: long>, position int", (1, {"id": 1}, 0), (2,)
    )
    plan = get_physical_plan(_flag_later_occurrences(lines, "high"))
    assert "rangepartitioning" in plan and "hashpartitioning" not in plan
    assert plan.count("- Sort") == 1


def test_empty_table():
    assert dedup_lines(documents([])).count() == 0
