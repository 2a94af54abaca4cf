"""Test the built-in corpus queries against their reference SQL, and the pipeline end to end."""

from collections import Counter
from hashlib import sha256
from random import Random

import pytest

import corpus_pipeline
from crowdgauge import Inputs, SettingsError
from crowdgauge.llm import queries
from crowdgauge.llm.token_files import read_tokens
from crowdgauge.sources.files import materialize
from tests.llm.support import random_text, with_clashing_columns
from tests.support import assert_rows_equal, open_database, collect_sorted_rows, table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.mark.parametrize("query", [queries.repeated_lines, queries.shingle_groups])
def test_query_matches_reference_sql(spark, medium_dir, query):
    with open_database(medium_dir) as database:
        expected = database.sql(queries.reference_sql(query.__name__))
        result_df = query(spark, medium_dir)
        assert result_df.columns == expected.columns
        assert_rows_equal(result_df, expected.fetchall())


def test_repeated_passages_flags_only_documents_with_removed_bytes(spark, tmp_path):
    rng = Random(2)
    passage, too_short, intra_doc_passage = (
        rng.randbytes(n).hex()[:n] for n in (400, 399, 450)
    )
    long_text = random_text(rng, 2_000)
    cases = [
        (f"é<{passage}>", 404, 400, 1, "é<>", True),
        (f"({passage})", 402, 400, 1, "()", True),
        (f"{intra_doc_passage}|{intra_doc_passage}", 901, 900, 2, "|", True),
        (f"<{too_short}>", 401, 0, 0, f"<{too_short}>", False),
        (f"({too_short})", 401, 0, 0, f"({too_short})", False),
        (long_text, len(long_text.encode()), 0, 0, long_text, False),
        ("", 0, 0, 0, "", False),
        (None, 0, 0, 0, "", False),
    ]
    docs = table(DOCUMENTS_SCHEMA, *((n, text) for n, (text, *_) in enumerate(cases)))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.repeated_passages(spark, str(tmp_path))
    assert (
        result_df.columns
        == "doc_id n_bytes n_removed n_spans kept_sha256 has_repeats".split()
    )
    expected = [
        (n, *counts, sha256(kept_text.encode()).hexdigest(), has_repeats)
        for n, (_, *counts, kept_text, has_repeats) in enumerate(cases)
    ]
    assert_rows_equal(result_df, expected)


def test_each_filter_stage_removes_only_its_target_document(spark, medium_dir):
    rng, tables = Random(1), Inputs(spark, medium_dir)
    text = random_text(rng, 200)
    benchmark_text = tables["benchmark"].first().text
    # The toxic text is synthetic test data.
    bad_rows = [
        (1, "You stupid, worthless idiot."),
        (9, f"{text} more"),
        (2, f"Quoted: {benchmark_text}"),
    ]
    clean_rows = [
        (3, text),
        (4, None),
        (5, ""),
        (None, random_text(rng, 9)),
        (6, random_text(rng, 50_000)),
    ]
    docs = with_clashing_columns(
        table(DOCUMENTS_SCHEMA, *bad_rows, *clean_rows, clean_rows[0])
    )
    columns = docs.columns
    remaining_ids = {doc_id for doc_id, _ in bad_rows + clean_rows}
    *filters, mix, encode = (stage for _, stage in corpus_pipeline.STAGES)
    for stage, (doc_id, _) in zip(filters, bad_rows, strict=True):
        docs = materialize(stage(spark, docs, medium_dir))
        remaining_ids.remove(doc_id)
        assert (
            docs.columns == columns
            and {n for (n,) in collect_sorted_rows(docs, "doc_id")} == remaining_ids
        )
    assert docs.count() == len(clean_rows)

    mixed_df = materialize(mix(spark, docs, medium_dir))
    assert mixed_df.columns == columns and set(
        Counter(collect_sorted_rows(mixed_df, "doc_id")).values()
    ) <= {1, 2}
    assert collect_sorted_rows(
        encode(spark, mixed_df, medium_dir), "doc_id"
    ) == collect_sorted_rows(mixed_df, "doc_id")


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, small_dir, name, stage):
    assert stage(spark, table(DOCUMENTS_SCHEMA), small_dir).collect() == []


def test_pipeline_produces_contiguous_token_stream(spark, small_dir):
    index = corpus_pipeline.run(spark, small_dir).orderBy("start").collect()
    assert len(index) > 200 and index[0].start == 0
    for row, next_row in zip(index, index[1:]):
        assert (
            next_row.start == row.start + row.n_tokens and next_row.doc_id >= row.doc_id
        )


def test_job_persists_token_files_and_refuses_to_overwrite(
    spark, small_dir, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    path = str(tmp_path / "tokens")
    corpus_pipeline.main([small_dir, path])
    with pytest.raises(SettingsError, match="exists already"):
        corpus_pipeline.run(spark, small_dir, path)
    stored = [ids for (ids,) in read_tokens(spark, path).select("ids").collect()]
    assert stored and all(ids[-1] == queries.END_ID for ids in stored)
    assert (
        f"{sum(map(len, stored))} tokens of {len(stored)} documents"
        in capsys.readouterr().out
    )
