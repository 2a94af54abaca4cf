"""Predefined corpus queries, each applying one operator to a full table with production settings.

Queries that can be expressed in SQL have a DuckDB reference query of the same name in this package.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdgauge.errors import SettingsError
from crowdgauge.llm.decontamination import flag_contaminated
from crowdgauge.llm.html.extraction import extract_main_text
from crowdgauge.llm.jaccard_join import near_duplicate_groups
from crowdgauge.llm.line_dedup import dedup_lines
from crowdgauge.llm.mixing import MixPlan, cycle_weights, plan_mix
from crowdgauge.llm.repeats import remove_repeats
from crowdgauge.llm.token_files import read_tokens, write_tokens
from crowdgauge.llm.toxicity import ToxicityModel, train_from_labels
from crowdgauge.llm.vector_dedup import near_duplicate_vectors
from crowdgauge.sources.files import ScratchDir
from crowdgauge.sources.inputs import Inputs

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
SOURCE_WEIGHTS = (3, 1, 2)


def reference_sql(name: str) -> str:
    """Load the DuckDB reference SQL for the query `name`."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def _is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_model(tables: Inputs) -> ToxicityModel:
    """Train a toxicity model on `documents` and `labels`, excluding the holdout set."""
    return train_from_labels(
        tables["documents"], tables["labels"].filter(~_is_held_out())
    )


def training_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix 1.5x the corpus size, weighted by `SOURCE_WEIGHTS` and capped at two epochs."""
    return plan_mix(docs, cycle_weights(docs, SOURCE_WEIGHTS), share=1.5, max_epochs=2)


def store_tokens(
    docs: DataFrame, path: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize `docs` into a new token store at `path` and read back its index.

    If `path` is omitted, the store is deleted when the application exits. `tokenizer_dir` must
    contain `TOKENIZER_FILE` and defaults to the `TOKENIZER_DIR` environment variable.
    """
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise SettingsError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    path = path or ScratchDir(docs.sparkSession).discard_at_exit().path
    write_tokens(
        docs, path, os.path.join(tokenizer_dir, TOKENIZER_FILE), END_ID, by_word=True
    )
    return read_tokens(docs.sparkSession, path, with_ids=False)


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write range-coded token files and read back the location of each document's tokens."""
    return store_tokens(Inputs(spark, data_dir)["documents"])


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and group near-duplicate embeddings within each label (cosine threshold 0.93)."""
    return near_duplicate_vectors(Inputs(spark, data_dir)["embeddings"], threshold=0.93)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag and locate benchmark contamination in each document."""
    tables = Inputs(spark, data_dir)
    return flag_contaminated(tables["documents"], tables["benchmark"])


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = Inputs(spark, data_dir)["pages"].select(
        "page_id", "url", extract_main_text().alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def shingle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by five-word shingles (Jaccard similarity >= 0.8)."""
    return near_duplicate_groups(
        Inputs(spark, data_dir)["documents"], width=5, percent=80
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether it is in the holdout set."""
    tables = Inputs(spark, data_dir)
    score = toxicity_model(tables).score().alias("score")
    scores = tables["documents"].select(
        "doc_id", _is_held_out().alias("held_out"), score
    )
    return scores.withColumn("predicted", F.expr("int(score >= 0.5)"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word count in the training mix, along with its source's target."""
    return training_mix(Inputs(spark, data_dir)["documents"]).report()


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents; report counts and a digest of each remaining text."""
    deduped = dedup_lines(Inputs(spark, data_dir)["documents"], min_chars=10)
    return deduped.withColumn("kept_sha256", F.sha2("text", 256)).drop("text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop duplicate substrings of 400+ bytes; report counts and a digest of each remaining text.

    `n_bytes` is the original length; `has_repeats` indicates whether anything was removed.
    """
    return remove_repeats(
        Inputs(spark, data_dir)["documents"], min_bytes=400
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.stop - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "size(spans) > 0 AS has_repeats",
    )
