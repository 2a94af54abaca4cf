"""Convert raw documents to token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All
stages except the last preserve the input columns. See the operator each stage calls for how it
handles nulls, duplicate rows and empty tables.

Usage: `spark-submit corpus_pipeline.py INPUT_FOLDER TOKEN_FOLDER`.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from crowdgauge.errors import SettingsError
from crowdgauge.llm.decontamination import drop_contaminated
from crowdgauge.llm.jaccard_join import drop_near_duplicates
from crowdgauge.llm.queries import store_tokens, toxicity_model, training_mix
from crowdgauge.llm.toxicity import drop_toxic
from crowdgauge.session import build_session
from crowdgauge.sources.files import ScratchDir, exists, materialize
from crowdgauge.sources.inputs import Inputs


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on `labels`. Null and empty texts are kept."""
    return drop_toxic(docs, toxicity_model(Inputs(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster. Texts with no words are kept."""
    return drop_near_duplicates(docs, width=5, percent=80)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the `benchmark` table. Null and empty texts are kept."""
    return drop_contaminated(docs, Inputs(spark, sf_dir)["benchmark"])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row at most twice so that every source, including null, approaches its target."""
    return training_mix(docs).documents()


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, token_path: str | None = None
) -> DataFrame:
    """Write token files for all rows, including duplicates, and build an index from the files."""
    return store_tokens(docs, token_path)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("token_output", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, token_path: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, materializing to Parquet between stages.

    Token files are written to `token_path`, which must not exist yet. If it is omitted, they are
    temporary and are deleted when the application exits.
    """
    if token_path and exists(spark, token_path):
        raise SettingsError(
            f"{token_path} exists already; name a new folder for the token files"
        )
    docs = Inputs(spark, sf_dir)["documents"]
    *selection_stages, (_, last_stage) = STAGES
    with ScratchDir(spark):
        for _, stage in selection_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return last_stage(spark, docs, sf_dir, token_path)


def main(argv: list[str] | None = None) -> None:
    parser = ArgumentParser(description="Turn raw documents into token files.")
    parser.add_argument(
        "input", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("tokens", help="new folder for the token files")
    args = parser.parse_args(argv)
    index_df = run(build_session(), args.input, args.tokens)
    n_documents, n_tokens = index_df.selectExpr(
        "count(*)", "coalesce(sum(n_tokens), 0)"
    ).first()
    print(
        f"Wrote and verified {n_tokens} tokens of {n_documents} documents in {args.tokens}"
    )


if __name__ == "__main__":
    main()
