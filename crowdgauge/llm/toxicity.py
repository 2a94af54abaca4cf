"""Score texts for toxicity, given some confirmed toxic documents and no confirmed clean ones.

1. Extract the words and word stems of the confirmed documents as candidate features.
2. Count their document frequencies over the deduplicated corpus, and select the features that are
   significantly more common in the confirmed documents.
3. Fit a linear model on them with non-negative positive-unlabelled learning (`pu_learning`).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdgauge.errors import SettingsError
from crowdgauge.llm.arrays import (
    sliding_uint64,
    counts_to_offsets,
    counts_to_group_ids,
    mix64,
    unique_counts,
    split_texts_by_bytes,
    split_text_batches,
    unpack,
    word_bounds,
)
from crowdgauge.llm.copies import text_or_empty
from crowdgauge.llm.pu_learning import SparseRows, fit_non_negative_pu, sigmoid
from crowdgauge.llm.workspace import working_space
from crowdgauge.sources.files import materialize

_STEM_BYTES = (4, 5, 6)
# Minimum ratio of a feature's rate in the confirmed documents to its rate in the corpus.
# Relaxed when the class prior is too high to allow it.
_MIN_LIFT = 3.0
# Number of hash buckets used to flag possible duplicates. Bounds the size of the broadcast.
_DEDUP_BUCKETS = 1 << 22


def _word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one column per word (hash and stems), and word counts per text."""
    data, offsets = unpack(pc.utf8_lower(texts))
    is_letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    starts, ends = word_bounds(
        is_letter | ((data >= ord("0")) & (data <= ord("9"))), offsets
    )
    windows = sliding_uint64(data)
    length = ends - starts
    unused_bits = (64 - 8 * np.minimum(length, 8)).astype(np.uint64)
    prefix = windows[starts] << unused_bits >> unused_bits
    suffix = np.where(length > 8, windows[np.maximum(ends - 8, 0)], 0)
    stems = [prefix & ((1 << 8 * size) - 1) | (size << 56) for size in _STEM_BYTES]
    features = np.stack([mix64(mix64(prefix) + suffix), *stems]).view(np.int64)
    return features, np.diff(np.searchsorted(starts, offsets))


def _count_features(
    texts: pa.Array, vocabulary: pd.Index
) -> tuple[SparseRows, np.ndarray]:
    """Return sparse per-text counts of the vocabulary features, and word counts per text."""
    features, n_words = _word_features(texts)
    column = vocabulary.get_indexer(features.ravel()).reshape(features.shape)
    cells, counts = unique_counts(
        (counts_to_group_ids(n_words) << 32 | column)[column >= 0]
    )
    return SparseRows(cells >> 32, cells & 0xFFFFFFFF, counts, len(texts)), n_words


def _model_inputs(texts: pa.Array, vocabulary: pd.Index) -> SparseRows:
    """Return log-scaled counts, length-normalised because long texts have more chance matches."""
    counts, n_words = _count_features(texts, vocabulary)
    return counts._replace(
        value=np.log1p(counts.value) / (1 + n_words[counts.row] / 200) ** 0.25
    )


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A fitted linear model: hashed `features`, their `weights`, and a `bias`."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score_texts(self, texts: pa.Array) -> pa.Array:
        vocabulary = pd.Index(self.features)
        logits = np.zeros(len(texts))
        for chunk in split_texts_by_bytes(texts):
            logits[chunk] = _model_inputs(texts[chunk], vocabulary).times(self.weights)
        return pa.array(sigmoid(logits + self.bias))

    def score(self, text_col: str = "text") -> Column:
        """Return a column of scores from 0 to 1, where 0.5 or more means toxic.

        The score depends only on the row's full text. A null or empty text gets the minimum score,
        the same as a text with no matching features.
        """
        return F.arrow_udf(lambda texts: self.score_texts(texts), "double")(
            text_or_empty(text_col)
        )


def _distinct_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, 1 << 21):
        vocabulary = pd.Index(
            unique_counts(_word_features(batch["text"])[0].ravel())[0]
        )
        counts, _ = _count_features(batch["text"], vocabulary)
        yield pa.record_batch(
            {"feature": vocabulary.to_numpy(), "n": np.bincount(counts.column)}
        )


def _document_frequencies(
    features: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary = pd.Index(features)
    totals = np.zeros(len(features), np.int64)
    for batch in split_text_batches(batches):
        np.add.at(totals, _count_features(batch["text"], vocabulary)[0].column, 1)
    yield pa.record_batch({"feature": features, "n": totals}).filter(totals > 0)


def _aggregate_feature_counts(texts: DataFrame, count_partition: Callable) -> DataFrame:
    counts = texts.select("text").mapInArrow(count_partition, "feature long, n long")
    return counts.groupBy("feature").agg(F.sum("n").alias("n"))


def _rank_significant_features(
    positive_counts: np.ndarray, n_positives: int, corpus_rate: np.ndarray, prior: float
) -> np.ndarray:
    """Return indices of features overrepresented in the positives, by descending KL divergence."""
    rate, corpus_rate = (
        np.clip(p, 1e-12, 1 - 1e-12)
        for p in (positive_counts / n_positives, corpus_rate)
    )
    divergence = rate * np.log(rate / corpus_rate)
    divergence += (1 - rate) * np.log((1 - rate) / (1 - corpus_rate))
    # By the Chernoff bound, fewer than sqrt(n) of n candidates pass by chance. Training gives these
    # false positives little weight, whereas a rare insult dropped here cannot be recovered.
    is_significant = n_positives * divergence > np.log(len(positive_counts) + 1) / 2
    is_significant &= rate >= min(_MIN_LIFT, prior**-0.5) * corpus_rate
    order = np.argsort(-divergence, kind="stable")
    return order[is_significant[order]]


def _select_features(
    positives: DataFrame, corpus: DataFrame, n_corpus: int, prior: float
) -> np.ndarray:
    candidates = _aggregate_feature_counts(positives, _distinct_features).where("n > 1")
    candidates = candidates.toArrow().sort_by(
        [("n", "descending"), ("feature", "ascending")]
    )
    features, positive_counts = (column.to_numpy() for column in candidates.columns)
    totals = (
        _aggregate_feature_counts(corpus, partial(_document_frequencies, features))
        .toArrow()
        .to_pandas()
    )
    corpus_counts = (
        totals.set_index("feature")["n"].reindex(features, fill_value=0).to_numpy()
    )
    return features[
        _rank_significant_features(
            positive_counts, positives.count(), (corpus_counts + 1) / n_corpus, prior
        )
    ]


def _training_rows(
    features: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary = pd.Index(features)
    for batch in split_text_batches(batches):
        inputs = _model_inputs(batch["text"], vocabulary)
        offsets = counts_to_offsets(np.bincount(inputs.row, minlength=len(batch)))
        cells = {"columns": inputs.column, "values": inputs.value}
        lists = {
            name: pa.ListArray.from_arrays(offsets, values)
            for name, values in cells.items()
        }
        yield pa.record_batch(
            {"is_positive": batch["is_positive"], "draw": batch["draw"], **lists}
        )


def _deduplicate_texts(texts: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct texts and their count, shuffling only texts in buckets with duplicates."""
    hashed = texts.withColumn("hash", F.xxhash64("text"))
    bucket = F.pmod("hash", F.lit(_DEDUP_BUCKETS)).alias("bucket")
    hash_counts = materialize(hashed.groupBy("hash").agg(F.count("*").alias("n")))
    duplicate_buckets = F.broadcast(
        hash_counts.where("n > 1").select(bucket).distinct()
    )
    unique_texts, possible_duplicates = (
        hashed.select("text", bucket)
        .join(duplicate_buckets, "bucket", how)
        .select("text")
        for how in ("left_anti", "left_semi")
    )
    return unique_texts.unionByName(possible_duplicates.distinct()), hash_counts.count()


def _sample_texts(texts: DataFrame, n_texts: int, limit: int) -> DataFrame:
    """Return a deterministic, hash-based sample of up to `limit` distinct texts."""
    sampled = texts.withColumn("draw", F.shiftrightunsigned(F.xxhash64("text"), 1))
    sampled = sampled.where(F.col("draw") / 2.0**63 <= limit / max(n_texts, 1))
    sampled = materialize(sampled.dropDuplicates(["draw"]))
    cutoff = (
        sampled.select("draw")
        .orderBy("draw")
        .limit(limit)
        .agg(F.max("draw"))
        .first()[0]
    )
    return sampled.where(F.col("draw") <= F.lit(cutoff))


def train_toxicity(
    confirmed: DataFrame,
    corpus: DataFrame,
    prior: float,
    max_confirmed: int = 10_000,
    max_unlabelled: int = 40_000,
    text_col: str = "text",
) -> ToxicityModel:
    """Train on `confirmed` toxic texts and an unlabelled `corpus` whose toxic fraction is `prior`.

    Document frequencies are counted over the whole corpus. The weights are fitted on samples of at
    most `max_confirmed` and `max_unlabelled` texts; only their selected features are collected to
    the driver.

    Only the text column is read. Nulls are treated as empty and duplicates count once throughout,
    so `prior` is a fraction of the distinct texts. If either input is empty or the prior is 0, the
    model classifies nothing as toxic.
    """
    if not 0 <= prior < 1:
        raise SettingsError(
            "the share of toxic documents must be at least 0 and below 1"
        )
    text = text_or_empty(text_col).alias("text")
    confirmed = confirmed.select(text)
    corpus = corpus.select(text)
    with working_space(corpus.sparkSession):
        distinct_texts, n_corpus = _deduplicate_texts(corpus)
        n_confirmed = confirmed.select(F.xxhash64("text")).distinct().count()
        positives = _sample_texts(confirmed, n_confirmed, max_confirmed)
        unlabelled = _sample_texts(corpus, n_corpus, max_unlabelled)
        if prior == 0 or positives.isEmpty() or unlabelled.isEmpty():
            return ToxicityModel(np.empty(0, np.int64), np.empty(0), -np.inf)
        features = _select_features(positives, distinct_texts, n_corpus, prior)
        examples = positives.withColumn("is_positive", F.lit(True)).unionByName(
            unlabelled.withColumn("is_positive", F.lit(False))
        )
        schema = (
            "is_positive boolean, draw long, columns array<long>, values array<double>"
        )
        table = examples.mapInArrow(partial(_training_rows, features), schema).toArrow()
    table = table.sort_by([("is_positive", "ascending"), ("draw", "ascending")])
    column, value = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
    )
    row = counts_to_group_ids(pc.list_value_length(table["columns"]).to_numpy())
    inputs = SparseRows(row, column, value, len(table))
    is_positive = table["is_positive"].to_numpy()
    return ToxicityModel(
        features, *fit_non_negative_pu(inputs, is_positive, prior, len(features))
    )


def train_from_labels(
    docs: DataFrame,
    labels: DataFrame,
    max_confirmed: int = 10_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Run `train_toxicity` on `docs`, given 0/1 `labels` for a random sample of them.

    Up to `max_confirmed` distinct texts labelled 1 form the confirmed set. Labels of 0 are used
    only to estimate the prior, counting each distinct text once. Null labels and labels with no
    matching document are ignored. If an id or text has several labels, the maximum is used.
    """
    labels = (
        labels.select(id_col, F.col(label_col).cast("int")).toDF("id", "label").dropna()
    )
    labels = labels.groupBy("id").agg(F.max("label").alias("label"))
    texts = docs.select(id_col, text_or_empty(text_col)).toDF("id", "text")
    texts = texts.withColumn("hash", F.xxhash64("text"))
    with working_space(docs.sparkSession):
        labelled = texts.select("id", "hash").join(labels, "id").groupBy("hash")
        labelled = materialize(labelled.agg(F.expr("max(label) = 1 AS is_toxic")))
        prior = labelled.selectExpr("count_if(is_toxic) / (count(*) + 1)").first()[0]
        toxic_hashes = labelled.where("is_toxic").orderBy("hash").limit(max_confirmed)
        confirmed = texts.join(F.broadcast(toxic_hashes), "hash", "left_semi").select(
            "text"
        )
        return train_toxicity(
            materialize(confirmed.distinct()), texts, prior, max_confirmed
        )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Return the rows that score below 0.5, with all columns. Rows are scored independently."""
    return docs.where(model.score(text_col) < 0.5)
