"""Test the toxicity model, including on held-out documents. The small corpus uses synthetic insults."""

from random import Random
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from crowdgauge.llm.pu_learning import risk_gradients
from crowdgauge.llm.queries import toxicity_scores
from crowdgauge.llm.toxicity import drop_toxic, train_from_labels, train_toxicity
from tests.llm.support import documents, with_clashing_columns, random_words
from tests.support import assert_rows_equal, collect_sorted_rows, table

LABELS_SCHEMA = "doc_id bigint, toxic int"
VOCABULARY = random_words(Random(0), 400)


def text(rng, is_toxic, length=60):
    insults = [rng.choice(["grumblx", "snarfq"]) + rng.choice("abc") for _ in range(3)]
    return " ".join(rng.choices(VOCABULARY, k=length) + insults * is_toxic)


@pytest.fixture(scope="module")
def corpus():
    rng = Random(1)
    return documents(
        [*((n, text(rng, n % 5 == 0)) for n in range(1_500)), (-1, None), (-2, "")]
    )


@pytest.fixture(scope="module")
def model(corpus):
    """Train with a quarter of the toxic documents labelled positive and the rest unlabelled."""
    return train_toxicity(corpus.filter("doc_id % 20 = 0"), corpus, prior=0.2)


def test_unlabelled_toxic_documents_are_classified_as_toxic(corpus, model):
    retained_ids = {
        doc_id for (doc_id,) in collect_sorted_rows(drop_toxic(corpus, model), "doc_id")
    }
    assert retained_ids == {n for n in range(-2, 1_500) if n % 5}


def test_handles_edge_case_rows_unseen_suffixes_and_toxicity_at_end_of_long_text(model):
    long_text = text(Random(2), False, 300_000)
    clean_rows = [(1, None), (2, ""), (None, long_text), (3, "fine"), (3, "fine")]
    toxic_rows = [
        (4, "You GRUMBLXZZ, snarfqing!"),
        (5, long_text + " grumblxa snarfqb" * 3_000),
    ]
    docs = with_clashing_columns(documents(clean_rows + toxic_rows))
    assert drop_toxic(docs, model).columns == docs.columns
    assert_rows_equal(drop_toxic(docs, model).select("doc_id", "text"), clean_rows)
    assert all(0 <= score <= 1 for (score,) in docs.select(model.score()).collect())


def test_negative_risk_estimate_reverses_gradients():
    is_positive = np.array([True, False, False])
    normal_gradients, overfit_gradients = (
        risk_gradients(np.array(logits), is_positive, 0.5)
        for logits in ([0.0, 0, 0], [3.0, -3, -3])
    )
    assert list(np.sign(normal_gradients)) == [-1, 1, 1] and list(
        np.sign(overfit_gradients)
    ) == [1, -1, -1]


def test_model_is_invariant_to_dirty_labels_and_partitioning(corpus):
    labels = [(n, int(n % 5 == 0)) for n in range(300)]
    dirty_labels = [*labels, *labels[:9], (0, 0), (None, 1), (301, None)]
    baseline = train_from_labels(
        corpus, table(LABELS_SCHEMA, *labels), max_confirmed=40
    )
    docs = with_clashing_columns(corpus.repartition(5))
    retrained = train_from_labels(
        docs,
        with_clashing_columns(table(LABELS_SCHEMA, *dirty_labels)),
        max_confirmed=40,
    )
    assert baseline.weights.any() and np.array_equal(
        baseline.weights, retrained.weights
    )


@pytest.mark.parametrize("max_confirmed", [10_000, 40])
def test_model_is_invariant_to_heavily_duplicated_toxic_text(corpus, max_confirmed):
    insults = " ".join(
        stem + suffix for stem in ("grumblx", "snarfq") for suffix in "abc"
    )
    duplicate_text = f"{text(Random(3), False)} {insults}"

    def train_with_copies(n_copies):
        ids = range(2_000, 2_000 + n_copies)
        labels = [
            *((n, int(n % 5 == 0)) for n in range(300)),
            *((n, 1) for n in ids[::5]),
        ]
        docs = corpus.union(documents((n, duplicate_text) for n in ids))
        return train_from_labels(docs, table(LABELS_SCHEMA, *labels), max_confirmed)

    baseline = train_with_copies(1)
    retrained = train_with_copies(751)
    retained_ids = {
        doc_id
        for (doc_id,) in collect_sorted_rows(drop_toxic(corpus, retrained), "doc_id")
    }
    assert len(retained_ids) == 1_202 and retained_ids == {
        n for n in range(-2, 1_500) if n % 5
    }
    assert np.array_equal(baseline.features, retrained.features)
    assert (
        np.array_equal(baseline.weights, retrained.weights)
        and baseline.bias == retrained.bias
    )


@pytest.mark.parametrize(
    ("n_words", "holders"),
    [(700, range(10, 100)), (80_000, range(89, 120))],
    ids=["other insults", "harmless words"],
)
def test_learns_rare_insult_among_many_frequent_words(n_words, holders):
    rng = Random(4)
    frequent_words = " ".join(
        "".join(rng.choices(ascii_lowercase, k=7)) for _ in range(n_words)
    )
    docs = documents((n, f"{n} {'grumblx ' * 3 * (n < 10)}") for n in range(1_000))
    has_frequent_words = F.col("doc_id").isin(*holders)
    docs = docs.withColumn(
        "text",
        F.concat("text", F.when(has_frequent_words, frequent_words).otherwise("")),
    )
    model = train_toxicity(docs.filter("doc_id < 100"), docs, prior=0.1)
    unseen_docs = documents([(1, "grumblx grumblx grumblx"), (2, "fine")])
    assert collect_sorted_rows(drop_toxic(unseen_docs, model), "doc_id") == [(2,)]


@pytest.mark.parametrize(
    ("n_docs", "labels"), [(0, [(0, 1)]), (9, []), (9, [(0, 1), (1, 0)])]
)
def test_drops_nothing_with_insufficient_training_data(n_docs, labels):
    docs = documents((n, f"word{n}") for n in range(n_docs))
    assert (
        drop_toxic(docs, train_from_labels(docs, table(LABELS_SCHEMA, *labels))).count()
        == n_docs
    )


def test_held_out_precision_and_recall_on_sample_data(spark, data_root):
    data_dir = data_root / "sf0.1"
    labels_df = spark.read.parquet(str(data_dir / "labels.parquet"))
    scored_df = (
        toxicity_scores(spark, str(data_dir))
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    true_positives, predicted_positives, actual_positives = scored_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert (
        true_positives / predicted_positives > 0.95
        and true_positives / actual_positives > 0.85
    )
