"""Check network gradients against finite differences and the classifier on unseen documents."""

from __future__ import annotations

import tracemalloc
import zlib

import numpy as np
import pytest

from tallylake.llm import attention, classifier, queries
from tallylake.llm.attention import AttentionNetwork, TrainingConfig, train
from tallylake.llm.classifier import fit_quality_model
from tallylake.llm.corpus import read_corpus
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.samples import make_df, collect_tuples

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_page(doc_id: int, n_passages: int = 10) -> str:
    """Generate a synthetic page. Odd ids get one junk passage at a position derived from the id."""
    passages = [generate_text(64, (doc_id, i)) for i in range(n_passages)]
    if doc_id % 2:
        passages[doc_id // 2 % n_passages] = generate_text(64, doc_id).replace(
            " ", "$$ "
        )
    return " ".join(passages)


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark, [*edge_case_documents(), *((n, make_page(n)) for n in range(200))]
    )
    labels = [(n, 1 - n % 2) for n in range(200)]
    labels += [(0, 1), (None, 0), (-1, None), (-6, 1), (999, 0)]
    return fit_quality_model(
        with_conflicting_columns(docs_df),
        with_conflicting_columns(make_df(spark, LABELS_SCHEMA, labels)),
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    untrained = AttentionNetwork.untrained(
        5, TrainingConfig(encoding_width=4, attention_width=3)
    )
    network = AttentionNetwork(
        *(rng.standard_normal(weights.shape) for weights in untrained)
    )
    instances = rng.random((7, 5))
    bag_sizes = np.array([1, 4, 2])
    labels = np.array([1.0, 0, 1])

    def compute_loss() -> float:
        return -np.log(
            np.abs(1 - labels - network.read(instances, bag_sizes).scores)
        ).mean()

    for weights, gradient in zip(
        network, network.gradient(instances, bag_sizes, labels)
    ):
        for index in np.ndindex(weights.shape):
            base_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_attention_peaks_on_low_quality_passage(spark, model):
    unseen_df = documents(spark, [(n, make_page(n)) for n in range(200, 260)])
    for doc_id, score, attention_weights in collect_tuples(model.score(unseen_df)):
        assert (score > 0.5) == (doc_id % 2 == 0)
        assert doc_id % 2 == 0 or np.argmax(attention_weights) == doc_id // 2 % 10


def test_scores_edge_cases_and_long_texts_without_truncation(spark, model):
    long_text = generate_text(192_000, "long")
    rows = edge_case_documents() + [
        (1, f"{long_text} {make_page(0, 1)}"),
        (2, f"{long_text} {make_page(1, 1)}"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    scored_rows = model.score(docs_df).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert scores[-1] == scores[-2] and scores[2] < scores[1]
    assert sum(row.score == scores[-6] for row in scored_rows) >= 3
    filtered_df = model.filter(docs_df, scores[-6])
    assert filtered_df.columns == docs_df.columns
    assert filtered_df.count() == sum(row.score >= scores[-6] for row in scored_rows)


def test_training_sample_respects_document_and_passage_limits(spark, monkeypatch):
    bag_sizes = []
    monkeypatch.setattr(
        classifier, "train", lambda instances, sizes, *_: bag_sizes.append(list(sizes))
    )
    docs_df = documents(spark, [(n, make_page(n)) for n in range(40)])
    labels_df = make_df(spark, LABELS_SCHEMA, [(n, 1) for n in range(400)])
    fit_quality_model(docs_df, labels_df, max_documents=7)
    fit_quality_model(docs_df, labels_df, max_passages=55)
    assert bag_sizes == [[10] * 7, [10] * 5]


def test_model_fitted_without_labels_scores_one_half(spark):
    untrained_model = fit_quality_model(
        documents(spark, []), make_df(spark, LABELS_SCHEMA, [])
    )
    assert collect_tuples(
        untrained_model.score(documents(spark, [(1, None)])), "score"
    ) == [(0.5,)]
    assert untrained_model.score(documents(spark, [])).isEmpty()


def test_held_out_accuracy(spark, corpus, quality_labels):
    scored_rows = queries.quality_scores(spark, corpus).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored_rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scored_rows)
    held_out_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in quality_labels
    ]
    assert (
        np.mean([row.predicted == quality_labels[row.doc_id] for row in held_out_rows])
        >= 0.97
    )


def test_held_out_labels_do_not_leak_into_training(spark, corpus):
    docs_df = read_corpus(spark, corpus)
    labels_df = read_corpus(spark, corpus, "labels")
    flipped_df = labels_df.selectExpr(
        "doc_id", f"quality ^ int({queries.IS_HELD_OUT}) AS quality"
    )
    expected, actual = (
        queries.fit_production_model(docs_df, df).network
        for df in (labels_df, flipped_df)
    )
    assert all(map(np.array_equal, expected, actual))


def test_peak_memory_is_bounded_when_large_bag_is_resampled():
    bag_sizes = np.array([20_000, 3])
    instances = np.random.default_rng(7).random(
        (bag_sizes.sum(), classifier.NUM_FEATURES)
    )
    tracemalloc.start()
    train(instances, bag_sizes, np.array([1.0, 0.0]), TrainingConfig(steps=2))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 4 * instances.nbytes


def test_trained_weights_are_independent_of_micro_batch_size(monkeypatch):
    rng = np.random.default_rng(8)
    bag_sizes = rng.integers(1, 9, size=30)
    labels = rng.integers(2, size=30)
    instances = rng.random((bag_sizes.sum(), 5))
    baseline = train(instances, bag_sizes, labels, TrainingConfig(steps=5))
    monkeypatch.setattr(attention, "INSTANCES_AT_ONCE", 6)
    for actual, expected in zip(
        train(instances, bag_sizes, labels, TrainingConfig(steps=5)), baseline
    ):
        np.testing.assert_allclose(actual, expected, atol=1e-9)
