"""Tests for the byte-level quality classifier. The low-quality texts are synthetic."""

import zlib

import numpy as np
import pytest

from tests.compare import collect_sorted_rows, collect_sorted_values
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    create_documents_from_texts,
    prose,
    read_pandas_table,
)
from tillhouse.llm.quality import (
    QualityNetwork,
    drop_low_quality,
    fit_network,
    score_quality,
    train_quality_network,
)
from tillhouse.llm.queries import quality_scores
from tillhouse.llm.training import labelled_sample, sigmoid

TEXTS = [
    b"",
    b"a",
    *(
        prose(80, "chunks").encode()[:size]
        for size in (123, 124, 125, 128, 252, 253, 400)
    ),
]


def junk(count, seed):
    return prose(count, seed).replace(" ", "### ")


def create_random_network():
    rng = np.random.default_rng(1)
    return QualityNetwork(
        rng.normal(0, 0.3, (5, 256, 6)), rng.normal(0, 0.5, 6), np.array([0.2])
    )


@pytest.fixture(scope="module")
def network():
    texts = [
        (junk if seed % 2 else prose)(20 + seed, seed).encode() for seed in range(128)
    ]
    return fit_network(texts, 1 - np.arange(128) % 2, filter_count=8, width=5, steps=80)


def test_chunked_max_pooling_matches_full_text_max_pooling():
    network = create_random_network()
    for text, probability in zip(TEXTS, network.probabilities(TEXTS)):
        padded = b"\xfe" * 4 + text + b"\xfe" * 4
        activations = [
            sum(network.filters[i, padded[start + i]] for i in range(5))
            for start in range(len(padded) - 4)
        ]
        assert probability == pytest.approx(
            sigmoid(np.max(activations, axis=0) @ network.weights + 0.2)
        )


def test_gradients_match_finite_differences():
    network = create_random_network()
    labels = np.arange(len(TEXTS)) % 2

    def compute_loss():
        return -np.log(np.abs(1 - labels - network.probabilities(TEXTS))).mean()

    for params, gradient in zip(
        (network.filters, network.weights, network.bias),
        network.gradients(TEXTS, labels),
    ):
        perturbation = np.random.default_rng(2).normal(0, 1e-7, params.shape)
        baseline_loss = compute_loss()
        params += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_low_quality_text_is_dropped_and_lowers_score_at_end_of_long_document(
    spark, network
):
    assert collect_sorted_values(
        drop_low_quality(
            create_documents_from_texts(spark, [LONG_TEXT, junk(40, "new")]), network
        ),
        "doc_id",
    ) == [0]
    clean_score, noisy_score = network.probabilities(
        [LONG_TEXT.encode(), (LONG_TEXT + junk(40, "end")).encode()]
    )
    assert 1 - noisy_score > 5 * (1 - clean_score)


def test_scores_all_edge_case_rows(spark, network):
    scored_rows = score_quality(
        create_documents_df(spark, EDGE_CASE_ROWS, "score", "predicted", "note"),
        network,
    ).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS)
    assert all(
        0 <= row.score <= 1
        and row.predicted == (row.score >= 0.5)
        and row.note == "extra"
        for row in scored_rows
    )
    assert len({row.score for row in scored_rows if not row.text}) == 1
    assert len({row.score for row in scored_rows if row.doc_id == 6}) == 1


def test_score_defaults_to_one_half_without_training_data(spark):
    empty_df = create_documents_df(spark, [])
    network = train_quality_network(
        empty_df, empty_df.selectExpr("doc_id", "1 AS quality")
    )
    assert collect_sorted_rows(
        score_quality(create_documents_from_texts(spark, ["text"]), network),
        "score",
        "predicted",
    ) == [(0.5, 1)]
    assert score_quality(empty_df, network).collect() == []


def test_labelled_sample_respects_limits_and_skips_invalid_examples(spark):
    documents_df = create_documents_df(spark, EDGE_CASE_ROWS, "quality", "size")
    labels = [(1, 0), (2, None), (None, 1), (4, 1), (6, 0), (6, 1), (99, 1)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    sample = labelled_sample(
        documents_df, labels, ["quality"], max_rows=10, max_bytes=1000
    )
    assert sample.to_pydict() == {
        "doc_id": [1, 6],
        "text": ["", prose(60, "twice")],
        "quality": [0, 1],
    }

    short_documents_df = create_documents_from_texts(spark, ["ten bytes."] * 50)
    labels = short_documents_df.selectExpr("doc_id", "1 AS quality")
    assert [
        len(labelled_sample(short_documents_df, labels, ["quality"], *limits))
        for limits in ((7, 999), (99, 125))
    ] == [7, 12]


def test_held_out_accuracy_meets_per_class_thresholds(spark, medium_export):
    scores_pdf = quality_scores(spark, str(medium_export)).toPandas()
    assert list(scores_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scores_pdf.doc_id
    ]
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(
        read_pandas_table(medium_export, "labels")
    )
    accuracy = (
        (held_out_pdf.predicted == held_out_pdf.quality)
        .groupby(held_out_pdf.quality)
        .mean()
    )
    assert accuracy[1] >= 0.97 and accuracy[0] >= 0.8
