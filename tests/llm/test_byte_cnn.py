"""Tests for the byte-level CNN: gradients, full-text coverage and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from arpent.llm.byte_cnn import (
    CHUNK,
    OVERLAP,
    WIDTH,
    Network,
    train_network,
    init_network,
    sample_chunks,
)
from arpent.llm.queries import quality_scores
from arpent.llm.tables import read_table
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text


@pytest.fixture
def network() -> Network:
    rng = np.random.default_rng(0)
    return Network(
        *(param + rng.normal(0, 0.1, param.shape) for param in init_network(rng))
    )


def reference_probability(network: Network, text: str | None) -> float:
    byte_ids = list((text or "").encode())
    byte_ids += [256] * (CHUNK - len(byte_ids))
    activations = []
    for start in [
        *range(0, len(byte_ids) - CHUNK, CHUNK - OVERLAP),
        len(byte_ids) - CHUNK,
    ]:
        offsets = range(start, start + CHUNK - WIDTH + 1)
        windows = np.array(
            [network.embeddings[byte_ids[i : i + WIDTH]].ravel() for i in offsets]
        )
        pooled = (windows @ network.filters.T).max(axis=0)
        activations.append(np.maximum(pooled @ network.hidden + network.hidden_bias, 0))
    return 1 / (
        1
        + np.exp(
            -np.mean(activations, axis=0) @ network.output - network.output_bias[0]
        )
    )


def test_batch_predictions_match_per_text_reference(network):
    texts = [text for _, text in EDGE_CASE_ROWS] + [generate_text(1, 3000)]
    texts += [
        "x" * (size - 1) + "!"
        for size in (CHUNK, CHUNK + 1, 2 * CHUNK - OVERLAP, 2 * CHUNK)
    ]
    expected = [reference_probability(network, text) for text in texts]
    assert network.predict(pa.array(texts)) == pytest.approx(expected)


def test_gradients_match_finite_differences(network):
    texts, labels = pa.array(["short", generate_text(1, 30), "!!! ### !!!"]), np.array(
        [1, 1, 0]
    )
    gradients = network.gradient(sample_chunks(texts, 2), labels)

    def loss() -> float:
        return -np.log(np.abs(1 - labels - network.predict(texts))).mean()

    for weights, gradient in zip(network, gradients):
        perturbation = np.random.default_rng(1).normal(0, 1e-7, weights.shape)
        loss_before = loss()
        weights += perturbation
        assert loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_training_and_scoring_handle_edge_case_rows(spark):
    clean_rows = [(n, generate_text(n, 40)) for n in range(20)]
    noisy_rows = [(n, generate_text(n, 40).replace(" ", " | ")) for n in range(20, 40)]
    label_rows = [(n, int(n < 20)) for n in range(0, 40, 2)] + [
        (9001, 0),
        (None, 1),
        (1, None),
    ]
    docs = documents(
        spark,
        [*clean_rows, *noisy_rows, *EDGE_CASE_ROWS, (50, generate_text(50, 200_000))],
    )
    labels = spark.createDataFrame(label_rows, "doc_id bigint, label int")
    network = train_network(docs.withColumn("label", lit("mine")), labels, steps=100)
    scores = docs.select("doc_id", network.score("text")).collect()
    assert len(scores) == 41 + len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert {n for n, score in scores if n in range(51) and score > 0.5} == {
        *range(20),
        50,
    }


def test_scores_default_to_half_without_labels(spark):
    empty_labels = spark.createDataFrame([], "doc_id bigint, label int")
    network = train_network(documents(spark, []), empty_labels)
    scores = documents(spark, EDGE_CASE_ROWS).select(network.score("text")).collect()
    assert set(scores) == {(0.5,)}
    assert documents(spark, []).select(network.score("text")).collect() == []


def test_predicts_held_out_labels(spark, data_dir):
    held_out_df = quality_scores(spark, data_dir).filter("held_out")
    rows = held_out_df.join(read_table(spark, data_dir, "labels"), "doc_id").collect()
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            > 0.9
        )
