"""Tests for the attention model against a reference implementation, and for training on a corpus."""

import math
import tracemalloc
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from shelfrank.llm import queries
from shelfrank.llm.lm import training
from shelfrank.llm.lm.network import (
    Network,
    NetworkConfig,
    extract_windows,
    count_windows,
)
from shelfrank.llm.lm.scoring import train_and_score
from shelfrank.llm.lm.training import TrainingConfig
from shelfrank.llm.text.ragged import RaggedArray, binary_to_matrix
from tests.llm import corpora

END = 6
FAST_TRAINING = TrainingConfig(phases=2, tokens_per_task=4000)


def random_network(config: NetworkConfig) -> Network:
    network = Network.untrained(np.array([9, 0, 4, 4, 1, 30, 2]), END, config, seed=1)
    return replace(
        network, weights=np.random.default_rng(2).normal(0, 0.5, network.weights.shape)
    )


def to_ragged_ids(*documents: list[int]) -> RaggedArray:
    return RaggedArray.of_lengths(
        np.array(sum(documents, []), np.uint16), list(map(len, documents))
    )


def next_token_probabilities(network: Network, context: list[int]) -> np.ndarray:
    """Compute reference probabilities using standard attention for the last token, then hierarchical softmax."""
    layers = network.layers
    inputs = layers.embeddings[context]
    scores = (
        (inputs @ layers.key)
        @ (inputs[-1] @ layers.query)
        / math.sqrt(network.shape.width)
    )
    attention = np.exp(scores + layers.distances.ravel()[: len(context)][::-1])
    residual = inputs[-1] + attention / attention.sum() @ (inputs @ layers.value)
    hidden_state = residual + np.maximum(layers.expand @ residual, 0) @ layers.contract
    logits = (
        np.outer(layers.nodes @ hidden_state, [1, -1]).ravel() + network.tree.log_odds
    )
    return np.array(
        [np.prod(1 / (1 + np.exp(-logits[path]))) for path in network.tree.paths]
    )


def test_next_token_probabilities_sum_to_one():
    assert next_token_probabilities(
        random_network(NetworkConfig(4, 6, 5, 3)), [1, 2, 3]
    ).sum() == pytest.approx(1)


@pytest.mark.parametrize(("window", "stride"), [(5, 3), (4, 4), (6, 1), (16, 8)])
def test_batched_windows_score_each_token_once_with_causal_context(window, stride):
    network = random_network(NetworkConfig(4, 6, window, stride))
    rng = np.random.default_rng(3)
    documents = [
        rng.integers(0, 7, length).tolist()
        for length in (0, 1, stride - 1, stride, 2 * window + 1, 0, 1200)
    ]
    expected = []
    for ids in documents:
        padded, overlap = [END] * (window - stride + 1) + ids, window - stride
        contexts = (
            padded[pos - pos % stride : pos + overlap + 1]
            for pos in range(len(ids) + 1)
        )
        expected.append(
            sum(
                math.log10(next_token_probabilities(network, c)[id_])
                for c, id_ in zip(contexts, [*ids, END])
            )
        )
    assert network.log10_probabilities(to_ragged_ids(*documents)) == pytest.approx(
        expected, rel=1e-6
    )


def test_gradients_match_finite_differences():
    network = random_network(NetworkConfig(4, 6, 5, 3))
    ids = to_ragged_ids([5, 0, 2, 2, 5, 1, 3])
    window_indices = np.arange(count_windows(ids, network.shape)[0])
    rows, gradients = network.gradients(
        extract_windows(ids, window_indices * 0, window_indices, network.shape, END)
    )
    analytic, numeric = np.zeros((2, *network.weights.shape))
    analytic[rows] = gradients
    for index in np.ndindex(numeric.shape):
        step = np.zeros_like(numeric)
        step[index] = 1e-6
        perturbed = (
            replace(network, weights=network.weights + delta) for delta in (-step, step)
        )
        score_minus, score_plus = (
            model.log10_probabilities(ids)[0] for model in perturbed
        )
        numeric[index] = (score_minus - score_plus) * math.log(10) / 2e-6
    np.testing.assert_allclose(analytic, numeric, atol=1e-5)


def test_gradient_memory_does_not_scale_with_vocabulary_size():
    def measure_peak_bytes(vocabulary_size: int) -> int:
        network = Network.untrained(
            np.ones(vocabulary_size), END, NetworkConfig(), seed=1
        )
        windows = extract_windows(
            to_ragged_ids([5, 0, 2]),
            np.zeros(1, int),
            np.zeros(1, int),
            network.shape,
            END,
        )
        network.gradients(windows)
        tracemalloc.start()
        try:
            network.gradients(windows)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(50_000) < 1.5 * measure_peak_bytes(1000)


@pytest.mark.parametrize(
    ("long_documents", "overrides"), [(0, {}), (1, {}), (1200, {}), (1, {"epochs": 3})]
)
def test_every_token_is_a_target_once_per_epoch_at_any_size(
    spark, vocabulary, monkeypatch, long_documents, overrides
):
    id_type = vocabulary.id_type
    lengths = [0, 1, 7, 8, 9, *[1000] * long_documents]
    target_counts = Counter()
    ids = RaggedArray.of_lengths(
        np.random.default_rng(4).integers(1, 5000, sum(lengths)).astype(id_type),
        lengths,
    )

    def count_targets(batches, **_):
        for batch in batches:
            windows = zip(
                binary_to_matrix(batch["tokens"], id_type).tolist(),
                batch["scored"].to_pylist(),
            )
            targets = Counter(
                id_
                for tokens, scored in windows
                for id_ in tokens[-NetworkConfig().stride :][:scored]
            )
            counts = pa.array(
                [[count] for count in targets.values()], pa.list_(pa.float32())
            )
            yield pa.record_batch({"row": list(targets), "change": counts})

    def accumulate_counts(network, updates_df):
        for id_, (count,) in updates_df.collect():
            target_counts[id_] += count
        return network

    monkeypatch.setattr(training, "_descend", count_targets)
    monkeypatch.setattr(training, "_with_mean_change", accumulate_counts)
    encoded_df = spark.createDataFrame(
        pa.table({"doc_id": np.arange(len(ids)), "ids": ids.to_binary()})
    )
    training.train(encoded_df.repartition(3), vocabulary, TrainingConfig(**overrides))
    assert target_counts == Counter(
        [*ids.values.tolist(), *[vocabulary.end_id] * len(ids)]
        * overrides.get("epochs", 1)
    )


def test_model_outperforms_unigram_baseline_on_held_out_text(
    spark, sample_corpus, ids_of
):
    scores = {
        row.doc_id: row
        for row in queries.language_model_scores(spark, sample_corpus).collect()
    }
    encoded = {
        doc_id: [*ids_of(text), -1]
        for doc_id, text, *_ in corpora.read(sample_corpus, "documents")
    }
    assert {id_: row.n_subwords for id_, row in scores.items()} == {
        id_: len(ids) for id_, ids in encoded.items()
    }
    held_out = [row for row in scores.values() if row.held_out]
    counts = Counter(id_ for row in held_out for id_ in encoded[row.doc_id])
    unigram_score = sum(
        count * math.log10(count / counts.total()) for count in counts.values()
    )
    assert 0 > sum(row.score for row in held_out) > 0.8 * unigram_score


def test_scores_dirty_input_independently_of_partitioning_and_held_out_text(
    messy, messy_rows, vocabulary
):
    held_out = col("doc_id") % 5 == 0
    scores = train_and_score(messy, held_out, vocabulary, FAST_TRAINING).collect()
    assert Counter((row.doc_id, row.n_tokens) for row in scores) == Counter(
        (doc_id, len((text or "").encode().split()) + 1)
        for doc_id, text, *_ in messy_rows
    )
    assert all(
        -math.inf < row.score < 0 and -math.inf < row.base_score < 0 for row in scores
    )

    modified_df = messy.withColumn(
        "text", when(held_out, "something else").otherwise(col("text"))
    ).repartition(5)
    rerun_scores = train_and_score(
        modified_df, held_out, vocabulary, FAST_TRAINING
    ).collect()
    before, after = (
        sorted(row.score for row in rows if not row.held_out)
        for rows in (scores, rerun_scores)
    )
    assert after == pytest.approx(before, rel=1e-5)


def test_token_distribution_is_uniform_without_training_documents(spark, vocabulary):
    (row,) = train_and_score(
        corpora.create_documents_df(spark, ["a b"]), lit(True), vocabulary
    ).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (
        3,
        0,
        0,
        0.0,
    )
    assert row.perplexity == pytest.approx(len(vocabulary), rel=1e-4)
