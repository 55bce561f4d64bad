"""Data-parallel training on Spark: tasks run gradient descent locally, and updates are averaged after each phase."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, pmod, xxhash64

from shelfrank.llm.lm.network import (
    Network,
    NetworkConfig,
    WindowBatch,
    extract_windows,
    count_windows,
)
from shelfrank.llm.text.ragged import (
    LARGE_CHUNK_BYTES,
    SMALL_CHUNK_BYTES,
    RaggedArray,
    binary_to_matrix,
    matrix_to_binary,
    concat_ranges,
    rechunk_batches,
)
from shelfrank.llm.text.words import mix64
from shelfrank.llm.tokens.vocabulary import Vocabulary
from shelfrank.session import with_shuffle_cleanup


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    The output layer is initialised from exact token counts. Gradient descent then processes
    every window of every document ``epochs`` times, regardless of corpus size.
    """

    shape: NetworkConfig = NetworkConfig()
    epochs: int = 1
    phases: int = 4
    tokens_per_task: int = 500_000
    windows_per_step: int = 128
    learning_rate: float = 0.2
    seed: int = 0


def train(
    encoded: DataFrame,
    vocabulary: Vocabulary,
    settings: TrainingConfig = TrainingConfig(),
) -> Network:
    """Fit a network to documents with a ``doc_id`` column and a binary ``ids`` column.

    The input is scanned once for token counts and once per phase, since materialising all windows would take
    several times the space. Only counts and weights are collected to the driver, both bounded by the vocabulary size.
    Windows are partitioned and ordered by hash, so the model doesn't depend on the input partitioning.
    Empty input gives a uniform distribution over token ids.
    """
    counts = _count_ids(encoded, vocabulary)
    network = Network.untrained(
        counts, vocabulary.end_id, settings.shape, settings.seed
    )
    if not counts.any():
        return network

    n_tasks = math.ceil(
        settings.epochs * counts.sum() / settings.phases / settings.tokens_per_task
    )
    id_type = vocabulary.id_type
    seeded = encoded.select(
        "ids", xxhash64(lit(settings.seed), "doc_id", "ids").alias("seed")
    )
    for phase in range(settings.phases):
        rate = settings.learning_rate * (1 - phase / settings.phases)
        generate_windows = partial(
            _generate_phase_windows,
            phase=phase,
            settings=settings,
            end_id=network.end_id,
            id_type=id_type,
        )
        train_partition = partial(
            _descend,
            start=network,
            rate=rate,
            step=settings.windows_per_step,
            id_type=id_type,
        )
        deltas = (
            seeded.mapInArrow(
                generate_windows, "lot bigint, tokens binary, scored bigint"
            )
            .repartitionById(n_tasks, pmod(xxhash64("lot"), lit(n_tasks)).cast("int"))
            .sortWithinPartitions("lot")
            .mapInArrow(train_partition, "row bigint, change array<float>")
        )
        network = _with_mean_change(network, with_shuffle_cleanup(deltas))
    return network


def _count_ids(encoded: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Count the occurrences of each token id, including one end token per document."""
    vocab_size = len(vocabulary)
    end_id = vocabulary.end_id
    id_type = vocabulary.id_type

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in rechunk_batches(batches, SMALL_CHUNK_BYTES, "ids"):
            counts += np.bincount(
                RaggedArray.of_bytes(batch["ids"], id_type).values, minlength=vocab_size
            )
            counts[end_id] += len(batch)
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = (
        encoded.select("ids")
        .mapInArrow(count_partition, "id bigint, n bigint")
        .groupBy("id")
        .agg(F.sum("n").alias("n"))
    )
    ids, occurrences = totals.toArrow().columns
    return np.bincount(ids.to_numpy(), occurrences.to_numpy(), vocab_size)


def _generate_phase_windows(
    batches: Iterator[pa.RecordBatch],
    phase: int,
    settings: TrainingConfig,
    end_id: int,
    id_type: np.dtype,
) -> Iterator[pa.RecordBatch]:
    """Yield one phase's windows. A per-epoch shuffle key (``lot``) determines each window's phase, task and order."""
    for batch in rechunk_batches(batches, SMALL_CHUNK_BYTES, "ids"):
        ids = RaggedArray.of_bytes(batch["ids"], id_type)
        seeds = batch["seed"].to_numpy().view(np.uint64)
        counts = count_windows(ids, settings.shape) * settings.epochs
        doc_indices = np.repeat(np.arange(len(ids)), counts)
        sample_indices = concat_ranges(np.zeros_like(counts), counts)
        shuffle_keys = mix64(
            seeds[doc_indices] + sample_indices.astype(np.uint64)
        ).view(np.int64)
        in_phase = shuffle_keys % settings.phases == phase
        windows = extract_windows(
            ids,
            doc_indices[in_phase],
            sample_indices[in_phase] // settings.epochs,
            settings.shape,
            end_id,
        )
        yield pa.record_batch(
            {
                "lot": shuffle_keys[in_phase],
                "tokens": matrix_to_binary(windows.tokens),
                "scored": windows.scored,
            }
        )


def _descend(
    batches: Iterator[pa.RecordBatch],
    start: Network,
    rate: float,
    step: int,
    id_type: np.dtype,
) -> Iterator[pa.RecordBatch]:
    """Run row-wise AdaGrad over a partition's windows and yield the deltas of the updated weight rows."""
    network = replace(start, weights=start.weights.copy())
    squared_grad_sums = np.ones(len(network.weights), np.float32)
    for batch in rechunk_batches(batches, LARGE_CHUNK_BYTES, "tokens"):
        tokens = binary_to_matrix(batch["tokens"], id_type)
        scored = batch["scored"].to_numpy()
        for offset in range(0, len(batch), step):
            rows, gradients = network.gradients(
                WindowBatch(
                    tokens[offset : offset + step], scored[offset : offset + step]
                )
            )
            squared_grad_sums[rows] = totals = squared_grad_sums.take(rows) + np.square(
                gradients
            ).mean(1)
            network.weights[rows] = (
                network.weights.take(rows, axis=0)
                - rate * gradients / np.sqrt(totals)[:, None]
            )
    deltas = network.weights - start.weights
    rows = np.flatnonzero(deltas.any(1))
    row_deltas = RaggedArray.of_lengths(
        deltas[rows].ravel(), np.full(len(rows), deltas.shape[1])
    )
    yield pa.record_batch({"row": rows, "change": row_deltas.to_lists(np.float32)})


def _with_mean_change(network: Network, deltas: DataFrame) -> Network:
    """Return a network with each weight row adjusted by its mean delta across the tasks that updated it."""
    means = [
        avg(col("change")[dim]).alias(f"mean_{dim}")
        for dim in range(network.shape.width)
    ]
    rows, *columns = deltas.groupBy("row").agg(*means).toArrow().columns
    weights = network.weights.copy()
    weights[rows.to_numpy()] += np.column_stack(columns).astype(np.float32)
    return replace(network, weights=weights)
