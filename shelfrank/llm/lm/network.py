"""One transformer block in numpy: masked self-attention, a feed-forward layer and a hierarchical softmax."""

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple, Self

import numpy as np

from shelfrank.llm.lm.code_tree import CodeTree
from shelfrank.llm.text.ragged import RaggedArray, lengths_to_offsets, concat_ranges

# Windows per forward pass, sized to keep the activations in the CPU cache.
_WINDOW_BATCH_SIZE = 256
# Logits are clipped to this value before exponentiation to prevent float32 overflow.
_MAX_LOGIT = np.float32(30)


@dataclass(frozen=True)
class NetworkConfig:
    """Model dimensions. Each window has ``window`` input tokens and predicts the next token for the last ``stride``."""

    width: int = 16
    hidden: int = 32
    window: int = 16
    stride: int = 8

    def __post_init__(self):
        if not 0 < self.stride <= self.window:
            raise ValueError("The stride must be between 1 and the window's length.")


class WindowBatch(NamedTuple):
    """``tokens`` has ``window + 1`` ids per row. The targets are the first ``scored`` of the last ``stride`` ids."""

    tokens: np.ndarray
    scored: np.ndarray


class Layers(NamedTuple):
    """Per-layer row views of one weight matrix, so that all weights can be updated and averaged uniformly."""

    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    expand: np.ndarray
    contract: np.ndarray
    distances: np.ndarray
    embeddings: np.ndarray
    nodes: np.ndarray


class _Activations(NamedTuple):
    inputs: np.ndarray
    current: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    context: np.ndarray
    mixed: np.ndarray
    hidden: np.ndarray
    states: np.ndarray


def count_windows(ids: RaggedArray, config: NetworkConfig) -> np.ndarray:
    """Return the number of windows needed to score each document, including its end token."""
    return ids.lengths // config.stride + 1


def extract_windows(
    ids: RaggedArray,
    doc_indices: np.ndarray,
    window_indices: np.ndarray,
    config: NetworkConfig,
    end_id: int,
) -> WindowBatch:
    """Extract window ``window_indices[i]`` of document ``doc_indices[i]``, padding both sides with end tokens."""
    padding = config.window + 1
    starts = ids.offsets[:-1] + padding * np.arange(1, len(ids) + 1)
    padded = np.insert(ids.values, np.repeat(ids.offsets, padding), end_id)
    offsets = window_indices * config.stride
    tokens = np.lib.stride_tricks.sliding_window_view(padded, padding)[
        starts[doc_indices] + offsets + config.stride - padding
    ]
    return WindowBatch(
        tokens, np.minimum(ids.lengths[doc_indices] + 1 - offsets, config.stride)
    )


@dataclass(frozen=True)
class Network:
    """A language model over token ids. Before training, it predicts the unigram distribution."""

    shape: NetworkConfig
    tree: CodeTree
    end_id: int
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, counts: np.ndarray, end_id: int, config: NetworkConfig, seed: int
    ) -> Self:
        n_rows = sum(_layer_sizes(config, len(counts)))
        weights = np.random.default_rng(seed).standard_normal(
            (n_rows, config.width), np.float32
        ) / math.sqrt(config.width)
        network = cls(config, CodeTree.of_counts(counts), end_id, weights)
        layers = network.layers
        layers.nodes[:] = 0
        layers.distances.flat = -np.log1p(np.abs(np.arange(layers.distances.size) - 1))
        return network

    @property
    def layers(self) -> Layers:
        return self._split(self.weights)

    def log10_probabilities(self, ids: RaggedArray) -> np.ndarray:
        """Return each document's log10 probability, scoring every token and the end token in exactly one window."""
        counts = count_windows(ids, self.shape)
        stride = self.shape.stride
        doc_indices = np.repeat(np.arange(len(ids)), counts)
        window_indices = concat_ranges(np.zeros_like(counts), counts)
        windows = extract_windows(
            ids, doc_indices, window_indices, self.shape, self.end_id
        )
        layers = self.layers
        states = np.empty(
            (len(doc_indices) * stride, self.shape.width), self.weights.dtype
        )
        for start in range(0, len(doc_indices), _WINDOW_BATCH_SIZE):
            end = start + _WINDOW_BATCH_SIZE
            states[start * stride : end * stride] = self._forward(
                windows.tokens[start:end], layers
            ).states
        positions, targets = self._targets(windows)
        return -np.add.reduceat(
            self._surprise(states, positions, targets),
            lengths_to_offsets(ids.lengths + 1)[:-1],
        )

    def gradients(self, windows: WindowBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse gradient of the windows' negative log-likelihood, as ``weights`` row indices and values."""
        config, layers = self.shape, self.layers
        activations = self._forward(windows.tokens, layers)
        positions, targets = self._targets(windows)
        paths = self.tree.paths_to(targets)
        nodes = paths.values >> 1
        signs = (1 - 2 * (paths.values & 1)).astype(self.weights.dtype)
        # These two arrays have a row per branch taken and dominate memory use, so scale them in place to avoid copies.
        states = activations.states.take(np.repeat(positions, paths.lengths), axis=0)
        vectors = layers.nodes.take(nodes, axis=0)
        logits = signs * np.einsum(
            "ij,ij->i", states, vectors
        ) + self.tree.log_odds.take(paths.values)
        d_logits = (-signs / (1 + np.exp(np.minimum(logits, _MAX_LOGIT))))[:, None]
        states *= d_logits
        vectors *= d_logits

        d_states = np.zeros_like(activations.states)
        d_states[positions] = np.add.reduceat(vectors, paths.offsets[:-1])
        nodes, d_nodes = _sum_by_row(nodes, states, scratch=vectors)
        d_hidden = (d_states @ layers.contract.T) * (activations.hidden > 0)
        d_mixed = d_states + d_hidden @ layers.expand
        d_context = (d_mixed @ layers.value.T).reshape(activations.queries.shape)
        d_attention = d_context @ activations.inputs.mT
        d_scores = activations.attention * (
            d_attention - (d_attention * activations.attention).sum(-1, keepdims=True)
        )
        d_queries = (d_scores @ activations.inputs).reshape(activations.current.shape)
        d_inputs = (
            activations.attention.mT @ d_context + d_scores.mT @ activations.queries
        )
        d_inputs[:, -config.stride :] += (
            d_mixed + d_queries @ self._matching(layers).T
        ).reshape(activations.queries.shape)
        d_query_key = activations.current.T @ d_queries / math.sqrt(config.width)

        d_distances = np.bincount(
            self._distances().clip(0).ravel(),
            d_scores.sum(0).ravel(),
            layers.distances.size,
        )
        ids, d_embeddings = _sum_by_row(
            windows.tokens[:, :-1].ravel(), d_inputs.reshape(-1, config.width)
        )
        gradients = Layers(
            query=d_query_key @ layers.key,
            key=d_query_key.T @ layers.query,
            value=activations.context.T @ d_mixed,
            expand=d_hidden.T @ activations.mixed,
            contract=activations.hidden.T @ d_states,
            distances=d_distances.reshape(layers.distances.shape),
            embeddings=d_embeddings,
            nodes=d_nodes,
        )
        node_offset = len(self.weights) - len(layers.nodes)
        embedding_offset = node_offset - len(layers.embeddings)
        rows = np.concatenate(
            [np.arange(embedding_offset), embedding_offset + ids, node_offset + nodes]
        )
        return rows, np.concatenate(gradients, dtype=self.weights.dtype)

    def _forward(self, tokens: np.ndarray, layers: Layers) -> _Activations:
        """Run the forward pass for the last ``stride`` inputs of each window; earlier inputs only provide context.

        With a single head, the key and value projections can be applied on the query side, which has fewer rows.
        """
        width = self.shape.width
        stride = self.shape.stride
        inputs = layers.embeddings.take(tokens[:, :-1], axis=0)
        current = inputs[:, -stride:].reshape(-1, width)
        queries = (current @ self._matching(layers)).reshape(-1, stride, width)
        distances = self._distances()
        causal_mask = np.where(
            distances >= 0, np.exp(layers.distances.ravel()[distances]), 0
        )

        attention = queries @ inputs.mT
        np.exp(attention.clip(-_MAX_LOGIT, _MAX_LOGIT, out=attention), out=attention)
        attention *= causal_mask
        attention /= np.einsum("wqk->wq", attention)[..., None]
        context = (attention @ inputs).reshape(-1, width)
        mixed = current + context @ layers.value
        hidden = np.maximum(mixed @ layers.expand.T, 0)
        states = mixed + hidden @ layers.contract
        return _Activations(
            inputs, current, queries, attention, context, mixed, hidden, states
        )

    def _surprise(
        self, states: np.ndarray, positions: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the surprisal (-log10 probability) of each target, given the state at its position.

        Matrix products are batched by token id, and the remaining operations by tree depth.
        """
        ids = np.flatnonzero(counts := np.bincount(targets))
        ids = ids[self.tree.paths.lengths[ids].argsort(kind="stable")]
        id_ranks = np.zeros(len(counts), targets.dtype)
        id_ranks[ids] = np.arange(len(ids))
        order = id_ranks[targets].argsort(kind="stable")
        paths = self.tree.paths.take(ids)
        bounds = lengths_to_offsets(counts[ids])
        positions, signs = positions[order], (2 * (paths.values & 1) - 1).astype(
            states.dtype
        )
        vectors = self.layers.nodes[paths.values >> 1] * signs[:, None]
        log_odds = self.tree.log_odds[paths.values]

        surprisal = np.empty(len(targets))
        for depth, first, size in zip(
            *np.unique(paths.lengths, return_index=True, return_counts=True),
            strict=True,
        ):
            branch_slice = slice(*paths.offsets[[first, first + size]])
            group_bounds = bounds[first : first + size + 1]
            path_ranges = zip(
                vectors[branch_slice].reshape(size, depth, -1),
                pairwise(group_bounds.tolist()),
                strict=True,
            )
            neg_logits = np.hstack(
                [
                    path @ states.take(positions[start:end], axis=0).T
                    for path, (start, end) in path_ranges
                ]
            )
            neg_logits -= (
                log_odds[branch_slice]
                .reshape(size, depth)
                .T.repeat(np.diff(group_bounds), axis=1)
            )
            np.exp(np.minimum(neg_logits, _MAX_LOGIT, out=neg_logits), out=neg_logits)
            neg_logits += 1
            surprisal[order[group_bounds[0] : group_bounds[-1]]] = np.log10(
                neg_logits.prod(axis=0, dtype=np.float64)
            )
        return surprisal

    def _targets(self, windows: WindowBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the scored states and the next token id for each."""
        positions = np.flatnonzero(
            np.arange(self.shape.stride) < windows.scored[:, None]
        )
        return positions, windows.tokens[:, -self.shape.stride :].ravel()[positions]

    def _matching(self, layers: Layers) -> np.ndarray:
        return layers.query @ layers.key.T / math.sqrt(self.shape.width)

    def _distances(self) -> np.ndarray:
        """Return the relative position (query minus key) of each pair; negative for future keys."""
        positions = np.arange(self.shape.window)
        return positions[-self.shape.stride :, None] - positions

    def _split(self, matrix: np.ndarray) -> Layers:
        bounds = pairwise(
            accumulate(_layer_sizes(self.shape, len(self.tree.paths)), initial=0)
        )
        return Layers(*(matrix[start:end] for start, end in bounds))


def _layer_sizes(config: NetworkConfig, vocab_size: int) -> tuple[int, ...]:
    return (
        *[config.width] * 3,
        *[config.hidden] * 2,
        math.ceil(config.window / config.width),
        vocab_size,
        vocab_size - 1,
    )


def _sum_by_row(
    rows: np.ndarray, values: np.ndarray, scratch: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    order = rows.astype(np.min_scalar_type(rows.max())).argsort(kind="stable")
    rows = rows.take(order)
    group_starts = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
    return rows[group_starts].astype(np.int64), np.add.reduceat(
        values.take(order, 0, scratch, mode="clip"), group_starts
    )
