"""Vectorised BPE merging of pre-tokens, using an inverted index from each pair to its positions."""

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.llm.text.ragged import RaggedArray
from shelfrank.llm.tokens.vocabulary import Vocabulary


def merge_pairs(pretokens: pa.Array, vocabulary: Vocabulary) -> RaggedArray:
    """Return the token ids of each pre-token. Pre-tokens must be non-empty."""
    pretoken_bytes, symbols, is_token = _apply_merges(pretokens, vocabulary)
    return RaggedArray.of_lengths(symbols[is_token], pretoken_bytes.sums(is_token))


def count_pieces(pretokens: pa.Array, vocabulary: Vocabulary) -> np.ndarray:
    """Count the tokens in each pre-token. Pre-tokens must be non-empty."""
    pretoken_bytes, _, is_token = _apply_merges(pretokens, vocabulary)
    return pretoken_bytes.sums(is_token)


class _PairIndex:
    """Maps each merge rank to the start positions of its pair.

    Uses lazy deletion: when the pair at a position changes, the stale entry remains and is skipped on read.
    """

    def __init__(self, ranks: np.ndarray, no_rank: int):
        self._rank_at, self._no_rank = ranks, no_rank
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        self._file(np.arange(len(ranks), dtype=np.int32), ranks)

    def update(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        self._rank_at[positions] = ranks
        self._file(positions, ranks)

    def clear(self, positions: np.ndarray) -> None:
        self._rank_at[positions] = self._no_rank

    def in_rank_order(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(rank, positions)``, lowest rank first, including entries added during iteration."""
        while self._active:
            rank = heapq.heappop(self._active)
            positions = np.concatenate(self._positions.pop(rank), dtype=np.intp)
            positions = positions[self._rank_at[positions] == rank]
            if len(positions):
                yield rank, positions

    def _file(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        order = ranks.argsort(kind="stable")[: np.count_nonzero(ranks != self._no_rank)]
        if not len(order):
            return
        positions, ranks = positions[order], ranks[order]
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)], strict=True
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._active, rank)
            self._positions[rank].append(positions[start:end])


def _apply_merges(
    pretokens: pa.Array, vocabulary: Vocabulary
) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
    """Apply BPE merges and return the pre-token bytes, the symbol id at each byte and a token-start mask.

    The symbols form one doubly linked list per pre-token. All lists end at a shared sentinel
    position after the last byte, which holds no symbol.
    """
    pretoken_bytes = RaggedArray.of_bytes(pretokens)
    sentinel = len(pretoken_bytes.values)
    no_symbol = len(vocabulary)
    merges = vocabulary.merges
    rank_type = np.min_scalar_type(len(merges))
    no_rank = np.iinfo(rank_type).max
    merge_lookup = pd.Index(merges[:, 0] * (no_symbol + 1) + merges[:, 1])

    def get_ranks(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return merge_lookup.get_indexer(
            left.astype(np.int64) * (no_symbol + 1) + right
        ).astype(rank_type)

    symbols = np.full(sentinel + 1, no_symbol, vocabulary.id_type)
    symbols[:sentinel] = vocabulary.byte_ids.astype(symbols.dtype)[
        pretoken_bytes.values
    ]
    next_pos = np.arange(1, sentinel + 2, dtype=np.int32)
    prev_pos = np.arange(-1, sentinel, dtype=np.int32)
    next_pos[pretoken_bytes.offsets[1:] - 1] = next_pos[sentinel] = prev_pos[
        pretoken_bytes.offsets
    ] = sentinel

    byte_pair_ranks = get_ranks(
        np.repeat(vocabulary.byte_ids, 256), np.tile(vocabulary.byte_ids, 256)
    )
    ranks = np.full(sentinel + 1, no_rank, rank_type)
    ranks[: max(sentinel - 1, 0)] = byte_pair_ranks[
        pretoken_bytes.values[:-1].astype(np.uint16) << 8 | pretoken_bytes.values[1:]
    ]
    ranks[pretoken_bytes.offsets[1:] - 1] = no_rank
    for token, token_id in vocabulary.special_ids.items():
        for start in pretoken_bytes.offsets[np.flatnonzero(pc.equal(pretokens, token))]:
            symbols[start : start + len(token)] = [
                token_id,
                *[no_symbol] * (len(token) - 1),
            ]
            ranks[start : start + len(token)] = no_rank

    index = _PairIndex(ranks, no_rank)
    for rank, positions in index.in_rank_order():
        left, right, merged = merges[rank].tolist()
        if left == right:
            positions = _drop_overlaps(np.unique(positions), next_pos)
        right_positions = next_pos[positions].astype(np.intp)
        symbols[positions], symbols[right_positions] = merged, no_symbol
        index.clear(right_positions)
        next_pos[positions] = successors = next_pos[right_positions]
        prev_pos[successors] = positions
        changed = np.concatenate([prev_pos[positions], positions])
        index.update(changed, get_ranks(symbols[changed], symbols[next_pos[changed]]))
    return pretoken_bytes, symbols[:sentinel], symbols[:sentinel] != no_symbol


def _drop_overlaps(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Drop overlapping pairs in runs of a repeated symbol, keeping every other pair starting from the leftmost."""
    indices = np.arange(len(positions))
    overlaps = np.append(False, next_pos[positions[:-1]] == positions[1:])
    run_starts = np.maximum.accumulate(np.where(overlaps, 0, indices))
    return positions[(indices - run_starts) % 2 == 0]
