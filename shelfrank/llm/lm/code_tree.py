"""A Huffman tree for hierarchical softmax, which replaces a softmax over all token ids with a few binary decisions."""

import heapq
from dataclasses import dataclass
from typing import Self

import numpy as np

from shelfrank.llm.text.ragged import RaggedArray, concat_ranges

# Additive smoothing, so that ids unseen in training have a non-zero probability.
_PRIOR_COUNT = 0.1


@dataclass(frozen=True)
class CodeTree:
    """``paths`` lists the branches that lead to each id; branches ``2n`` and ``2n + 1`` leave node ``n``.

    ``log_odds`` holds the prior log odds of each branch against its sibling, based only on token counts.
    """

    paths: RaggedArray
    log_odds: np.ndarray

    @classmethod
    def of_counts(cls, counts: np.ndarray) -> Self:
        n_leaves = len(counts)
        heap = [
            (weight, token_id)
            for token_id, weight in enumerate((counts + _PRIOR_COUNT).tolist())
        ]
        heapq.heapify(heap)
        incoming_branch = np.full(2 * n_leaves - 1, -1)
        weights = np.empty((n_leaves - 1, 2))
        for node in range(n_leaves - 1):
            (left_weight, left), (right_weight, right) = heapq.heappop(
                heap
            ), heapq.heappop(heap)
            incoming_branch[left], incoming_branch[right], weights[node] = (
                2 * node,
                2 * node + 1,
                (left_weight, right_weight),
            )
            heapq.heappush(heap, (left_weight + right_weight, n_leaves + node))

        ids = [np.arange(n_leaves)]
        branches = [incoming_branch[:n_leaves]]
        while len(ids[-1]):
            parent_branches = incoming_branch[n_leaves + branches[-1] // 2]
            ids.append(ids[-1][parent_branches >= 0])
            branches.append(parent_branches[parent_branches >= 0])
        ids = np.concatenate(ids)
        branches = np.concatenate(branches, dtype=np.int32)
        paths = RaggedArray.of_lengths(
            branches[np.argsort(ids, kind="stable")], np.bincount(ids)
        )
        return cls(paths, np.log(weights / weights[:, ::-1]).astype(np.float32).ravel())

    def paths_to(self, ids: np.ndarray) -> RaggedArray:
        """Return the paths for the given ids, at a cost independent of the tree size."""
        starts = self.paths.offsets.take(ids)
        lengths = self.paths.offsets[1:].take(ids) - starts
        return RaggedArray.of_lengths(
            self.paths.values.take(concat_ranges(starts, lengths)), lengths
        )
