"""Tests that each similar pair is counted once and that counts are exact even near a threshold."""

import numpy as np

from shelfrank.functions.matrices import unit_rows
from shelfrank.operators.search.scoring import Vectors, count_similar


def test_pairs_are_counted_once_per_side_even_near_threshold():
    rng = np.random.default_rng(1)
    thresholds = [-0.2, 0.3, 0.6, 0.9]
    matrix = rng.normal(size=(3000, 4))
    # Cosine similarities between these two groups differ from 0.6 only in double precision.
    matrix[::20], matrix[1::20] = [1, 0, 0, 0], [3, 4, 0, 0] + rng.normal(
        0, 1e-8, (150, 4)
    )
    vectors = Vectors(np.arange(3000), matrix)
    counts = np.zeros((3000, 4), int)
    for indices in np.array_split(rng.permutation(3000), 2):
        queries = vectors.take(indices)
        np.add.at(
            counts,
            np.append(queries.ids, vectors.ids),
            count_similar(queries, vectors, thresholds),
        )

    cosines = np.round(unit_rows(matrix) @ unit_rows(matrix).T, 9)
    np.fill_diagonal(cosines, -1)
    assert counts.T.tolist() == [
        (cosines > threshold).sum(axis=1).tolist() for threshold in thresholds
    ]
