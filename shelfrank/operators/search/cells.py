"""Cluster vectors into cells by direction, using spherical k-means on the full dataset."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, posexplode

from shelfrank.functions.matrices import (
    split_into_lists,
    to_lists,
    to_matrix,
    unit_rows,
)
from shelfrank.functions.numbers import uniform

_ITERATIONS = 4
_AFFINITIES_PER_CHUNK = 2**21
_ROUNDING_TOLERANCE = 1e-9

# Dot products of unit vectors quantized at this scale are exact in float64, so all tasks assign cells identically.
_QUANTIZATION_SCALE = 2.0**26


@dataclass(frozen=True)
class Cells:
    """Unit-length cell centroids (``centres``). A vector's *affinity* to a cell is its dot product with the centroid."""

    centres: np.ndarray

    @classmethod
    def fit(cls, vectors: DataFrame, count: int, seed: int) -> Self:
        """Cluster ``count`` vectors into about ``sqrt(count)`` cells.

        Tasks sum their vectors per cell, and only the sums are collected: 40 MB for ten billion vectors.
        """
        if not count:
            return cls(np.empty((0, 0)))
        sample = (
            vectors.withColumn("lot", uniform(seed, vectors.columns[0]))
            .orderBy("lot")
            .limit(math.isqrt(count))
        )
        cells = cls(
            np.unique(unit_rows(to_matrix(sample.toArrow()["features"])), axis=0)
        )
        for _ in range(_ITERATIONS):
            cells = cells._moved_to_members(vectors)
        return cells

    def __len__(self) -> int:
        return len(self.centres)

    def nearest(self, features_col: str) -> Column:
        """Return the index of each vector's nearest cell."""

        @arrow_udf("int")
        def find_nearest_cell(vectors: pa.Array) -> pa.Array:
            return pa.array(self._nearest(to_matrix(vectors)), pa.int32())

        return find_nearest_cell(features_col)

    def margin(
        self, query_col: str, item_col: str, baselines: np.ndarray, by_direction: bool
    ) -> Column:
        """Return the item's affinity to the query's cell, minus that cell's baseline.

        If ``by_direction`` is set, the item vector is first normalized to unit length.
        """

        @arrow_udf("double")
        def compute_margin(queries: pa.Array, items: pa.Array) -> pa.Array:
            cells = self._nearest(to_matrix(queries))
            item_matrix = to_matrix(items)
            affinities = np.vecdot(
                self.centres[cells],
                unit_rows(item_matrix) if by_direction else item_matrix,
            )
            return pa.array(affinities - baselines[cells])

        return compute_margin(query_col, item_col)

    def wanting(
        self, features_col: str, cutoffs: np.ndarray, by_direction: bool
    ) -> Column:
        """Return the cells whose affinity cutoff each vector meets.

        If ``by_direction`` is set, vectors are normalized and always match their own cell, which holds any duplicates.
        """

        def select_cells(affinities: np.ndarray) -> pa.ListArray:
            is_candidate = _meets_cutoff(affinities, cutoffs, by_direction)
            return split_into_lists(
                pa.array(np.nonzero(is_candidate)[1], pa.int32()),
                is_candidate.sum(axis=1),
            )

        @arrow_udf("array<int>")
        def find_candidate_cells(vectors: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                list(
                    map(
                        select_cells, self._affinities(to_matrix(vectors), by_direction)
                    )
                )
            )

        return find_candidate_cells(features_col)

    def place(
        self, vectors: np.ndarray, cutoffs: np.ndarray | float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest cell and a boolean mask of the cells it is a candidate for.

        NumPy equivalent of ``nearest`` and ``wanting`` (with ``by_direction``), for use inside a task.
        """
        results = [
            (chunk.argmax(axis=1), _meets_cutoff(chunk, cutoffs, by_direction=True))
            for chunk in self._affinities(vectors)
        ]
        nearest_cells, is_candidate = zip(*results)
        return np.concatenate(nearest_cells), np.concatenate(is_candidate)

    def _moved_to_members(self, vectors: DataFrame) -> Self:
        def sum_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros_like(self.centres)
            for batch in batches:
                unit_vectors = unit_rows(to_matrix(batch["features"]))
                np.add.at(sums, self._nearest(unit_vectors), unit_vectors)
            cells = np.flatnonzero(sums.any(axis=1))
            yield pa.record_batch({"cell": cells, "sums": to_lists(sums[cells])})

        partial_sums = vectors.select("features").mapInArrow(
            sum_by_cell, "cell bigint, sums array<double>"
        )
        totals = (
            partial_sums.select("cell", posexplode("sums"))
            .groupBy("cell", "pos")
            .sum("col")
            .toArrow()
        )
        cells, dimensions, sums = (column.to_numpy() for column in totals.columns)
        new_centroids = self.centres.copy()
        new_centroids[cells, dimensions] += sums
        # Round to float32 to mask differences from Spark's summation order, so reruns produce the same cells.
        return type(self)(
            unit_rows(new_centroids.astype(np.float32).astype(np.float64))
        )

    def _nearest(self, vectors: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [affinities.argmax(axis=1) for affinities in self._affinities(vectors)]
        )

    def _affinities(
        self, vectors: np.ndarray, by_direction: bool = True
    ) -> Iterator[np.ndarray]:
        centroids, chunk_size = self.centres, _AFFINITIES_PER_CHUNK // len(self) + 1
        if by_direction:
            vectors, centroids = (
                np.rint(matrix * _QUANTIZATION_SCALE) / _QUANTIZATION_SCALE
                for matrix in (unit_rows(vectors), centroids)
            )
        return (
            vectors[start : start + chunk_size] @ centroids.T
            for start in range(0, len(vectors), chunk_size)
        )


def _meets_cutoff(
    affinities: np.ndarray, cutoffs: np.ndarray | float, by_direction: bool
) -> np.ndarray:
    effective_cutoffs = (
        np.minimum(cutoffs, affinities.max(axis=1, keepdims=True))
        if by_direction
        else cutoffs
    )
    return affinities >= effective_cutoffs - _ROUNDING_TOLERANCE
