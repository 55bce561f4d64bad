"""Brute-force reference implementations of the models in plain Python, used to verify the Spark jobs."""

import math
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame

Vectors = dict[int, np.ndarray]
USER, PRODUCT = 0, 1


def complete(ratings: list[tuple]) -> list[tuple]:
    return [
        rating for rating in ratings if None not in rating and math.isfinite(rating[2])
    ]


def valid_vectors(rows: list[tuple], rank: int = 50) -> Vectors:
    vectors = {id_: np.array(values, float) for id_, values in rows}
    return {
        id_: vector
        for id_, vector in vectors.items()
        if len(vector) == rank and np.isfinite(vector).all()
    }


def collect_vectors(df: DataFrame) -> Vectors:
    return {row[0]: np.array(row.features) for row in df.collect()}


def solve_factors(
    ratings: list[tuple], side: int, fixed_factors: Vectors, reg: float = 0.1
) -> Vectors:
    """Solve regularized least squares for each user or product, skipping ratings with no vector on the fixed side."""
    observations = defaultdict(list)
    for rating in ratings:
        if rating[1 - side] in fixed_factors:
            observations[rating[side]].append(
                (fixed_factors[rating[1 - side]], rating[2])
            )
    factors = {}
    for id_, rows in observations.items():
        design, scores = map(np.array, zip(*rows))
        factors[id_] = np.linalg.solve(
            design.T @ design + reg * len(rows) * np.eye(design.shape[1]),
            scores @ design,
        )
    return factors


def prediction_errors(
    ratings: list[tuple], users: Vectors, products: Vectors
) -> list[float]:
    return [
        score - users[u] @ products[p]
        for u, p, score, *_ in ratings
        if u in users and p in products
    ]


def rms(values: list[float]) -> float:
    return math.sqrt(np.mean(np.square(values)))


def product_mean_rmse(ratings: list[tuple]) -> float:
    scores_by_product = defaultdict(list)
    for _, product, score, *_ in ratings:
        scores_by_product[product].append(score)
    return rms(
        np.concatenate(
            [
                np.subtract(scores, np.mean(scores))
                for scores in scores_by_product.values()
            ]
        )
    )


def top_lists(
    queries: Vectors,
    items: Vectors,
    length: int | None,
    threshold: float = 0.0,
    excluded: frozenset = frozenset(),
) -> dict[int, list[tuple[int, float]]]:
    """Return the top (item, dot product) pairs above ``threshold`` per query, omitting queries with no matches."""
    top_items = {}
    for query, query_vec in queries.items():
        scored = [
            (item, math.fsum(query_vec * vec))
            for item, vec in items.items()
            if (query, item) not in excluded
        ]
        ranked = sorted(
            (entry for entry in scored if entry[1] > threshold),
            key=lambda e: (-round(e[1], 9), e[0]),
        )
        if ranked:
            top_items[query] = ranked[:length]
    return top_items


def unit(vectors: Vectors) -> Vectors:
    return {
        id_: vector / np.linalg.norm(vector)
        for id_, vector in vectors.items()
        if vector.any()
    }


def similar_lists(
    products: Vectors, length: int | None = None
) -> dict[int, list[tuple[int, float]]]:
    return top_lists(
        unit(products), unit(products), length, 0.4, frozenset(zip(products, products))
    )
