"""A random forest trained with DataFrame aggregations and evaluated as a single column expression."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    col,
    count,
    explode,
    floor,
    get,
    isnotnull,
    lead,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from shelfrank.functions.numbers import long_array_literal, uniform
from shelfrank.llm.tables import stored

# No feature exceeds this, so a node that doesn't split sends every row to its left child.
_NO_SPLIT_THRESHOLD = 2**31 - 1
# Bootstrap row weights. Sampling uniformly from this table approximates a Poisson(1) distribution.
_POISSON_WEIGHTS = [
    weight
    for weight in range(6)
    for _ in range(round(256 * math.exp(-1) / math.factorial(weight)))
]


@dataclass(frozen=True)
class ForestConfig:
    """Random forest hyperparameters.

    Each node samples ``features_tried`` features. Inputs with more than ``max_rows`` distinct rows
    are downsampled to approximately that many.
    """

    trees: int = 32
    depth: int = 8
    features_tried: int = 6
    max_rows: int = 200_000
    seed: int = 0


@dataclass(frozen=True)
class RandomForest:
    """Complete binary trees in flat arrays. Node 1 is the root, and node ``n`` has children ``2n`` and ``2n + 1``.

    A row goes right if its feature exceeds the node's threshold. ``chances`` holds each node's positive rate.
    """

    trees: int
    depth: int
    features: list[int]
    thresholds: list[int]
    chances: list[float]

    def probability(self, features: Column) -> Column:
        """Return the positive-class probability for a feature array, averaged over all trees."""
        leaf_probabilities = transform(
            array_repeat(features, self.trees),
            lambda row, tree: self._at(
                self.chances, "double", tree, self.node(row, tree, self.depth)
            ),
        )
        return (
            aggregate(leaf_probabilities, lit(0.0), lambda acc, prob: acc + prob)
            / self.trees
        )

    def node(self, features: Column, tree: Column, level: int) -> Column:
        """Traverse ``tree`` with ``features`` and return the node reached at depth ``level``."""

        def select_child(node: Column, _: Column) -> Column:
            value = get(features, self._at(self.features, "int", tree, node))
            return 2 * node + (
                value > self._at(self.thresholds, "int", tree, node)
            ).cast("int")

        return aggregate(array_repeat(lit(0), level), lit(1), select_child)

    def place(self, tree: int | Column, node: int | Column) -> int | Column:
        return tree * 2 ** (self.depth + 1) + node

    def _at(
        self, values: Sequence[float], element_type: str, tree: Column, node: Column
    ) -> Column:
        # Encoding the values as one string keeps them in a single plan node, which the optimizer folds into a constant array.
        lookup_array = F.split(lit(",".join(map(str, values))), ",").cast(
            f"array<{element_type}>"
        )
        return get(lookup_array, self.place(tree, node))


def fit_forest(
    examples: DataFrame, config: ForestConfig = ForestConfig()
) -> RandomForest:
    """Fit a random forest on rows with an integer array ``features`` and a boolean ``label``.

    All trees are grown one level at a time, and only the best splits are collected. Rows with a null
    label are ignored. Sampling and tie-breaking derive from hashes, so training is deterministic.
    """
    examples = examples.where(isnotnull("label")).groupBy("features", "label").count()
    examples = stored(examples.withColumn("row_key", xxhash64("features", "label")))
    n_distinct, n_positive, n_total = examples.select(
        count("*"), _weighted_positive_count("count"), F.sum("count")
    ).first()
    if not n_total:
        raise ValueError("A forest needs labelled rows.")
    sample = examples.where(
        uniform(config.seed, "row_key") < config.max_rows / n_distinct
    )

    n_nodes = config.trees * 2 ** (config.depth + 1)
    forest = RandomForest(
        config.trees,
        config.depth,
        [0] * n_nodes,
        [_NO_SPLIT_THRESHOLD] * n_nodes,
        [round(n_positive / n_total, 4)] * n_nodes,
    )
    for level in range(config.depth):
        for tree in range(config.trees):
            for node in range(2**level, 2 ** (level + 1)):
                forest.chances[forest.place(tree, 2 * node)] = forest.chances[
                    forest.place(tree, node)
                ]
        for tree, node, split in _find_best_splits(
            sample, forest, level, config
        ).collect():
            node_index = forest.place(tree, node)
            left_index = forest.place(tree, 2 * node)
            forest.features[node_index], forest.thresholds[node_index] = (
                split.feature,
                split.threshold,
            )
            forest.chances[left_index : left_index + 2] = round(
                split.left_chance, 4
            ), round(split.right_chance, 4)
    return forest


def _find_best_splits(
    sample: DataFrame, forest: RandomForest, level: int, config: ForestConfig
) -> DataFrame:
    """For each impure node at ``level``, find the split that minimises Gini impurity over its sampled features."""
    bootstrap_weight = get(
        long_array_literal(_POISSON_WEIGHTS),
        pmod(F.hash(lit(config.seed), "tree", "row_key"), lit(len(_POISSON_WEIGHTS))),
    )
    feature_hashes = (
        F.hash(lit(config.seed), "tree", "node", lit(i))
        for i in range(config.features_tried)
    )
    sampled_features = array_distinct(
        array(
            *(pmod(feature_hash, size("features")) for feature_hash in feature_hashes)
        )
    )
    histogram = (
        sample.withColumn("tree", explode(sequence(lit(0), lit(config.trees - 1))))
        .where(bootstrap_weight > 0)
        .select(
            "tree",
            "features",
            "label",
            (col("count") * bootstrap_weight).alias("weight"),
        )
        .repartition("tree")
        .withColumn("node", forest.node(col("features"), col("tree"), level))
        .withColumn("feature", explode(sampled_features))
        .withColumn("value", get("features", "feature"))
        .groupBy("tree", "node", "feature", "value")
        .agg(
            F.sum("weight").alias("rows"),
            _weighted_positive_count("weight").alias("hits"),
        )
    )
    feature_window = Window.partitionBy("tree", "node", "feature")
    cumulative_window = feature_window.orderBy("value")
    split_stats = histogram.withColumns(
        {
            f"left_{name}": F.sum(name).over(cumulative_window)
            for name in ("rows", "hits")
        }
        | {
            f"right_{name}": F.sum(name).over(feature_window)
            - F.sum(name).over(cumulative_window)
            for name in ("rows", "hits")
        }
        | {
            "threshold": floor(
                (col("value") + lead("value").over(cumulative_window)) / 2
            )
        }
    )
    n_rows, n_positive = (
        col(f"left_{name}") + col(f"right_{name}") for name in ("rows", "hits")
    )
    positive_rates = {
        side: try_divide(f"{side}_hits", f"{side}_rows") for side in ("left", "right")
    }
    impurity = sum(
        col(f"{side}_hits") * (1 - rate) for side, rate in positive_rates.items()
    )
    child_rates = (
        rate.alias(f"{side}_chance") for side, rate in positive_rates.items()
    )
    split = struct(impurity, "feature", "threshold", *child_rates)
    return (
        split_stats.where(isnotnull("threshold") & n_positive.between(1, n_rows - 1))
        .groupBy("tree", "node")
        .agg(F.min(split))
    )


def _weighted_positive_count(weight_col: str) -> Column:
    return F.sum(col(weight_col) * col("label").cast("int"))
