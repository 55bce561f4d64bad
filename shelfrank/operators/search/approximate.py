"""Approximate nearest neighbor search, for when scoring every query against every item is too expensive.

Queries with similar directions match similar items, so queries are clustered into ``cells`` and each
cell is scored only against its candidates: the items whose affinity to it meets a cutoff. A product pair is
found if either is a candidate for the other's cell. Reported scores are exact; the only error is missed matches.

The right cutoff depends on the data, so it is calibrated: a random sample of *probe* queries is
searched exactly, and the cutoff is set to reach the target recall on their matches. The sample starts
with several probes per cell and grows until there are enough matches for a reliable estimate.
Poorly clustered vectors therefore increase runtime rather than reduce recall.
"""

import logging
import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    asinh,
    col,
    desc,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
)

from shelfrank.defaults import LIST_LENGTH, MIN_SIMILARITY, SEED
from shelfrank.functions.numbers import uniform
from shelfrank.operators.joins import lookup
from shelfrank.operators.lists import collect_lists
from shelfrank.operators.neighbors import LINK_KEY, explode_similarities
from shelfrank.operators.ranking import top_k
from shelfrank.operators.search import exact
from shelfrank.operators.search.cells import Cells
from shelfrank.operators.search.pruning import prune_candidates
from shelfrank.operators.search.scoring import (
    MatchCriterion,
    find_matches,
    find_nearest_bidirectional,
)
from shelfrank.operators.search.tiles import (
    BLOCK_SIZE,
    Tile,
    TileFunction,
    Tiling,
    assign_single_cell,
)
from shelfrank.session import truncate_lineage, create_small_df, count_task_slots

logger = logging.getLogger(__name__)

PROBES_PER_CELL = 8

# The probe sample is large enough once the target recall allows this many missed matches.
_MIN_EXPECTED_MISSES = 16
_MARGIN_STEPS = 1000
_SCORE_STEPS = 100

# Target row count for a group of cells sharing a task. Leaves headroom in a block for uneven cell sizes.
_GROUP_SIZE = 0.8 * BLOCK_SIZE


class SearchResult(NamedTuple):
    """The matches (``found``) and the fraction of all pairs scored, including probes (``scored_share``)."""

    found: DataFrame
    scored_share: float


def top_predictions(
    users: DataFrame,
    products: DataFrame,
    length: int = LIST_LENGTH,
    recall: float = 0.96,
    seed: int = SEED,
) -> SearchResult:
    """Return each user's top ``length`` products, with approximately the given ``recall``.

    Users with no matches among their cell's candidates fall back to exact search, so they are not dropped.
    """
    users = exact.drop_zero_vectors(users)
    result = _search_top_k(
        users,
        products,
        MatchCriterion(cosine=False, above=0.0, limit=length),
        recall,
        seed,
    )
    lists = truncate_lineage(result.found)
    unmatched_users = truncate_lineage(users.join(lists, users.columns[0], "left_anti"))
    if not unmatched_users.isEmpty():
        lists = lists.union(exact.top_predictions(unmatched_users, products, length))
    return result._replace(found=lists)


def find_nearest_products(
    products: DataFrame,
    threshold: float = MIN_SIMILARITY,
    length: int = LIST_LENGTH,
    recall: float = 0.96,
    seed: int = SEED,
) -> SearchResult:
    """Find each product's ``length`` nearest neighbors, with approximately the given ``recall``."""
    products = exact.drop_zero_vectors(products)
    return _search_top_k(
        products,
        products,
        MatchCriterion(cosine=True, above=threshold, limit=length),
        recall,
        seed,
    )


def find_similar_pairs(
    products: DataFrame,
    threshold: float = MIN_SIMILARITY,
    recall: float = 0.9,
    strong_threshold: float = 0.7,
    strong_recall: float = 0.98,
    seed: int = SEED,
) -> SearchResult:
    """Find similar product pairs, targeting ``recall`` overall and ``strong_recall`` above ``strong_threshold``.

    Pairs of identical vectors are always found. Each pair is returned once, as
    (product_id, similar_id, similarity) with the smaller id first.
    """
    products = exact.drop_zero_vectors(products)
    index = _SearchIndex(
        products, products, MatchCriterion(cosine=True, above=threshold), seed
    )
    margin = index.margin(np.zeros(len(index.cells)))
    cutoff = -math.inf
    for matches in index.growing_probes():
        histogram = matches.groupBy(
            floor(col("score") * _SCORE_STEPS), floor(margin * _MARGIN_STEPS)
        ).count()
        scores, margins, counts = (
            column.to_numpy() for column in histogram.toArrow().columns
        )
        # If strong pairs are too few, add the next best. Those are harder to find, so the estimate is conservative.
        min_matches = _min_probe_matches(max(recall, strong_recall))
        is_strong = scores >= min(
            strong_threshold * _SCORE_STEPS,
            -_min_after_skipping(-scores, counts, min_matches),
        )
        cutoff = min(
            _estimate_cutoff(margins, counts, recall),
            _estimate_cutoff(margins[is_strong], counts[is_strong], strong_recall),
        )
        if counts.sum() > min_matches:
            break

    return index.pairs(cutoff / _MARGIN_STEPS)


def _search_top_k(
    queries: DataFrame,
    items: DataFrame,
    criterion: MatchCriterion,
    recall: float,
    seed: int,
) -> SearchResult:
    """Calibrate per-cell cutoffs and run the top-k search.

    Score ranges vary by cell, so each cutoff is relative to the lowest score in the centroid's top-k list.
    """
    index = _SearchIndex(queries, items, criterion, seed)
    baselines = index.last_scores_of_centres()
    scale = float(np.abs(baselines).max(initial=0)) or 1.0
    cutoff = -math.inf
    for matches in index.growing_probes():
        histogram = matches.groupBy(
            floor(asinh(index.margin(baselines) / scale) * _MARGIN_STEPS)
        ).count()
        margins, counts = (column.to_numpy() for column in histogram.toArrow().columns)
        cutoff = _estimate_cutoff(margins, counts, recall)
        if counts.sum() > _min_probe_matches(recall):
            break
    cutoffs = baselines + scale * math.sinh(cutoff / _MARGIN_STEPS)
    return (
        index.nearest_from_either_side(cutoffs)
        if criterion.cosine
        else index.search(cutoffs)
    )


def _min_probe_matches(recall: float) -> float:
    return _MIN_EXPECTED_MISSES / (1 - recall) if recall < 1 else math.inf


def _estimate_cutoff(values: np.ndarray, counts: np.ndarray, recall: float) -> float:
    """Return the highest cutoff that achieves ``recall`` on the probe matches, allowing for two standard errors."""
    expected_misses = (1 - recall) * counts.sum()
    return _min_after_skipping(
        values, counts, expected_misses - 2 * math.sqrt(expected_misses)
    )


def _min_after_skipping(
    values: np.ndarray, counts: np.ndarray, skip_count: float
) -> float:
    """Return a histogram's minimum after skipping its ``skip_count`` lowest observations, or inf if none remain."""
    order = np.argsort(values)
    return np.append(values[order], math.inf)[
        np.searchsorted(counts[order].cumsum(), skip_count, side="right")
    ]


def _iter_cell_rows(
    query_cells: np.ndarray, is_candidate: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of each cell's queries and candidate items within a tile."""
    for cell in np.unique(query_cells):
        if len(item_rows := np.flatnonzero(is_candidate[:, cell])):
            yield np.flatnonzero(query_cells == cell), item_rows


class _SearchIndex:
    """State for a single search: the query cells, the probe results and the fraction of pairs scored."""

    def __init__(
        self, queries: DataFrame, items: DataFrame, criterion: MatchCriterion, seed: int
    ):
        self._names = queries.columns[0], items.columns[0]
        self._queries = assign_single_cell(queries)
        self._items = assign_single_cell(items)
        self._criterion = criterion
        self._lot_of = partial(uniform, seed + 1)
        self._lot = self._lot_of("id")
        self._query_count = queries.count()
        self._item_count = items.count()
        self.cells = Cells.fit(queries, self._query_count, seed)
        self._probed_share = 0.0
        self._probe_lists = self._exact_lists(self._queries.limit(0), 0)

    def margin(self, baselines: np.ndarray) -> Column:
        """Return how far the cutoffs can rise above the per-cell ``baselines`` before a probe match is missed."""
        if not self._criterion.cosine:
            return self.cells.margin("query", "item", baselines, by_direction=False)
        column_pairs = (("query", "item"), ("item", "query"))
        return greatest(
            *(
                self.cells.margin(*pair, baselines, by_direction=True)
                for pair in column_pairs
            )
        )

    def growing_probes(self) -> Iterator[DataFrame]:
        """Yield exact matches (``query`` and ``item`` vectors, ``score``) for a probe sample that doubles each time."""
        while self._query_count and self._probed_share < 1:
            fraction = min(
                1.0,
                2 * self._probed_share
                or PROBES_PER_CELL * len(self.cells) / self._query_count,
            )
            probes = self._queries.where(
                (self._lot >= self._probed_share) & (self._lot < fraction)
            )
            lists = self._exact_lists(
                probes, (fraction - self._probed_share) * self._query_count
            )
            self._probe_lists, self._probed_share = (
                self._probe_lists.union(truncate_lineage(lists)),
                fraction,
            )

            probe_vectors = self._queries.where(self._lot < fraction).select(
                "id", col("features").alias("query")
            )
            matches = self._probe_lists.toDF("id", "recommends").join(
                probe_vectors, "id"
            )
            matches = matches.select(
                "query", inline("recommends").alias("item_id", "score")
            )
            yield lookup(
                matches,
                self._items.select("id", "features").toDF("item_id", "item"),
                "item_id",
            )

    def last_scores_of_centres(self) -> np.ndarray:
        """Run each cell's centroid as a query and return the lowest score in each result list."""
        first_id = np.iinfo(np.int64).min
        centroids = [
            (0, first_id + cell, centroid)
            for cell, centroid in enumerate(self.cells.centres.tolist())
        ]
        centroids = create_small_df(
            self._items.sparkSession,
            centroids,
            "cell int, id bigint, features array<float>",
        )
        lists = self._exact_lists(centroids, len(self.cells))
        baselines = np.full(len(self.cells), self._criterion.above)
        for centroid_id, score in lists.select(
            self._names[0], array_min("recommends.score")
        ).collect():
            baselines[centroid_id - first_id] = score
        return baselines

    def search(self, cutoffs: np.ndarray | float) -> SearchResult:
        """Score each cell's queries against the items that meet its affinity cutoff. Probes keep their exact lists."""
        lists = self._probe_lists
        scored_fraction = self._probed_share
        if 0 < scored_fraction < 1:
            queries, items = self._in_cells(
                self._queries.where(self._lot >= scored_fraction), self._items, cutoffs
            )
            tiling = Tiling.measure(queries, items, len(self.cells))
            lists = lists.union(
                tiling.match_lists(queries, items, self._criterion, self._names)
            )
            scored_fraction += self._share_of(tiling)
        return self._reported(lists, scored_fraction)

    def nearest_from_either_side(self, cutoffs: np.ndarray) -> SearchResult:
        """Find each product's nearest neighbors among pairs where either is a candidate for the other's cell.

        A product's k-th best score within its own cell is a lower bound (``floor``). Pairs scoring below it
        are dropped before the shuffle.
        """
        cells = self.cells
        criterion = self._criterion
        probed_fraction = self._probed_share
        if not 0 < probed_fraction < 1:
            return self._reported(self._probe_lists, probed_fraction)

        def find_tile_neighbors(tile: Tile) -> Iterator[pa.RecordBatch]:
            query_cells = cells.place(tile.queries.matrix, cutoffs)[0]
            is_candidate = cells.place(tile.items.matrix, cutoffs)[1]
            for query_rows, item_rows in _iter_cell_rows(query_cells, is_candidate):
                blocks = tile.queries.take(query_rows), tile.items.take(item_rows)
                for query_block, item_block in prune_candidates(
                    *blocks, criterion, tile.excluded
                ):
                    for columns in find_nearest_bidirectional(
                        query_block,
                        item_block,
                        criterion,
                        tile.floors_of(query_block, item_block),
                    ):
                        yield pa.record_batch(list(columns), [*LINK_KEY, "score"])

        queries, items = self._in_cells(self._queries, self._items, cutoffs)
        intra_cell_lists = Tiling.measure(queries, queries, len(cells)).match_lists(
            queries, queries, criterion, ("id", "other")
        )
        lower_bounds = intra_cell_lists.select(
            "id", get("recommends.score", criterion.limit - 1).alias("floor")
        )
        matches = self._links_among(
            truncate_lineage(self._queries.join(lower_bounds, "id", "left")),
            find_tile_neighbors,
        )
        matches = (
            matches.union(explode_similarities(self._probe_lists))
            .repartition("product_id")
            .distinct()
        )
        nearest = top_k(
            matches, ["product_id"], [desc("score"), "similar_id"], criterion.limit
        )
        lists = collect_lists(
            nearest,
            ["product_id"],
            ["list_rank"],
            [col("similar_id").alias("product_id"), "score"],
        )
        return self._reported(
            lists,
            probed_fraction
            + self._share_of(Tiling.measure(queries, items, len(cells))),
        )

    def pairs(self, cutoff: float) -> SearchResult:
        """Return the pairs found by a probe or by either product's cell, deduplicated without a shuffle.

        A pair found in both directions is emitted only by the query with the smaller id.
        """
        cells = self.cells
        criterion = self._criterion
        scored_fraction = self._probed_share

        def find_tile_pairs(tile: Tile) -> Iterator[pa.RecordBatch]:
            query_cells, is_query_candidate = cells.place(tile.queries.matrix, cutoff)
            item_cells, is_item_candidate = cells.place(tile.items.matrix, cutoff)
            for query_rows, item_rows in _iter_cell_rows(
                query_cells, is_item_candidate
            ):
                for matches in find_matches(
                    tile.queries.take(query_rows), tile.items.take(item_rows), criterion
                ):
                    query_idx = query_rows[matches.query]
                    item_idx = item_rows[matches.item]
                    query_ids = tile.queries.ids[query_idx]
                    item_ids = tile.items.ids[item_idx]
                    emit_mask = (query_ids < item_ids) | ~is_query_candidate[
                        query_idx, item_cells[item_idx]
                    ]
                    yield pa.record_batch(
                        [
                            query_ids[emit_mask],
                            item_ids[emit_mask],
                            matches.score[emit_mask],
                        ],
                        [*LINK_KEY, "score"],
                    )

        neighbor_is_probe = (
            self._lot_of(col("similar_id").cast(self._items.schema["id"].dataType))
            < scored_fraction
        )
        pairs = explode_similarities(self._probe_lists).where(
            (col("product_id") < col("similar_id")) | ~neighbor_is_probe
        )
        if 0 < scored_fraction < 1:
            unprobed = self._queries.where(self._lot >= scored_fraction)
            pairs = pairs.union(self._links_among(unprobed, find_tile_pairs))
            scored_fraction += self._share_of(
                Tiling.measure(*self._in_cells(unprobed, unprobed, cutoff), len(cells))
            )
        canonical_pairs = pairs.select(
            least(*LINK_KEY), greatest(*LINK_KEY), "similarity"
        )
        return self._reported(
            canonical_pairs.toDF(*LINK_KEY, "similarity"), scored_fraction
        )

    def _reported(self, matches: DataFrame, scored_fraction: float) -> SearchResult:
        logger.info(
            "Probed %.1f%% of the queries; scored %.1f%% of all pairs",
            100 * self._probed_share,
            100 * scored_fraction,
        )
        return SearchResult(matches, scored_fraction)

    def _in_cells(
        self, queries: DataFrame, items: DataFrame, cutoffs: np.ndarray | float
    ) -> tuple[DataFrame, DataFrame]:
        candidate_cells = self.cells.wanting(
            "features", cutoffs, self._criterion.cosine
        )
        return queries.withColumn(
            "cell", self.cells.nearest("features")
        ), items.withColumn("cell", explode(candidate_cells))

    def _share_of(self, tiling: Tiling) -> float:
        return tiling.pairs / (self._query_count * self._item_count)

    def _links_among(self, products: DataFrame, tile_fn: TileFunction) -> DataFrame:
        """Apply ``tile_fn`` to tiles of grouped cells, so a product is shuffled once per tile rather than per cell."""
        group_count = max(
            count_task_slots(products.sparkSession),
            math.ceil(self._query_count / _GROUP_SIZE),
        )
        queries = products.withColumn(
            "cell", self.cells.nearest("features") % group_count
        )
        items = products.withColumn(
            "cell", explode(sequence(lit(0), lit(group_count - 1)))
        )
        schema = "product_id bigint, similar_id bigint, score double"
        return Tiling.measure(queries, items, group_count).apply(
            queries, items, tile_fn, schema
        )

    def _exact_lists(self, queries: DataFrame, query_count: float) -> DataFrame:
        tiling = Tiling.for_sizes(
            queries.sparkSession, np.array([[query_count], [self._item_count]])
        )
        return tiling.match_lists(
            queries,
            self._items if query_count else self._items.limit(0),
            self._criterion,
            self._names,
        )
