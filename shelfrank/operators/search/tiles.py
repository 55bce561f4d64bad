"""Co-partition blocks of queries and blocks of items into tiles with a single shuffle.

Both sides are hash-partitioned by id, so tile size stays bounded however skewed the vectors
are, even if a third of them are identical. Neither side is collected or broadcast.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_first,
    col,
    collect_list,
    explode,
    flatten,
    get,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
    zip_with,
)

from shelfrank.functions.entries import sort_by_score
from shelfrank.functions.matrices import (
    group_sorted_batches,
    split_into_lists,
    to_matrix,
)
from shelfrank.functions.numbers import long_array_literal, total
from shelfrank.operators.search.leaders import TopKLists, find_top_k_lists
from shelfrank.operators.search.pruning import prune_candidates
from shelfrank.operators.search.scoring import MatchCriterion, Vectors, find_matches
from shelfrank.session import count_task_slots

# Vectors per block. At rank 50 a full tile takes 50 MB and up to twenty seconds on one core.
BLOCK_SIZE = 2**16

# A list without a limit can be as long as the catalogue, so merging partial lists would shuffle far more data
# than the vectors. Tasks that build such lists take this many item blocks at once, and fewer queries.
BLOCKS_PER_WHOLE_LIST = 16

# A top-k task takes the same number of items but holds only one batch in memory at a time. That leaves memory for
# _BLOCKS_OF_LEADERS query blocks, where a query with a limit above _USUAL_LIMIT counts as several queries.
_SLAB_ITEMS = 2**15
_BLOCKS_OF_LEADERS = 2
_USUAL_LIMIT = 64

# Number of Arrow batches of excluded pairs to pack at a time.
_BATCHES_PER_BUNDLE = 16

_MAX_TASKS = 100_000
_QUERY, _EXCLUDED, _ITEM = range(3)
_LISTS = "{} bigint, recommends array<struct<{}:bigint,score:double>>"


class Tile(NamedTuple):
    """A query block and an item block compared in one task. ``excluded`` is [query ids, item ids].

    ``floors`` holds the score lower bounds of the queries and of the items, if the input has a ``floor`` column.
    """

    queries: Vectors
    items: Vectors
    excluded: np.ndarray
    floors: Sequence[np.ndarray] = ()

    def floors_of(self, queries: Vectors, items: Vectors) -> list[np.ndarray]:
        """Return the score lower bounds for the given subsets of queries and items."""
        sides = zip(self.floors, (self.queries, self.items), (queries, items))
        return [
            lower_bounds[np.searchsorted(vectors.ids, subset.ids)]
            for lower_bounds, vectors, subset in sides
        ]


TileFunction = Callable[[Tile], Iterator[pa.RecordBatch]]


def assign_single_cell(vectors: DataFrame) -> DataFrame:
    """Assign all vectors to cell 0 so that every pair is compared. Expects a leading id column and ``features``."""
    return vectors.select(lit(0), vectors.columns[0], "features").toDF(
        "cell", "id", "features"
    )


@dataclass(frozen=True)
class Tiling:
    """The number of query blocks and item blocks per cell. Only vectors in the same cell are compared.

    Input rows are (cell, id, features), with cells numbered from 0. Both sides may also have a
    ``floor`` column: a known lower bound on their match scores. For ``top_lists``, each query has a
    positive ``limit`` on its list length, and ``mean_query``, if set, determines the item order.
    """

    query_blocks: Sequence[int]
    item_blocks: Sequence[int]
    tasks: int
    pairs: float
    mean_query: Sequence[float] = ()

    @classmethod
    def measure(
        cls,
        queries: DataFrame,
        items: DataFrame,
        cell_count: int = 1,
        block_size: int = BLOCK_SIZE,
        whole_lists: bool = False,
    ) -> "Tiling":
        """Count the queries and items in each cell and build a tiling from the counts."""
        sides = queries.select(lit(0).alias("side"), "cell").union(
            items.select(lit(1), "cell")
        )
        sizes = np.ones((2, cell_count))
        for side, cell, count in sides.groupBy("side", "cell").count().collect():
            sizes[side, cell] = count
        return cls.for_sizes(queries.sparkSession, sizes, block_size, whole_lists)

    @classmethod
    def for_sizes(
        cls,
        spark: SparkSession,
        sizes: np.ndarray,
        block_size: int = BLOCK_SIZE,
        whole_lists: bool = False,
    ) -> "Tiling":
        """Size blocks to fit in a task and use all task slots. ``sizes`` is [query counts, item counts] by cell."""
        sizes = np.maximum(sizes, 1.0)
        pair_counts = sizes.prod(axis=0)
        task_count = min(
            _MAX_TASKS,
            max(count_task_slots(spark), math.ceil(pair_counts.sum() / block_size**2)),
        )
        tasks_per_cell = pair_counts / pair_counts.sum() * task_count
        item_block_factor = BLOCKS_PER_WHOLE_LIST if whole_lists else 1
        query_blocks, item_blocks = np.ceil(
            sizes / [[block_size], [block_size * item_block_factor]]
        )
        query_blocks = np.maximum(query_blocks, tasks_per_cell // item_blocks)
        # Don't split items that fit in one block, to avoid merging partial lists afterwards.
        item_blocks = np.where(
            item_blocks > 1, np.maximum(item_blocks, tasks_per_cell // query_blocks), 1
        )
        return cls(
            query_blocks.astype(int).tolist(),
            item_blocks.astype(int).tolist(),
            task_count,
            pair_counts.sum(),
        )

    @classmethod
    def for_top_lists(
        cls,
        queries: DataFrame,
        items: DataFrame,
        block_size: int = BLOCK_SIZE,
        likeliest_first: bool = False,
    ) -> "Tiling":
        """Count one cell's queries and items and partition them into a few large tiles that run in full task waves.

        With ``likeliest_first``, items are processed in descending order of mean dot product. The results
        are the same, but the top-k lists converge sooner, so more of the remaining items are pruned.
        """
        weights = queries.select(greatest(col("limit") / _USUAL_LIMIT, lit(1)), lit(0))
        combined_weights = weights.union(items.select(lit(0), lit(1))).toDF(
            "queries", "items"
        )
        query_weight, item_count = combined_weights.agg(
            *map(total, combined_weights.columns)
        ).first()
        query_blocks = max(
            1, math.ceil(query_weight / (block_size * _BLOCKS_OF_LEADERS))
        )
        item_blocks = max(
            1, math.ceil(item_count / (block_size * BLOCKS_PER_WHOLE_LIST))
        )
        slots = count_task_slots(queries.sparkSession)
        query_blocks = (
            math.ceil(query_blocks * item_blocks / slots) * slots // item_blocks
        )
        mean_query = (
            _mean_vector(queries)
            if likeliest_first and item_count > _SLAB_ITEMS
            else ()
        )
        return cls(
            [query_blocks],
            [item_blocks],
            query_blocks * item_blocks,
            query_weight * item_count,
            mean_query,
        )

    def apply(
        self,
        queries: DataFrame,
        items: DataFrame,
        tile_func: TileFunction,
        schema: str,
        excluded: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``tile_func`` to each tile, along with its share of the distinct ``excluded`` (cell, id, item_id) rows."""

        def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tile = pa.Table.from_batches(batches)
            tile_queries, tile_items, excluded_pairs = (
                tile.filter(pc.equal(tile["role"], role))
                for role in (_QUERY, _ITEM, _EXCLUDED)
            )
            if tile_queries.num_rows and tile_items.num_rows:
                excluded_pairs = np.array(
                    [
                        excluded_pairs["id"].to_numpy(),
                        excluded_pairs["item_id"].to_numpy(),
                    ],
                    np.int64,
                )
                sides = tile_queries, tile_items
                lower_bounds = [
                    side.select(["id", "floor"]).sort_by("id")
                    for side in sides
                    if "floor" in side.column_names
                ]
                lower_bounds = [
                    side["floor"].fill_null(-math.inf).to_numpy()
                    for side in lower_bounds
                ]
                yield from tile_func(
                    Tile(*map(Vectors.from_arrow, sides), excluded_pairs, lower_bounds)
                )

        tiles = self._dealt(queries, items, excluded).repartitionById(
            self.tasks, "tile"
        )
        return tiles.groupBy("tile").applyInArrow(process_tile, schema)

    def match_lists(
        self,
        queries: DataFrame,
        items: DataFrame,
        criterion: MatchCriterion,
        names: tuple[str, str],
        excluded: DataFrame | None = None,
    ) -> DataFrame:
        """Return a ``recommends`` list for each query with matches. ``names`` gives the query and item id names."""

        def search_tile(tile: Tile) -> Iterator[pa.RecordBatch]:
            for query_group, candidates in prune_candidates(
                tile.queries, tile.items, criterion, tile.excluded
            ):
                for matches in find_matches(
                    query_group, candidates, criterion, tile.excluded
                ):
                    lengths = np.bincount(matches.query)
                    matched_rows = np.flatnonzero(lengths)
                    entries = candidates.ids[matches.item], matches.score
                    yield _to_record_batch(
                        TopKLists(
                            query_group.ids[matched_rows],
                            lengths[matched_rows],
                            *entries,
                        ),
                        names,
                    )

        return self._merged(
            self.apply(queries, items, search_tile, _LISTS.format(*names), excluded),
            criterion,
            names,
        )

    def top_lists(
        self,
        queries: DataFrame,
        items: DataFrame,
        criterion: MatchCriterion,
        names: tuple[str, str],
        excluded: DataFrame | None = None,
    ) -> DataFrame:
        """Like ``match_lists``, but for queries with a ``limit`` column, streaming each tile's items through its task.

        A list merged from several tiles is correct up to its query's limit, but is truncated only to ``criterion.limit``.
        """

        def search_tile(
            tile_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            query_inputs = None
            for is_item, batches in group_sorted_batches(tile_batches, "is_item"):
                if not is_item:
                    query_inputs = _asking_side(batches)
                elif query_inputs:
                    yield from (
                        _to_record_batch(top_k, names)
                        for top_k in find_top_k_lists(
                            *query_inputs, _slabs(batches), criterion
                        )
                    )

        tiles = self._dealt(
            queries, items.withColumn("turn", -self._mean_score()), None
        )
        if excluded is not None:
            tiles = tiles.unionByName(self._bundled(excluded), allowMissingColumns=True)
        tiles = tiles.repartitionById(self.tasks, "tile").sortWithinPartitions(
            asc_nulls_first("turn"), "role"
        )
        sorted_tiles = tiles.drop("turn").withColumn("is_item", col("role") == _ITEM)
        return self._merged(
            sorted_tiles.mapInArrow(search_tile, _LISTS.format(*names)),
            criterion,
            names,
        )

    def _mean_score(self) -> Column:
        if not self.mean_query:
            return lit(0.0)
        terms = zip_with(
            "features", lit(self.mean_query), lambda value, mean: value * mean
        )
        return aggregate(terms, lit(0.0), lambda acc, term: acc + term).cast("float")

    def _merged(
        self,
        partial_lists: DataFrame,
        criterion: MatchCriterion,
        names: tuple[str, str],
    ) -> DataFrame:
        """Merge the partial lists from each item block into one list per query."""
        query_id, item_id = names
        if max(self.item_blocks) == 1:
            return partial_lists
        round_ties = criterion.round_ties and not criterion.cosine
        merged = sort_by_score(
            flatten(collect_list("recommends")), item_id, round_ties=round_ties
        )
        if criterion.limit is not None:
            merged = F.slice(merged, 1, criterion.limit)
        return partial_lists.groupBy(query_id).agg(merged.alias("recommends"))

    def _grid(self) -> list[Column]:
        """Return columns for the first tile id, query block count and item block count of each row's cell."""
        tile_counts = (
            rows * columns for rows, columns in zip(self.query_blocks, self.item_blocks)
        )
        return [
            get(long_array_literal(per_cell), "cell")
            for per_cell in (
                accumulate(tile_counts, initial=0),
                self.query_blocks,
                self.item_blocks,
            )
        ]

    def _bundled(self, excluded: DataFrame) -> DataFrame:
        """Pack each tile's excluded ``pairs`` into binary values, many per row, since they far outnumber the vectors."""
        first_tile, query_blocks, item_blocks = self._grid()
        tile_id = (
            first_tile
            + _hash_to_block("id", query_blocks) * item_blocks
            + _hash_to_block("item_id", item_blocks)
        )
        pairs = excluded.select(tile_id.cast("int").alias("tile"), "id", "item_id")
        packed_pairs = pairs.mapInArrow(_pack_batches, "tile int, pairs binary")
        return packed_pairs.withColumns({"role": lit(_EXCLUDED), "features": array()})

    def _dealt(
        self, queries: DataFrame, items: DataFrame, excluded: DataFrame | None
    ) -> DataFrame:
        """Replicate queries across their grid row and items across their column; assign each excluded pair one tile."""
        first_tile, query_blocks, item_blocks = self._grid()

        def add_grid_position(
            df: DataFrame, role: int, row: Column, column: Column
        ) -> DataFrame:
            return df.select(
                "*", lit(role).alias("role"), row.alias("row"), column.alias("column")
            )

        assigned = add_grid_position(
            queries,
            _QUERY,
            _hash_to_block("id", query_blocks),
            _explode_block_ids(item_blocks),
        )
        assigned_items = add_grid_position(
            items,
            _ITEM,
            _explode_block_ids(query_blocks),
            _hash_to_block("id", item_blocks),
        )
        assigned = assigned.unionByName(
            assigned_items.withColumn("limit", lit(0).cast("bigint")),
            allowMissingColumns=True,
        )
        assigned = assigned.withColumn("item_id", lit(None).cast("bigint"))
        if excluded is not None:
            pairs = add_grid_position(
                excluded,
                _EXCLUDED,
                _hash_to_block("id", query_blocks),
                _hash_to_block("item_id", item_blocks),
            )
            # Use empty arrays: Spark takes quadratic time to convert consecutive null arrays to Arrow.
            assigned = assigned.unionByName(
                pairs.withColumn("features", array()), allowMissingColumns=True
            )
        tile_id = first_tile + col("row") * item_blocks + col("column")
        optional_columns = [
            name for name in ("floor", "turn") if name in assigned.columns
        ]
        return assigned.select(
            tile_id.cast("int").alias("tile"),
            "role",
            "id",
            "item_id",
            "limit",
            "features",
            *optional_columns,
        )


def _mean_vector(vectors: DataFrame) -> list[float]:
    means = (
        vectors.select(posexplode("features").alias("place", "value"))
        .groupBy("place")
        .avg("value")
    )
    return [mean for _, mean in sorted(means.collect())]


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch_group in batched(batches, _BATCHES_PER_BUNDLE):
        table = pa.Table.from_batches(batch_group).drop_null().sort_by("tile")
        pairs = np.column_stack(
            [table["id"].to_numpy(), table["item_id"].to_numpy()]
        ).astype(np.int64, copy=False)
        tile_ids, starts = np.unique(table["tile"].to_numpy(), return_index=True)
        payloads = [tile_pairs.tobytes() for tile_pairs in np.split(pairs, starts)[1:]]
        yield pa.record_batch(
            {"tile": tile_ids, "pairs": pa.array(payloads, pa.binary())}
        )


def _asking_side(
    batches: Iterator[pa.RecordBatch],
) -> tuple[Vectors, np.ndarray, np.ndarray] | None:
    """Read a tile's (queries, limits, excluded pairs), or return None if it has no queries.

    The queries keep their input order and precision.
    """
    queries = []
    excluded_pairs = [np.empty((2, 0), np.int64)]
    for role, role_batches in group_sorted_batches(batches, "role"):
        if role == _QUERY:
            queries.extend(role_batches)
        else:
            payloads = (
                payload
                for batch in role_batches
                for payload in batch["pairs"].to_pylist()
            )
            excluded_pairs.extend(
                np.frombuffer(payload, np.int64).reshape(-1, 2).T
                for payload in payloads
            )
    if not queries:
        return None
    queries = pa.Table.from_batches(queries)
    excluded_pairs = np.hstack(excluded_pairs)
    vectors = Vectors(queries["id"].to_numpy(), to_matrix(queries["features"], None))
    return vectors, queries["limit"].to_numpy(), excluded_pairs


def _slabs(batches: Iterator[pa.RecordBatch]) -> Iterator[Vectors]:
    buffered = []
    for batch in batches:
        if buffered and sum(map(len, buffered)) + len(batch) > _SLAB_ITEMS:
            yield Vectors.from_arrow(pa.Table.from_batches(buffered))
            buffered = []
        buffered.append(batch.select(["id", "features"]))
    yield Vectors.from_arrow(pa.Table.from_batches(buffered))


def _to_record_batch(lists: TopKLists, names: tuple[str, str]) -> pa.RecordBatch:
    entries = pa.StructArray.from_arrays(
        [lists.item_ids, lists.scores], [names[1], "score"]
    )
    return pa.record_batch(
        {
            names[0]: lists.query_ids,
            "recommends": split_into_lists(entries, lists.lengths),
        }
    )


def _hash_to_block(id_column: str, block_count: Column) -> Column:
    return pmod(xxhash64(col(id_column).cast("bigint")), block_count)


def _explode_block_ids(block_count: Column) -> Column:
    return explode(sequence(lit(0), block_count - 1))
