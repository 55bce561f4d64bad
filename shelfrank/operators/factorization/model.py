"""Factor model vectors and score prediction."""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from shelfrank.defaults import FACTOR_RANK
from shelfrank.functions.vectors import is_valid_vector, row_dots
from shelfrank.operators.ratings import PAIR_KEY
from shelfrank.operators.shards import SHARD_COLUMN, Shards

_PAIRS_PER_SHARD = 2**20
_PAIRS_AT_ONCE = 2**13


@dataclass(frozen=True)
class FactorModel:
    """Valid user and product factor vectors.

    Each table starts with its id column and ``features``; newly fitted tables also have ``rating_count``.
    """

    users: DataFrame
    products: DataFrame

    @classmethod
    def from_saved(
        cls, users: DataFrame, products: DataFrame, rank: int = FACTOR_RANK
    ) -> "FactorModel":
        """Build a model from saved user and product tables. Invalid vectors are treated as missing."""
        return cls(
            filter_valid_vectors(users, rank), filter_valid_vectors(products, rank)
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``coverage``, the pair's cold-start status, and ``prediction``, null if either vector is missing."""
        shards = Shards.deal(
            pairs,
            "user_id",
            _PAIRS_PER_SHARD,
            spread_by=["product_id"],
            shared="product_id",
        )

        def get_shard_vectors(id_col: str, vectors: DataFrame) -> DataFrame:
            joined = (
                shards.facts.select(SHARD_COLUMN, id_col)
                .distinct()
                .join(vectors.select(id_col, "features"), id_col)
            )
            return joined.select(
                SHARD_COLUMN,
                lit(PAIR_KEY.index(id_col)).alias("side"),
                col(id_col).alias("id"),
                "features",
            )

        vectors = get_shard_vectors("user_id", self.users).union(
            get_shard_vectors("product_id", self.products)
        )
        schema = StructType(
            [*pairs.schema, *StructType.fromDDL("coverage string, prediction double")]
        )
        return shards.apply(vectors, _predict_shard, schema)


def filter_valid_vectors(vectors: DataFrame, rank: int = FACTOR_RANK) -> DataFrame:
    """Keep rows whose ``features`` consist of exactly ``rank`` finite values."""
    return vectors.where(is_valid_vector("features", rank))


def _predict_shard(pairs: pa.Table, vectors: pa.Table) -> Iterator[pa.RecordBatch]:
    """Add coverage and prediction to one shard's pairs, given its deduplicated user and product vectors."""
    features = vectors["features"].combine_chunks()
    ids = vectors["id"].cast(pa.int64())
    indices = {
        id_col: pc.index_in(
            pairs[id_col],
            pc.if_else(pc.equal(vectors["side"], side), ids, None),
            skip_nulls=True,
        )
        for side, id_col in enumerate(PAIR_KEY)
    }
    offset = 0
    for batch in pairs.to_batches(_PAIRS_AT_ONCE):
        users, products = (
            features.take(indices[id_col].slice(offset, len(batch)).combine_chunks())
            for id_col in PAIR_KEY
        )
        offset += len(batch)
        coverage = pc.if_else(
            users.is_null(),
            pc.if_else(products.is_null(), "cold_both", "cold_user"),
            pc.if_else(products.is_null(), "cold_product", "scored"),
        )
        yield batch.append_column("coverage", coverage).append_column(
            "prediction", row_dots(users, products)
        )
