"""Maintenance jobs that keep the stored lists up to date between runs of the offline job."""

from pyspark.sql import DataFrame

from shelfrank import schemas
from shelfrank.defaults import MIN_SIMILARITY, RECENT_COUNT
from shelfrank.operators import neighbors
from shelfrank.operators.lists import drop_extra_entry_fields
from shelfrank.operators.ratings import complete, recents
from shelfrank.operators.search import exact
from shelfrank.session import truncate_lineage
from shelfrank.sources.cache import to_cache_lists
from shelfrank.sources.tables import Warehouse


def add_new_products(
    warehouse: Warehouse, vectors: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Add products that have a valid vector but no similarity list to the similarity table.

    Only pairs involving a new product are scored, and only changed lists are written.
    Returns the changed lists, with new entries flagged ``is_added``.
    """
    existing_lists = warehouse.read(schemas.PRODUCT_LISTS)
    new_products = vectors.join(existing_lists, "product_id", "left_anti")
    links = neighbors.explode_similarities(
        truncate_lineage(
            exact.find_similar_products(vectors, min_similarity, only_for=new_products)
        )
    )
    changed_lists = truncate_lineage(
        neighbors.upsert_links(neighbors.clean_lists(existing_lists), links)
    )
    warehouse.keyed(schemas.PRODUCT_LISTS).upsert(
        drop_extra_entry_fields(changed_lists)
    )
    return changed_lists


def rebuild_recent_cache(
    warehouse: Warehouse, ratings: DataFrame, max_per_user: int = RECENT_COUNT
) -> DataFrame:
    """Overwrite the cache with each user's most recent ratings and return them as typed lists."""
    recent_ratings = truncate_lineage(recents(complete(ratings), max_per_user))
    warehouse.table(schemas.RECENT_CACHE).replace(to_cache_lists(recent_ratings))
    return recent_ratings
