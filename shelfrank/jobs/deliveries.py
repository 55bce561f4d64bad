"""Incrementally merge delivered files into warehouse tables, writing only changed rows.

Each delivery has an ID that makes retries idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shelfrank import schemas
from shelfrank.defaults import TIME_ZONE
from shelfrank.jobs import statistics
from shelfrank.operators import catalogue, changes
from shelfrank.operators.ratings import complete, get_latest_per_pair
from shelfrank.session import truncate_lineage, run_in_parallel
from shelfrank.sources.layouts import PRODUCT_LINE, RATING_LINE, RecordLayout
from shelfrank.sources.tables import Warehouse


def init_latest_ratings(warehouse: Warehouse, ratings: DataFrame) -> None:
    """Initialise the table of latest ratings per user and product from ``ratings``, unless it exists."""
    latest = get_latest_per_pair(complete(ratings)).withColumn(
        "from_stream", lit(False)
    )
    warehouse.keyed(schemas.LATEST_RATINGS).start_from(latest)


def init_catalogue(warehouse: Warehouse, products: DataFrame) -> None:
    """Initialise the catalogue from the deduplicated ``products``, unless it exists."""
    warehouse.keyed(schemas.CATALOGUE).start_from(
        catalogue.deduplicate_products(products)
    )


def read_current_products(warehouse: Warehouse) -> DataFrame:
    """Read the merged catalogue if it exists, falling back to the originally loaded products."""
    return warehouse.read(
        schemas.CATALOGUE
        if warehouse.table(schemas.CATALOGUE).exists()
        else schemas.PRODUCTS
    )


def merge_ratings(
    warehouse: Warehouse, lines: DataFrame, delivery_id: str
) -> DataFrame:
    """Upsert a rating file into the latest ratings and return that table with each row's ``change_kind``."""
    changed = changes.detect_rating_changes(
        RATING_LINE.rows(lines), warehouse.read(schemas.LATEST_RATINGS)
    )
    changed = changed.withColumn("from_stream", lit(False))
    return _upsert_delivery(
        warehouse, schemas.LATEST_RATINGS, changed, RATING_LINE, lines, delivery_id
    ).drop("from_stream")


def merge_products(
    warehouse: Warehouse, lines: DataFrame, delivery_id: str
) -> DataFrame:
    """Upsert a product file into the catalogue and return that table with each row's ``change_kind``."""
    incoming = catalogue.get_last_delivered_products(
        PRODUCT_LINE.rows(lines, "line_id")
    )
    changed = changes.detect_product_changes(
        incoming, warehouse.read(schemas.CATALOGUE)
    )
    return _upsert_delivery(
        warehouse, schemas.CATALOGUE, changed, PRODUCT_LINE, lines, delivery_id
    )


def count_ratings(
    warehouse: Warehouse, lines: DataFrame, delivery_id: str, time_zone: str = TIME_ZONE
) -> DataFrame:
    """Idempotently add a rating file to the stored statistics and return the file's monthly totals."""
    monthly_totals, _ = run_in_parallel(
        warehouse.spark,
        lambda: statistics.add_ratings(
            warehouse, RATING_LINE.rows(lines), delivery_id, time_zone
        ),
        lambda: _quarantine(warehouse, RATING_LINE, lines, delivery_id),
    )
    return monthly_totals


def _upsert_delivery(
    warehouse: Warehouse,
    spec: schemas.TableSpec,
    changed: DataFrame,
    layout: RecordLayout,
    lines: DataFrame,
    delivery_id: str,
) -> DataFrame:
    table = warehouse.keyed(spec)
    pending = changed.limit(0) if table.has(delivery_id) else changed
    applied, _ = run_in_parallel(
        warehouse.spark,
        lambda: truncate_lineage(pending),
        lambda: _quarantine(warehouse, layout, lines, delivery_id),
    )
    unchanged = (
        table.read()
        .join(applied, list(spec.key), "left_anti")
        .withColumn("change_kind", lit("unchanged"))
    )
    table.upsert(applied, delivery_id)
    return unchanged.unionByName(applied)


def _quarantine(
    warehouse: Warehouse, layout: RecordLayout, lines: DataFrame, delivery_id: str
) -> None:
    rejects = layout.rejects(lines).withColumn("delivery", lit(delivery_id))
    warehouse.log(schemas.REJECTED_DELIVERY_LINES).append(
        rejects, f"{delivery_id}.{layout.source}"
    )
