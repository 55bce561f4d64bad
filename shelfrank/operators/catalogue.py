"""Transformations for the product catalogue, which may contain duplicate ids with identical or conflicting values."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc, explode

from shelfrank.functions.text import split_fields, trimmed
from shelfrank.operators.ranking import top_k

TEXT_COLUMNS = ["product_name", "image_url", "categories"]
CATEGORY_SEPARATOR = "|"


def get_listed_product_ids(products: DataFrame) -> DataFrame:
    """Return the distinct ids of the products listed for sale."""
    return products.select("product_id").distinct()


def deduplicate_products(products: DataFrame) -> DataFrame:
    """Keep the first row per product, ordered by the text columns with nulls last."""
    return top_k(
        products, ["product_id"], [asc_nulls_last(column) for column in TEXT_COLUMNS], 1
    ).drop("list_rank")


def get_last_delivered_products(delivery: DataFrame) -> DataFrame:
    """Deduplicate products, keeping the last occurrence of each in the file."""
    return top_k(delivery, ["product_id"], [desc("line_id")], 1).drop(
        "list_rank", "line_id"
    )


def explode_product_categories(products: DataFrame) -> DataFrame:
    """Return the distinct (product_id, category) pairs."""
    return (
        products.withColumn(
            "piece", explode(split_fields("categories", CATEGORY_SEPARATOR))
        )
        .select("product_id", trimmed("piece").alias("category"))
        .where(col("category") != "")
        .distinct()
    )
