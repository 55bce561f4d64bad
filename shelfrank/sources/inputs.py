"""Read the shop's input data from a directory with one Parquet file or subdirectory per table."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank import schemas
from shelfrank.session import get_configured_session
from shelfrank.sources.messages import (
    MessageFolder,
    parse_messages,
    filter_valid_ratings,
)


class _InputTable:
    """A descriptor on ``Inputs`` that reads the table named after its attribute with an explicit schema."""

    def __init__(self, schema: str):
        self._schema = schema

    def __set_name__(self, owner: type, name: str) -> None:
        self._name = name

    def __get__(self, inputs: "Inputs", owner: type) -> DataFrame:
        return inputs.spark.read.schema(self._schema).parquet(
            f"{inputs.folder}/{self._name}.parquet"
        )


class Inputs:
    """The input tables at ``<folder>/<table>.parquet``. A table only needs to exist if it is accessed."""

    ratings = _InputTable(schemas.RATING)
    products = _InputTable(schemas.PRODUCT)
    product_lines = _InputTable(schemas.LINE)
    rating_lines = _InputTable(schemas.LINE)
    user_lines = _InputTable(schemas.LINE)
    rating_messages = _InputTable(schemas.MESSAGE)
    recent_lists = _InputTable(schemas.CACHE_LIST)
    product_neighbors = _InputTable(schemas.PRODUCT_LIST)
    served_lists = _InputTable(schemas.SERVED_LIST)
    user_factors = _InputTable(schemas.USER_VECTOR)
    product_factors = _InputTable(schemas.PRODUCT_VECTOR)

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = get_configured_session(spark)
        self.folder = str(folder).rstrip("/")

    @property
    def streamed_ratings(self) -> DataFrame:
        """The valid ratings in ``rating_messages`` as a batch DataFrame."""
        return filter_valid_ratings(parse_messages(self.rating_messages))

    @property
    def message_source(self) -> MessageFolder:
        """A streaming source for ``rating_messages``."""
        # A glob pattern lets the path refer to either a single file or a directory.
        return MessageFolder(f"{self.folder}/{{rating_messages.parquet}}")
