"""Streaming jobs that incrementally update rating counts and model error metrics.

None of them uses a watermark: a rating is always counted in its own month, hour or day, and a
message with an incorrect timestamp can't cause others to be treated as late data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_seconds

from shelfrank import schemas
from shelfrank.defaults import LIST_LENGTH, TIME_ZONE
from shelfrank.functions.dates import HOUR, hour_start, year_month_day
from shelfrank.functions.numbers import root_mean_square
from shelfrank.jobs import statistics
from shelfrank.operators.changes import apply_increments
from shelfrank.operators.evaluation import compute_error_totals
from shelfrank.operators.factorization.model import FactorModel
from shelfrank.operators.ranking import top_k
from shelfrank.operators.statistics import order_by_rating_count, totals, with_average
from shelfrank.sources.lookups import Input, as_of_now
from shelfrank.sources.tables import Warehouse
from shelfrank.streaming.job import Batch, MicroBatchJob


class LiveStatistics(MicroBatchJob):
    """Incrementally update the statistics job's tables with streamed ratings."""

    name = "statistics"

    def __init__(
        self, warehouse: Warehouse, ratings: Input, time_zone: str = TIME_ZONE
    ):
        super().__init__(warehouse)
        self._ratings = ratings
        self._time_zone = time_zone

    def prepare(self) -> None:
        if not statistics.is_built(self.warehouse):
            statistics.rebuild(
                self.warehouse, as_of_now(self._ratings), self._time_zone
            )

    def process(self, batch: Batch) -> None:
        statistics.add_ratings(
            self.warehouse, batch.ratings, batch.label, self._time_zone
        )

    def result(self) -> DataFrame:
        return statistics.side_by_side(self.warehouse)


class HourlyHotProducts(MicroBatchJob):
    """Rank each hour's most rated products, using ratings timestamped within ``tolerance_seconds`` of arrival."""

    name = "hourly_hot_products"

    def __init__(
        self,
        warehouse: Warehouse,
        length: int = LIST_LENGTH,
        tolerance_seconds: int = HOUR,
    ):
        super().__init__(warehouse)
        self._length = length
        self._tolerance = tolerance_seconds
        self._totals = self.warehouse.keyed(schemas.HOURLY_TOTALS)
        self._charts = self.warehouse.keyed(schemas.HOURLY_HOT_PRODUCTS)

    def process(self, batch: Batch) -> None:
        is_on_time = (
            F.abs(col("rated_at") - unix_seconds("received_at")) <= self._tolerance
        )
        on_time_df = batch.ratings.where(is_on_time).withColumn(
            "hour_start", hour_start(col("rated_at"))
        )
        is_affected = col("hour_start").between(
            *on_time_df.agg(F.min("hour_start"), F.max("hour_start")).first()
        )
        key = self._totals.spec.key
        self._totals.upsert(
            apply_increments(
                totals(on_time_df, *key), self._totals.read().where(is_affected), key
            ),
            batch.label,
        )

        # An hourly ranking never shrinks, so upserting by rank leaves no stale rows.
        updated_df = with_average(self._totals.read().where(is_affected))
        self._charts.upsert(
            top_k(updated_df, ["hour_start"], order_by_rating_count(), self._length),
            batch.label,
        )

    def result(self) -> DataFrame:
        return self._charts.read()


class DailyModelError(MicroBatchJob):
    """Track a saved model's daily RMSE and the number of ratings it can't score."""

    name = "model_error"

    def __init__(self, warehouse: Warehouse, model: FactorModel):
        super().__init__(warehouse)
        self._model = model
        self._table = self.warehouse.keyed(schemas.DAILY_MODEL_ERROR)

    def process(self, batch: Batch) -> None:
        model = FactorModel(
            batch.for_its_users(self._model.users),
            batch.for_its_products(self._model.products),
        )
        ratings = batch.ratings.withColumn(
            "arrival_day", year_month_day(unix_seconds("received_at"))
        )
        daily_df = apply_increments(
            compute_error_totals(ratings, model, "arrival_day"),
            self._table.read(),
            ["arrival_day"],
        )
        self._table.upsert(
            daily_df.withColumn(
                "rmse", root_mean_square("squared_error", "scored_count")
            ),
            batch.label,
        )

    def result(self) -> DataFrame:
        return self._table.read().drop("squared_error")
