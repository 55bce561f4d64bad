"""CLI commands for streaming jobs that consume ratings."""

from argparse import Namespace

from pyspark.sql import SparkSession

from shelfrank import defaults, schemas
from shelfrank.cli import options
from shelfrank.cli.options import command, option
from shelfrank.jobs.offline import saved_model
from shelfrank.operators.neighbors import clean_lists
from shelfrank.operators.serving import current_lists
from shelfrank.sources.tables import Warehouse
from shelfrank.streaming.job import StreamJob
from shelfrank.streaming.ratings import (
    DistinctRatings,
    Ingest,
    LatestRatings,
    RecentRatings,
)
from shelfrank.streaming.recommenders import (
    CachedRecommender,
    RecommendationLog,
    RefreshingRecommender,
    StatefulRecommender,
)
from shelfrank.streaming.statistics import (
    DailyModelError,
    HourlyHotProducts,
    LiveStatistics,
)

_CONTINUOUS_STREAM_OPTIONS = (
    options.WAREHOUSE,
    options.source_options,
    option(
        "--interval",
        "the time between micro-batches",
        default=defaults.TRIGGER_INTERVAL,
    ),
)
_STREAM_OPTIONS = (
    *_CONTINUOUS_STREAM_OPTIONS,
    option("--once", "process the waiting messages and stop", action="store_true"),
)
_SCORING_OPTIONS = (
    options.rating_options,
    option(
        "--neighbors",
        "a Parquet table of neighbour lists, read once, in place of the warehouse's",
    ),
    options.FROM_VECTORS,
    options.rule_options,
)
_SERVING_OPTIONS = (
    options.CACHE,
    option(
        "--served-lists",
        "a Parquet table of lists to start from, in place of the backfilled ones",
    ),
)


@command("online", *_STREAM_OPTIONS, *_SCORING_OPTIONS, *_SERVING_OPTIONS)
def online(spark: SparkSession, args: Namespace) -> None:
    """Update a user's recommendations on each new rating, using recent ratings from the storefront cache."""
    _run_streaming_job(_build_online_job(CachedRecommender, spark, args), args)


@command(
    "online-retraining",
    *_CONTINUOUS_STREAM_OPTIONS,
    *_SCORING_OPTIONS,
    *_SERVING_OPTIONS,
    options.model_options,
    option(
        "--retrain-every",
        "seconds from one training to the next",
        type=float,
        required=True,
    ),
)
def online_retraining(spark: SparkSession, args: Namespace) -> None:
    """Run the online job, periodically retraining product similarities on stored and streamed ratings."""
    job = _build_online_job(RefreshingRecommender, spark, args)
    query = job.start(options.message_source(args), args.interval)
    while not query.awaitTermination(args.retrain_every):
        job.refresh_model(options.build_als_settings(args))


@command("online-stateful", *_STREAM_OPTIONS, *_SCORING_OPTIONS)
def online_stateful(spark: SparkSession, args: Namespace) -> None:
    """Maintain online recommendations without an external cache, excluding products the user just rated."""
    _run_streaming_job(
        StatefulRecommender(
            *_load_scoring_inputs(spark, args), options.build_online_rule(args)
        ),
        args,
    )


@command("online-log", *_STREAM_OPTIONS, *_SCORING_OPTIONS)
def online_log(spark: SparkSession, args: Namespace) -> None:
    """Log the recommendations generated for each message."""
    _run_streaming_job(
        RecommendationLog(
            *_load_scoring_inputs(spark, args), options.build_online_rule(args)
        ),
        args,
    )


@command("stream-ingest", *_STREAM_OPTIONS)
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Append each message to either the streamed ratings table or the rejected messages table."""
    _run_streaming_job(Ingest(options.warehouse(spark, args)), args)


@command("stream-distinct", *_STREAM_OPTIONS)
def distinct(spark: SparkSession, args: Namespace) -> None:
    """Append each rating once, deduplicating redelivered messages."""
    _run_streaming_job(DistinctRatings(options.warehouse(spark, args)), args)


@command("stream-latest", *_STREAM_OPTIONS, options.rating_options)
def latest(spark: SparkSession, args: Namespace) -> None:
    """Maintain the latest rating per user and product for the next training run."""
    _run_streaming_job(
        LatestRatings(options.warehouse(spark, args), options.ratings(spark, args)),
        args,
    )


@command("stream-recents", *_STREAM_OPTIONS, options.rating_options)
def recents(spark: SparkSession, args: Namespace) -> None:
    """Maintain each user's most recent ratings."""
    _run_streaming_job(
        RecentRatings(options.warehouse(spark, args), options.ratings(spark, args)),
        args,
    )


@command(
    "stream-statistics", *_STREAM_OPTIONS, options.rating_options, options.TIME_ZONE
)
def statistics(spark: SparkSession, args: Namespace) -> None:
    """Keep monthly popularity and average scores up to date."""
    _run_streaming_job(
        LiveStatistics(
            options.warehouse(spark, args), options.ratings(spark, args), args.time_zone
        ),
        args,
    )


@command("stream-hourly", *_STREAM_OPTIONS, options.LIST_LENGTH)
def hourly(spark: SparkSession, args: Namespace) -> None:
    """Maintain an hourly ranking of the top products by rating count."""
    _run_streaming_job(
        HourlyHotProducts(options.warehouse(spark, args), args.list_length), args
    )


@command("stream-model-error", *_STREAM_OPTIONS, options.RANK)
def model_error(spark: SparkSession, args: Namespace) -> None:
    """Track the saved model's prediction error on each day's ratings."""
    warehouse = options.warehouse(spark, args)
    _run_streaming_job(
        DailyModelError(warehouse, saved_model(warehouse, args.rank)), args
    )


def _run_streaming_job(job: StreamJob, args: Namespace) -> None:
    if args.once:
        job.catch_up(options.message_source(args))
    else:
        job.start(options.message_source(args), args.interval).awaitTermination()


def _load_scoring_inputs(spark: SparkSession, args: Namespace) -> tuple:
    """Return the warehouse, ratings and neighbours. External lists are cleaned once rather than per micro-batch."""
    if args.neighbors:
        cleaned_lists = clean_lists(
            options.parquet(spark, args.neighbors, schemas.PRODUCT_LIST)
        )
        neighbors = Warehouse.scratch(spark).fill(schemas.PRODUCT_LISTS, cleaned_lists)
    else:
        neighbors = options.neighbors(spark, args)
    return (
        options.warehouse(spark, args),
        options.build_ratings_input(spark, args),
        neighbors,
    )


def _build_online_job[Job: CachedRecommender](
    job_class: type[Job], spark: SparkSession, args: Namespace
) -> Job:
    backfill_table = options.warehouse(spark, args).table(schemas.BACKFILLED_LISTS)
    if args.served_lists:
        initial_lists = current_lists(
            options.parquet(spark, args.served_lists, schemas.SERVED_LIST)
        )
    else:
        initial_lists = backfill_table.read() if backfill_table.exists() else None
    rule = options.build_online_rule(args)
    connector = options.connector(args)
    return job_class(
        *_load_scoring_inputs(spark, args),
        options.cache(spark, args),
        initial_lists,
        rule,
        connector,
    )


COMMANDS = (
    online,
    online_retraining,
    online_stateful,
    online_log,
    ingest,
    distinct,
    latest,
    recents,
    statistics,
    hourly,
    model_error,
)
