"""CLI commands for batch jobs."""

from argparse import Namespace

from pyspark.sql import SparkSession

from shelfrank import defaults, schemas
from shelfrank.cli import options
from shelfrank.cli.options import WAREHOUSE, command, option, rating_options
from shelfrank.jobs import deliveries, load, maintenance, offline, refresh, statistics
from shelfrank.operators import catalogue, neighbors, online, related, serving
from shelfrank.operators.factorization import training
from shelfrank.sources.text_files import read_lines

_DELIVERY_OPTIONS = (
    option("--file", "the delivered text file, or a folder of them", required=True),
    option(
        "--delivery",
        "the delivery's name, by which a second attempt is recognised",
        required=True,
    ),
)


@command(
    "load",
    WAREHOUSE,
    options.file_options,
    option("--strict", "fail on any malformed line", action="store_true"),
)
def load_files(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the product, rating and user tables from three delimited files."""
    warehouse = options.warehouse(spark, args)
    files = options.build_raw_files(spark, args)
    load.load_all(warehouse, files, args.strict)
    load.report(warehouse, files).show()


@command("statistics", WAREHOUSE, rating_options, options.TIME_ZONE)
def rebuild_statistics(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the monthly popularity and average score tables."""
    statistics.rebuild(
        options.warehouse(spark, args), options.ratings(spark, args), args.time_zone
    )


@command(
    "offline",
    WAREHOUSE,
    rating_options,
    options.model_options,
    options.LIST_LENGTH,
    options.MIN_SIMILARITY,
    options.FROM_VECTORS,
    option("--warm-start", "start from the saved product vectors", action="store_true"),
)
def train(spark: SparkSession, args: Namespace) -> None:
    """Train and save the model, then overwrite the user recommendations and similar-product lists."""
    warehouse = options.warehouse(spark, args)
    ratings = options.ratings(spark, args)
    if args.warm_start:
        previous_model = offline.saved_model(warehouse, args.rank)
        model, progress = training.refit(
            ratings, previous_model.products, options.build_als_settings(args)
        )
        progress.show(args.iterations)
    else:
        model = training.fit(ratings, options.build_als_settings(args))
    offline.save_model(warehouse, model)
    # Saving rounds warm-start vectors. Reload them so that the lists and saved vectors give the same online results.
    model = offline.saved_model(warehouse, args.rank)
    if args.from_vectors:
        offline.publish_user_lists(warehouse, model, args.list_length, round_ties=False)
    else:
        offline.publish_lists(warehouse, model, args.list_length, args.min_similarity)


@command(
    "tune",
    WAREHOUSE,
    rating_options,
    options.model_options,
    option(
        "--ranks", "the ranks to try", type=int, nargs="+", default=defaults.GRID_RANKS
    ),
    option(
        "--regs",
        "the regularisations to try",
        type=float,
        nargs="+",
        default=defaults.GRID_REGULARISATIONS,
    ),
    option(
        "--publish",
        "refit the winner on all ratings and replace each user's top products",
        action="store_true",
    ),
)
def tune(spark: SparkSession, args: Namespace) -> None:
    """Run a grid search for the rank and regularisation with the lowest test RMSE."""
    warehouse = options.warehouse(spark, args)
    ratings = options.ratings(spark, args)
    best_settings = offline.tune(
        warehouse, ratings, args.ranks, args.regs, options.build_als_settings(args)
    )
    warehouse.read(schemas.SEARCH_RESULTS).orderBy("rmse").show(
        len(args.ranks) * len(args.regs)
    )
    if args.publish:
        offline.publish_user_lists(
            warehouse, training.fit(ratings, best_settings), round_ties=False
        )


@command(
    "refresh",
    WAREHOUSE,
    options.file_options,
    options.source_options,
    options.CACHE,
    options.model_options,
    options.TIME_ZONE,
    options.FROM_VECTORS,
    option(
        "--run",
        "a name for this refresh; repeat it to resume one that was stopped",
        dest="run_name",
    ),
)
def refresh_all(spark: SparkSession, args: Namespace) -> None:
    """Run the load, statistics, offline and online jobs in sequence."""
    refresh.full_refresh(
        options.warehouse(spark, args),
        options.build_raw_files(spark, args),
        options.message_source(args),
        options.cache(spark, args),
        options.build_als_settings(args),
        args.time_zone,
        args.run_name,
        args.from_vectors,
    )


@command("merge-ratings", WAREHOUSE, rating_options, *_DELIVERY_OPTIONS)
def merge_ratings(spark: SparkSession, args: Namespace) -> None:
    """Upsert a rating file into the table of latest ratings per user and product."""
    warehouse = options.warehouse(spark, args)
    deliveries.init_latest_ratings(warehouse, options.ratings(spark, args))
    merged = deliveries.merge_ratings(
        warehouse, read_lines(spark, args.file), args.delivery
    )
    merged.groupBy("change_kind").count().show()


@command("merge-products", WAREHOUSE, *_DELIVERY_OPTIONS)
def merge_products(spark: SparkSession, args: Namespace) -> None:
    """Upsert a product file into the catalogue."""
    warehouse = options.warehouse(spark, args)
    deliveries.init_catalogue(warehouse, warehouse.read(schemas.PRODUCTS))
    merged = deliveries.merge_products(
        warehouse, read_lines(spark, args.file), args.delivery
    )
    merged.groupBy("change_kind").count().show()


@command("count-ratings", WAREHOUSE, *_DELIVERY_OPTIONS, options.TIME_ZONE)
def count_ratings(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the stored statistics from a rating file, without rescanning the history."""
    lines = read_lines(spark, args.file)
    deliveries.count_ratings(
        options.warehouse(spark, args), lines, args.delivery, args.time_zone
    )


@command(
    "add-newcomers",
    WAREHOUSE,
    rating_options,
    options.model_options,
    options.MIN_SIMILARITY,
    options.FROM_VECTORS,
)
def add_newcomers(spark: SparkSession, args: Namespace) -> None:
    """Compute vectors and neighbour lists for users and products missing from the saved model, without retraining."""
    warehouse = options.warehouse(spark, args)
    offline.add_newcomers(
        warehouse, options.ratings(spark, args), options.build_als_settings(args)
    )
    if not args.from_vectors:
        maintenance.add_new_products(
            warehouse,
            offline.saved_model(warehouse, args.rank).products,
            args.min_similarity,
        )


@command("purge-delisted", WAREHOUSE, options.FROM_VECTORS)
def purge_delisted(spark: SparkSession, args: Namespace) -> None:
    """Remove delisted products from the neighbour lists or the product vectors."""
    table = options.neighbors(spark, args)
    products = deliveries.read_current_products(options.warehouse(spark, args))
    if args.from_vectors:
        table.replace(
            table.read().join(
                catalogue.get_listed_product_ids(products), "product_id", "left_semi"
            )
        )
    else:
        table.replace(neighbors.remove_delisted(table.read(), products))


@command("rebuild-cache", WAREHOUSE, rating_options)
def rebuild_cache(spark: SparkSession, args: Namespace) -> None:
    """Write each user's most recent ratings in the storefront cache format."""
    maintenance.rebuild_recent_cache(
        options.warehouse(spark, args), options.ratings(spark, args)
    )


@command(
    "backfill", WAREHOUSE, rating_options, options.rule_options, options.FROM_VECTORS
)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill every user's online recommendations from their rating history to bootstrap the online job."""
    ratings = options.ratings(spark, args)
    product_neighbors = options.neighbors(spark, args).read()
    recommendations = online.backfill(
        ratings, product_neighbors, options.build_online_rule(args)
    )
    options.warehouse(spark, args).table(schemas.BACKFILLED_LISTS).replace(
        recommendations
    )


@command("also-liked", WAREHOUSE, rating_options, options.LIST_LENGTH)
def also_liked(spark: SparkSession, args: Namespace) -> None:
    """Rebuild each product's list of the products most often liked by the same users."""
    also_liked_lists = related.by_shared_fans(
        options.ratings(spark, args), args.list_length
    )
    options.warehouse(spark, args).table(schemas.ALSO_LIKED_LISTS).replace(
        also_liked_lists
    )


@command("catalogue-neighbors", WAREHOUSE, options.LIST_LENGTH)
def catalogue_neighbors(spark: SparkSession, args: Namespace) -> None:
    """Rebuild each product's content-based neighbour list from name and category similarity."""
    warehouse = options.warehouse(spark, args)
    neighbor_lists = related.by_description(
        deliveries.read_current_products(warehouse), args.list_length
    )
    warehouse.table(schemas.CATALOGUE_LISTS).replace(neighbor_lists)


@command("feeds", WAREHOUSE, rating_options, options.LIST_LENGTH)
def build_feeds(spark: SparkSession, args: Namespace) -> None:
    """Pad the online lists with offline recommendations and build display-ready feeds."""
    warehouse = options.warehouse(spark, args)
    source_lists = warehouse.keyed(schemas.ONLINE_LISTS).read(), warehouse.read(
        schemas.OFFLINE_LISTS
    )
    blended = warehouse.store(
        schemas.BLENDED_LISTS, serving.blend_lists(*source_lists, args.list_length)
    )
    feeds = serving.feeds(
        blended,
        deliveries.read_current_products(warehouse),
        options.ratings(spark, args),
    )
    warehouse.table(schemas.FEEDS).replace(feeds)


COMMANDS = (
    load_files,
    rebuild_statistics,
    train,
    tune,
    refresh_all,
    merge_ratings,
    merge_products,
    count_ratings,
    add_newcomers,
    purge_delisted,
    rebuild_cache,
    backfill,
    also_liked,
    catalogue_neighbors,
    build_feeds,
)
