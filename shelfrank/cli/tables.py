"""CLI commands for warehouse table maintenance and document store import and export."""

from argparse import ArgumentParser, Namespace
from functools import partial

from pyspark.sql import SparkSession

from shelfrank import schemas
from shelfrank.cli import options
from shelfrank.cli.options import WAREHOUSE, command, option
from shelfrank.jobs import exchange, rating_index
from shelfrank.session import create_small_df
from shelfrank.sources.documents import COLLECTIONS

_KEYED_TABLES = {
    spec.name: spec
    for spec in vars(schemas).values()
    if isinstance(spec, schemas.TableSpec) and spec.key
}
_STORE_OPTIONS = partial(options.store_options, required=True)


@command(
    "compact",
    WAREHOUSE,
    option(
        "table", "a keyed table that no job is writing", choices=sorted(_KEYED_TABLES)
    ),
)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table into a single folder and list its current and superseded folders."""
    table = options.warehouse(spark, args).keyed(_KEYED_TABLES[args.table])
    table.compact()
    for state, folders in (
        ("current", table.folders()),
        ("superseded", table.superseded_folders()),
    ):
        for folder in folders:
            print(state, folder)


@command(
    "export",
    WAREHOUSE,
    _STORE_OPTIONS,
    option(
        "--collections",
        "the collections to replace, if not all",
        nargs="+",
        choices=COLLECTIONS,
    ),
    option(
        "--verify",
        "read the collections back and compare them with the tables",
        action="store_true",
    ),
)
def export(spark: SparkSession, args: Namespace) -> None:
    """Export warehouse tables to the storefront's collections."""
    warehouse = options.warehouse(spark, args)
    store = options.build_document_store(args)
    exported = exchange.export_collections(warehouse, store, args.collections)
    print("exported:", *exported)
    if args.verify and exported:
        exchange.reconcile(warehouse, store, exported).show(truncate=False)


@command(
    "import",
    WAREHOUSE,
    _STORE_OPTIONS,
    option(
        "--collections",
        "the collections to read",
        nargs="+",
        choices=exchange.IMPORTABLE,
        required=True,
    ),
)
def import_collections(spark: SparkSession, args: Namespace) -> None:
    """Overwrite warehouse tables with the storefront's collections."""
    for name in args.collections:
        exchange.import_collection(
            options.warehouse(spark, args), options.build_document_store(args), name
        )


@command("index-ratings", WAREHOUSE)
def index_ratings(spark: SparkSession, args: Namespace) -> None:
    """Index the stored ratings by product. Subsequent loads and imports keep the index up to date."""
    rating_index.build(options.warehouse(spark, args))


def _add_id_arguments(parser: ArgumentParser) -> None:
    id_group = parser.add_mutually_exclusive_group(required=True)
    id_group.add_argument("--users", type=int, nargs="+", help="the ids of some users")
    id_group.add_argument(
        "--products",
        type=int,
        nargs="+",
        help="the ids of some products; needs index-ratings",
    )


@command(
    "lookup",
    WAREHOUSE,
    _add_id_arguments,
    option("--output", "a new Parquet folder for the ratings", required=True),
)
def look_ratings_up(spark: SparkSession, args: Namespace) -> None:
    """Fetch all stored ratings for the given users or products without a full table scan."""
    key_column, ids = (
        ("user_id", args.users) if args.users else ("product_id", args.products)
    )
    lookup_keys = create_small_df(
        spark, [(id_,) for id_ in ids], f"{key_column} bigint"
    )
    rating_index.ratings_of(options.warehouse(spark, args), lookup_keys).write.parquet(
        args.output
    )


COMMANDS = (compact, export, import_collections, index_ratings, look_ratings_up)
