"""Helpers for declaring CLI commands and their shared options."""

from argparse import (
    ArgumentDefaultsHelpFormatter,
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
)
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfrank import defaults, schemas
from shelfrank.jobs.load import RawFiles
from shelfrank.operators.factorization.training import AlsSettings
from shelfrank.operators.online import OnlineRule
from shelfrank.sources.documents import (
    Connector,
    DocumentStore,
    JsonFolders,
    read_collection,
)
from shelfrank.sources.lookups import Input, as_of_now
from shelfrank.sources.messages import MessageFolder, MessageSource, MessageTopic
from shelfrank.sources.tables import StoredTable, Table, Warehouse

Options = Callable[[ArgumentParser], object]
Action = Callable[[SparkSession, Namespace], None]


@dataclass(frozen=True)
class Command:
    """A CLI subcommand with its options and handler. The handler's docstring is used as the help text."""

    name: str
    options: tuple[Options, ...]
    run: Action

    def add_to(self, subparsers) -> None:
        summary = self.run.__doc__
        parser = subparsers.add_parser(
            self.name,
            help=summary,
            description=summary,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        for add_options in self.options:
            add_options(parser)
        parser.set_defaults(run=self.run)


def command(name: str, *options: Options) -> Callable[[Action], Command]:
    return lambda handler: Command(name, options, handler)


def option(flag: str, description: str, **kwargs) -> Options:
    return lambda parser: parser.add_argument(flag, help=description, **kwargs)


def key_and_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected KEY=VALUE")
    return key, value


WAREHOUSE = option(
    "--warehouse", "the folder in which the jobs keep their tables", required=True
)
CACHE = option(
    "--cache", "a Parquet dump of the cache of recent ratings", required=True
)
TIME_ZONE = option(
    "--time-zone", "the time zone in which months begin", default=defaults.TIME_ZONE
)
LIST_LENGTH = option(
    "--list-length", "entries per list", type=int, default=defaults.LIST_LENGTH
)
RANK = option("--rank", "values per vector", type=int, default=defaults.FACTOR_RANK)
MIN_SIMILARITY = option(
    "--min-similarity",
    "products are similar above this cosine",
    type=float,
    default=defaults.MIN_SIMILARITY,
)
FROM_VECTORS = option(
    "--from-vectors",
    "score online from the saved product vectors, and do without product lists",
    action="store_true",
)

_RATING_COLLECTION = "Rating"


def store_options(parser: ArgumentParser, required: bool = False) -> None:
    store_group = parser.add_mutually_exclusive_group(required=required)
    store_group.add_argument(
        "--documents", help="a folder with one folder of JSON documents per collection"
    )
    store_group.add_argument(
        "--connector",
        help="the Spark data source of the shop front's document store, such as mongodb",
    )
    parser.add_argument(
        "--option",
        type=key_and_value,
        action="append",
        help="a connector option, as KEY=VALUE",
    )


def rating_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--ratings",
        default=schemas.RATINGS.name,
        help=f"{schemas.RATINGS.name} or {schemas.LATEST_RATINGS.name} in the warehouse, "
        f"{_RATING_COLLECTION} in the document store, or the path of a Parquet table",
    )
    store_options(parser)


def file_options(parser: ArgumentParser) -> None:
    for entity in ("product", "rating", "user"):
        parser.add_argument(
            f"--{entity}-file",
            required=True,
            help=f"a text file of {entity}s, or a folder of them",
        )


def model_options(parser: ArgumentParser) -> None:
    RANK(parser)
    parser.add_argument(
        "--reg",
        type=float,
        default=defaults.REGULARISATION,
        help="regularisation per rating",
    )
    parser.add_argument(
        "--iterations",
        type=int,
        default=defaults.ITERATIONS,
        help="passes over users and products",
    )
    parser.add_argument(
        "--seed",
        type=int,
        default=defaults.SEED,
        help="fixes the random start and the split",
    )


def rule_options(parser: ArgumentParser) -> None:
    MIN_SIMILARITY(parser)
    parser.add_argument(
        "--candidate-count",
        type=int,
        default=defaults.CANDIDATE_COUNT,
        help="candidates per rating",
    )
    parser.add_argument(
        "--recent-count",
        type=int,
        default=defaults.RECENT_COUNT,
        help="recent ratings per user",
    )
    parser.add_argument(
        "--good-score",
        type=float,
        default=defaults.GOOD_SCORE,
        help="scores above this are liked",
    )


def source_options(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--messages", help="a folder into which files of messages are dropped"
    )
    source_group.add_argument(
        "--kafka-servers", help="the bootstrap servers of the topic"
    )
    parser.add_argument("--topic", default=defaults.TOPIC, help="the Kafka topic")
    parser.add_argument(
        "--kafka-option",
        type=key_and_value,
        action="append",
        help="a consumer setting, as KEY=VALUE",
    )
    parser.add_argument(
        "--message-format",
        choices=("parquet", "json"),
        default="parquet",
        help="of the files",
    )
    parser.add_argument(
        "--batch-limit",
        type=int,
        help="the most files, or Kafka messages, in one micro-batch",
    )


def warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse)


def build_ratings_input(spark: SparkSession, args: Namespace) -> Input:
    """Return a lazy ratings input that is re-read on each use."""
    for spec in (schemas.RATINGS, schemas.LATEST_RATINGS):
        if args.ratings == spec.name:
            return warehouse(spark, args).open(replace(spec, schema=schemas.RATING))
    if args.ratings == _RATING_COLLECTION and (store := build_document_store(args)):
        return partial(read_collection, spark, store, _RATING_COLLECTION)
    return partial(parquet, spark, args.ratings, schemas.RATING)


def ratings(spark: SparkSession, args: Namespace) -> DataFrame:
    return as_of_now(build_ratings_input(spark, args))


def cache(spark: SparkSession, args: Namespace) -> Input:
    """Return the cache input. Lookups use bucket pruning on ``rebuild-cache`` output and a plain filter otherwise."""
    table = Table(spark, args.cache.rstrip("/"), schemas.RECENT_CACHE)
    return (
        table
        if table.exists()
        else partial(parquet, spark, args.cache, schemas.CACHE_LIST)
    )


def neighbors(spark: SparkSession, args: Namespace) -> StoredTable:
    """Open the neighbour list table, or the product vector table if ``--from-vectors`` is set."""
    return warehouse(spark, args).open(
        schemas.PRODUCT_FACTORS if args.from_vectors else schemas.PRODUCT_LISTS
    )


def parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def build_raw_files(spark: SparkSession, args: Namespace) -> RawFiles:
    return RawFiles.at(spark, args.product_file, args.rating_file, args.user_file)


def build_als_settings(args: Namespace) -> AlsSettings:
    return AlsSettings(args.rank, args.reg, args.iterations, args.seed)


def build_online_rule(args: Namespace) -> OnlineRule:
    return OnlineRule(
        args.candidate_count, args.recent_count, args.min_similarity, args.good_score
    )


def connector(args: Namespace) -> Connector | None:
    return (
        Connector(args.connector, dict(args.option or [])) if args.connector else None
    )


def build_document_store(args: Namespace) -> DocumentStore | None:
    return JsonFolders(args.documents) if args.documents else connector(args)


def message_source(args: Namespace) -> MessageSource:
    if args.messages:
        return MessageFolder(args.messages, args.message_format, args.batch_limit)
    return MessageTopic(
        args.kafka_servers, args.topic, args.batch_limit, dict(args.kafka_option or [])
    )
