"""CLI command for running a named query."""

import inspect
import textwrap
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter

from pyspark.sql import SparkSession

from shelfrank.cli.options import command, option
from shelfrank.plans.registry import get_named_queries


def _add_query_name_argument(parser: ArgumentParser) -> None:
    queries = get_named_queries()
    parser.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    descriptions = {
        name: inspect.getdoc(query).replace("\n\n", "\n")
        for name, query in queries.items()
    }
    parser.epilog = "\n\n".join(
        f"{name}\n{textwrap.indent(text, '    ')}"
        for name, text in descriptions.items()
    )
    parser.formatter_class = RawDescriptionHelpFormatter


@command(
    "query",
    _add_query_name_argument,
    option(
        "--input", "a folder with one <table>.parquet per input table", required=True
    ),
    option(
        "--output",
        "a new folder for the result as Parquet; without it the first rows are printed",
    ),
)
def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named report, audit or trial run on a folder of input tables."""
    result = get_named_queries()[args.name](spark, args.input)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


COMMANDS = (run_query,)
