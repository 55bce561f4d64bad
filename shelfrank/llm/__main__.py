"""CLI for the corpus operators: ``python -m shelfrank.llm <query> --input <folder> --output <folder>``."""

import inspect
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from shelfrank.llm import queries
from shelfrank.session import build_session

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="shelfrank.llm",
        description="Apply one corpus operator, with its production settings, to a folder of tables.",
        epilog="\n".join(
            f"{name}\n    {inspect.getdoc(query)}" for name, query in QUERIES.items()
        ),
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=QUERIES, metavar="query", help="one of the queries below"
    )
    parser.add_argument(
        "--input",
        required=True,
        help="a folder with one <table>.parquet per input table",
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the result, as Parquet"
    )
    args = parser.parse_args(argv)
    QUERIES[args.query](
        build_session(f"shelfrank {args.query}"), args.input
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
