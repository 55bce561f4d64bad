"""Command-line interface with one subcommand per job."""

import logging
import sys
from argparse import ArgumentParser
from collections.abc import Sequence

from shelfrank.cli import batch, queries, streams, tables
from shelfrank.cli.options import key_and_value
from shelfrank.session import build_session

COMMANDS = (*batch.COMMANDS, *streams.COMMANDS, *tables.COMMANDS, *queries.COMMANDS)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="shelfrank", description="Product recommendations from ratings, on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit has set it"
    )
    parser.add_argument(
        "--conf",
        type=key_and_value,
        action="append",
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )
    parser.add_argument(
        "--log-level",
        choices=("DEBUG", "INFO", "WARNING"),
        default="INFO",
        help="of the jobs' log",
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for command in COMMANDS:
        command.add_to(subparsers)
    return parser
