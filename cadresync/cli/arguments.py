"""Argument parser for the CLI commands and their options."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import datetime
from pathlib import Path

from cadresync.cli import commands
from cadresync.functions import outcomes
from cadresync.plans.run import DEFAULT_SOURCE_LABEL
from cadresync.plans.sync import Scope
from cadresync.queries.catalog import all_queries
from cadresync.sources.database import Database
from cadresync.sources.http import HttpSettings

_WAREHOUSE_HELP = "folder of the stored tables"


def build_parser() -> ArgumentParser:
    """Build the CLI parser. The parsed arguments' `command` attribute is the handler to call with them."""
    parser = ArgumentParser(
        prog="cadresync", description="Synchronise personnel and training records."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable[[Namespace], None]) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    sync = add_command("sync", commands.sync_services)
    sync.add_argument(
        "data",
        metavar="DATA",
        nargs="?",
        help="folder with the unit list and recorded responses",
    )
    sync.add_argument(
        "--units",
        nargs="+",
        metavar="CODE",
        help="unit codes to crawl instead of DATA's list",
    )
    sync.add_argument(
        "--further-fields",
        nargs="*",
        metavar="FIELD",
        help="undeclared fields to store (default: all)",
    )
    sync.add_argument(
        "--ask-again",
        nargs="+",
        default=[],
        choices=[
            outcomes.NOT_FOUND,
            outcomes.FAULT,
            outcomes.MALFORMED,
            outcomes.NO_BODY,
        ],
        help="when resuming, repeat the requests with these outcomes too",
    )
    _add_load_options(sync)
    _add_live_options(sync)

    load = add_command("load", commands.load_feeds)
    load.add_argument(
        "data", metavar="DATA", help="folder with the employee and training feeds"
    )
    _add_load_options(load)

    backfill = add_command("backfill", commands.backfill)
    backfill.add_argument("data", metavar="DATA", help="folder with the employee feed")
    backfill.add_argument("--warehouse", required=True, help=_WAREHOUSE_HELP)
    _add_run_options(backfill)

    stream = add_command("stream", commands.stream)
    stream.add_argument("load", choices=["employees", "training"])
    stream.add_argument(
        "inbox",
        metavar="INBOX",
        help="folder of employee feed or training response files",
    )
    stream.add_argument("--warehouse", required=True, help=_WAREHOUSE_HELP)
    stream.add_argument(
        "--checkpoint",
        required=True,
        help="folder in which the stream remembers its progress",
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '5 minutes' (default: catch up and stop)",
    )
    _add_run_options(stream)

    add_command("compact", commands.compact).add_argument(
        "warehouse", metavar="WAREHOUSE", help=_WAREHOUSE_HELP
    )
    add_command("list", commands.list_queries)

    query = add_command("run", commands.query)
    query.add_argument("query", choices=all_queries(), metavar="QUERY")
    query.add_argument(
        "data", metavar="DATA", help="folder of NAME.parquet tables, or a warehouse"
    )
    query.add_argument(
        "--output",
        help="new folder for the result as Parquet (default: print the first rows)",
    )
    _add_run_options(query)
    return parser


def _add_run_options(parser: ArgumentParser) -> None:
    run = parser.add_argument_group("run")
    run.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        metavar="TIME",
        help="the run time (default: now)",
    )
    run.add_argument(
        "--run-folder",
        help="for responses, quarantine and reports; give it again to resume a run",
    )
    run.add_argument(
        "--source-label",
        default=DEFAULT_SOURCE_LABEL,
        help="marks the courses that are inserted",
    )
    run.add_argument(
        "--strict",
        action="store_true",
        help="fail on failed requests and unreadable service dates",
    )


def _add_load_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--only",
        nargs="+",
        choices=[scope.name.lower() for scope in Scope],
        help="default: all",
    )
    target = parser.add_mutually_exclusive_group(required=True)
    target.add_argument(
        "--warehouse", help=f"{_WAREHOUSE_HELP}; missing ones start as copies from DATA"
    )
    target.add_argument(
        "--jdbc-url",
        help="database of the stored tables; login from CADRESYNC_DB_USER/_PASSWORD",
    )
    parser.add_argument(
        "--db-connections",
        type=int,
        default=Database.connections,
        help="tasks per read or write",
    )
    _add_run_options(parser)


def _add_live_options(parser: ArgumentParser) -> None:
    credentials_help = "Logins come from CADRESYNC_{OFFICES,EMPLOYEES,TRAINING}_USER/_PASSWORD, or else CADRESYNC_API_*."
    live = parser.add_argument_group("live services", credentials_help)
    live.add_argument(
        "--endpoints", type=Path, help="JSON file with each service's url"
    )
    live.add_argument(
        "--rate",
        type=float,
        default=HttpSettings.requests_per_second,
        help="requests per second",
    )
    live.add_argument(
        "--connections",
        type=int,
        default=HttpSettings.connections,
        help="requests under way at once",
    )
    live.add_argument(
        "--stop-at",
        type=datetime.fromisoformat,
        metavar="TIME",
        help="start no request after this",
    )
    live.add_argument(
        "--commit-every",
        type=int,
        metavar="N",
        help="land responses in portions of about N",
    )
