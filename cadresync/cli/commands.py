"""CLI command handlers. Each takes the parsed arguments, and its docstring is used as the help text."""

from __future__ import annotations

import json
import logging
import os
from argparse import Namespace
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession

from cadresync.errors import CadresyncError
from cadresync.plans.backfill import backfill_employees
from cadresync.plans.run import Run
from cadresync.plans.sync import Scope, load, summarize, sync
from cadresync.queries.catalog import all_queries, run_query
from cadresync.queries.options import Options
from cadresync.schemas import (
    EMPLOYEE_FEED,
    STORED_TABLES,
    TRAINING_FEED,
    TRAINING_RESPONSES,
    UNITS,
)
from cadresync.session import build_session
from cadresync.sources.database import Database
from cadresync.sources.dataset import Dataset
from cadresync.sources.http import HttpSettings
from cadresync.sources.live import LiveClient
from cadresync.sources.recorded import RecordedClient
from cadresync.sources.services import Client, Endpoint
from cadresync.sources.target import Target
from cadresync.sources.warehouse import Warehouse
from cadresync.streaming.inbox import read_inbox
from cadresync.streaming.loads import employee_upsert, training_insert

_log = logging.getLogger(__name__)


def sync_services(args: Namespace) -> None:
    """Crawl the services and load the tables."""
    if not args.data and not (args.units and args.endpoints):
        raise CadresyncError("without DATA, give both --units and --endpoints")
    spark = build_session()
    run = _create_run(args, spark)
    scope = _parse_scope(args)
    target = _create_target(args, run)
    crawl_result = sync(
        _read_units(args, spark),
        _create_client(args, spark),
        target,
        run,
        scope,
        further_fields=args.further_fields,
        commit_every=args.commit_every,
        ask_again=args.ask_again,
    )
    for stage, outcome, count in sorted(
        summarize(crawl_result, target, run, scope).collect()
    ):
        print(f"{stage:16}{outcome:12}{count:12}")


def load_feeds(args: Namespace) -> None:
    """Load records that are already landed."""
    spark = build_session()
    dataset = Dataset(spark, args.data)
    run = _create_run(args, spark)
    scope = _parse_scope(args)
    employees = dataset.read(EMPLOYEE_FEED) if Scope.EMPLOYEES in scope else None
    training = dataset.read(TRAINING_FEED) if scope.needs_training else None
    load(employees, training, _create_target(args, run), run, scope)


def backfill(args: Namespace) -> None:
    """Apply the missed employee pulls, each as of its own day."""
    spark = build_session()
    dataset = Dataset(spark, args.data)
    warehouse = Warehouse(spark, args.warehouse).seed(dataset)
    for pull_date in backfill_employees(
        dataset.read(EMPLOYEE_FEED), warehouse, _create_run(args, spark)
    ):
        print(f"applied the pull of {pull_date}")


def stream(args: Namespace) -> None:
    """Load the files that arrive in a folder."""
    spark = build_session()
    warehouse = Warehouse(spark, args.warehouse)
    run = _create_run(args, spark, default_folder=f"{args.checkpoint}/run")
    if args.load == "employees":
        clock = None if args.as_of else datetime.now
        job = employee_upsert(
            read_inbox(spark, args.inbox, EMPLOYEE_FEED), warehouse, run, clock
        )
    else:
        job = training_insert(
            read_inbox(spark, args.inbox, TRAINING_RESPONSES), warehouse, run
        )
    if args.every:
        job.start(args.checkpoint, processingTime=args.every).awaitTermination()
    else:
        job.drain(args.checkpoint)


def compact(args: Namespace) -> None:
    """Merge a warehouse's small files, and print the folders that only older versions need."""
    warehouse = Warehouse(build_session(), args.warehouse)
    for table in STORED_TABLES:
        warehouse.compact(table)
        for folder in warehouse.versions(table).unused_folders():
            print(folder)


def list_queries(_: Namespace) -> None:
    """List the ready-made queries."""
    for name, query_fn in all_queries().items():
        print(f"{name:32}{query_fn.__doc__.splitlines()[0]}")


def query(args: Namespace) -> None:
    """Run a ready-made query on a folder of tables."""
    result = run_query(args.query, build_session(), args.data, _build_options(args))
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _build_options(args: Namespace, default_folder: str | None = None) -> Options:
    return Options(
        args.as_of or datetime.now(),
        args.source_label,
        args.strict,
        args.run_folder or default_folder,
    )


def _create_run(
    args: Namespace, spark: SparkSession, default_folder: str | None = None
) -> Run:
    run = _build_options(args, default_folder).run(spark)
    _log.info("run folder: %s", run.folder)
    return run


def _parse_scope(args: Namespace) -> Scope:
    return (
        reduce(or_, (Scope[name.upper()] for name in args.only))
        if args.only
        else Scope.ALL
    )


def _read_units(args: Namespace, spark: SparkSession) -> DataFrame:
    if args.units:
        return spark.createDataFrame(list(enumerate(args.units)), UNITS.schema)
    return Dataset(spark, args.data).read(UNITS)


def _create_target(args: Namespace, run: Run) -> Target:
    if args.jdbc_url:
        credentials = dict(
            zip(("user", "password"), _get_credentials("CADRESYNC_DB") or ())
        )
        on_reject = None if run.strict else run.quarantine_refused
        return Database(
            run.spark, args.jdbc_url, credentials, args.db_connections, on_reject
        )
    warehouse = Warehouse(run.spark, args.warehouse)
    return warehouse.seed(Dataset(run.spark, args.data)) if args.data else warehouse


def _create_client(args: Namespace, spark: SparkSession) -> Client:
    if not args.endpoints:
        return RecordedClient(Dataset(spark, args.data), args.stop_at)
    endpoints = {
        name: Endpoint(**fields)
        for name, fields in json.loads(args.endpoints.read_text()).items()
    }
    settings = HttpSettings(
        _get_credentials("CADRESYNC_API"),
        args.rate,
        args.connections,
        stop_at=args.stop_at,
    )
    credentials = {
        name: auth
        for name in endpoints
        if (auth := _get_credentials(f"CADRESYNC_{name.upper()}"))
    }
    return LiveClient(endpoints, settings, credentials)


def _get_credentials(prefix: str) -> tuple[str, str] | None:
    user = os.environ.get(f"{prefix}_USER")
    return (user, os.environ.get(f"{prefix}_PASSWORD", "")) if user else None
