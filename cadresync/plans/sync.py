"""End-to-end sync jobs: crawl the services once and load the results."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from dataclasses import replace
from enum import Flag, auto
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.types import StringType, StructField

from cadresync.concurrency import run_concurrently
from cadresync.operators.columns import require_columns, union_by_name
from cadresync.operators.merge import ACTION, INSERT, KEEP, UPDATE
from cadresync.plans.crawl import CrawlResult, crawl
from cadresync.plans.employees import ARRIVAL_ORDER, require_valid_service_dates
from cadresync.plans.loads import (
    EMPLOYEE_QUARANTINE,
    map_extra_columns,
    load_attendances,
    load_employees,
    load_participants,
    load_training,
)
from cadresync.plans.responses import FIELD, discover_fields, with_extra_fields
from cadresync.plans.run import Run
from cadresync.schemas import COURSES, EMPLOYEES, PARTICIPANTS, SESSIONS
from cadresync.sources.services import (
    EMPLOYEE_SERVICE,
    SERVICES,
    TRAINING_SERVICE,
    Client,
)
from cadresync.sources.target import Target
from cadresync.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)


class Scope(Flag):
    """The tables that a sync loads. `TRAINING` covers courses and sessions."""

    EMPLOYEES = auto()
    TRAINING = auto()
    PARTICIPANTS = auto()
    ALL = EMPLOYEES | TRAINING | PARTICIPANTS

    @property
    def needs_training(self) -> bool:
        """Whether any table in the scope is derived from training records."""
        return self != Scope.EMPLOYEES


# The target tables of each scope, and the merge actions that each load can apply.
_WRITES = (
    (Scope.EMPLOYEES, EMPLOYEES, (INSERT, UPDATE, KEEP)),
    (Scope.TRAINING, COURSES, (INSERT, KEEP)),
    (Scope.TRAINING, SESSIONS, (INSERT, UPDATE, KEEP)),
    (Scope.PARTICIPANTS, PARTICIPANTS, (INSERT, KEEP)),
)


def sync(
    units: DataFrame,
    client: Client,
    target: Target,
    run: Run,
    scope: Scope = Scope.ALL,
    *,
    further_fields: Sequence[str] | None = None,
    commit_every: int | None = None,
    ask_again: Collection[str] = (),
) -> CrawlResult:
    """Crawl from `units` to the depth that `scope` requires, and `load` the results.

    An interrupted crawl loads nothing. Restarting it in the same run folder resumes it.

    Employee fields outside the declared schema are stored as is: all those in the landed bodies, or
    only `further_fields` if given. Missing columns are added to a warehouse. A database schema is
    never altered: a missing column raises an error for a requested field and logs a warning for any
    other. A column keeps its values if its field appears in no response body.
    """
    if further_fields and not isinstance(target, Warehouse):
        target_df = target.read(EMPLOYEES)
        require_columns(
            target_df,
            map_extra_columns(further_fields, target_df.schema).values(),
            EMPLOYEES.name,
        )
    services = SERVICES if scope.needs_training else SERVICES[:2]
    crawl_result = crawl(
        units, client, run, services, commit_every=commit_every, ask_again=ask_again
    )
    employees = (
        _employee_records(crawl_result, target, run, further_fields)
        if Scope.EMPLOYEES in scope
        else None
    )
    training = crawl_result.records(TRAINING_SERVICE) if scope.needs_training else None
    load(employees, training, target, run, scope, order=["position"])
    return crawl_result


def load(
    employees: DataFrame | None,
    training: DataFrame | None,
    target: Target,
    run: Run,
    scope: Scope = Scope.ALL,
    *,
    order: Sequence[str] = ARRIVAL_ORDER,
) -> None:
    """Load the tables in `scope` from raw records. Inputs that the scope does not need may be None.

    Tables are written in dependency order, so a new employee's attendance at a new session of a new
    course is linked in the same run. The latest record by `order` is used for each employee.
    """
    independent_loads = []
    if Scope.EMPLOYEES in scope:
        if run.strict:
            require_valid_service_dates(employees)
        independent_loads.append(partial(load_employees, employees, target, run, order))
    if (Scope.TRAINING | Scope.PARTICIPANTS) in scope:
        load_attendances(training, target, run, *independent_loads)
        return
    if Scope.TRAINING in scope:
        independent_loads.append(partial(load_training, training, target, run))
    run_concurrently(run.spark, *independent_loads)
    if Scope.PARTICIPANTS in scope:
        load_participants(training, target, run)


def summarize(
    crawl_result: CrawlResult, target: Target, run: Run, scope: Scope = Scope.ALL
) -> DataFrame:
    """Save and return the count `n` per `stage` and `outcome` of a completed sync, including zeros.

    Requests and records are counted once per crawl path that reaches them. Table rows are counted
    only for a warehouse, because a database does not record each row's merge action.
    """
    paths = col("paths")
    record_count = col("record_count")
    totals = [
        (
            service.name,
            crawl_result.responses[service.name].agg(
                F.sum(paths).alias("requests"),
                F.sum(when(record_count == 0, paths)).alias("empty"),
                F.sum(paths * record_count).alias("records"),
            ),
        )
        for service in crawl_result.services
    ]
    if Scope.EMPLOYEES in scope:
        quarantined = run.quarantine_table(EMPLOYEE_QUARANTINE).read()
        totals.append(
            (EMPLOYEES.name, quarantined.agg(F.sum(paths).alias("quarantined")))
        )
    for table_scope, table, actions in _WRITES:
        if table_scope in scope and isinstance(target, Warehouse):
            counts = (
                count_if(col(ACTION) == action).alias(action) for action in actions
            )
            totals.append((table.name, target.read_with_actions(table).agg(*counts)))
    summary = union_by_name(
        counts.unpivot([], None, "outcome", "n").select(lit(stage).alias("stage"), "*")
        for stage, counts in totals
    )
    return run.save("summary", summary.fillna(0))


def _employee_records(
    crawl_result: CrawlResult, target: Target, run: Run, fields: Sequence[str] | None
) -> DataFrame:
    """Return the crawled employee records, including the undeclared fields that the target can store.

    Adds any missing columns if the target is a warehouse.
    """
    landed = crawl_result.responses[EMPLOYEE_SERVICE.name]
    schema = target.read(EMPLOYEES).schema
    col_names = map_extra_columns(
        discover_fields(landed, EMPLOYEE_SERVICE) if fields is None else fields, schema
    )
    missing = [field for field, name in col_names.items() if name not in schema.names]
    if missing and isinstance(target, Warehouse):
        if run.strict:
            require_valid_service_dates(crawl_result.records(EMPLOYEE_SERVICE))
        target.add_columns(
            EMPLOYEES,
            (
                StructField(col_names[f], StringType(), metadata={FIELD: f})
                for f in missing
            ),
        )
    elif missing:
        _log.warning(
            "%s has no column for these fields, which stay in the landed bodies: %s",
            EMPLOYEES.name,
            missing,
        )
        col_names = {
            field: name for field, name in col_names.items() if name in schema.names
        }
    extended = (
        with_extra_fields(landed, EMPLOYEE_SERVICE, col_names) if col_names else landed
    )
    return replace(crawl_result, responses={EMPLOYEE_SERVICE.name: extended}).records(
        EMPLOYEE_SERVICE
    )
