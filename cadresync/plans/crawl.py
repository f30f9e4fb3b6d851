"""Hierarchical crawl that fetches offices per unit, employees per office and training per employee."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_append, col, greatest, lit

from cadresync.concurrency import run_concurrently
from cadresync.errors import UnfinishedCrawlError
from cadresync.functions import outcomes
from cadresync.operators.columns import union_by_name
from cadresync.operators.joins import lookup_join
from cadresync.operators.rules import REASON, require_no_rejects
from cadresync.plans.responses import failed_responses
from cadresync.plans.run import Run
from cadresync.sources.landing import LandingTable
from cadresync.sources.services import SERVICES, Client, Service, unnest_records
from cadresync.workspace import materialize

# Column holding a record's position within its response, for each crawl level.
POSITION_COLUMNS = {
    "offices": "office_pos",
    "employees": "employee_pos",
    "training": "record_pos",
}


@dataclass(frozen=True)
class CrawlResult:
    """The landed responses of a crawl starting from `units`, keyed by service name.

    A key can be reached through multiple paths: a unit may be listed twice, or two units may list the
    same office. Each key is requested once, and its response stores the number of `paths` to it and the
    `position` of the last one in source order. The loads need nothing more, so duplicates do not
    fan out from level to level.

    `landed` holds the responses as stored in the run folder, before a resumed crawl joins them to their current paths.
    """

    units: DataFrame
    services: Sequence[Service]
    responses: dict[str, DataFrame]
    landed: dict[str, DataFrame]

    def records(self, service: Service) -> DataFrame:
        """Return each fetched record once, with its `paths` count and last `position` in source order."""
        return _explode_with_position(self.responses[service.name])

    def records_by_path(self) -> DataFrame:
        """Return the last level's records, once per path, with `unit_seq` and their position at each level."""
        return self.traced_records().drop("response_id", "run")

    def traced_records(self) -> DataFrame:
        """Return `records_by_path` with lineage: the `response_id` and the latest `run` that landed part of the path."""
        df = self.units.withColumn("run", lit(0))
        path_columns = ["unit_seq"]
        for service in self.services:
            responses = self.landed[service.name].filter("record_count > 0")
            responses = responses.selectExpr(
                *service.key, "records", "response_id", "run AS landed_in"
            )
            joined_df = lookup_join(
                df.select(*path_columns, "run", *service.key), responses, service.key
            )
            latest_run = greatest("run", "landed_in").alias("run")
            df = unnest_records(
                joined_df,
                POSITION_COLUMNS[service.name],
                "response_id",
                latest_run,
                *path_columns,
            )
            path_columns.append(POSITION_COLUMNS[service.name])
        return df.select(
            *path_columns, *self.services[-1].record.names, "response_id", "run"
        )

    def failures(self) -> DataFrame:
        """Return the not-found and failed requests from all levels, each with its `reason`."""
        return union_by_name(
            failed_responses(self.responses[service.name], service, "attempts", "error")
            for service in self.services
        )


def crawl(
    units: DataFrame,
    client: Client,
    run: Run,
    services: Sequence[Service] = SERVICES,
    *,
    commit_every: int | None = None,
    ask_again: Collection[str] = (),
    number: int | None = None,
) -> CrawlResult:
    """Crawl `services` in order, starting from `units` (`unit_seq`, `kode_unit`) and landing each level once.

    Null keys are skipped. Not-found and failed requests go to the run's quarantine. A run restarted
    with the same units requests only the missing keys and retries those whose outcome is in
    `ask_again`. Crawls within a folder are numbered from 1; pass the latest `number` to resume that crawl.

    If the client stops early, unrequested keys are saved to the `pending` table and `UnfinishedCrawlError`
    is raised. A later record may supersede an earlier one, so a partial crawl must not be loaded.
    """
    responses = {}
    landed = {}
    pending_dfs = []
    path_deltas = []
    parent_df = units.select(
        "kode_unit",
        lit(1).cast("long").alias("paths"),
        array("unit_seq").alias("position"),
    )
    for service in services:
        parent_df = parent_df.dropna(subset=service.key)
        requests = parent_df.groupBy(*service.key).agg(
            F.sum("paths").alias("paths"), F.max("position").alias("position")
        )
        landing = run.landing(service)
        landing.reopen(ask_again)
        start_version = landing.version()
        to_fetch_df, response_df = _fetch_responses(
            requests, client, landing, commit_every=commit_every, run=number
        )
        responses[service.name], landed[service.name] = response_df, landing.read()
        fetched_df = landing.history(since=start_version)
        # Subtracting fetched path counts from those that needed fetching detects pending keys without a join.
        # The first fetch covers every request, so sum the parent rows' paths without regrouping them.
        path_deltas += [
            (to_fetch_df if start_version.number else parent_df).select("paths"),
            fetched_df.selectExpr("-paths AS paths"),
        ]
        pending_df = to_fetch_df.join(fetched_df, list(service.key), "anti")
        pending_dfs.append(
            pending_df.select(lit(service.name).alias("source"), *service.key)
        )
        parent_df = _explode_with_position(response_df)

    result = CrawlResult(units, services, responses, landed)
    failures, (pending_path_count,) = run_concurrently(
        run.spark,
        lambda: run.quarantine("requests", result.failures()),
        union_by_name(path_deltas).agg(F.sum("paths")).first,
    )
    if pending_path_count:
        if pending_key_count := run.save("pending", union_by_name(pending_dfs)).count():
            raise UnfinishedCrawlError(
                f"stopped with {pending_key_count} keys pending; resume with the run folder {run.folder}"
            )
    elif run.table("pending").exists():
        run.save("pending", union_by_name(pending_dfs).limit(0))
    if run.strict:
        require_no_rejects(
            failures.filter(col(REASON) != outcomes.NOT_FOUND), "requests failed"
        )
    return result


def fetch_level(
    keys: DataFrame, client: Client, run: Run, service: Service
) -> DataFrame:
    """Fetch one service's records for the distinct keys, with each request key column as `asked_NAME`."""
    landing = run.landing(service)
    landing.fetch(keys.select(*service.key).dropna().distinct(), client)
    request_key_columns = (col(name).alias(f"asked_{name}") for name in service.key)
    return unnest_records(landing.read(), "record_pos", *request_key_columns)


def _fetch_responses(
    requests: DataFrame, client: Client, landing: LandingTable, **options: int | None
) -> tuple[DataFrame, DataFrame]:
    """Fetch outstanding requests. Return them and every request's landed response with its `paths` and `position`."""
    if not landing.exists():
        to_fetch_df = landing.fetch(requests, client, **options)
        return to_fetch_df, landing.read()
    # Retrying a request that failed in an earlier run may add new paths to an already landed key.
    requests = materialize(requests)
    to_fetch_df = landing.fetch(requests, client, keep=materialize, **options)
    return to_fetch_df, lookup_join(
        landing.read().drop("paths", "position"), requests, landing.service.key
    )


def _explode_with_position(responses: DataFrame) -> DataFrame:
    records = unnest_records(responses, "_place", "paths", "position")
    return records.withColumn(
        "position", array_append("position", col("_place").cast("long"))
    ).drop("_place")
