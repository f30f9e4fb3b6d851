"""Jobs that crawl the recorded services and process their logged responses."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from cadresync.errors import UnfinishedCrawlError
from cadresync.functions import outcomes
from cadresync.operators.columns import union_by_name
from cadresync.plans import responses
from cadresync.plans.crawl import crawl
from cadresync.plans.replay import SequentialReplayClient, crawl_until_settled
from cadresync.queries.options import DEFAULTS, Options
from cadresync.schemas import (
    EMPLOYEE_FEED,
    EMPLOYEE_RESPONSES,
    TRAINING_RESPONSES,
    UNITS,
)
from cadresync.sources.dataset import Dataset
from cadresync.sources.recorded import RecordedClient
from cadresync.sources.services import (
    EMPLOYEE_SERVICE,
    SERVICES,
    TRAINING_SERVICE,
    Client,
    Endpoint,
    Service,
)

# Placeholder URLs on the reserved `.invalid` domain, which never resolves.
PLACEHOLDER_ENDPOINTS = {
    service.name: Endpoint(f"https://hr.invalid/{service.name}") for service in SERVICES
}


def crawl_offices(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Fetch the offices of every listed unit from the SOAP service."""
    return _crawl_levels(spark, data_dir, options, 1)


def crawl_employees(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Fetch the employees of every office in the listed units, with their positions in source order."""
    return _crawl_levels(spark, data_dir, options, 2)


def crawl_training(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Fetch the training records of every employee reachable from the listed units."""
    return _crawl_levels(spark, data_dir, options, 3)


def fetch_training_retries(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Return the final outcome of each recorded training history request under the retry policy."""
    client = RecordedClient(Dataset(spark, data_dir))
    landing = options.run(spark).landing(TRAINING_SERVICE, unpack=False)
    landing.fetch(client.keys(TRAINING_SERVICE), client)
    request_log = landing.read().replace(
        outcomes.NO_BODY, outcomes.MALFORMED, "outcome"
    )
    return request_log.selectExpr(
        *TRAINING_SERVICE.key,
        "attempts",
        "response_id",
        "http_status",
        "outcome",
        "record_count AS records",
    )


def resume_training_fetch(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULTS,
    stop_at: datetime = datetime(2023, 12, 31, 12),
) -> DataFrame:
    """Interrupt the training fetch at `stop_at`, resume it, and report which run landed each response."""
    dataset = Dataset(spark, data_dir)
    landing = options.run(spark).landing(TRAINING_SERVICE, unpack=False)
    keys = RecordedClient(dataset).keys(TRAINING_SERVICE)
    landing.fetch(keys, RecordedClient(dataset, stop_at))
    landing.fetch(keys, RecordedClient(dataset))
    return landing.read().selectExpr(
        *TRAINING_SERVICE.key,
        "run",
        "if(settled, response_id, NULL) AS response_id",
        "record_count AS records",
    )


def resume_dependent_crawl(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Interrupt a crawl, rerun it until nothing is left to retry, and report which run completed each record."""
    dataset = Dataset(spark, data_dir)
    run = options.run(spark)
    units = dataset.read(UNITS)
    client = SequentialReplayClient(dataset, run=run)
    with suppress(UnfinishedCrawlError):
        crawl(units, _InterruptingClient(client), run, SERVICES[:2], number=1)
    return crawl_until_settled(units, client).traced_records()


def build_request_urls(
    spark: SparkSession,
    data_dir: str,
    endpoints: Mapping[str, Endpoint] = PLACEHOLDER_ENDPOINTS,
) -> DataFrame:
    """Build the distinct request URLs needed to refresh the landed employee records."""
    return responses.build_refresh_requests(
        Dataset(spark, data_dir).read(EMPLOYEE_FEED), endpoints
    )


def quarantine_responses(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Quarantine every logged not-found, fault or unparseable response of the three services, with its reason."""
    dataset = Dataset(spark, data_dir)
    failed = union_by_name(
        responses.failed_responses(
            service.with_outcome(dataset.read(service.log)), service
        )
        for service in SERVICES
    )
    return options.run(spark).quarantine("responses", failed).drop("body")


def land_training_archive(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Archive all logged training records as JSON Lines partitioned by start year, and read them back."""
    training_responses = Dataset(spark, data_dir).read(TRAINING_RESPONSES)
    return responses.archive_training(
        training_responses, f"{options.run(spark).folder}/archive"
    )


def infer_employee_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which fields the employee service actually returns, and how often."""
    return responses.profile_fields(
        Dataset(spark, data_dir).read(EMPLOYEE_RESPONSES), EMPLOYEE_SERVICE
    )


def union_employee_batches(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Write the employee batches as one table with a merged schema, and return it unpivoted."""
    batches = responses.combine_employee_batches(
        Dataset(spark, data_dir).read(EMPLOYEE_RESPONSES)
    )
    return responses.unpivot_batches(
        options.run(spark).save("employee_batches", batches)
    )


@dataclass(frozen=True)
class _InterruptingClient:
    """A client that simulates an interruption by sending only about half of the employee requests."""

    client: Client

    def fetch(self, service: Service, requests: DataFrame) -> DataFrame:
        requests_to_send = (
            requests.filter(xxhash64(*service.key) < 0)
            if service == EMPLOYEE_SERVICE
            else requests
        )
        return self.client.fetch(service, requests_to_send)


def _crawl_levels(
    spark: SparkSession, data_dir: str, options: Options, levels: int
) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return crawl(
        dataset.read(UNITS),
        RecordedClient(dataset),
        options.run(spark),
        SERVICES[:levels],
    ).records_by_path()
