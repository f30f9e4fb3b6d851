"""Queries that fetch from individual services and parse their responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from cadresync.operators.columns import union_by_name
from cadresync.operators.joins import lookup_join
from cadresync.plans.crawl import crawl, fetch_level
from cadresync.plans.employees import agency_codes
from cadresync.plans.responses import parse_with_inferred_schema, parse_logged_records
from cadresync.queries.crawls import PLACEHOLDER_ENDPOINTS
from cadresync.queries.options import DEFAULTS, Options
from cadresync.schemas import (
    AGENCIES,
    EMPLOYEE_FEED,
    EMPLOYEE_RESPONSES,
    EMPLOYEES,
    OFFICE_RESPONSES,
    TRAINING_RESPONSES,
    UNITS,
)
from cadresync.sources.dataset import Dataset
from cadresync.sources.recorded import RecordedClient
from cadresync.sources.services import (
    EMPLOYEE_SERVICE,
    OFFICE_SERVICE,
    SERVICES,
    TRAINING_SERVICE,
)


def scan_offices_soap(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Fetch the current offices of the units referenced in the employee feed."""
    dataset = Dataset(spark, data_dir)
    return fetch_level(
        dataset.read(EMPLOYEE_FEED),
        RecordedClient(dataset),
        options.run(spark),
        OFFICE_SERVICE,
    )


def scan_employees_rest(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Fetch the current employees of the stored agencies."""
    dataset = Dataset(spark, data_dir)
    return fetch_level(
        agency_codes(dataset.read(AGENCIES)),
        RecordedClient(dataset),
        options.run(spark),
        EMPLOYEE_SERVICE,
    )


def scan_training_rest(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Fetch the current training records of the stored employees, using their stored agency in the request."""
    dataset = Dataset(spark, data_dir)
    return fetch_level(
        _stored_training_keys(dataset),
        RecordedClient(dataset),
        options.run(spark),
        TRAINING_SERVICE,
    )


def build_request_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each stored employee's training history URL; null if the employee number or agency is missing."""
    request = TRAINING_SERVICE.request(PLACEHOLDER_ENDPOINTS[TRAINING_SERVICE.name])
    return _stored_training_keys(Dataset(spark, data_dir)).select(
        "id", request["url"].alias("url")
    )


def join_dependent_crawl(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Return every request made by a full crawl, with its path, attempt and record counts."""
    dataset = Dataset(spark, data_dir)
    crawl_result = crawl(
        dataset.read(UNITS), RecordedClient(dataset), options.run(spark)
    )
    return union_by_name(
        crawl_result.responses[service.name].select(
            lit(service.name).alias("source"),
            *service.key,
            "paths",
            "attempts",
            "record_count",
        )
        for service in SERVICES
    )


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged responses by service and outcome."""
    dataset = Dataset(spark, data_dir)
    responses = union_by_name(
        service.with_outcome(dataset.read(service.log)).withColumn(
            "source", lit(service.name)
        )
        for service in SERVICES
    )
    return responses.groupBy("source", "outcome").agg(count("*").alias("n"))


def parse_soap_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the office records from all logged SOAP responses, including retries."""
    return parse_logged_records(
        Dataset(spark, data_dir).read(OFFICE_RESPONSES), OFFICE_SERVICE
    )


def project_request_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the next crawl level's office codes from the logged SOAP responses, keeping nulls and duplicates."""
    return parse_soap_records(spark, data_dir).select(
        "response_id", *EMPLOYEE_SERVICE.key
    )


def parse_json_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome and record count of each logged training response."""
    responses = TRAINING_SERVICE.with_record_count(
        Dataset(spark, data_dir).read(TRAINING_RESPONSES)
    )
    return responses.select("response_id", "http_status", "outcome", "record_count")


def filter_envelope_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged employee responses whose body reports success, regardless of HTTP status."""
    successful_responses = EMPLOYEE_SERVICE.found(
        Dataset(spark, data_dir).read(EMPLOYEE_RESPONSES)
    )
    return successful_responses.select("response_id", "kode_kantor", "http_status")


def explode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode all logged employee responses, including retries, into one row per record."""
    return parse_logged_records(
        Dataset(spark, data_dir).read(EMPLOYEE_RESPONSES), EMPLOYEE_SERVICE
    )


def scan_records_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the logged employee records with an inferred schema that includes undeclared fields."""
    return parse_with_inferred_schema(
        Dataset(spark, data_dir).read(EMPLOYEE_RESPONSES), EMPLOYEE_SERVICE
    )


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the landed and logged employee records, filling missing columns with null."""
    return union_by_name(
        [Dataset(spark, data_dir).read(EMPLOYEE_FEED), explode_records(spark, data_dir)]
    )


def _stored_training_keys(data: Dataset) -> DataFrame:
    employees, agencies = data.read_all(EMPLOYEES, AGENCIES)
    return lookup_join(
        employees.withColumnRenamed("kode", "nip"),
        agency_codes(agencies),
        ["instansi_id"],
        "left",
    )
