"""Request formats, retry limits and response parsing for the three web services."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    inline,
    lit,
    posexplode,
    struct,
    transform,
    when,
)
from pyspark.sql.types import MapType, StructType

from cadresync import schemas
from cadresync.functions import outcomes
from cadresync.functions.rest import (
    json_entries,
    json_outcome,
    parse_regular_json_response,
    request_url,
)
from cadresync.functions.soap import soap_outcome, soap_records, soap_request
from cadresync.operators.columns import with_expensive_column

# Retryable HTTP statuses. Connection failures are also retryable.
THROTTLED_STATUS = 429
TRANSIENT_STATUSES = (429, 500, 502, 503, 504)


@dataclass(frozen=True)
class Endpoint:
    """A service's URL and, for SOAP services, the namespace of its operations."""

    url: str
    namespace: str = ""


@dataclass(frozen=True, kw_only=True)
class Service(ABC):
    """A service that returns a list of records for a key. `log` is its response table."""

    name: str
    log: schemas.Table
    record: StructType
    retries: int = 0

    @property
    def key(self) -> tuple[str, ...]:
        return self.log.key

    @abstractmethod
    def request(self, endpoint: Endpoint) -> Column:
        """Build the request `url` and `payload` for a row's key. Requests with a payload use POST."""

    @abstractmethod
    def headers(self) -> dict[str, str]:
        """Return the HTTP headers sent with every request."""

    @abstractmethod
    def outcome(self, body: Column) -> Column:
        """Classify a response's outcome from its body alone."""

    @abstractmethod
    def records(self, body: Column) -> Column:
        """Parse the array of records from a body whose outcome is `found`."""

    def answer(self, body: Column) -> Column:
        """Parse any body into a struct of `outcome` and `records`. Records are null unless the outcome is `found`."""

        def build_result(outcome: Column) -> Column:
            records = when(outcome == outcomes.FOUND, self.records(body))
            return struct(outcome.alias("outcome"), records.alias("records"))

        # Bind the outcome through `transform` so it is evaluated once despite being used twice.
        return transform(array(self.outcome(body)), build_result)[0]

    def with_outcome(self, responses: DataFrame) -> DataFrame:
        """Add each response's `outcome`."""
        return with_expensive_column(responses, "outcome", self.outcome(col("body")))

    def with_records(self, responses: DataFrame) -> DataFrame:
        """Add each response's `outcome`, `records` and `record_count`."""
        parsed = responses.select("*", inline(array(self.answer(col("body")))))
        return parsed.withColumn(
            "record_count", coalesce(array_size("records"), lit(0)).cast("long")
        )

    def with_record_count(self, responses: DataFrame) -> DataFrame:
        """Add each response's `outcome` and `record_count`."""
        return self.with_records(responses).drop("records")

    def found(self, responses: DataFrame) -> DataFrame:
        """Return the responses that contain data, regardless of HTTP status."""
        return self.with_outcome(responses).filter(col("outcome") == outcomes.FOUND)


@dataclass(frozen=True, kw_only=True)
class SoapService(Service):
    """A service whose key columns are the arguments of one SOAP `operation`."""

    operation: str

    def request(self, endpoint: Endpoint) -> Column:
        payload = soap_request(
            self.operation, endpoint.namespace, {key: col(key) for key in self.key}
        )
        return struct(lit(endpoint.url).alias("url"), payload.alias("payload"))

    def headers(self) -> dict[str, str]:
        return {"Content-Type": "text/xml; charset=utf-8", "SOAPAction": '""'}

    def outcome(self, body: Column) -> Column:
        return soap_outcome(body)

    def records(self, body: Column) -> Column:
        return soap_records(body, self.operation, self.record)


@dataclass(frozen=True, kw_only=True)
class RestService(Service):
    """A service that returns records in the JSON array `list_field`. A `MapType` as `record` reads all fields."""

    record: StructType | MapType
    list_field: str

    def with_fields(self, *names: str) -> RestService:
        """Return a copy of this service that parses only the named record fields, as strings."""
        return replace(self, record=schemas.record_type(*names))

    def request(self, endpoint: Endpoint) -> Column:
        url = request_url(endpoint.url, {key: col(key) for key in self.key})
        return struct(url.alias("url"), lit(None).cast("string").alias("payload"))

    def headers(self) -> dict[str, str]:
        return {"Content-Type": "application/json; charset=utf-8"}

    def outcome(self, body: Column) -> Column:
        return json_outcome(body)

    def records(self, body: Column) -> Column:
        return json_entries(body, self.list_field, self.record)

    def answer(self, body: Column) -> Column:
        return coalesce(
            parse_regular_json_response(body, self.list_field, self.record),
            super().answer(body),
        )

    def with_record_count(self, responses: DataFrame) -> DataFrame:
        # With an empty record schema, the parser skips the contents of each entry.
        return self.with_fields().with_records(responses).drop("records")


# Service definitions: operation names, list fields and retry limits.
OFFICE_SERVICE = SoapService(
    name="offices",
    log=schemas.OFFICE_RESPONSES,
    record=schemas.record_type(*schemas.OFFICE_FIELDS),
    operation="get_list_data_kantor",
)
EMPLOYEE_SERVICE = RestService(
    name="employees",
    log=schemas.EMPLOYEE_RESPONSES,
    record=schemas.record_type(*schemas.EMPLOYEE_FIELDS),
    list_field="dataPegawaiPerKantor",
)
TRAINING_SERVICE = RestService(
    name="training",
    log=schemas.TRAINING_RESPONSES,
    record=schemas.record_type(*schemas.TRAINING_FIELDS),
    list_field="diklatPerPegawaiPerKantor",
    retries=3,
)

# In crawl order: each service's records provide the request keys for the next.
SERVICES = (OFFICE_SERVICE, EMPLOYEE_SERVICE, TRAINING_SERVICE)


class Client(Protocol):
    """Interface for fetching service responses."""

    def fetch(self, service: Service, requests: DataFrame) -> DataFrame:
        """Send one request per row, with retries. Keys must be unique and non-null.

        Returns the rows with the number of `attempts` and the last attempt's `response_id`,
        `fetched_at`, `http_status`, `body` and `error`. A client with a deadline omits the rows
        that it did not finish in time.
        """


def is_transient(http_status: Column) -> Column:
    """Return true for connection failures and retryable HTTP statuses."""
    return http_status.isNull() | http_status.isin(*TRANSIENT_STATUSES)


def unnest_records(
    responses: DataFrame, position_col: str, *columns: str | Column
) -> DataFrame:
    """Explode `records` into one row per record, with `columns`, a zero-based `position_col` and its fields."""
    exploded = responses.select(
        *columns, posexplode("records").alias(position_col, "_record")
    )
    return exploded.select("*", "_record.*").drop("_record")
