"""Client that calls the live services from the executors."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from cadresync.operators.columns import repartition_evenly
from cadresync.sources import http
from cadresync.sources.services import TRANSIENT_STATUSES, Endpoint, Service


@dataclass(frozen=True)
class LiveClient:
    """A `Client` that calls `endpoints`, keyed by service name.

    A service's entry in `logins` overrides the credentials in `settings`.

    Spark builds the URLs and SOAP envelopes; Python only sends them. Credentials are serialized with
    the task and never appear in a column or query plan. All calls are read-only, so tasks are safe to
    retry after executor loss. Every action on the result calls the services again, so write it out first.
    """

    endpoints: Mapping[str, Endpoint]
    settings: http.HttpSettings = http.HttpSettings()
    logins: Mapping[str, tuple[str, str]] = field(default_factory=dict, repr=False)

    def fetch(self, service: Service, requests: DataFrame) -> DataFrame:
        cloudpickle.register_pickle_by_value(http)
        settings = replace(
            self.settings,
            credentials=self.logins.get(service.name, self.settings.credentials),
        )
        fetcher = http.BatchFetcher(
            settings, service.headers(), service.retries, TRANSIENT_STATUSES
        )
        schema = StructType(
            [*requests.schema, *from_arrow_schema(http.RESPONSE_SCHEMA, True)]
        )
        return (
            repartition_evenly(requests, *service.key, tasks=self.settings.connections)
            .withColumn("request", service.request(self.endpoints[service.name]))
            .mapInArrow(fetcher, schema)
            .withColumn("response_id", xxhash64(*service.key, "fetched_at"))
        )
