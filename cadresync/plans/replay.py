"""Replay a crawl one run at a time, simulating reruns that retry the failed requests."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or

from cadresync.operators.columns import union_by_name
from cadresync.operators.joins import lookup_join
from cadresync.plans.crawl import CrawlResult, crawl
from cadresync.plans.run import Run
from cadresync.sources.recorded import RecordedClient
from cadresync.sources.services import Service
from cadresync.sources.versioned import Version
from cadresync.workspace import ScratchSpace


@dataclass(frozen=True)
class SequentialReplayClient(RecordedClient):
    """A replay client that skips the attempts `run` has already landed when a request is repeated.

    `unused` maps each service name to its remaining attempts and the landing table version at which
    they were computed.
    """

    run: Run = field(kw_only=True)
    unused: Mapping[str, tuple[DataFrame, Version]] = field(
        default_factory=dict, kw_only=True
    )

    def tries(self, service: Service) -> DataFrame:
        attempts, since_version = self.unused.get(service.name) or (
            super().tries(service),
            Version(),
        )
        landing = self.run.landing(service)
        if landing.version() == since_version:
            return attempts
        consumed = (
            landing.history(since_version)
            .groupBy(*service.key)
            .agg(F.max("response_id"), bool_or("settled"))
        )
        joined = lookup_join(
            attempts,
            consumed.toDF(*service.key, "_used", "_settled"),
            service.key,
            "left",
        )
        return joined.filter(
            "_used IS NULL OR (response_id > _used AND NOT _settled)"
        ).drop("_used", "_settled")

    def without_used_tries(
        self, services: Sequence[Service], scratch: ScratchSpace
    ) -> SequentialReplayClient:
        """Return a copy of this client with its remaining attempts materialized, to avoid rereading the logs."""
        remaining_attempts = {
            service.name: (
                scratch.keep(self.tries(service)),
                self.run.landing(service).version(),
            )
            for service in services
        }
        return replace(self, unused=remaining_attempts)


def crawl_until_settled(
    units: DataFrame, client: SequentialReplayClient
) -> CrawlResult:
    """Rerun the crawl until no failed request has attempts left. An interrupted first crawl is resumed."""
    run, run_number = client.run, 1
    with ScratchSpace(run.spark) as scratch:
        while True:
            crawl_result = crawl(units, client, run, number=run_number)
            client = client.without_used_tries(crawl_result.services, scratch)
            retriable = (
                lookup_join(
                    client.tries(service),
                    run.landing(service).failed_in(run_number),
                    service.key,
                    "semi",
                )
                for service in crawl_result.services
            )
            if union_by_name(retriable).isEmpty():
                return crawl_result
            run_number += 1
