"""Client that replays a crawl from recorded responses without calling the services."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import coalesce, col, count_if, lead, lit, row_number, when

from cadresync.functions.dates import timestamp_literal
from cadresync.sources.dataset import Dataset
from cadresync.sources.services import Service, is_transient


@dataclass(frozen=True)
class RecordedClient:
    """A `Client` that joins requests to the response tables of a dataset.

    Each response for a key is one attempt, ordered by `response_id`. With `stop_at`, only requests
    that completed before that time are returned.
    """

    dataset: Dataset
    stop_at: datetime | None = None

    def fetch(self, service: Service, requests: DataFrame) -> DataFrame:
        final_attempts = get_final_attempts(self.tries(service), service)
        # Use a sort-merge join: both sides are unique and already partitioned by the join key. Bodies are
        # far larger than their compressed files suggest, so a broadcast risks running out of memory for no gain.
        fetched = requests.join(final_attempts.hint("merge"), list(service.key), "left")
        if self.stop_at:
            fetched = fetched.filter(
                col("fetched_at") < timestamp_literal(self.stop_at)
            )
        error = when(col("attempts").isNull(), "no recorded response").when(
            col("http_status").isNull(), "connection failed"
        )
        return fetched.withColumns(
            {"error": error, "attempts": coalesce("attempts", lit(0))}
        )

    def tries(self, service: Service) -> DataFrame:
        """Return the recorded attempts that `fetch` replays."""
        return self.dataset.read(service.log)

    def keys(self, service: Service) -> DataFrame:
        """Return the distinct keys that have a recorded response."""
        return self.dataset.read(service.log).select(*service.key).distinct()


def attempts_within_budget(responses: DataFrame, service: Service) -> DataFrame:
    """Return each key's responses up to the retry limit, numbered in the `attempts` column.

    The attempt limit is applied in each task before the shuffle, so even a heavily skewed key
    shuffles only a few rows per task.
    """
    return (
        responses.select(
            *service.key, "response_id", "fetched_at", "http_status", "body"
        )
        .withColumn("attempts", row_number().over(_attempt_window(service)))
        .filter(col("attempts") <= service.retries + 1)
    )


def get_final_attempts(responses: DataFrame, service: Service) -> DataFrame:
    """Return each key's final response under the retry policy, with its `attempts` count."""
    attempts = attempts_within_budget(responses, service)
    window = _attempt_window(service)
    if not service.retries:
        return attempts
    is_terminal = ~is_transient(col("http_status"))
    no_prior_terminal = (
        count_if(is_terminal).over(window.rowsBetween(Window.unboundedPreceding, -1))
        == 0
    )
    is_last = lead("attempts").over(window).isNull()
    return (
        attempts.withColumn("_stop", no_prior_terminal & (is_terminal | is_last))
        .filter("_stop")
        .drop("_stop")
    )


def _attempt_window(service: Service) -> WindowSpec:
    return Window.partitionBy(*service.key).orderBy("response_id")
