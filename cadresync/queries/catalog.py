"""Look up and run the predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cadresync.queries import (
    audits,
    crawls,
    loads,
    matching,
    models,
    reports,
    streams,
    syncs,
    transforms,
)
from cadresync.queries.options import Options
from cadresync.queries.steps import cleaning, fetching, resolving, writing

_JOBS = (syncs, crawls, transforms, loads, streams, audits, reports, matching, models)
_STEPS = (fetching, cleaning, resolving, writing)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules by name, in module and then definition order."""
    return {
        name: value
        for module in (*_JOBS, *_STEPS)
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }


def run_query(
    name: str, spark: SparkSession, data_dir: str, options: Options
) -> DataFrame:
    """Run the named query, passing `options` if it accepts them."""
    query = all_queries()[name]
    takes_options = "options" in inspect.signature(query).parameters
    return query(spark, data_dir, options) if takes_options else query(spark, data_dir)
