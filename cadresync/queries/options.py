"""Options shared by the built-in queries."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import SparkSession

from cadresync.plans.run import DEFAULT_SOURCE_LABEL, Run
from cadresync.schemas import Table
from cadresync.sources.dataset import Dataset
from cadresync.sources.warehouse import Warehouse
from cadresync.workspace import new_output_path


@dataclass(frozen=True)
class Options:
    """Configuration for a `Run`, with defaults.

    `as_of` defaults to a fixed timestamp so that results are reproducible. If `folder` is not set,
    each call writes to a new directory under the shared checkpoint directory.
    """

    as_of: datetime = datetime(2024, 1, 1)
    source_label: str = DEFAULT_SOURCE_LABEL
    strict: bool = False
    folder: str | None = None

    def run(self, spark: SparkSession) -> Run:
        return Run(
            spark,
            self.folder or new_output_path(spark, "run"),
            self.as_of,
            self.source_label,
            self.strict,
        )


DEFAULTS = Options()


def create_seeded_warehouse(dataset: Dataset, run: Run, *tables: Table) -> Warehouse:
    """Create a warehouse in the run directory, seeded with `tables` from the dataset."""
    return Warehouse(run.spark, f"{run.folder}/warehouse").seed(dataset, tables)
