"""Named validation rules that split rows into valid and rejected sets."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from cadresync.errors import DataQualityError

REASON = "reason"


def first_failed_rule(failure_conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first failure condition that is true, or null if none is."""
    return coalesce(
        *(when(condition, name) for name, condition in failure_conditions.items())
    )


def split_valid_rejected(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into valid rows (null `reason`, column dropped) and rejected rows (non-null `reason`)."""
    reason = col(REASON)
    return df.filter(reason.isNull()).drop(REASON), df.filter(reason.isNotNull())


def require_no_rejects(rejected_df: DataFrame, error_prefix: str) -> None:
    """Raise `DataQualityError` with a count per `reason` if any rows were rejected."""
    counts = sorted(rejected_df.groupBy(REASON).count().collect())
    if counts:
        raise DataQualityError(
            f"{error_prefix}: " + ", ".join(f"{n} {reason}" for reason, n in counts)
        )
