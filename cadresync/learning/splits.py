"""Assignment of rows to the train, test and unlabelled splits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"


def assign_split(label: Column, is_holdout: Column) -> Column:
    """Return `unlabelled` if the label is null, otherwise `test` for holdout rows and `train` for the rest."""
    return when(label.isNull(), UNLABELLED).when(is_holdout, TEST).otherwise(TRAIN)
