"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cadresync.llm.queries import get_reference_sql
from tests.support import create_dataframe

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row",
    "digest",
    "count",
    "line",
    "rate",
    "first",
    "found",
    "size",
    "ids",
    "document",
    "number",
    "a.b`c",
)


def random_words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices("bdgklmnprstaeiouéß", k=rng.randint(3, 9)))
        for _ in range(num_words)
    ]


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_dataframe(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(lit("own").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)),
    )


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"own"}


def read_sample_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def run_reference_sql(folder: str, query_name: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.read_parquet(f"{folder}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(get_reference_sql(query_name)).to_arrow_table()
