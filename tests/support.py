"""Test data builders and result comparison helpers. All people and codes are synthetic."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Hashable, Iterable, Mapping
from datetime import date, datetime
from functools import cache
from os.path import commonprefix
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cadresync import schemas
from cadresync.sources.services import EMPLOYEE_SERVICE, SERVICES, TRAINING_SERVICE

AS_OF = datetime(2024, 1, 1)

INPUT_TABLES = (
    schemas.UNITS,
    *(service.log for service in SERVICES),
    schemas.EMPLOYEE_FEED,
    schemas.TRAINING_FEED,
    *schemas.STORED_TABLES,
)


def to_arrow(table: schemas.Table, rows: Iterable[Mapping]) -> pa.Table:
    """Convert rows to an Arrow table with the given table's schema.

    Omitted IDs auto-increment, timestamps and statuses use defaults, and other fields are null.
    """
    defaults = {
        "pulled_at": datetime(2023, 12, 1),
        "fetched_at": datetime(2023, 12, 31),
        "http_status": 200,
    }
    records = [
        {
            **defaults,
            **dict.fromkeys(("id", "seq", "unit_seq", "response_id"), row_number),
            **row,
        }
        for row_number, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(table.schema))


def write_tables(folder: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    assert tables.keys() <= {table.name for table in INPUT_TABLES}
    for table in INPUT_TABLES:
        pq.write_table(
            to_arrow(table, tables.get(table.name, [])),
            folder / f"{table.name}.parquet",
        )
    return str(folder)


def build_soap_envelope(content: str) -> str:
    return f'<?xml version="1.0"?><e:Envelope xmlns:e="urn:test"><e:Body>{content}</e:Body></e:Envelope>'


def build_soap_response(content: str) -> str:
    element = "k:get_list_data_kantorResponse"
    return build_soap_envelope(
        f'<{element} xmlns:k="urn:test:offices">{content}</{element}>'
    )


def build_office_body(*codes: str) -> str:
    return build_soap_response(
        "".join(f"<return><kode_kantor>{code}</kode_kantor></return>" for code in codes)
    )


def build_employee_body(*records: object, code: object = "1") -> str:
    return json.dumps(
        {"status": {"statusCode": code}, EMPLOYEE_SERVICE.list_field: records}
    )


def build_training_body(*records: object, code: object = "1") -> str:
    return json.dumps(
        {"status": {"statusCode": code}, TRAINING_SERVICE.list_field: records}
    )


def build_sample_organisation() -> dict[str, list[dict]]:
    """Build input tables for a single office.

    The office lists an existing employee three times, a new employee with a course, and one with a blank NIP.
    """
    employee_body = build_employee_body(
        {"nip": "001", "nama": "Overwritten"},
        {"nip": "001", "nama": " ", "kode_kantor": "7", "tmt_cpns": "2000-03-01"},
        {"nip": "001", "nama": "Quarantined", "tmt_cpns": "2020-02-30"},
        {"nip": "002", "nama": "O'Neil", "kode_kantor": "007"},
        {"nip": " "},
    )
    attendance = {
        "nip": "002",
        "kursus": "1Audit",
        "tahun": 2020,
        "keterangan": "not passed",
    }
    return {
        "unit_list": [{"kode_unit": "01"}],
        "office_responses": [{"kode_unit": "01", "body": build_office_body("7")}],
        "employee_responses": [{"kode_kantor": "7", "body": employee_body}],
        "training_responses": [
            {"kode_kantor": "7", "nip": "001", "body": build_training_body(code="0")},
            {
                "kode_kantor": "007",
                "nip": "002",
                "body": build_training_body(
                    attendance, attendance | {"kursus": "2Audit"}
                ),
            },
        ],
        "instansi": [{"kode": 7}, {"kode": 7}],
        "pegawai": [
            {"id": 5, "kode": "001", "nama": "Old"},
            {"id": 6, "kode": "left", "nama": "Leaver"},
        ],
    }


def create_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame through Arrow so that evaluating it requires no Python workers."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    texts: Iterable[str | None],
) -> list:
    """Apply a column function to each input string and collect the results."""
    df = create_dataframe(spark, [(text,) for text in texts], "text string")
    return [value for (value,) in df.select(function(df["text"])).collect()]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def to_multiset(rows: DataFrame | pa.Table | Iterable[Iterable]) -> Counter:
    """Convert rows to a multiset of tuples, rounding floats to 12 significant digits."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(tuple(map(_normalise_value, row)) for row in rows)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        connection.read_parquet(f"{folder}/{table.name}.parquet").create_view(
            table.name
        )
    return connection


def read_rows(folder: str, table: schemas.Table) -> list[dict]:
    return pq.read_table(f"{folder}/{table.name}.parquet").to_pylist()


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> set[frozenset]:
    """Find connected components by merging the node sets joined by each edge."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def filled(text: str | None) -> str | None:
    return text if text and not text.isspace() else None


def lowercase_ascii(text: str) -> str:
    return text.encode().lower().decode()


def parse_valid_timestamp(text: str | None) -> datetime | None:
    try:
        timestamp = datetime.fromisoformat(text or "")
    except ValueError:
        return None
    in_range = date(1677, 9, 22) <= timestamp.date() <= date(2262, 4, 11)
    return (
        timestamp
        if in_range and text in (str(timestamp), str(timestamp.date()))
        else None
    )


def is_within_one_edit(a: str, b: str) -> bool:
    prefix_length = len(commonprefix([a, b]))
    a, b = a[prefix_length:], b[prefix_length:]
    return a[1:] == b[1:] or a[1:] == b or a == b[1:]


def trigram_similarity(a: str, b: str) -> float:
    return len(_extract_trigrams(a) & _extract_trigrams(b)) / max(
        1, len(_extract_trigrams(a) | _extract_trigrams(b))
    )


@cache
def _extract_trigrams(text: str) -> frozenset[str]:
    return frozenset(text[start : start + 3] for start in range(len(text) - 2))


def _normalise_value(value: object) -> object:
    if isinstance(value, float):
        return float(f"{value:.12g}")
    return tuple(map(_normalise_value, value)) if isinstance(value, list) else value
