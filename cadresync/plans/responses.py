"""Process logged responses: identify failures, parse records and discover their fields."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    inline,
    lit,
    map_keys,
    posexplode,
    schema_of_variant,
    struct,
    year,
    zip_with,
)
from pyspark.sql.types import DataType, MapType, StringType, VariantType

from cadresync.functions import outcomes
from cadresync.functions.dates import parse_timestamp
from cadresync.functions.text import blank_to_null
from cadresync.operators.columns import (
    column_names,
    missing_to_null,
    quoted,
    union_by_name,
)
from cadresync.operators.rules import REASON
from cadresync.schemas import POSTING_FIELDS
from cadresync.sources.json_lines import append_new_lines, read_json_lines
from cadresync.sources.services import (
    EMPLOYEE_SERVICE,
    TRAINING_SERVICE,
    Endpoint,
    RestService,
    Service,
    unnest_records,
)
from cadresync.workspace import materialize

# Column metadata key that stores the exact name of the source field.
FIELD = "field"


def failed_responses(
    classified: DataFrame, service: Service, *detail_cols: str
) -> DataFrame:
    """Return the responses that contain no data, with their bodies, in a schema common to all services."""
    return classified.filter(col("outcome") != outcomes.FOUND).select(
        lit(service.name).alias("source"),
        "response_id",
        concat_ws("/", *service.key).alias("request_key"),
        "http_status",
        col("outcome").alias(REASON),
        *detail_cols,
        "body",
    )


def build_refresh_requests(
    employee_records: DataFrame, endpoints: Mapping[str, Endpoint]
) -> DataFrame:
    """Return each distinct `url` needed to refresh the records, with its `service` and `records` count."""
    keys = missing_to_null(employee_records.select(*TRAINING_SERVICE.key))
    return union_by_name(
        keys.dropna(subset=service.key)
        .groupBy(*service.key)
        .agg(count("*").alias("records"))
        .select(
            service.request(endpoints[service.name])["url"].alias("url"),
            lit(service.name).alias("service"),
            "records",
        )
        for service in (EMPLOYEE_SERVICE, TRAINING_SERVICE)
    )


def parse_logged_records(responses: DataFrame, service: Service) -> DataFrame:
    """Parse the responses that contain data into one row per record, with `response_id` and `record_pos`."""
    return unnest_records(service.with_records(responses), "record_pos", "response_id")


def discover_fields(responses: DataFrame, service: RestService) -> list[str]:
    """Return the names of all fields in the response records, including those outside the declared schema."""
    return _field_names(_records_as_maps(responses, service, StringType()))


def parse_with_inferred_schema(responses: DataFrame, service: RestService) -> DataFrame:
    """Parse records like `parse_logged_records`, with a column for each field that `discover_fields` finds."""
    records = _records_as_maps(responses, service, StringType())
    field_to_column = column_names(_field_names(records), ["response_id", "record_pos"])
    columns = (
        col("record")[field].alias(name, metadata={FIELD: field})
        for field, name in field_to_column.items()
    )
    return records.select("response_id", "record_pos", *columns)


def with_extra_fields(
    responses: DataFrame, service: RestService, field_to_column: Mapping[str, str]
) -> DataFrame:
    """Add each field in `field_to_column` to the landed responses' `records`, under its mapped name."""

    def extend_record(record: Column, raw_record: Column) -> Column:
        declared = (record[name].alias(name) for name in service.record.names)
        return struct(
            *declared,
            *(raw_record[field].alias(name) for field, name in field_to_column.items()),
        )

    map_service = replace(service, record=MapType(StringType(), StringType()))
    return responses.withColumn(
        "records", zip_with("records", map_service.records(col("body")), extend_record)
    )


def archive_training(responses: DataFrame, folder: str) -> DataFrame:
    """Append new training records to a JSON Lines archive partitioned by `start_year`, and read it back."""
    records = parse_logged_records(responses, TRAINING_SERVICE)
    records = records.withColumn("start_year", year(parse_timestamp(col("mulai"))))
    append_new_lines(
        records, folder, ["response_id", "record_pos"], split_by=["start_year"]
    )
    return read_json_lines(responses.sparkSession, folder, records.schema)


def profile_fields(responses: DataFrame, service: RestService) -> DataFrame:
    """Count how often each `field` in the service's records is present, non-null and numeric.

    Every record is also counted under a null field name. That row provides the total record count
    needed for `absent`, so the bodies are scanned only once.
    """
    records = _records_as_maps(responses, service, VariantType())
    field_names = array_append(
        coalesce(array_distinct(map_keys("record")), array()), None
    )
    value_type = schema_of_variant(col("record")[col("field")])
    cells = records.withColumn("field", explode(field_names)).select(
        "response_id", "field", value_type.alias("kind")
    )
    per_response = cells.groupBy("field", "response_id").agg(
        count("*").alias("present"),
        count_if(col("kind") != "VOID").alias("non_null"),
        count_if(col("kind").rlike("^(BIGINT|DECIMAL|DOUBLE)")).alias("numbers"),
    )
    sums = [F.sum(name).alias(name) for name in ("present", "non_null", "numbers")]
    field_stats = materialize(
        per_response.groupBy("field").agg(*sums, count("*").alias("responses"))
    )
    total_row = field_stats.filter("field IS NULL").first()
    absent = lit(total_row.present if total_row else 0) - col("present")
    return field_stats.filter("field IS NOT NULL").select(
        "field", "present", absent.alias("absent"), "non_null", "numbers", "responses"
    )


def combine_employee_batches(responses: DataFrame) -> DataFrame:
    """Combine all employee records into one table with a column for every field that any office sends.

    Drops posting fields, renames `nip` to `kode` and converts blanks to null. If the rename collides
    with a source field called `kode`, that field becomes `kode_`. Each field column stores its exact
    name in its metadata.
    """
    records = _records_as_maps(responses, EMPLOYEE_SERVICE, StringType())
    records = materialize(records.withColumnRenamed("record_pos", "employee_pos"))
    source_fields = {
        name: name for name in _field_names(records) if name not in POSTING_FIELDS
    }
    if "nip" in source_fields:
        if "kode" in source_fields:
            source_fields[column_names(["kode"], source_fields)["kode"]] = "kode"
        source_fields["kode"] = source_fields.pop("nip")
    columns = (
        blank_to_null(col("record")[source_fields[field]]).alias(
            name, metadata={FIELD: field}
        )
        for field, name in column_names(
            source_fields, ["response_id", "employee_pos"]
        ).items()
    )
    return records.select("response_id", "employee_pos", *columns)


def unpivot_batches(batches: DataFrame) -> DataFrame:
    """Unpivot the output of `combine_employee_batches` into `field` and `value` columns."""
    cells = [
        struct(
            lit(column.metadata[FIELD]).alias("field"),
            col(quoted(column.name)).alias("value"),
        )
        for column in batches.schema
        if FIELD in column.metadata
    ]
    cell_array = array(*cells).cast("array<struct<field: string, value: string>>")
    return batches.select("response_id", "employee_pos", inline(cell_array))


def _records_as_maps(
    responses: DataFrame, service: RestService, value_type: DataType
) -> DataFrame:
    """Parse each logged `record` into a map of all its fields, with `response_id` and `record_pos`."""
    map_service = replace(service, record=MapType(StringType(), value_type))
    parsed = map_service.with_records(responses.select("response_id", "body"))
    return parsed.select(
        "response_id", posexplode("records").alias("record_pos", "record")
    )


def _field_names(records: DataFrame) -> list[str]:
    return sorted(
        name
        for (name,) in records.select(explode(map_keys("record"))).distinct().collect()
    )
