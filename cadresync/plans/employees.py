"""Transform raw employee records into employee table rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, length, lit, struct, when

from cadresync.functions.dates import (
    date_stamp,
    matches_date_format,
    parse_timestamp,
    whole_years_until,
)
from cadresync.functions.text import blank_to_null, has_text, key_text
from cadresync.operators.columns import (
    drop_columns,
    missing_to_null,
    quoted,
    rename_columns,
    union_by_name,
)
from cadresync.operators.dedupe import latest_per_key
from cadresync.operators.joins import absent_from, with_match_flag, lookup_join
from cadresync.operators.merge import ACTION, INSERT, UPDATE
from cadresync.operators.rules import (
    REASON,
    first_failed_rule,
    require_no_rejects,
    split_valid_rejected,
)
from cadresync.schemas import PERSONAL_FIELDS, POSTING_FIELDS

# Status assigned to every loaded employee: civil servant.
CIVIL_SERVANT = "ASN"

# Quarantine reasons for employee records.
MISSING_EMPLOYEE_NUMBER = "no_nip"
INVALID_SERVICE_START = "invalid_tmt_cpns"

# Sort orders for selecting the latest landed record: by arrival, or by when the service responded.
ARRIVAL_ORDER = ("seq",)
PULL_TIME_ORDER = ("pulled_at", "seq")

# Maximum lengths the employee table accepts for an employee number (digits) and a name (characters).
MAX_EMPLOYEE_NUMBER_LENGTH = 18
MAX_NAME_LENGTH = 100


def validate_records(
    records: DataFrame, *, require_number: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Split raw records into valid records to load and rejected records to quarantine with a `reason`."""
    failure_conditions = (
        {MISSING_EMPLOYEE_NUMBER: blank_to_null(col("nip")).isNull()}
        if require_number
        else {}
    )
    failure_conditions[INVALID_SERVICE_START] = _is_unparseable(col("tmt_cpns"))
    return split_valid_rejected(
        records.withColumn(REASON, first_failed_rule(failure_conditions))
    )


def find_invalid_service_dates(records: DataFrame) -> DataFrame:
    """Return records whose service start date has an invalid `format` or an impossible `value`."""
    start_date = col("tmt_cpns")
    reason = when(matches_date_format(start_date), "value").otherwise("format")
    return records.filter(_is_unparseable(start_date)).withColumn(REASON, reason)


def require_valid_service_dates(records: DataFrame) -> None:
    """Raise if any service start date cannot be parsed. Used by strict loads."""
    require_no_rejects(
        find_invalid_service_dates(records), "starts of service cannot be read"
    )


def agency_codes(agencies: DataFrame) -> DataFrame:
    """Return each agency's id as `instansi_id` and its office code as the string `kode_kantor`."""
    return agencies.select(
        key_text(col("kode")).alias("kode_kantor"), col("id").alias("instansi_id")
    )


def latest_agency_per_code(agencies: DataFrame) -> DataFrame:
    """Deduplicate `agency_codes` to the highest id per code, so that a lookup join cannot fan out."""
    return (
        agency_codes(agencies)
        .groupBy("kode_kantor")
        .agg(F.max("instansi_id").alias("instansi_id"))
    )


def with_agency(records: DataFrame, agency_lookup: DataFrame) -> DataFrame:
    """Left join `agency_lookup` to add `instansi_id`, one row per match. Unmatched records get null."""
    return lookup_join(records, agency_lookup, ["kode_kantor"], "left")


def years_of_service(start_date: Column, as_of: datetime) -> Column:
    """Return the whole years from a raw service start date to `as_of`, or 0 if the date is unknown."""
    return coalesce(whole_years_until(parse_timestamp(start_date), as_of), lit(0))


def with_load_metadata(df: DataFrame, as_of: datetime) -> DataFrame:
    """Add the `status` and `last_updated` columns set on every loaded employee."""
    return df.withColumns(
        {"status": lit(CIVIL_SERVANT), "last_updated": date_stamp(as_of)}
    )


def build_employee_rows(
    records: DataFrame, agencies: DataFrame, as_of: datetime
) -> DataFrame:
    """Build one table row per validated record and matching agency. Undeclared fields pass through."""
    return _finalize_rows(
        _select_stored_columns(records, as_of), agency_codes(agencies), as_of
    )


def build_latest_employee_rows(
    records: DataFrame,
    agencies: DataFrame,
    as_of: datetime,
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Build one table row per employee from their latest validated record by the `order` columns."""
    latest_df = latest_per_key(_select_stored_columns(records, as_of), ["kode"], order)
    return _finalize_rows(latest_df, latest_agency_per_code(agencies), as_of)


def get_latest_records(
    records: DataFrame, fields: Sequence[str], order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return the cleaned `fields` of the latest record by `order` for each employee number (`kode`)."""
    keyed_df = records.filter(has_text(col("nip"))).select(
        col("nip").alias("kode"), *fields, *order
    )
    return missing_to_null(
        latest_per_key(keyed_df, ["kode"], order).drop(*order), *fields
    )


def plan_changes(
    records: DataFrame, agencies: DataFrame, employees: DataFrame
) -> DataFrame:
    """Dry-run a merge of the latest records, returning the `action` and `changed` columns for each row."""
    compared_columns = (*PERSONAL_FIELDS, "instansi_id")
    latest_df = get_latest_records(records, [*PERSONAL_FIELDS, "kode_kantor"])
    source_df = with_agency(latest_df, latest_agency_per_code(agencies)).select(
        "kode", struct(*compared_columns).alias("new")
    )
    changed_names = [
        when(~col(name).eqNullSafe(col(f"new.{name}")), name)
        for name in compared_columns
    ]
    updates = lookup_join(employees, source_df, ["kode"]).select(
        "kode",
        col("id").alias("pegawai_id"),
        lit(UPDATE).alias(ACTION),
        concat_ws(",", *changed_names).alias("changed"),
    )
    inserts = absent_from(latest_df, employees, ["kode"]).select(
        "kode", lit(INSERT).alias(ACTION)
    )
    return union_by_name([updates, inserts])


def validate_changes(records: DataFrame, employees: DataFrame) -> DataFrame:
    """Validate each record as a change to the personal fields, adding its `action` and a `reason` if rejected."""
    changes = missing_to_null(
        records.select("seq", col("nip").alias("kode"), *PERSONAL_FIELDS)
    )
    failure_conditions = {
        "bad_kode": col("kode").isNull()
        | ~col("kode").rlike(rf"\A[0-9]{{1,{MAX_EMPLOYEE_NUMBER_LENGTH}}}\z"),
        "no_name": col("nama").isNull(),
        "long_name": length("nama") > MAX_NAME_LENGTH,
    }
    return (
        with_match_flag(changes, employees.dropna(subset="kode"), ["kode"], "_stored")
        .withColumns(
            {
                ACTION: when(col("_stored"), UPDATE).otherwise(INSERT),
                REASON: first_failed_rule(failure_conditions),
            }
        )
        .drop("_stored")
    )


def _is_unparseable(start_date: Column) -> Column:
    return has_text(start_date) & parse_timestamp(start_date).isNull()


def _select_stored_columns(records: DataFrame, as_of: datetime) -> DataFrame:
    """Project records to the columns stored in the table, plus the office code for the agency lookup."""
    with_tenure_df = records.withColumn(
        "masa_kerja", years_of_service(col("tmt_cpns"), as_of)
    )
    unused_columns = (name for name in POSTING_FIELDS if name != "kode_kantor")
    return rename_columns(
        drop_columns(with_tenure_df, *unused_columns), {"nip": "kode"}
    )


def _finalize_rows(
    df: DataFrame, agency_lookup: DataFrame, as_of: datetime
) -> DataFrame:
    passthrough_columns = df.drop("kode_kantor", "masa_kerja").columns
    enriched_df = with_agency(df, agency_lookup).select(
        *map(quoted, passthrough_columns), "instansi_id", "masa_kerja"
    )
    return with_load_metadata(missing_to_null(enriched_df), as_of)
