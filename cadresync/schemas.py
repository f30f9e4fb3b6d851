"""Source record fields and table schemas.

Column names are in Indonesian to match the services and the database; the README has a glossary.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Fields of an office record.
OFFICE_FIELDS = ("kode_unit", "nama_kantor", "kode_kantor")

# Personal fields of an employee record, stored unchanged.
PERSONAL_FIELDS = ("nama", "tanggal_lahir", "golongan")

# Unit, office, position and service date fields of an employee record. These are not stored.
POSTING_FIELDS = (
    "unit",
    "kode_unit",
    "kode_unit_lama",
    "kantor",
    "kode_kantor",
    "kode_kantor_lama",
    "jabatan_struktural",
    "tmt_jabatan_struktural",
    "jabatan_fungsional",
    "tmt_jabatan_fungsional",
    "tmt_cpns",
    "tmt_pns",
)

EMPLOYEE_FIELDS = ("nip", *PERSONAL_FIELDS, *POSTING_FIELDS)

# Fields of a training record: attendance details and manually assigned categories.
ATTENDANCE_FIELDS = (
    "nip",
    "kursus",
    "mulai",
    "selesai",
    "tahun",
    "lama",
    "lokasi",
    "keterangan",
)
CATEGORY_FIELDS = ("kelompok", "sektor")
TRAINING_FIELDS = (*ATTENDANCE_FIELDS, *CATEGORY_FIELDS)

# Columns that identify a session within a course. All are nullable and compared with null-safe equality.
SESSION_DETAILS = ("tanggal_mulai", "tanggal_selesai", "tahun", "tempat")


@dataclass(frozen=True)
class Table:
    """A table definition: name, required columns and the natural key that loads match rows on."""

    name: str
    schema: StructType
    key: tuple[str, ...] = ()

    @property
    def has_id(self) -> bool:
        return "id" in self.schema.names


@dataclass(frozen=True)
class ForeignKey:
    """A column of `table` that references the id of `parent`."""

    table: Table
    column: str
    parent: Table


def record_type(*names: str, **types: DataType) -> StructType:
    """Build a struct of the named fields, which are strings unless overridden in `types`."""
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in names]
    )


def _response_log_table(name: str, *key: str) -> Table:
    columns = ("response_id", *key, "fetched_at", "http_status", "body")
    schema = record_type(
        *columns,
        response_id=LongType(),
        fetched_at=TimestampNTZType(),
        http_status=IntegerType(),
    )
    return Table(name, schema, key)


def _feed_table(name: str, fields: tuple[str, ...]) -> Table:
    schema = record_type(
        "seq", "pulled_at", *fields, seq=LongType(), pulled_at=TimestampNTZType()
    )
    return Table(name, schema)


UNITS = Table("unit_list", record_type("unit_seq", "kode_unit", unit_seq=LongType()))

OFFICE_RESPONSES = _response_log_table("office_responses", "kode_unit")
EMPLOYEE_RESPONSES = _response_log_table("employee_responses", "kode_kantor")
TRAINING_RESPONSES = _response_log_table("training_responses", "kode_kantor", "nip")

EMPLOYEE_FEED = _feed_table("employee_feed", EMPLOYEE_FIELDS)
TRAINING_FEED = _feed_table("training_feed", TRAINING_FIELDS)

AGENCIES = Table(
    "instansi", record_type("id", "kode", id=LongType(), kode=LongType()), ("kode",)
)

EMPLOYEES = Table(
    "pegawai",
    record_type(
        "id",
        "kode",
        *PERSONAL_FIELDS,
        "instansi_id",
        "masa_kerja",
        "status",
        "last_updated",
        id=LongType(),
        instansi_id=LongType(),
        masa_kerja=LongType(),
    ),
    ("kode",),
)

COURSES = Table(
    "diklat", record_type("id", "kursus", "sumber_data", id=LongType()), ("kursus",)
)

SESSIONS = Table(
    "data_diklat",
    record_type(
        "id",
        "diklat_id",
        *SESSION_DETAILS,
        "lama_pelatihan",
        id=LongType(),
        diklat_id=LongType(),
        tanggal_mulai=TimestampNTZType(),
        tanggal_selesai=TimestampNTZType(),
        lama_pelatihan=LongType(),
    ),
    ("diklat_id", *SESSION_DETAILS),
)

PARTICIPANTS = Table(
    "peserta_diklat",
    record_type(
        "pegawai_id",
        "data_diklat_id",
        "last_updated",
        "status",
        "sertifikat_kompetensi",
        pegawai_id=LongType(),
        data_diklat_id=LongType(),
    ),
    ("pegawai_id", "data_diklat_id", "sertifikat_kompetensi"),
)

STORED_TABLES = (AGENCIES, EMPLOYEES, COURSES, SESSIONS, PARTICIPANTS)

FOREIGN_KEYS = (
    ForeignKey(EMPLOYEES, "instansi_id", AGENCIES),
    ForeignKey(SESSIONS, "diklat_id", COURSES),
    ForeignKey(PARTICIPANTS, "pegawai_id", EMPLOYEES),
    ForeignKey(PARTICIPANTS, "data_diklat_id", SESSIONS),
)
