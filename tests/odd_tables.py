"""Generate small test tables in which nearly every row is an edge case.

Values are sampled from short lists, so key collisions, duplicates and orphaned foreign keys are
common. All data is synthetic, and the malformed response bodies are intentional.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from cadresync.sources.services import EMPLOYEE_SERVICE, TRAINING_SERVICE
from tests.support import build_office_body, build_soap_response, build_soap_envelope

BLANKS = [None, "", " ", "\u00a0", "\t\r\n", "\u3000"]
UNITS = ["01", "1", "02", "03", "04"]
OFFICES = ["7", "007", "8", "9", "10", "a&b c"]
EMPLOYEE_NUMBERS = [
    "001",
    "001 ",
    "002",
    "003",
    "004",
    "005",
    "198001012005011001",
    "1980010120050110011",
    "n/ä",
]
NAMES = ["Ani", "ANI", "Éva", "éva", 'O\'Neil "Bo"', "😀" * 100, "x" * 101]
COURSE_NAMES = [
    "Audit",
    "1Audit",
    "22Audit",
    "audit",
    "12. Audit",
    "2019",
    "7 ",
    "Sëminar",
    "😀 Kursus",
    "\uffee",
    "٣A",
]
VENUES = ["Bogor", "Bogor "]
YEARS = ["2021", "2021", "2020.0", "NaN"]
TIMESTAMPS = [
    datetime(2021, 3, 14),
    datetime(2021, 3, 14, 2, 30),
    datetime(2021, 3, 15, 1),
    datetime(2020, 12, 31, 23, 59, 59),
    datetime(1677, 9, 22),
]
DATE_STRINGS = [
    *["2021-03-14", "2021-03-14 00:00:00", "2021-03-14 02:30:00", "2021-03-15 01:00:00"]
    * 3,
    *["1677-09-22", "2262-04-11 23:59:59", "2023-01-01", "2025-06-01", "1990-01-01"],
    *[
        "1677-09-21",
        "2262-04-12",
        "2021-02-30",
        "0000-00-00",
        "14-03-2021",
        "29/02/2021",
        "2021-03-14 ",
        "2021",
    ],
]
PULL_TIMESTAMPS = [
    datetime(2023, 10, 1),
    datetime(2023, 10, 1, 23, 59, 59),
    datetime(2023, 10, 2),
    datetime(2023, 11, 5, 1, 30),
]
HTTP_STATUSES = [200, 200, 200, 404, 429, 503, None]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    choice = rng.choice

    def choose_or_blank(values: list) -> str | None:
        return choice(BLANKS) if rng.random() < 0.15 else choice(values)

    def sample_ids(count: int, offset: int = 0) -> list[int]:
        return rng.sample(range(offset + 1, offset + 3 * count), count)

    def make_employee_record() -> dict:
        return {
            "nip": choose_or_blank(EMPLOYEE_NUMBERS),
            "nama": choose_or_blank(NAMES),
            "tanggal_lahir": choose_or_blank(["1980-01-01", "1981-01-01"]),
            "golongan": choose_or_blank(["III/a", "III/b"]),
            "kode_unit": choose_or_blank(UNITS),
            "kode_kantor": choose_or_blank(OFFICES),
            "kode_kantor_lama": choose_or_blank([*OFFICES[:4], "old", "older"]),
            "tmt_cpns": choose_or_blank(DATE_STRINGS),
        }

    def make_training_record() -> dict:
        return {
            "nip": choose_or_blank(EMPLOYEE_NUMBERS),
            "kursus": choose_or_blank(COURSE_NAMES),
            "mulai": choose_or_blank(DATE_STRINGS),
            "selesai": choose_or_blank(DATE_STRINGS),
            "tahun": choose_or_blank(YEARS),
            "lokasi": choose_or_blank(VENUES),
            "keterangan": choose_or_blank(["C-1", 'line\n"two" 📎']),
            "sektor": choose_or_blank(["LAUT", "DARAT", "UDARA"]),
        }

    def make_json_body(list_field: str, make_record) -> str | None:
        entries = [
            choice([make_record()] * 8 + [{"extra": 5, "tahun": 2021}, None, 3])
            for _ in range(rng.randrange(9))
        ]
        payload = choice([entries] * 12 + [None, "", {"nip": "001"}])
        body = json.dumps(
            {
                list_field: payload,
                "status": {"statusCode": choice(["1"] * 8 + [1, "0"])},
            }
        )
        return choice(
            [body] * 25 + [None, " ", "<html>", body[:-1], body + "}", f"[{body}]"]
        )

    def make_soap_body() -> str | None:
        body = build_office_body(
            *(code.replace("&", "&amp;") for code in rng.choices([*OFFICES, ""], k=5))
        )
        return choice(
            [body] * 15
            + [
                None,
                body[:-3],
                build_soap_response(""),
                build_soap_envelope("<e:Fault/>"),
            ]
        )

    def make_responses(count: int, make_body, **key_choices: list) -> list[dict]:
        return [
            {
                "response_id": response_id,
                "fetched_at": datetime(2023, 12, 31, 11, 40)
                + timedelta(minutes=5 * rng.randrange(9)),
                "http_status": choice(HTTP_STATUSES),
                "body": make_body(),
                **{name: choice(values) for name, values in key_choices.items()},
            }
            for response_id in sample_ids(count, 2**40)
        ]

    def make_feed(count: int, make_record) -> list[dict]:
        records = [make_record() for _ in range(count * 2 // 3)]
        return [
            {"seq": seq, "pulled_at": choice(PULL_TIMESTAMPS), **choice(records)}
            for seq in sample_ids(count, 2**40)
        ]

    course_ids = [1, 10, 100, 2, 20, 0, -30]
    return {
        "unit_list": [
            {"unit_seq": seq, "kode_unit": choose_or_blank(UNITS)}
            for seq in sample_ids(8, 2**40)
        ],
        "office_responses": make_responses(8, make_soap_body, kode_unit=UNITS),
        "employee_responses": make_responses(
            14,
            lambda: make_json_body(EMPLOYEE_SERVICE.list_field, make_employee_record),
            kode_kantor=OFFICES,
        ),
        "training_responses": make_responses(
            170,
            lambda: make_json_body(TRAINING_SERVICE.list_field, make_training_record),
            kode_kantor=OFFICES,
            nip=[*EMPLOYEE_NUMBERS, ""],
        ),
        "employee_feed": make_feed(60, make_employee_record),
        "training_feed": make_feed(600, make_training_record),
        "instansi": [
            {"id": key, "kode": choice([7, 7, 8, 9, 2**40, None])}
            for key in sample_ids(7)
        ],
        "pegawai": [
            {
                **make_employee_record(),
                "id": key,
                "kode": choose_or_blank([*EMPLOYEE_NUMBERS[:5], "gone"]),
                "instansi_id": choice([*range(15), None]),
                "masa_kerja": choice([3, None]),
            }
            for key in sample_ids(12)
        ],
        "diklat": [
            {"id": key, "kursus": choice(["Audit"] * 4 + ["1Audit", "", " ", None])}
            for key in course_ids
        ],
        "data_diklat": [
            {
                "id": key,
                "diklat_id": choice([*course_ids, -3, 101, None]),
                "tanggal_mulai": choice([*TIMESTAMPS, None, None]),
                "tanggal_selesai": choice([*TIMESTAMPS, None, None]),
                "tahun": choice(["2021", "2021", None]),
                "tempat": choose_or_blank(VENUES),
                "lama_pelatihan": choice([None, -1, 0, 5]),
            }
            for key in sample_ids(200)
        ],
        "peserta_diklat": [
            {
                "pegawai_id": choice([*range(40), None]),
                "data_diklat_id": choice([*range(610), None]),
                "last_updated": choose_or_blank(["2022-01-01", "2023-07-03"]),
                "status": choose_or_blank(["LULUS"] * 5 + ["lulus"]),
                "sertifikat_kompetensi": choice(["C-1", None]),
            }
            for _ in range(1500)
        ],
    }
