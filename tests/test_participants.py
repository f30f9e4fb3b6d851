"""Tests for resolving synthetic training records to participant links."""

from __future__ import annotations

import pytest

from cadresync.plans.participants import LookupTables, match_sessions
from cadresync.queries.loads import sync_participants
from cadresync.queries.transforms import build_participants
from cadresync.schemas import PARTICIPANTS
from tests.support import to_multiset, get_physical_plan

# Expected links for `odd_records`. A duplicate session or course ID in the stored tables produces a duplicate link.
EDGE_CASE_LINKS = [
    (1, 1, None),
    (1, 1, "c"),
    (2, 1, None),
    (3, 1, None),
    *[(1, 2, None), (1, 3, None), (1, 4, None)] * 2,
]


@pytest.fixture
def odd_records(dataset, configure) -> str:
    """Return the path to a dataset with duplicate records, null and blank keys, and duplicate lookup IDs.

    Automatic broadcast joins are disabled so the tables are joined as they would be at scale.
    """
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    records = [
        *(
            {"nip": "a", "kursus": "Audit", "keterangan": remark}
            for remark in (None, " ", "c")
        ),
        *({"nip": nip, "kursus": "1Audit"} for nip in ("b", "unknown", "", None)),
        *(
            {"nip": "a", "kursus": "Audit", "lokasi": venue}
            for venue in ("Aula", "Wisma", "Kampus", "unknown")
        ),
        *({"nip": "a", "kursus": name} for name in ("12", "", None)),
    ]
    venues = [(1, None), (2, "Aula"), (2, "Aula"), (3, "Wisma"), (3, "Kampus")]
    return dataset(
        training_feed=records * 3,
        pegawai=[{"kode": code} for code in ("a", "b", "b", "", None)],
        diklat=[
            {"kursus": "Audit"},
            {"kursus": ""},
            {"id": 2, "kursus": ""},
            {"kursus": None},
        ],
        data_diklat=[
            *(
                {"id": session_id, "diklat_id": 1, "tempat": venue}
                for session_id, venue in venues
            ),
            *(
                {"id": session_id, "diklat_id": course_id}
                for session_id, course_id in ((4, 2), (5, 4), (6, None))
            ),
        ],
        peserta_diklat=[{"pegawai_id": 1, "data_diklat_id": 1}] * 2,
    ).folder


def shuffles_by_venue(plan: str) -> int:
    return sum(
        "Exchange hashpartitioning" in line and "tempat" in line
        for line in plan.splitlines()
    )


def test_sync_participants_creates_one_link_per_match_for_edge_case_records(
    spark, odd_records
):
    links_df = sync_participants(spark, odd_records).select(*PARTICIPANTS.key, "action")
    existing_link, *new_links = EDGE_CASE_LINKS
    assert to_multiset(links_df) == to_multiset(
        [(*existing_link, "keep")] * 2 + [(*link, "insert") for link in new_links]
    )


def test_sync_participants_returns_no_links_for_empty_tables(spark, dataset):
    assert sync_participants(spark, dataset().folder).isEmpty()


def test_sync_participants_shuffles_on_session_key_once_per_join_side(
    spark, odd_records, written_plans
):
    sync_participants(spark, odd_records)
    assert sum(map(shuffles_by_venue, written_plans)) == 2


def test_build_participants_creates_one_link_per_match_for_edge_case_and_empty_input(
    spark, dataset, odd_records
):
    assert to_multiset(
        build_participants(spark, odd_records).select(*PARTICIPANTS.key)
    ) == to_multiset(EDGE_CASE_LINKS)
    assert build_participants(spark, dataset().folder).isEmpty()


def test_build_participants_shuffles_on_session_key_once_per_join_side(
    spark, odd_records
):
    plan = get_physical_plan(build_participants(spark, odd_records))
    assert shuffles_by_venue(plan) == 2
    assert "Broadcast" not in plan


def test_skewed_session_uses_shuffled_hash_join_with_skew_handling(
    spark, dataset, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    data = dataset(diklat=[{"kursus": "0"}], data_diklat=[{"diklat_id": 1}])
    attendances_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "md5(string(id % 45000)) AS nip",
        "string(if(id % 3 = 0, 0, id)) AS kursus",
        *(
            f"CAST(NULL AS timestamp_ntz) AS {name}"
            for name in ("tanggal_mulai", "tanggal_selesai")
        ),
        *(
            f"string(NULL) AS {name}"
            for name in ("tahun", "tempat", "sertifikat_kompetensi")
        ),
    )
    matched_df = match_sessions(attendances_df, LookupTables.read(data))
    assert len(matched_df.collect()) == 15_000
    assert "ShuffledHashJoin(skew=true)" in get_physical_plan(matched_df)
