"""Reconcile stored participants with the source. The load is insert-only, so it never detects source deletions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, isnull, lit

from cadresync.functions import outcomes
from cadresync.operators.joins import with_match_flag, lookup_join
from cadresync.operators.rules import first_failed_rule
from cadresync.plans.crawl import CrawlResult
from cadresync.plans.participants import LookupTables, distinct_attendances
from cadresync.plans.training import to_attendances
from cadresync.schemas import PARTICIPANTS
from cadresync.sources.services import TRAINING_SERVICE
from cadresync.workspace import materialize

_LINK_KEY_COLUMNS = ("pegawai_id", "data_diklat_id")


def classify_links(
    participants: DataFrame, crawl_result: CrawlResult, lookups: LookupTables
) -> DataFrame:
    """Return each distinct employee-session link with its `stored_rows`, `verdict` and source certificate count.

    A link is `broken` if a foreign key is orphaned, `confirmed` if it is in the source, and `other_certificate`
    if only the certificate differs. It is `unmatched` only if the employee's training history was fetched
    successfully; after failed requests it stays `unverified`.
    """
    attendances = distinct_attendances(
        to_attendances(crawl_result.records(TRAINING_SERVICE))
    )
    source = materialize(
        lookups.with_employee(lookups.with_session(attendances)).select(
            *PARTICIPANTS.key
        )
    )
    certificate_counts = source.groupBy(*_LINK_KEY_COLUMNS).agg(
        count("sertifikat_kompetensi").alias("source_certificates")
    )
    found_responses = crawl_result.responses[TRAINING_SERVICE.name].filter(
        col("outcome") == outcomes.FOUND
    )
    employees = with_match_flag(
        lookups.employee_ids(), found_responses, ["nip"], "answered"
    )

    links = participants.groupBy(*PARTICIPANTS.key).agg(count("*").alias("stored_rows"))
    links = lookup_join(
        with_match_flag(links, source, PARTICIPANTS.key, "in_source"),
        certificate_counts,
        _LINK_KEY_COLUMNS,
        "left",
    )
    links = lookup_join(links, employees, ["pegawai_id"], "left")
    links = with_match_flag(
        links,
        lookups.sessions.selectExpr("id AS data_diklat_id"),
        ["data_diklat_id"],
        "held",
    )
    verdict = first_failed_rule(
        {
            "broken": isnull("answered") | ~col("held"),
            "confirmed": col("in_source"),
            "other_certificate": isnotnull("source_certificates"),
            "unmatched": col("answered"),
            "unverified": lit(True),
        }
    )
    classified = links.select(
        *PARTICIPANTS.key,
        "stored_rows",
        verdict.alias("verdict"),
        "source_certificates",
    )
    return classified.fillna(0, "source_certificates")
