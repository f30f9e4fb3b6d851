"""Entity resolution for offices, courses and people across different codes and spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    monotonically_increasing_id,
)

from cadresync.functions.text import has_text, lower_ascii, strip_leading_digits
from cadresync.operators.columns import missing_to_null, union_by_name
from cadresync.operators.dedupe import most_frequent, most_frequent_per_key
from cadresync.operators.edits import build_single_edit_edges
from cadresync.operators.graphs import resolve_chains, build_star_edges, with_component
from cadresync.operators.joins import absent_from, lookup_join
from cadresync.operators.similarity import find_similar_texts
from cadresync.plans.employees import latest_agency_per_code, with_agency
from cadresync.plans.training import course_ids
from cadresync.workspace import materialize


def office_successors(feed: DataFrame, agencies: DataFrame) -> DataFrame:
    """Map each former office code to its `successor`, and to the `final_code` and agency it resolves to.

    If records disagree on a successor, the most frequent one is used.
    """
    codes = missing_to_null(
        feed.selectExpr("kode_kantor_lama AS node", "kode_kantor AS next")
    )
    edges = materialize(
        most_frequent_per_key(codes.filter("node <> next"), ["node"], "next")
    )
    resolved = edges.join(resolve_chains(edges), "node").withColumnRenamed(
        "end", "kode_kantor"
    )
    return with_agency(resolved, latest_agency_per_code(agencies)).selectExpr(
        "node AS kode_kantor_lama",
        "next AS successor",
        "kode_kantor AS final_code",
        "int(hops) AS hops",
        "hops IS NULL AS in_loop",
        "instansi_id",
    )


def group_spelling_variants(feed: DataFrame) -> DataFrame:
    """Cluster course names linked by case differences or single edits, and add each cluster's `canonical` name."""
    course_names = feed.select(
        strip_leading_digits(col("kursus")).alias("kursus")
    ).filter(has_text(col("kursus")))
    name_counts = course_names.groupBy("kursus").agg(count("*").alias("records"))
    name_counts = materialize(
        name_counts.withColumns(
            {"text": lower_ascii(col("kursus")), "node": monotonically_increasing_id()}
        )
    )
    clustered = with_component(
        name_counts, build_single_edit_edges(name_counts.select("node", "text"))
    )
    clusters = clustered.groupBy("component").agg(
        most_frequent(col("kursus"), col("records")).alias("canonical"),
        count("*").alias("spellings"),
    )
    return lookup_join(clustered, clusters, ["component"]).select(
        "kursus", "records", "canonical", "spellings"
    )


def assign_person_ids(employees: DataFrame) -> DataFrame:
    """Assign a `person_id` to each employee row, linking rows on employee number or on both name and birth date."""
    nodes = missing_to_null(
        employees.selectExpr("id AS node", "kode", "nama", "tanggal_lahir")
    )
    nodes = nodes.withColumn("nama", lower_ascii(col("nama")))
    linked = with_component(
        nodes,
        union_by_name(
            build_star_edges(nodes, keys)
            for keys in (["kode"], ["nama", "tanggal_lahir"])
        ),
    )
    people = linked.groupBy("component").agg(
        F.min("node").alias("person_id"),
        count("*").alias("person_rows"),
        count_distinct("kode").alias("numbers"),
    )
    return lookup_join(linked, people, ["component"]).selectExpr(
        "node AS id", "person_id", "person_rows", "numbers"
    )


def course_suggestions(
    attendances: DataFrame, courses: DataFrame, threshold: float = 0.8
) -> DataFrame:
    """For each unmatched course name, return the stored courses with a trigram `similarity` of at least `threshold`."""
    lowercase_name = lower_ascii(col("kursus"))
    unmatched = absent_from(
        attendances.select("kursus").dropna().distinct(), courses, ["kursus"]
    )
    unmatched = materialize(unmatched.withColumn("left", lowercase_name))
    stored = (
        course_ids(courses)
        .withColumn("right", lowercase_name)
        .withColumnRenamed("kursus", "stored_kursus")
    )
    pairs = find_similar_texts(
        unmatched.selectExpr("left AS text"),
        stored.selectExpr("right AS text"),
        threshold,
    )
    suggestions = lookup_join(
        lookup_join(pairs, unmatched, ["left"]), stored, ["right"]
    )
    return suggestions.select("kursus", "diklat_id", "stored_kursus", "similarity")
