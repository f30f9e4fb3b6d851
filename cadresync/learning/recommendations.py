"""Course recommendations from cohorts of employees with similar histories.

Colleagues tend to take the same local courses, and the number of such cohorts grows with the
organisation. Label propagation detects them using joins that scale linearly with the history,
avoiding pairwise comparisons of employees or of the courses in an employee's history.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from cadresync.functions.bits import WORD_BITS, has_bit, single_bit
from cadresync.functions.dates import timestamp_literal
from cadresync.functions.text import has_text
from cadresync.operators.columns import union_by_name
from cadresync.operators.joins import lookup_join
from cadresync.operators.numbering import add_row_numbers
from cadresync.workspace import ScratchSpace, materialize

_COHORT_ITERATIONS = 3

# Pseudo-count of employees with average preferences, used to smooth the noisy estimates for
# courses and cohorts with few employees.
_PRIOR_EMPLOYEES = 20


def split_history(
    attendances: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split the distinct (`nip`, `kursus`) pairs by earliest start date: before `cutoff`, and on or after it."""
    valid_attendances = attendances.filter(
        col("nip").isNotNull() & has_text(col("kursus"))
    )
    is_before_cutoff = F.min("tanggal_mulai") < timestamp_literal(cutoff)
    history = materialize(
        valid_attendances.groupBy("nip", "kursus").agg(
            is_before_cutoff.alias("is_early")
        )
    )
    return history.filter("is_early").drop("is_early"), history.filter(
        "NOT is_early"
    ).drop("is_early")


def generate_candidates(history: DataFrame, top_k: int) -> DataFrame:
    """Return untaken candidate courses per employee, including the `top_k` by `score` and by `takers`.

    `score` estimates the share of the employee's cohort who took the course. Each cohort has a
    ranked list of its courses, and a global list ranked by `takers` covers courses that nobody in
    the cohort took. An employee's top courses are therefore among the highest-ranked untaken
    courses in these two lists.
    """
    with ScratchSpace(history.sparkSession) as scratch:
        history = scratch.keep(history)
        courses = history.groupBy("kursus").agg(count("*").alias("takers"))
        members = _find_cohorts(history, courses, scratch)
        cohort_history = lookup_join(history, members, ["nip"])

        prior = col("takers") * (_PRIOR_EMPLOYEES / max(1, members.count()))
        rankings = union_by_name(
            [
                lookup_join(
                    cohort_history.groupBy("cohort", "kursus").count(),
                    courses,
                    ["kursus"],
                ),
                courses,
            ]
        )
        rankings = rankings.withColumn("strength", coalesce("count", lit(0)) + prior)
        rankings = _with_list_rank(
            rankings.withColumnRenamed("cohort", "list"), scratch
        )

        untaken_courses = _get_top_untaken_courses(
            rankings, cohort_history, members, top_k
        )
        candidates = untaken_courses.groupBy("nip", "cohort", "kursus", "takers").agg(
            F.max("strength").alias("strength")
        )
        with_cohort_size = lookup_join(
            candidates, members.groupBy("cohort").count(), ["cohort"]
        )
        score = col("strength") / (col("count") + _PRIOR_EMPLOYEES)
        return materialize(
            with_cohort_size.select("nip", "kursus", "takers", score.alias("score"))
        )


def select_top_courses(
    candidates: DataFrame, score_column: str, top_k: int
) -> DataFrame:
    """Return each employee's `top_k` candidates by `score_column`, with their 1-based rank in `place`."""
    window = Window.partitionBy("nip").orderBy(desc(score_column), "kursus")
    ranked = candidates.select(
        "nip", row_number().over(window).alias("place"), "kursus", score_column
    )
    return ranked.filter(col("place") <= top_k)


def count_hits(
    recommended: DataFrame, baseline: DataFrame, holdout: DataFrame
) -> DataFrame:
    """Return one row counting employees who took a recommended course in `holdout`, for the model and the baseline."""
    combined = union_by_name(
        [
            recommended.selectExpr("*", "true AS learned"),
            baseline.selectExpr("*", "false AS learned"),
        ]
    )
    hits = (
        combined.join(holdout, ["nip", "kursus"], "semi")
        .select("nip", "learned")
        .distinct()
    )
    return hits.selectExpr(
        "count_if(learned) AS hits", "count_if(NOT learned) AS baseline_hits"
    )


def _find_cohorts(
    history: DataFrame, courses: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Run label propagation and return each `nip` with its `cohort` and number of `courses`.

    Each course starts with its own cohort label. Employees are labelled by a weighted vote of their
    courses, and each course then takes the most common label among its attendees. Courses that
    everyone takes carry little signal, so their votes are down-weighted.
    """
    attendee_count = col("takers")
    initial_weight = (attendee_count - 1) / F.pow(attendee_count + _PRIOR_EMPLOYEES, 2)
    votes = courses.select(
        "kursus", xxhash64("kursus").alias("cohort"), _to_integer_weight(initial_weight)
    )
    for _ in range(_COHORT_ITERATIONS):
        grouped_votes = lookup_join(history, votes, ["kursus"]).groupBy("nip", "cohort")
        vote_totals = grouped_votes.agg(
            F.sum("vote").alias("votes"), count("*").alias("courses")
        )
        members = scratch.keep(
            vote_totals.groupBy("nip").agg(
                _top_cohort("votes"), F.sum("courses").alias("courses")
            )
        )
        cohort_counts = (
            lookup_join(history, members, ["nip"]).groupBy("kursus", "cohort").count()
        )
        weight = (F.max("count") - 1) / (F.sum("count") + _PRIOR_EMPLOYEES)
        votes = cohort_counts.groupBy("kursus").agg(
            _top_cohort("count"), _to_integer_weight(weight)
        )
    return members


def _to_integer_weight(weight: Column) -> Column:
    """Scale a weight to an integer so that sums do not depend on aggregation order."""
    return floor(weight * 1e9).alias("vote")


def _top_cohort(count_column: str) -> Column:
    return F.max(struct(count_column, "cohort"))["cohort"].alias("cohort")


def _with_list_rank(rankings: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Add a 0-based `rank` within each `list`. The global list holds all courses, so a window would not scale."""
    numbered = add_row_numbers(
        rankings, ["list", desc("strength"), "kursus"], "slot", keep=scratch.keep
    )
    offsets = numbered.groupBy("list").agg(F.min("slot").alias("start"))
    ranked = lookup_join(numbered, offsets, ["list"], nulls_match=["list"])
    return scratch.keep(
        ranked.selectExpr(
            "list", "slot - start AS rank", "kursus", "takers", "strength"
        )
    )


def _get_top_untaken_courses(
    rankings: DataFrame, history: DataFrame, members: DataFrame, top_k: int
) -> DataFrame:
    """Return each employee's untaken courses from their cohort and global lists, including the `top_k` of each.

    These fall within the first (courses taken + `top_k`) ranks of a list. That range is split into pages,
    each a one-word bitmask with a bit per rank, so a very long history is distributed across many tasks.
    """
    list_key = explode(array("cohort", lit(None)))
    rank = col("rank")
    page = col("page")
    max_rank = col("courses") + (top_k - 1)
    ranked_history = lookup_join(
        history.withColumn("list", list_key),
        rankings,
        ["list", "kursus"],
        nulls_match=["list"],
    )
    taken_bits = ranked_history.filter(rank <= max_rank).withColumns(
        {"page": rank - rank % WORD_BITS, "used": single_bit(rank)}
    )
    empty_pages = members.withColumn("list", list_key).select(
        "*",
        explode(sequence(lit(0), max_rank, lit(WORD_BITS))).alias("page"),
        lit(0).alias("used"),
    )
    pages = (
        union_by_name([taken_bits, empty_pages])
        .groupBy("nip", "cohort", "list", "page")
        .agg(bit_or("used").alias("used"))
    )

    candidate_ranks = sequence(
        page, page + least(bit_count("used") + top_k, lit(WORD_BITS)) - 1
    )
    untaken_ranks = pages.withColumn("rank", explode(candidate_ranks)).filter(
        ~has_bit(col("used"), rank)
    )
    return lookup_join(untaken_ranks, rankings, ["list", "rank"], nulls_match=["list"])
