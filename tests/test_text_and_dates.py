"""Tests for the text and date column functions. The malformed values are synthetic."""

from __future__ import annotations

import sys
from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cadresync.functions import dates, text
from cadresync.plans.employees import years_of_service
from tests.support import AS_OF, evaluate_column_function, create_dataframe


def assert_column_results(spark, column_func, expected: dict) -> None:
    assert evaluate_column_function(spark, column_func, expected) == list(
        expected.values()
    )


def test_blank_to_null_replaces_only_blanks_and_does_not_trim(spark):
    whitespace = [
        c
        for c in map(chr, range(sys.maxunicode))
        if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
    ]
    blanks = [None, "", *whitespace, "".join(whitespace)]
    non_blanks = [" a ", "\n0", "\u200b", "\ufeff", "😀"]
    assert_column_results(
        spark,
        text.blank_to_null,
        {**dict.fromkeys(blanks), **{value: value for value in non_blanks}},
    )


def test_only_leading_ascii_digits_are_stripped(spark):
    expected = {
        "12Audit": "Audit",
        "12. Audit": ". Audit",
        "3D 2": "D 2",
        "2019": "",
        " 1A": " 1A",
        "٣A": "٣A",
    }
    assert_column_results(spark, text.strip_leading_digits, {**expected, None: None})


def test_repair_float_key_preserves_integer_part_zeros_and_is_idempotent(spark):
    repaired = {
        "7.0": "7",
        "10.0": "10",
        "100.00": "100",
        "007.0": "007",
        "nAn": None,
        " ": None,
    }
    unchanged = {
        value: value
        for value in ["2019.5", "007", "2020.", " 1.0", "1.0\n", "-1.0", "nan ", None]
    }
    assert_column_results(spark, text.repair_float_key, {**repaired, **unchanged})
    assert_column_results(
        spark,
        lambda col: text.repair_float_key(text.repair_float_key(col)),
        {**repaired, **unchanged},
    )


def test_lower_ascii_and_ngrams_operate_on_code_points(spark):
    assert_column_results(spark, text.lower_ascii, {"ÉvA İ😀Z": "Éva İ😀z"})
    expected = {"ab": [], "aaaa": ["aaa"], "a😀\n😀b": ["a😀\n", "😀\n😀", "\n😀b"]}
    assert_column_results(spark, lambda col: text.character_ngrams(col, 3), expected)


def test_parse_timestamp_accepts_only_valid_iso_dates_in_range(spark):
    valid = ["2020-02-29", "1677-09-22", "2262-04-11 23:59:59", "2021-03-14 02:30:00"]
    malformed = [
        "",
        "2020",
        "2020-1-1",
        " 2020-01-01",
        "2020-01-01\n",
        "2020-01-01T00:00:00",
        "٢٠٢٠-01-01",
        None,
    ]
    out_of_range = [
        "2020-02-30",
        "0000-00-00",
        "9999-12-31",
        "1677-09-21 23:59:59",
        "2262-04-12",
        "2020-01-01 24:00:00",
    ]
    expected = {
        value: datetime.fromisoformat(value) for value in valid
    } | dict.fromkeys(malformed + out_of_range)
    assert_column_results(spark, dates.parse_timestamp, expected)


def test_parse_timestamp_uses_first_matching_format(spark):
    formats = ["dd/MM/yyyy", "MM/dd/yyyy", "yyyyMMdd HH.mm"]
    expected = {
        "02/03/2020": datetime(2020, 3, 2),
        "02/13/2020": datetime(2020, 2, 13),
        "20200102 07.30": datetime(2020, 1, 2, 7, 30),
        "20200102 07:30": None,
        "31/12/9999": None,
    }
    assert_column_results(
        spark, lambda col: dates.parse_timestamp(col, formats), expected
    )
    with pytest.raises(ValueError, match="needs yyyy, MM and dd"):
        dates.parse_timestamp(lit(""), ["yyyy"])


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.tuples(st.datetimes(), st.datetimes()), min_size=20))
def test_whole_days_between_floors_partial_days(spark, pairs):
    noon = datetime(2021, 3, 13, 12)
    offsets = [
        timedelta(0),
        timedelta(hours=23),
        timedelta(days=1),
        timedelta(days=-1),
        timedelta(microseconds=-1),
    ]
    pairs = pairs + [(noon, noon + offset) for offset in offsets]
    df = create_dataframe(spark, pairs, "a timestamp_ntz, b timestamp_ntz")
    days_df = df.select(dates.whole_days_between(F.col("a"), F.col("b")))
    assert [row[0] for row in days_df.collect()] == [
        (end - start).days for start, end in pairs
    ]


def test_years_of_service_uses_mean_year_length_and_truncates_toward_zero(spark):
    expected = {
        "2023-01-01": 0,
        "2020-01-01": 4,
        "2000-03-01": 23,
        "2024-06-01": 0,
        "2025-06-01": -1,
        None: 0,
    }
    boundary_cases = {"2022-12-31 18:10:48": 1, "2022-12-31 18:10:49": 0}
    assert_column_results(
        spark, lambda start: years_of_service(start, AS_OF), expected | boundary_cases
    )
