"""Column functions for cleaning strings. Whitespace is never trimmed from non-blank values."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    isnan,
    lit,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    translate,
    when,
)

_ANY_VISIBLE_CHARACTER = r"\P{IsWhite_Space}"
_WHOLE_NUMBER_AS_FLOAT = r"\A([0-9]++)\.0++\z"
_NOT_A_NUMBER = r"(?i)\Anan\z"


def has_text(value: Column) -> Column:
    """Check whether the value contains anything other than Unicode whitespace. Return null for null input."""
    return value.rlike(_ANY_VISIBLE_CHARACTER)


def blank_to_null(value: Column) -> Column:
    """Replace empty and whitespace-only strings with null."""
    return when(has_text(value), value)


def nan_to_null(value: Column) -> Column:
    """Replace floating-point NaN with null, since Spark does not treat NaN as missing."""
    return when(~isnan(value), value)


def strip_leading_digits(value: Column) -> Column:
    """Remove only the leading ASCII digits, e.g. '12. Audit' becomes '. Audit'."""
    return ltrim(value, lit(string.digits))


def lower_ascii(value: Column) -> Column:
    """Lowercase only A-Z, so the result is locale-independent and keeps its length."""
    return translate(value, string.ascii_uppercase, string.ascii_lowercase)


def key_text(value: Column) -> Column:
    """Cast a key to string for comparison. Compared numerically, '007' would match 7 and 'n/a' would fail."""
    return value.cast("string")


def repair_float_key(value: Column) -> Column:
    """Restore a key that was coerced to float: '2020.0' becomes '2020' and 'NaN' becomes null."""
    normalized_key = regexp_replace(value, _WHOLE_NUMBER_AS_FLOAT, "$1")
    return when(has_text(value) & ~value.rlike(_NOT_A_NUMBER), normalized_key)


def character_ngrams(value: Column, size: int) -> Column:
    """Return the distinct n-grams of `size` code points, or an empty array if the string is shorter."""
    ngram_pattern = lit(f"(?s)(?=(.{{{size}}})).")
    return array_distinct(regexp_extract_all(value, ngram_pattern, 1))


def words(value: Column) -> Column:
    """Tokenize a string into sequences of Unicode letters, lowercasing ASCII letters."""
    return regexp_extract_all(lower_ascii(value), lit(r"\p{L}+"), 0)
