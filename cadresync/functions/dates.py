"""Date and duration expressions. Timestamps are `timestamp_ntz`, so the session time zone has no effect."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    extract,
    lit,
    make_dt_interval,
    regexp_replace,
    when,
)

ISO_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss")
DAY_FIRST_FORMATS = ("dd-MM-yyyy", "dd/MM/yyyy")

# The range of whole days that a nanosecond timestamp can represent. Dates outside it, such as
# 9999-12-31, are sentinel values for "unknown".
FIRST_VALID_TIME = "1677-09-22"
LAST_VALID_TIME = "2262-04-11 23:59:59"

# A mean Gregorian year of 365.2425 days.
SECONDS_PER_YEAR = 31_556_952

_FORMAT_TOKEN = re.compile("yyyy|MM|dd|HH|mm|ss")


def timestamp_literal(timestamp: datetime) -> Column:
    """Return the wall-clock time of `timestamp` as a `timestamp_ntz` literal."""
    return lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def date_stamp(timestamp: datetime) -> Column:
    """Return the date of `timestamp` as a yyyy-MM-dd string literal, as stored in `last_updated` columns."""
    return lit(timestamp.date().isoformat())


def matches_date_format(text: Column, layouts: Sequence[str] = ISO_FORMATS) -> Column:
    """Check whether `text` fully matches a format in `layouts`, without validating the date itself."""
    return text.rlike(_build_format_regex(*layouts))


def parse_timestamp(text: Column, layouts: Sequence[str] = ISO_FORMATS) -> Column:
    """Parse `text` with the first format in `layouts` that succeeds, or return null.

    A format consists of yyyy, MM and dd, optionally HH, mm and ss, and literal separators.
    Invalid dates and sentinel values outside the valid range also yield null.
    """
    iso_layouts = [layout for layout in layouts if layout in ISO_FORMATS]
    candidates = []
    for layout in layouts:
        if layout not in iso_layouts:
            candidates.append(_rewrite_as_iso(text, layout))
        elif layout == iso_layouts[0]:
            candidates.append((matches_date_format(text, iso_layouts), text))
    return coalesce(
        *(
            when(
                is_match & iso_text.between(FIRST_VALID_TIME, LAST_VALID_TIME), iso_text
            ).try_cast("timestamp_ntz")
            for is_match, iso_text in candidates
        )
    )


def whole_days_between(start: Column, end: Column) -> Column:
    """Return `end - start` in days, floored: 12 hours gives 0 even across midnight, and -1 hour gives -1."""
    elapsed = end - start
    days = extract(lit("DAY"), elapsed)
    return (days - (elapsed < make_dt_interval(days)).cast("int")).cast("long")


def years_until(start: Column, as_of: datetime) -> Column:
    """Return the signed, fractional number of mean Gregorian years from `start` to `as_of`."""
    seconds = (timestamp_literal(as_of) - start).cast("long")
    return seconds / SECONDS_PER_YEAR


def whole_years_until(start: Column, as_of: datetime) -> Column:
    """Return `years_until` truncated toward zero. 365 days is less than a mean year, so it gives 0."""
    return years_until(start, as_of).cast("long")


def _build_format_regex(*layouts: str) -> str:
    """Build an anchored regex matching any of the formats, with a capture group for each token."""
    pattern = _FORMAT_TOKEN.sub(
        lambda match: f"([0-9]{{{len(match[0])}}})", "|".join(map(re.escape, layouts))
    )
    return rf"\A(?:{pattern})\z"


def _rewrite_as_iso(text: Column, layout: str) -> tuple[Column, Column]:
    """Return whether `text` matches `layout`, and `text` rewritten in ISO format."""
    group_refs = {
        token: f"${i}" for i, token in enumerate(_FORMAT_TOKEN.findall(layout), start=1)
    }
    if not {"yyyy", "MM", "dd"} <= group_refs.keys():
        raise ValueError(f"date layout {layout!r} needs yyyy, MM and dd")
    replacement = _FORMAT_TOKEN.sub(
        lambda match: group_refs.get(match[0], "00"), ISO_FORMATS[-1]
    )
    return matches_date_format(text, [layout]), regexp_replace(
        text, _build_format_regex(layout), replacement
    )
