"""Expressions for parsing the date and timestamp formats used in health records.

A plain cast would turn '2015' into January 1 and could shift a date with a zone offset to another day.
These helpers never impute missing date parts and do not depend on the session time zone.
"""

from __future__ import annotations

from datetime import UTC, datetime

from chartloom.functions.text import ends_in_digit

_YEAR_PATTERN = r"(?!0000)\d{4}"
_TIME_AND_ZONE_PATTERN = r"T\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)"


def parse_iso_date(text: str) -> str:
    """Parse the first ten characters as a date; null unless they are a valid YYYY-MM-DD."""
    return rf"CASE WHEN {text} RLIKE r'^{_YEAR_PATTERN}-\d\d-\d\d' THEN try_cast(left({text}, 10) AS date) END"


def is_partial_date(text: str) -> str:
    """Check whether the entire string is a valid YYYY, YYYY-MM or YYYY-MM-DD."""
    return rf"({text} RLIKE r'^{_YEAR_PATTERN}(-\d\d){{0,2}}\z' AND try_cast({text} AS date) IS NOT NULL)"


def parse_date_number(text: str) -> str:
    """Parse a YYYYMMDD string as an integer; null unless it is eight digits starting with a valid year."""
    is_plausible = f"octet_length({text}) = 8 AND {text} >= '0001' AND {text} < ':' AND {ends_in_digit(text)}"
    return f"CASE WHEN {is_plausible} THEN try_cast({text} AS int) END"


def number_to_date(number: str) -> str:
    """Convert a `parse_date_number` result to a date; null if invalid. This is faster than parsing a date string."""
    year = f"int({number} div 10000)"
    month = f"int({number} div 100 % 100)"
    day = f"{number} % 100"
    is_leap = f"{year} % 4 = 0 AND ({year} % 100 <> 0 OR {year} % 400 = 0)"
    days_in_month = (
        f"if({month} = 2, 28 + int({is_leap}), 30 + ({month} + {month} div 8) % 2)"
    )
    is_valid = (
        f"{month} >= 1 AND {month} <= 12 AND {day} >= 1 AND {day} <= {days_in_month}"
    )
    return f"CASE WHEN {is_valid} THEN make_date({year}, {month}, {day}) END"


def parse_instant(text: str) -> str:
    """Parse an ISO 8601 date, time and zone offset as a timestamp; null for anything else."""
    pattern = rf"^{_YEAR_PATTERN}-\d\d-\d\d{_TIME_AND_ZONE_PATTERN}\z"
    return f"CASE WHEN {text} RLIKE r'{pattern}' THEN try_cast({text} AS timestamp) END"


def timestamp_literal(dt: datetime) -> str:
    """Format `dt` as a SQL timestamp literal, treating a naive datetime as UTC."""
    return f"TIMESTAMP '{dt.replace(tzinfo=dt.tzinfo or UTC).isoformat()}'"


def is_after(text: str, cutoff: datetime) -> str:
    """Check whether an instant string is strictly after `cutoff`; null if it is not a valid instant.

    Timestamps have microsecond precision, so any sub-microsecond remainder is rounded up.
    """
    round_up = rf"int({text} RLIKE r'\.\d{{6}}0*[1-9]')"
    return f"(unix_micros({parse_instant(text)}) + {round_up} > unix_micros({timestamp_literal(cutoff)}))"


def to_utc_date(timestamp: str) -> str:
    """Return the UTC calendar date of a timestamp."""
    micros = f"unix_micros({timestamp})"
    micros_per_day = 86_400_000_000
    return f"date_from_unix_date(int(({micros} - pmod({micros}, {micros_per_day})) div {micros_per_day}))"


def day_bin(day: str, width: int) -> str:
    """Return the index of the `width`-day bin that contains the date."""
    return f"floor(unix_date({day}) / {width})"
