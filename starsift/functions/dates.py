"""Date parsing and helpers for app store and spreadsheet data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions.text import trim_whitespace

# Years outside this range are typos and would overflow nanosecond timestamps in downstream tools.
MIN_YEAR = 1678
MAX_YEAR = 2261

_ISO_DATE_PATTERN = r"\A(\d{4}-\d{2}-\d{2})(?:[T ]|\z)"
_US_DATE_PATTERN = r"\A(\d{1,2})/(\d{1,2})/(\d{4})\z"


def parse_date(date_str: Column | str, extra_formats: Sequence[str] = ()) -> Column:
    """Parse a date string, returning null if it is unparseable.

    Tries ``YYYY-MM-DD`` with an optional time suffix, then ``M/D/YYYY``, then the Spark datetime patterns in
    ``extra_formats``. Times and zone offsets are ignored, so the session time zone never shifts the date.
    """
    trimmed = trim_whitespace(date_str)
    iso_date = F.regexp_extract(trimmed, _ISO_DATE_PATTERN, 1)
    us_date = F.regexp_replace(
        F.regexp_extract(trimmed, _US_DATE_PATTERN, 0), _US_DATE_PATTERN, "$3-$1-$2"
    )
    return F.coalesce(
        iso_date.try_cast("date"),
        us_date.try_cast("date"),
        *(F.try_to_date(trimmed, pattern) for pattern in extra_formats),
    )


def null_if_out_of_range(date_col: Column) -> Column:
    """Return the date, or null if its year is outside ``MIN_YEAR`` to ``MAX_YEAR``."""
    return F.when(F.year(date_col).between(MIN_YEAR, MAX_YEAR), date_col)


def date_or_today(value: date | None) -> Column:
    """Return ``value`` as a date column, or the current date if it is ``None``."""
    return F.current_date() if value is None else F.to_date(F.lit(value.isoformat()))


def month_index(date_col: Column | str) -> Column:
    """Return an index that increases by exactly one per calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)
