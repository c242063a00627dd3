"""Numeric helpers and constants shared by all reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores are rounded to this precision before comparison, so floating-point summation order cannot change a label or rank.
COMPARISON_DECIMALS = 9

MIN_POSITIVE_RATING = 4
MAX_NEGATIVE_RATING = 2


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return F.nanvl(value, F.lit(None))


def percentage(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage (0 to 100) of ``total``, or null if ``total`` is 0."""
    return F.try_divide(F.try_multiply(F.lit(100.0), part), total)


def format_rating(rating: Column | str) -> Column:
    """Format a rating as a category label without a trailing ``.0``, e.g. ``4`` or ``4.5``."""
    return F.regexp_replace(F.call_function("string", rating), r"\.0\z", "")


def map_rating_polarity(rating: Column | str, positive: str, negative: str) -> Column:
    """Map ratings of 4 or more to ``positive``, 2 or less to ``negative``, and other or missing ratings to null."""
    stars = nan_to_null(rating)
    return F.when(stars >= MIN_POSITIVE_RATING, positive).when(
        stars <= MAX_NEGATIVE_RATING, negative
    )
