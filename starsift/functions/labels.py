"""Sentiment labels and their mapping to and from scores between -1 and 1."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions.arrays import let
from starsift.functions.numbers import COMPARISON_DECIMALS, nan_to_null, percentage

POSITIVE = "positive"
NEUTRAL = "neutral"
NEGATIVE = "negative"
LABELS = (POSITIVE, NEUTRAL, NEGATIVE)

DEFAULT_THRESHOLD = 0.5


def label_by_threshold(
    score: Column | str, threshold: float = DEFAULT_THRESHOLD
) -> Column:
    """Label a score positive if strictly above ``threshold``, negative if strictly below ``-threshold``, else neutral."""
    return let(
        F.round(nan_to_null(score), COMPARISON_DECIMALS),
        lambda value: F.when(value > threshold, POSITIVE)
        .when(value < -threshold, NEGATIVE)
        .otherwise(NEUTRAL),
    )


def signed_score(label: Column, confidence: Column) -> Column:
    """Return ``confidence`` for a positive label, ``-confidence`` for a negative label, and 0 otherwise."""
    return (
        F.when(label == POSITIVE, confidence)
        .when(label == NEGATIVE, -confidence)
        .otherwise(0.0)
    )


def has_label(label: str) -> Column:
    """Return a null-safe check that ``sentiment_label`` equals ``label``."""
    return F.equal_null("sentiment_label", F.lit(label))


def label_counts(suffix: str = "count") -> list[Column]:
    """Return the row count aggregates ``positive_<suffix>``, ``neutral_<suffix>`` and ``negative_<suffix>``."""
    return [F.count_if(has_label(label)).alias(f"{label}_{suffix}") for label in LABELS]


def label_percentages(*labels: str) -> list[Column]:
    """Return a ``<label>_percentage`` aggregate per label. The denominator includes the group's unlabelled rows."""
    return [
        percentage(F.count_if(has_label(label)), F.count("*")).alias(
            f"{label}_percentage"
        )
        for label in labels
    ]
