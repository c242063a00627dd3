"""Reconcile stored reviews against their source, and compare rescored reviews with their previous sentiment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.arrays import empty_string_array
from starsift.functions.numbers import nan_to_null
from starsift.operators.facts import (
    REVIEW_COLUMNS,
    build_bank_lookup,
    to_fact_rows,
    filter_valid_ids,
)
from starsift.plans.ranking import deduplicate
from starsift.schemas import REVIEW_ORDER, ROW_KEY, Schema
from starsift.validation import require_columns

STATUSES = EQUAL, DIFFERS, NOT_LOADED, UNKNOWN_BANK, STORED_ONLY = (
    "equal",
    "differs",
    "not_loaded",
    "unknown_bank",
    "stored_only",
)
COMPARED_COLUMNS = ("bank_id", "review_text", "rating", "review_date")

PREVIOUS_SENTIMENT_SCHEMA: Schema = {
    "review_id": "string",
    "previous_label": "string",
    "previous_score": "double",
}


def reconcile_reviews(
    reviews: DataFrame, app_info: DataFrame, banks: DataFrame, stored: DataFrame
) -> DataFrame:
    """Compare processed reviews with the fact table, returning a ``status`` and both sides' values per ``review_id``.

    Source rows are prepared as in a load: deduplicated to the earliest version, trimmed and joined to their bank id.
    An id found only in the source is ``not_loaded``, or ``unknown_bank`` if its bank lookup fails. For ids on both
    sides, ``differing_columns`` lists the columns that fail null-safe equality, treating NaN as null. Each side is
    shuffled once.
    """
    require_columns(reviews, REVIEW_COLUMNS, "processed reviews")
    require_columns(stored, ("review_id", *COMPARED_COLUMNS), "the fact table")
    deduplicated = deduplicate(
        filter_valid_ids(reviews.select(*REVIEW_COLUMNS)), ["review_id"], REVIEW_ORDER
    )
    source = to_fact_rows(deduplicated, build_bank_lookup(app_info, banks), "left")

    values = F.struct(
        *(
            nan_to_null(name).alias(name) if name == "rating" else name
            for name in COMPARED_COLUMNS
        )
    )
    joined = source.select("review_id", ROW_KEY, values.alias("source")).join(
        stored.select("review_id", values.alias("stored")), "review_id", "full"
    )
    mismatches = (
        F.when(~F.expr(f"source.{name} <=> stored.{name}"), name)
        for name in COMPARED_COLUMNS
    )
    differing_columns = F.when(
        F.isnotnull("source") & F.isnotnull("stored"),
        F.array_compact(F.array(*mismatches)),
    )
    status = (
        F.when(F.isnull("source"), STORED_ONLY)
        .when(
            F.isnull("stored"),
            F.when(F.isnull("source.bank_id"), UNKNOWN_BANK).otherwise(NOT_LOADED),
        )
        .when(F.size(differing_columns) > 0, DIFFERS)
        .otherwise(EQUAL)
    )
    return joined.select(
        "review_id",
        status.alias("status"),
        F.coalesce(differing_columns, empty_string_array()).alias("differing_columns"),
        ROW_KEY,
        *(
            F.col(side)[name].alias(f"{side}_{name}")
            for name in COMPARED_COLUMNS
            for side in ("source", "stored")
        ),
    )


def with_previous_sentiment(reviews: DataFrame, previous: DataFrame) -> DataFrame:
    """Join rescored reviews to their previous label and score, and add a ``label_changed`` flag."""
    joined = reviews.join(previous.select(*PREVIOUS_SENTIMENT_SCHEMA), "review_id")
    return joined.withColumn(
        "label_changed", F.expr("NOT sentiment_label <=> previous_label")
    )


def label_changes(comparison: DataFrame) -> DataFrame:
    """Count reviews per bank and label transition (previous to current), including unchanged labels."""
    return comparison.groupBy("bank_id", "previous_label", "sentiment_label").agg(
        F.count("*").alias("review_count")
    )
