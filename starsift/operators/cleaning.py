"""Preprocessing of raw reviews: fill missing values, clean text, parse dates and deduplicate."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.dates import date_or_today, null_if_out_of_range, parse_date
from starsift.functions.numbers import nan_to_null
from starsift.functions.text import clean_text, trim_whitespace
from starsift.plans.joins import join_lookup
from starsift.plans.ranking import deduplicate, deduplicate_with_count
from starsift.plans.reuse import with_pushdown_barrier
from starsift.plans.sizing import repartition_small_scan
from starsift.schemas import NOT_AVAILABLE, ROW_KEY, UNKNOWN_BANK, quoted
from starsift.validation import require_columns, require_rows

REQUIRED_COLUMNS = (
    "review_id",
    "review_text",
    "rating",
    "review_date",
    "bank_code",
    "bank_name",
    "source",
    "reply_content",
    "review_version",
)

# Cleaned texts of this length or less ("ok", "nice!") are too short to analyse.
SHORT_TEXT_LENGTH = 5

# Rows that match on these columns are duplicates. An edited review keeps its id but counts as a separate record.
DEDUP_KEY = ("review_id", "clean_text")


def standardize_table(
    df: DataFrame, required_columns: Iterable[str], text_column: str | None = None
) -> DataFrame:
    """Prepare a table for loading: lowercase the column names, trim strings and replace NaN with null.

    Raises if the table is empty or a required column is missing. ``text_column`` is always cast to string.
    """
    renamed = df.toDF(*(name.lower() for name in df.columns))
    require_columns(renamed, required_columns)
    require_rows(renamed)

    def standardize_column(name: str, data_type: str) -> Column | str:
        if data_type == "string" or name == text_column:
            return trim_whitespace(F.col(quoted(name)).cast("string")).alias(name)
        return (
            nan_to_null(quoted(name)).alias(name)
            if data_type in ("double", "float")
            else quoted(name)
        )

    return renamed.select(
        *(standardize_column(name, data_type) for name, data_type in renamed.dtypes)
    )


def fill_defaults(reviews: DataFrame) -> DataFrame:
    """Fill null replies with an empty string and null app versions with ``N/A``."""
    return reviews.fillna({"reply_content": "", "review_version": NOT_AVAILABLE})


def compute_median_ratings(reviews: DataFrame) -> DataFrame:
    """Compute each bank's exact ``median_rating`` from its review counts per star rating."""
    rated = reviews.filter(
        "bank_name IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)"
    )
    counts = rated.groupBy("bank_name", "rating").count()
    return counts.groupBy("bank_name").agg(
        F.expr("percentile(rating, 0.5, count) AS median_rating")
    )


def impute_ratings(reviews: DataFrame, medians: DataFrame | None = None) -> DataFrame:
    """Impute missing ratings with the bank's median and flag them in ``rating_imputed``.

    By default, ``medians`` is computed from ``reviews``. A missing rating stays null if its bank has no median.
    """
    medians = compute_median_ratings(reviews) if medians is None else medians
    joined = join_lookup(reviews, medians, ["bank_name"], "left", salt_by=[ROW_KEY])
    original_rating = nan_to_null("rating")
    imputed = joined.withColumn(
        "rating_imputed", F.isnull(original_rating) & F.isnotnull("median_rating")
    )
    imputed = imputed.withColumn("rating", F.coalesce(original_rating, "median_rating"))
    return imputed.select(
        *map(quoted, reviews.drop("rating_imputed").columns), "rating_imputed"
    )


def with_clean_text(reviews: DataFrame, text_column: str = "review_text") -> DataFrame:
    """Add ``clean_text`` and its ``text_length``."""
    cleaned = with_pushdown_barrier(reviews, "clean_text", clean_text(text_column))
    return cleaned.withColumn("text_length", F.expr("bigint(length(clean_text))"))


def is_long_enough() -> Column:
    """Return a predicate that is true when ``text_length`` exceeds ``SHORT_TEXT_LENGTH``."""
    return F.col("text_length") > SHORT_TEXT_LENGTH


def filter_short_reviews(
    reviews: DataFrame, text_column: str = "review_text"
) -> DataFrame:
    """Clean the text and drop short reviews, including entirely non-Latin ones, which are empty after cleaning."""
    return with_clean_text(reviews, text_column).filter(is_long_enough())


def normalize_dates(
    reviews: DataFrame, run_date: date | None = None, extra_formats: Sequence[str] = ()
) -> DataFrame:
    """Parse ``review_date`` as a date. Invalid values default to ``run_date`` and are flagged in ``date_defaulted``."""
    parsed = reviews.withColumn(
        "review_date", parse_date(F.expr("string(review_date)"), extra_formats)
    )
    valid_date = null_if_out_of_range(F.col("review_date"))
    return parsed.withColumns(
        {
            "review_date": F.coalesce(valid_date, date_or_today(run_date)),
            "date_defaulted": F.isnull(valid_date),
        }
    )


def preprocess_reviews(
    raw_reviews: DataFrame,
    run_date: date | None = None,
    *,
    date_formats: Sequence[str] = (),
    copies: str | None = None,
    with_ratings: bool = True,
) -> DataFrame:
    """Drop short reviews, deduplicate (keeping the first occurrence), fill missing values and parse dates.

    Bank medians are computed over all raw rows, including dropped ones. Filtering runs before imputation, which gives
    the same result with less work. If set, ``copies`` names an output column that counts the raw rows per review.
    With ``with_ratings=False``, the rating column is dropped, which avoids computing and joining the medians.
    """
    require_columns(raw_reviews, (ROW_KEY, *REQUIRED_COLUMNS), "raw reviews")
    candidates = filter_short_reviews(repartition_small_scan(raw_reviews, ROW_KEY))
    if copies:
        deduplicated = deduplicate_with_count(candidates, DEDUP_KEY, [ROW_KEY], copies)
    else:
        deduplicated = deduplicate(candidates, DEDUP_KEY, [ROW_KEY])
    reviews = (
        impute_ratings(deduplicated, compute_median_ratings(raw_reviews))
        if with_ratings
        else deduplicated.drop("rating")
    )
    return normalize_dates(fill_defaults(reviews), run_date, date_formats).drop(
        "rating_imputed", "date_defaulted"
    )


def build_cleaning_audit(raw_reviews: DataFrame) -> DataFrame:
    """Reconcile each bank's raw rows into short, duplicate and kept counts, and count imputed ratings and dates.

    The text is cleaned and shuffled only once: each bank's short rows form one extra group during deduplication,
    and the duplicate count is derived by subtracting short and kept rows from the bank's raw total.
    """
    long_enough = is_long_enough()
    classified = with_clean_text(repartition_small_scan(raw_reviews, ROW_KEY)).select(
        ROW_KEY,
        "bank_name",
        "rating",
        "review_date",
        *(F.when(long_enough, F.col(name)).alias(name) for name in DEDUP_KEY),
        F.when(~long_enough, F.col("bank_name")).alias("short_in_bank"),
    )
    groups = deduplicate_with_count(
        classified, [*DEDUP_KEY, "short_in_bank"], [ROW_KEY], "members"
    )
    imputed = normalize_dates(
        impute_ratings(groups, compute_median_ratings(raw_reviews))
    )
    imputed = imputed.withColumn("kept", F.isnotnull("clean_text"))

    bank = F.coalesce("bank_name", F.lit(UNKNOWN_BANK)).alias("bank_name")
    outcome_counts = imputed.groupBy(bank).agg(
        F.expr("sum(if(kept, 0, members)) AS short_rows"),
        F.expr("count_if(kept) AS kept_rows"),
        F.expr("count_if(kept AND rating_imputed) AS imputed_ratings"),
        F.expr("count_if(kept AND date_defaulted) AS defaulted_dates"),
        F.expr("count(DISTINCT review_id) AS distinct_review_ids"),
    )
    raw_counts = raw_reviews.groupBy(bank).agg(F.count("*").alias("raw_rows"))
    audit = raw_counts.join(outcome_counts, "bank_name", "left").fillna(0)
    return audit.selectExpr(
        "bank_name",
        "raw_rows",
        "short_rows",
        "raw_rows - short_rows - kept_rows AS duplicate_rows",
        "kept_rows",
        "imputed_ratings",
        "defaulted_dates",
        "distinct_review_ids",
    )
