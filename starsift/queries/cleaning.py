"""Queries for the review cleaning pipeline, its individual steps and data profiling."""

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs import preprocess
from starsift.operators import cleaning, profiling
from starsift.plans.ranking import deduplicate
from starsift.queries.tables import RUN_DATE, AnalysisTables
from starsift.schemas import ROW_KEY


def preprocess_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Run the cleaning job and return the processed reviews."""
    tables = AnalysisTables(spark, folder)
    output_path = f"{tables.output_folder}/processed_reviews"
    return preprocess.preprocess_reviews(
        spark, tables.path("raw_reviews"), output_path, RUN_DATE
    ).reviews


def import_exported_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Import and clean a CSV export that has no ``ingest_seq``, numbering the reviews in file order."""
    tables = AnalysisTables(spark, folder)
    csv_path = tables.stage(
        "export.csv", tables.read("raw_reviews").orderBy(ROW_KEY).drop(ROW_KEY)
    )
    result = preprocess.import_exported_reviews(
        spark, csv_path, f"{tables.output_folder}/processed_reviews", RUN_DATE
    )
    return result.reviews.selectExpr(f"{ROW_KEY} AS record_no", f"* EXCEPT ({ROW_KEY})")


def conform_raw_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Validate that the raw reviews have the required columns, and trim all string columns."""
    raw_df = spark.read.parquet(AnalysisTables(spark, folder).path("raw_reviews"))
    return cleaning.standardize_table(
        raw_df, cleaning.REQUIRED_COLUMNS, text_column="review_text"
    )


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """Clean each raw review's text and flag whether it meets the minimum length."""
    cleaned_df = cleaning.with_clean_text(AnalysisTables(spark, folder).raw_texts())
    return cleaned_df.select(
        ROW_KEY, "clean_text", "text_length", cleaning.is_long_enough().alias("is_kept")
    )


def normalize_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize each raw review's date and flag whether it defaulted to the run date."""
    normalized_df = cleaning.normalize_dates(
        AnalysisTables(spark, folder).read("raw_reviews"), RUN_DATE
    )
    return normalized_df.select(ROW_KEY, "review_date", "date_defaulted")


def fill_missing_values(spark: SparkSession, folder: str) -> DataFrame:
    """Fill in missing ratings, replies and versions in the raw reviews."""
    filled_df = cleaning.impute_ratings(
        cleaning.fill_defaults(AnalysisTables(spark, folder).read("raw_reviews"))
    )
    return filled_df.select(
        ROW_KEY,
        "bank_name",
        "rating",
        "rating_imputed",
        "reply_content",
        "review_version",
    )


def missing_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile missing replies, versions and ratings in each bank's raw reviews."""
    profile_df = profiling.profile_missing_values(
        AnalysisTables(spark, folder).read("raw_reviews")
    )
    return profile_df.select(
        "bank_name",
        "column_name",
        "total_reviews",
        "missing_count",
        "missing_percentage",
    )


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate by review ID, keeping the first ingested record (the version before any edits)."""
    reviews_with_id_df = (
        AnalysisTables(spark, folder).read("raw_reviews").filter("review_id != ''")
    )
    return deduplicate(reviews_with_id_df, ["review_id"], [ROW_KEY])


def duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicates among reviews that meet the minimum length, and report the largest duplicate group's size."""
    filtered_df = cleaning.filter_short_reviews(
        AnalysisTables(spark, folder).raw_texts()
    )
    return profiling.count_duplicates(filtered_df, cleaning.DEDUP_KEY)


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count each bank's too-short, duplicate and kept rows, along with imputed ratings and defaulted dates."""
    return cleaning.build_cleaning_audit(
        AnalysisTables(spark, folder).read("raw_reviews")
    )


def rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count processed reviews per star rating, overall and per bank."""
    return profiling.rating_distribution(
        AnalysisTables(spark, folder).processed_reviews()
    )


def reviews_per_bank(spark: SparkSession, folder: str) -> DataFrame:
    """Count processed reviews per bank code."""
    return profiling.reviews_per_bank(AnalysisTables(spark, folder).processed_texts())


def text_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 50-bin histogram of cleaned text length per bank, with the same bin edges for all banks."""
    return profiling.text_length_histogram(
        AnalysisTables(spark, folder).processed_texts()
    )


def text_length_density(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a kernel density estimate of cleaned text length per bank, at 200 grid points."""
    return profiling.estimate_text_length_density(
        AnalysisTables(spark, folder).processed_texts()
    )


def approx_bank_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate distinct review counts, distinct user counts and text length statistics per bank."""
    return profiling.approx_bank_profile(
        AnalysisTables(spark, folder).read("raw_reviews")
    )
