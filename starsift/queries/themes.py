"""Queries that analyze review themes by bank, rating and sentiment."""

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs import themes as theme_jobs
from starsift.operators import bank_themes, theme_stats, themes
from starsift.operators.bank_themes import (
    EXAMPLES_PER_THEME,
    MIN_THEMES_PER_BANK,
    bank_theme_profiles,
)
from starsift.plans.reuse import materialize
from starsift.queries.tables import AnalysisTables
from starsift.schemas import REVIEW_ORDER, ROW_KEY


def _build_theme_profiles(tables: AnalysisTables) -> DataFrame:
    return bank_theme_profiles(
        themes.assign_themes(tables.processed_texts(), tables.taxonomy)
    )


def _build_theme_profiles_with_examples(tables: AnalysisTables) -> DataFrame:
    themed_reviews = themes.assign_themes(tables.processed_texts(), tables.taxonomy)
    materialized = materialize(
        themed_reviews.select(
            "bank_name", *REVIEW_ORDER, "clean_text", "identified_themes"
        )
    )
    return bank_theme_profiles(materialized, EXAMPLES_PER_THEME)


def theme_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the score and matched keywords for each raw review and matching theme."""
    tables = AnalysisTables(spark, folder)
    scores = themes.theme_scores(tables.raw_texts(), tables.taxonomy, "review_text")
    return scores.select(ROW_KEY, "theme", "theme_score", "matched_keywords")


def assign_themes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each raw review its one to three highest-scoring themes."""
    tables = AnalysisTables(spark, folder)
    themed_reviews = themes.assign_themes(
        tables.raw_texts(), tables.taxonomy, "review_text"
    )
    return themed_reviews.select(ROW_KEY, "identified_themes", "matched_themes")


def run_thematic_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Run the theme job and return each processed review's keywords and themes. Also writes the per-bank outputs."""
    tables = AnalysisTables(spark, folder)
    columns = (*REVIEW_ORDER, "review_id", "clean_text", "bank_name", "rating")
    processed_path = tables.stage(
        "processed_reviews", tables.processed_reviews().select(*columns)
    )
    result = theme_jobs.run_thematic_analysis(
        spark, processed_path, tables.output_folder, tables.resources()
    )
    return result.reviews.drop("review_date")


def top_themes_by_bank(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most mentioned themes per bank, computed from raw reviews."""
    return bank_themes.top_themes_by_bank(
        _build_theme_profiles(AnalysisTables(spark, folder))
    )


def theme_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three earliest processed reviews for each of a bank's top themes."""
    return bank_themes.theme_examples(
        _build_theme_profiles_with_examples(AnalysisTables(spark, folder))
    )


def theme_summary_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot each bank's top five themes, with a count and an example each, into one row, and append a total row."""
    return bank_themes.theme_summary_wide(
        materialize(_build_theme_profiles_with_examples(AnalysisTables(spark, folder)))
    )


def theme_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bank's top two themes, their share of reviews, and the bank's theme coverage."""
    return bank_themes.theme_metrics(
        _build_theme_profiles(AnalysisTables(spark, folder))
    )


def coverage_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Check that there are enough processed reviews, themes and examples for a reliable theme analysis."""
    return bank_themes.coverage_checks(
        _build_theme_profiles(AnalysisTables(spark, folder))
    )


def theme_report(spark: SparkSession, folder: str) -> DataFrame:
    """Export the JSON theme report and return its summary metrics and coverage checks, read back from the file."""
    tables = AnalysisTables(spark, folder)
    profiles = materialize(_build_theme_profiles_with_examples(tables))
    report = theme_jobs.export_theme_report(
        profiles, tables.taxonomy, f"{tables.output_folder}/{theme_jobs.REPORT}"
    )

    def count_banks_with_min_themes(field: str) -> str:
        return f"bigint(size(filter(map_values(bank_analysis), bank -> size(bank.{field}) >= {MIN_THEMES_PER_BANK})))"

    return report.selectExpr(
        "summary.total_reviews",
        "bigint(summary.unique_themes) AS unique_themes",
        "summary.average_themes_per_review",
        "map_keys(summary.theme_distribution) AS top_themes",
        "compliance_check.min_400_reviews",
        "bigint(size(bank_analysis)) AS bank_count",
        f"{count_banks_with_min_themes('top_themes')} AS banks_with_2_themes",
        f"{count_banks_with_min_themes('theme_examples')} AS banks_with_2_examples",
        "compliance_check.min_2_themes_per_bank",
        "compliance_check.theme_examples_provided",
    )


def theme_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most mentioned themes in stored reviews, with their percentage of reviews and of mentions."""
    return theme_stats.theme_distribution(
        AnalysisTables(spark, folder).themed_stored_reviews()
    )


def theme_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count of stored reviews with a theme, the distinct theme count and the average themes per review."""
    return theme_stats.theme_overview(
        AnalysisTables(spark, folder).themed_stored_reviews()
    )


def bank_theme_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return mention counts by bank and theme for a heatmap of the stored reviews."""
    tables = AnalysisTables(spark, folder)
    profiles = bank_theme_profiles(tables.with_banks(tables.themed_stored_reviews()))
    return bank_themes.bank_theme_matrix(materialize(profiles))


def theme_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often pairs of themes co-occur in the same stored review."""
    return theme_stats.theme_cooccurrence(
        AnalysisTables(spark, folder).themed_stored_reviews()
    )


def theme_rating_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return box plot statistics of the star ratings for the five most mentioned themes."""
    return theme_stats.theme_rating_quartiles(
        AnalysisTables(spark, folder).themed_stored_reviews()
    )


def theme_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten themes by mean stored sentiment score, among those with at least five mentions."""
    return theme_stats.theme_sentiment(
        AnalysisTables(spark, folder).themed_stored_reviews()
    )


def theme_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count positive, neutral and negative stored reviews for the five most mentioned themes."""
    return theme_stats.theme_label_counts(
        AnalysisTables(spark, folder).themed_stored_reviews()
    )


def theme_polarity_contrast(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the top five themes of positive stored reviews with the top five of negative ones."""
    return theme_stats.theme_polarity_contrast(
        AnalysisTables(spark, folder).themed_stored_reviews()
    )


def top_themes_by_polarity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three themes of positive and of negative stored reviews, with their share of mentions."""
    return theme_stats.top_themes_by_polarity(
        AnalysisTables(spark, folder).themed_stored_reviews()
    )
