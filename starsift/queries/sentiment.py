"""Sentiment scoring and summary statistics queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starsift.functions import labels
from starsift.jobs import sentiment as sentiment_jobs
from starsift.operators import sentiment, sentiment_stats
from starsift.plans.ranking import sample_rows
from starsift.plans.reuse import materialize
from starsift.queries.tables import AnalysisTables
from starsift.schemas import ROW_KEY

HOLDOUT_FROM = date(2024, 7, 1)

_REVIEW = (ROW_KEY, "review_id", "bank_name", "rating", "review_date")
_RESULT = ("sentiment_label", "sentiment_score")


def score_with_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score each raw review with the supplied model and return its label, confidence and signed score."""
    tables = AnalysisTables(spark, folder)
    scored_df = sentiment.score_with_model(
        tables.raw_texts(), tables.model, "review_text"
    )
    return scored_df.select(ROW_KEY, "sentiment_label", "confidence", "sentiment_score")


def score_with_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    """Score and label each raw review by mean word polarity, accounting for intensifiers and negations."""
    tables = AnalysisTables(spark, folder)
    scored_df = sentiment.score_with_lexicon(
        tables.raw_texts(), tables.lexicon, "review_text"
    )
    return scored_df.select(
        ROW_KEY, "matched_words", "sentiment_score", "sentiment_label"
    )


def score_with_both(spark: SparkSession, folder: str) -> DataFrame:
    """Score each raw review with both the model and the lexicon, and flag whether their labels agree."""
    tables = AnalysisTables(spark, folder)
    scored_df = sentiment.score_with_both(
        tables.raw_texts(), tables.model, tables.lexicon, "review_text"
    )
    method_cols = ("model_label", "model_score", "lexicon_label", "lexicon_score")
    return scored_df.select(ROW_KEY, *method_cols, "sentiment_agreement", *_RESULT)


def method_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-tabulate model and lexicon labels over all processed reviews and compute the agreement rate."""
    tables = AnalysisTables(spark, folder)
    scored_df = sentiment.score_with_both(
        tables.processed_texts(), tables.model, tables.lexicon
    )
    return sentiment_stats.compute_method_agreement(scored_df)


def compare_methods(spark: SparkSession, folder: str) -> DataFrame:
    """Compare model and lexicon results on a deterministic sample of 1,000 raw reviews."""
    tables = AnalysisTables(spark, folder)
    raw_path = tables.path("raw_reviews")
    output_path = f"{tables.output_folder}/method_comparison"
    return sentiment_jobs.compare_methods(
        spark, raw_path, output_path, tables.resources(), "review_text"
    ).sample


def run_sentiment_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Run the sentiment job on the processed reviews, write its summary and report, and return the scored reviews."""
    tables = AnalysisTables(spark, folder)
    processed_path = tables.stage("processed_reviews", tables.processed_reviews())
    result = sentiment_jobs.run_sentiment_analysis(
        spark, processed_path, tables.output_folder, tables.resources()
    )
    return result.reviews.select(
        *_REVIEW, "review_version", "clean_text", *_RESULT, "analysis_method"
    )


def sentiment_report(spark: SparkSession, folder: str) -> DataFrame:
    """Export the JSON sentiment report for both methods and return its key metrics, read back from the file."""
    tables = AnalysisTables(spark, folder)
    scored_df = sentiment.score_with_both(
        tables.processed_reviews(), tables.model, tables.lexicon
    )
    materialized_df = materialize(
        scored_df.select(*_REVIEW, "clean_text", *_RESULT, "sentiment_agreement")
    )
    report_df = sentiment_jobs.export_sentiment_report(
        materialized_df, f"{tables.output_folder}/{sentiment_jobs.REPORT_FILE}", "both"
    )
    overall_cols = [
        name
        for name in report_df.select("summary.overall.*").columns
        if name != "confidence_threshold"
    ]
    return report_df.selectExpr(
        "analysis_method",
        "confidence_threshold",
        *(f"summary.overall.{name}" for name in overall_cols),
        "method_comparison.agreement_rate",
        "bigint(size(summary.by_rating)) AS rating_groups",
        "aggregate(map_values(summary.by_bank_and_rating), 0L, (n, bank) -> n + size(bank)) AS bank_rating_groups",
        "sample_reviews.review_id AS sample_review_ids",
    )


def sentiment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return label percentages and mean model score for the processed reviews: overall, by rating and by bank."""
    tables = AnalysisTables(spark, folder)
    return sentiment_stats.sentiment_summary(
        sentiment.score_with_model(tables.processed_reviews(), tables.model)
    )


def train_sentiment_classifier(
    spark: SparkSession, folder: str, holdout_from: date = HOLDOUT_FROM
) -> DataFrame:
    """Train a classifier on the ratings of stored reviews before ``holdout_from`` and return holdout predictions."""
    tables = AnalysisTables(spark, folder)
    reviews_path = tables.path("stored_reviews")
    model_path = f"{tables.output_folder}/model"
    return sentiment_jobs.train_sentiment_classifier(
        spark, reviews_path, model_path, holdout_from
    ).predictions


def label_by_threshold(
    spark: SparkSession, folder: str, threshold: float = labels.DEFAULT_THRESHOLD
) -> DataFrame:
    """Return each stored review's current label and the label derived from ``threshold``, for threshold tuning."""
    scored_df = (
        AnalysisTables(spark, folder)
        .read("stored_reviews")
        .dropna(subset="sentiment_score")
    )
    threshold_label = labels.label_by_threshold("sentiment_score", threshold)
    return scored_df.select(
        "review_id", *_RESULT, threshold_label.alias("threshold_label")
    )


def sentiment_overall(spark: SparkSession, folder: str) -> DataFrame:
    """Return label counts, label percentages and mean scores for the stored reviews, rounded for reporting."""
    return sentiment_stats.summarize_overall_sentiment(
        AnalysisTables(spark, folder).read("stored_reviews")
    )


def sentiment_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the sentiment of the stored reviews by star rating."""
    return sentiment_stats.summarize_sentiment_by_rating(
        AnalysisTables(spark, folder).read("stored_reviews")
    )


def sentiment_by_bank_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the sentiment of the stored reviews by bank and star rating."""
    tables = AnalysisTables(spark, folder)
    return sentiment_stats.summarize_sentiment_by_bank_rating(
        tables.with_banks(tables.read("stored_reviews"))
    )


def label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and percentage of stored reviews for each sentiment label."""
    return sentiment_stats.label_distribution(
        AnalysisTables(spark, folder).read("stored_reviews")
    )


def score_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean, standard deviation, minimum and maximum of the stored sentiment scores."""
    return sentiment_stats.score_statistics(
        AnalysisTables(spark, folder).read("stored_reviews")
    )


def score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Return a histogram of the stored sentiment scores with 30 equal-width bins."""
    return sentiment_stats.score_histogram(
        AnalysisTables(spark, folder).read("stored_reviews")
    )


def label_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Return the proportion of each stored sentiment label within each bank and within each star rating."""
    tables = AnalysisTables(spark, folder)
    return sentiment_stats.label_crosstab(
        tables.with_banks(tables.read("stored_reviews"), "left")
    )


def bank_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three banks by mean stored sentiment score."""
    tables = AnalysisTables(spark, folder)
    return sentiment_stats.bank_leaderboard(
        tables.with_banks(tables.read("stored_reviews"))
    )


def best_and_worst_bank(spark: SparkSession, folder: str) -> DataFrame:
    """Return the banks with the highest and lowest mean stored sentiment score."""
    tables = AnalysisTables(spark, folder)
    return sentiment_stats.get_best_and_worst_banks(
        tables.with_banks(tables.read("stored_reviews"))
    )


def sample_reviews(
    spark: SparkSession, folder: str, size: int = 1000, seed: int = 42
) -> DataFrame:
    """Return a deterministic uniform sample of stored reviews, small enough to plot sentiment against rating."""
    reviews_df = AnalysisTables(spark, folder).read("stored_reviews")
    plot_df = reviews_df.select(
        "review_id", "bank_id", "review_date", "rating", *_RESULT
    )
    return sample_rows(plot_df, "review_id", size, seed)


def rating_sentiment_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation between star ratings and stored sentiment scores, overall and by bank."""
    tables = AnalysisTables(spark, folder)
    return sentiment_stats.rating_sentiment_correlation(
        tables.with_banks(tables.read("stored_reviews"), "left")
    )
