"""Sentiment stage: score reviews, train a classifier, and compare scoring methods."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.dates import date_or_today
from starsift.functions.labels import DEFAULT_THRESHOLD
from starsift.jobs.preprocess import read_processed_reviews
from starsift.jobs.resources import Resources
from starsift.operators import sentiment
from starsift.operators.inference import BATCH_SIZE
from starsift.operators.linear_model import (
    LinearModel,
    fit_weights,
    compute_accuracy,
    with_star_label,
)
from starsift.operators.reports import sentiment_report
from starsift.operators.sentiment_stats import sentiment_summary
from starsift.plans.reuse import materialize, scratch_scope
from starsift.plans.sizing import repartition_small_scan
from starsift.plans.tasks import run_concurrently
from starsift.schemas import REVIEW_FACTS, ROW_KEY
from starsift.sources.files import (
    read_json_report,
    read_table,
    write_and_reopen,
    write_json_report,
    write_table,
)
from starsift.validation import require_choice

logger = logging.getLogger(__name__)

METHODS = ("model", "lexicon", "both")

SCORED_REVIEWS = "scored_reviews"
SUMMARY_FILE = "sentiment_summary.csv"
REPORT_FILE = "sentiment_report.json"
OUTPUTS = (SCORED_REVIEWS, SUMMARY_FILE, REPORT_FILE)


@dataclass(frozen=True)
class SentimentResult:
    """The saved scored reviews and report, and the method actually used after any fallback."""

    reviews: DataFrame
    report: DataFrame | None
    method: str


@dataclass(frozen=True)
class TrainingResult:
    """Holdout predictions and their accuracy, which is ``None`` if no holdout review has a star label."""

    predictions: DataFrame
    accuracy: float | None


@dataclass(frozen=True)
class ComparisonResult:
    """The sample scored by both methods, and their agreement as a percentage from 0 to 100."""

    sample: DataFrame
    agreement_percentage: float


@scratch_scope()
def run_sentiment_analysis(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    resources: Resources = Resources(),
    text_column: str = "clean_text",
    method: str = "model",
    threshold: float = DEFAULT_THRESHOLD,
    write_report: bool = True,
    batch_size: int = BATCH_SIZE,
    use_gpu: bool = False,
) -> SentimentResult:
    """Score the processed reviews and write the scored table, a summary and a nested report.

    ``method`` is model, lexicon or both; ``threshold`` applies to the lexicon only. If the model fails to load or
    fails its smoke test, the whole run falls back to the lexicon, so a run never mixes two score scales.
    """
    require_choice(method, METHODS, "sentiment method")
    reviews = repartition_small_scan(
        read_processed_reviews(spark, input_path, text_column), ROW_KEY
    )
    if method != "lexicon":
        try:
            model = resources.load_working_model(spark, batch_size, use_gpu)
        except Exception as error:
            logger.warning(
                "The model could not be loaded, so the lexicon scores this run: %s",
                error,
            )
            method = "lexicon"

    if method == "model":
        scored = sentiment.score_with_model(reviews, model, text_column)
    elif method == "lexicon":
        scored = sentiment.score_with_lexicon(
            reviews, resources.load_lexicon(spark), text_column, threshold
        )
    else:
        scored = sentiment.score_with_both(
            reviews, model, resources.load_lexicon(spark), text_column, threshold
        )
    scored = write_and_reopen(
        scored.withColumn("analysis_method", F.lit(method)),
        f"{output_folder}/{SCORED_REVIEWS}",
    )
    logger.info("Scored %s with the method %r", input_path, method)
    if not write_report:
        return SentimentResult(scored, None, method)
    report, _ = run_concurrently(
        spark,
        lambda: export_sentiment_report(
            scored, f"{output_folder}/{REPORT_FILE}", method, threshold, text_column
        ),
        lambda: write_table(
            sentiment_summary(scored), f"{output_folder}/{SUMMARY_FILE}"
        ),
    )
    return SentimentResult(scored, report, method)


def export_sentiment_report(
    scored: DataFrame,
    path: str,
    method: str,
    threshold: float = DEFAULT_THRESHOLD,
    text_column: str = "clean_text",
) -> DataFrame:
    """Write the JSON report for a saved table of scored reviews, and return it read back from storage."""
    report = sentiment_report(scored, method, threshold, text_column)
    write_json_report(report, path)
    return read_json_report(scored.sparkSession, path, report.schema)


def train_sentiment_classifier(
    spark: SparkSession,
    reviews_path: str,
    model_path: str,
    holdout_from: date,
    min_occurrences: int = 2,
) -> TrainingResult:
    """Train and save a model on the star ratings before ``holdout_from``, and evaluate it on reviews from that date on.

    A term must occur at least ``min_occurrences`` times to get a weight. The saved weights table can be used as the
    model for ``run_sentiment_analysis``.
    """
    columns = ("review_id", "review_text", "rating", "review_date")
    reviews = repartition_small_scan(
        read_table(spark, reviews_path, REVIEW_FACTS, required=columns).select(
            *columns
        ),
        "review_id",
    )
    is_holdout = F.col("review_date") >= date_or_today(holdout_from)
    weights = fit_weights(reviews.filter(~is_holdout), min_occurrences=min_occurrences)
    model = LinearModel(write_and_reopen(weights, model_path))
    scored_holdout = model.predict(with_star_label(reviews.filter(is_holdout)))
    predictions = materialize(
        scored_holdout.select(
            "review_id", "star_label", "predicted_label", "positive_probability"
        )
    )
    labeled_count, accuracy = compute_accuracy(predictions).first()
    logger.info(
        "Accuracy on %d reviews from %s on: %s", labeled_count, holdout_from, accuracy
    )
    return TrainingResult(predictions, accuracy)


@scratch_scope()
def compare_methods(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    resources: Resources,
    text_column: str = "clean_text",
    sample_size: int = 1000,
) -> ComparisonResult:
    """Write model and lexicon results for a deterministic sample of the reviews, and log their agreement rate."""
    reviews = read_processed_reviews(spark, input_path, text_column)
    model = resources.load_model(spark)
    lexicon = resources.load_lexicon(spark)
    sample = write_and_reopen(
        sentiment.compare_methods(reviews, model, lexicon, text_column, sample_size),
        output_path,
    )
    agreement = sample.selectExpr("100 * avg(int(agreement))").first()[0]
    logger.info("The model and the lexicon agree on %.2f%% of the sample", agreement)
    return ComparisonResult(sample, agreement)
