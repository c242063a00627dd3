"""Theme stage: extract keywords and assign themes per review, then aggregate them per bank."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.jobs.preprocess import read_processed_reviews
from starsift.jobs.resources import Resources
from starsift.operators.bank_themes import (
    EXAMPLES_PER_THEME,
    bank_theme_profiles,
    theme_metrics,
    theme_summary_wide,
)
from starsift.operators.keywords import (
    KEYWORD_METHODS,
    KEYWORDS_PER_REVIEW,
    extract_keywords,
)
from starsift.operators.reports import select_thematic_output, theme_report
from starsift.operators.tfidf import TfIdf
from starsift.operators.themes import Taxonomy, assign_themes
from starsift.plans.reuse import materialize, scratch_scope
from starsift.plans.sizing import repartition_small_scan
from starsift.plans.tasks import run_concurrently
from starsift.schemas import ROW_KEY
from starsift.sources.files import (
    read_json_report,
    write_and_reopen,
    write_json_report,
    write_table,
)
from starsift.validation import require_choice

logger = logging.getLogger(__name__)

THEMED_REVIEWS = "themed_reviews"
THEMED_REVIEWS_CSV = "themed_reviews.csv"
SUMMARY = "theme_summary.csv"
METRICS_FILE = "theme_metrics.csv"
REPORT = "theme_report.json"
OUTPUTS = (THEMED_REVIEWS, THEMED_REVIEWS_CSV, SUMMARY, METRICS_FILE, REPORT)


@dataclass(frozen=True)
class ThemeResult:
    """The saved themed reviews and report."""

    reviews: DataFrame
    report: DataFrame


@scratch_scope()
def run_thematic_analysis(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    resources: Resources = Resources(),
    text_column: str = "clean_text",
    keyword_method: str = "tfidf",
    min_themes: int = 1,
    max_themes: int = 3,
    keywords_per_review: int = KEYWORDS_PER_REVIEW,
) -> ThemeResult:
    """Add keywords and themes to the processed reviews, and write them with a per-bank summary, metrics and a report.

    The themed reviews are written as Parquet for downstream stages and as human-readable CSV. Themes are derived from
    the text, not from the extracted keywords. Without a ``bank_name`` column, the per-bank tables are empty.
    """
    require_choice(keyword_method, KEYWORD_METHODS, "keyword method")
    reviews = repartition_small_scan(
        read_processed_reviews(spark, input_path, text_column), ROW_KEY
    )
    taxonomy = resources.load_taxonomy(spark)
    with_keywords = extract_keywords(
        reviews,
        keyword_method,
        tfidf=TfIdf(resources.load_word_forms(spark), text_column),
        annotations=resources.load_annotations(spark),
        count=keywords_per_review,
    )
    with_themes = assign_themes(
        with_keywords, taxonomy, text_column, min_themes, max_themes
    )
    themed = write_and_reopen(
        select_thematic_output(with_themes, text_column),
        f"{output_folder}/{THEMED_REVIEWS}",
    )
    report, _ = run_concurrently(
        spark,
        lambda: _write_bank_outputs(themed, taxonomy, text_column, output_folder),
        lambda: write_table(themed, f"{output_folder}/{THEMED_REVIEWS_CSV}"),
    )
    logger.info("Wrote the keywords and themes of %s to %s", input_path, output_folder)
    return ThemeResult(themed, report)


def _write_bank_outputs(
    themed: DataFrame, taxonomy: Taxonomy, text_column: str, folder: str
) -> DataFrame:
    if "bank_name" not in themed.columns:
        themed = themed.withColumn("bank_name", F.expr("string(NULL)"))
    profiles = materialize(bank_theme_profiles(themed, EXAMPLES_PER_THEME, text_column))
    report, *_ = run_concurrently(
        themed.sparkSession,
        lambda: export_theme_report(profiles, taxonomy, f"{folder}/{REPORT}"),
        lambda: write_table(theme_summary_wide(profiles), f"{folder}/{SUMMARY}"),
        lambda: write_table(theme_metrics(profiles), f"{folder}/{METRICS_FILE}"),
    )
    return report


def export_theme_report(
    profiles: DataFrame, taxonomy: Taxonomy, path: str
) -> DataFrame:
    """Write the JSON report for materialized bank profiles, and return it read back from storage."""
    report = theme_report(profiles, taxonomy.table)
    write_json_report(report, path)
    return read_json_report(profiles.sparkSession, path, report.schema)
