"""Jobs that export summary insights for non-technical readers."""

import logging
from itertools import groupby

from pyspark.sql import DataFrame, Row, SparkSession

from starsift.jobs.resources import Resources
from starsift.jobs.warehouse import read_app_info, read_scored_reviews
from starsift.operators import reports, shifts
from starsift.operators.facts import SENTIMENT_COLUMNS, build_review_facts, with_banks
from starsift.operators.words import word_frequencies
from starsift.plans.reuse import materialize, scratch_scope
from starsift.plans.sizing import repartition_small_scan
from starsift.plans.tasks import run_concurrently
from starsift.schemas import BANKS, THEMED_REVIEWS
from starsift.sources.files import (
    create_literal_table,
    read_table,
    write_and_reopen,
    write_table,
    write_text,
)
from starsift.sources.filesystem import exists
from starsift.sources.loads import open_existing_warehouse

logger = logging.getLogger(__name__)

# Format string for each metric in the insights file, in output order.
_METRIC_TEMPLATES = {
    "total_reviews": "Reviews analysed: {value:,.0f}",
    "label_count": "Reviews labelled {subject}: {value:,.0f}",
    "label_percentage": "Share labelled {subject}: {value:.1f}%",
    "avg_score": "Mean sentiment score: {value:.3f}",
    "reviews_with_themes": "Reviews with a theme: {value:,.0f}",
    "theme_mentions": "Mentions of {subject}: {value:,.0f}",
    "theme_percentage": "Share of mentions for {subject}: {value:.1f}%",
    "best_bank": "Highest mean score: {subject} ({value:.3f})",
    "worst_bank": "Lowest mean score: {subject} ({value:.3f})",
}


def export_key_insights(
    spark: SparkSession,
    output_path: str,
    scored_path: str | None = None,
    themed_path: str | None = None,
) -> DataFrame:
    """Write a run's key metrics as text and return them. Sections whose input is missing are omitted."""

    def read_if_present(path: str | None, *required_columns: str) -> DataFrame | None:
        if path is not None and exists(spark, path):
            return read_table(spark, path, THEMED_REVIEWS, required_columns)
        logger.warning(
            "No input with %s; its figures are left out", ", ".join(required_columns)
        )
        return None

    insights = reports.key_insights(
        read_if_present(scored_path, *SENTIMENT_COLUMNS),
        read_if_present(themed_path, "identified_themes"),
    )
    # Safe to collect: at most 21 rows (two each for three labels and five themes, plus five other metrics).
    metrics = insights.collect()
    write_text(spark, _format_metrics(metrics), output_path)
    return create_literal_table(spark, metrics, dict(insights.dtypes))


def _format_metrics(metrics: list[Row]) -> list[str]:
    non_null_rows = (row for row in metrics if row.value is not None)
    sorted_rows = sorted(
        non_null_rows,
        key=lambda row: (
            list(_METRIC_TEMPLATES).index(row.metric),
            -row.value,
            row.subject,
        ),
    )
    lines = ["KEY INSIGHTS"]
    for section, rows in groupby(sorted_rows, key=lambda row: row.section):
        lines += [
            "",
            section.capitalize(),
            *(
                "  " + _METRIC_TEMPLATES[row.metric].format(**row.asDict())
                for row in rows
            ),
        ]
    return lines


@scratch_scope()
def export_bank_insights(
    spark: SparkSession,
    reviews_path: str,
    app_info_path: str,
    banks_path: str,
    output_folder: str,
    sentiment_path: str | None = None,
    resources: Resources = Resources(),
) -> DataFrame:
    """Write and return each bank's metrics and keywords, and write the word frequencies for its word cloud."""
    reviews, sentiment = read_scored_reviews(spark, reviews_path, sentiment_path)
    app_info = read_app_info(spark, app_info_path, "bank_code")
    facts = build_review_facts(
        reviews, sentiment, app_info, read_table(spark, banks_path, BANKS)
    )
    bank_reviews = repartition_small_scan(
        materialize(facts.drop("bank_id", "review_date", "sentiment_score", "source")),
        "review_id",
    )
    frequencies = word_frequencies(bank_reviews, resources.load_word_forms(spark))
    insights, _ = run_concurrently(
        spark,
        lambda: write_and_reopen(
            reports.bank_insights(bank_reviews), f"{output_folder}/bank_insights"
        ),
        lambda: write_table(frequencies, f"{output_folder}/word_frequencies.csv"),
    )
    return insights


@scratch_scope()
def detect_sentiment_shifts(
    spark: SparkSession,
    warehouse_path: str,
    output_path: str,
    resources: Resources = Resources(),
    penalty: float = shifts.CHANGE_POINT_PENALTY,
) -> DataFrame:
    """Write the change points in each bank's share of negative reviews, and the top complaint in each period.

    A higher ``penalty`` requires stronger evidence to report a change point.
    """
    warehouse = open_existing_warehouse(spark, warehouse_path)
    bank_reviews = with_banks(
        repartition_small_scan(warehouse.reviews.read(), "review_id"),
        warehouse.banks.read(),
    )
    return write_and_reopen(
        shifts.sentiment_shifts(bank_reviews, resources.load_taxonomy(spark), penalty),
        output_path,
    )
