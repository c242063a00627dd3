"""Preprocessing stage: clean and deduplicate raw reviews."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starsift.jobs.logs import write_report
from starsift.operators import cleaning
from starsift.operators.profiling import profile_missing_values
from starsift.plans.reuse import scratch_scope
from starsift.plans.tasks import run_concurrently
from starsift.schemas import RAW_REVIEWS, REVIEW_ORDER, ROW_KEY, SCORED_REVIEWS
from starsift.sources.files import read_table, write_and_reopen
from starsift.validation import require_rows

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PreprocessResult:
    """The saved processed reviews, the missing-value report, and the counts of retained and duplicate rows."""

    reviews: DataFrame
    missing_values: DataFrame
    kept_reviews: int
    duplicates_removed: int


@scratch_scope()
def preprocess_reviews(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    run_date: date | None = None,
    date_formats: Sequence[str] = (),
) -> PreprocessResult:
    """Clean the raw reviews and overwrite the processed table, sorted by date. Extra columns pass through.

    Unparseable dates are replaced with ``run_date`` (default: today). If the input has no ``ingest_seq`` column, file
    order is used as ingestion order. A per-bank missing-value report is written alongside the output.
    """
    raw = read_table(
        spark, input_path, RAW_REVIEWS, cleaning.REQUIRED_COLUMNS, position=ROW_KEY
    )
    require_rows(raw, input_path)
    return _clean_and_write(raw, output_path, run_date, date_formats)


@scratch_scope()
def import_exported_reviews(
    spark: SparkSession, input_path: str, output_path: str, run_date: date | None = None
) -> PreprocessResult:
    """Clean a CSV export of raw reviews (a file or folder with any name), using file order as ingestion order.

    Files are ordered by name. Each record's 1-based row number becomes its ``ingest_seq``.
    """
    raw = read_table(
        spark,
        input_path,
        RAW_REVIEWS,
        cleaning.REQUIRED_COLUMNS,
        position=ROW_KEY,
        as_csv=True,
    )
    require_rows(raw, input_path)
    return _clean_and_write(raw, output_path, run_date, ())


def _clean_and_write(
    raw: DataFrame, output_path: str, run_date: date | None, date_formats: Sequence[str]
) -> PreprocessResult:
    # Observe after the sort so the metrics are collected in the write stage, where a retried task is counted once.
    observation = Observation()
    cleaned = cleaning.preprocess_reviews(
        raw, run_date, date_formats=date_formats, copies="_copies"
    )
    ordered = cleaned.orderBy(*REVIEW_ORDER)
    observed = ordered.observe(
        observation,
        F.count("*").alias("kept"),
        F.expr("coalesce(sum(_copies - 1), 0) AS removed"),
    )
    processed, missing_values = run_concurrently(
        raw.sparkSession,
        lambda: write_and_reopen(observed.drop("_copies"), output_path),
        lambda: write_report(
            logger, profile_missing_values(raw), output_path, "missing_values"
        ),
    )

    counts = observation.get
    logger.info("Kept %(kept)d reviews and removed %(removed)d duplicates", counts)
    return PreprocessResult(
        processed, missing_values, counts["kept"], counts["removed"]
    )


def read_processed_reviews(
    spark: SparkSession, path: str, text_column: str
) -> DataFrame:
    """Read an analysis stage's input with a row key and ``text_column`` as a string. Raise if it is empty."""
    schema = {**SCORED_REVIEWS, text_column: "string"}
    reviews = read_table(spark, path, schema, required=[text_column], position=ROW_KEY)
    require_rows(reviews, path)
    return reviews
