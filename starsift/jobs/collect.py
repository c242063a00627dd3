"""Collection jobs that extract app info and raw reviews from landed app store responses."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.jobs.logs import write_report
from starsift.jobs.preprocess import preprocess_reviews, read_processed_reviews
from starsift.jobs.resources import Resources
from starsift.jobs.sentiment import SCORED_REVIEWS
from starsift.jobs.warehouse import LoadResult, load_banks, refresh_warehouse
from starsift.operators import profiling
from starsift.operators.collection import (
    MAX_ATTEMPTS,
    COUNTRIES,
    REVIEWS_PER_BANK,
    get_app_info_with_fallback,
    get_latest_reviews_per_app,
)
from starsift.operators.sentiment import score_with_model
from starsift.plans.ranking import with_row_number
from starsift.plans.reuse import materialize, scratch_scope
from starsift.plans.sizing import is_broadcastable, repartition_small_scan
from starsift.plans.tasks import run_concurrently
from starsift.schemas import APP_RESPONSES, BANK_APPS, REVIEW_RESPONSES, ROW_KEY
from starsift.sources.files import read_table, write_and_reopen, write_table
from starsift.validation import InvalidInputError

logger = logging.getLogger(__name__)

INGESTION_ORDER = ("run_id", "bank_code", "record_index")


@dataclass(frozen=True)
class AppInfoResult:
    """One app listing per bank, and the banks whose app was not found in any country."""

    app_info: DataFrame
    apps_not_found: DataFrame


@dataclass(frozen=True)
class CollectionResult:
    """The collected reviews, their count per bank (including zero counts), and whether the output was written."""

    reviews: DataFrame
    reviews_per_bank: DataFrame
    written: bool


@dataclass(frozen=True)
class IngestResult:
    """Review counts after collection and after cleaning, and the result of the warehouse load."""

    reviews_collected: int
    reviews_kept: int
    load: LoadResult


def collect_app_info(
    spark: SparkSession,
    responses_path: str,
    bank_apps_path: str,
    output_path: str,
    countries: Sequence[str] = COUNTRIES,
) -> AppInfoResult:
    """Overwrite the app info file with each bank's listing from the first of ``countries`` that returned one."""
    responses = read_table(spark, responses_path, APP_RESPONSES, required=APP_RESPONSES)
    bank_apps = read_table(spark, bank_apps_path, BANK_APPS, required=BANK_APPS)
    app_info = materialize(get_app_info_with_fallback(responses, bank_apps, countries))
    not_found = bank_apps.join(app_info, "bank_code", "left_anti").select(
        "bank_code", "app_id"
    )
    run_concurrently(
        spark,
        lambda: write_table(app_info, output_path),
        lambda: write_report(logger, not_found, output_path, "apps_not_found"),
    )
    return AppInfoResult(app_info, not_found)


def collect_reviews(
    spark: SparkSession,
    responses_path: str,
    bank_apps_path: str,
    output_path: str,
    reviews_per_bank: int = REVIEWS_PER_BANK,
    countries: Sequence[str] = COUNTRIES,
    attempts: int = MAX_ATTEMPTS,
) -> CollectionResult:
    """Overwrite the raw reviews with the latest reviews per run and bank, numbered in ingestion order.

    If no reviews were collected, the existing output is preserved so that an app store outage cannot erase it.
    """
    responses = read_table(
        spark, responses_path, REVIEW_RESPONSES, required=REVIEW_RESPONSES
    )
    bank_apps = read_table(spark, bank_apps_path, BANK_APPS, required=BANK_APPS)
    latest_reviews = get_latest_reviews_per_app(
        responses, bank_apps, reviews_per_bank, countries, attempts
    )
    reviews = with_row_number(latest_reviews, INGESTION_ORDER, ROW_KEY)
    counts = (
        bank_apps.select("bank_code")
        .join(profiling.reviews_per_bank(reviews), "bank_code", "left")
        .fillna(0)
    )
    if reviews.isEmpty():
        logger.warning("No reviews were collected; %s is left as it was", output_path)
        return CollectionResult(reviews, counts, written=False)
    run_concurrently(
        spark,
        lambda: write_table(reviews, output_path),
        lambda: write_report(logger, counts, output_path, "reviews_per_bank"),
    )
    return CollectionResult(reviews, counts, written=True)


@scratch_scope()
def collect_and_profile_reviews(
    spark: SparkSession,
    responses_path: str,
    bank_apps_path: str,
    output_folder: str,
    run_date: date | None = None,
) -> DataFrame:
    """Collect and clean reviews, write their rating and length distributions, and return each bank's coverage."""
    raw_path = f"{output_folder}/raw_reviews"
    collected = collect_reviews(spark, responses_path, bank_apps_path, raw_path)
    if not collected.written:
        raise InvalidInputError(f"{responses_path} holds no usable reviews")
    processed = preprocess_reviews(
        spark, raw_path, f"{output_folder}/processed_reviews", run_date
    ).reviews
    coverage = profiling.compute_collection_coverage(collected.reviews, processed)
    stored_coverage, *_ = run_concurrently(
        spark,
        lambda: write_and_reopen(coverage, f"{output_folder}/coverage"),
        lambda: write_table(
            profiling.rating_distribution(processed),
            f"{output_folder}/rating_distribution.csv",
        ),
        lambda: write_table(
            profiling.text_length_histogram(processed),
            f"{output_folder}/text_length_histogram.csv",
        ),
    )
    return stored_coverage


@scratch_scope()
def collect_and_load_reviews(
    spark: SparkSession,
    review_responses_path: str,
    app_responses_path: str,
    bank_apps_path: str,
    warehouse_path: str,
    output_folder: str,
    resources: Resources,
    run_date: date | None = None,
) -> IngestResult:
    """Ingest landed app store responses into the warehouse: collect, clean, score with the model and load.

    Each stage's output is kept in ``output_folder``. The load is idempotent: a rerun, even after an interruption,
    inserts only missing rows. If the responses contain no usable reviews, only banks are loaded.

    Loads are insert-only, so there is no fallback scorer: without a working model, the job fails before any write.
    """
    model = resources.load_working_model(spark)
    output_names = ("app_info", "raw_reviews", "processed_reviews", SCORED_REVIEWS)
    app_info_path, raw_path, processed_path, scored_path = (
        f"{output_folder}/{name}" for name in output_names
    )
    listings = collect_app_info(
        spark, app_responses_path, bank_apps_path, f"{app_info_path}.csv"
    ).app_info
    write_table(
        with_row_number(
            listings, ["bank_code"], "line_no", known_small=is_broadcastable(listings)
        ),
        app_info_path,
    )
    collected_count = collect_reviews(
        spark, review_responses_path, bank_apps_path, raw_path
    ).reviews.count()
    cleaned_count = (
        preprocess_reviews(spark, raw_path, processed_path, run_date).kept_reviews
        if collected_count
        else 0
    )
    if cleaned_count:
        reviews = repartition_small_scan(
            read_processed_reviews(spark, processed_path, "clean_text"), ROW_KEY
        )
        write_table(
            score_with_model(reviews, model).withColumn(
                "analysis_method", F.lit("model")
            ),
            scored_path,
        )
        load_result = refresh_warehouse(
            spark, scored_path, app_info_path, warehouse_path
        )
    else:
        load_result = LoadResult(0, 0, load_banks(spark, app_info_path, warehouse_path))
    counts = (
        collected_count,
        cleaned_count,
        load_result.reviews_prepared,
        load_result.reviews_inserted,
    )
    logger.info("Collected %d reviews, kept %d, prepared %d and inserted %d", *counts)
    return IngestResult(collected_count, cleaned_count, load_result)
