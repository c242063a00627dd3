"""Path-based entry points for the streaming jobs. Each one monitors a landing folder of Parquet files.

Without an ``interval``, a job processes the available files and returns, which suits scheduled runs. With one, such as
``"1 minute"``, it runs continuously. In both cases the next run resumes from ``checkpoint_path``.
"""

from pyspark.sql import SparkSession

from starsift.jobs.resources import Resources
from starsift.jobs.warehouse import read_app_info
from starsift.schemas import (
    BANK_APPS,
    BANKS,
    RAW_REVIEWS,
    REVIEW_FACTS,
    REVIEW_RESPONSES,
)
from starsift.sources.files import read_table, require_path
from starsift.sources.loads import Warehouse
from starsift.streaming import dashboards, ingest
from starsift.streaming.runner import read_landing_folder


def stream_collect_reviews(
    spark: SparkSession,
    landing_path: str,
    checkpoint_path: str,
    bank_apps_path: str,
    output_path: str,
    interval: str | None = None,
) -> None:
    """Update the deduplicated table of collected reviews as app store responses arrive."""
    responses = read_landing_folder(spark, landing_path, REVIEW_RESPONSES)
    bank_apps = read_table(spark, bank_apps_path, BANK_APPS, required=BANK_APPS)
    ingest.stream_collect_reviews(
        responses, checkpoint_path, bank_apps, output_path, interval
    ).awaitTermination()


def stream_enrich_reviews(
    spark: SparkSession,
    landing_path: str,
    checkpoint_path: str,
    output_path: str,
    resources: Resources = Resources(),
    interval: str | None = None,
) -> None:
    """Clean, deduplicate, score and assign themes to raw reviews as they arrive."""
    raw = read_landing_folder(spark, landing_path, RAW_REVIEWS)
    lexicon = resources.load_lexicon(spark)
    taxonomy = resources.load_taxonomy(spark)
    query = ingest.stream_enrich_reviews(
        raw, checkpoint_path, lexicon, taxonomy, output_path, interval=interval
    )
    query.awaitTermination()


def stream_load_reviews(
    spark: SparkSession,
    landing_path: str,
    checkpoint_path: str,
    app_info_path: str,
    warehouse_path: str,
    resources: Resources = Resources(),
    interval: str | None = None,
) -> None:
    """Load raw reviews into the warehouse as they arrive, skipping ids that already exist."""
    raw = read_landing_folder(spark, landing_path, RAW_REVIEWS)
    warehouse = Warehouse(spark, warehouse_path)
    require_path(spark, warehouse.banks.path)
    lexicon = resources.load_lexicon(spark)
    app_info = read_app_info(spark, app_info_path, "bank_code")
    query = ingest.stream_load_reviews(
        raw, checkpoint_path, lexicon, app_info, warehouse, interval=interval
    )
    query.awaitTermination()


def stream_daily_sentiment(
    spark: SparkSession,
    landing_path: str,
    checkpoint_path: str,
    output_path: str,
    interval: str | None = None,
) -> None:
    """Update each bank's daily sentiment metrics as scored reviews arrive."""
    scored = read_landing_folder(spark, landing_path, REVIEW_FACTS)
    dashboards.stream_daily_sentiment(
        scored, checkpoint_path, output_path, interval
    ).awaitTermination()


def stream_top_themes(
    spark: SparkSession,
    landing_path: str,
    checkpoint_path: str,
    banks_path: str,
    output_path: str,
    resources: Resources = Resources(),
    interval: str | None = None,
) -> None:
    """Update each bank's top themes as scored reviews arrive."""
    reviews = read_landing_folder(spark, landing_path, REVIEW_FACTS)
    banks = read_table(spark, banks_path, BANKS, required=BANKS)
    taxonomy = resources.load_taxonomy(spark)
    query = dashboards.stream_top_themes(
        reviews, checkpoint_path, banks, taxonomy, output_path, interval=interval
    )
    query.awaitTermination()
