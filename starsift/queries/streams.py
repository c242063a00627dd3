"""Streaming queries, backfilled from the standard tables in micro-batches. Each returns its final output table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starsift.queries.tables import RUN_DATE, AnalysisTables
from starsift.queries.warehouse import WritableWarehouseCopy
from starsift.schemas import ROW_KEY
from starsift.sources.loads import LOAD_ID
from starsift.streaming import dashboards, ingest
from starsift.streaming.runner import (
    build_hash_batch_filters,
    build_range_batch_filters,
    replay,
)


def stream_collect_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate each bank's reviews, keeping the earliest fetch even when app store responses arrive out of order."""
    tables = AnalysisTables(spark, folder)
    output_path = f"{tables.output_folder}/collected_reviews"
    consumer = partial(
        ingest.stream_collect_reviews,
        bank_apps=tables.read("bank_apps"),
        output_path=output_path,
    )
    replay(
        tables.read("review_responses"),
        build_hash_batch_filters("response_id"),
        consumer,
    )
    return ingest.collected_reviews(spark, output_path).read().drop("record_index")


def stream_enrich_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, deduplicate, score and assign themes to raw reviews as they arrive."""
    tables = AnalysisTables(spark, folder)
    output_path = f"{tables.output_folder}/enriched_reviews"
    consumer = partial(
        ingest.stream_enrich_reviews,
        lexicon=tables.lexicon,
        taxonomy=tables.taxonomy,
        output_path=output_path,
        run_date=RUN_DATE,
    )
    replay(
        tables.raw_texts(),
        build_range_batch_filters(tables.read("raw_reviews"), ROW_KEY),
        consumer,
    )
    return ingest.enriched_reviews(spark, output_path).read().drop(LOAD_ID)


def stream_load_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally load raw reviews into the fact table, skipping existing review ids, and return the table."""
    tables = AnalysisTables(spark, folder)
    warehouse = WritableWarehouseCopy(tables)
    consumer = partial(
        ingest.stream_load_reviews,
        lexicon=tables.lexicon,
        app_info=tables.read("app_info"),
        warehouse=warehouse,
        run_date=RUN_DATE,
    )
    replay(
        tables.raw_texts(),
        build_range_batch_filters(tables.read("raw_reviews"), ROW_KEY),
        consumer,
    )
    return warehouse.flag_new(warehouse.reviews)


def stream_daily_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally aggregate sentiment and ratings per bank and day. Scored reviews may arrive out of order."""
    tables = AnalysisTables(spark, folder)
    output_path = f"{tables.output_folder}/daily_sentiment"
    consumer = partial(dashboards.stream_daily_sentiment, output_path=output_path)
    replay(
        tables.read("stored_reviews").drop("review_text"),
        build_hash_batch_filters("review_id"),
        consumer,
    )
    return dashboards.open_daily_sentiment_table(spark, output_path).read()


def stream_top_themes(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the top five themes per bank. Reviews may arrive out of order."""
    tables = AnalysisTables(spark, folder)
    output_path = f"{tables.output_folder}/top_themes"
    banks = tables.read("stored_banks")
    consumer = partial(
        dashboards.stream_top_themes,
        banks=banks,
        taxonomy=tables.taxonomy,
        output_path=output_path,
    )
    replay(
        tables.read("stored_reviews"), build_hash_batch_filters("review_id"), consumer
    )
    return dashboards.read_current_theme_ranking(spark, output_path)
