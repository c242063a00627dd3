"""Queries that parse landed app store responses into raw reviews."""

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs import collect
from starsift.operators import collection
from starsift.queries.tables import RUN_DATE, AnalysisTables
from starsift.schemas import RAW_REVIEWS, ROW_KEY
from starsift.sources.files import read_table


def collect_app_info(spark: SparkSession, folder: str) -> DataFrame:
    """Return one store listing per bank, from the first country with a valid response, and write the app info file."""
    tables = AnalysisTables(spark, folder)
    out_path = f"{tables.output_folder}/app_info.csv"
    return collect.collect_app_info(
        spark, tables.path("app_responses"), tables.path("bank_apps"), out_path
    ).app_info


def collect_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 600 latest reviews in the first valid response per run and bank, and write the raw reviews file."""
    tables = AnalysisTables(spark, folder)
    out_path = f"{tables.output_folder}/raw_reviews.csv"
    result = collect.collect_reviews(
        spark, tables.path("review_responses"), tables.path("bank_apps"), out_path
    )
    return result.reviews.drop(ROW_KEY)


def collect_and_profile_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Collect, clean and profile reviews in one run, returning kept counts and summary statistics per bank."""
    tables = AnalysisTables(spark, folder)
    responses_path = tables.path("review_responses")
    bank_apps_path = tables.path("bank_apps")
    return collect.collect_and_profile_reviews(
        spark, responses_path, bank_apps_path, tables.output_folder, RUN_DATE
    )


def flatten_review_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten valid responses into one typed row per record, with defaults for missing keys."""
    tables = AnalysisTables(spark, folder)
    return collection.flatten_review_payloads(
        tables.read("review_responses"), tables.read("bank_apps")
    )


def review_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the raw reviews through CSV, which is lossless except that empty strings and NaN become null."""
    tables = AnalysisTables(spark, folder)
    return read_table(
        spark,
        tables.stage("raw_reviews.csv", tables.raw_texts()),
        RAW_REVIEWS,
        required=RAW_REVIEWS,
    )
