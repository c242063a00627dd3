"""Parsing of landed app store responses into app listings and raw reviews.

A fetcher requests each app across several countries and attempts, and writes every response to the landing zone.
These operators select which responses to use.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.payloads import PayloadField, parse_record, parse_records
from starsift.plans.joins import join_lookup
from starsift.plans.ranking import deduplicate, top_n_per_group
from starsift.plans.reuse import with_pushdown_barrier
from starsift.schemas import NOT_AVAILABLE, REVIEW_SOURCE, UNKNOWN_BANK

COUNTRIES = ("et", "us", "gb")
MAX_ATTEMPTS = 3
REVIEWS_PER_BANK = 600

# Field mappings: payload key, output column, data type, and default for a missing key.
_LISTING_FIELDS = (
    PayloadField("title", "title", "string", NOT_AVAILABLE),
    PayloadField("score", "score", "double", 0.0),
    PayloadField("ratings", "ratings", "bigint", 0),
    PayloadField("reviews", "reviews", "bigint", 0),
    PayloadField("installs", "installs", "string", NOT_AVAILABLE),
)
_REVIEW_FIELDS = (
    PayloadField("reviewId", "review_id", "string", ""),
    PayloadField("content", "review_text", "string", ""),
    PayloadField("score", "rating", "double", 0.0),
    PayloadField("at", "written_at", "string", None),
    PayloadField("userName", "user_name", "string", "Anonymous"),
    PayloadField("thumbsUpCount", "thumbs_up", "bigint", 0),
    PayloadField("replyContent", "reply_content", "string", ""),
    PayloadField("reviewCreatedVersion", "review_version", "string", NOT_AVAILABLE),
)
_TIMESTAMP_PATTERN = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\z"

_RECORD_COLUMNS = (
    "bank_code",
    "record_index",
    "review_id",
    "review_text",
    "rating",
    "reviewed_at",
    "review_date",
    "user_name",
    "thumbs_up",
    "reply_content",
    "bank_name",
    "source",
    "review_version",
)


def get_app_info_with_fallback(
    responses: DataFrame, bank_apps: DataFrame, countries: Sequence[str] = COUNTRIES
) -> DataFrame:
    """Return one listing per bank, from the first of ``countries`` with a valid response for its app."""
    successful = responses.filter(F.col("ok") & F.col("country").isin(*countries))
    parsed = with_pushdown_barrier(
        successful, "listing", parse_record("payload", _LISTING_FIELDS)
    )
    listings = parsed.filter("listing IS NOT NULL").select(
        "app_id",
        "country",
        "response_id",
        *(field.read(F.col("listing")) for field in _LISTING_FIELDS)
    )
    preferred_listings = deduplicate(
        listings, ["app_id"], [_country_rank(countries), "response_id"]
    )
    columns = [
        "bank_code",
        "bank_name",
        "app_id",
        *(field.column for field in _LISTING_FIELDS),
        "country",
    ]
    return (
        _select_bank_lookup(bank_apps)
        .join(preferred_listings, "app_id")
        .select(*columns)
    )


def parse_review_records(responses: DataFrame, bank_apps: DataFrame) -> DataFrame:
    """Parse valid responses into one typed row per record and bank mapped to its app. Supports streaming input."""
    return _join_banks(
        _explode_records(_parse_valid_responses(responses)), bank_apps
    ).select("response_id", "fetched_at", *_RECORD_COLUMNS)


def flatten_review_payloads(responses: DataFrame, bank_apps: DataFrame) -> DataFrame:
    """Return the records of all valid responses, after deduplicating responses by ``response_id``."""
    unique_responses = responses.filter("ok").dropDuplicates(["response_id"])
    return parse_review_records(unique_responses, bank_apps).drop("fetched_at")


def get_latest_reviews_per_app(
    responses: DataFrame,
    bank_apps: DataFrame,
    reviews_per_bank: int = REVIEWS_PER_BANK,
    countries: Sequence[str] = COUNTRIES,
    attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Return the latest reviews from the first non-empty response for each collection run and app.

    Responses are ranked by attempt, then by the order of ``countries``. Only one is used, because the others
    mostly contain the same reviews.
    """
    eligible = responses.filter(
        F.col("attempt").between(1, attempts) & F.col("country").isin(*countries)
    )
    request_key = ["run_id", "app_id"]
    first_responses = deduplicate(
        _parse_valid_responses(eligible),
        request_key,
        ["attempt", _country_rank(countries), "response_id"],
    )
    latest_reviews = top_n_per_group(
        _explode_records(first_responses),
        request_key,
        [F.desc("reviewed_at"), "record_index"],
        reviews_per_bank,
        "_age",
    )
    return (
        _join_banks(latest_reviews, bank_apps)
        .select("run_id", *_RECORD_COLUMNS)
        .drop("reviewed_at")
    )


def _country_rank(countries: Sequence[str]) -> Column:
    return F.array_position(F.lit(list(countries)), F.col("country"))


def _select_bank_lookup(bank_apps: DataFrame) -> DataFrame:
    return bank_apps.select("app_id", "bank_code", "bank_name").fillna(
        {"bank_name": UNKNOWN_BANK}
    )


def _parse_valid_responses(responses: DataFrame) -> DataFrame:
    parsed = with_pushdown_barrier(
        responses.filter("ok"), "records", parse_records("payload", _REVIEW_FIELDS)
    )
    return parsed.filter("size(records) > 0").drop("payload")


def _explode_records(parsed_responses: DataFrame) -> DataFrame:
    exploded = parsed_responses.select(
        "*", F.posexplode("records").alias("record_index", "record")
    )
    typed = exploded.select(
        "*", *(field.read(F.col("record")) for field in _REVIEW_FIELDS)
    )
    written_at = F.regexp_extract("written_at", _TIMESTAMP_PATTERN, 0).try_cast(
        "timestamp_ntz"
    )
    timestamped = typed.withColumn("reviewed_at", F.coalesce(written_at, "fetched_at"))
    derived_columns = {
        "review_date": F.expr("string(date(reviewed_at))"),
        "source": F.lit(REVIEW_SOURCE),
    }
    return timestamped.withColumns(derived_columns).drop(
        "records", "record", "written_at"
    )


def _join_banks(records: DataFrame, bank_apps: DataFrame) -> DataFrame:
    return join_lookup(
        records,
        _select_bank_lookup(bank_apps),
        ["app_id"],
        "inner",
        salt_by=["response_id"],
    )
