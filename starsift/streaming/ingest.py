"""Streaming queries that collect, enrich and load reviews."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starsift.functions.numbers import nan_to_null
from starsift.operators.cleaning import filter_short_reviews, normalize_dates
from starsift.operators.collection import parse_review_records
from starsift.operators.facts import build_bank_lookup, to_fact_rows, filter_valid_ids
from starsift.operators.sentiment import Lexicon, score_with_lexicon
from starsift.operators.themes import Taxonomy, assign_themes
from starsift.plans.joins import get_anti_join_keys
from starsift.plans.ranking import deduplicate
from starsift.schemas import ROW_KEY, Schema
from starsift.sources.loads import AppendOnlyTable, KeyedTable, Warehouse
from starsift.streaming.runner import start, build_state_settings

COLLECTED_REVIEWS: Schema = {
    "bank_code": "string",
    "review_id": "string",
    "response_id": "bigint",
    "fetched_at": "timestamp_ntz",
    "record_index": "int",
    "review_text": "string",
    "rating": "double",
    "reviewed_at": "timestamp_ntz",
    "user_name": "string",
    "bank_name": "string",
}

ENRICHED_REVIEWS: Schema = {
    ROW_KEY: "bigint",
    "review_id": "string",
    "bank_name": "string",
    "rating": "double",
    "review_date": "date",
    "clean_text": "string",
    "sentiment_label": "string",
    "sentiment_score": "double",
    "identified_themes": "array<string>",
}

_COLLECTED_KEY = ("bank_code", "review_id")
_FETCH_ORDER = ("fetched_at", "response_id", "record_index")


def collected_reviews(spark: SparkSession, path: str) -> KeyedTable:
    """Open the output table of ``stream_collect_reviews``: the earliest fetched version of each bank's reviews."""
    return KeyedTable(
        AppendOnlyTable(spark, path, COLLECTED_REVIEWS),
        _COLLECTED_KEY,
        prefer=_FETCH_ORDER,
    )


def stream_collect_reviews(
    responses: DataFrame,
    checkpoint: str,
    bank_apps: DataFrame,
    output_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert into ``collected_reviews``. A late-arriving response that was fetched earlier replaces the stored row."""
    table = collected_reviews(responses.sparkSession, output_path)
    records_df = (
        parse_review_records(responses, bank_apps)
        .filter("review_id != ''")
        .select(*COLLECTED_REVIEWS)
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(deduplicate(batch_df, _COLLECTED_KEY, _FETCH_ORDER))

    return start(records_df, upsert_batch, checkpoint, interval)


def enriched_reviews(spark: SparkSession, path: str) -> AppendOnlyTable:
    """Open the output table of ``stream_enrich_reviews``."""
    return AppendOnlyTable(spark, path, ENRICHED_REVIEWS)


def _clean_raw_reviews(raw: DataFrame, run_date: date | None) -> DataFrame:
    """Clean raw reviews without imputing missing ratings, since a bank's median requires all of its reviews."""
    return normalize_dates(filter_short_reviews(raw), run_date).withColumn(
        "rating", nan_to_null("rating")
    )


def stream_enrich_reviews(
    raw: DataFrame,
    checkpoint: str,
    lexicon: Lexicon,
    taxonomy: Taxonomy,
    output_path: str,
    run_date: date | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each new review to ``enriched_reviews`` with its sentiment and themes, deduplicating before scoring.

    The state store keeps a digest of every review, so the cost of a micro-batch does not grow with the history.
    It only flags new digests and holds no review text; each micro-batch then selects the earliest row per digest.
    Both steps are aggregations, so duplicates of a hot key are combined map-side before the shuffle.
    """
    table = enriched_reviews(raw.sparkSession, output_path)
    review = F.struct(
        ROW_KEY, "review_id", "bank_name", "rating", "review_date", "clean_text"
    ).alias("review")
    # Cleaned text never contains "|" and a null ID adds no separator, so distinct keys produce distinct strings.
    digest = F.expr("unhex(sha2(concat_ws('|', clean_text, review_id), 256)) AS digest")
    hashed_df = _clean_raw_reviews(raw, run_date).select(digest, review)
    # In a streaming query, current_timestamp() is the micro-batch timestamp, which stays the same on replay.
    by_digest = hashed_df.select(
        "digest", F.current_timestamp().alias("batch_time")
    ).groupBy("digest")
    flags_df = by_digest.agg(F.expr("min(batch_time) = max(batch_time) AS is_new"))

    def enrich_batch(batch_df: DataFrame, batch_id: int) -> None:
        earliest_df = batch_df.groupBy("digest").agg(
            F.min_by("review", f"review.{ROW_KEY}").alias("review"),
            F.bool_or("is_new").alias("is_new"),
        )
        # Spark replays at most the last micro-batch after a restart; exclude any rows it already wrote.
        new_df = (
            earliest_df.filter("is_new")
            .select("review.*")
            .join(table.read_last_load(), ROW_KEY, "left_anti")
        )
        table.append(assign_themes(score_with_lexicon(new_df, lexicon), taxonomy))
        table.compact()

    union_df = hashed_df.unionByName(flags_df, allowMissingColumns=True)
    return start(
        union_df,
        enrich_batch,
        checkpoint,
        interval,
        "update",
        build_state_settings(raw.sparkSession, on_disk=True),
    )


def stream_load_reviews(
    raw: DataFrame,
    checkpoint: str,
    lexicon: Lexicon,
    app_info: DataFrame,
    warehouse: Warehouse,
    run_date: date | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the first valid row for each new review ID to the fact table.

    Batch jobs write to the same warehouse, so every micro-batch reads the existing IDs and banks from its tables.
    """

    def build_new_facts(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        facts_df = to_fact_rows(
            batch_df, build_bank_lookup(app_info, warehouse.banks.read())
        )
        earliest_df = deduplicate(facts_df, ["review_id"], [ROW_KEY])
        new_df = earliest_df.join(
            get_anti_join_keys(batch_df, existing_df, "review_id"),
            "review_id",
            "left_anti",
        )
        return score_with_lexicon(new_df, lexicon)

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.reviews.append_from(
            lambda existing_df: build_new_facts(batch_df, existing_df), keys=batch_df
        )
        warehouse.reviews.compact()

    columns = (
        ROW_KEY,
        "review_id",
        "bank_code",
        "review_text",
        "rating",
        "review_date",
        "clean_text",
    )
    return start(
        filter_valid_ids(_clean_raw_reviews(raw, run_date)).select(*columns),
        load_batch,
        checkpoint,
        interval,
    )
