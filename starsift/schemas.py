"""Column names and types of the tables that the library reads and writes."""

from collections.abc import Mapping

Schema = Mapping[str, str]

# Ingestion order. This is the only unique key upstream of the warehouse, as one review_id can have several texts.
ROW_KEY = "ingest_seq"

# Sort order that determines the first review when selecting examples or deduplicating versions of one id.
REVIEW_ORDER = ("review_date", ROW_KEY)

REVIEW_SOURCE = "Google Play"
UNKNOWN_BANK = "Unknown"
NOT_AVAILABLE = "N/A"

BANK_APPS: Schema = {"bank_code": "string", "app_id": "string", "bank_name": "string"}

APP_RESPONSES: Schema = {
    "response_id": "bigint",
    "app_id": "string",
    "country": "string",
    "ok": "boolean",
    "payload": "string",
}

REVIEW_RESPONSES: Schema = {
    "response_id": "bigint",
    "run_id": "bigint",
    "app_id": "string",
    "attempt": "int",
    "country": "string",
    "ok": "boolean",
    "fetched_at": "timestamp_ntz",
    "payload": "string",
}

APP_INFO: Schema = {
    "line_no": "bigint",
    "app_id": "string",
    "title": "string",
    "score": "double",
    "ratings": "bigint",
    "reviews": "bigint",
    "installs": "string",
    "country": "string",
    "bank_code": "string",
    "bank_name": "string",
}

RAW_REVIEWS: Schema = {
    ROW_KEY: "bigint",
    "review_id": "string",
    "review_text": "string",
    "rating": "double",
    "review_date": "string",
    "user_name": "string",
    "thumbs_up": "bigint",
    "reply_content": "string",
    "bank_code": "string",
    "bank_name": "string",
    "source": "string",
    "review_version": "string",
}

PROCESSED_REVIEWS: Schema = {
    **RAW_REVIEWS,
    "review_date": "date",
    "clean_text": "string",
    "text_length": "bigint",
}

SCORED_REVIEWS: Schema = {
    **PROCESSED_REVIEWS,
    "sentiment_label": "string",
    "sentiment_score": "double",
    "analysis_method": "string",
    "confidence": "double",
    "matched_words": "bigint",
    "model_label": "string",
    "model_score": "double",
    "lexicon_label": "string",
    "lexicon_score": "double",
    "sentiment_agreement": "int",
}

THEMED_REVIEWS: Schema = {
    **SCORED_REVIEWS,
    "keywords": "array<string>",
    "identified_themes": "array<string>",
}

REVIEW_ANNOTATIONS: Schema = {
    ROW_KEY: "bigint",
    "kind": "string",
    "pos": "int",
    "text": "string",
    "lemma": "string",
    "tag": "string",
    "is_stop": "boolean",
}

BANKS: Schema = {"bank_id": "bigint", "bank_name": "string", "app_name": "string"}

REVIEW_FACTS: Schema = {
    "review_id": "string",
    "bank_id": "bigint",
    "review_text": "string",
    "rating": "double",
    "review_date": "date",
    "sentiment_label": "string",
    "sentiment_score": "double",
    "source": "string",
}

THEME_TAXONOMY: Schema = {
    "theme": "string",
    "theme_order": "bigint",
    "description": "string",
    "keywords": "array<string>",
}

SENTIMENT_LEXICON: Schema = {
    "word": "string",
    "polarity": "double",
    "intensity": "double",
    "is_negation": "boolean",
}

WORD_FORMS: Schema = {"form": "string", "lemma": "string", "is_stop": "boolean"}

MODEL_WEIGHTS: Schema = {"term": "string", "weight": "double"}


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark treats it literally, including dots and spaces."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(schema: Schema) -> str:
    """Convert a schema to the DDL string accepted by Spark's readers."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in schema.items()
    )
