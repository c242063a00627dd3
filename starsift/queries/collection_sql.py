"""DuckDB reference queries for ``queries.collection``."""

from starsift.queries.shared_sql import (
    RESPONSE_RECORDS,
    json_field,
    nan_as_null,
    processed,
)

COLLECT_APP_INFO = f"""
WITH usable AS (
    SELECT * FROM app_responses
    WHERE ok AND country IN ('et', 'us', 'gb') AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END
    QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY list_position(['et', 'us', 'gb'], country), response_id) = 1
)
SELECT bank_code, coalesce(bank_name, 'Unknown') AS bank_name, app_id,
       {json_field("payload", "title", "'N/A'")} AS title,
       {json_field("payload", "score", "0", "DOUBLE")} AS score,
       {json_field("payload", "ratings", "0", "BIGINT")} AS ratings,
       {json_field("payload", "reviews", "0", "BIGINT")} AS reviews,
       {json_field("payload", "installs", "'N/A'")} AS installs,
       country
FROM bank_apps JOIN usable USING (app_id)
"""

COLLECT_REVIEWS = f"""
WITH chosen AS (
    SELECT * FROM {RESPONSE_RECORDS} WHERE attempt BETWEEN 1 AND 3 AND country IN ('et', 'us', 'gb')
    QUALIFY dense_rank() OVER (
        PARTITION BY run_id, app_id ORDER BY attempt, list_position(['et', 'us', 'gb'], country), response_id
    ) = 1
)
SELECT run_id, bank_code, record_index, review_id, review_text, rating, review_date, user_name, thumbs_up,
       reply_content, bank_name, source, review_version
FROM chosen QUALIFY row_number() OVER (PARTITION BY run_id, bank_code ORDER BY reviewed_at DESC, record_index) <= 600
"""

COLLECT_AND_PROFILE_REVIEWS = f"""
WITH collected AS (
    SELECT *, row_number() OVER (ORDER BY run_id, bank_code, record_index) AS ingest_seq FROM ({COLLECT_REVIEWS})
)
SELECT c.bank_code, count(*) AS collected_reviews, count(p.ingest_seq) AS kept_reviews, avg(p.rating) AS avg_rating,
       avg(text_length) AS avg_text_length, min(p.review_date) AS first_date, max(p.review_date) AS last_date
FROM collected c LEFT JOIN {processed("collected")} p ON c.ingest_seq = p.ingest_seq GROUP BY ALL
"""

FLATTEN_REVIEW_PAYLOADS = f"SELECT * EXCLUDE (run_id, app_id, attempt, country, fetched_at) FROM {RESPONSE_RECORDS}"

REVIEW_CSV_ROUND_TRIP = f"""
SELECT ingest_seq, nullif(review_id, '') AS review_id, nullif(review_text, '') AS review_text,
       {nan_as_null("rating")}, nullif(review_date, '') AS review_date,
       nullif(user_name, '') AS user_name, thumbs_up, nullif(reply_content, '') AS reply_content,
       nullif(bank_code, '') AS bank_code, nullif(bank_name, '') AS bank_name, nullif(source, '') AS source,
       nullif(review_version, '') AS review_version
FROM raw_reviews
"""
