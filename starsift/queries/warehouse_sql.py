"""DuckDB SQL equivalents of the queries in ``queries.warehouse``."""

from starsift.queries.collection_sql import COLLECT_APP_INFO, COLLECT_REVIEWS
from starsift.queries.shared_sql import (
    FACT_COLUMNS,
    LABEL_COUNTS,
    BANK_NAMES_BY_CODE,
    STORED_REVIEWS,
    cleaned,
    fact_candidates,
    model_scores,
    processed,
    review_facts,
    round_half_up_sql,
    trim_sql,
)

_USED_BANK_IDS = (
    "(SELECT bank_id FROM stored_banks UNION SELECT bank_id FROM stored_reviews)"
)
_NOT_STORED = "review_id NOT IN (SELECT review_id FROM stored_reviews)"
_LISTED_BANKS = f"""(
    SELECT {trim_sql("bank_name")} AS name, {trim_sql("title")} AS title, line_no FROM app_info WHERE name <> ''
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY line_no) = 1
)"""


def _build_banks_after_load_sql(used_ids_sql: str) -> str:
    return f"""
WITH listed AS {_LISTED_BANKS}
SELECT bank_name, bank_id, app_name, false AS is_new FROM stored_banks
UNION ALL
SELECT name, (SELECT coalesce(max(bank_id), 0) FROM {used_ids_sql}) + row_number() OVER (ORDER BY line_no), title, true
FROM listed WHERE name NOT IN (SELECT bank_name FROM stored_banks)
"""


LOAD_BANKS = _build_banks_after_load_sql("stored_banks")

LOAD_NEW_REVIEWS = f"""
SELECT *, false AS is_new FROM stored_reviews
UNION ALL
SELECT {FACT_COLUMNS}, true FROM {review_facts()} WHERE review_id NOT IN (SELECT review_id FROM stored_reviews)
"""

REFRESH_WAREHOUSE = f"""
WITH banks AS (
    {_build_banks_after_load_sql(_USED_BANK_IDS)}
), reviews AS (
    SELECT bank_id, rating, false AS added FROM {STORED_REVIEWS}
    UNION ALL SELECT bank_id, rating, true FROM {review_facts("banks")}
    WHERE review_id NOT IN (SELECT review_id FROM stored_reviews)
)
SELECT bank_name, app_name, is_new, count(*) FILTER (NOT added) AS reviews_before,
       count(*) FILTER (added) AS reviews_added, count(added) AS reviews_after, avg(rating) AS avg_rating
FROM banks LEFT JOIN reviews USING (bank_id) GROUP BY bank_id, bank_name, app_name, is_new
"""

# The CTEs shadow the raw_reviews and app_info tables with the collected data.
COLLECT_AND_LOAD_REVIEWS = f"""
WITH raw_reviews AS (
    SELECT *, row_number() OVER (ORDER BY run_id, bank_code, record_index) AS ingest_seq FROM ({COLLECT_REVIEWS})
), app_info AS (
    SELECT *, row_number() OVER (ORDER BY bank_code) AS line_no FROM ({COLLECT_APP_INFO})
), banks AS (
    SELECT * EXCLUDE (is_new) FROM ({_build_banks_after_load_sql(_USED_BANK_IDS)})
), reviews AS (
    SELECT *, false AS is_new FROM stored_reviews
    UNION ALL SELECT {FACT_COLUMNS}, true FROM {review_facts("banks", model_scores)} WHERE {_NOT_STORED}
)
SELECT {FACT_COLUMNS}, bank_name, app_name, is_new FROM reviews LEFT JOIN banks USING (bank_id)
"""

REPORT_WAREHOUSE = f"""
WITH banks AS ({_build_banks_after_load_sql(_USED_BANK_IDS)}), reviews AS (
    SELECT *, row_number() OVER (ORDER BY review_date DESC, review_id) AS recency FROM (
        SELECT * FROM {STORED_REVIEWS} UNION ALL SELECT {FACT_COLUMNS} FROM {review_facts("banks")} WHERE {_NOT_STORED}
    )
)
SELECT bank_name, app_name, count(review_id) AS total_reviews, {round_half_up_sql("avg(rating)", 2)} AS avg_rating,
       row_number() OVER (ORDER BY avg_rating DESC NULLS FIRST, bank_name)::INT AS list_position, {LABEL_COUNTS},
       count(review_id) FILTER (coalesce(sentiment_label, '') NOT IN ('positive', 'neutral', 'negative'))
           AS other_count,
       coalesce(list(review_id ORDER BY recency) FILTER (recency <= 20), []) AS latest_review_ids,
       count(review_id) FILTER (bank_name = 'Vorqanth Bank') AS listed_reviews
FROM banks LEFT JOIN reviews USING (bank_id) GROUP BY bank_name, app_name
"""

MERGE_WAREHOUSE_INTO_DATABASE = f"""
WITH source AS (
    SELECT row_number() OVER (ORDER BY line_no) AS own_id, name, title FROM {_LISTED_BANKS}
), unseen AS (
    SELECT *, own_id IN {_USED_BANK_IDS} AS clashes FROM source WHERE name NOT IN (SELECT bank_name FROM stored_banks)
), banks AS (
    SELECT bank_id, bank_name, app_name FROM stored_banks
    UNION ALL SELECT own_id, name, title FROM unseen WHERE NOT clashes
    UNION ALL
    SELECT own_id - min(own_id) OVER () + 1 + (SELECT max(bank_id) FROM ({_USED_BANK_IDS} UNION SELECT own_id FROM source)),
           name, title
    FROM unseen WHERE clashes
), reviews AS (
    SELECT *, false AS is_new FROM {STORED_REVIEWS}
    UNION ALL SELECT {FACT_COLUMNS}, true FROM {review_facts("banks")} WHERE {_NOT_STORED}
)
SELECT {FACT_COLUMNS}, bank_name, app_name, is_new FROM reviews LEFT JOIN banks USING (bank_id)
"""

RESCORE_WAREHOUSE = f"""
WITH texts AS (SELECT review_id AS ingest_seq, {cleaned("review_text")} AS clean_text FROM stored_reviews)
SELECT r.* REPLACE (s.sentiment_label AS sentiment_label, s.sentiment_score AS sentiment_score),
       r.sentiment_label AS previous_label, r.sentiment_score AS previous_score,
       r.sentiment_label IS DISTINCT FROM s.sentiment_label AS label_changed
FROM stored_reviews r JOIN {model_scores("texts", "clean_text")} s ON review_id = ingest_seq
"""

RECONCILE_WAREHOUSE = f"""
WITH processed AS {processed()}, earliest AS (
    SELECT * FROM {fact_candidates("processed")}
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY review_date, ingest_seq) = 1
), expected AS (
    SELECT * FROM earliest LEFT JOIN {BANK_NAMES_BY_CODE} USING (code) LEFT JOIN stored_banks USING (bank_name)
), compared AS (
    SELECT coalesce(e.review_id, s.review_id) AS id, ingest_seq, s.review_id IS NOT NULL AS is_stored,
           e.bank_id AS source_bank_id, s.bank_id AS stored_bank_id,
           [name FOR name IN [
               if(e.bank_id IS DISTINCT FROM s.bank_id, 'bank_id', NULL),
               if(e.review_text IS DISTINCT FROM s.review_text, 'review_text', NULL),
               if(e.rating IS DISTINCT FROM s.rating, 'rating', NULL),
               if(e.review_date IS DISTINCT FROM s.review_date, 'review_date', NULL)
           ] IF name IS NOT NULL AND e.review_id = s.review_id] AS differing_columns
    FROM expected e FULL JOIN {STORED_REVIEWS} s ON e.review_id = s.review_id
)
SELECT id AS review_id,
       CASE WHEN ingest_seq IS NULL THEN 'stored_only'
            WHEN is_stored THEN if(len(differing_columns) > 0, 'differs', 'equal')
            WHEN source_bank_id IS NULL THEN 'unknown_bank' ELSE 'not_loaded' END AS status,
       differing_columns, ingest_seq, source_bank_id, stored_bank_id
FROM compared
"""

ATTACH_BANK_NAME = f"""
SELECT ingest_seq, {trim_sql("r.bank_code")} AS bank_code, r.bank_name AS collected_name,
       {trim_sql("a.bank_name")} AS bank_name
FROM raw_reviews r LEFT JOIN app_info a ON nullif({trim_sql("r.bank_code")}, '') = {trim_sql("a.bank_code")}
QUALIFY row_number() OVER (PARTITION BY ingest_seq ORDER BY line_no) = 1
"""

BUILD_REVIEW_FACTS = f"SELECT * FROM {review_facts()}"

WAREHOUSE_DATABASE_ROUND_TRIP = f"""
SELECT {FACT_COLUMNS}, bank_name, app_name FROM {STORED_REVIEWS} LEFT JOIN stored_banks USING (bank_id)
"""

BANK_RATING_SUMMARY = f"""
SELECT bank_name, app_name, count(review_id) AS total_reviews, {round_half_up_sql("avg(rating)", 2)} AS avg_rating,
       row_number() OVER (ORDER BY avg_rating DESC NULLS FIRST, bank_name, bank_id)::INT AS list_position
FROM stored_banks LEFT JOIN {STORED_REVIEWS} USING (bank_id) GROUP BY bank_id, bank_name, app_name
"""

AVG_RATING_BY_BANK = f"""
SELECT bank_name, avg(rating) AS avg_rating FROM {STORED_REVIEWS} JOIN stored_banks USING (bank_id) GROUP BY bank_name
"""

BANK_SENTIMENT_COUNTS = """
SELECT bank_name, sentiment_label, count(review_id) AS review_count
FROM stored_banks LEFT JOIN stored_reviews USING (bank_id) GROUP BY ALL
"""

LATEST_REVIEWS = """
SELECT row_number() OVER (ORDER BY review_date DESC, review_id)::INT AS recency_rank, * FROM stored_reviews
QUALIFY recency_rank <= 20
"""

REVIEWS_FOR_BANK = """
SELECT * FROM stored_reviews WHERE bank_id IN (SELECT bank_id FROM stored_banks WHERE bank_name = 'Vorqanth Bank')
"""

REVIEWS_BY_DATE = """
SELECT review_id, row_number() OVER (ORDER BY review_date, review_id) AS review_no, bank_id, review_date
FROM stored_reviews
"""
