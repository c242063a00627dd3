"""DuckDB reference SQL for the final output tables of ``queries.streams``, computed in a single batch."""

from starsift.queries.shared_sql import (
    FACT_COLUMNS,
    LABEL_COUNTS,
    BANK_NAMES_BY_CODE,
    RESPONSE_RECORDS,
    STORED_MENTIONS,
    STORED_REVIEWS,
    fact_candidates,
    lexicon_scores,
    repaired_reviews,
    themed,
)

_CLEANED_REVIEWS_SUBQUERY = f"""(
    SELECT * REPLACE (CASE WHEN NOT rating_imputed THEN rating END AS rating) FROM {repaired_reviews()} WHERE text_length > 5
)"""

STREAM_COLLECT_REVIEWS = f"""
SELECT bank_code, review_id, response_id, fetched_at, review_text, rating, reviewed_at, user_name, bank_name
FROM {RESPONSE_RECORDS} WHERE review_id <> ''
QUALIFY row_number() OVER (PARTITION BY bank_code, review_id ORDER BY fetched_at, response_id, record_index) = 1
"""

STREAM_ENRICH_REVIEWS = f"""
WITH kept AS (
    SELECT * FROM {_CLEANED_REVIEWS_SUBQUERY} QUALIFY row_number() OVER (PARTITION BY review_id, clean_text ORDER BY ingest_seq) = 1
)
SELECT ingest_seq, review_id, bank_name, rating, review_date, clean_text, sentiment_label, sentiment_score,
       identified_themes
FROM {themed("kept", "ingest_seq", "clean_text")} JOIN {lexicon_scores("kept", "clean_text")} USING (ingest_seq)
"""

STREAM_LOAD_REVIEWS = f"""
WITH cleaned AS {_CLEANED_REVIEWS_SUBQUERY}
SELECT *, false AS is_new FROM stored_reviews
UNION ALL
SELECT {FACT_COLUMNS}, true
FROM {fact_candidates("cleaned")} JOIN {BANK_NAMES_BY_CODE} USING (code) JOIN stored_banks USING (bank_name)
WHERE review_id NOT IN (SELECT review_id FROM stored_reviews)
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingest_seq) = 1
"""

STREAM_DAILY_SENTIMENT = f"""
SELECT bank_id, review_date, count(*) AS review_count, {LABEL_COUNTS}, avg(sentiment_score) AS avg_score,
       avg(rating) AS avg_rating
FROM {STORED_REVIEWS} GROUP BY bank_id, review_date
"""

STREAM_TOP_THEMES = f"""
SELECT bank_name, row_number() OVER (PARTITION BY bank_name ORDER BY count(*) DESC, theme)::INT AS theme_rank, theme,
       count(*) AS mentions, count(*) FILTER (sentiment_label = 'negative') AS negative_mentions
FROM {STORED_MENTIONS} JOIN stored_banks USING (bank_id) GROUP BY bank_name, theme QUALIFY theme_rank <= 5
"""
