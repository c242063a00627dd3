"""DuckDB reference queries for ``queries.cleaning``."""

from starsift.queries.collection_sql import REVIEW_CSV_ROUND_TRIP
from starsift.queries.shared_sql import (
    nan_as_null,
    processed,
    repaired_reviews,
    trim_sql,
)
from starsift.schemas import RAW_REVIEWS

_TRIMMED_COLUMNS = ", ".join(
    f"{trim_sql(name)} AS {name}"
    for name, dtype in RAW_REVIEWS.items()
    if dtype == "string"
)

_TEXT_LENGTHS_SUBQUERY = f"""(
    SELECT bank_code, text_length, min(text_length) OVER () AS lo, max(text_length) OVER () AS hi
    FROM {processed()} WHERE bank_code IS NOT NULL
)"""

PREPROCESS_REVIEWS = f"SELECT * FROM {processed()}"

IMPORT_EXPORTED_REVIEWS = f"""
WITH records AS (
    SELECT * REPLACE (row_number() OVER (ORDER BY ingest_seq) AS ingest_seq) FROM ({REVIEW_CSV_ROUND_TRIP})
)
SELECT ingest_seq AS record_no, * EXCLUDE (ingest_seq) FROM {processed("records")}
"""

CONFORM_RAW_REVIEWS = (
    f"SELECT * REPLACE ({_TRIMMED_COLUMNS}, {nan_as_null('rating')}) FROM raw_reviews"
)

CLEAN_TEXT = f"SELECT ingest_seq, clean_text, text_length, text_length > 5 AS is_kept FROM {repaired_reviews()}"

NORMALIZE_DATES = (
    f"SELECT ingest_seq, review_date, date_defaulted FROM {repaired_reviews()}"
)

FILL_MISSING_VALUES = f"""
SELECT ingest_seq, bank_name, rating, rating_imputed, reply_content, review_version FROM {repaired_reviews()}
"""

MISSING_VALUE_PROFILE = """
SELECT bank_name, column_name, count(*) AS total_reviews, count(*) FILTER (missing) AS missing_count,
       100.0::DOUBLE * missing_count / total_reviews AS missing_percentage
FROM (
    SELECT bank_name, unnest(['reply_content', 'review_version', 'rating']) AS column_name,
           unnest([reply_content IS NULL, review_version IS NULL, rating IS NULL OR isnan(rating)]) AS missing
    FROM raw_reviews WHERE bank_name IS NOT NULL
) GROUP BY bank_name, column_name
"""

DEDUP_KEEP_FIRST = """
SELECT * FROM raw_reviews
WHERE ingest_seq IN (SELECT min(ingest_seq) FROM raw_reviews WHERE review_id <> '' GROUP BY review_id)
"""

DUPLICATE_COUNT = f"""
SELECT count(*) AS total_rows, count(*) FILTER (nth = 1) AS distinct_rows, count(*) FILTER (nth > 1) AS duplicate_rows,
       coalesce(max(nth), 0) AS most_copies
FROM (SELECT row_number() OVER (PARTITION BY review_id, clean_text) AS nth FROM {repaired_reviews()} WHERE text_length > 5)
"""

CLEANING_AUDIT = f"""
SELECT coalesce(bank_name, 'Unknown') AS bank_name, count(*) AS raw_rows,
       count(*) FILTER (fate = 'short') AS short_rows,
       count(*) FILTER (fate = 'duplicate') AS duplicate_rows,
       count(*) FILTER (fate = 'kept') AS kept_rows,
       count(*) FILTER (fate = 'kept' AND rating_imputed) AS imputed_ratings,
       count(*) FILTER (fate = 'kept' AND date_defaulted) AS defaulted_dates,
       count(DISTINCT review_id) FILTER (fate = 'kept') AS distinct_review_ids
FROM (
    SELECT *, CASE WHEN text_length <= 5 THEN 'short'
                   WHEN ingest_seq > min(ingest_seq) OVER (PARTITION BY review_id, clean_text) THEN 'duplicate'
                   ELSE 'kept' END AS fate
    FROM {repaired_reviews()}
) GROUP BY 1
"""

RATING_DISTRIBUTION = f"""
WITH processed AS {processed()}, scoped AS (
    SELECT 'overall' AS scope, 'ALL' AS bank_code, rating FROM processed
    UNION ALL SELECT 'by_bank', bank_code, rating FROM processed WHERE bank_code IS NOT NULL
)
SELECT scope, bank_code, rating, count(*) AS review_count,
       (sum(count(*)) OVER (PARTITION BY scope, bank_code))::BIGINT AS total_reviews
FROM scoped GROUP BY scope, bank_code, rating QUALIFY rating IS NOT NULL
"""

REVIEWS_PER_BANK = f"""
SELECT bank_code, count(*) AS review_count FROM {processed()} WHERE bank_code IS NOT NULL GROUP BY ALL
"""

TEXT_LENGTH_HISTOGRAM = f"""
SELECT bank_code, bin::INT AS bin, lo + bin * (hi - lo) / 50 AS bin_start, lo + (bin + 1) * (hi - lo) / 50 AS bin_end,
       count(*) FILTER (bin = CASE WHEN hi = lo THEN 0 ELSE least((text_length - lo) * 50 // (hi - lo), 49) END)
           AS review_count
FROM (SELECT *, unnest(range(50)) AS bin FROM {_TEXT_LENGTHS_SUBQUERY}) GROUP BY bank_code, bin, lo, hi
"""

TEXT_LENGTH_DENSITY = f"""
WITH kernels AS (
    SELECT *, stddev_samp(text_length) OVER bank * pow(count(*) OVER bank, -0.2) AS bandwidth
    FROM {_TEXT_LENGTHS_SUBQUERY} WINDOW bank AS (PARTITION BY bank_code) QUALIFY count(DISTINCT text_length) OVER bank > 1
), curves AS (
    SELECT bank_code, i::INT AS grid_index, lo + i * (hi - lo) / 199 AS grid_length, any_value(bandwidth) AS width,
           avg(exp(-pow((lo + i * (hi - lo) / 199 - text_length) / bandwidth, 2) / 2) / bandwidth / sqrt(2 * pi()))
               AS height
    FROM (SELECT *, unnest(range(200)) AS i FROM kernels) GROUP BY bank_code, i, lo, hi
)
SELECT bank_code, grid_index, grid_length, width AS bandwidth, if(height < 1e-12, 0, height) AS density
FROM curves
"""
