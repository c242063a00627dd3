"""DuckDB reference SQL for the queries in ``queries.themes``."""

from starsift.queries.shared_sql import (
    LABEL_COUNTS,
    STORED_MENTIONS,
    mentions,
    processed,
    tfidf_keywords,
    theme_matches,
    themed,
)

_BANK_THEMES_CTES = f"""
WITH processed AS {processed()}, mentioned AS {mentions("processed", "ingest_seq", "clean_text")}, banks AS (
    SELECT bank_name, count(DISTINCT ingest_seq) AS total_reviews, count(DISTINCT theme) AS unique_themes
    FROM mentioned WHERE bank_name IS NOT NULL GROUP BY bank_name
), ranked AS (
    SELECT bank_name, row_number() OVER (PARTITION BY bank_name ORDER BY count(*) DESC, theme)::INT AS theme_rank,
           theme, count(*) AS mentions, total_reviews, unique_themes
    FROM mentioned JOIN banks USING (bank_name) GROUP BY bank_name, theme, total_reviews, unique_themes
), top_themes AS (
    SELECT * FROM ranked WHERE theme_rank <= 5
    UNION ALL SELECT bank_name, 2, 'General Feedback', 0, total_reviews, unique_themes FROM ranked
    WHERE unique_themes = 1 AND theme <> 'General Feedback'
), examples AS (
    SELECT bank_name, theme,
           row_number() OVER (PARTITION BY bank_name, theme ORDER BY review_date, ingest_seq)::INT AS example_rank,
           ingest_seq, CASE WHEN text_length > 100 THEN clean_text[:100] || '...' ELSE clean_text END AS example_text
    FROM mentioned JOIN top_themes USING (bank_name, theme) QUALIFY example_rank <= 3
)"""

_THEMES_BY_SENTIMENT_SUBQUERY = f"""(
    SELECT sentiment_label,
           row_number() OVER (PARTITION BY sentiment_label ORDER BY count(*) DESC, theme)::INT AS theme_rank,
           theme, count(*) AS mentions,
           100.0::DOUBLE * count(*) / sum(count(*)) OVER (PARTITION BY sentiment_label) AS mention_percentage
    FROM {STORED_MENTIONS} WHERE sentiment_label IN ('positive', 'negative') GROUP BY sentiment_label, theme
)"""


def _slot(rank: int, alias: str) -> str:
    return f"""
       coalesce(max(theme) FILTER (theme_rank = {rank}), '') AS {alias},
       coalesce(max(mentions) FILTER (theme_rank = {rank}), 0) AS {alias}_count"""


_PIVOTED_THEME_COLUMNS = ",".join(f"""{_slot(rank, f"theme_{rank}")},
       coalesce(max(coalesce(example_text, 'No examples available')) FILTER (theme_rank = {rank}), '')
           AS theme_{rank}_example""" for rank in range(1, 6))

THEME_SCORES = f"SELECT * EXCLUDE (theme_order) FROM {theme_matches('raw_reviews', 'ingest_seq', 'review_text')}"

ASSIGN_THEMES = f"""
SELECT ingest_seq, identified_themes, matched_themes FROM {themed("raw_reviews", "ingest_seq", "review_text")}
"""

RUN_THEMATIC_ANALYSIS = f"""
WITH processed AS {processed()}
SELECT ingest_seq, review_id, clean_text, keywords, identified_themes, bank_name, rating
FROM {themed("processed", "ingest_seq", "clean_text")}
JOIN {tfidf_keywords("processed", "clean_text")} USING (ingest_seq)
"""

TOP_THEMES_BY_BANK = f"{_BANK_THEMES_CTES} SELECT * FROM top_themes"

THEME_EXAMPLES = f"{_BANK_THEMES_CTES} SELECT * FROM examples"

THEME_SUMMARY_WIDE = f"""{_BANK_THEMES_CTES}
SELECT bank_name, total_reviews, unique_themes AS unique_themes_count,
       100.0::DOUBLE * sum(mentions) / total_reviews AS review_with_themes_percentage, {_PIVOTED_THEME_COLUMNS}
FROM top_themes LEFT JOIN (SELECT * FROM examples WHERE example_rank = 1) USING (bank_name, theme)
GROUP BY bank_name, total_reviews, unique_themes
UNION ALL BY NAME
SELECT 'ALL BANKS' AS bank_name, sum(banks.total_reviews)::BIGINT AS total_reviews,
       (SELECT count(DISTINCT theme) FROM top_themes) AS unique_themes_count, 100 AS review_with_themes_percentage,
       'Overall Summary' AS theme_1, sum(banks.total_reviews)::BIGINT AS theme_1_count,
       'Aggregated across all banks' AS theme_1_example
FROM banks HAVING count(*) > 0
"""

THEME_METRICS = f"""{_BANK_THEMES_CTES}
SELECT bank_name, total_reviews,
       {_slot(1, "top_theme")}, 100.0::DOUBLE * top_theme_count / total_reviews AS top_theme_percentage,
       {_slot(2, "second_theme")}, 100.0::DOUBLE * second_theme_count / total_reviews AS second_theme_percentage,
       unique_themes, 100.0::DOUBLE * sum(mentions) / total_reviews AS theme_coverage_percentage
FROM top_themes GROUP BY bank_name, total_reviews, unique_themes
"""

THEME_REPORT = f"""{_BANK_THEMES_CTES}, figures AS (
    SELECT count(DISTINCT ingest_seq) AS total_reviews, count(DISTINCT theme) AS unique_themes,
           count(*) / greatest(total_reviews, 1) AS average_themes_per_review,
           (SELECT coalesce(list(theme ORDER BY n DESC, theme)[:10], [])
            FROM (SELECT theme, count(*) AS n FROM mentioned GROUP BY theme)) AS top_themes,
           total_reviews >= 400 AS min_400_reviews,
           (SELECT count(*) FROM banks) AS bank_count,
           (SELECT count(*) FROM top_themes WHERE theme_rank = 2) AS banks_with_2_themes,
           (SELECT count(*) FROM (SELECT 1 FROM examples GROUP BY bank_name HAVING count(DISTINCT theme) >= 2))
               AS banks_with_2_examples
    FROM mentioned
)
SELECT *, bank_count > 0 AND banks_with_2_themes = bank_count AS min_2_themes_per_bank,
       bank_count > 0 AND banks_with_2_examples = bank_count AS theme_examples_provided
FROM figures
"""

COVERAGE_CHECKS = f"SELECT min_400_reviews, min_2_themes_per_bank, theme_examples_provided FROM ({THEME_REPORT})"

THEME_DISTRIBUTION = f"""
SELECT theme, row_number() OVER (ORDER BY count(*) DESC, theme)::INT AS theme_rank, count(*) AS mentions,
       100.0::DOUBLE * count(*) / (SELECT count(*) FROM stored_reviews) AS review_percentage,
       100.0::DOUBLE * count(*) / sum(count(*)) OVER () AS mention_percentage
FROM {STORED_MENTIONS} GROUP BY theme QUALIFY theme_rank <= 15
"""

THEME_OVERVIEW = f"""
SELECT *, 100.0::DOUBLE * reviews_with_themes / nullif(total_reviews, 0) AS coverage_percentage
FROM (
    SELECT (SELECT count(*) FROM stored_reviews) AS total_reviews, count(DISTINCT review_id) AS reviews_with_themes,
           count(DISTINCT theme) AS unique_themes,
           count(*) / (SELECT greatest(count(*), 1) FROM stored_reviews) AS average_themes_per_review
    FROM {STORED_MENTIONS}
)
"""

BANK_THEME_MATRIX = f"""
WITH top_themes AS (
    SELECT bank_name, theme, count(*) AS mentions FROM {STORED_MENTIONS} JOIN stored_banks USING (bank_id)
    GROUP BY bank_name, theme QUALIFY row_number() OVER (PARTITION BY bank_name ORDER BY count(*) DESC, theme) <= 5
), cells AS (
    SELECT DISTINCT bank_name, unnest((SELECT list(DISTINCT theme) FROM top_themes)) AS theme FROM top_themes
)
SELECT bank_name, theme, coalesce(mentions, 0) AS mentions FROM cells LEFT JOIN top_themes USING (bank_name, theme)
"""

THEME_COOCCURRENCE = f"""
WITH several AS (
    SELECT review_id, theme FROM {STORED_MENTIONS} WHERE len(identified_themes) > 1
), top_themes AS (
    SELECT theme FROM several GROUP BY theme ORDER BY count(*) DESC, theme LIMIT 10
), shared AS (
    SELECT a.theme AS theme_a, b.theme AS theme_b, count(*) AS reviews
    FROM several a JOIN several b ON a.review_id = b.review_id AND a.theme <> b.theme GROUP BY ALL
)
SELECT theme_a, theme_b, coalesce(reviews, 0) AS review_count
FROM (SELECT theme AS theme_a, unnest((SELECT list(theme) FROM top_themes)) AS theme_b FROM top_themes)
LEFT JOIN shared USING (theme_a, theme_b)
"""

THEME_RATING_QUARTILES = f"""
SELECT theme, count(*) AS mentions, count(rating) AS rated_reviews, min(rating) AS min_rating,
       quantile_cont(rating, 0.25) AS q1, median(rating) AS median_rating, quantile_cont(rating, 0.75) AS q3,
       max(rating) AS max_rating
FROM {STORED_MENTIONS} GROUP BY theme ORDER BY mentions DESC, theme LIMIT 5
"""

THEME_SENTIMENT = f"""
SELECT theme, row_number() OVER (ORDER BY round(avg(sentiment_score), 9) DESC, theme)::INT AS score_rank,
       count(*) AS mentions, avg(sentiment_score) AS avg_score
FROM {STORED_MENTIONS} WHERE sentiment_score IS NOT NULL GROUP BY theme HAVING count(*) >= 5 QUALIFY score_rank <= 10
"""

THEME_LABEL_COUNTS = f"""
SELECT theme, row_number() OVER (ORDER BY count(*) DESC, theme)::INT AS theme_rank, count(*) AS mentions, {LABEL_COUNTS}
FROM {STORED_MENTIONS} GROUP BY theme QUALIFY theme_rank <= 5
"""

THEME_POLARITY_CONTRAST = f"""
WITH sides AS {_THEMES_BY_SENTIMENT_SUBQUERY}
SELECT theme, coalesce(max(mentions) FILTER (sentiment_label = 'positive'), 0) AS positive_mentions,
       coalesce(max(mentions) FILTER (sentiment_label = 'negative'), 0) AS negative_mentions
FROM sides WHERE theme_rank <= 5 AND (SELECT count(DISTINCT sentiment_label) FROM sides) = 2 GROUP BY theme
"""

TOP_THEMES_BY_POLARITY = (
    f"SELECT * FROM {_THEMES_BY_SENTIMENT_SUBQUERY} WHERE theme_rank <= 3"
)
