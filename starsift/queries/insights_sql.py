"""DuckDB SQL equivalents of the queries in ``queries.insights``."""

from starsift.queries import sentiment_sql, themes_sql
from starsift.queries.sentiment_sql import RUN_SENTIMENT_ANALYSIS
from starsift.queries.shared_sql import (
    LABEL_COUNTS,
    STORED_MENTIONS,
    STORED_REVIEWS,
    lexicon_scores,
    mentions,
    processed,
    word_counts_by_rating_kind,
    review_facts,
    label_percentage,
    tfidf_keywords,
    themed,
)

_SCORED_MENTIONS_CTES = f"""
WITH scored AS ({RUN_SENTIMENT_ANALYSIS}), mentioned AS {mentions("scored", "ingest_seq", "clean_text")}"""

ANALYZE_REVIEWS = f"""
WITH processed AS {processed()}
SELECT ingest_seq, review_id, bank_name, rating, review_date, clean_text, sentiment_label, sentiment_score, keywords,
       identified_themes
FROM {themed("processed", "ingest_seq", "clean_text")}
JOIN {lexicon_scores("processed", "clean_text")} USING (ingest_seq)
JOIN {tfidf_keywords("processed", "clean_text")} USING (ingest_seq)
"""


def _unpivot_metrics_sql(table_name: str, query: str, *id_cols: str) -> str:
    subject, detail = [
        *id_cols,
        "bin" if table_name == "score_histogram" else "''",
        "''",
    ][:2]
    metric_cols = (
        f"COLUMNS(* EXCLUDE ({', '.join(id_cols)}))" if id_cols else "COLUMNS(*)"
    )
    return f"""
SELECT '{table_name}' AS table_name, subject, detail, metric, value
FROM (SELECT {subject}::VARCHAR AS subject, {detail} AS detail, {metric_cols}::DOUBLE FROM ({query}))
UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (subject, detail))))
"""


_DASHBOARD_METRIC_QUERIES = (
    _unpivot_metrics_sql(
        "label_distribution", sentiment_sql.LABEL_DISTRIBUTION, "sentiment_label"
    ),
    _unpivot_metrics_sql("score_statistics", sentiment_sql.SCORE_STATISTICS),
    _unpivot_metrics_sql("score_histogram", sentiment_sql.SCORE_HISTOGRAM),
    _unpivot_metrics_sql(
        "label_crosstab", sentiment_sql.LABEL_CROSSTAB, "dimension", "category"
    ),
    _unpivot_metrics_sql(
        "bank_leaderboard", sentiment_sql.BANK_LEADERBOARD, "bank_name"
    ),
    _unpivot_metrics_sql("theme_distribution", themes_sql.THEME_DISTRIBUTION, "theme"),
    _unpivot_metrics_sql(
        "bank_theme_matrix", themes_sql.BANK_THEME_MATRIX, "bank_name", "theme"
    ),
    _unpivot_metrics_sql(
        "theme_cooccurrence", themes_sql.THEME_COOCCURRENCE, "theme_a", "theme_b"
    ),
    _unpivot_metrics_sql(
        "theme_rating_quartiles", themes_sql.THEME_RATING_QUARTILES, "theme"
    ),
    _unpivot_metrics_sql("theme_sentiment", themes_sql.THEME_SENTIMENT, "theme"),
    _unpivot_metrics_sql("theme_label_counts", themes_sql.THEME_LABEL_COUNTS, "theme"),
    _unpivot_metrics_sql(
        "theme_polarity_contrast", themes_sql.THEME_POLARITY_CONTRAST, "theme"
    ),
    _unpivot_metrics_sql(
        "top_themes_by_polarity",
        themes_sql.TOP_THEMES_BY_POLARITY,
        "sentiment_label",
        "theme",
    ),
)

# The CTEs shadow the stored_banks and stored_reviews tables, so the metric queries read the analyzed reviews.
BUILD_DASHBOARD_TABLES = f"""
WITH processed AS {processed()}, stored_banks AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY bank_name) AS bank_id, bank_name FROM processed WHERE bank_name NOTNULL
), stored_reviews AS MATERIALIZED (
    SELECT ingest_seq::VARCHAR AS review_id, bank_id, clean_text AS review_text, rating, sentiment_label,
           sentiment_score
    FROM processed JOIN {lexicon_scores("processed", "clean_text")} USING (ingest_seq)
    LEFT JOIN stored_banks USING (bank_name)
)
{"UNION ALL".join(_DASHBOARD_METRIC_QUERIES)}
"""

BANK_IMPROVEMENT_PRIORITIES = f"""
WITH reviews AS (
    SELECT bank_name, identified_themes, sentiment_label = 'negative' AS negative
    FROM {themed("stored_reviews", "review_id", "review_text")} JOIN stored_banks USING (bank_id)
    WHERE sentiment_label IN ('positive', 'neutral', 'negative')
), trials AS (
    SELECT *, list_contains(identified_themes, theme) AS mentioned
    FROM reviews JOIN (SELECT DISTINCT bank_name, unnest(identified_themes) AS theme FROM reviews) USING (bank_name)
), figures AS (
    SELECT bank_name, theme, count(*) AS total_reviews, count(*) FILTER (negative) AS negative_reviews,
           count(*) FILTER (mentioned) AS mentions, count(*) FILTER (mentioned AND negative) AS negative_mentions,
           nullif(corr(mentioned::INT, negative::INT), 'NaN') AS correlation
    FROM trials GROUP BY bank_name, theme
)
SELECT bank_name, theme,
       row_number() OVER (PARTITION BY bank_name ORDER BY round(correlation, 9) + 0 DESC NULLS LAST, theme)::INT
           AS priority_rank,
       * EXCLUDE (bank_name, theme), total_reviews * correlation * correlation AS chi_square,
       coalesce(chi_square > 3.841459, false) AS is_significant
FROM figures
"""

KEY_INSIGHTS = f"""{_SCORED_MENTIONS_CTES}, labels AS (
    SELECT sentiment_label, count(*) AS n, 100.0::DOUBLE * n / sum(n) OVER () AS share FROM scored GROUP BY 1
), top_themes AS (
    SELECT theme, count(*) AS n, 100.0::DOUBLE * n / sum(n) OVER () AS share FROM mentioned
    GROUP BY 1 ORDER BY n DESC, theme LIMIT 5
), banks AS (
    SELECT bank_name, avg(sentiment_score) AS mean FROM scored WHERE bank_name IS NOT NULL GROUP BY 1
)
SELECT 'sentiment' AS section, 'total_reviews' AS metric, 'all' AS subject, count(*)::DOUBLE AS value FROM scored
UNION ALL SELECT 'sentiment', 'avg_score', 'all', avg(sentiment_score) FROM scored
UNION ALL SELECT 'sentiment', 'label_count', sentiment_label, n FROM labels
UNION ALL SELECT 'sentiment', 'label_percentage', sentiment_label, share FROM labels
UNION ALL SELECT 'themes', 'reviews_with_themes', 'all', count(DISTINCT ingest_seq) FROM mentioned
UNION ALL SELECT 'themes', 'theme_mentions', theme, n FROM top_themes
UNION ALL SELECT 'themes', 'theme_percentage', theme, share FROM top_themes
UNION ALL (SELECT 'banks', 'best_bank', bank_name, mean FROM banks ORDER BY round(mean, 9) DESC, bank_name LIMIT 1)
UNION ALL (SELECT 'banks', 'worst_bank', bank_name, mean FROM banks ORDER BY round(mean, 9), bank_name LIMIT 1)
"""

BANK_INSIGHTS = f"""
WITH facts AS {review_facts()}, figures AS (
    SELECT bank_name, count(*) AS review_count, avg(rating) AS avg_rating, {LABEL_COUNTS} FROM facts GROUP BY bank_name
), reasons AS (
    SELECT bank_name, list(word ORDER BY word_rank) FILTER (kind = 'driver') AS praised,
           list(word ORDER BY word_rank) FILTER (kind = 'pain_point') AS blamed
    FROM {word_counts_by_rating_kind("facts")} WHERE word_rank <= 3 GROUP BY bank_name
)
SELECT figures.*, coalesce(praised, []) AS drivers, coalesce(blamed, []) AS pain_points
FROM figures LEFT JOIN reasons USING (bank_name)
"""

MONTHLY_BANK_TRENDS = f"""
WITH dated AS (
    SELECT *, date_trunc('month', review_date)::DATE AS month_start
    FROM {STORED_REVIEWS} JOIN stored_banks USING (bank_id)
), monthly AS (
    SELECT bank_name, month_start, count(*) AS review_count, {label_percentage("negative")} AS negative_percentage,
           avg(rating) AS avg_rating, avg(sentiment_score) AS avg_score
    FROM dated GROUP BY bank_name, month_start
)
SELECT m.*, avg(sentiment_score) FILTER (date_diff('month', d.month_start, m.month_start) = 1) AS previous_avg_score,
       avg(sentiment_score) AS avg_score_3_months
FROM monthly m JOIN dated d
    ON d.bank_name = m.bank_name AND date_diff('month', d.month_start, m.month_start) BETWEEN 0 AND 2
GROUP BY m.bank_name, m.month_start, review_count, negative_percentage, avg_rating, avg_score
"""

MONTHLY_THEME_TRENDS = f"""
WITH dated AS (
    SELECT *, date_trunc('month', review_date)::DATE AS month_start
    FROM {STORED_MENTIONS} JOIN stored_banks USING (bank_id)
), monthly AS (
    SELECT bank_name, month_start, count(DISTINCT review_id) AS reviews FROM dated GROUP BY ALL
), shares AS (
    SELECT bank_name, month_start, theme, count(*) AS mentions,
           count(*) FILTER (sentiment_label = 'negative') AS negative_mentions,
           100.0::DOUBLE * count(*) / any_value(reviews) AS review_percentage
    FROM dated JOIN monthly USING (bank_name, month_start) GROUP BY bank_name, month_start, theme
)
SELECT s.*, CASE WHEN m.reviews > 0 THEN coalesce(p.review_percentage, 0) END AS previous_percentage
FROM shares s
LEFT JOIN monthly m ON m.bank_name = s.bank_name AND m.month_start = s.month_start - INTERVAL 1 MONTH
LEFT JOIN shares p ON p.bank_name = s.bank_name AND p.month_start = m.month_start AND p.theme = s.theme
"""

VERSION_SENTIMENT = f"""{_SCORED_MENTIONS_CTES}, versions AS (
    SELECT bank_name, review_version, count(*) AS review_count, avg(rating) AS avg_rating,
           avg(sentiment_score) AS avg_score, any_value(bank_mean) AS bank_avg_score,
           {label_percentage("negative")} AS negative_percentage
    FROM (SELECT *, avg(sentiment_score) OVER (PARTITION BY bank_name) AS bank_mean FROM scored)
    WHERE bank_name IS NOT NULL GROUP BY bank_name, review_version
), complaints AS (
    SELECT bank_name, review_version, theme AS top_negative_theme FROM mentioned WHERE sentiment_label = 'negative'
    GROUP BY bank_name, review_version, theme
    QUALIFY row_number() OVER (PARTITION BY bank_name, review_version ORDER BY count(*) DESC, theme) = 1
)
SELECT * FROM versions LEFT JOIN complaints USING (bank_name, review_version)
"""
