"""DuckDB SQL equivalents of the queries in ``queries.sentiment``."""

from starsift.queries.shared_sql import (
    LABEL_COUNTS,
    STORED_REVIEWS,
    lexicon_scores,
    model_scores,
    processed,
    rating_text,
    round_half_up_sql,
    label_percentage,
)


def _model_and_lexicon_scores(table: str, text_col: str) -> str:
    return f"""(
    SELECT ingest_seq, m.sentiment_label AS model_label, m.sentiment_score AS model_score,
           l.sentiment_label AS lexicon_label, l.sentiment_score AS lexicon_score,
           (m.sentiment_label = l.sentiment_label)::INT AS sentiment_agreement, m.sentiment_label, m.sentiment_score
    FROM {model_scores(table, text_col)} m JOIN {lexicon_scores(table, text_col)} l USING (ingest_seq)
)"""


def _avg_score_for_label(label: str) -> str:
    return f"coalesce(avg(sentiment_score) FILTER (sentiment_label = '{label}'), 0)"


_REPORT_AGGREGATES = f"""
    count(*) AS total_reviews, {LABEL_COUNTS.replace("_count", "_reviews")},
    {round_half_up_sql(label_percentage("positive"), 2)} AS positive_percentage,
    {round_half_up_sql(label_percentage("neutral"), 2)} AS neutral_percentage,
    {round_half_up_sql(label_percentage("negative"), 2)} AS negative_percentage,
    {round_half_up_sql("coalesce(avg(sentiment_score), 0)", 4)} AS avg_sentiment_score,
    {round_half_up_sql(_avg_score_for_label("positive"), 4)} AS avg_positive_score,
    {round_half_up_sql(_avg_score_for_label("negative"), 4)} AS avg_negative_score,
    {round_half_up_sql("stddev_samp(sentiment_score)", 4)} AS sentiment_std"""

_BREAKDOWN_AGGREGATES = f"""
    count(*) AS total_reviews, {LABEL_COUNTS}, {label_percentage("positive")} AS positive_percentage,
    {label_percentage("negative")} AS negative_percentage, avg(sentiment_score) AS avg_sentiment_score"""

SCORE_WITH_MODEL = f"SELECT * FROM {model_scores('raw_reviews', 'review_text')}"

SCORE_WITH_LEXICON = f"SELECT * FROM {lexicon_scores('raw_reviews', 'review_text')}"

SCORE_WITH_BOTH = (
    f"SELECT * FROM {_model_and_lexicon_scores('raw_reviews', 'review_text')}"
)

METHOD_AGREEMENT = f"""
WITH processed AS {processed()}, scored AS {_model_and_lexicon_scores("processed", "clean_text")}
SELECT model_label, lexicon_label, count(*) AS review_count,
       100.0::DOUBLE * count(*) / (SELECT count(*) FROM scored) AS percentage,
       (SELECT avg(sentiment_agreement) FROM scored) AS agreement_rate,
       (SELECT 100 * avg(sentiment_agreement) FROM scored) AS agreement_percentage
FROM scored GROUP BY model_label, lexicon_label
"""

RUN_SENTIMENT_ANALYSIS = f"""
WITH processed AS {processed()}
SELECT ingest_seq, review_id, bank_name, rating, review_date, review_version, clean_text, sentiment_label,
       sentiment_score, 'model' AS analysis_method
FROM processed JOIN {model_scores("processed", "clean_text")} USING (ingest_seq)
"""

SENTIMENT_REPORT = f"""
WITH processed AS {processed()}
SELECT 'both' AS analysis_method, 0.5::DOUBLE AS confidence_threshold, {_REPORT_AGGREGATES},
       avg(sentiment_agreement) AS agreement_rate, count(DISTINCT rating) AS rating_groups,
       count(DISTINCT (bank_name, rating)) FILTER (bank_name IS NOT NULL AND rating IS NOT NULL) AS bank_rating_groups,
       coalesce(list(review_id ORDER BY review_date, ingest_seq)[:100], []) AS sample_review_ids
FROM processed JOIN {_model_and_lexicon_scores("processed", "clean_text")} USING (ingest_seq)
"""

SENTIMENT_SUMMARY = f"""
WITH scored AS ({RUN_SENTIMENT_ANALYSIS}), scoped AS (
    SELECT 'overall' AS scope, 'all' AS category, * FROM scored
    UNION ALL SELECT 'by_rating', 'rating_' || {rating_text("rating")}, * FROM scored
    UNION ALL SELECT 'by_bank', bank_name, * FROM scored
)
SELECT scope, category, count(*) AS total_reviews, {label_percentage("positive")} AS positive_percentage,
       CASE WHEN scope = 'overall' THEN {label_percentage("neutral")} END AS neutral_percentage,
       {label_percentage("negative")} AS negative_percentage, avg(sentiment_score) AS avg_sentiment_score
FROM scoped WHERE category IS NOT NULL GROUP BY scope, category
"""

LABEL_BY_THRESHOLD = f"""
SELECT review_id, sentiment_label, sentiment_score,
       CASE WHEN round(sentiment_score, 9) > 0.5 THEN 'positive'
            WHEN round(sentiment_score, 9) < -0.5 THEN 'negative' ELSE 'neutral' END AS threshold_label
FROM {STORED_REVIEWS} WHERE sentiment_score IS NOT NULL
"""

SENTIMENT_OVERALL = f"SELECT {_REPORT_AGGREGATES} FROM {STORED_REVIEWS}"

SENTIMENT_BY_RATING = f"""
SELECT rating, {_BREAKDOWN_AGGREGATES}, stddev_samp(sentiment_score) AS sentiment_std
FROM {STORED_REVIEWS} WHERE rating IS NOT NULL GROUP BY rating
"""

SENTIMENT_BY_BANK_RATING = f"""
SELECT bank_name, rating, {_BREAKDOWN_AGGREGATES}
FROM {STORED_REVIEWS} JOIN stored_banks USING (bank_id) WHERE rating IS NOT NULL GROUP BY bank_name, rating
"""

LABEL_DISTRIBUTION = """
SELECT sentiment_label, count(*) AS review_count,
       100.0::DOUBLE * count(*) / (SELECT count(*) FROM stored_reviews) AS percentage
FROM stored_reviews WHERE sentiment_label IS NOT NULL GROUP BY sentiment_label
"""

SCORE_STATISTICS = f"""
SELECT count(*) AS total_reviews, count(sentiment_score) AS scored_reviews, avg(sentiment_score) AS avg_score,
       stddev_samp(sentiment_score) AS std_score, min(sentiment_score) AS min_score, max(sentiment_score) AS max_score,
       {_avg_score_for_label("positive")} AS avg_positive_score, {_avg_score_for_label("negative")} AS avg_negative_score
FROM {STORED_REVIEWS}
"""

SCORE_HISTOGRAM = f"""
SELECT bin::INT AS bin, (bin - 15) / 15 AS bin_start, (bin - 14) / 15 AS bin_end, count(review_id) AS review_count
FROM range(30) bins(bin) LEFT JOIN {STORED_REVIEWS}
    ON sentiment_score BETWEEN -1 AND 1 AND bin = least(floor(round(15 * (sentiment_score + 1), 9)), 29)
GROUP BY bin
"""

LABEL_CROSSTAB = f"""
WITH labelled AS (
    SELECT * FROM {STORED_REVIEWS} WHERE sentiment_label IN ('positive', 'neutral', 'negative')
), scoped AS (
    SELECT 'bank' AS dimension, bank_name AS category, sentiment_label FROM labelled JOIN stored_banks USING (bank_id)
    UNION ALL SELECT 'rating', {rating_text("rating")}, sentiment_label FROM labelled WHERE rating IS NOT NULL
)
SELECT dimension, category, count(*) AS review_count, {label_percentage("positive")} / 100 AS positive_share,
       {label_percentage("neutral")} / 100 AS neutral_share, {label_percentage("negative")} / 100 AS negative_share
FROM scoped GROUP BY dimension, category
"""

BANK_LEADERBOARD = f"""
SELECT row_number() OVER (ORDER BY avg_score DESC, bank_name)::INT AS bank_rank, *
FROM (
    SELECT bank_name, count(*) AS review_count, {round_half_up_sql("avg(sentiment_score)", 3)} AS avg_score,
           {round_half_up_sql(label_percentage("positive"), 3)} AS positive_percentage
    FROM {STORED_REVIEWS} JOIN stored_banks USING (bank_id) GROUP BY bank_name HAVING count(sentiment_score) > 0
) QUALIFY bank_rank <= 3
"""

BEST_AND_WORST_BANK = f"""
WITH means AS (
    SELECT bank_name, avg(sentiment_score) AS avg_score FROM {STORED_REVIEWS} JOIN stored_banks USING (bank_id)
    GROUP BY bank_name HAVING avg_score IS NOT NULL
)
(SELECT 'best_bank' AS standing, * FROM means ORDER BY round(avg_score, 9) DESC, bank_name LIMIT 1)
UNION ALL (SELECT 'worst_bank', * FROM means ORDER BY round(avg_score, 9), bank_name LIMIT 1)
"""

RATING_SENTIMENT_CORRELATION = f"""
WITH paired AS (
    SELECT * FROM {STORED_REVIEWS} WHERE rating IS NOT NULL AND sentiment_score IS NOT NULL
), scoped AS (
    SELECT 'overall' AS scope, 'all' AS category, rating AS x, sentiment_score AS y FROM paired
    UNION ALL SELECT 'by_bank', bank_name, rating, sentiment_score FROM paired JOIN stored_banks USING (bank_id)
), ranked AS (
    SELECT *, (rank() OVER by_x + count(*) OVER by_x) / 2 AS x_rank,
           (rank() OVER by_y + count(*) OVER by_y) / 2 AS y_rank
    FROM scoped
    WINDOW by_x AS (PARTITION BY scope, category ORDER BY x), by_y AS (PARTITION BY scope, category ORDER BY y)
)
SELECT scope, category, count(*) AS review_count,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN round(corr(x, y), 9) END AS pearson,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN round(corr(x_rank, y_rank), 9) END AS spearman
FROM ranked GROUP BY scope, category
"""
