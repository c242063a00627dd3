"""DuckDB SQL equivalents of the queries in ``queries.keywords``."""

from starsift.queries.shared_sql import (
    STORED_REVIEWS,
    WHITE_SPACE_CLASS,
    content_words,
    lower_sql,
    mentions,
    tokenize_sql,
    word_counts_by_rating_kind,
    term_weights,
    tfidf_keywords,
    trim_sql,
    vocabulary,
)

_STOP_WORDS_SUBQUERY = "(SELECT form FROM word_forms WHERE is_stop)"
_WORD_PATTERN = r"[\p{L}\p{N}_]+"


def _tokens(pattern: str) -> str:
    return f"""(
    SELECT ingest_seq, unnest(found) AS form, generate_subscripts(found, 1) AS place
    FROM (SELECT ingest_seq, regexp_extract_all({lower_sql("review_text")}, '{pattern}') AS found FROM raw_reviews)
)"""


TOKENIZE_REVIEWS = f"""
SELECT ingest_seq, coalesce(kept, []) AS tokens, len(tokens)::INT AS token_count
FROM raw_reviews LEFT JOIN (
    SELECT ingest_seq, list(form ORDER BY place) AS kept FROM {_tokens(_WORD_PATTERN)}
    WHERE regexp_full_match(form, '[a-z]+') AND form NOT IN {_STOP_WORDS_SUBQUERY} GROUP BY ALL
) USING (ingest_seq)
"""

LEMMATIZE_REVIEWS = f"""
SELECT ingest_seq, coalesce(joined, '') AS lemma_text, coalesce(lemmas, 0)::INT AS lemma_count
FROM raw_reviews LEFT JOIN (
    SELECT ingest_seq, string_agg(coalesce(lemma, form), ' ' ORDER BY place) AS joined, count(*) AS lemmas
    FROM {_tokens("[a-z0-9]+")} LEFT JOIN word_forms USING (form) WHERE is_stop IS NOT TRUE GROUP BY ALL
) USING (ingest_seq)
"""

TFIDF_VOCABULARY = f"SELECT * FROM {vocabulary('raw_reviews', 'review_text')}"

TFIDF_WEIGHTS = f"SELECT * FROM {term_weights('raw_reviews', 'review_text')}"

KEYWORDS_PER_REVIEW = f"SELECT * FROM {tfidf_keywords('raw_reviews', 'review_text')}"

KEYWORDS_OVERALL = f"""
SELECT row_number() OVER (ORDER BY round(sum(weight), 6) DESC, term)::INT AS term_rank, term,
       sum(weight) AS total_weight
FROM ({TFIDF_WEIGHTS}) GROUP BY term QUALIFY term_rank <= 50
"""

KEYWORDS_LINGUISTIC = f"""
WITH candidates AS (
    SELECT ingest_seq, 1 AS part, pos, {trim_sql("text")} AS keyword FROM review_annotations
    WHERE kind = 'chunk' AND len(regexp_extract_all(text, '[^{WHITE_SPACE_CLASS}]+')) <= 3
    UNION ALL SELECT ingest_seq, 2, pos, {trim_sql("text")} FROM review_annotations
    WHERE kind = 'entity' AND tag IN ('ORG', 'PRODUCT', 'EVENT', 'WORK_OF_ART')
    UNION ALL SELECT ingest_seq, 3, pos, lemma FROM review_annotations
    WHERE kind = 'token' AND tag IN ('NOUN', 'PROPN', 'VERB', 'ADJ') AND is_stop IS NOT TRUE
), firsts AS (
    SELECT * FROM candidates WHERE keyword <> ''
    QUALIFY row_number() OVER (PARTITION BY ingest_seq, keyword ORDER BY part, pos) = 1
)
SELECT ingest_seq,
       coalesce((list(keyword ORDER BY part, pos, keyword) FILTER (keyword IS NOT NULL))[:10], []) AS keywords
FROM (SELECT DISTINCT ingest_seq FROM review_annotations) LEFT JOIN firsts USING (ingest_seq) GROUP BY ingest_seq
"""

KEYWORDS_COMBINED = f"""
SELECT ingest_seq, t.keywords || coalesce(l.keywords, []) AS keywords, len(t.keywords)::INT AS tfidf_count,
       coalesce(len(l.keywords), 0)::INT AS linguistic_count
FROM ({KEYWORDS_PER_REVIEW}) t LEFT JOIN ({KEYWORDS_LINGUISTIC}) l USING (ingest_seq)
"""

KEYWORDS_BY_BANK_THEME = f"""
WITH mentioned AS {mentions("raw_reviews", "ingest_seq", "review_text")}, top_themes AS (
    SELECT bank_name, theme FROM mentioned GROUP BY bank_name, theme
    QUALIFY row_number() OVER (PARTITION BY bank_name ORDER BY count(*) DESC, theme) <= 5
)
SELECT bank_name, theme,
       row_number() OVER (PARTITION BY bank_name, theme ORDER BY round(sum(weight), 6) DESC, term)::INT AS term_rank,
       term, sum(weight) AS total_weight
FROM top_themes JOIN mentioned USING (bank_name, theme) JOIN ({TFIDF_WEIGHTS}) USING (ingest_seq)
GROUP BY bank_name, theme, term QUALIFY term_rank <= 10
"""

WORD_COUNTS = f"""
SELECT word, count(*) AS word_count FROM (SELECT unnest({tokenize_sql("review_text")}) AS word FROM stored_reviews)
WHERE word NOT IN {_STOP_WORDS_SUBQUERY} GROUP BY word
"""

WORD_FREQUENCIES = f"""
SELECT bank_name, row_number() OVER (PARTITION BY bank_name ORDER BY count(*) DESC, word)::INT AS word_rank, word,
       count(*) AS word_count
FROM (SELECT bank_id, unnest({tokenize_sql("review_text")}) AS word FROM stored_reviews)
JOIN stored_banks USING (bank_id)
WHERE word NOT IN {_STOP_WORDS_SUBQUERY} GROUP BY bank_name, word QUALIFY word_rank <= 200
"""

WORD_CLOUD_TERMS = f"""
WITH placed AS (
    SELECT review_id, bank_name, unnest(found) AS word, generate_subscripts(found, 1) AS place
    FROM (SELECT *, {tokenize_sql("review_text")} AS found FROM stored_reviews) JOIN stored_banks USING (bank_id)
), kept AS (
    SELECT *, if(word LIKE '_%s' AND word NOT LIKE '%ss', word[:-2], word) AS stem,
           count(*) OVER (PARTITION BY bank_name, stem) AS uses, count(*) OVER (PARTITION BY bank_name) AS n
    FROM placed WHERE word NOT IN {_STOP_WORDS_SUBQUERY} AND NOT regexp_full_match(word, '[0-9]+')
), pairs AS (
    SELECT a.bank_name, [a.stem, b.stem] AS stems, a.uses AS x, b.uses AS y, a.n,
           min(a.word || ' ' || b.word) AS term, count(*) AS k
    FROM kept a JOIN kept b ON a.review_id = b.review_id AND b.place = a.place + 1 GROUP BY ALL
), phrases AS (
    SELECT bank_name, stems, term, k FROM (
        SELECT *, unnest([k, x - k, y - k, n - x - y + k]) AS seen,
               unnest([x * y, x * (n - y), (n - x) * y, (n - x) * (n - y)]) / n AS expected
        FROM pairs WHERE k * n > x * y
    ) WHERE seen > 0 GROUP BY ALL HAVING 2 * sum(seen * ln(seen / expected)) > 30
), entries AS (
    SELECT bank_name, term, k AS term_count FROM phrases
    UNION ALL SELECT bank_name, min(word), sum(step)::BIGINT FROM (
        SELECT bank_name, stem, word, 1 AS step FROM kept
        UNION ALL SELECT bank_name, unnest(stems), NULL, -k FROM phrases
    ) GROUP BY bank_name, stem
)
SELECT bank_name, row_number() OVER (PARTITION BY bank_name ORDER BY term_count DESC, term)::INT AS term_rank, term,
       term_count
FROM entries WHERE term_count > 0 QUALIFY term_rank <= 200
"""

DRIVERS_AND_PAIN_POINTS = f"""
WITH named AS (SELECT * FROM {STORED_REVIEWS} JOIN stored_banks USING (bank_id))
SELECT * FROM {word_counts_by_rating_kind("named")} WHERE word_rank <= 5
"""

GROUP_RELATED_KEYWORDS = f"""
WITH RECURSIVE words AS {content_words("stored_reviews", "review_id", "review_text")}, kept AS (
    SELECT word, count(DISTINCT review_id) AS doc_count FROM words GROUP BY word HAVING doc_count >= 2
    ORDER BY count(*) DESC, word LIMIT 5000
), held AS (
    SELECT DISTINCT review_id, word, doc_count FROM words JOIN kept USING (word)
), links AS MATERIALIZED (
    SELECT a.word AS here, b.word AS there FROM held a JOIN held b USING (review_id)
    GROUP BY a.word, b.word, a.doc_count, b.doc_count HAVING 5 * count(*) >= a.doc_count + b.doc_count - count(*)
), reachable AS (
    SELECT word, word AS reached FROM kept UNION SELECT word, there FROM reachable JOIN links ON reached = here
)
SELECT word AS keyword, doc_count, min(reached) AS group_name, count(*) AS group_size
FROM kept JOIN reachable USING (word) GROUP BY ALL
"""
