"""DuckDB SQL fragments shared by multiple queries.

The SQL is deliberately naive, using joins and windows over whole tables, so that it shares no optimizations with the
Spark code it validates. The ``reviews`` parameter is always the name of a table or common table expression.
"""

from collections.abc import Callable

WHITE_SPACE_CLASS = r"\s\x0b\x85\p{Z}"


def nan_as_null(column: str) -> str:
    """Build a select expression that replaces NaN with null and keeps the column name."""
    return f"CASE WHEN NOT isnan({column}) THEN {column} END AS {column}"


STORED_REVIEWS = f"(SELECT * REPLACE ({nan_as_null('rating')}, {nan_as_null('sentiment_score')}) FROM stored_reviews)"

LABEL_COUNTS = """
    count(*) FILTER (sentiment_label = 'positive') AS positive_count,
    count(*) FILTER (sentiment_label = 'neutral') AS neutral_count,
    count(*) FILTER (sentiment_label = 'negative') AS negative_count"""


def label_percentage(label: str) -> str:
    """Build an aggregate expression for the percentage of rows with the given sentiment label."""
    return f"(100.0::DOUBLE * count(*) FILTER (sentiment_label = '{label}') / nullif(count(*), 0))"


def trim_sql(text: str) -> str:
    """Build an expression that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^[{WHITE_SPACE_CLASS}]+|[{WHITE_SPACE_CLASS}]+$', '', 'g')"


def lower_sql(text: str) -> str:
    """Build an expression that lowercases text, treating null as an empty string.

    The dotted capital I is handled explicitly because DuckDB's ``lower`` drops its dot.
    """
    return f"lower(replace(coalesce({text}, ''), chr(304), 'i' || chr(775)))"


def rating_text(rating: str) -> str:
    """Build an expression that formats a rating as a category label, with no decimals for whole numbers."""
    return f"CASE WHEN {rating} = floor({rating}) THEN {rating}::BIGINT::VARCHAR ELSE {rating}::VARCHAR END"


def round_half_up_sql(value: str, scale: int) -> str:
    """Build an expression that rounds half up, using the value's decimal rather than binary representation."""
    return f"round(({value})::DECIMAL(30, 12), {scale})::DOUBLE"


def tokenize_sql(text: str) -> str:
    """Build an expression that lowercases text, removes symbols and splits on whitespace."""
    without_symbols = rf"regexp_replace({lower_sql(text)}, '[^\p{{L}}\p{{N}}_{WHITE_SPACE_CLASS}]', '', 'g')"
    return f"regexp_extract_all({without_symbols}, '[^{WHITE_SPACE_CLASS}]+')"


def cleaned(text: str) -> str:
    """Build an expression that lowercases text, strips URLs, emoji and special characters, and collapses whitespace."""
    without_urls = rf"regexp_replace({lower_sql(text)}, '(http|www\.)[^{WHITE_SPACE_CLASS}]+', '', 'g')"
    without_emoji = rf"regexp_replace({without_urls}, '[\x{{1F300}}-\x{{1F64F}}\x{{1F680}}-\x{{1FAFF}}]', '', 'g')"
    return f"trim(regexp_replace({without_emoji}, '[^a-z0-9.,!?]+', ' ', 'g'))"


def repaired_reviews(reviews: str = "raw_reviews") -> str:
    """Build a subquery that imputes missing values, cleans text and parses dates without dropping any rows."""
    return rf"""(
    WITH read AS (
        SELECT * REPLACE ({nan_as_null("rating")}, {trim_sql("review_date")} AS review_date),
               {cleaned("review_text")} AS clean_text
        FROM {reviews}
    ), parsed AS (
        SELECT *,
               CASE WHEN bank_name IS NOT NULL THEN median(rating) OVER (PARTITION BY bank_name) END AS middle,
               CASE WHEN regexp_matches(review_date, '^\d{{4}}-\d\d-\d\d([T ]|$)')
                    THEN try_strptime(review_date[:10], '%Y-%m-%d')
                    WHEN regexp_full_match(review_date, '\d\d?/\d\d?/\d{{4}}')
                    THEN try_strptime(review_date, '%m/%d/%Y') END::DATE AS day
        FROM read
    )
    SELECT * EXCLUDE (middle, day) REPLACE (
               coalesce(rating, middle) AS rating,
               CASE WHEN year(day) BETWEEN 1678 AND 2261 THEN day ELSE DATE '2024-12-31' END AS review_date,
               coalesce(reply_content, '') AS reply_content,
               coalesce(review_version, 'N/A') AS review_version
           ),
           length(clean_text) AS text_length,
           parsed.rating IS NULL AND middle IS NOT NULL AS rating_imputed,
           NOT coalesce(year(day) BETWEEN 1678 AND 2261, false) AS date_defaulted
    FROM parsed
)"""


def processed(reviews: str = "raw_reviews") -> str:
    """Build a subquery that cleans reviews, filters out short texts and deduplicates."""
    return f"""(
    SELECT * EXCLUDE (rating_imputed, date_defaulted) FROM {repaired_reviews(reviews)} WHERE text_length > 5
    QUALIFY row_number() OVER (PARTITION BY review_id, clean_text ORDER BY ingest_seq) = 1
)"""


def model_scores(reviews: str, text: str) -> str:
    """Build a subquery that scores sentiment with the linear model, keyed by ``ingest_seq``."""
    return f"""(
    WITH split AS (
        SELECT ingest_seq, regexp_extract_all({lower_sql(f"substring({text}, 1, 512)")}, '[a-z0-9]+') AS tokens
        FROM {reviews}
    ), features AS (
        SELECT ingest_seq, len(tokens) AS size,
               unnest(['<bias>'] || tokens || [tokens[i] || ' ' || tokens[i + 1] FOR i IN range(1, len(tokens))])
                   AS term
        FROM split
    ), sums AS (
        SELECT ingest_seq, size, coalesce(sum(weight), 0) AS z
        FROM features LEFT JOIN model_weights USING (term) GROUP BY ALL
    )
    SELECT ingest_seq,
           CASE WHEN size = 0 THEN 'neutral' WHEN round(z, 9) >= 0 THEN 'positive' ELSE 'negative' END
               AS sentiment_label,
           CASE WHEN size = 0 THEN 0 ELSE 1 / (1 + exp(-abs(z))) END AS confidence,
           CASE WHEN sentiment_label = 'negative' THEN -confidence ELSE confidence END AS sentiment_score
    FROM sums
)"""


def lexicon_scores(reviews: str, text: str) -> str:
    """Build a subquery that scores sentiment with the lexicon, keyed by ``ingest_seq``."""
    return f"""(
    WITH split AS (
        SELECT ingest_seq, regexp_extract_all({lower_sql(text)}, '[a-z0-9]+|[.,!?]') AS tokens FROM {reviews}
    ), placed AS (
        SELECT ingest_seq, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS place FROM split
    ), adjusted AS (
        SELECT ingest_seq,
               polarity * coalesce(lag(intensity) OVER review, 1)
               * CASE WHEN lag(is_negation) OVER review
                        OR (lag(intensity) OVER review IS NOT NULL AND lag(is_negation, 2) OVER review)
                      THEN -0.5 ELSE 1 END
               * CASE WHEN lead(word) OVER review = '!' THEN 1.25 ELSE 1 END AS opinion
        FROM placed LEFT JOIN sentiment_lexicon USING (word)
        WINDOW review AS (PARTITION BY ingest_seq ORDER BY place)
    ), means AS (
        SELECT ingest_seq, count(opinion) AS matched_words,
               coalesce(avg(greatest(-1, least(1, opinion))) FILTER (opinion IS NOT NULL), 0) AS sentiment_score
        FROM split LEFT JOIN adjusted USING (ingest_seq) GROUP BY ALL
    )
    SELECT *, CASE WHEN round(sentiment_score, 9) > 0.5 THEN 'positive'
                   WHEN round(sentiment_score, 9) < -0.5 THEN 'negative' ELSE 'neutral' END AS sentiment_label
    FROM means
)"""


def theme_matches(reviews: str, key: str, text: str) -> str:
    """Build a subquery with one row per review and matching theme."""
    return f"""(
    SELECT {key}, theme, theme_order,
           sum(CASE WHEN len(regexp_extract_all(keyword, '[^{WHITE_SPACE_CLASS}]+')) > 1 THEN 2 ELSE 1 END)::INT
               AS theme_score,
           list(keyword ORDER BY keyword) AS matched_keywords
    FROM (SELECT {key}, {lower_sql(text)} AS lowered FROM {reviews})
    JOIN (
        SELECT DISTINCT theme, theme_order, {lower_sql("listed")} AS keyword
        FROM (SELECT theme, theme_order, unnest(keywords) AS listed FROM theme_taxonomy)
    ) ON keyword <> '' AND contains(lowered, keyword)
    GROUP BY ALL
)"""


def themed(reviews: str, key: str, text: str) -> str:
    """Build a subquery that adds ``identified_themes`` and ``matched_themes`` to the reviews."""
    return f"""(
    SELECT r.*, coalesce(ranked[:3], ['General Feedback']) AS identified_themes,
           coalesce(len(ranked), 0)::INT AS matched_themes
    FROM {reviews} r LEFT JOIN (
        SELECT {key}, list(theme ORDER BY theme_score DESC, theme_order, theme) AS ranked
        FROM {theme_matches(reviews, key, text)} GROUP BY ALL
    ) USING ({key})
)"""


def mentions(reviews: str, key: str, text: str) -> str:
    """Build a subquery that explodes ``identified_themes`` into one row per review and ``theme``."""
    return f"(SELECT *, unnest(identified_themes) AS theme FROM {themed(reviews, key, text)})"


STORED_MENTIONS = mentions(STORED_REVIEWS, "review_id", "review_text")


def content_words(reviews: str, key: str, text: str) -> str:
    """Build a subquery with one row per lemmatized ``word`` and its position (``place``), excluding stop words."""
    return f"""(
    SELECT {key}, place, coalesce(lemma, form) AS word
    FROM (
        SELECT {key}, unnest(tokens) AS form, generate_subscripts(tokens, 1) AS place
        FROM (SELECT {key}, regexp_extract_all({lower_sql(text)}, '[a-z0-9]+') AS tokens FROM {reviews})
    ) LEFT JOIN word_forms USING (form)
    WHERE is_stop IS NOT TRUE AND length(word) > 1 AND word NOT IN (SELECT form FROM word_forms WHERE is_stop)
)"""


def terms(reviews: str, text: str) -> str:
    """Build a subquery with one row per occurrence of a ``term``, an n-gram of one to three content words."""
    return f"""(
    SELECT * FROM (
        SELECT ingest_seq, unnest([word, word || ' ' || second, word || ' ' || second || ' ' || third]) AS term
        FROM (
            SELECT *, lead(word) OVER review AS second, lead(word, 2) OVER review AS third
            FROM {content_words(reviews, "ingest_seq", text)} WINDOW review AS (PARTITION BY ingest_seq ORDER BY place)
        )
    ) WHERE term IS NOT NULL
)"""


def vocabulary(reviews: str, text: str) -> str:
    """Build a subquery for the TF-IDF vocabulary."""
    return f"""(
    SELECT term, count(*) AS total_count, count(DISTINCT ingest_seq) AS doc_count,
           ln((1 + (SELECT count(*) FROM {reviews})) / (1 + doc_count)) + 1 AS idf
    FROM {terms(reviews, text)} GROUP BY term HAVING doc_count >= 2 ORDER BY total_count DESC, term LIMIT 5000
)"""


def term_weights(reviews: str, text: str) -> str:
    """Build a subquery for the L2-normalized TF-IDF matrix, with one row per review and term."""
    return f"""(
    SELECT ingest_seq, term, term_count,
           term_count * idf / sqrt(sum(pow(term_count * idf, 2)) OVER (PARTITION BY ingest_seq)) AS weight
    FROM (SELECT ingest_seq, term, count(*) AS term_count FROM {terms(reviews, text)} GROUP BY ALL)
    JOIN {vocabulary(reviews, text)} USING (term)
)"""


def tfidf_keywords(reviews: str, text: str) -> str:
    """Build a subquery for the top ten ``keywords`` by TF-IDF weight for each ``ingest_seq``."""
    return f"""(
    SELECT ingest_seq, coalesce(ranked[:10], []) AS keywords
    FROM {reviews} LEFT JOIN (
        SELECT ingest_seq, list(term ORDER BY round(weight, 9) DESC, term) AS ranked
        FROM {term_weights(reviews, text)} GROUP BY ALL
    ) USING (ingest_seq)
)"""


BANK_NAMES_BY_CODE = f"""(
    SELECT code, nullif(name, '') AS bank_name
    FROM (SELECT {trim_sql("bank_code")} AS code, {trim_sql("bank_name")} AS name, line_no FROM app_info)
    WHERE code <> '' QUALIFY row_number() OVER (PARTITION BY code ORDER BY line_no) = 1
)"""


def fact_candidates(
    reviews: str, score_fn: Callable[[str, str], str] = lexicon_scores
) -> str:
    """Build a subquery that trims and scores cleaned reviews with a non-empty id, including the bank ``code``."""
    return f"""(
    SELECT ingest_seq, {trim_sql("review_id")} AS review_id, {trim_sql("review_text")} AS review_text, rating,
           review_date, sentiment_label, sentiment_score, 'Google Play' AS source, {trim_sql("bank_code")} AS code
    FROM {reviews} JOIN {score_fn(reviews, "clean_text")} USING (ingest_seq)
    WHERE {trim_sql("review_id")} <> ''
)"""


FACT_COLUMNS = "review_id, bank_id, review_text, rating, review_date, sentiment_label, sentiment_score, source"


def review_facts(
    banks: str = "stored_banks", score_fn: Callable[[str, str], str] = lexicon_scores
) -> str:
    """Build a subquery with one fact row per review id, including its ``bank_name``."""
    return f"""(
    WITH processed AS {processed()}, earliest AS (
        SELECT * FROM {fact_candidates("processed", score_fn)}
        QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY review_date, ingest_seq) = 1
    )
    SELECT {FACT_COLUMNS}, bank_name FROM earliest JOIN {BANK_NAMES_BY_CODE} USING (code) JOIN {banks} USING (bank_name)
)"""


def word_counts_by_rating_kind(reviews: str) -> str:
    """Build a subquery that counts and ranks words longer than three characters per bank and rating ``kind``."""
    return f"""(
    SELECT bank_name, kind,
           row_number() OVER (PARTITION BY bank_name, kind ORDER BY count(*) DESC, word)::INT AS word_rank,
           word, count(*) AS word_count
    FROM (
        SELECT bank_name, CASE WHEN rating >= 4 THEN 'driver' WHEN rating <= 2 THEN 'pain_point' END AS kind,
               unnest({tokenize_sql("review_text")}) AS word
        FROM {reviews}
    )
    WHERE kind IS NOT NULL AND length(word) > 3 GROUP BY bank_name, kind, word
)"""


def json_field(record: str, key: str, default: str, data_type: str = "VARCHAR") -> str:
    """Build an expression that extracts a JSON field. A missing key yields ``default``; an explicit null stays null."""
    return f"if(json_exists({record}, '$.{key}'), try_cast({record} ->> '{key}' AS {data_type}), {default})"


RESPONSE_RECORDS = rf"""(
    WITH arrays AS (
        SELECT DISTINCT * EXCLUDE (payload),
               CASE WHEN json_valid(payload) THEN json_extract(payload, '$[*]') END AS records
        FROM review_responses WHERE ok
    ), records AS (
        SELECT * EXCLUDE (records), unnest(records) AS record,
               (generate_subscripts(records, 1) - 1)::INT AS record_index
        FROM arrays WHERE list_bool_and([coalesce(json_type(r) = 'OBJECT', false) FOR r IN records])
    )
    SELECT response_id, run_id, app_id, attempt, country, fetched_at, bank_code, record_index,
           {json_field("record", "reviewId", "''")} AS review_id,
           {json_field("record", "content", "''")} AS review_text,
           {json_field("record", "score", "0", "DOUBLE")} AS rating,
           coalesce(
               try_strptime(regexp_extract(record ->> 'at', '^\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d$'), '%Y-%m-%dT%H:%M:%S'),
               fetched_at
           ) AS reviewed_at,
           strftime(reviewed_at, '%Y-%m-%d') AS review_date,
           {json_field("record", "userName", "'Anonymous'")} AS user_name,
           {json_field("record", "thumbsUpCount", "0", "BIGINT")} AS thumbs_up,
           {json_field("record", "replyContent", "''")} AS reply_content,
           coalesce(bank_name, 'Unknown') AS bank_name,
           'Google Play' AS source,
           {json_field("record", "reviewCreatedVersion", "'N/A'")} AS review_version
    FROM records JOIN bank_apps USING (app_id)
)"""
