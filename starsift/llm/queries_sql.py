"""DuckDB equivalents of the corpus queries that can be expressed in SQL, run against views of the standard tables."""

REPEATED_PASSAGES_REMOVED = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM texts
), windows AS (
    SELECT doc_id, place, word, CASE WHEN place + 49 <= n_words THEN md5(string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)) END AS spelled
    FROM words
), judged AS (
    SELECT *, spelled IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY spelled) AS repeats FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

FREQUENT_LINES_REMOVED = r"""
WITH texts AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM texts
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), frequent AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed WHERE length(line_key) >= 20
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 3
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id != keeper) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (coalesce(doc_id = keeper, true)), ''))
        AS kept_sha256
FROM keyed LEFT JOIN frequent USING (line_key) GROUP BY doc_id
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_inner_product(asked.vector, other.vector)::BIGINT AS score
    FROM vectors asked JOIN vectors other ON asked.vec_id != other.vec_id WHERE asked.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 10
"""

# DuckDB has no CRC-32 function, so it is computed bit by bit using the reflected polynomial 0xEDB88320.
BENCHMARK_LIKE_SAMPLE = r"""
WITH texts AS (
    SELECT doc_id, text, false AS is_target FROM documents UNION ALL SELECT NULL, text, true FROM benchmark
), words AS (
    SELECT doc_id, is_target, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    )) AS word
    FROM texts
), spelled AS (
    SELECT word, [('0x' || digits)::BIGINT FOR digits IN regexp_extract_all(hex(word), '..')] AS bytes
    FROM (SELECT DISTINCT word FROM words)
), buckets AS (
    SELECT word, xor(list_reduce(
        flatten([[byte >> place FOR place IN range(8)] FOR byte IN bytes]),
        lambda crc, bits: xor(crc >> 1, (xor(crc, bits) & 1) * '0xEDB88320'::BIGINT), 4294967295
    ), 4294967295) % 10000 AS bucket
    FROM spelled
), features AS (
    SELECT doc_id, is_target, bucket FROM words JOIN buckets USING (word)
), uses AS (
    SELECT bucket, count(*) FILTER (is_target)::DOUBLE AS target, count(*) FILTER (NOT is_target)::DOUBLE AS corpus
    FROM features GROUP BY bucket
), gains AS (
    SELECT bucket, floor(1000 * ln(
        (target + 1) * (sum(corpus) OVER () + 10000) / ((corpus + 1) * (sum(target) OVER () + 10000)))) AS gain
    FROM uses
), weighed AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(floor(sum(gain) / count(gain)), 0)::BIGINT AS weight,
        (('0x' || left(sha256('2024:' || doc_id), 8))::BIGINT + 0.5::DOUBLE) / 4294967296 AS uniform
    FROM documents LEFT JOIN (features JOIN gains USING (bucket)) USING (doc_id) GROUP BY doc_id
), scored AS (
    SELECT *, weight + floor(-1000 * ln(-ln(uniform)))::BIGINT AS score, n_features >= 20 AS is_eligible FROM weighed
), placed AS (
    SELECT *, row_number() OVER (ORDER BY is_eligible DESC, score DESC, doc_id) AS place,
        10 * count(*) FILTER (is_eligible) OVER () // 100 AS drawn
    FROM scored
)
SELECT doc_id, n_features, weight, score, CASE WHEN place <= drawn THEN place END AS rank FROM placed
"""
