"""DuckDB SQL equivalents of some reports in ``queries``. Input tables must have unique ids."""

WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest
    FROM pages),
linked AS (
    SELECT *, CASE WHEN payload_bytes >= 100
        THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads)
SELECT page_id, payload_bytes, payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM linked"""

LINE_DEDUP = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS is_dropped
    FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT is_dropped), ''))
        AS kept_sha256
FROM judged GROUP BY doc_id"""

SUBSTRING_DEDUP = r"""
WITH words AS (
    SELECT doc_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS word_no
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS parts FROM documents)),
windows AS (
    SELECT *, count(*) OVER onward AS size, string_agg(word, ' ') OVER onward AS passage
    FROM words
    WINDOW onward AS (
        PARTITION BY doc_id ORDER BY word_no ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
repeats AS (
    SELECT *, size = 13 AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS is_repeat
    FROM windows),
judged AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY word_no ROWS 12 PRECEDING)
        AS is_removed
    FROM repeats)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY word_no) FILTER (NOT is_removed), ''))
        AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""
