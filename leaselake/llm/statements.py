"""DuckDB SQL reference implementations of some of the `queries`, used to check results in tests."""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, NULL AS item_id, true AS is_document, text
    FROM documents
    UNION ALL
    SELECT NULL, NULL, CAST(item_id AS VARCHAR), false, text FROM benchmark
), split AS MATERIALIZED (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), windows AS (
    SELECT item_id, least(len(words), 10) AS size, unnest([
        array_to_string(words[i:i + 9], ' ')
        FOR i IN generate_series(1, greatest(len(words) - 9, 1))
    ]) AS phrase
    FROM split WHERE NOT is_document AND len(words) > 0
), ahead AS (
    SELECT row_no, first_word, list(word) OVER (
        PARTITION BY row_no ORDER BY first_word ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS words
    FROM (
        SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS first_word
        FROM split WHERE is_document
    )
), places AS (
    SELECT row_no, first_word, size, array_to_string(words[:size], ' ') AS phrase
    FROM ahead JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)
), hits AS (
    SELECT row_no, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (
        SELECT row_no, item_id, unnest(range(first_word, first_word + size)) AS word
        FROM places JOIN windows USING (size, phrase)
    )
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (row_no)
WHERE is_document
"""

WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
), referring AS (
    SELECT *,
        CASE WHEN payload_bytes >= 100 AND page_id IS DISTINCT FROM first_id THEN first_id END
            AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM referring
"""

NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT row_no, concat_ws(
        ' ', word, lead(word) OVER onward, lead(word, 2) OVER onward, lead(word, 3) OVER onward
    ) AS shingle
    FROM (
        SELECT row_no, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place
        FROM split
    )
    WINDOW onward AS (PARTITION BY row_no ORDER BY place)
    QUALIFY place = 0 OR place + 4 <= n
), members AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY row_no) AS size FROM shingles
), sets AS MATERIALIZED (
    SELECT row_no, doc_id, count(shingle) AS n_shingles
    FROM split LEFT JOIN members USING (row_no) GROUP BY row_no, doc_id
), links AS MATERIALIZED (
    SELECT a.row_no AS source, b.row_no AS target
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.row_no, b.row_no, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached (row_no, doc_id) AS (
    SELECT row_no, doc_id FROM sets
    UNION
    SELECT target, doc_id FROM reached JOIN links ON source = row_no
)
SELECT doc_id, n_shingles, component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM sets JOIN (SELECT row_no, min(doc_id) AS component_id FROM reached GROUP BY 1) USING (row_no)
"""

DEDUPLICATED_LINES_SQL = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
        string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS line_key
    FROM (
        SELECT row_no, doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS line_no
        FROM split
    )
), common AS (
    SELECT line_key, true AS is_common FROM keyed
    WHERE line_key <> '' GROUP BY line_key HAVING count(DISTINCT doc_id) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(is_common) AS n_dropped, sha256(coalesce(
    string_agg(line, chr(10) ORDER BY line_no) FILTER (is_common IS NULL), ''
)) AS kept_sha256
FROM keyed LEFT JOIN common USING (line_key)
GROUP BY row_no, doc_id
"""
