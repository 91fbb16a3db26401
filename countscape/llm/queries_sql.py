"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT doc_id AS id, false AS is_item, text FROM documents
    UNION ALL SELECT item_id, true, text FROM benchmark
),
worded AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
),
sizes AS (SELECT list(DISTINCT least(len(words), 10)) FROM worded WHERE is_item),
sized AS (
    SELECT *, unnest(CASE WHEN is_item THEN [least(len(words), 10)] ELSE (FROM sizes) END) AS size
    FROM worded
),
windows AS (
    SELECT id, is_item, size, unnest(starts) AS start,
           unnest([array_to_string(words[s:s + size - 1], ' ') FOR s IN starts]) AS passage
    FROM (SELECT *, range(1, len(words) - size + 2) AS starts FROM sized WHERE size > 0)
),
hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.size)) AS word
    FROM windows d JOIN windows i USING (passage) WHERE i.is_item AND NOT d.is_item
)
SELECT id AS doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM (SELECT id, len(words) AS n_words FROM worded WHERE NOT is_item) LEFT JOIN hits USING (id)
GROUP BY id, n_words
"""
