-- Each document's words inside an occurrence of a benchmark window, found by trying every position.
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, item_id, text FROM benchmark
), worded AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), lengths AS (
    SELECT DISTINCT least(len(words), 10) AS n FROM worded WHERE is_item AND len(words) > 0
), phrases AS (
    SELECT row_no, is_item, id, n, unnest(range(1, len(words) - n + 2)) AS first_word,
        unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS phrase
    FROM worded JOIN lengths ON NOT is_item OR n = least(len(words), 10)
), hit_words AS (
    SELECT d.row_no, i.id::VARCHAR AS item, unnest(range(d.first_word, d.first_word + d.n)) AS word
    FROM phrases d JOIN phrases i ON d.phrase = i.phrase AND i.is_item AND NOT d.is_item
), hits AS (
    SELECT row_no, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hit_words GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (row_no)
WHERE NOT is_item
