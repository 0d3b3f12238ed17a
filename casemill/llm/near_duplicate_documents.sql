-- Groups of documents under 85% Jaccard similarity of four-word shingles, from all pairs that share a shingle.
WITH RECURSIVE worded AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT row_no,
        unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT row_no, count(*) AS n FROM shingles GROUP BY row_no
), overlapping AS (
    SELECT a.row_no AS a, b.row_no AS b, count(*) AS shared FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM overlapping JOIN sizes x ON x.row_no = a JOIN sizes y ON y.row_no = b
    WHERE 100 * shared >= 85 * (x.n + y.n - shared)
), reached(row_no, doc_id) AS (
    SELECT row_no, doc_id FROM worded
    UNION
    SELECT b, doc_id FROM reached JOIN links ON a = row_no
)
SELECT worded.doc_id, coalesce(n, 0) AS n_shingles, min(reached.doc_id) AS component_id
FROM worded JOIN reached USING (row_no) LEFT JOIN sizes USING (row_no)
GROUP BY row_no, worded.doc_id, n
