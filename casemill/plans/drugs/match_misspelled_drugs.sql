-- uses: drug_mentions, product_terms
-- DuckDB counts edits in bytes. So each non-ASCII character of a term gets a lower-case letter, which cleaned
-- names cannot hold, and all other non-ASCII characters, which equal nothing in a term, get 'z'.
WITH wide AS (
    SELECT coalesce(string_agg(DISTINCT letter, ''), '') AS letters
    FROM (SELECT unnest(regexp_extract_all(term, '[^\x00-\x7F]')) AS letter FROM product_terms)
), terms AS MATERIALIZED (
    SELECT term, translate(term, letters, 'abcdefghijklmnopqrstuvwxy') AS narrow FROM product_terms, wide
), names AS MATERIALIZED (
    SELECT name, mentions,
           regexp_replace(translate(name, letters, 'abcdefghijklmnopqrstuvwxy'), '[^\x00-\x7F]', 'z', 'g') AS narrow
    FROM drug_mentions, wide
    WHERE length(name) >= 5 AND name NOT IN (SELECT term FROM product_terms)
), near AS (
    SELECT name, mentions, term, levenshtein(n.narrow, t.narrow)::INTEGER AS distance
    FROM names n JOIN terms t ON length(term) BETWEEN length(name) - 2 AND length(name) + 2
    WHERE distance <= 2
    QUALIFY distance = min(distance) OVER (PARTITION BY name)
)
SELECT name, min(term) AS term, distance, count(*) AS candidates, mentions FROM near GROUP BY ALL
