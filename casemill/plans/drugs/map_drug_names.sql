-- uses: drug_mentions, product_terms
WITH contained AS MATERIALIZED (
    SELECT name, term, ingredient FROM drug_mentions JOIN product_terms ON contains(name, term)
), longest AS (
    FROM contained
    WHERE regexp_matches(name, '(^|[^A-Z0-9])' || regexp_escape(term) || '($|[^A-Z0-9])')
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY length(term) DESC, term) = 1
)
SELECT name, mentions, CASE WHEN term IS NULL THEN 'none' WHEN term = name THEN 'whole' ELSE 'inside' END AS match_type,
       term, ingredient
FROM drug_mentions LEFT JOIN longest USING (name)
