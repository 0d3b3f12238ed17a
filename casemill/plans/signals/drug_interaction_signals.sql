-- uses: case_pairs, pair_tables
WITH triples AS (
    SELECT standing, x.drug AS drug_a, y.drug AS drug_b, reaction
    FROM case_pairs x JOIN case_pairs y USING (standing, reaction)
    WHERE x.drug < y.drug
)
SELECT drug_a, drug_b, t.reaction, cases, pair_cases, cases / pair_cases AS rate_both,
       (x.a - cases) / nullif(x.a + x.b - pair_cases, 0) AS rate_a_only,
       (y.a - cases) / nullif(y.a + y.b - pair_cases, 0) AS rate_b_only
FROM (SELECT drug_a, drug_b, reaction, count(*) AS cases FROM triples GROUP BY ALL HAVING cases >= 3) t
JOIN (SELECT drug_a, drug_b, count(DISTINCT standing) AS pair_cases FROM triples GROUP BY ALL) USING (drug_a, drug_b)
JOIN pair_tables x ON x.drug = drug_a AND x.reaction = t.reaction
JOIN pair_tables y ON y.drug = drug_b AND y.reaction = t.reaction
