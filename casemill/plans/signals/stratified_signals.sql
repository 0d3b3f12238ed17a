-- uses: case_pairs, pair_tables
WITH cells AS (
    SELECT p.drug, reaction, n, coalesce(with_both, 0) AS a, coalesce(with_drug, 0) - a AS b,
           coalesce(with_reaction, 0) - a AS c, n - a - b - c AS d
    FROM (SELECT drug, reaction FROM pair_tables WHERE a >= 3) p
    CROSS JOIN (SELECT stratum, count(DISTINCT standing) AS n FROM case_pairs GROUP BY ALL)
    LEFT JOIN (SELECT stratum, drug, count(DISTINCT standing) AS with_drug FROM case_pairs GROUP BY ALL)
        USING (stratum, drug)
    LEFT JOIN (SELECT stratum, reaction, count(DISTINCT standing) AS with_reaction FROM case_pairs GROUP BY ALL)
        USING (stratum, reaction)
    LEFT JOIN (SELECT stratum, drug, reaction, count(*) AS with_both FROM case_pairs GROUP BY ALL)
        USING (stratum, drug, reaction)
)
SELECT drug, reaction, sum(a)::BIGINT AS cases, sum((a + b) * (a + c) / n) AS expected,
       sum(a * d / n) / nullif(sum(b * c / n), 0) AS adjusted_ror
FROM cells
GROUP BY ALL
