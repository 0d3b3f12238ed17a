-- uses: case_pairs, map_drug_names
WITH pairs AS (
    SELECT DISTINCT standing, ingredient, reaction
    FROM case_pairs p JOIN map_drug_names ON name = p.drug
    WHERE ingredient IS NOT NULL
), tables AS (
    SELECT ingredient, reaction, a, with_ingredient - a AS b, with_reaction - a AS c,
           (SELECT count(DISTINCT standing) FROM pairs) - with_ingredient - with_reaction + a AS d
    FROM (SELECT ingredient, reaction, count(*) AS a FROM pairs GROUP BY ALL HAVING a >= 3)
    JOIN (SELECT ingredient, count(DISTINCT standing) AS with_ingredient FROM pairs GROUP BY ALL) USING (ingredient)
    JOIN (SELECT reaction, count(DISTINCT standing) AS with_reaction FROM pairs GROUP BY ALL) USING (reaction)
)
SELECT *, if(c > 0, (a / (a + b)) / (c / (c + d)), NULL) AS prr, if(least(b, c, d) > 0, a * d / (b * c), NULL) AS ror,
       ror / exp(1.96 * sqrt(1 / a + 1 / nullif(b, 0) + 1 / nullif(c, 0) + 1 / nullif(d, 0))) AS ror_low,
       ror * exp(1.96 * sqrt(1 / a + 1 / nullif(b, 0) + 1 / nullif(c, 0) + 1 / nullif(d, 0))) AS ror_high
FROM tables
