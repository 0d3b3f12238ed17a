-- uses: case_pairs
-- The two-by-two table of every drug and reaction that share a case.
SELECT p.drug, reaction, a, with_drug - a AS b, with_reaction - a AS c,
       (SELECT count(DISTINCT standing) FROM case_pairs) - with_drug - with_reaction + a AS d
FROM (SELECT drug, reaction, count(*) AS a FROM case_pairs GROUP BY ALL) p
JOIN (SELECT drug, count(DISTINCT standing) AS with_drug FROM case_pairs GROUP BY ALL) USING (drug)
JOIN (SELECT reaction, count(DISTINCT standing) AS with_reaction FROM case_pairs GROUP BY ALL) USING (reaction)
