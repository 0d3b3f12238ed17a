-- uses: case_pairs, case_drugs
SELECT drug, row_number() OVER (PARTITION BY drug ORDER BY cases DESC, reaction)::INTEGER AS place,
       reaction, cases, cases / total AS share
FROM (SELECT drug, reaction, count(*) AS cases FROM case_pairs WHERE is_primary GROUP BY ALL)
JOIN (SELECT drug, count(*) AS total FROM case_drugs WHERE is_primary GROUP BY ALL) USING (drug)
QUALIFY place <= 10
