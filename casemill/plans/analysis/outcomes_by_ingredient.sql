-- uses: case_drugs, case_outcome_codes, map_drug_names
SELECT ingredient, count(*) AS cases, count(*) FILTER (list_contains(codes, 'DE')) AS deaths,
       count(*) FILTER (list_contains(codes, 'LT')) AS life_threatening,
       count(*) FILTER (list_contains(codes, 'HO')) AS hospitalized, deaths / cases AS death_share
FROM (SELECT DISTINCT standing, ingredient FROM case_drugs d JOIN map_drug_names ON name = d.drug WHERE is_suspect)
JOIN case_outcome_codes USING (standing)
WHERE ingredient IS NOT NULL
GROUP BY ingredient
