-- uses: kept_cases, case_outcome_codes
SELECT grouping(receipt_year, reporter_country, sex)::INTEGER AS rolled_up, receipt_year, reporter_country, sex,
       count(*) AS cases, count(*) FILTER (list_contains(codes, 'DE')) AS deaths
FROM (SELECT *, fda_dt[1:4] AS receipt_year FROM kept_cases) JOIN case_outcome_codes USING (standing)
GROUP BY CUBE (receipt_year, reporter_country, sex)
HAVING count(*) > 0
